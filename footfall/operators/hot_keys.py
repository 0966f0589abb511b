"""Skew-resistant joins and running aggregates that avoid sending all rows of a hot key to one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    desc,
    greatest,
    least,
    lit,
    zeroifnull,
)


def join_skewed(
    skewed_df: DataFrame,
    aggregated_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate with one row per join key.

    Adaptive query execution (AQE) broadcasts the aggregate if it is small enough, and otherwise splits the skewed
    partition. Splitting requires both sides to read directly from the join's own shuffle, so the rebalance hint
    stops the aggregate from keeping its ``groupBy`` partitioning.
    """
    return skewed_df.join(aggregated_df.hint("rebalance"), on, how)


@dataclass(frozen=True)
class Running:
    """A mergeable running aggregate: ``aggregate`` reduces rows and ``combine`` merges two partial results."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def max(cls, value: Column) -> "Running":
        """Create a running maximum, which is null for an empty frame."""
        return cls(value, F.max, greatest)

    @classmethod
    def min(cls, value: Column) -> "Running":
        """Create a running minimum, which is null for an empty frame."""
        return cls(value, F.min, least)

    @classmethod
    def sum(cls, value: Column) -> "Running":
        """Create a running sum, which is 0 for an empty frame."""
        return cls(
            value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
        )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    stretch: Column,
    aggregates: Mapping[str, Running],
    descending: bool = False,
    wanted: Column | None = None,
) -> DataFrame:
    """Add running aggregates over all preceding rows with the same key, sorted by ``order``.

    This is equivalent to a window partitioned by ``keys``, but splits each key into buckets to limit skew.
    ``stretch`` defines the buckets and is a coarser form of ``order``, such as the hour of a timestamp. One window
    runs within each bucket, and a second, over one summary row per bucket, aggregates the preceding buckets.

    The keys must not be null, and ``order`` must be unique within a key. If ``wanted`` is given, only the
    rows that match it are returned; the others still contribute to the aggregates.
    """
    wanted = lit(True) if wanted is None else wanted
    sort_direction = desc if descending else asc
    preceding_frame = (Window.unboundedPreceding, -1)
    bucket_keys = [*keys, "_stretch"]
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(sort_direction(order))
        .rowsBetween(*preceding_frame)
    )
    cross_bucket_window = (
        Window.partitionBy(*keys)
        .orderBy(sort_direction("_stretch"))
        .rowsBetween(*preceding_frame)
    )
    agg_exprs = {
        name: running.aggregate(running.value) for name, running in aggregates.items()
    }
    prefix_exprs = {
        f"_carried_{name}": running.aggregate(name).over(cross_bucket_window)
        for name, running in aggregates.items()
    }

    # The rows and the bucket summaries reuse one shuffle only if their plans match up to the exchange. Filter null
    # keys up front, because the join would otherwise push a not-null filter down to only one side.
    for key in keys:
        df = df.filter(col(key).isNotNull())
    bucketed = df.withColumn("_stretch", stretch).repartition(*bucket_keys)
    partial_results = bucketed.withColumns(
        {name: expr.over(bucket_window) for name, expr in agg_exprs.items()}
    ).filter(wanted)
    bucket_prefixes = (
        bucketed.groupBy(*bucket_keys)
        .agg(
            bool_or(wanted).alias("_wanted"),
            *[expr.alias(name) for name, expr in agg_exprs.items()],
        )
        .withColumns(prefix_exprs)
        .filter("_wanted")
        .select(*bucket_keys, *prefix_exprs)
        .dropna(how="all", subset=list(prefix_exprs))
    )
    merged_exprs = {
        name: running.combine(col(name), col(f"_carried_{name}"))
        for name, running in aggregates.items()
    }
    return (
        partial_results.join(bucket_prefixes, bucket_keys, "left")
        .withColumns(merged_exprs)
        .select(*df.columns, *aggregates)
    )
