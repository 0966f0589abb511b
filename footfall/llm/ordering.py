"""Distributed prefix sums over a global ordering, partitioned by key range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, zeroifnull

from footfall.llm.corpus import get_unused_column_names


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    range_id: Column,
    order_by: Sequence[Column],
    group: Column | None = None,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of each group, ordered by ``range_id``, then ``order_by``.

    Rows are shuffled once, by group and range, so a skewed group is spread across all its ranges. The per-range
    totals come from a second scan that reads only the columns they need.
    """
    partition_col, carry_col = get_unused_column_names(df, "part", "carried")
    group = lit(0) if group is None else group
    keyed_df = df.withColumn(
        partition_col, struct(group.alias("group"), range_id.alias("stretch"))
    )
    preceding = (Window.unboundedPreceding, -1)
    across_ranges = (
        Window.partitionBy(f"{partition_col}.group")
        .orderBy(f"{partition_col}.stretch")
        .rowsBetween(*preceding)
    )
    within_range = (
        Window.partitionBy(partition_col).orderBy(*order_by).rowsBetween(*preceding)
    )
    totals_df = keyed_df.groupBy(partition_col).agg(F.sum(value).alias(carry_col))
    return (
        keyed_df.join(
            totals_df.withColumn(carry_col, F.sum(carry_col).over(across_ranges)),
            partition_col,
            "left",
        )
        .withColumn(
            output_col,
            zeroifnull(carry_col) + zeroifnull(F.sum(value).over(within_range)),
        )
        .drop(partition_col, carry_col)
    )
