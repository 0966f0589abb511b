"""Helpers for aggregation and row generation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by ``where``, returning 0 instead of null."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def value_at_or_above_median(
    value: Column, frequency: Column, *group_keys: str
) -> Column:
    """Given per-group value frequencies, return the value if it is at or above the group's lower median.

    The minimum of the results is the group's exact median. Lower values and null values return null.
    """
    group_window = Window.partitionBy(*group_keys)
    non_null_count = F.sum(when(value.isNotNull(), frequency))
    return when(
        2 * non_null_count.over(group_window.orderBy(value))
        >= non_null_count.over(group_window),
        value,
    )


def explode_rows(*rows: Mapping[str, object]) -> Column:
    """Explode each input row into one row per mapping. Mappings share their keys and hold columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return inline(array(*structs))


def create_literal_df(spark: SparkSession, *rows: Mapping[str, object]) -> DataFrame:
    """Create a DataFrame of literal rows. Union it with data before grouping so that keys without data appear."""
    return spark.range(0, 1, numPartitions=1).select(explode_rows(*rows))


def unpivot_dimensions(*dimensions: str) -> Column:
    """Unpivot the named string columns into one ``dimension, category`` row each."""
    return explode_rows(
        *[{"dimension": name, "category": col(name)} for name in dimensions]
    )
