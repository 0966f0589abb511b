"""User demographics: age, gender, operating system and location.

These metrics cover all input rows and apply no time filter.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    first,
    lit,
    row_number,
    try_divide,
)

from footfall.defaults import AGE_BIN_EDGES, TOP_N
from footfall.functions.aggregates import unpivot_dimensions, explode_rows
from footfall.functions.events import has_user_id
from footfall.functions.profile import profile_categories

CELL_DIMENSIONS = ("age", "gender", "os", "country", "city")
CUBE_DIMENSIONS = ("age", "gender", "os", "country")


def count_users_by_cell(
    activity: DataFrame, age_edges: Sequence[int] = AGE_BIN_EDGES
) -> DataFrame:
    """Count distinct users per cell (age band, gender, OS, country, city). Users count in every cell they appear in."""
    return (
        activity.filter(has_user_id())
        .withColumns(profile_categories(age_edges))
        .groupBy(*CELL_DIMENSIONS)
        .agg(count_distinct("user_id").alias("users"))
    )


def summarise_by_dimension(cells: DataFrame, dimension: str) -> DataFrame:
    """Return user counts and shares for one dimension, sorted by category.

    Cell counts are summed, so a user in two cells counts twice. See :func:`build_demographic_cube` for distinct counts.
    """
    return (
        _sum_users_by(cells, dimension)
        .withColumn("share", _share_of_total(cells))
        .orderBy(asc_nulls_last(dimension))
    )


def get_top_categories(cells: DataFrame, dimension: str, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` categories by users, breaking ties by name. Same-named cities merge across countries."""
    return (
        _sum_users_by(cells, dimension)
        .orderBy(desc("users"), asc_nulls_last(dimension))
        .limit(n)
    )


def demographic_report(cells: DataFrame, n: int = TOP_N) -> DataFrame:
    """Combine the full gender, age and OS breakdowns with the top ``n`` countries and cities in one table."""

    def rank_categories(dimensions: Sequence[str], *order_by: Column) -> DataFrame:
        counts = _sum_users_by(
            cells.select(unpivot_dimensions(*dimensions), "users"),
            "dimension",
            "category",
        )
        rank_window = Window.partitionBy("dimension").orderBy(
            *order_by, asc_nulls_last("category")
        )
        return counts.withColumn("position", row_number().over(rank_window))

    full_breakdowns = rank_categories(("gender", "age", "os"))
    # Spark applies this limit within each task before the shuffle, so no single task ranks all cities.
    top_locations = rank_categories(("country", "city"), desc("users")).filter(
        col("position") <= n
    )
    return full_breakdowns.unionByName(top_locations).select(
        "dimension",
        "category",
        "users",
        _share_of_total(cells).alias("share"),
        "position",
    )


def build_demographic_cube(
    activity: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Count exact distinct users for every subset of the dimensions. Counts are not additive across levels.

    A ``cube`` with a distinct count would shuffle each user once per grouping set. Instead, the few distinct
    profiles per user are partitioned by user ID, then exploded and deduplicated within each partition.
    """
    profiles = (
        activity.filter(has_user_id())
        .withColumns(profile_categories())
        .select("user_id", *dimensions)
        .distinct()
    )
    grouping_sets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    projections = [
        {
            "dimensions": ",".join(subset) or "total",
            **{
                name: col(name) if name in subset else lit(None).cast("string")
                for name in dimensions
            },
        }
        for subset in grouping_sets
    ]
    return (
        profiles.repartition("user_id")
        .select("user_id", explode_rows(*projections))
        .distinct()
        .groupBy("dimensions", *dimensions)
        .agg(count("*").alias("users"))
    )


def top_cities_per_country(activity: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` cities per country, with each city's share of the country's distinct users."""
    # The country total is aggregated as an extra city row, which sorts first, at position 0.
    city_and_total_rows = explode_rows(
        {"is_city": True, "city": col("city")},
        {"is_city": False, "city": lit(None).cast("string")},
    )
    rank_window = Window.partitionBy("country").orderBy(
        "is_city", desc("users"), asc_nulls_last("city")
    )
    return (
        activity.filter(has_user_id())
        .select("user_id", "country", city_and_total_rows)
        .groupBy("country", "is_city", "city")
        .agg(count_distinct("user_id").alias("users"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= n + 1)
        .withColumn("share", col("users") / first("users").over(rank_window))
        .filter("is_city")
        .select(
            "country", "city", "users", "share", (col("rank") - 1).alias("position")
        )
    )


def _sum_users_by(cells: DataFrame, *keys: str) -> DataFrame:
    return cells.groupBy(*keys).agg(F.sum("users").alias("users"))


def _share_of_total(cells: DataFrame) -> Column:
    return try_divide("users", cells.agg(F.sum("users")).scalar())
