"""Approximate aggregations using bounded-size sketches, for logs too large to count exactly on every run.

Audiences are stored as theta sketches. A theta sketch keeps the smallest hashes of its set, so it is
insensitive to row order and duplicates, is exact for small sets, and supports union and intersection.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    expr,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    unix_date,
)

from footfall.functions.aggregates import explode_rows
from footfall.functions.clock import seconds_between
from footfall.functions.events import SERVICES, has_user_id, is_valid_user_id
from footfall.functions.periods import before, to_event_date
from footfall.operators.weekly import filter_complete_weeks

# An audience sketch keeps 2**14 hashes: at most 128 KiB, with a standard error of 0.8%.
AUDIENCE_PRECISION = 14

# A KLL sketch of this size has a normalised rank error below 0.01% with 99% confidence.
QUANTILE_SKETCH_SIZE = 32768

DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}

# Every input partition produces a partial aggregate per group. These are first merged within this many salt
# buckets, so that a large group's partial aggregates are not all shuffled to a single task.
MERGE_SALT_BUCKETS = 256

# A partial aggregate expression over log rows, and a function that builds the aggregate to merge its results.
MergeableAggregate = tuple[Column, Callable[[str], Column]]


def aggregate_mergeable(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, MergeableAggregate]
) -> DataFrame:
    """Compute mergeable aggregates per group using a salted two-stage aggregation."""
    partials_df = (
        df.withColumn("lane", spark_partition_id() % MERGE_SALT_BUCKETS)
        .groupBy(*keys, "lane")
        .agg(
            *[partial_agg.alias(name) for name, (partial_agg, _) in aggregates.items()]
        )
    )
    return partials_df.groupBy(*keys).agg(
        *[merge_fn(name).alias(name) for name, (_, merge_fn) in aggregates.items()]
    )


def estimate_weekly_reach(activity: DataFrame, as_of: date) -> DataFrame:
    """Count actions exactly and estimate distinct users and posts per complete week and country."""
    keys = ["event_week", "country"]
    aggregates = {
        "actions": (count("*"), F.sum),
        "users": _theta_sketch_aggregate("user_id"),
        "posts": _theta_sketch_aggregate("post_id"),
    }
    return aggregate_mergeable(
        filter_complete_weeks(activity, as_of).filter(has_user_id()), keys, aggregates
    ).select(
        *keys,
        "actions",
        theta_sketch_estimate("users").alias("users_estimate"),
        theta_sketch_estimate("posts").alias("posts_estimate"),
    )


def daily_audiences(activity: DataFrame, as_of: date) -> DataFrame:
    """Build an ``audience`` sketch of user IDs per channel and date."""
    events_df = activity.filter(has_user_id() & before(as_of)).withColumn(
        "event_date", to_event_date()
    )
    return aggregate_mergeable(
        events_df,
        ["source", "event_date"],
        {"audience": _theta_sketch_aggregate("user_id")},
    )


def estimate_rolling_audiences(audiences_df: DataFrame) -> DataFrame:
    """Estimate each channel's 7-day, 30-day and all-time distinct users from :func:`daily_audiences` sketches."""
    source_window = Window.partitionBy("source").orderBy(unix_date("event_date"))
    frame_starts = {
        "wau_estimate": -6,
        "mau_estimate": -29,
        "total_estimate": Window.unboundedPreceding,
    }
    estimates = [
        theta_sketch_estimate(
            _union_sketches("audience").over(source_window.rangeBetween(frame_start, 0))
        ).alias(name)
        for name, frame_start in frame_starts.items()
    ]
    return audiences_df.select("source", "event_date", *estimates)


def weekly_audiences(activity: DataFrame, as_of: date) -> DataFrame:
    """Build an ``audience`` sketch of valid user IDs per complete week and service."""
    events_df = filter_complete_weeks(activity, as_of).filter(is_valid_user_id())
    return aggregate_mergeable(
        events_df,
        ["event_week", "service"],
        {"audience": _theta_sketch_aggregate("user_id")},
    )


def merge_audience_sketches(audiences_df: DataFrame) -> DataFrame:
    """Union the ``audience`` sketches, grouping by all other columns. Duplicates do not affect the result."""
    return audiences_df.groupBy(*audiences_df.drop("audience").columns).agg(
        _union_sketches("audience").alias("audience")
    )


def estimate_audience_overlaps(audiences_df: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes for every pair of :func:`weekly_audiences` sketches.

    The pairs are first generated from the week range as join keys only, and the sketches are joined afterwards.
    """
    last_week = audiences_df.agg(F.max("event_week")).scalar()
    week_a, week_b = col("week_a"), col("week_b")
    earlier_df, later_df = (
        audiences_df.select("event_week", "service", "audience").toDF(
            f"week_{suffix}", f"service_{suffix}", f"audience_{suffix}"
        )
        for suffix in "ab"
    )
    pairs_df = (
        earlier_df.select("week_a", "service_a", last_week.alias("last_week"))
        .withColumn(
            "week_b", explode(sequence(week_a, "last_week", expr("INTERVAL 7 DAYS")))
        )
        .withColumn("service_b", explode(lit(list(SERVICES))))
        .filter((week_a < week_b) | (col("service_a") < col("service_b")))
    )
    union_sketch = theta_union("audience_a", "audience_b", AUDIENCE_PRECISION)
    intersection_sketch = theta_intersection("audience_a", "audience_b")
    return (
        pairs_df.join(later_df, ["week_b", "service_b"])
        .join(earlier_df, ["week_a", "service_a"])
        .select(
            "week_a",
            "service_a",
            "week_b",
            "service_b",
            theta_sketch_estimate(union_sketch).alias("either_estimate"),
            theta_sketch_estimate(intersection_sketch).alias("shared_estimate"),
        )
    )


def estimate_arrival_delay_quantiles(activity: DataFrame) -> DataFrame:
    """Count rows and estimate quantiles of the arrival delay, in seconds, per service and OS."""
    delays_df = activity.filter(col("time").isNotNull()).withColumn(
        "delay", seconds_between(col("time"), col("received_at"))
    )
    aggregates = {
        "row_count": (count("*"), F.sum),
        "delays": (
            kll_sketch_agg_bigint("delay", QUANTILE_SKETCH_SIZE),
            lambda name: kll_merge_agg_bigint(name, QUANTILE_SKETCH_SIZE),
        ),
    }
    quantiles = [
        kll_sketch_get_quantile_bigint("delays", lit(rank)).alias(name)
        for name, rank in DELAY_QUANTILES.items()
    ]
    return aggregate_mergeable(delays_df, ["service", "os"], aggregates).select(
        "service", "os", "row_count", *quantiles
    )


def estimate_heavy_hitters(
    df: DataFrame,
    dimensions: Sequence[str] = ("user_id", "post_id", "city"),
    min_share: float = 0.01,
) -> DataFrame:
    """Find the values that account for at least ``min_share`` of each dimension's non-null rows.

    A frequent-items sketch with k counters has an error below 3.5 / k of the row count. It is sized for an
    error of at most ``min_share / 8``, and values estimated at ``0.75 * min_share`` or more are returned. The
    result may therefore include false positives, but none below ``min_share / 2``.
    """
    num_counters = int(28 / min_share) + 1
    top_k = int(2 / min_share) + 1

    def merge_sketches(name: str) -> Column:
        return call_function("approx_top_k_combine", col(name), lit(num_counters))

    unpivoted_df = df.select(
        explode_rows(
            *[
                {"dimension": name, "item": col(name).cast("string")}
                for name in dimensions
            ]
        )
    ).filter(col("item").isNotNull())
    aggregates = {
        "total_rows": (count("*"), F.sum),
        "items": (
            call_function("approx_top_k_accumulate", col("item"), lit(num_counters)),
            merge_sketches,
        ),
    }
    frequent_items = call_function("approx_top_k_estimate", col("items"), lit(top_k))
    return (
        aggregate_mergeable(unpivoted_df, ["dimension"], aggregates)
        .select(
            "dimension",
            inline(frequent_items).alias("item", "rows_estimate"),
            "total_rows",
        )
        .filter(col("rows_estimate") >= 0.75 * min_share * col("total_rows"))
    )


def _theta_sketch_aggregate(column: str) -> MergeableAggregate:
    return theta_sketch_agg(column, AUDIENCE_PRECISION), _union_sketches


def _union_sketches(sketches: str) -> Column:
    return theta_union_agg(sketches, AUDIENCE_PRECISION)
