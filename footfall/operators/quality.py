"""Data quality checks for the logs, and the impact of bad data on the reported metrics."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    floor,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from footfall.defaults import CHANNELS
from footfall.functions.aggregates import (
    unpivot_dimensions,
    create_literal_df,
    explode_rows,
    total,
)
from footfall.functions.clock import EPOCH, MICROS_PER_SECOND, epoch_micros, span
from footfall.functions.events import SERVICES, has_user_id, is_valid_user_id
from footfall.functions.periods import before
from footfall.functions.text import folded
from footfall.operators.weekly import filter_complete_weeks
from footfall.sources.tables import EVENT_KEY

TEXT_DIMENSIONS = ("source", "os", "country", "city")

_MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
_MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE


def arrival_rules() -> dict[str, Column]:
    """Return the failure conditions for a row's arrival time, by rule name. A null result counts as a pass."""
    delay = col("received_at") - col("time")
    return {
        "future_time": col("time") > col("received_at"),
        "late": delay > span(hours=24),
    }


def event_rules() -> dict[str, Column]:
    """Return the failure conditions for an event's field values, by rule name. A null result counts as a pass."""

    def is_violated(expectation: Column) -> Column:
        return ~coalesce(expectation, lit(False))

    return {
        "null_user": ~has_user_id(),
        "zero_user": col("user_id") == 0,
        "null_time": col("time").isNull(),
        "epoch_time": before(EPOCH + timedelta(days=1)),
        "unknown_source": is_violated(col("source").isin(*CHANNELS)),
        "odd_gender": is_violated(col("gender").isin(0, 1)),
        "odd_age": is_violated(col("age").between(1, 120)),
        "missing_place": is_violated((col("country") != "") & (col("city") != "")),
    }


def audit_log_quality(activity: DataFrame) -> DataFrame:
    """Count duplicate rows and the rows that fail each arrival or event rule, per service."""
    arrival_checks = arrival_rules()
    event_checks = event_rules()
    deduped_events = activity.groupBy(*EVENT_KEY).agg(
        F.count("*").alias("copies"),
        *[count_if(condition).alias(rule) for rule, condition in arrival_checks.items()]
    )
    failure_counts = {
        **{rule: total(rule) for rule in arrival_checks},
        **{
            rule: total("copies", where=condition)
            for rule, condition in event_checks.items()
        },
        "repeated": total(col("copies") - 1),
    }
    all_services = create_literal_df(
        activity.sparkSession, *[{"service": service} for service in SERVICES]
    )
    return (
        deduped_events.unionByName(all_services, allowMissingColumns=True)
        .groupBy("service")
        .agg(
            total("copies").alias("total_rows"),
            *[count.alias(rule) for rule, count in failure_counts.items()]
        )
        .select(
            "service",
            explode_rows(
                *[{"rule": rule, "failed_rows": col(rule)} for rule in failure_counts]
            ),
            "total_rows",
        )
        .withColumn("share", try_divide("failed_rows", "total_rows"))
    )


def category_spelling_audit(
    activity: DataFrame, dimensions: Sequence[str] = TEXT_DIMENSIONS
) -> DataFrame:
    """Find spellings that differ only in case, surrounding spaces or Unicode form, and each group's most used one."""
    spellings = (
        activity.filter(has_user_id())
        .select("user_id", *dimensions)
        .distinct()
        .select("user_id", unpivot_dimensions(*dimensions))
        .filter(col("category").isNotNull())
        .groupBy("dimension", col("category").alias("spelling"))
        .agg(count_distinct("user_id").alias("users"))
        .select(
            "dimension", "spelling", folded(col("spelling")).alias("folded"), "users"
        )
    )
    variant_window = Window.partitionBy("dimension", "folded")
    return (
        spellings.withColumn(
            "preferred",
            F.min(struct(-col("users"), "spelling")).over(variant_window)["spelling"],
        )
        .withColumn("variants", F.count("*").over(variant_window))
        .filter(col("variants") > 1)
        .drop("variants")
    )


def automated_accounts(
    activity: DataFrame,
    as_of: date,
    minute_row_threshold: int = 30,
    daily_hours_threshold: int = 20,
) -> DataFrame:
    """Detect likely bots: users who reach the threshold for rows in any 60 seconds or for active hours in one day.

    Rows are partitioned by user and clock hour. The last minute of each hour is replicated into the next hour's
    partition, so every 60-second sliding window is fully contained in one partition.
    """
    row_counts = (
        activity.filter(has_user_id() & before(as_of))
        .groupBy("user_id", "time")
        .agg(F.count("*").alias("rows"))
    )
    micros = col("micros")
    hour = floor((micros - pmod(micros, _MICROS_PER_HOUR)) / _MICROS_PER_HOUR)
    in_last_minute = (
        pmod(micros, _MICROS_PER_HOUR) > _MICROS_PER_HOUR - _MICROS_PER_MINUTE
    )
    bucketed_counts = (
        row_counts.select("user_id", "rows", epoch_micros(col("time")).alias("micros"))
        .select(
            "*",
            explode_rows(
                {"hour": hour, "own": True},
                {"hour": when(in_last_minute, hour + 1), "own": False},
            ),
        )
        .filter(col("hour").isNotNull())
    )
    # Spark recomputes a sliding frame for every row; subtracting two cumulative sums takes linear time.
    hour_window = Window.partitionBy("user_id", "hour").orderBy(micros)
    running_total = F.sum("rows").over(hour_window)
    lagged_total = F.sum("rows").over(
        hour_window.rangeBetween(Window.unboundedPreceding, -_MICROS_PER_MINUTE)
    )
    user_stats = (
        bucketed_counts.withColumn(
            "minute_rows", running_total - zeroifnull(lagged_total)
        )
        .filter("own")
        .groupBy("user_id", "hour")
        .agg(F.max("minute_rows").alias("minute_rows"), F.sum("rows").alias("rows"))
        .groupBy("user_id", floor(col("hour") / 24))
        .agg(
            F.max("minute_rows").alias("minute_rows"),
            F.count("*").alias("hours"),
            F.sum("rows").alias("rows"),
        )
        .groupBy("user_id")
        .agg(
            F.max("minute_rows").alias("peak_minute_rows"),
            F.max("hours").cast("int").alias("peak_day_hours"),
            F.sum("rows").alias("actions"),
        )
    )
    is_bot = (col("peak_minute_rows") >= minute_row_threshold) | (
        col("peak_day_hours") >= daily_hours_threshold
    )
    return user_stats.filter(is_bot).withColumn(
        "share", col("actions") / row_counts.agg(F.sum("rows")).scalar()
    )


def compute_weekly_action_inflation(activity: DataFrame, as_of: date) -> DataFrame:
    """Split each complete week's reported actions into duplicates, user ID 0 events, bot events and genuine events."""
    user_weeks = (
        filter_complete_weeks(activity, as_of)
        .filter(has_user_id())
        .groupBy("event_week", *EVENT_KEY)
        .agg(F.count("*").alias("copies"))
        .groupBy("event_week", "user_id")
        .agg(F.sum("copies").alias("rows"), F.count("*").alias("events"))
    )
    bots = automated_accounts(activity, as_of).select(
        "user_id", lit(True).alias("is_bot")
    )
    is_bot = col("is_bot").isNotNull()
    return (
        user_weeks.join(bots, "user_id", "left")
        .groupBy("event_week")
        .agg(
            F.sum("rows").alias("actions"),
            F.sum(col("rows") - col("events")).alias("repeated"),
            total("events", where=~is_valid_user_id()).alias("lost_id"),
            total("events", where=is_valid_user_id() & is_bot).alias("automated"),
            total("events", where=is_valid_user_id() & ~is_bot).alias("genuine"),
        )
        .withColumn("genuine_share", col("genuine") / col("actions"))
    )
