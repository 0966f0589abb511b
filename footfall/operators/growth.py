"""Growth metrics: weekly growth accounting, segment transitions, cross-service adoption and channel attribution."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    lead,
    least,
    nullif,
    struct,
    try_divide,
    when,
)

from footfall.functions.aggregates import value_at_or_above_median, explode_rows, total
from footfall.functions.events import (
    FEED,
    MESSAGES,
    has_user_id,
    is_feed_event,
    is_message_event,
    is_valid_user_id,
    service_segment,
)
from footfall.functions.periods import before, to_event_date, get_week_start, week_of
from footfall.operators.weekly import filter_complete_weeks

INACTIVE = "inactive"


def compute_weekly_transitions(activity: DataFrame, as_of: date) -> DataFrame:
    """Return one row per user and week in which the user is active or was active the week before.

    Each row holds the user's previous and current segment, and whether this is their first week.
    """
    user_weeks = (
        filter_complete_weeks(activity, as_of)
        .groupBy("user_id", col("event_week").alias("week"))
        .agg(
            service_segment(
                bool_or(is_feed_event()), bool_or(is_message_event())
            ).alias("segment")
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("week")
    week, segment = col("week"), col("segment")
    with_adjacent_weeks = user_weeks.withColumns(
        {
            "previous_week": F.lag(week).over(user_window),
            "previous_segment": F.lag(segment).over(user_window),
            "next_week": lead(week).over(user_window),
        }
    )
    is_consecutive_week = col("previous_week") == date_sub(week, 7)
    active_transition = {
        "event_week": week,
        "from_segment": when(is_consecutive_week, col("previous_segment")).otherwise(
            INACTIVE
        ),
        "to_segment": segment,
        "is_first": col("previous_week").isNull(),
    }
    churn_transition = {
        "event_week": nullif(date_add(week, 7), col("next_week")),
        "from_segment": segment,
        "to_segment": INACTIVE,
        "is_first": False,
    }
    return with_adjacent_weeks.select(
        explode_rows(active_transition, churn_transition)
    ).filter(col("event_week") < get_week_start(as_of))


def weekly_growth_accounting(activity: DataFrame, as_of: date) -> DataFrame:
    """Count active, new, retained, returned and lost users per week, with the quick ratio (gained / lost)."""
    was_active = col("from_segment") != INACTIVE
    is_active = col("to_segment") != INACTIVE
    return (
        compute_weekly_transitions(activity.filter(has_user_id()), as_of)
        .groupBy("event_week")
        .agg(
            count_if(is_active).alias("active_users"),
            count_if("is_first").alias("new_users"),
            count_if(was_active & is_active).alias("retained_users"),
            count_if(~was_active & ~col("is_first")).alias("returned_users"),
            count_if(~is_active).alias("lost_users"),
        )
        .withColumn(
            "quick_ratio",
            try_divide(col("new_users") + col("returned_users"), "lost_users"),
        )
    )


def weekly_segment_transitions(activity: DataFrame, as_of: date) -> DataFrame:
    """Count users per week-over-week segment transition, with their share of the originating segment."""
    from_segment_window = Window.partitionBy("event_week", "from_segment")
    return (
        compute_weekly_transitions(activity.filter(is_valid_user_id()), as_of)
        .groupBy("event_week", "from_segment", "to_segment")
        .agg(count("*").alias("users"))
        .withColumn("share", col("users") / F.sum("users").over(from_segment_window))
    )


def cross_service_adoption(activity: DataFrame, as_of: date) -> DataFrame:
    """Count users who adopt the other service, with the median lag in days, per sign-up week and first service.

    The median is exact. It is computed from a histogram of users per lag, whose size is bounded by the date range.
    """
    first_use_dates = (
        activity.filter(has_user_id() & before(as_of))
        .groupBy("user_id")
        .agg(
            to_event_date(F.min(when(is_feed_event(), col("time")))).alias("feed"),
            to_event_date(F.min(when(is_message_event(), col("time")))).alias(
                "messages"
            ),
        )
    )
    feed_date = col("feed")
    message_date = col("messages")
    lag = col("lag")
    first_date = least(feed_date, message_date)
    first_service = (
        when(feed_date == message_date, "both")
        .when(feed_date == first_date, FEED)
        .otherwise(MESSAGES)
    )
    lag_histogram = first_use_dates.groupBy(
        week_of(first_date).alias("cohort_week"),
        first_service.alias("first_service"),
        F.abs(datediff(feed_date, message_date)).cast("long").alias("lag"),
    ).agg(count("*").alias("users"))
    return (
        lag_histogram.withColumn(
            "long_lag",
            value_at_or_above_median(lag, col("users"), "cohort_week", "first_service"),
        )
        .groupBy("cohort_week", "first_service")
        .agg(
            F.sum("users").alias("users"),
            total("users", where=lag.isNotNull()).alias("adopters"),
            total("users", where=lag <= 7).alias("adopters_7d"),
            F.min("long_lag").alias("median_lag_days"),
        )
    )


def channel_attribution(activity: DataFrame, as_of: date) -> DataFrame:
    """Attribute users to channels under the any-touch, first-touch, last-touch and linear models."""
    touchpoints = (
        activity.filter(has_user_id() & before(as_of) & col("source").isNotNull())
        .groupBy("user_id", "source")
        .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    )
    user_window = Window.partitionBy("user_id")
    attributions = touchpoints.select(
        "source",
        F.min(struct("first_time", "source"))
        .over(user_window)["source"]
        .alias("first_source"),
        F.max(struct("last_time", "source"))
        .over(user_window)["source"]
        .alias("last_source"),
        count("*").over(user_window).alias("sources"),
    )
    # Use decimals to keep the sum deterministic: a sum of doubles depends on row order.
    share = (1 / col("sources")).cast("decimal(18,17)")
    return attributions.groupBy("source").agg(
        count("*").alias("any_touch"),
        count_if(col("source") == col("first_source")).alias("first_touch"),
        count_if(col("source") == col("last_source")).alias("last_touch"),
        F.sum(share).cast("double").alias("linear_credit"),
    )
