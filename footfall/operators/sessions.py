"""Sessionisation of user activity across both services, based on an inactivity gap.

A single bot session can account for a large part of the log, so to avoid skew no window function runs over
all of a user's raw rows. Events are grouped into time buckets (``slot``) as long as the inactivity gap. A
bucket never spans two sessions, and the number of buckets per user is bounded by the date range.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lag,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.defaults import SESSION_GAP_MINUTES
from footfall.functions.aggregates import (
    value_at_or_above_median,
    indicator,
    explode_rows,
)
from footfall.functions.clock import time_bucket_start, span, seconds_between
from footfall.functions.events import (
    has_user_id,
    is_feed_event,
    is_message_event,
    is_like,
    is_view,
    service_segment,
)
from footfall.functions.periods import before, to_event_date, get_week_start, week_of
from footfall.operators.hot_keys import Running, with_preceding_aggregates

# Session step types. This order breaks ties between steps with the same timestamp.
SESSION_STEPS = ("start", "view", "like", "other", "message", "end")
_START, _VIEW, _LIKE, _OTHER, _MESSAGE, _END = range(len(SESSION_STEPS))

# A session's posts are hashed into one shard per this many rows, which bounds the size of each collect_set.
ROWS_PER_SHARD = 20_000

_SESSION_KEY = ["user_id", "session_number"]


def user_sessions(
    activity_df: DataFrame,
    as_of: date,
    gap_minutes: int = SESSION_GAP_MINUTES,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Return one row per session with its start, end, number, row count per log and distinct post count."""
    events_df = _assign_time_buckets(activity_df, as_of, gap_minutes)
    buckets_df = _assign_session_numbers(events_df, gap_minutes)
    session_row_count = F.sum(col("feed_rows") + col("message_rows")).over(
        Window.partitionBy(*_SESSION_KEY)
    )
    session_lookup_df = buckets_df.select(
        "slot", *_SESSION_KEY, ceil(session_row_count / rows_per_shard).alias("shards")
    )
    post_counts_df = (
        events_df.filter(col("post_id").isNotNull())
        .select("user_id", "slot", "post_id")
        .join(session_lookup_df, ["user_id", "slot"])
        .groupBy(*_SESSION_KEY, pmod(xxhash64("post_id"), "shards"))
        .agg(size(collect_set("post_id")).alias("posts"))
        .groupBy(*_SESSION_KEY)
        .agg(F.sum("posts").alias("posts"))
    )
    return (
        _aggregate_sessions(buckets_df)
        .join(post_counts_df, _SESSION_KEY, "left")
        .select(
            "user_id",
            "session_start",
            "session_end",
            "session_number",
            "feed_rows",
            "message_rows",
            zeroifnull("posts").alias("posts"),
        )
    )


def summarise_weekly_sessions(
    activity_df: DataFrame, as_of: date, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Summarise the sessions starting in each complete week by service segment, with their exact median duration."""
    duration_seconds = col("seconds")
    duration_histogram_df = (
        _aggregate_sessions(
            _assign_session_numbers(
                _assign_time_buckets(activity_df, as_of, gap_minutes), gap_minutes
            )
        )
        .filter(to_event_date("session_start") < get_week_start(as_of))
        .groupBy(
            week_of("session_start").alias("event_week"),
            service_segment(col("feed_rows") > 0, col("message_rows") > 0).alias(
                "segment"
            ),
            seconds_between(col("session_start"), col("session_end")).alias("seconds"),
        )
        .agg(
            count("*").alias("sessions"),
            F.sum(col("feed_rows") + col("message_rows")).alias("actions"),
        )
    )
    return (
        duration_histogram_df.withColumn(
            "long_seconds",
            value_at_or_above_median(
                duration_seconds, col("sessions"), "event_week", "segment"
            ),
        )
        .groupBy("event_week", "segment")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("actions").alias("actions"),
            F.min("long_seconds").alias("median_seconds"),
        )
        .withColumn(
            "share",
            col("sessions") / F.sum("sessions").over(Window.partitionBy("event_week")),
        )
    )


def session_step_flows(
    activity_df: DataFrame, as_of: date, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Count transitions between consecutive steps in a session, treating its start and end as steps."""
    step = (
        when(is_message_event(), _MESSAGE)
        .when(is_view(), _VIEW)
        .when(is_like(), _LIKE)
        .otherwise(_OTHER)
    )
    steps_df = (
        activity_df.filter(has_user_id() & before(as_of))
        .select("user_id", "time", step.alias("step"))
        .distinct()
    )
    sort_key = struct("time", "step")
    lagged_df = with_preceding_aggregates(
        steps_df,
        ["user_id"],
        sort_key,
        time_bucket_start(60),
        {"previous": Running.max(sort_key)},
    )

    # Every step emits a transition to "end". The next step in the same session, if any, cancels it with a -1.
    previous_step = when(
        col("time") - col("previous.time") <= span(minutes=gap_minutes),
        col("previous.step"),
    )
    transitions_df = lagged_df.select(
        explode_rows(
            {
                "origin": coalesce(previous_step, lit(_START)),
                "target": col("step"),
                "moves": 1,
            },
            {"origin": col("step"), "target": _END, "moves": 1},
            {"origin": previous_step, "target": _END, "moves": -1},
        )
    )
    return (
        transitions_df.filter(col("origin").isNotNull())
        .groupBy("origin", "target")
        .agg(F.sum("moves").alias("moves"))
        .filter(col("moves") > 0)
        .select(
            _step_name("origin").alias("from_step"),
            _step_name("target").alias("to_step"),
            "moves",
        )
        .withColumn(
            "share", col("moves") / F.sum("moves").over(Window.partitionBy("from_step"))
        )
    )


def _assign_time_buckets(
    activity_df: DataFrame, as_of: date, gap_minutes: int
) -> DataFrame:
    return activity_df.filter(has_user_id() & before(as_of)).withColumn(
        "slot", time_bucket_start(gap_minutes)
    )


def _assign_session_numbers(events_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate to one row per user and time bucket, and assign each bucket its session number."""
    user_window = Window.partitionBy("user_id").orderBy("slot")
    inactivity_gap = col("first_time") - lag("last_time").over(user_window)
    return (
        events_df.groupBy("user_id", "slot")
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            count_if(is_feed_event()).alias("feed_rows"),
            count_if(is_message_event()).alias("message_rows"),
        )
        .withColumn(
            "follows_pause", indicator(inactivity_gap > span(minutes=gap_minutes))
        )
        .withColumn("session_number", 1 + F.sum("follows_pause").over(user_window))
    )


def _aggregate_sessions(buckets_df: DataFrame) -> DataFrame:
    return buckets_df.groupBy(*_SESSION_KEY).agg(
        F.min("first_time").alias("session_start"),
        F.max("last_time").alias("session_end"),
        F.sum("feed_rows").alias("feed_rows"),
        F.sum("message_rows").alias("message_rows"),
    )


def _step_name(step_col: str) -> Column:
    return lit(list(SESSION_STEPS))[col(step_col)]
