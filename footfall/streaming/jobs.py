"""Streaming jobs that replay stored inputs through a live table, restarting between batches, and return the result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.defaults import REPORT_DATE
from footfall.sinks.scratch import resolve_output_dir
from footfall.sources.activity import get_activity_size_bytes
from footfall.streaming.ingest import LiveDistinctEvents, LiveLanding
from footfall.streaming.live_table import DEFAULT_NUM_SHARDS
from footfall.streaming.monitors import LiveActiveUsers, LiveViewConversion
from footfall.streaming.replay import replay
from footfall.streaming.report import (
    LiveAudienceOverlap,
    LiveCohortRetention,
    LiveWeeklyEngagement,
    LiveWeeklyNewUsers,
)
from footfall.streaming.sessions import LiveSessions

DEFAULT_NUM_BATCHES = 3

# Scale the shard count with input size to keep state store entries small for large logs.
BYTES_PER_SHARD = 64 * 1024**2


def stream_load_landing_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Ingest the collector's JSON lines as a stream and return the load status of each line."""
    table = LiveLanding(resolve_output_dir(spark, output_dir) / "live_landing")
    return replay(table, data_dir, batches).select(
        "line_id", "service", "status", "user_id", "time"
    )


def stream_deduplicate_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Deduplicate the activity streams, including events that clients resend days later."""
    num_shards = max(
        DEFAULT_NUM_SHARDS, get_activity_size_bytes(spark, data_dir) // BYTES_PER_SHARD
    )
    table = LiveDistinctEvents(
        resolve_output_dir(spark, output_dir) / "live_events", num_shards
    )
    return replay(table, data_dir, batches)


def stream_audience_overlap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally count the users in each of the three service segments."""
    table = LiveAudienceOverlap(resolve_output_dir(spark, output_dir) / "live_audience")
    return replay(table, data_dir, batches)


def stream_weekly_new_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally count new users per week and channel, correcting past weeks for late-arriving rows."""
    table = LiveWeeklyNewUsers(resolve_output_dir(spark, output_dir) / "live_new_users")
    return replay(table, data_dir, batches)


def stream_weekly_engagement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally count actions and distinct posts per week, including the current partial week."""
    table = LiveWeeklyEngagement(
        resolve_output_dir(spark, output_dir) / "live_engagement"
    )
    return replay(table, data_dir, batches)


def stream_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally update a report date's retention triangle, reassigning cohorts when late rows arrive."""
    table = LiveCohortRetention(
        resolve_output_dir(spark, output_dir) / "live_retention", report_date
    )
    return replay(table, data_dir, batches)


def stream_active_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Count users and actions per service in one-hour windows that slide every 15 minutes."""
    table = LiveActiveUsers(resolve_output_dir(spark, output_dir) / "live_active_users")
    return replay(table, data_dir, batches)


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Sessionize the activity streams, merging sessions when a late row bridges the gap between them."""
    table = LiveSessions(resolve_output_dir(spark, output_dir) / "live_sessions")
    return replay(table, data_dir, batches)


def stream_view_conversion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Compute the hourly view-to-like conversion rate from the feed stream."""
    num_shards = max(
        DEFAULT_NUM_SHARDS,
        sum(source.size_in(spark, data_dir) for source in LiveViewConversion.inputs)
        // BYTES_PER_SHARD,
    )
    table = LiveViewConversion(
        resolve_output_dir(spark, output_dir) / "live_conversion", num_shards
    )
    return replay(table, data_dir, batches)
