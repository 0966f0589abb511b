"""Combine the feed and message logs into the activity table that most operators take as input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footfall.functions.events import FEED, MESSAGES
from footfall.sources.columns import require_columns
from footfall.sources.tables import FEED_ACTIONS, MESSAGE_ACTIONS, SHARED_COLUMNS


def combine_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both logs and tag each row with its ``service``. Service-specific columns are null for the other service.

    A shared column must be present in both inputs or neither, so that it is never silently filled with nulls.
    Supports batch and streaming DataFrames. Predicate pushdown and column pruning apply to both scans.
    """
    shared_columns = [
        name
        for name in (*SHARED_COLUMNS, "received_at")
        if name in feed.columns + messages.columns
    ]
    require_columns(feed.columns, shared_columns, "the feed log")
    require_columns(messages.columns, shared_columns, "the message log")
    tagged_feed = feed.select(lit(FEED).alias("service"), "*")
    tagged_messages = messages.select(lit(MESSAGES).alias("service"), "*")
    return tagged_feed.unionByName(tagged_messages, allowMissingColumns=True)


def read_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both logs from ``data_dir`` as one activity table."""
    return combine_activity(
        FEED_ACTIONS.read_in(spark, data_dir), MESSAGE_ACTIONS.read_in(spark, data_dir)
    )


def get_activity_size_bytes(spark: SparkSession, data_dir: str) -> int:
    """Return the combined size in bytes of both logs in ``data_dir``."""
    return FEED_ACTIONS.size_in(spark, data_dir) + MESSAGE_ACTIONS.size_in(
        spark, data_dir
    )
