"""Exactly-once streaming ingestion of events into tables."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType
from pyspark.sql.streaming import DataStreamWriter

from footfall.plans.warehouse.tables import LandingTables
from footfall.sinks.files import Journal
from footfall.sources.activity import combine_activity
from footfall.sources.tables import EVENT_FIELDS, EVENT_KEY, LANDING_LINES
from footfall.streaming.changes import deduplicate_stream_by_group
from footfall.streaming.event_time import exclusion_reason, filter_on_time_rows
from footfall.streaming.live_table import BatchPartitionedTable, LiveTable, ShardedTable

# How long after the event time a client may resend an event.
DEDUP_WINDOW = timedelta(days=14)

_EVENTS_SCHEMA = StructType([StructField("service", StringType()), *EVENT_FIELDS])
_EXCLUDED_EVENTS_SCHEMA = (
    StructType([*_EVENTS_SCHEMA])
    .add("received_at", TimestampNTZType())
    .add("reason", StringType())
)


class LiveLanding(LiveTable):
    """Parses the collector's lines into per-service tables partitioned by event date, quarantining invalid lines."""

    inputs = (LANDING_LINES,)

    def writers(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        return {"lines": lines.writeStream.foreachBatch(self._load)}

    def read(self) -> DataFrame:
        return LandingTables(self.location).read()

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        """Parse a micro-batch once and write all three tables. Only a retried batch can already have rows in them."""
        started_batches = Journal(self.location / "_begun")
        is_first_attempt = started_batches.last().get("batch") != batch_id
        if is_first_attempt:
            started_batches.append({"batch": batch_id})
        LandingTables(self.location).load(lines, all_new=is_first_attempt)


class LiveDistinctEvents(ShardedTable):
    """Deduplicates events from both logs, emitting each in the micro-batch where it first arrives.

    Deduplication state is retained for ``DEDUP_WINDOW``. Rows that arrive later than that, are future-dated, or
    have no user ID or event time are quarantined with the exclusion reason.
    """

    def writers(
        self, feed: DataFrame, messages: DataFrame
    ) -> dict[str, DataStreamWriter]:
        on_time_df = combine_activity(
            filter_on_time_rows(feed, DEDUP_WINDOW),
            filter_on_time_rows(messages, DEDUP_WINDOW),
        )
        group_columns = [
            "service",
            window("event_time", "30 minutes"),
            self.shard_of(*EVENT_KEY).alias("shard"),
        ]
        deduplicated_df = deduplicate_stream_by_group(
            on_time_df, group_columns, EVENT_FIELDS.names
        )
        excluded_df = (
            combine_activity(feed, messages)
            .withColumn("reason", exclusion_reason(DEDUP_WINDOW))
            .filter(col("reason").isNotNull())
        )
        return {
            "events": deduplicated_df.writeStream.outputMode("update").foreachBatch(
                self._events.write
            ),
            "set_aside": excluded_df.writeStream.format("parquet").option(
                "path", (self.location / "set_aside").path
            ),
        }

    def read(self) -> DataFrame:
        return self._events.read(through=self.last_batch("events"))

    def read_set_aside(self) -> DataFrame:
        """Read the quarantined rows, each with its exclusion ``reason``."""
        return (self.location / "set_aside").read_table(_EXCLUDED_EVENTS_SCHEMA)

    @property
    def _events(self) -> BatchPartitionedTable:
        return BatchPartitionedTable(self.location / "events", _EVENTS_SCHEMA)
