"""Streaming sessionization of user activity across both services."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    make_interval,
    session_window,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from footfall.defaults import SESSION_GAP_MINUTES
from footfall.functions.aggregates import indicator
from footfall.functions.clock import MICROS_PER_SECOND, epoch_micros, to_instant
from footfall.functions.events import SERVICES, is_feed_event, is_message_event
from footfall.sinks.scratch import Scratch
from footfall.sinks.snapshots import Snapshots
from footfall.sources.activity import combine_activity
from footfall.streaming.event_time import ALLOWED_DELAY, exclusion_reason
from footfall.streaming.live_table import (
    BatchPartitionedTable,
    LiveTable,
    project_log_tables,
)

_SESSIONS_SCHEMA = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, feed_rows bigint, message_rows bigint"

# How long after a session ends an on-time row belonging to it can still arrive.
_SESSION_TIMEOUT_MICROS = (
    ALLOWED_DELAY + timedelta(minutes=SESSION_GAP_MINUTES)
) // timedelta(microseconds=1)


class LiveSessions(LiveTable):
    """User sessions built from rows that arrive within a day. A late row that bridges two sessions merges them.

    Once no on-time row from either stream can change a session, it is appended to ``closed_sessions`` exactly
    once and evicted from state. Until then it stays in the open sessions snapshot, which is the only state and
    is republished by every batch.
    """

    inputs = project_log_tables()

    def writers(
        self, feed: DataFrame, messages: DataFrame
    ) -> dict[str, DataStreamWriter]:
        events = combine_activity(feed, messages).filter(
            exclusion_reason(ALLOWED_DELAY).isNull()
        )
        return {"sessions": events.writeStream.foreachBatch(self._add)}

    def read(self) -> DataFrame:
        """Return both closed and open sessions as of the last completed batch."""
        snapshot = self._open.current()
        closed_sessions = self._closed.read(
            through=snapshot.notes["batch"] if snapshot else -1
        )
        return (
            closed_sessions.unionByName(snapshot.tables["sessions"])
            if snapshot
            else closed_sessions
        )

    def read_open(self) -> DataFrame:
        """Return the sessions that can still change."""
        snapshot = self._open.current()
        return snapshot.tables["sessions"] if snapshot else self.read()

    def _add(self, events: DataFrame, batch_id: int) -> None:
        snapshot = self._open.current()
        if snapshot and snapshot.notes["batch"] >= batch_id:
            return
        max_arrivals = snapshot.notes["reached"] if snapshot else {}
        max_arrival_exprs = {
            service: greatest(
                F.max(service), lit(max_arrivals.get(service)).cast("long")
            )
            for service in SERVICES
        }
        with Scratch(self.location.spark, "sessions") as scratch:
            sessions, max_arrivals = scratch.save_and_measure(
                _merge_sessions(events, self.read_open()), **max_arrival_exprs
            )
            is_closed = lit(False)
            if None not in max_arrivals.values():
                is_closed = (
                    epoch_micros(col("session_end"))
                    < min(max_arrivals.values()) - _SESSION_TIMEOUT_MICROS
                )
            self._closed.write(sessions.filter(is_closed), batch_id)
            self._open.publish(
                {"sessions": sessions.filter(~is_closed).drop(*SERVICES)},
                batch=batch_id,
                reached=max_arrivals,
            )

    @property
    def _closed(self) -> BatchPartitionedTable:
        return BatchPartitionedTable(
            self.location / "closed_sessions", StructType.fromDDL(_SESSIONS_SCHEMA)
        )

    @property
    def _open(self) -> Snapshots:
        return Snapshots(self.location / "open_sessions")


def _merge_sessions(events: DataFrame, open_sessions: DataFrame) -> DataFrame:
    """Merge new events with open sessions, adding each session's latest new arrival time per service."""
    partial_sessions = events.select(
        "user_id",
        col("time").alias("session_start"),
        col("time").alias("session_end"),
        indicator(is_feed_event()).alias("feed_rows"),
        indicator(is_message_event()).alias("message_rows"),
        *[
            when(col("service") == service, col("received_at")).alias(service)
            for service in SERVICES
        ],
    ).unionByName(open_sessions, allowMissingColumns=True)
    duration_micros = (
        epoch_micros(col("session_end")) - epoch_micros(col("session_start"))
    ).cast("decimal(18,0)")
    gap_duration = make_interval(
        mins=lit(SESSION_GAP_MINUTES), secs=duration_micros / MICROS_PER_SECOND
    )
    return (
        partial_sessions.groupBy(
            "user_id", session_window(to_instant(col("session_start")), gap_duration)
        )
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("feed_rows").alias("feed_rows"),
            F.sum("message_rows").alias("message_rows"),
            *[epoch_micros(F.max(service)).alias(service) for service in SERVICES],
        )
        .drop("session_window")
    )
