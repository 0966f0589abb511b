"""Base classes for live tables: starting queries, processing the backlog and resuming from checkpoints."""

from abc import ABC, abstractmethod
from contextlib import ExitStack
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from footfall.session import session_settings, small_task_settings
from footfall.sinks.files import Location
from footfall.sources.tables import FEED_ACTIONS, MESSAGE_ACTIONS, InputTable

STREAM_SETTINGS = {
    # State grows with the number of users, so use RocksDB to keep it on executor disks.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Share one memory limit across all state partitions on an executor, regardless of their number.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge each user's rows into sessions within a partition before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Evict state based on the slowest stream's watermark, so a lagging stream loses no rows.
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    # After the watermark advances, run an empty micro-batch to evict expired state before the query stops.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}

# Number of state store entries per time window. Sized for about one million rows per hour.
DEFAULT_NUM_SHARDS = 128


def project_log_tables(*columns: str) -> tuple[InputTable, ...]:
    """Project both log tables to ``user_id``, ``time``, ``received_at`` and any of ``columns`` they contain."""
    selected_columns = {"user_id", "time", "received_at", *columns}
    tables = (FEED_ACTIONS, MESSAGE_ACTIONS)
    return tuple(
        table.narrowed(
            *[name for name in table.schema.names if name in selected_columns]
        )
        for table in tables
    )


class LiveTable(ABC):
    """A table maintained by streaming queries. Its directory holds the output and the checkpoints.

    A new instance on the same directory resumes from those checkpoints with exactly-once semantics.
    """

    # Source tables, in the order ``start`` expects their streams. A replay copies only their declared columns.
    inputs: ClassVar[tuple[InputTable, ...]] = (FEED_ACTIONS, MESSAGE_ACTIONS)

    def __init__(self, location: Location) -> None:
        self.location = location

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the stream writers that maintain the table, keyed by name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger interval of ``every``, or with ``availableNow`` if it is not set.

        ``state_partitions`` applies only on the first start and defaults to the session's shuffle partitions.
        """
        settings = STREAM_SETTINGS | small_task_settings(self.location.spark)
        # Long-running queries checkpoint only the state changelog. ``availableNow`` queries upload the new state
        # files instead, because the next start would otherwise have to replay the whole changelog.
        settings[
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
        ] = ("true" if every else "false")
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with session_settings(self.location.spark, settings), ExitStack() as on_failure:
            queries = []
            for name, writer in self.writers(*streams).items():
                queries.append(
                    writer.option("checkpointLocation", self.progress(name).path)
                    .trigger(**trigger)
                    .start()
                )
                on_failure.callback(queries[-1].stop)
            on_failure.pop_all()
        return queries

    def catch_up(
        self, *streams: DataFrame, state_partitions: int | None = None
    ) -> None:
        """Process all available input, then stop the queries."""
        queries = self.start(*streams, state_partitions=state_partitions)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def progress(self, name: str) -> Location:
        """Return the checkpoint location of the named writer."""
        return self.location / "_progress" / name

    def last_batch(self, name: str) -> int:
        """Return the ID of the last batch committed by the named writer, or -1 if there is none."""
        return max(
            (
                int(entry)
                for entry in (self.progress(name) / "commits").names()
                if entry.isdigit()
            ),
            default=-1,
        )


class ShardedTable(LiveTable):
    """A live table that groups the rows in its state into shards, since a state entry costs far more than a row.

    ``shards`` applies only on the first start. Size it so that each entry holds at most a few thousand rows.
    """

    def __init__(self, location: Location, shards: int = DEFAULT_NUM_SHARDS) -> None:
        if shards < 1:
            raise ValueError(f"the state needs at least one shard, but got {shards}")
        super().__init__(location)
        self.shards = shards

    def shard_of(self, *key_columns: str) -> Column:
        """Hash the key columns to a shard ID. The shard count is persisted to keep IDs stable across restarts."""
        if not (self.location / "_shards.json").exists():
            self.location.write_record("_shards.json", {"shards": self.shards})
        return pmod(
            xxhash64(*key_columns),
            lit(self.location.read_record("_shards.json")["shards"]),
        )


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A table partitioned by batch ID. Writes are idempotent: a retried batch overwrites its own partition."""

    location: Location
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch to its partition."""
        (self.location / f"batch={batch_id}").write_table(df.select(*self.schema.names))

    def read(self, through: int) -> DataFrame:
        """Read all batches up to and including batch ID ``through``."""
        df = self.location.read_table(StructType([*self.schema]).add("batch", "long"))
        return df.filter(col("batch") <= through).drop("batch")
