"""Live tables of running counts that apply each batch's deltas exactly once."""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, exists
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from footfall.functions.aggregates import total
from footfall.sinks.dated import DatePartitionedAggregates, UpsertTable
from footfall.sinks.files import create_empty_df
from footfall.sinks.snapshots import Snapshots
from footfall.streaming.live_table import LiveTable


class LiveTotals(LiveTable):
    """Running counts by key. Deltas may be negative, and a key is deleted when all of its counts reach 0."""

    # Key columns mapped to their SQL types, and the names of the count columns.
    keys: ClassVar[dict[str, str]]
    counts: ClassVar[tuple[str, ...]]

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Return a stream of keys and their count deltas. A null delta is treated as 0."""

    @abstractmethod
    def add(self, batch_id: int, deltas: DataFrame) -> bool:
        """Apply a batch's aggregated deltas to the stored counts. Return False if it was already applied."""

    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        def write_batch(deltas: DataFrame, batch_id: int) -> None:
            if not self.add(batch_id, self.batch_totals(deltas)):
                # Spark commits a batch's state only if the batch is consumed, even on a retry.
                deltas.write.format("noop").mode("overwrite").save()

        return {
            "totals": self.changes(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(write_batch)
        }

    def batch_totals(self, deltas: DataFrame) -> DataFrame:
        """Aggregate one batch's deltas by key."""
        return self.summed(deltas)

    def summed(self, df: DataFrame) -> DataFrame:
        """Sum the counts by key and drop all-zero rows. Without keys, always return a single row."""
        sums = df.groupBy(*self.keys).agg(
            *[total(name).alias(name) for name in self.counts]
        )
        return (
            sums.filter(exists(array(*self.counts), lambda count: count != 0))
            if self.keys
            else sums
        )

    @property
    def schema(self) -> StructType:
        """The schema of the stored counts."""
        columns = {**self.keys, **dict.fromkeys(self.counts, "bigint")}
        return StructType.fromDDL(
            ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
        )


class SnapshotTotals(LiveTotals):
    """Counts over a small, fixed set of keys. Each batch atomically publishes a full snapshot."""

    def add(self, batch_id: int, deltas: DataFrame) -> bool:
        snapshot = self._snapshots.current()
        if snapshot and snapshot.notes["batch"] >= batch_id:
            return False
        totals = (
            self.summed(deltas.unionByName(snapshot.tables["totals"]))
            if snapshot
            else deltas
        )
        self._snapshots.publish({"totals": totals}, batch=batch_id)
        return True

    def read(self) -> DataFrame:
        snapshot = self._snapshots.current()
        return (
            snapshot.tables["totals"]
            if snapshot
            else self.summed(create_empty_df(self.location.spark, self.schema))
        )

    @property
    def _snapshots(self) -> Snapshots:
        return Snapshots(self.location / "totals")


class WeeklyTotals(LiveTotals):
    """Counts partitioned by week, which must be the first key. Each batch rewrites only the affected partitions."""

    def add(self, batch_id: int, deltas: DataFrame) -> bool:
        return self._table.apply(batch_id, deltas)

    def read(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> UpsertTable:
        return UpsertTable(
            DatePartitionedAggregates(
                self.location / "totals", self.schema, next(iter(self.keys))
            ),
            self.summed,
        )
