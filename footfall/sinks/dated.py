"""Plain Parquet tables partitioned by date."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import col, collect_set, struct
from pyspark.sql.types import StructType

from footfall.sinks.files import Location, create_empty_df, find_last_consecutive
from footfall.sinks.scratch import Scratch, resolve_output_dir

# The directory name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Limit AQE coalescing so that writing few rows to many partitions still uses all cores.
PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


def report_partition_location(
    output: Location, table: str, report_date: date
) -> Location:
    """Return the location of a report table's date partition. Writing to it overwrites only that partition."""
    return output / table / f"report_date={report_date}"


def write_report_partition(
    rows: DataFrame, output_dir: str | None, table: str, report_date: date
) -> DataFrame:
    """Overwrite one date partition of a report table, even if ``rows`` is empty, and read it back."""
    return report_partition_location(
        resolve_output_dir(rows.sparkSession, output_dir), table, report_date
    ).write_table(rows)


@dataclass(frozen=True)
class DatedTable:
    """A table partitioned by ``outer_columns``, if any, and then by ``date_column``.

    Only distinct dates are collected to the driver, so the collected data stays small.
    """

    location: Location
    schema: StructType
    date_column: str
    outer_columns: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self.location.read_table(self.schema)

    def dates(self) -> list[date | None]:
        """List the partition dates. Only valid for a table without ``outer_columns``."""
        prefix = f"{self.date_column}="
        partition_values = [
            name.removeprefix(prefix)
            for name in self.location.names()
            if name.startswith(prefix)
        ]
        return [
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in partition_values
        ]

    def read_dates(self, dates: Sequence[date | None]) -> DataFrame:
        """Read the given date partitions without listing the files of any others."""
        parent_dirs = [self.location]
        for column in self.outer_columns:
            parent_dirs = [
                parent / name
                for parent in parent_dirs
                for name in parent.names()
                if name.startswith(f"{column}=")
            ]
        partition_names = {
            f"{self.date_column}={day or _NULL_PARTITION}" for day in dates
        }
        paths = [
            (parent / name).path
            for parent in parent_dirs
            for name in parent.names()
            if name in partition_names
        ]
        if not paths:
            return create_empty_df(self.location.spark, self.schema)
        reader = self.location.spark.read.schema(self.schema).option(
            "basePath", self.location.path
        )
        return reader.parquet(*paths).select(*self.schema.names)

    @contextmanager
    def offering(
        self, rows: DataFrame
    ) -> Iterator[tuple[DataFrame, list[date | None]]]:
        """Materialize incoming rows in scratch space and yield them with their distinct partition dates."""
        with Scratch(self.location.spark, "offered") as scratch:
            incoming_df, metrics = scratch.save_and_measure(
                rows, dates=collect_set(struct(self.date_column))
            )
            yield incoming_df, [day for (day,) in metrics["dates"]]

    def overwrite_dates(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._overwrite(self._arranged(rows))

    def replace_dates(self, rows: DataFrame, dates: Iterable[date | None]) -> None:
        """Overwrite the given date partitions, truncating any that have no data in ``rows``."""
        if self.outer_columns:
            raise ValueError(
                "only a table that is partitioned by date alone can have dates emptied"
            )
        existing_partitions = set(self.location.names())
        observation = Observation()
        self._overwrite(
            self._arranged(rows).observe(
                observation, collect_set(struct(self.date_column)).alias("dates")
            )
        )
        for day in set(dates) - {day for (day,) in observation.get["dates"]}:
            if (
                name := f"{self.date_column}={day or _NULL_PARTITION}"
            ) in existing_partitions:
                (self.location / name).write_table(rows.drop(self.date_column).limit(0))

    def append_missing(
        self, rows: DataFrame, key: Sequence[str], gathered: bool = False
    ) -> None:
        """Idempotently append the rows whose key is not already in the table.

        A key must always map to the same date. Key comparison is null-safe. Existing files are never modified.
        """
        if not self.location.exists():
            self.append(rows, gathered=gathered)
            return
        with self.offering(rows) as (incoming_df, dates):
            self.append_unknown(incoming_df, dates, key)

    def append_unknown(
        self, incoming_df: DataFrame, dates: Sequence[date | None], key: Sequence[str]
    ) -> None:
        """Like :meth:`append_missing`, for rows and dates already materialized by :meth:`offering`."""
        self.append(exclude_existing_keys(incoming_df, self.read_dates(dates), key))

    def append(self, rows: DataFrame, gathered: bool = False) -> None:
        """Append rows without deduplicating. Set ``gathered`` to skip the shuffle if already partitioned by date."""
        output_df = (
            rows.select(*self.schema.names) if gathered else self._arranged(rows)
        )
        self._writer(output_df).mode("append").parquet(self.location.path)

    def _overwrite(self, rows: DataFrame) -> None:
        writer = (
            self._writer(rows)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.location.path)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        # Rebalancing writes one file for a small partition and splits a large one across many tasks.
        return rows.select(*self.schema.names).hint(
            "rebalance", *self.outer_columns, self.date_column
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.partitionBy(*self.outer_columns, self.date_column)


class DatePartitionedAggregates(DatedTable):
    """A date-partitioned table of aggregates, with few rows per partition regardless of log volume."""

    def _arranged(self, rows: DataFrame) -> DataFrame:
        # File creation dominates this write, and rebalancing by size would run all of it in one task.
        num_partitions = self.location.spark.sparkContext.defaultParallelism
        return rows.select(*self.schema.names).repartition(
            num_partitions, self.date_column
        )


def exclude_existing_keys(
    rows: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``, using null-safe equality.

    An anti-join shuffles all existing rows, so they are prefiltered with a semi-join if the incoming keys are small
    enough to broadcast. Otherwise the semi-join would still shuffle every existing row, plus the incoming keys.
    """

    def join_on_key(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        right_keys = right.select(*[col(name).alias(f"other_{name}") for name in key])
        return left.join(
            right_keys,
            [col(name).eqNullSafe(col(f"other_{name}")) for name in key],
            how,
        )

    if _fits_broadcast(rows.select(*key)):
        existing_df = join_on_key(existing_df, rows, "left_semi")
    return join_on_key(rows, existing_df, "left_anti")


def _fits_broadcast(rows: DataFrame) -> bool:
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


@dataclass(frozen=True)
class UpsertTable:
    """A date-partitioned table that upserts each numbered load exactly once.

    ``merge`` reduces the union of existing and incoming rows to one row per key. Merged partitions are
    staged before they overwrite the existing ones. If a run fails during the overwrite, the next run
    completes it from the staged data, so a load is never applied twice to the same partition.
    """

    table: DatedTable
    merge: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self.table.read()

    def has_applied(self, load: int) -> bool:
        """Return whether a load has been committed."""
        return (self._applied / f"{load}.json").exists()

    def last_load(self) -> tuple[int, dict[str, Any]]:
        """Return the last committed load and its metadata, or ``(0, {})``. Loads must be consecutive from 1."""
        self._install_staged()
        load = find_last_consecutive(self.has_applied)
        return load, self._applied.read_record(f"{load}.json") if load else {}

    def apply(self, load: int, rows: DataFrame, **notes: Any) -> bool:
        """Upsert a load into the affected date partitions. Return False if it was already applied."""
        self._install_staged()
        if self.has_applied(load):
            return False
        with self.table.offering(rows) as (incoming_df, dates):
            record = {**notes, "load": load, "dates": sorted(map(str, dates))}
            if not dates:
                self._applied.write_record(f"{load}.json", record)
                return True
            self._staged.write_table(
                self.merge(self.table.read_dates(dates).unionByName(incoming_df))
            )
        self._staged.write_record("_load.json", record)
        self._install_staged()
        return True

    def _install_staged(self) -> None:
        if not (self._staged / "_load.json").exists():
            return
        record = self._staged.read_record("_load.json")
        if not self.has_applied(record["load"]):
            staged_df = self._staged.read_table(self.table.schema)
            self.table.replace_dates(
                staged_df, map(date.fromisoformat, record["dates"])
            )
            self._applied.write_record(f"{record['load']}.json", record)

    @property
    def _staged(self) -> Location:
        return self.table.location / "_loads" / "staged"

    @property
    def _applied(self) -> Location:
        return self.table.location / "_loads" / "applied"
