"""Row-for-row copies of both raw logs, partitioned by received date and event date."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from footfall.functions.periods import to_event_date, filter_by_received_time
from footfall.session import run_concurrently, session_settings
from footfall.sinks.dated import PARALLEL_WRITE_SETTINGS, DatedTable
from footfall.sinks.files import Journal, Location
from footfall.sources.activity import combine_activity
from footfall.sources.arrivals import get_uncopied_rows
from footfall.sources.tables import FEED_ACTIONS, MESSAGE_ACTIONS, InputTable


@dataclass(frozen=True)
class LogStore:
    """A data directory that any job can read with date partition pruning.

    The store is append-only. Each row carries the number of the ``run`` that added it, and a journal records how
    many rows each run appended to each log.
    """

    location: Location

    def take_in(
        self, logs: Mapping[InputTable, DataFrame], before: date | None = None
    ) -> None:
        """Append rows that are not yet stored, optionally only those received before ``before``.

        An interrupted previous run is completed first.
        """
        last_run = self._journal.last()
        if last_run and "added" not in last_run:
            last_run = self._complete(last_run, logs, was_stopped=True)
        run = {
            "run": last_run.get("run", 0) + 1,
            "latest": last_run.get("latest", {}),
            "before": _format_timestamp(before),
        }
        self._journal.append(run)
        self._complete(run, logs, was_stopped=False)

    def read(self) -> DataFrame:
        """Return all stored rows as an activity table, including both date columns and ``run``."""
        return combine_activity(
            self._table(FEED_ACTIONS).read(), self._table(MESSAGE_ACTIONS).read()
        )

    def _complete(
        self,
        run: dict[str, Any],
        logs: Mapping[InputTable, DataFrame],
        was_stopped: bool,
    ) -> dict[str, Any]:
        def append_new_rows(log: InputTable) -> tuple[int, datetime | None]:
            watermark = _parse_timestamp(run["latest"].get(log.name))
            incoming_df = filter_by_received_time(
                logs[log], watermark, _parse_timestamp(run["before"])
            ).select(*log.schema.names)
            stored_df = self._stored_since(log, watermark).select(*log.schema.names)
            # An interrupted run may have written any subset of its rows, so recovery has to compare all of them.
            new_df = (
                incoming_df.exceptAll(stored_df)
                if was_stopped
                else get_uncopied_rows(incoming_df, stored_df, watermark)
            )
            metadata_cols = {
                "run": lit(run["run"]),
                "received_date": to_event_date("received_at"),
                "event_date": to_event_date(),
            }
            self._table(log).append(new_df.withColumns(metadata_cols))
            agg_exprs = count_if(col("run") == run["run"]), F.max("received_at")
            return self._stored_since(log, watermark).agg(*agg_exprs).first()

        with session_settings(self.location.spark, PARALLEL_WRITE_SETTINGS):
            results = dict(
                zip(logs, run_concurrently(self.location.spark, append_new_rows, logs))
            )
        record = {
            "run": run["run"],
            "added": {
                log.name: added_count for log, (added_count, _) in results.items()
            },
            "latest": {
                log.name: _format_timestamp(watermark)
                for log, (_, watermark) in results.items()
            },
        }
        self._journal.append(record)
        return record

    def _stored_since(self, log: InputTable, watermark: datetime | None) -> DataFrame:
        """Read the stored rows received at or after ``watermark``, without listing files in earlier partitions."""
        table = self._table(log)
        by_received_date = DatedTable(table.location, table.schema, "received_date")
        partition_dates = [
            day
            for day in by_received_date.dates()
            if watermark is None or (day and day >= watermark.date())
        ]
        return filter_by_received_time(
            by_received_date.read_dates(partition_dates), watermark, None
        )

    def _table(self, log: InputTable) -> DatedTable:
        schema = StructType(
            [
                *log.schema,
                *StructType.fromDDL("run int, received_date date, event_date date"),
            ]
        )
        table_location = Location(self.location.spark, log.path_in(self.location.path))
        return DatedTable(
            table_location, schema, "event_date", outer_columns=("received_date",)
        )

    @property
    def _journal(self) -> Journal:
        return Journal(self.location / "_runs")


def _format_timestamp(timestamp: date | None) -> str | None:
    return timestamp and timestamp.isoformat()


def _parse_timestamp(value: str | None) -> datetime | None:
    return value and datetime.fromisoformat(value)
