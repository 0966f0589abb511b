"""Warehouse tables and their load logic."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, lit, when
from pyspark.sql.types import DateType, StringType, StructType

from footfall.functions.aggregates import indicator
from footfall.functions.clock import moment
from footfall.functions.events import FEED, MESSAGES
from footfall.functions.json_fields import PARSER_SETTINGS
from footfall.functions.periods import to_event_date
from footfall.operators.warehouse import (
    count_events_per_date,
    merge_registry_entries,
    summarise_merge,
    merge_user_days,
    build_registry_entries,
    user_days,
)
from footfall.plans.warehouse.seeding import deduplicate_by_date
from footfall.session import run_concurrently, session_settings
from footfall.sinks.dated import DatedTable, UpsertTable
from footfall.sinks.files import Journal, Location
from footfall.sinks.scratch import Scratch
from footfall.sinks.snapshots import Snapshots
from footfall.sources.arrivals import Position, get_arrivals_since
from footfall.sources.landing import STATUS_LOADED, is_loaded, parse_lines
from footfall.sources.tables import EVENT_FIELDS, EVENT_KEY, LANDING_LINES

_DATED_EVENTS_SCHEMA = StructType([LANDING_LINES.schema["service"], *EVENT_FIELDS]).add(
    "event_date", DateType()
)

_LOADED_ROWS_SCHEMA = StructType(
    [
        LANDING_LINES.schema["line_id"],
        *EVENT_FIELDS,
        LANDING_LINES.schema["received_at"],
    ]
).add("event_date", DateType())

_REJECTED_LINES_SCHEMA = (
    StructType([*LANDING_LINES.schema])
    .add("reason", StringType())
    .add("received_date", DateType())
)

_USER_DAYS_SCHEMA = (
    "user_id bigint, service string, event_date date, actions bigint, "
    "first_time timestamp_ntz, last_time timestamp_ntz, last_load int"
)


def materialize_parsed_lines(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Parse lines once and materialize the result for downstream reuse. Only rejected lines keep their payload."""
    with session_settings(lines.sparkSession, PARSER_SETTINGS):
        return scratch.save(
            parse_lines(lines).withColumn("payload", when(~is_loaded(), col("payload")))
        )


@dataclass(frozen=True)
class LandingTables:
    """Target tables for the collector's lines: one per service, partitioned by event date, plus a quarantine table."""

    location: Location

    def load(self, lines: DataFrame, all_new: bool = False) -> None:
        """Parse lines and append each to its target table, skipping any ``line_id`` already stored there.

        Set ``all_new`` to skip the check against stored rows when all lines are known to be new.
        """

        def append(route: tuple[DatedTable, DataFrame]) -> None:
            table, df = route
            if all_new:
                table.append(df)
            else:
                table.append_missing(df, key=["line_id"])

        with Scratch(self.location.spark, "landing") as scratch:
            run_concurrently(
                self.location.spark,
                append,
                self._routes(materialize_parsed_lines(lines, scratch)),
            )

    def read(self) -> DataFrame:
        """Return all stored lines with their service and status. Event fields are populated only for loaded lines."""
        loaded_dfs = [
            table.read().withColumns(
                {"service": lit(service), "status": lit(STATUS_LOADED)}
            )
            for service, table in self._logs.items()
        ]
        rejected_df = self._quarantine.read().withColumnRenamed("reason", "status")
        lines = reduce(DataFrame.unionByName, loaded_dfs).unionByName(
            rejected_df, allowMissingColumns=True
        )
        return lines.select("line_id", "service", "status", *EVENT_FIELDS.names)

    def _routes(self, parsed_df: DataFrame) -> list[tuple[DatedTable, DataFrame]]:
        """Pair each target table with the parsed lines routed to it."""
        loaded_df = parsed_df.filter(is_loaded()).withColumn(
            "event_date", to_event_date()
        )
        rejected_df = parsed_df.filter(~is_loaded()).withColumns(
            {"reason": col("status"), "received_date": to_event_date("received_at")}
        )
        routes = [
            (table, loaded_df.filter(col("service") == service))
            for service, table in self._logs.items()
        ]
        return [*routes, (self._quarantine, rejected_df)]

    @property
    def _logs(self) -> dict[str, DatedTable]:
        return {
            service: DatedTable(
                self.location / f"landed_{service}", _LOADED_ROWS_SCHEMA, "event_date"
            )
            for service in (FEED, MESSAGES)
        }

    @property
    def _quarantine(self) -> DatedTable:
        return DatedTable(
            self.location / "rejected_lines", _REJECTED_LINES_SCHEMA, "received_date"
        )


def event_table(location: Location, schema: StructType) -> DatedTable:
    """Return an events table partitioned by service and event date."""
    return DatedTable(location, schema, "event_date", outer_columns=("service",))


@dataclass(frozen=True)
class MergedEventsTable:
    """Deduplicated events, with stored counts per service and date so that merges can skip unaffected partitions."""

    location: Location

    def is_seeded(self) -> bool:
        """Return whether the initial load has completed."""
        return self._counts.current() is not None

    def seed(self, activity: DataFrame) -> None:
        """Load the initial events from the logs. Safe to retry after a failure."""
        events = deduplicate_by_date(
            activity.select(*EVENT_KEY).withColumn("event_date", to_event_date())
        )
        self._table.append_missing(events, EVENT_KEY, gathered=True)
        self._counts.publish({"events": count_events_per_date(self._table.read())})

    def merge(self, events: DataFrame, deliveries: int = 1) -> DataFrame:
        """Insert new events and summarise the changes per service and date. Only affected partitions are read."""
        counts_before = self._counts.current().tables["events"]
        pending_journal = Journal(self.location / "_uncounted")
        event_counts = events.groupBy(*EVENT_KEY).agg(
            to_event_date().alias("event_date"), count("*").alias("events")
        )
        with self._table.offering(event_counts) as (incoming_df, dates), Scratch(
            self.location.spark, "merge"
        ) as scratch:
            # If a merge fails before updating the counts for its dates, the next merge recounts them.
            affected_dates = sorted(
                {
                    *(str(day or "") for day in dates),
                    *pending_journal.last().get("dates", []),
                }
            )
            pending_journal.append({"dates": affected_dates})
            for _ in range(deliveries):
                self._table.append_unknown(incoming_df, dates, EVENT_KEY)
            affected_df = self._table.read_dates(
                [date.fromisoformat(day) if day else None for day in affected_dates]
            )
            unchanged_counts = counts_before.filter(
                ~concat_ws("", "event_date").isin(affected_dates)
            )
            self._counts.publish(
                {
                    "events": unchanged_counts.unionByName(
                        count_events_per_date(affected_df)
                    )
                }
            )
            pending_journal.append({"dates": []})
            summary = summarise_merge(
                counts_before,
                incoming_df.select(*counts_before.columns),
                self._counts.current().tables["events"],
            )
            return scratch.result(scratch.save(summary))

    @property
    def _table(self) -> DatedTable:
        return event_table(self.location, _DATED_EVENTS_SCHEMA)

    @property
    def _counts(self) -> Snapshots:
        return Snapshots(Location(self.location.spark, f"{self.location.path}_counts"))


def user_days_table(location: Location) -> UpsertTable:
    """Return the upsert table of activity per user, service and date."""
    return UpsertTable(
        DatedTable(location, StructType.fromDDL(_USER_DAYS_SCHEMA), "event_date"),
        merge_user_days,
    )


@dataclass(frozen=True)
class IncrementalUserDays:
    """An incrementally maintained user-days table that stays equivalent to a full rebuild.

    Each commit records its read position in the logs, so it ingests only rows that earlier commits did not. The
    newest rows are reread by the next commit, which retracts their previous contribution.
    """

    location: Location

    def advance(
        self, activity: DataFrame, cutoffs: Sequence[date], before: date | None = None
    ) -> None:
        """Ingest new rows, optionally only those received before ``before``.

        ``cutoffs`` are the start times of loads 2, 3, and so on. They may be added or changed, but not within the
        range of arrival times already ingested.
        """
        table = user_days_table(self.location)
        version, metadata = table.last_load()
        position = Position.from_record(metadata.get("position"))
        if _get_passed_cutoffs(cutoffs, position) != metadata.get("cuts", []):
            raise ValueError(
                f"the stored rows were cut into loads at {metadata['cuts']}, and cannot be cut anew"
            )
        arrivals = get_arrivals_since(activity, position, before)
        if not arrivals.has_rows:
            return
        load_id = sum(
            (indicator(col("received_at") >= moment(cutoff)) for cutoff in cutoffs),
            lit(1),
        )
        newest_df = self._newest(version + 1).write_table(
            user_days(arrivals.newest, load_id)
        )
        retractions_df = (
            self._newest(version)
            .read_table(newest_df.schema)
            .withColumn("actions", -col("actions"))
        )
        delta_df = merge_user_days(
            user_days(arrivals.settled, load_id).union(newest_df).union(retractions_df)
        )
        metadata = {
            "position": arrivals.position.to_record(),
            "cuts": _get_passed_cutoffs(cutoffs, arrivals.position),
        }
        table.apply(version + 1, delta_df.filter(col("actions") != 0), **metadata)

    def read(self) -> DataFrame:
        """Return all stored rows."""
        return user_days_table(self.location).read()

    def _newest(self, version: int) -> Location:
        return self.location / "_loads" / f"newest-{version % 2}"


def _get_passed_cutoffs(cutoffs: Sequence[date], position: Position) -> list[str]:
    return sorted(
        cutoff.isoformat() for cutoff in cutoffs if position.has_passed(cutoff)
    )


@dataclass(frozen=True)
class UserRegistry:
    """One row per user with their first contact and latest profile. Loads are published atomically."""

    location: Location

    def apply(self, activity: DataFrame) -> None:
        """Upsert users from a batch of log rows. Idempotent and independent of batch order."""
        snapshots = Snapshots(self.location)
        entries = build_registry_entries(activity)
        if snapshot := snapshots.current():
            entries = entries.unionByName(snapshot.tables["users"])
        snapshots.publish({"users": merge_registry_entries(entries)})

    def read(self) -> DataFrame:
        """Return the registry as of the last completed load."""
        snapshot = Snapshots(self.location).current()
        if snapshot is None:
            raise LookupError(f"no registry is stored in {self.location.path}")
        return snapshot.tables["users"].drop("last_source")
