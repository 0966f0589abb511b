"""Idempotent jobs that ingest events and maintain the derived tables."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.defaults import REPORT_DATE, REPORT_HOUR
from footfall.functions.periods import split_into_batches
from footfall.operators import warehouse
from footfall.plans.warehouse.erasure import ERASURE_COLUMNS, ErasableStore
from footfall.plans.warehouse.log_store import LogStore
from footfall.plans.warehouse.tables import (
    LandingTables,
    MergedEventsTable,
    IncrementalUserDays,
    UserRegistry,
    event_table,
    materialize_parsed_lines,
)
from footfall.session import session_settings, small_task_settings
from footfall.sinks.scratch import Scratch, resolve_output_dir
from footfall.sources.activity import get_activity_size_bytes, read_activity
from footfall.sources.landing import extract_loaded_events
from footfall.sources.tables import (
    EVENT_KEY,
    FEED_ACTIONS,
    LANDING_LINES,
    MESSAGE_ACTIONS,
)

# History is loaded in three batches by arrival time: up to two weeks ago, the following week, and the remainder.
LOAD_CUTOFFS = (REPORT_DATE - timedelta(weeks=2), REPORT_DATE - timedelta(weeks=1))
EARLIER_RUN_TIMES = tuple(
    datetime.combine(day, time(REPORT_HOUR)) for day in LOAD_CUTOFFS
)


def combined_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both raw logs, tagged by service."""
    return read_activity(spark, data_dir).select(*EVENT_KEY, "received_at")


def load_landing_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the collector's JSON lines into typed log rows and quarantine invalid lines."""
    tables = LandingTables(resolve_output_dir(spark, output_dir))
    tables.load(LANDING_LINES.read_in(spark, data_dir))
    return tables.read()


def merge_landed_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Merge newly landed events into the events table and count the inserts per service and date.

    Only the first run against an output directory reads the logs, to seed the table. The landed events are
    delivered ``deliveries`` times to simulate retries; only the first delivery can insert rows.
    """
    lines = LANDING_LINES.read_in(spark, data_dir)
    table = MergedEventsTable(resolve_output_dir(spark, output_dir) / "merged_events")
    if not table.is_seeded():
        activity = read_activity(spark, data_dir)
        with session_settings(
            spark, small_task_settings(spark, get_activity_size_bytes(spark, data_dir))
        ):
            table.seed(activity)
    size_bytes = table.location.size_in_bytes() + LANDING_LINES.size_in(spark, data_dir)
    with session_settings(spark, small_task_settings(spark, size_bytes)), Scratch(
        spark, "landing"
    ) as scratch:
        return table.merge(
            extract_loaded_events(materialize_parsed_lines(lines, scratch)), deliveries
        )


def deduplicated_activity_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated events partitioned by service and date, and quarantine rows missing a user or timestamp."""
    activity = read_activity(spark, data_dir)
    output_location = resolve_output_dir(spark, output_dir)
    events = warehouse.deduplicate_events(warehouse.filter_valid_rows(activity))
    table = event_table(output_location / "events", events.schema)
    with session_settings(
        spark, small_task_settings(spark, get_activity_size_bytes(spark, data_dir))
    ):
        table.overwrite_dates(events)
    (output_location / "rejected_rows").write_table(
        warehouse.filter_rejected_rows(activity)
    )
    return table.read()


def dated_log_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    earlier_runs: Sequence[datetime] = EARLIER_RUN_TIMES,
    repeats: int = 1,
) -> DataFrame:
    """Store both raw logs partitioned by received date and event date, so that daily jobs can prune old partitions.

    Runs one incremental load up to each of ``earlier_runs``, then one over all rows, which is rerun ``repeats``
    times to simulate retries. Each run appends only rows that are not yet stored. The ``logs`` subdirectory of the
    output can be used as any job's ``data_dir``.
    """
    logs = {
        log: log.read_in(spark, data_dir) for log in (FEED_ACTIONS, MESSAGE_ACTIONS)
    }
    store = LogStore(resolve_output_dir(spark, output_dir) / "logs")
    for cutoff in [*sorted(earlier_runs), *[None] * (1 + repeats)]:
        store.take_in(logs, cutoff)
    return warehouse.summarise_stored_partitions(store.read())


def dormant_user_erasure(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
    idle_days: int = 60,
) -> DataFrame:
    """Erase dormant users from a stored copy of the logs and posts, and return audit row counts.

    Only the first run against an output directory reads the input tables, which are never modified.
    """
    store = ErasableStore(resolve_output_dir(spark, output_dir) / "erasable")
    if not store.is_seeded():
        store.seed({table: table.read_in(spark, data_dir) for table in ERASURE_COLUMNS})
    return store.erase_dormant(report_date - timedelta(days=idle_days))


def user_days_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
    deliveries: Sequence[int] = (1, 2, 2, 3),
) -> DataFrame:
    """Build the daily user activity table incrementally, without reprocessing the log history on each load.

    Loads are applied in the order given by ``deliveries``. A redelivered load, e.g. on retry, is counted only once.
    A later run against the same output directory picks up any new log rows.
    """
    activity = read_activity(spark, data_dir)
    cutoff_by_load = dict(enumerate([*sorted(cutoffs), None], start=1))
    if set(deliveries) != set(cutoff_by_load):
        raise ValueError(
            f"deliveries must name each of the loads {list(cutoff_by_load)}, but are {deliveries}"
        )
    table = IncrementalUserDays(resolve_output_dir(spark, output_dir) / "user_days")
    for load_id in deliveries:
        table.advance(activity, cutoffs, before=cutoff_by_load[load_id])
    return table.read()


def user_registry_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Derive a user table from the logs by upserting each user's first contact and latest profile in batches."""
    registry = UserRegistry(resolve_output_dir(spark, output_dir) / "user_registry")
    for batch_df in split_into_batches(
        read_activity(spark, data_dir), cutoffs
    ).values():
        registry.apply(batch_df)
    return registry.read()


def user_attribute_history(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the version history of each user's channel, OS and location, whose changes cause double counting."""
    history = warehouse.user_attribute_history(
        read_activity(spark, data_dir), report_date
    )
    return (
        resolve_output_dir(spark, output_dir) / "user_attribute_history"
    ).write_table(history)
