"""Daily report execution, either from the full logs or incrementally from saved state."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from functools import partial
from time import sleep
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.report.sections import (
    DEFAULT_SETTINGS,
    ReportFacts,
    ReportSettings,
    Section,
    shared_facts,
)
from footfall.plans.report.store import ReportStore
from footfall.session import run_concurrently, side_by_side
from footfall.sinks.files import Location
from footfall.sinks.scratch import Scratch
from footfall.sinks.snapshots import Snapshot, Snapshots
from footfall.sources.activity import combine_activity
from footfall.sources.arrivals import Position, get_arrivals_since
from footfall.sources.tables import FEED_ACTIONS, MESSAGE_ACTIONS, SHARED_COLUMNS

logger = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed section, and the delay between attempts."""

    count: int = 2
    pause: timedelta = timedelta(minutes=5)

    def run(self, step: Callable[[], Result], description: str) -> Result:
        """Run a step, retrying on failure. If the last attempt fails, its exception is raised."""
        for _ in range(self.count):
            try:
                return step()
            except Exception:
                logger.warning(
                    "%s failed; trying again in %s",
                    description,
                    self.pause,
                    exc_info=True,
                )
                sleep(self.pause.total_seconds())
        return step()


DEFAULT_RETRY_POLICY = RetryPolicy()


def write_report(
    sections: Sequence[Section],
    store: ReportStore,
    report_date: date,
    resume: bool = False,
    retries: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> None:
    """Publish sections in order under their report date. Other dates are never modified.

    By default the date's existing report is overwritten, but only after all new sections are staged, so a
    compute failure leaves the old report intact. With ``resume``, sections already published by the date's
    last run are skipped. Tables are computed concurrently, so that one table's small final stages do not
    leave the cluster idle.
    """
    spark = store.location.spark
    run_id = store.begin(report_date, resume)
    pending_sections = store.due(report_date, sections)
    tables = {section.table: section.table_rows for section in pending_sections}
    is_overwrite = (
        not store.published_by(report_date)
        .keys()
        .isdisjoint(section.position for section in pending_sections)
    )

    def stage_table(table: str) -> None:
        table_sections = [
            section for section in pending_sections if section.table == table
        ]
        with Scratch(spark, "report") as scratch:
            df = (
                scratch.save(tables[table])
                if len(table_sections) > 1
                else tables[table]
            )
            run_concurrently(
                spark,
                lambda section: store.write_draft(
                    replace(section, table_rows=df), run_id
                ),
                table_sections,
            )

    def stage_table_with_retries(table: str) -> None:
        retries.run(partial(stage_table, table), f"computing {table} for {report_date}")

    with side_by_side(spark, stage_table_with_retries, tables) as futures:
        futures_by_table = dict(zip(tables, futures))
        for section in pending_sections:
            for future in (
                futures if is_overwrite else [futures_by_table[section.table]]
            ):
                future.result()
            retries.run(
                partial(store.record, report_date, section, run_id),
                f"publishing {section.name}",
            )
            logger.info(
                "published section %d, %s, for %s",
                section.position,
                section.name,
                report_date,
            )
    store.withdraw_others(report_date, sections)


def run_daily_report(
    spark: SparkSession,
    feed_path: str,
    messages_path: str,
    output_dir: str,
    report_date: date,
    resume: bool = False,
    retries: RetryPolicy = DEFAULT_RETRY_POLICY,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the report for one date from the feed and message logs, and return its stored metrics.

    Each log is given as a path or ``table:<name>``, and is scanned three times: for presence, profiles and posts.
    """
    activity = combine_activity(
        FEED_ACTIONS.narrowed(*SHARED_COLUMNS, "post_id").read(spark, feed_path),
        MESSAGE_ACTIONS.narrowed(*SHARED_COLUMNS).read(spark, messages_path),
    )
    store = ReportStore(Location(spark, output_dir))
    with shared_facts(activity, settings.horizon(report_date)) as facts:
        write_report(
            facts.sections(report_date, settings), store, report_date, resume, retries
        )
    return store.figures(report_date)


@dataclass(frozen=True)
class ReportState:
    """Incremental report state: compacted facts up to a read position, plus the newest raw log rows.

    Both are saved with the position in a single snapshot, so an interruption or rerun cannot double count a row.
    """

    location: Location
    settings: ReportSettings = DEFAULT_SETTINGS

    def advance(
        self,
        activity: DataFrame,
        report_date: date,
        received_before: datetime | None = None,
    ) -> None:
        """Ingest rows received since the last call, retaining the data needed for reports from ``report_date`` on."""
        snapshots = Snapshots(self.location)
        snapshot = snapshots.current()
        arrivals = get_arrivals_since(
            activity,
            Position.from_record(snapshot and snapshot.notes["position"]),
            received_before,
        )
        if snapshot and not arrivals.has_rows:
            return

        horizon = self.settings.horizon(report_date)
        with Scratch(self.location.spark, "arrivals") as scratch:
            if snapshot:
                # Materialise the new rows once: finding them takes a full scan if the logs are not date-partitioned.
                facts = ReportFacts.of(
                    scratch.save(arrivals.settled)
                ) + _facts_from_snapshot(snapshot)
                horizon = max(horizon, date.fromisoformat(snapshot.notes["horizon"]))
            else:
                facts = ReportFacts.of(arrivals.settled)
            tables = {**vars(facts.condensed(horizon)), "newest": arrivals.newest}
            snapshots.publish(
                tables, position=arrivals.position.to_record(), horizon=str(horizon)
            )
        logger.info(
            "saved the report's state for rows received before %s",
            max(arrivals.position.read.values()),
        )

    def sections(self, report_date: date) -> list[Section]:
        """Build the report sections for one date using only the saved state."""
        snapshot = Snapshots(self.location).current()
        if snapshot is None:
            raise LookupError(f"no state is saved in {self.location.path}")
        if self.settings.horizon(report_date) < date.fromisoformat(
            snapshot.notes["horizon"]
        ):
            raise ValueError(
                f"the state has moved past {report_date}; run that report from the logs"
            )
        return (
            _facts_from_snapshot(snapshot) + ReportFacts.of(snapshot.tables["newest"])
        ).sections(report_date, self.settings)


def _facts_from_snapshot(snapshot: Snapshot) -> ReportFacts:
    return ReportFacts(
        **{name: df for name, df in snapshot.tables.items() if name != "newest"}
    )
