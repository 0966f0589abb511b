"""Jobs that publish the full daily report."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.defaults import (
    AGE_BIN_EDGES,
    CHANNELS,
    REPORT_DATE,
    REPORT_HOUR,
    RETENTION_DAYS,
    TOP_N,
)
from footfall.plans.report.publishing import ReportState, run_daily_report, write_report
from footfall.plans.report.sections import (
    DEFAULT_SETTINGS,
    ReportSettings,
    shared_facts,
)
from footfall.plans.report.store import ReportStore
from footfall.session import run_concurrently
from footfall.sinks.dated import write_report_partition
from footfall.sinks.scratch import resolve_output_dir
from footfall.sources.activity import read_activity
from footfall.sources.tables import FEED_ACTIONS, MESSAGE_ACTIONS


def daily_report(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
    channels: Sequence[str] = CHANNELS,
    lookback_days: int = RETENTION_DAYS,
    top_n: int = TOP_N,
    age_edges: Sequence[int] = AGE_BIN_EDGES,
) -> DataFrame:
    """Publish the audience, demographics, new user, retention and engagement sections, and return all metrics."""
    log_paths = FEED_ACTIONS.path_in(data_dir), MESSAGE_ACTIONS.path_in(data_dir)
    settings = ReportSettings(channels, lookback_days, top_n, age_edges)
    return run_daily_report(
        spark,
        *log_paths,
        resolve_output_dir(spark, output_dir).path,
        report_date,
        settings=settings
    )


def configured_report(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
    channels: Sequence[str] = ("organic", "referral", "ads"),
    lookback_days: int = 60,
    top_n: int = 25,
    age_edges: Sequence[int] = (18, 25, 35, 50),
) -> DataFrame:
    """Publish an extended report, with referrals and two months of retention, reading the logs by table name.

    Logs in a data directory are first registered as temporary views.
    """
    settings = ReportSettings(channels, lookback_days, top_n, age_edges)
    with FEED_ACTIONS.named(spark, data_dir) as feed_table, MESSAGE_ACTIONS.named(
        spark, data_dir
    ) as messages_table:
        output_path = resolve_output_dir(spark, output_dir).path
        return run_daily_report(
            spark,
            feed_table,
            messages_table,
            output_path,
            report_date,
            settings=settings,
        )


def report_chart_labels(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the report's chart data points with their display labels, for use in any plotting tool."""
    with shared_facts(
        read_activity(spark, data_dir), DEFAULT_SETTINGS.horizon(report_date)
    ) as facts:
        return write_report_partition(
            facts.charts(report_date), output_dir, "report_chart_labels", report_date
        )


def daily_report_restart(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
    stop_after: int = 3,
) -> DataFrame:
    """Simulate recovery from an interrupted report, and return which run published each stored section.

    The first run publishes the report for two days earlier. The second commits ``stop_after`` sections
    for ``report_date`` and stops during the next, leaving uncommitted files. The third resumes.
    """
    activity = read_activity(spark, data_dir)
    store = ReportStore(resolve_output_dir(spark, output_dir))
    earlier_date = report_date - timedelta(days=2)
    with shared_facts(activity, DEFAULT_SETTINGS.horizon(earlier_date)) as facts:
        write_report(facts.sections(earlier_date), store, earlier_date)

        sections = facts.sections(report_date)
        run_id = store.begin(report_date)
        run_concurrently(
            spark,
            lambda section: store.write_draft(section, run_id),
            sections[: stop_after + 1],
        )
        for section in sections[:stop_after]:
            store.record(report_date, section, run_id)

        write_report(sections, store, report_date, resume=True)
    return store.contents(earlier_date).unionByName(store.contents(report_date))


def daily_report_incremental(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
    previous_run: datetime | None = None,
    received_before: datetime | None = None,
    channels: Sequence[str] = CHANNELS,
    lookback_days: int = RETENTION_DAYS,
    top_n: int = TOP_N,
    age_edges: Sequence[int] = AGE_BIN_EDGES,
) -> DataFrame:
    """Publish the daily report incrementally from saved state and newly received rows, and return all metrics.

    State that is missing or older than ``previous_run`` (default: the report hour three days earlier) is
    first advanced to that time. Each log must be appended in arrival order. While a load is writing files
    out of order, set ``received_before`` to a timestamp up to which the logs are complete.
    """
    activity = read_activity(spark, data_dir)
    output_location = resolve_output_dir(spark, output_dir)
    settings = ReportSettings(channels, lookback_days, top_n, age_edges)
    state = ReportState(output_location / "_state", settings)
    store = ReportStore(output_location)
    previous_run = previous_run or datetime.combine(
        report_date - timedelta(days=3), time(REPORT_HOUR)
    )

    state.advance(activity, min(previous_run.date(), report_date), previous_run)
    state.advance(activity, report_date, received_before)
    write_report(state.sections(report_date), store, report_date)
    return store.figures(report_date)
