"""Command-line interface: one subcommand per job, plus ``report`` for scheduled runs and ``live`` for streaming."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from footfall.catalog import Job, discover_jobs
from footfall.defaults import AGE_BIN_EDGES, CHANNELS, RETENTION_DAYS, TOP_N
from footfall.plans.report.publishing import (
    DEFAULT_RETRY_POLICY,
    RetryPolicy,
    run_daily_report,
)
from footfall.plans.report.sections import ReportSettings
from footfall.session import build_session
from footfall.sinks.files import Location
from footfall.streaming import ingest, monitors, report, sessions
from footfall.streaming.replay import BATCH_BYTES, read_inbox_streams

LIVE_TABLES = {
    "landing": ingest.LiveLanding,
    "events": ingest.LiveDistinctEvents,
    "audience": report.LiveAudienceOverlap,
    "new_users": report.LiveWeeklyNewUsers,
    "engagement": report.LiveWeeklyEngagement,
    "retention": report.LiveCohortRetention,
    "active_users": monitors.LiveActiveUsers,
    "conversion": monitors.LiveViewConversion,
    "sessions": sessions.LiveSessions,
}

_TYPE_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Job] | None = None
) -> None:
    """Run a command, then show the first rows of its result or write the full result to Parquet."""
    options = vars(build_parser(commands).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)

    job, master, output_path, num_rows = (
        options.pop(name) for name in ("run", "master", "save_to", "show")
    )
    result = job(build_session(master), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=60)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser for the given jobs (default: all that read the logs). Job parameters become CLI options."""
    parser = argparse.ArgumentParser(
        prog="footfall", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    jobs = jobs or {"report": run_report, "live": run_live_table, **discover_jobs()}
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(run=job)
        _add_job_options(job, subparser)
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names one"
        )
        subparser.add_argument(
            "--save-to", help="a new folder in which to save the result as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows to print otherwise"
        )
    return parser


def run_report(
    spark: SparkSession,
    feed: str,
    messages: str,
    output_dir: str,
    report_date: date,
    resume: bool = False,
    retries: int = DEFAULT_RETRY_POLICY.count,
    retry_seconds: float = DEFAULT_RETRY_POLICY.pause.total_seconds(),
    channels: Sequence[str] = CHANNELS,
    lookback_days: int = RETENTION_DAYS,
    top_n: int = TOP_N,
    age_edges: Sequence[int] = AGE_BIN_EDGES,
) -> DataFrame:
    """Publish the daily report from two logs, each a path or table:<name>, or resume an interrupted run."""
    retry_policy = RetryPolicy(retries, timedelta(seconds=retry_seconds))
    settings = ReportSettings(channels, lookback_days, top_n, age_edges)
    return run_daily_report(
        spark, feed, messages, output_dir, report_date, resume, retry_policy, settings
    )


def run_live_table(
    spark: SparkSession,
    table: typing.Literal[tuple(LIVE_TABLES)],
    inbox: str,
    output_dir: str,
    every: str | None = None,
    report_date: date | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update a live table from the files in an inbox, either once or on a trigger interval such as '1 minute'.

    Only the retention table takes a report date. A micro-batch reads up to ``batch_bytes`` per input, oldest first.
    """
    if (table == "retention") != (report_date is not None):
        raise SystemExit(
            "--report-date goes with --table retention, and with no other table"
        )
    table_kwargs = {"report_date": report_date} if report_date else {}
    live_table = LIVE_TABLES[table](
        Location(spark, output_dir) / f"live_{table}", **table_kwargs
    )
    streams = read_inbox_streams(
        live_table, Location(spark, inbox), maxBytesPerTrigger=str(batch_bytes)
    )
    if every:
        live_table.start(*streams, every=every)
        spark.streams.awaitAnyTermination()
    else:
        live_table.catch_up(*streams)
    return live_table.read()


def _add_job_options(job: Job, parser: argparse.ArgumentParser) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        # Require these, or a scheduled run would keep publishing the default date or write to an unknown directory.
        must_be_set = parameter.name == "output_dir" or (
            parameter.name == "report_date" and bool(parameter.default)
        )
        required = parameter.default is parameter.empty or must_be_set
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=argparse.SUPPRESS,
            help=(
                None
                if required or not parameter.default
                else f"default: {_format_default(parameter.default)}"
            ),
            **_get_argument_kwargs(parameter.annotation),
        )


def _get_argument_kwargs(annotation: Any) -> dict[str, Any]:
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is types.UnionType:
        return _get_argument_kwargs(type_args[0])
    if origin is Sequence:
        return {"nargs": "+", **_get_argument_kwargs(type_args[0])}
    if origin is typing.Literal:
        return {"choices": type_args}
    return (
        {"action": "store_true"}
        if annotation is bool
        else {"type": _TYPE_PARSERS.get(annotation, annotation)}
    )


def _format_default(default: Any) -> str:
    return " ".join(map(str, default)) if isinstance(default, tuple) else str(default)
