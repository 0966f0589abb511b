"""Jobs that count the users of the feed, the messenger and both."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.defaults import LAUNCH_DATE, REPORT_DATE
from footfall.functions.periods import DateRange
from footfall.operators import audience
from footfall.sinks.dated import DatePartitionedAggregates, write_report_partition
from footfall.sinks.scratch import resolve_output_dir
from footfall.sources.activity import read_activity
from footfall.sources.tables import REPORT_RUNS

FIRST_REPORT_DATE = LAUNCH_DATE + timedelta(days=1)

_REPORT_HISTORY_SCHEMA = (
    "report_date date, run_id bigint, both_services bigint, only_feed bigint, only_messages bigint, "
    "all_users bigint, max_date date"
)


def audience_overlap(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count users of both services, the feed only and the messenger only, through the day before ``report_date``."""
    return audience.audience_overlap(read_activity(spark, data_dir), report_date)


def audience_summary(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the segment sizes with their shares, their labels and the text of the daily message."""
    summary_df = audience.audience_summary(
        audience_overlap(spark, data_dir, report_date)
    )
    return write_report_partition(
        summary_df, output_dir, "audience_summary", report_date
    )


def user_service_segments(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """List every user with their service segment, for targeting a segment or auditing its size."""
    return audience.segment_users_by_service(
        read_activity(spark, data_dir), report_date
    )


def audience_backfill(
    spark: SparkSession,
    data_dir: str,
    first_date: date = FIRST_REPORT_DATE,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill segment sizes from the current logs, overwriting ``first_date`` through ``report_date``."""
    report_dates = DateRange(first_date, report_date)
    segment_counts_df = audience.backfill_audience(
        read_activity(spark, data_dir), report_dates
    )
    table = DatePartitionedAggregates(
        resolve_output_dir(spark, output_dir) / "audience_history",
        segment_counts_df.schema,
        "report_date",
    )
    table.overwrite_dates(segment_counts_df)
    return table.read().filter(report_dates.covers("report_date"))


def scheduled_report_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconstruct the audience metrics as published from the run history, excluding late-arriving rows.

    Each report date uses its latest successful run, and dates without one are omitted. Writes are incremental:
    only dates whose run is not already stored are written.
    """
    table = DatePartitionedAggregates(
        resolve_output_dir(spark, output_dir) / "audience_as_published",
        StructType.fromDDL(_REPORT_HISTORY_SCHEMA),
        "report_date",
    )
    new_runs_df = audience.get_latest_successful_runs(
        REPORT_RUNS.read_in(spark, data_dir)
    ).join(table.read(), "run_id", "left_anti")
    table.overwrite_dates(
        audience.audience_as_published(read_activity(spark, data_dir), new_runs_df)
    )
    return table.read()
