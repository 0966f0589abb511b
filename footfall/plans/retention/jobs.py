"""Jobs for the report's retention metrics. Cohorts are defined by a user's first active day in a rolling window."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.defaults import CHANNELS, REPORT_DATE, RETENTION_DAYS
from footfall.functions.periods import DateRange
from footfall.operators import retention
from footfall.sinks.dated import DatePartitionedAggregates, report_partition_location
from footfall.sinks.scratch import resolve_output_dir
from footfall.sources.activity import read_activity


def cohort_retention(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    channels: Sequence[str] = CHANNELS,
    lookback_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Compute day-N retention rates for each channel's daily cohorts, with the underlying user counts."""
    return retention.cohort_retention(
        read_activity(spark, data_dir), report_date, channels, lookback_days
    )


def retention_matrix(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    channels: Sequence[str] = CHANNELS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the cohort-by-day retention matrix, partitioned by channel under the report date."""
    matrix = retention.retention_matrix(
        cohort_retention(spark, data_dir, report_date, channels)
    )
    partition_dir = report_partition_location(
        resolve_output_dir(spark, output_dir), "retention_matrix", report_date
    )
    return partition_dir.write_table(matrix, partition_by=["source"]).orderBy(
        "source", "start_date"
    )


def retention_backfill(
    spark: SparkSession,
    data_dir: str,
    first_date: date | None = None,
    report_date: date = REPORT_DATE,
    channels: Sequence[str] = CHANNELS,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the retention triangle for each report date from ``first_date`` (default: the start of the month)."""
    date_range = DateRange(first_date or report_date.replace(day=1), report_date)
    retention_history = retention.backfill_retention(
        read_activity(spark, data_dir), date_range, channels
    )
    table = DatePartitionedAggregates(
        resolve_output_dir(spark, output_dir) / "retention_history",
        retention_history.schema,
        "report_date",
    )
    table.replace_dates(retention_history, date_range)
    return table.read().filter(date_range.covers("report_date"))
