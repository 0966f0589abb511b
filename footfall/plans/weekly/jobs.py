"""Jobs that aggregate over the complete weeks before the report date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.defaults import REPORT_DATE
from footfall.operators import weekly
from footfall.sinks.dated import write_report_partition
from footfall.sources.activity import read_activity


def weekly_new_users(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write weekly new user counts per acquisition channel."""
    report_df = weekly.weekly_new_users(read_activity(spark, data_dir), report_date)
    return write_report_partition(
        report_df, output_dir, "weekly_new_users", report_date
    ).orderBy("reg_week", "source")


def weekly_engagement(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write weekly counts of app-wide actions and of distinct posts interacted with."""
    report_df = weekly.weekly_engagement(read_activity(spark, data_dir), report_date)
    return write_report_partition(
        report_df, output_dir, "weekly_engagement", report_date
    ).orderBy("event_week")


def weekly_actions(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count actions per week, without the cost of a distinct count."""
    return weekly.weekly_actions(read_activity(spark, data_dir), report_date)


def weekly_posts(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count the distinct feed posts interacted with per week."""
    return weekly.weekly_posts(read_activity(spark, data_dir), report_date)


def weekly_action_mix(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Break down weekly actions into views, likes and messages, to show which type drives the total."""
    return weekly.weekly_action_mix(read_activity(spark, data_dir), report_date)


def weekly_activity_distribution(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Measure how unevenly each week's actions are distributed across users."""
    return weekly.weekly_activity_distribution(
        read_activity(spark, data_dir), report_date
    )


def weekly_change_drivers(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Break down the latest week-over-week change in actions by service, channel and demographic category."""
    return weekly.compute_weekly_change_drivers(
        read_activity(spark, data_dir), report_date
    )


def weekly_restatements(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Show how late-arriving rows changed each week's metrics after they were first reported."""
    return weekly.weekly_restatements(read_activity(spark, data_dir), report_date)
