"""Data quality jobs that assess the reliability of the report's metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.defaults import REPORT_DATE
from footfall.operators import quality
from footfall.sources.activity import read_activity


def log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows with missing IDs, clock errors, anomalous profiles, late arrival or duplicate delivery."""
    return quality.audit_log_quality(read_activity(spark, data_dir))


def category_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channel, OS and location values with inconsistent spellings, and suggest a canonical one."""
    return quality.category_spelling_audit(read_activity(spark, data_dir))


def automated_accounts(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return likely bots, whose activity is too fast or too sustained for a human, with their share of all actions."""
    return quality.automated_accounts(read_activity(spark, data_dir), report_date)


def weekly_action_inflation(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compare reported weekly actions with the counts after excluding duplicates, missing IDs and automated accounts."""
    return quality.compute_weekly_action_inflation(
        read_activity(spark, data_dir), report_date
    )
