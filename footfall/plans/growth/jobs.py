"""Jobs for growth accounting, segment transitions, service adoption and channel attribution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.defaults import REPORT_DATE
from footfall.operators import growth
from footfall.sources.activity import read_activity


def weekly_growth_accounting(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Split weekly active users into new, retained and returning, and count churned users."""
    return growth.weekly_growth_accounting(read_activity(spark, data_dir), report_date)


def weekly_segment_transitions(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute week-over-week user transitions between segments: feed only, messenger only, both and inactive."""
    return growth.weekly_segment_transitions(
        read_activity(spark, data_dir), report_date
    )


def cross_service_adoption(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Measure how many users who start in one service adopt the other, and their time to adoption."""
    return growth.cross_service_adoption(read_activity(spark, data_dir), report_date)


def channel_attribution(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Attribute multi-channel users to channels using first-touch, last-touch and linear attribution."""
    return growth.channel_attribution(read_activity(spark, data_dir), report_date)
