"""Cohort analysis jobs that use each user's first active date in the full history and count each user once."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.defaults import REPORT_DATE
from footfall.operators import cohorts
from footfall.sources.activity import read_activity


def registration_cohort_retention(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute standard day-N retention: the share of each day's sign-ups that is active N days later."""
    return cohorts.registration_cohort_retention(
        read_activity(spark, data_dir), report_date
    )


def weekly_cohort_value(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute retention and cumulative actions per user for each channel's weekly sign-up cohorts."""
    return cohorts.weekly_cohort_value(read_activity(spark, data_dir), report_date)


def retention_by_segment(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compare day-1, day-7 and day-20 retention by age band, gender, OS and country."""
    return cohorts.retention_by_segment(read_activity(spark, data_dir), report_date)


def early_behaviour_retention(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compare retention by first-week behaviour to help choose an activation target."""
    return cohorts.compute_retention_by_early_behaviour(
        read_activity(spark, data_dir), report_date
    )


def user_survival_curve(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Estimate each channel's survival curve, treating users who have not churned as right-censored."""
    return cohorts.user_survival_curve(read_activity(spark, data_dir), report_date)


def channel_retention_test(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Test whether day-N retention differs significantly between paid and organic users, for each day N."""
    return cohorts.channel_retention_test(read_activity(spark, data_dir), report_date)


def retention_curve_fit(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Fit a decay curve to each channel's first 20 days of retention, and extrapolate to days 30, 60 and 90."""
    return cohorts.fit_retention_curve(read_activity(spark, data_dir), report_date)


def activation_funnel(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count the new users who view, then like, then send a message within their first seven days."""
    return cohorts.activation_funnel(read_activity(spark, data_dir), report_date)
