"""Jobs that compute active user, usage frequency and session metrics.

Daily series run from ``first_date`` through the day before the report date.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.defaults import LAUNCH_DATE, REPORT_DATE
from footfall.functions.periods import DateRange
from footfall.operators import active_users, sessions
from footfall.sources.activity import read_activity

# Each hour is compared with a two-week trailing baseline, which is unavailable in the first two weeks after launch.
FIRST_COMPARISON_DATE = LAUNCH_DATE + timedelta(weeks=2)


def rolling_active_users(
    spark: SparkSession,
    data_dir: str,
    first_date: date = LAUNCH_DATE,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness, per service and app-wide."""
    date_range = DateRange.until(first_date, report_date)
    return active_users.rolling_active_users(read_activity(spark, data_dir), date_range)


def daily_metric_changes(
    spark: SparkSession,
    data_dir: str,
    first_date: date = LAUNCH_DATE,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Compute day-over-day and week-over-week changes in the main daily metrics."""
    date_range = DateRange.until(first_date, report_date)
    return active_users.daily_metric_changes(read_activity(spark, data_dir), date_range)


def peak_concurrent_users(
    spark: SparkSession,
    data_dir: str,
    first_date: date = LAUNCH_DATE,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Compute the peak number of concurrent users per day, for capacity planning."""
    date_range = DateRange.until(first_date, report_date)
    return active_users.peak_concurrent_users(
        read_activity(spark, data_dir), date_range
    )


def hourly_activity_anomalies(
    spark: SparkSession,
    data_dir: str,
    first_date: date = FIRST_COMPARISON_DATE,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Flag hours in which a service's active user count is anomalous for the time of day, e.g. during an outage."""
    date_range = DateRange.until(first_date, report_date)
    return active_users.detect_hourly_anomalies(
        read_activity(spark, data_dir), date_range
    )


def active_days_histogram(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Build a histogram of active days per user over the last 28 days, to distinguish habitual from casual use."""
    return active_users.active_days_histogram(
        read_activity(spark, data_dir), report_date
    )


def activity_streaks(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute each user's longest and current streak of active days, and their longest inactivity gap."""
    return active_users.activity_streaks(read_activity(spark, data_dir), report_date)


def user_sessions(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Sessionize each user's activity across both services, splitting on gaps of more than 30 minutes."""
    return sessions.user_sessions(read_activity(spark, data_dir), report_date)


def weekly_session_summary(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Summarise weekly counts and durations of cross-service and single-service sessions."""
    return sessions.summarise_weekly_sessions(
        read_activity(spark, data_dir), report_date
    )


def session_step_flows(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count transitions between views, likes and messages, including session entries and exits."""
    return sessions.session_step_flows(read_activity(spark, data_dir), report_date)
