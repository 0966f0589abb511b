"""Approximation jobs that trade a small, known error for a much lower compute cost."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.defaults import REPORT_DATE
from footfall.functions.periods import get_week_start
from footfall.operators import sampling, sketches
from footfall.sinks.files import Location, write_tables
from footfall.sinks.scratch import resolve_output_dir
from footfall.sinks.snapshots import Snapshots
from footfall.sources.activity import combine_activity, read_activity
from footfall.sources.arrivals import Position, get_arrivals_since
from footfall.sources.tables import FEED_ACTIONS, MESSAGE_ACTIONS


def approx_weekly_reach(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Estimate distinct users and posts per complete week and country, for dashboards."""
    return sketches.estimate_weekly_reach(read_activity(spark, data_dir), report_date)


def approx_rolling_active_users(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Store daily audience sketches per channel, and estimate rolling active users from the sketches alone."""
    location = resolve_output_dir(spark, output_dir) / "daily_audiences"
    audiences = _update_stored_audiences(
        location, sketches.daily_audiences, read_activity(spark, data_dir)
    )
    return sketches.estimate_rolling_audiences(
        audiences.filter(col("event_date") < report_date)
    )


def approx_audience_overlap(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Store weekly audience sketches per service, and estimate their pairwise overlaps."""
    location = resolve_output_dir(spark, output_dir) / "weekly_audiences"
    audiences = _update_stored_audiences(
        location, sketches.weekly_audiences, read_activity(spark, data_dir)
    )
    return sketches.estimate_audience_overlaps(
        audiences.filter(col("event_week") < get_week_start(report_date))
    )


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per service and OS, to decide how long the report should wait for late data."""
    return sketches.estimate_arrival_delay_quantiles(read_activity(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, posts and cities that account for at least 1% of the feed log, without counting every value."""
    return sketches.estimate_heavy_hitters(FEED_ACTIONS.read_in(spark, data_dir))


def user_panel_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
) -> DataFrame:
    """Write both logs for a deterministic sample of users (10% by default), and return the sampled users.

    The sample is meant for prototyping metrics: pass the ``user_panel`` output directory to a job as its ``data_dir``.
    """
    panel_dir = (resolve_output_dir(spark, output_dir) / "user_panel").path
    if panel_dir == data_dir.rstrip("/"):
        raise ValueError("a panel cannot replace the logs that it is drawn from")
    samples_by_location = {
        Location(spark, log.path_in(panel_dir)): sampling.user_panel(
            log.read_in(spark, data_dir), fraction
        )
        for log in (FEED_ACTIONS, MESSAGE_ACTIONS)
    }
    return sampling.summarise_panel_users(
        combine_activity(*write_tables(samples_by_location)), fraction
    )


def like_rate_bootstrap(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each channel's weekly like rate, clustering actions by user."""
    return sampling.bootstrap_like_rate(
        FEED_ACTIONS.read_in(spark, data_dir), report_date
    )


def _update_stored_audiences(
    location: Location,
    build_sketches: Callable[[DataFrame, date], DataFrame],
    activity: DataFrame,
) -> DataFrame:
    """Merge rows that arrived since the last run into the stored audience sketches, and return them for all dates."""
    snapshots = Snapshots(location)
    snapshot = snapshots.current()
    arrivals = get_arrivals_since(
        activity, Position.from_record(snapshot and snapshot.notes["position"])
    )
    if arrivals.has_rows or not snapshot:
        audiences = build_sketches(arrivals.rows, date.max)
        if snapshot:
            audiences = sketches.merge_audience_sketches(
                audiences.unionByName(snapshot.tables["audiences"])
            )
        snapshots.publish(
            {"audiences": audiences}, position=arrivals.position.to_record()
        )
    return snapshots.current().tables["audiences"]
