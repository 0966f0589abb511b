"""Cohort retention as defined by the daily report.

This differs from standard retention in :mod:`footfall.operators.cohorts` in two ways. A user's cohort is
their first active date *within the window*, so existing users inflate the earliest cohorts. A user who is
active in both services on the same day also counts twice, so a rate can exceed 1.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    explode_outer,
    first,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    sequence,
    shiftright,
    transform,
    try_divide,
)

from footfall.defaults import CHANNELS, RETENTION_DAYS
from footfall.functions.aggregates import indicator
from footfall.functions.bitsets import bitset_agg, bitset_members
from footfall.functions.events import has_user_id, is_message_event
from footfall.functions.labels import date_label
from footfall.functions.periods import DateRange, filter_by_event_date


def get_retention_window(as_of: date, lookback_days: int = RETENTION_DAYS) -> DateRange:
    """Return the date range covering the day before ``as_of`` and the ``lookback_days`` days before that."""
    return DateRange.preceding(as_of, lookback_days + 1)


def visits(
    activity: DataFrame, date_range: DateRange, sources: Sequence[str]
) -> DataFrame:
    """Return ``source, user_id, visit`` for each eligible row. A visit is an active day in one service.

    Visits are indexed from 0, with two indices per day, so that a user's visits can be stored in a bitset.
    """
    visit_index = date_range.offset_of() * 2 + indicator(is_message_event())
    is_eligible = has_user_id() & col("source").isin(list(sources))
    return (
        filter_by_event_date(activity, date_range)
        .filter(is_eligible)
        .select("source", "user_id", visit_index.alias("visit"))
    )


def visit_day_offsets(visit_bitset: Column, date_range: DateRange) -> Column:
    """Decode a visit bitset into ascending zero-based day offsets. A day active in both services appears twice."""
    return transform(
        bitset_members(visit_bitset, 2 * len(date_range)),
        lambda visit_index: shiftright(visit_index, 1),
    )


def explode_cohort_visits(users_df: DataFrame, date_range: DateRange) -> DataFrame:
    """Explode ``days`` from :func:`visit_day_offsets` into one row per visit, with ``start_date`` and ``n_days``."""
    start_offset = get("days", 0)
    return (
        users_df.withColumn("day", explode_outer("days"))
        .withColumns(
            {
                "start_date": date_range.date_at(start_offset),
                "n_days": (col("day") - start_offset).cast("long"),
            }
        )
        .drop("days", "day")
    )


def with_retention_rates(
    counts_df: DataFrame, cohort_keys: Sequence[str] = ("source", "start_date")
) -> DataFrame:
    """Add each cohort's day-0 ``users`` as ``first_cohort``, and the retention rate relative to it as ``rr``."""
    cohort_window = Window.partitionBy(*cohort_keys).orderBy("n_days")
    return counts_df.withColumn(
        "first_cohort", first("users").over(cohort_window)
    ).withColumn("rr", try_divide("users", "first_cohort"))


def cohort_retention(
    activity: DataFrame,
    as_of: date,
    sources: Sequence[str] = CHANNELS,
    lookback_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Compute the ratio of day-N to day-0 activity per channel and daily cohort. Inactive days are omitted."""
    date_range = get_retention_window(as_of, lookback_days)
    counts_df = (
        explode_cohort_visits(
            _collect_visit_days_by_user(activity, date_range, sources), date_range
        )
        .groupBy("source", "start_date", "n_days")
        .agg(count("*").alias("users"))
    )
    return with_retention_rates(counts_df).orderBy("source", "start_date", "n_days")


def retention_matrix(
    retention_df: DataFrame, lookback_days: int = RETENTION_DAYS
) -> DataFrame:
    """Pivot retention rates to one row per cohort, with columns ``d0``, ``d1``, etc. Inactive days are null."""
    return (
        retention_df.withColumn("day", concat(lit("d"), "n_days"))
        .groupBy(
            "source", "start_date", date_label(col("start_date")).alias("cohort_label")
        )
        .pivot("day", [f"d{n}" for n in range(lookback_days + 1)])
        .agg(F.max("rr"))
        .orderBy("source", "start_date")
    )


def backfill_retention(
    activity: DataFrame,
    report_dates: DateRange,
    sources: Sequence[str] = CHANNELS,
    lookback_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Compute the retention triangle for every report date in a range, in a single pass over the logs.

    An active day is a user's cohort start in exactly those windows that contain it and begin after their
    previous active day. Users are first counted by start day and by the gap since that previous day. Only
    these counts, whose cardinality is bounded by the date range, are then exploded across report dates.
    """
    window_days = lookback_days + 1
    scan_range = DateRange.preceding(
        report_dates.last, len(report_dates) + lookback_days
    )
    start_offset = col("start")
    gap_days = col("pause")
    cohort_starts_df = (
        _collect_visit_days_by_user(activity, scan_range, sources)
        .select("source", "days", posexplode_outer("days").alias("index", "start"))
        .withColumn(
            "pause",
            least(start_offset - get("days", col("index") - 1), lit(window_days)),
        )
        .filter(gap_days > 0)
    )
    counts_df = (
        cohort_starts_df.withColumn(
            "day", explode(F.slice("days", col("index") + 1, 2 * window_days))
        )
        .withColumn("n_days", col("day") - start_offset)
        .filter(col("n_days") < window_days)
        .groupBy("source", "start", "pause", "n_days")
        .agg(count("*").alias("users"))
    )
    first_report_offset = start_offset + greatest(
        col("n_days") + 1, window_days + 1 - gap_days
    )
    report_counts_df = (
        counts_df.withColumn(
            "report_date",
            explode(
                sequence(
                    scan_range.date_at(first_report_offset),
                    scan_range.date_at(start_offset + window_days),
                )
            ),
        )
        .filter(report_dates.covers("report_date"))
        .groupBy(
            "report_date",
            "source",
            scan_range.date_at(start_offset).alias("start_date"),
            col("n_days").cast("long"),
        )
        .agg(F.sum("users").alias("users"))
    )
    return with_retention_rates(
        report_counts_df, ("report_date", "source", "start_date")
    ).drop("first_cohort")


def _collect_visit_days_by_user(
    activity: DataFrame, date_range: DateRange, sources: Sequence[str]
) -> DataFrame:
    return (
        visits(activity, date_range, sources)
        .groupBy("source", "user_id")
        .agg(bitset_agg(col("visit"), 2 * len(date_range)).alias("visits"))
        .select("source", visit_day_offsets(col("visits"), date_range).alias("days"))
    )
