"""Daily, hourly and concurrent active user metrics. Time series are zero-filled for periods with no activity."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    element_at,
    explode,
    hour,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from footfall.functions.aggregates import explode_rows, total
from footfall.functions.bitsets import bitset_agg, bitset_count
from footfall.functions.clock import start_of_day, time_bucket_start, span
from footfall.functions.events import (
    FEED,
    MESSAGES,
    SERVICES,
    has_user_id,
    is_feed_event,
    is_message_event,
    is_like,
    is_view,
)
from footfall.functions.periods import (
    DateRange,
    before,
    to_event_date,
    filter_by_event_date,
)

# The length in days of each rolling window.
ROLLING_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def rolling_active_users(activity: DataFrame, dates: DateRange) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness for each service and the whole app.

    On any date, only a user's latest active day matters. Counting active days by how long they remain the
    latest avoids exploding each user's rows into every window they fall in.
    """
    max_window_days = max(ROLLING_WINDOWS.values())
    user_days = (
        filter_by_event_date(activity, dates.extended_back(max_window_days - 1))
        .filter(has_user_id())
        .groupBy("user_id", to_event_date().alias("day"))
        .agg(
            *[
                bool_or(in_scope).alias(scope)
                for scope, in_scope in _scope_conditions().items()
            ]
        )
    )
    later_days_window = (
        Window.partitionBy("user_id")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def days_until_next_active(scope: str) -> Column:
        next_active_day = F.min(when(col(scope), col("day"))).over(later_days_window)
        return when(
            col(scope), least(datediff(next_active_day, "day"), lit(max_window_days))
        )

    user_counts = (
        user_days.withColumns(
            {scope: days_until_next_active(scope) for scope in _scope_conditions()}
        )
        .select(
            "day",
            explode_rows(
                *[
                    {"scope": scope, "days_as_latest": col(scope)}
                    for scope in _scope_conditions()
                ]
            ),
        )
        .filter(col("days_as_latest").isNotNull())
        .groupBy("scope", "day", "days_as_latest")
        .agg(count("*").alias("users"))
        .withColumn("idle_days", explode(sequence(lit(0), col("days_as_latest") - 1)))
        .withColumn("event_date", date_add("day", "idle_days"))
        .filter(dates.covers("event_date"))
    )
    date_spine = _explode_scopes(dates.to_frame(activity.sparkSession, "event_date"))
    return (
        user_counts.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("event_date", "scope")
        .agg(
            *[
                total("users", where=col("idle_days") < n).alias(name)
                for name, n in ROLLING_WINDOWS.items()
            ]
        )
        .withColumn("stickiness", try_divide("dau", "mau"))
    )


def active_days_histogram(
    activity: DataFrame, as_of: date, days: int = 28
) -> DataFrame:
    """Count the users active on exactly N, and on at least N, of the last ``days`` days, for each N and scope."""
    lookback = DateRange.preceding(as_of, days)
    user_bitsets = (
        filter_by_event_date(activity, lookback)
        .filter(has_user_id())
        .withColumn("offset", lookback.offset_of())
        .groupBy("user_id")
        .agg(
            *[
                bitset_agg(when(in_scope, col("offset")), days).alias(scope)
                for scope, in_scope in _scope_conditions().items()
            ]
        )
    )
    active_day_counts = user_bitsets.select(
        "user_id",
        explode_rows(
            *[
                {"scope": scope, "active_days": bitset_count(col(scope))}
                for scope in _scope_conditions()
            ]
        ),
    )
    all_bins = activity.sparkSession.range(1, days + 1, numPartitions=1).select(
        col("id").cast("int").alias("active_days")
    )
    scope_window = Window.partitionBy("scope")
    return (
        active_day_counts.filter(col("active_days") > 0)
        .unionByName(_explode_scopes(all_bins), allowMissingColumns=True)
        .groupBy("scope", "active_days")
        .agg(count("user_id").alias("users"))
        .withColumn(
            "users_at_least",
            F.sum("users").over(scope_window.orderBy(desc("active_days"))),
        )
        .withColumn("share", try_divide("users", F.sum("users").over(scope_window)))
    )


def activity_streaks(activity: DataFrame, as_of: date) -> DataFrame:
    """Summarise each user's streaks of consecutive active days: count, longest, current and longest gap."""
    user_days = (
        activity.filter(has_user_id() & before(as_of))
        .select("user_id", to_event_date().alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    streaks = (
        user_days.withColumn("streak", date_sub("day", row_number().over(user_window)))
        .withColumn("days_away", datediff("day", lag("day").over(user_window)) - 1)
        .groupBy("user_id", "streak")
        .agg(
            count("*").alias("length"),
            F.min("day").alias("start"),
            F.max("days_away").alias("days_away"),
        )
    )
    is_current = datediff(lit(as_of), "start") == col("length")
    return streaks.groupBy("user_id").agg(
        F.sum("length").alias("active_days"),
        count("*").alias("streaks"),
        F.max("length").alias("longest_streak"),
        F.min(struct(-col("length"), "start"))["start"].alias("longest_start"),
        total("length", where=is_current).alias("current_streak"),
        zeroifnull(F.max("days_away")).cast("long").alias("longest_break"),
    )


def daily_metric_changes(activity: DataFrame, dates: DateRange) -> DataFrame:
    """Compute daily active users, views, likes, messages and posts, with day-over-day and week-over-week changes."""
    extended_dates = dates.extended_back(7)
    events = (
        filter_by_event_date(activity, extended_dates)
        .filter(has_user_id())
        .withColumn("event_date", to_event_date())
    )
    # Count posts separately: two distinct counts in one aggregation would triple every row before it is aggregated.
    user_metrics = events.groupBy("event_date").agg(
        count_distinct("user_id").alias("active_users"),
        count_if(is_view()).alias("views"),
        count_if(is_like()).alias("likes"),
        count_if(is_message_event()).alias("messages"),
    )
    post_counts = (
        events.filter(is_feed_event())
        .groupBy("event_date")
        .agg(count_distinct("post_id").alias("posts"))
    )
    daily_metrics = (
        user_metrics.unionByName(post_counts, allowMissingColumns=True)
        .unionByName(
            extended_dates.to_frame(activity.sparkSession, "event_date"),
            allowMissingColumns=True,
        )
        .unpivot("event_date", None, "metric", "value")
        .groupBy("event_date", "metric")
        .agg(total("value").alias("value"))
    )
    metric_window = Window.partitionBy("metric").orderBy("event_date")
    lags = {"day": 1, "week": 7}
    lagged_values = {
        f"{name}_before": lag("value", days).over(metric_window)
        for name, days in lags.items()
    }
    changes = {
        f"{name}_change": try_divide(
            col("value") - col(f"{name}_before"), f"{name}_before"
        )
        for name in lags
    }
    return (
        daily_metrics.withColumns(lagged_values)
        .withColumns(changes)
        .filter(dates.covers("event_date"))
    )


def detect_hourly_anomalies(
    activity: DataFrame, dates: DateRange, history_days: int = 14
) -> DataFrame:
    """Flag each service's hourly user count as low, normal or high.

    The thresholds are Tukey's fences (1.5 * IQR) over the same hour of the previous ``history_days`` days.
    """
    extended_dates = dates.extended_back(history_days)
    user_hours = (
        filter_by_event_date(activity, extended_dates)
        .filter(has_user_id())
        .select("service", time_bucket_start(60).alias("hour_start"), "user_id")
        .distinct()
    )
    hour_spine = (
        extended_dates.to_frame(activity.sparkSession, "day")
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .select(
            explode(lit(list(SERVICES))).alias("service"),
            (start_of_day(col("day")) + span(hours=1) * col("hour")).alias(
                "hour_start"
            ),
        )
    )
    hourly_users = (
        user_hours.unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("service", "hour_start")
        .agg(count("user_id").alias("users"))
    )
    baseline_window = (
        Window.partitionBy("service", hour("hour_start"))
        .orderBy("hour_start")
        .rowsBetween(-history_days, -1)
    )
    quartile_rank = (history_days + 3) // 4
    users = col("users")
    q1 = col("q1")
    q3 = col("q3")
    margin = 1.5 * (q3 - q1)
    return (
        hourly_users.withColumn(
            "usual", sort_array(collect_list(users).over(baseline_window))
        )
        .filter(to_event_date("hour_start") >= dates.first)
        .withColumns(
            {
                "q1": element_at("usual", quartile_rank),
                "q3": element_at("usual", -quartile_rank),
            }
        )
        .withColumn(
            "status",
            when(users < q1 - margin, "low")
            .when(users > q3 + margin, "high")
            .otherwise("normal"),
        )
        .drop("usual")
    )


def peak_concurrent_users(
    activity: DataFrame, dates: DateRange, online_minutes: int = 5
) -> DataFrame:
    """Return each date's peak number of concurrent users and the time it was first reached.

    A user counts as online for ``online_minutes`` after each event. The running sum of interval starts and ends
    is computed within each minute and then across the minutes of a date, so no task sorts a whole day.
    """
    intervals = _build_online_intervals(
        filter_by_event_date(activity, dates.extended_back(1)).filter(has_user_id()),
        online_minutes,
    )
    interval_start = col("come")
    interval_end = col("leave")
    next_midnight = start_of_day(date_add(to_event_date(interval_start), 1))
    # The running sum resets each day, so intervals that span midnight emit an extra +1 at midnight.
    deltas = intervals.select(
        explode_rows(
            {"moment": interval_start, "step": 1},
            {"moment": when(interval_end >= next_midnight, next_midnight), "step": 1},
            {"moment": interval_end, "step": -1},
        )
    )
    date_spine = dates.to_frame(activity.sparkSession, "day").select(
        start_of_day(col("day")).alias("moment"), lit(0).alias("step")
    )
    net_deltas = (
        deltas.filter(to_event_date("moment").between(dates.first, dates.last))
        .unionByName(date_spine)
        .groupBy("moment")
        .agg(F.sum("step").alias("step"))
    )

    def earliest_peak(concurrency: Column, timestamp: Column) -> Column:
        return F.min(
            struct((-concurrency).alias("negated_level"), timestamp.alias("moment"))
        ).alias("peak")

    minute_peaks = (
        net_deltas.withColumn("minute", time_bucket_start(1, "moment"))
        .withColumn(
            "level", F.sum("step").over(Window.partitionBy("minute").orderBy("moment"))
        )
        .groupBy("minute")
        .agg(F.sum("step").alias("step"), earliest_peak(col("level"), col("moment")))
        .withColumn("event_date", to_event_date("minute"))
    )
    users_at_minute_start = F.sum("step").over(
        Window.partitionBy("event_date").orderBy("minute")
    ) - col("step")
    return (
        minute_peaks.withColumn(
            "level", users_at_minute_start - col("peak.negated_level")
        )
        .groupBy("event_date")
        .agg(earliest_peak(col("level"), col("peak.moment")))
        .select(
            "event_date",
            (-col("peak.negated_level")).alias("peak_users"),
            col("peak.moment").alias("peak_at"),
        )
    )


def _build_online_intervals(events: DataFrame, online_minutes: int) -> DataFrame:
    """Build each user's non-overlapping online intervals, starting at ``come`` and ending at ``leave``.

    A user's events in one time bucket of ``online_minutes`` form an interval, truncated at the start of the next one.
    """
    if not 0 < online_minutes <= 12 * 60:
        raise ValueError("online_minutes must lie between 1 and 720")
    user_buckets = (
        events.select(
            "user_id", "time", time_bucket_start(online_minutes).alias("slot")
        )
        .groupBy("user_id", "slot")
        .agg(
            F.min("time").alias("come"),
            (F.max("time") + span(minutes=online_minutes)).alias("lapse"),
        )
    )
    next_start = lead("come").over(Window.partitionBy("user_id").orderBy("come"))
    return user_buckets.select("come", least("lapse", next_start).alias("leave"))


def _scope_conditions() -> dict[str, Column]:
    return {FEED: is_feed_event(), MESSAGES: is_message_event(), "app": lit(True)}


def _explode_scopes(df: DataFrame) -> DataFrame:
    return df.withColumn("scope", explode(lit(list(_scope_conditions()))))
