"""Cohort metrics based on each user's first activity: retention, lifetime, activation and value.

A user's registration date is their earliest event date in the full history, and their channel is the source of
their earliest event, with ties broken alphabetically. Each user is counted once per day across all services.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    exp,
    explode,
    first,
    lit,
    ln,
    product,
    regr_intercept,
    regr_slope,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from footfall.defaults import CHANNELS, RETENTION_DAYS
from footfall.functions.aggregates import (
    unpivot_dimensions,
    create_literal_df,
    explode_rows,
    total,
)
from footfall.functions.clock import span
from footfall.functions.events import has_user_id, is_message_event, is_like, is_view
from footfall.functions.periods import before, to_event_date, week_of
from footfall.functions.profile import profile_categories
from footfall.operators.weekly import filter_complete_weeks

SEGMENT_DIMENSIONS = ("age", "gender", "os", "country")

# Days since registration on which segments and channels are compared.
MILESTONE_DAYS = (1, 7, 20)

# Critical z-value for a two-sided test at the 5% significance level.
Z_95 = 1.96


def build_user_timelines(
    activity: DataFrame, as_of: date, origin: Sequence[str] = ("source",)
) -> DataFrame:
    """Return one row per user with ``reg_date``, active ``dates`` and the ``origin`` columns of their first event.

    Events are pre-aggregated by day, so each user's set is bounded by the number of days, not by their event count.
    """
    daily_activity = (
        activity.filter(has_user_id() & before(as_of))
        .groupBy("user_id", *origin, to_event_date().alias("day"))
        .agg(F.min("time").alias("time"))
    )
    return (
        daily_activity.groupBy("user_id")
        .agg(
            F.min(struct("time", *origin)).alias("first"),
            collect_set("day").alias("dates"),
        )
        .select(
            "user_id",
            *[f"first.{name}" for name in origin],
            to_event_date("first.time").alias("reg_date"),
            "dates",
        )
    )


def count_day_n_retention(
    timelines: DataFrame, as_of: date, days: Sequence[int], group_cols: Sequence[str]
) -> DataFrame:
    """Count the ``users`` whose day N is complete and those ``retained`` on that day, per group and ``n_days``."""
    day_n = date_add("reg_date", col("n_days").cast("int"))
    return (
        timelines.withColumn("n_days", explode(lit(list(days)).cast("array<long>")))
        .filter(day_n < as_of)
        .groupBy(*group_cols, "n_days")
        .agg(
            count("*").alias("users"),
            count_if(array_contains("dates", day_n)).alias("retained"),
        )
    )


def registration_cohort_retention(
    activity: DataFrame, as_of: date, horizon: int = RETENTION_DAYS
) -> DataFrame:
    """Compute day-N retention per channel and registration date, including days with no active users."""
    counts = count_day_n_retention(
        build_user_timelines(activity, as_of),
        as_of,
        range(horizon + 1),
        ["source", "reg_date"],
    )
    return counts.withColumn("retention", _retention_rate()).withColumnsRenamed(
        {"users": "cohort_users", "retained": "active_users"}
    )


def retention_by_segment(
    activity: DataFrame, as_of: date, days: Sequence[int] = MILESTONE_DAYS
) -> DataFrame:
    """Compute day-N retention by age band, gender, OS and country. Users count in every category of their first day."""
    # The profiles and the timelines both reuse this shuffle.
    daily_activity = (
        activity.filter(has_user_id() & before(as_of))
        .withColumns(profile_categories())
        .groupBy("user_id", *SEGMENT_DIMENSIONS, to_event_date())
        .agg(F.min("time").alias("time"))
    )
    profiles = daily_activity.groupBy("user_id", *SEGMENT_DIMENSIONS).agg(
        to_event_date(F.min("time")).alias("reg_date")
    )
    segment_members = (
        profiles.join(
            build_user_timelines(daily_activity, as_of, origin=()),
            ["user_id", "reg_date"],
        )
        .select("user_id", "reg_date", "dates", unpivot_dimensions(*SEGMENT_DIMENSIONS))
        .distinct()
    )
    return (
        count_day_n_retention(segment_members, as_of, days, ["dimension", "category"])
        .withColumn("retention", _retention_rate())
        .withColumnsRenamed({"users": "eligible_users", "retained": "retained_users"})
    )


def channel_retention_test(
    activity: DataFrame,
    as_of: date,
    channels: tuple[str, str] = CHANNELS,
    horizon: int = RETENTION_DAYS,
) -> DataFrame:
    """Compare the retention of two channels with a two-proportion z-test for each day after registration."""
    counts = count_day_n_retention(
        build_user_timelines(activity, as_of), as_of, range(1, horizon + 1), ["source"]
    )
    all_days = activity.sparkSession.range(1, horizon + 1, numPartitions=1).toDF(
        "n_days"
    )
    channel_aggs = [
        total(metric, where=col("source") == channel).alias(f"{channel}_{metric}")
        for channel in channels
        for metric in ("users", "retained")
    ]
    users_a, users_b = (col(f"{channel}_users") for channel in channels)
    retained_a, retained_b = (col(f"{channel}_retained") for channel in channels)
    pooled_rate = try_divide(retained_a + retained_b, users_a + users_b)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (try_divide(lit(1), users_a) + try_divide(lit(1), users_b))
    )
    rate_diff = try_divide(retained_a, users_a) - try_divide(retained_b, users_b)
    return (
        counts.unionByName(all_days, allowMissingColumns=True)
        .groupBy("n_days")
        .agg(*channel_aggs)
        .withColumn("z_score", try_divide(rate_diff, sqrt(variance)))
        .withColumn("significant", coalesce(F.abs("z_score") > Z_95, lit(False)))
    )


def fit_retention_curve(
    activity: DataFrame,
    as_of: date,
    horizon: int = RETENTION_DAYS,
    project_to: Sequence[int] = (30, 60, 90),
) -> DataFrame:
    """Fit a power law to each channel's retention by log-log least squares and extrapolate it to later days.

    Days with zero retention are excluded because log(0) is undefined. A channel needs at least three remaining days.
    """
    counts = count_day_n_retention(
        build_user_timelines(activity, as_of), as_of, range(1, horizon + 1), ["source"]
    )
    log_rate = ln(_retention_rate())
    log_day = ln("n_days")
    projections = {
        f"day_{n}": exp(col("intercept") + col("slope") * ln(lit(n)))
        for n in project_to
    }
    return (
        counts.filter(col("retained") > 0)
        .groupBy("source")
        .agg(
            count("*").cast("int").alias("points"),
            regr_intercept(log_rate, log_day).alias("intercept"),
            regr_slope(log_rate, log_day).alias("slope"),
        )
        .filter(col("points") >= 3)
        .withColumns(projections)
    )


def user_survival_curve(
    activity: DataFrame, as_of: date, idle_days: int = 14
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve per channel. A user has churned after ``idle_days`` of inactivity."""
    users = (
        activity.filter(has_user_id() & before(as_of))
        .groupBy("user_id", "source")
        .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))
        .groupBy("user_id")
        .agg(
            F.min(struct("first_time", "source"))["source"].alias("source"),
            datediff(
                to_event_date(F.max("last_time")), to_event_date(F.min("first_time"))
            )
            .cast("long")
            .alias("lifetime_days"),
            (
                to_event_date(F.max("last_time")) < as_of - timedelta(days=idle_days)
            ).alias("has_left"),
        )
    )
    lifetimes = users.groupBy("source", "lifetime_days").agg(
        count_if("has_left").alias("left_users"),
        count_if(~col("has_left")).alias("censored_users"),
    )
    channel_window = Window.partitionBy("source")
    at_risk = F.sum(col("left_users") + col("censored_users")).over(
        channel_window.orderBy(desc("lifetime_days"))
    )
    survival = product(1 - col("left_users") / col("at_risk")).over(
        channel_window.orderBy("lifetime_days")
    )
    return lifetimes.select(
        "source",
        "lifetime_days",
        at_risk.alias("at_risk"),
        "left_users",
        "censored_users",
    ).withColumn("survival", survival)


def weekly_cohort_value(activity: DataFrame, as_of: date) -> DataFrame:
    """Compute retention and cumulative actions per user by channel and weekly cohort, over complete weeks."""
    user_weeks = (
        filter_complete_weeks(activity, as_of)
        .filter(has_user_id())
        .groupBy("user_id", "event_week", "source")
        .agg(F.min("time").alias("time"), count("*").alias("actions"))
    )
    first_event = F.min(struct("time", "source")).over(Window.partitionBy("user_id"))
    n_weeks = (datediff("event_week", "cohort_week") / 7).cast("long")
    counts = (
        user_weeks.withColumn("first", first_event)
        .select(
            "user_id",
            "event_week",
            "actions",
            "first.source",
            week_of("first.time").alias("cohort_week"),
        )
        .groupBy("source", "cohort_week", n_weeks.alias("n_weeks"))
        .agg(
            count_distinct("user_id").alias("active_users"),
            F.sum("actions").alias("actions"),
        )
    )
    cumulative_window = Window.partitionBy("source", "cohort_week").orderBy("n_weeks")
    return counts.withColumn(
        "cohort_users", first("active_users").over(cumulative_window)
    ).select(
        "source",
        "cohort_week",
        "n_weeks",
        "cohort_users",
        "active_users",
        (col("active_users") / col("cohort_users")).alias("retention"),
        "actions",
        (F.sum("actions").over(cumulative_window) / col("cohort_users")).alias(
            "cumulative_actions_per_user"
        ),
    )


def compute_retention_by_early_behaviour(
    activity: DataFrame,
    as_of: date,
    thresholds: Sequence[int] = (1, 2, 3, 5, 7),
    early_days: int = 7,
    retained_days: tuple[int, int] = (14, 20),
) -> DataFrame:
    """Compare the retention of users who reach each behaviour threshold within ``early_days`` with those who do not."""
    behaviours = {
        "active_days": unix_date(to_event_date()).cast("long"),
        "posts_viewed": when(is_view(), col("post_id")),
        "posts_liked": when(is_like(), col("post_id")),
        "people_messaged": col("receiver_id"),
    }
    daily_counts = _count_first_seen_items(
        activity.filter(has_user_id() & before(as_of)), behaviours
    )
    n_days = datediff("day", "reg_date")
    users = (
        daily_counts.withColumn(
            "reg_date", F.min("day").over(Window.partitionBy("user_id"))
        )
        .filter(date_add("reg_date", retained_days[1]) < as_of)
        .groupBy("user_id")
        .agg(
            bool_or(n_days.between(*retained_days)).alias("retained"),
            *[
                total(name, where=n_days < early_days).alias(name)
                for name in behaviours
            ],
        )
    )

    targets = [
        {"behaviour": name, "threshold": threshold}
        for name in behaviours
        for threshold in thresholds
    ]
    outcomes = users.select(
        "retained",
        explode_rows(
            *[
                {**target, "reached": col(target["behaviour"]) >= target["threshold"]}
                for target in targets
            ]
        ),
    )
    all_targets = create_literal_df(activity.sparkSession, *targets)
    reached = col("reached")
    retained = col("retained")
    return (
        outcomes.unionByName(all_targets, allowMissingColumns=True)
        .groupBy("behaviour", "threshold")
        .agg(
            count_if(reached).alias("users"),
            count_if(reached & retained).alias("retained_users"),
            try_divide(count_if(reached & retained), count_if(reached)).alias(
                "retention"
            ),
            try_divide(count_if(~reached & retained), count_if(~reached)).alias(
                "retention_below"
            ),
        )
    )


def activation_funnel(activity: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Count the users per sign-up week who view, then like, then send a message within ``days`` of their first event."""
    events = activity.filter(has_user_id() & before(as_of))
    signups = events.groupBy("user_id").agg(
        F.min("time").alias("start"),
        F.min(when(is_view(), col("time"))).alias("first_view"),
    )
    time = col("time")
    is_message = col("is_message")
    first_view = col("first_view")
    deadline = col("start") + span(days=days)
    cohort_week = week_of("start").alias("cohort_week")
    upper_funnel = signups.groupBy(cohort_week).agg(
        count("*").alias("users"), count_if(first_view < deadline).alias("viewed")
    )

    # Include the date in the join key to reduce skew: a very active user's history is spread over many tasks.
    activation_dates = signups.withColumn(
        "day",
        explode(
            sequence(to_event_date("start"), date_add(to_event_date("start"), days))
        ),
    )
    lower_funnel = (
        events.filter(is_like() | is_message_event())
        .select(
            "user_id",
            to_event_date().alias("day"),
            "time",
            is_message_event().alias("is_message"),
        )
        .join(activation_dates, ["user_id", "day"])
        .filter((time >= first_view) & (time < deadline))
        .groupBy("user_id", "start")
        .agg(
            F.min(when(~is_message, time)).alias("like"),
            F.max(when(is_message, time)).alias("message"),
        )
        .groupBy(cohort_week)
        .agg(
            count("like").alias("liked"),
            count_if(col("message") >= col("like")).alias("messaged"),
        )
    )
    return upper_funnel.join(lower_funnel, "cohort_week", "left").fillna(0)


def _count_first_seen_items(
    events: DataFrame, item_cols: Mapping[str, Column]
) -> DataFrame:
    """Count the items of each kind that appear for the first time, per user and ``day``.

    Summing these counts over a user's first days gives the distinct item count for that period, which avoids
    joining the logs to the users' registration dates.
    """
    indexed_items = [
        {"kind": kind, "item": item} for kind, item in enumerate(item_cols.values())
    ]
    return (
        events.select("user_id", "time", explode_rows(*indexed_items))
        .filter(col("item").isNotNull())
        .groupBy("user_id", "kind", "item")
        .agg(to_event_date(F.min("time")).alias("day"))
        .groupBy("user_id", "day")
        .agg(
            *[
                count_if(col("kind") == kind).alias(name)
                for kind, name in enumerate(item_cols)
            ]
        )
    )


def _retention_rate() -> Column:
    return col("retained") / col("users")
