"""Seven-day forecast of daily active users by country."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    try_divide,
    when,
)

from footfall.functions.aggregates import total
from footfall.functions.events import has_user_id
from footfall.functions.periods import DateRange, filter_by_event_date

DAYS_PER_WEEK = 7


def forecast_active_users(
    activity: DataFrame,
    as_of: date,
    history_weeks: int = 4,
    half_life_days: float = 7.0,
    damping: float = 0.5,
) -> DataFrame:
    """Backtest a forecast of the last seven days, returning it with the actuals and a previous-week baseline.

    Most countries have too little data to model individually, so the forecast is top-down. The app-wide forecast
    is the last training week's mean plus a damped weekly trend, scaled by day-of-week seasonality. It is allocated
    to countries by their exponentially weighted share of users, so recent days count most.
    """
    horizon = DateRange.preceding(as_of, DAYS_PER_WEEK)
    # ``day`` is the offset from the first forecast date, so training days are negative.
    day = col("day")
    daily_users = (
        filter_by_event_date(
            activity, horizon.extended_back(DAYS_PER_WEEK * history_weeks)
        )
        .filter(has_user_id())
        .groupBy("country", horizon.offset_of().alias("day"))
        .agg(count_distinct("user_id").alias("users"))
        .withColumn(
            "weight", when(day < 0, col("users") * F.pow(2, day / half_life_days))
        )
    )
    app_forecast = _app_forecast_aggregates(history_weeks, damping)
    users_per_weight = daily_users.agg(
        array(*[try_divide(users, total("weight")) for users in app_forecast])
    ).scalar()
    return (
        daily_users.groupBy("country")
        .agg(
            total("weight").alias("weight"),
            _daily_totals_for_week(0).alias("actual"),
            _daily_totals_for_week(-DAYS_PER_WEEK).alias("week_before"),
        )
        .filter(col("weight") > 0)
        .select("*", posexplode("actual").alias("day", "actual_users"))
        .select(
            "country",
            horizon.date_at(day).alias("event_date"),
            "actual_users",
            col("week_before")[day].alias("week_before_users"),
            F.round(col("weight") * users_per_weight[day], 3).alias("forecast_users"),
        )
    )


def _app_forecast_aggregates(history_weeks: int, damping: float) -> list[Column]:
    """Return aggregate expressions that forecast users across all countries, one per day of the horizon."""
    day = col("day")
    first_week, last_week = (
        total("users", where=floor(day / DAYS_PER_WEEK) == week)
        for week in (-history_weeks, -1)
    )
    weekly_trend = (last_week - first_week) / max(history_weeks - 1, 1)
    next_week = greatest(last_week + damping * weekly_trend, lit(0))
    weekday_totals = [
        total("users", where=(day < 0) & (pmod(day, DAYS_PER_WEEK) == weekday))
        for weekday in range(DAYS_PER_WEEK)
    ]
    return [
        next_week * try_divide(users, total("users", where=day < 0))
        for users in weekday_totals
    ]


def _daily_totals_for_week(first_day: int) -> Column:
    return array(
        *[
            total("users", where=col("day") == day)
            for day in range(first_day, first_day + DAYS_PER_WEEK)
        ]
    )
