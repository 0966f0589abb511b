"""Churn prediction for recently active users."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    ln,
    struct,
    when,
)

from footfall.defaults import CHANNELS
from footfall.functions.aggregates import total
from footfall.functions.events import has_user_id, is_message_event
from footfall.functions.periods import before, to_event_date
from footfall.models.logistic import fit_logistic_regression
from footfall.sinks.scratch import Scratch

CHURN_DAYS = 14

# Events received more than this many days after their event time are treated as clock skew, not as evidence of tenure.
MAX_CLOCK_SKEW_DAYS = 365


def predict_churn(
    activity: DataFrame, as_of: date, days: int = CHURN_DAYS, training_weeks: int = 4
) -> DataFrame:
    """Backtest churn predictions at a cutoff ``days`` before ``as_of``.

    Scores the users active in the ``days`` before that cutoff. The model is trained on earlier weekly cutoffs whose
    labels were all known by then. ``churned`` is the true label: no activity from the cutoff until ``as_of``.
    """
    test_cutoff = as_of - timedelta(days=days)
    train_cutoffs = [
        test_cutoff - timedelta(days=days + 7 * week) for week in range(training_weeks)
    ]
    with Scratch(activity.sparkSession, "churn") as scratch:
        examples = scratch.save(
            build_churn_examples(
                activity.filter(before(as_of)), [test_cutoff, *train_cutoffs], days
            )
        )
        probability = fit_logistic_regression(
            examples.filter(col("cutoff") < test_cutoff), "churned", _feature_columns()
        )
        predictions = examples.filter(col("cutoff") == test_cutoff).withColumn(
            "churn_probability", probability
        )
        return scratch.result(
            scratch.save(
                predictions.select(
                    "user_id", "idle_days", "churned", "churn_probability"
                )
            )
        )


def build_churn_examples(
    activity: DataFrame, cutoffs: Sequence[date], days: int
) -> DataFrame:
    """Return features and the churn label for each cutoff and each user active in the ``days`` before it."""
    user_days = (
        activity.filter(has_user_id())
        .groupBy("user_id", to_event_date().alias("day"))
        .agg(
            count("*").alias("actions"),
            bool_or(is_message_event()).alias("wrote"),
            bool_or(col("source") == CHANNELS[0]).alias("paid"),
            bool_or(
                datediff(to_event_date("received_at"), to_event_date())
                <= MAX_CLOCK_SKEW_DAYS
            ).alias("credible"),
        )
    )

    def build_example(cutoff: date) -> Column:
        days_before_cutoff = datediff(lit(cutoff), "day")
        is_past = days_before_cutoff >= 1
        is_recent = days_before_cutoff.between(1, days)
        is_valid_history = is_recent | (is_past & col("credible"))
        return struct(
            lit(cutoff).alias("cutoff"),
            F.min(when(is_past, days_before_cutoff)).cast("long").alias("idle_days"),
            F.max(when(is_valid_history, days_before_cutoff)).alias("tenure"),
            count_if(is_valid_history).alias("active_days"),
            count_if(is_recent).alias("recent_days"),
            total("actions", where=is_recent).alias("recent_actions"),
            bool_or(is_past & col("wrote")).alias("wrote"),
            (count_if(is_past & col("paid")) > 0).alias("paid"),
            (count_if(days_before_cutoff.between(1 - days, 0)) == 0).alias("churned"),
        )

    user_examples = user_days.groupBy("user_id").agg(
        array(*map(build_example, cutoffs)).alias("examples")
    )
    return user_examples.select("user_id", inline("examples")).filter(
        col("idle_days") <= days
    )


def _feature_columns() -> dict[str, Column]:
    idle_days = col("idle_days")
    tenure = col("tenure")
    active_days = col("active_days")
    visit_rate = active_days / (tenure - idle_days + 4)
    return {
        "idle_days": idle_days,
        "log_idle_days": ln(idle_days),
        "log_tenure": ln(tenure),
        "log_active_days": ln(active_days),
        "log_recent_days": ln("recent_days"),
        "log_visit_rate": ln(visit_rate),
        "log_actions_per_day": ln(col("recent_actions") / col("recent_days")),
        "missed_visits": idle_days * visit_rate,
        "wrote": col("wrote"),
        "paid": col("paid"),
    }
