"""Jobs that train models. Prediction jobs also write and log evaluation metrics for a holdout period."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.defaults import REPORT_DATE
from footfall.models import channel_effect, churn, clusters, forecast, likes
from footfall.models.evaluation import forecast_errors, evaluate_ranking
from footfall.sinks.dated import write_report_partition
from footfall.sinks.scratch import resolve_output_dir
from footfall.sources.activity import read_activity
from footfall.sources.tables import FEED_ACTIONS, FEED_POSTS

logger = logging.getLogger(__name__)


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict which active users will be inactive for two weeks, and evaluate on the latest two weeks."""
    output_dir = resolve_output_dir(spark, output_dir).path
    predictions = churn.predict_churn(read_activity(spark, data_dir), report_date)
    predictions = write_report_partition(
        predictions, output_dir, "churn_predictions", report_date
    )
    metrics = evaluate_ranking(predictions, "churned", "churn_probability", "idle_days")
    _write_quality_report(metrics, output_dir, "churn_quality", report_date)
    return predictions


def like_prediction(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that a viewed post is liked, and evaluate on the latest week."""
    output_dir = resolve_output_dir(spark, output_dir).path
    posts = FEED_POSTS.read_in(spark, data_dir)
    feed = FEED_ACTIONS.read_in(spark, data_dir)
    predictions = likes.predict_likes(feed, posts, report_date)
    predictions = write_report_partition(
        predictions, output_dir, "like_predictions", report_date
    )
    _write_quality_report(
        evaluate_ranking(predictions, "liked", "like_probability"),
        output_dir,
        "like_quality",
        report_date,
    )
    return predictions


def active_users_forecast(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast one week of daily active users per country, and evaluate on the latest week."""
    output_dir = resolve_output_dir(spark, output_dir).path
    forecasts = forecast.forecast_active_users(
        read_activity(spark, data_dir), report_date
    )
    forecasts = write_report_partition(
        forecasts, output_dir, "active_user_forecasts", report_date
    )
    errors = forecast_errors(
        forecasts, "actual_users", "forecast_users", "week_before_users"
    )
    _write_quality_report(errors, output_dir, "forecast_errors", report_date)
    return forecasts


def user_behaviour_clusters(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Group users into five clusters by views, likes, messages and visit frequency, and write the centroids."""
    clustered_users = clusters.cluster_users_by_behaviour(
        read_activity(spark, data_dir), report_date
    )
    write_report_partition(
        clusters.compute_centroids(clustered_users),
        output_dir,
        "behaviour_clusters",
        report_date,
    )
    return clustered_users


def channel_effect_adjusted(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    city_slots: int = channel_effect.CITY_HASH_BUCKETS,
) -> DataFrame:
    """Estimate the retention gap between paid and organic users, controlling for profile and sign-up date."""
    return channel_effect.channel_effect_adjusted(
        read_activity(spark, data_dir), report_date, city_slots=city_slots
    )


def _write_quality_report(
    metrics: DataFrame, output_dir: str, table_name: str, report_date: date
) -> None:
    """Write and log evaluation metrics, with one row per compared method."""
    for row in write_report_partition(
        metrics, output_dir, table_name, report_date
    ).collect():
        logger.info("%s for %s: %s", table_name, report_date, row.asDict())
