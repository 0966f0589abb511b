"""Prediction of the probability that a user likes a viewed post."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from footfall.functions.aggregates import indicator, total
from footfall.functions.clock import moment
from footfall.functions.events import is_like, is_view
from footfall.models.logistic import fit_logistic_regression, logit
from footfall.operators.content import filter_views_and_likes
from footfall.operators.hot_keys import join_skewed
from footfall.sinks.scratch import Scratch

# Each feature is the log-odds ratio of a group's historical like rate to the overall rate.
FEATURES = ("user_lift", "post_lift", "author_lift", "topic_lift")

# Smoothing strength: each group's rate is shrunk towards the overall rate with this many pseudo-views.
PRIOR_VIEWS = 20


def predict_likes(
    feed: DataFrame,
    posts: DataFrame,
    as_of: date,
    test_days: int = 7,
    training_days: int = 7,
) -> DataFrame:
    """Predict ``liked`` for each user-post pair first viewed in the last ``test_days`` days.

    The model is trained on the ``training_days`` just before the test period, with like rates as of the start of
    the training period. Unseen users, posts and authors fall back to the overall rate.
    """
    test_start = as_of - timedelta(days=test_days)
    train_start = test_start - timedelta(days=training_days)
    features = {name: col(name) for name in FEATURES}
    with Scratch(feed.sparkSession, "likes") as scratch:
        pairs = scratch.save(build_viewed_pairs(feed, as_of))
        probability = fit_logistic_regression(
            build_like_examples(pairs, posts, train_start, test_start),
            "liked",
            features,
        )
        predictions = build_like_examples(pairs, posts, test_start, as_of).withColumn(
            "like_probability", probability
        )
        return scratch.result(scratch.save(predictions.drop(*FEATURES)))


def build_viewed_pairs(feed: DataFrame, as_of: date) -> DataFrame:
    """Return one row per user and viewed post, with the timestamps of the first view and first like."""
    return (
        filter_views_and_likes(feed, as_of)
        .groupBy("user_id", "post_id")
        .agg(
            F.min(when(is_view(), col("time"))).alias("viewed_at"),
            F.min(when(is_like(), col("time"))).alias("liked_at"),
        )
        .filter(col("viewed_at").isNotNull())
    )


def build_like_examples(
    pairs: DataFrame, posts: DataFrame, start: date, end: date
) -> DataFrame:
    """Return labelled pairs first viewed in ``[start, end)``, with lift features from data before ``start``."""
    viewed_at = col("viewed_at")
    liked_at = col("liked_at")
    is_historical = viewed_at < moment(start)
    history = pairs.withColumns(
        {
            "views": indicator(is_historical),
            "likes": indicator(is_historical & (liked_at < moment(start))),
        }
    )
    # Compute and join author and topic lifts at post level, since there are far fewer posts than pairs.
    post_counts = _sum_views_and_likes(history, "post_id").join(
        posts, "post_id", "left"
    )
    overall_rate = post_counts.agg((total("likes") + 1) / (total("views") + 2)).scalar()
    lift = logit(
        (col("likes") + PRIOR_VIEWS * overall_rate) / (col("views") + PRIOR_VIEWS)
    ) - logit(overall_rate)

    def compute_lifts(df: DataFrame, key: str, output_col: str) -> DataFrame:
        return _sum_views_and_likes(df, key).select(key, lift.alias(output_col))

    post_lifts = post_counts.withColumn("post_lift", lift)
    post_lifts = join_skewed(
        post_lifts,
        compute_lifts(post_counts, "author_id", "author_lift"),
        "author_id",
        "left",
    )
    post_lifts = join_skewed(
        post_lifts, compute_lifts(post_counts, "topic", "topic_lift"), "topic", "left"
    )
    examples = pairs.filter(~is_historical & (viewed_at < moment(end)))
    examples = join_skewed(
        examples, compute_lifts(history, "user_id", "user_lift"), "user_id"
    )
    return join_skewed(examples, post_lifts, "post_id").select(
        "user_id",
        "post_id",
        coalesce(liked_at < moment(end), lit(False)).alias("liked"),
        *[zeroifnull(name).alias(name) for name in FEATURES],
    )


def _sum_views_and_likes(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.sum("views").alias("views"), F.sum("likes").alias("likes")
    )
