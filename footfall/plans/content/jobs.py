"""Jobs for feed post, author and reader metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.defaults import REPORT_DATE
from footfall.operators import content
from footfall.session import estimate_task_count
from footfall.sources.activity import get_activity_size_bytes
from footfall.sources.tables import FEED_ACTIONS, FEED_POSTS, MESSAGE_ACTIONS


def weekly_publications(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count published posts, their authors, and posts with no engagement for each complete week."""
    posts = FEED_POSTS.read_in(spark, data_dir)
    feed = FEED_ACTIONS.read_in(spark, data_dir)
    return content.weekly_publications(posts, feed, report_date)


def weekly_top_posts(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the top posts by user reach for each complete week."""
    posts = FEED_POSTS.read_in(spark, data_dir)
    feed = FEED_ACTIONS.read_in(spark, data_dir)
    return content.weekly_top_posts(feed, posts, report_date)


def post_attention_decay(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Measure how quickly post engagement decays after publication, by topic."""
    posts = FEED_POSTS.read_in(spark, data_dir)
    feed = FEED_ACTIONS.read_in(spark, data_dir)
    return content.post_attention_decay(feed, posts, report_date)


def author_reach(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Measure each author's feed reach and how much of that audience also messages the author."""
    posts = FEED_POSTS.read_in(spark, data_dir)
    feed = FEED_ACTIONS.read_in(spark, data_dir)
    num_partitions = estimate_task_count(
        spark, get_activity_size_bytes(spark, data_dir)
    )
    return content.author_reach(
        posts,
        feed,
        MESSAGE_ACTIONS.read_in(spark, data_dir),
        report_date,
        num_partitions,
    )


def like_attribution(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Attribute each like to the view that led to it, and identify likes with no matching view."""
    return content.like_attribution(FEED_ACTIONS.read_in(spark, data_dir), report_date)
