"""Post and author metrics: publications, views and likes.

``feed`` is the feed log and ``posts`` is the table of non-deleted posts. Joins on ``post_id`` have no hint: Spark
broadcasts ``posts`` if its runtime size allows, and otherwise splits skewed partitions, such as a pinned post's.
"""

from datetime import date

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    lit,
    row_number,
    try_divide,
    when,
)

from footfall.defaults import TOP_N
from footfall.functions.aggregates import indicator, total
from footfall.functions.clock import moment, time_bucket_start, seconds_between
from footfall.functions.events import has_user_id, is_like, is_view
from footfall.functions.periods import before, to_event_date, get_week_start, week_of
from footfall.operators.hot_keys import Running, with_preceding_aggregates

SECONDS_PER_DAY = 24 * 60 * 60


def filter_views_and_likes(feed: DataFrame, end: date) -> DataFrame:
    """Return the views and likes before ``end`` that have both a user ID and a post ID."""
    return feed.filter(
        has_user_id()
        & col("post_id").isNotNull()
        & before(end)
        & (is_view() | is_like())
    )


def weekly_publications(posts: DataFrame, feed: DataFrame, as_of: date) -> DataFrame:
    """Count published posts, authors, and posts with same-week or no engagement, per complete week."""
    published_posts = posts.filter(col("published_at") < moment(get_week_start(as_of)))
    engagement_weeks = (
        feed.filter(before(as_of) & col("post_id").isNotNull())
        .select("post_id", week_of().alias("acted_week"))
        .distinct()
    )
    return (
        published_posts.join(engagement_weeks, "post_id", "left")
        .groupBy("post_id", "author_id", week_of("published_at").alias("publish_week"))
        .agg(
            bool_or(col("acted_week") == week_of("published_at")).alias("in_same_week")
        )
        .groupBy("publish_week")
        .agg(
            count("*").alias("published_posts"),
            count_distinct("author_id").alias("authors"),
            count_if("in_same_week").alias("acted_same_week"),
            count_if(col("in_same_week").isNull()).alias("never_acted"),
        )
    )


def weekly_top_posts(
    feed: DataFrame, posts: DataFrame, as_of: date, n: int = TOP_N
) -> DataFrame:
    """Return the top ``n`` posts by distinct viewers for each complete week. Deleted posts keep their rank."""
    reach = (
        filter_views_and_likes(feed, get_week_start(as_of))
        .groupBy(week_of().alias("event_week"), "post_id", "user_id")
        .agg(bool_or(is_view()).alias("viewed"), bool_or(is_like()).alias("liked"))
        .groupBy("event_week", "post_id")
        .agg(count_if("viewed").alias("viewers"), count_if("liked").alias("likers"))
        .filter(col("viewers") > 0)
    )
    rank_window = Window.partitionBy("event_week").orderBy(desc("viewers"), "post_id")
    return (
        reach.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= n)
        .join(posts, "post_id", "left")
        .select(
            "event_week",
            "post_id",
            "position",
            "viewers",
            "likers",
            "author_id",
            "topic",
        )
    )


def post_attention_decay(feed: DataFrame, posts: DataFrame, as_of: date) -> DataFrame:
    """Count views and likes by topic and post age in whole days, with the cumulative share of views."""
    age_days = floor((col("time") - col("published_at")).cast("long") / SECONDS_PER_DAY)
    counts_by_age = (
        filter_views_and_likes(feed, as_of)
        .join(posts, "post_id")
        .filter(col("published_at") <= col("time"))
        .groupBy("topic", age_days.alias("age_days"))
        .agg(count_if(is_view()).alias("views"), count_if(is_like()).alias("likes"))
    )
    topic_window = Window.partitionBy("topic")
    view_sum = F.sum("views")
    return counts_by_age.withColumn(
        "cumulative_view_share",
        try_divide(
            view_sum.over(topic_window.orderBy("age_days")), view_sum.over(topic_window)
        ),
    )


def author_reach(
    posts: DataFrame,
    feed: DataFrame,
    messages: DataFrame,
    as_of: date,
    partitions: int | None = None,
) -> DataFrame:
    """Count each author's posts, views and likes from other users, and total, loyal and messaging readers.

    There are nearly as many (reader, post) pairs as log rows, and tasks hold them in memory, so the data is
    repartitioned before it is aggregated. If ``partitions`` is not set, Spark chooses the partition count.
    Aggregating by day first reduces the skew from a bot that targets a single post or recipient.
    """

    def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
        return (
            df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
        ).groupBy(*keys)

    daily_engagement = (
        repartition_and_group(
            filter_views_and_likes(feed, as_of).withColumn("day", to_event_date()),
            "post_id",
            "user_id",
            "day",
        )
        .agg(count_if(is_view()).alias("views"), count_if(is_like()).alias("likes"))
        .join(posts.select("post_id", "author_id"), "post_id")
        .filter(col("author_id") != col("user_id"))
    )
    sent_messages = messages.filter(has_user_id() & before(as_of)).withColumns(
        {"author_id": col("receiver_id"), "day": to_event_date()}
    )
    daily_senders = repartition_and_group(
        sent_messages, "author_id", "user_id", "day"
    ).agg(lit(True).alias("wrote"))
    viewed_post_id = when(col("views") > 0, col("post_id"))
    author_user_pairs = repartition_and_group(
        daily_engagement.unionByName(daily_senders, allowMissingColumns=True),
        "author_id",
        "user_id",
    ).agg(
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
        (F.min(viewed_post_id) < F.max(viewed_post_id)).alias("is_loyal"),
        bool_or("wrote").alias("wrote"),
    )
    authored_posts = posts.filter(col("author_id").isNotNull()).select(
        "author_id", "post_id"
    )
    is_reader = col("views") > 0
    return (
        author_user_pairs.unionByName(authored_posts, allowMissingColumns=True)
        .groupBy("author_id")
        .agg(
            count("post_id").alias("posts"),
            total("views").alias("views"),
            total("likes").alias("likes"),
            count_if(is_reader).alias("readers"),
            count_if("is_loyal").alias("loyal_readers"),
            count_if(is_reader & col("wrote")).alias("messaging_readers"),
        )
        .filter(col("posts") > 0)
    )


def like_attribution(feed: DataFrame, as_of: date) -> DataFrame:
    """Attribute each distinct like to the same user's latest view of the post at or before the like, if any.

    This as-of join is implemented as a running maximum per (user, post). A regular join would match every like
    with every view, which explodes for a bot on a pinned post.
    """
    key_cols = ["user_id", "post_id"]
    deduped_events = (
        filter_views_and_likes(feed, as_of)
        .groupBy(*key_cols, "time")
        .agg(bool_or(is_view()).alias("viewed"), bool_or(is_like()).alias("liked"))
    )
    current_view_time = when(col("viewed"), col("time"))
    view_flag = indicator(col("viewed"))
    running_aggs = {
        "view_before": Running.max(current_view_time),
        "views_before": Running.sum(view_flag),
    }
    view_time = coalesce(current_view_time, col("view_before"))
    return with_preceding_aggregates(
        deduped_events,
        key_cols,
        col("time"),
        time_bucket_start(60),
        running_aggs,
        wanted=col("liked"),
    ).select(
        *key_cols,
        col("time").alias("like_time"),
        view_time.alias("view_time"),
        seconds_between(view_time, col("time")).alias("delay_seconds"),
        (col("views_before") + view_flag).alias("earlier_views"),
    )
