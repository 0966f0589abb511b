"""The weekly series: new users, actions and posts.

A week is named by its Monday. The running week is left out, a partial first week is kept, and a week
without rows has no row.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from footfall.defaults import REPORT_HOUR
from footfall.functions.aggregates import unpivot_dimensions, explode_rows, total
from footfall.functions.clock import start_of_day, span
from footfall.functions.events import (
    has_user_id,
    is_feed_event,
    is_message_event,
    is_like,
    is_view,
)
from footfall.functions.labels import millions_label
from footfall.functions.periods import (
    DateRange,
    before,
    filter_by_event_date,
    get_week_start,
    week_of,
)
from footfall.functions.profile import profile_categories
from footfall.operators.hot_keys import Running, with_preceding_aggregates

CHANGE_DIMENSIONS = ("service", "source", "age", "gender", "os", "country", "city")


def filter_complete_weeks(rows: DataFrame, as_of: date) -> DataFrame:
    """The log rows of the weeks that are over, with their ``event_week``."""
    return rows.filter(before(get_week_start(as_of))).withColumn(
        "event_week", week_of()
    )


def weekly_new_users(activity: DataFrame, as_of: date) -> DataFrame:
    """New users per week and channel. Someone who is seen under two channels is new in each."""
    return (
        filter_complete_weeks(activity, as_of)
        .filter(has_user_id())
        .groupBy("user_id", "source")
        .agg(week_of(F.min("time")).alias("reg_week"))
        .groupBy("reg_week", "source")
        .agg(count("*").alias("new_users"))
        .orderBy("reg_week", "source")
    )


def weekly_actions(activity: DataFrame, as_of: date) -> DataFrame:
    """The rows with a user in both logs per week. A message counts once, for its sender."""
    return (
        filter_complete_weeks(activity, as_of)
        .groupBy("event_week")
        .agg(count("user_id").alias("actions"))
        .withColumn("actions_millions", millions_label(col("actions")))
        .orderBy("event_week")
    )


def weekly_posts(activity: DataFrame, as_of: date) -> DataFrame:
    """The distinct posts acted on per week. A post counts in every such week, not when it was published."""
    return (
        filter_complete_weeks(activity.filter(is_feed_event()), as_of)
        .groupBy("event_week")
        .agg(count_distinct("post_id").alias("posts"))
        .orderBy("event_week")
    )


def post_weeks(activity: DataFrame) -> DataFrame:
    """Actions per week and post, where rows without a post make one more group. Parts of it can be summed."""
    return (
        activity.filter(col("time").isNotNull())
        .groupBy(week_of().alias("event_week"), "post_id")
        .agg(count("user_id").alias("actions"))
    )


def aggregate_weekly_engagement(post_weeks: DataFrame) -> DataFrame:
    """Weekly actions and posts from the counts of :func:`post_weeks`."""
    return (
        post_weeks.groupBy("event_week")
        .agg(F.sum("actions").alias("actions"), count("post_id").alias("posts"))
        .select(
            "event_week",
            "actions",
            millions_label(col("actions")).alias("actions_millions"),
            "posts",
        )
        .orderBy("event_week")
    )


def weekly_engagement(activity: DataFrame, as_of: date) -> DataFrame:
    """:func:`weekly_actions` and :func:`weekly_posts` side by side, from one pass over the logs."""
    return aggregate_weekly_engagement(
        post_weeks(filter_complete_weeks(activity, as_of))
    )


def weekly_action_mix(activity: DataFrame, as_of: date) -> DataFrame:
    """Each week's actions split into views, likes, other feed rows and messages, with senders and receivers."""
    rows = filter_complete_weeks(activity, as_of).filter(has_user_id())
    # The logs are counted apart, so that only message rows are multiplied for the two distinct counts.
    views = count_if(is_view())
    likes = count_if(is_like())
    feed = (
        rows.filter(is_feed_event())
        .groupBy("event_week")
        .agg(
            views.alias("views"),
            likes.alias("likes"),
            (count("*") - views - likes).alias("other_feed"),
        )
    )
    messages = (
        rows.filter(is_message_event())
        .groupBy("event_week")
        .agg(
            count("*").alias("messages"),
            count_distinct("user_id").alias("senders"),
            count_distinct("receiver_id").alias("receivers"),
        )
    )
    return (
        feed.join(messages, "event_week", "full")
        .fillna(0)
        .withColumn("like_rate", try_divide("likes", "views"))
    )


def weekly_activity_distribution(activity: DataFrame, as_of: date) -> DataFrame:
    """Exact percentiles of actions per user in each week, the share of the top percent and the Gini index.

    Users are not sorted. Everything follows from how many users have each count, and a week of n rows has
    fewer than sqrt(2n) different counts.
    """
    histogram = (
        filter_complete_weeks(activity, as_of)
        .filter(has_user_id())
        .groupBy("event_week", "user_id")
        .agg(count("*").alias("level"))
        .groupBy("event_week", "level")
        .agg(count("*").alias("at_level"))
    )
    week = Window.partitionBy("event_week")
    ranked = histogram.withColumns(
        {
            "up_to_level": F.sum("at_level").over(week.orderBy("level")),
            "users": F.sum("at_level").over(week),
        }
    )
    level, at_level, up_to_level, users = map(
        col, ("level", "at_level", "up_to_level", "users")
    )
    actions = F.sum(level * at_level)
    in_top_percent = least(
        at_level, greatest(up_to_level - (users - ceil(users / 100)), lit(0))
    )
    # The sum of 2i - n - 1 over the ranks i at one level. It outgrows 64 bits on a large audience.
    rank_weight = at_level.cast("decimal(19,0)") * (2 * up_to_level - at_level - users)
    return ranked.groupBy("event_week", "users").agg(
        actions.alias("actions"),
        *[
            F.min(when(up_to_level * 100 >= users * p, level)).alias(f"p{p}")
            for p in (50, 90, 99)
        ],
        F.max(level).alias("max_actions"),
        (F.sum(level * in_top_percent) / actions).alias("top_percent_share"),
        (
            F.sum(rank_weight * level).cast("double") / (users.cast("double") * actions)
        ).alias("gini"),
    )


def compute_weekly_change_drivers(activity: DataFrame, as_of: date) -> DataFrame:
    """How each category of each dimension changed the actions between the last two complete weeks."""
    current_week = DateRange.preceding(get_week_start(as_of), 7)
    is_previous = before(current_week.first)
    cells = (
        filter_by_event_date(activity, current_week.extended_back(7))
        .filter(has_user_id())
        .withColumns(profile_categories())
        .groupBy(*CHANGE_DIMENSIONS)
        .agg(
            count_if(is_previous).alias("previous"),
            count_if(~is_previous).alias("current"),
        )
    )
    change = F.sum("current") - F.sum("previous")
    categories = (
        cells.select(unpivot_dimensions(*CHANGE_DIMENSIONS), "previous", "current")
        .groupBy("dimension", "category")
        .agg(
            F.sum("previous").alias("previous_actions"),
            F.sum("current").alias("current_actions"),
            change.alias("change"),
        )
    )
    # Cities are typed freely and so unbounded. They are numbered in stretches of one size and initial.
    size = -F.abs("change")
    numbered = with_preceding_aggregates(
        categories,
        keys=["dimension"],
        order=struct(size, isnull("category"), "category"),
        stretch=struct(size, isnull("category"), F.ascii("category")),
        aggregates={"ahead": Running.sum(lit(1))},
    )
    return numbered.select(
        *categories.columns,
        try_divide("change", cells.agg(change).scalar()).alias("contribution"),
        (col("ahead") + 1).cast("int").alias("position"),
    )


def weekly_restatements(
    activity: DataFrame, as_of: date, report_hour: int = REPORT_HOUR
) -> DataFrame:
    """Each week's actions, posts and new users as first reported, on the Monday after, and as they stand now."""
    rows = filter_complete_weeks(activity, as_of)

    def reported(arrival: Column) -> Column:
        return arrival <= start_of_day(col("event_week")) + span(
            days=7, hours=report_hour
        )

    # Each row counts towards its post and towards its user, in one pass over the logs.
    post = {"is_user": False, "key": col("post_id"), "source": lit(None).cast("string")}
    user = {"is_user": True, "key": col("user_id"), "source": col("source")}
    earlier_weeks = (
        Window.partitionBy(*post)
        .orderBy("event_week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weeks = (
        rows.select("event_week", "user_id", "received_at", explode_rows(post, user))
        .groupBy("event_week", *post)
        .agg(
            count("user_id").alias("final_actions"),
            count_if(has_user_id() & reported(col("received_at"))).alias(
                "reported_actions"
            ),
            F.min("received_at").alias("arrival"),
        )
        .withColumn("earlier_arrival", F.min("arrival").over(earlier_weeks))
    )

    # A user looked new in a week if that week's rows had arrived and none of an earlier week had.
    is_user, is_post = (
        kind & col("key").isNotNull() for kind in (col("is_user"), ~col("is_user"))
    )
    is_new = col("earlier_arrival").isNull()
    had_arrived = reported(col("arrival"))
    looked_new = had_arrived & (is_new | ~reported(col("earlier_arrival")))
    values = {
        "actions": (
            total("reported_actions", where=is_user),
            total("final_actions", where=is_user),
        ),
        "posts": (count_if(is_post & had_arrived), count_if(is_post)),
        "new_users": (count_if(is_user & looked_new), count_if(is_user & is_new)),
    }
    figures = [
        {"metric": name, "reported_value": col(name)[0], "final_value": col(name)[1]}
        for name in values
    ]
    return (
        weeks.groupBy("event_week")
        .agg(*[array(*versions).alias(name) for name, versions in values.items()])
        .select("event_week", explode_rows(*figures))
        .withColumn("revision", col("final_value") - col("reported_value"))
    )
