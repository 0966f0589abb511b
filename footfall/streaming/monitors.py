"""Windowed real-time metrics. Only rows that arrive within a day are counted, and older state is evicted.

A window's metrics are published as soon as it has data and are updated as more rows arrive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_set,
    get,
    inline,
    lit,
    sort_array,
    struct,
    unix_micros,
    when,
    window,
)

from footfall.functions.aggregates import indicator, total
from footfall.functions.clock import MICROS_PER_SECOND, time_bucket_start, to_wall_clock
from footfall.functions.events import is_like, is_view
from footfall.functions.periods import week_of
from footfall.sources.activity import combine_activity
from footfall.sources.tables import FEED_ACTIONS
from footfall.streaming.changes import deduplicate_stream, current_batch_timestamp
from footfall.streaming.event_time import filter_on_time_rows
from footfall.streaming.live_table import ShardedTable, project_log_tables
from footfall.streaming.totals import WeeklyTotals

# Attribution window: a view converts if the same user likes the post within this many minutes. Must divide 60.
CONVERSION_MINUTES = 30
_CONVERSION_MICROS = CONVERSION_MINUTES * 60 * MICROS_PER_SECOND


class LiveActiveUsers(WeeklyTotals):
    """Exact distinct user and action counts per service, in one-hour windows that slide every 15 minutes."""

    inputs = project_log_tables()
    keys = {"event_week": "date", "service": "string", "window_start": "timestamp_ntz"}
    counts = ("users", "actions")

    def changes(self, feed: DataFrame, messages: DataFrame) -> DataFrame:
        events = combine_activity(
            filter_on_time_rows(feed), filter_on_time_rows(messages)
        ).select("service", window("event_time", "1 hour", "15 minutes"), "user_id")
        new_users = deduplicate_stream(
            events, "service", "window", "user_id"
        ).withColumn("users", lit(1))
        deltas = new_users.unionByName(
            events.withColumn("actions", lit(1)), allowMissingColumns=True
        )
        return deltas.select("service", "window.start", *self.counts)

    def batch_totals(self, deltas: DataFrame) -> DataFrame:
        # Aggregate first: converting to wall-clock time once per window is much cheaper than once per row.
        return (
            deltas.groupBy("service", "start")
            .agg(*[total(name).alias(name) for name in self.counts])
            .select(
                "service",
                to_wall_clock(col("start")).alias("window_start"),
                *self.counts,
            )
            .withColumn("event_week", week_of("window_start"))
        )

    def read(self) -> DataFrame:
        return super().read().drop("event_week")


class LiveViewConversion(ShardedTable, WeeklyTotals):
    """Hourly counts of distinct views and of views converted by a like within the attribution window.

    State is keyed by ``CONVERSION_MINUTES`` time bucket and (user, post) shard. Each entry holds the bucket's
    distinct views plus the likes in that bucket and the next. Device clock resolution therefore bounds how much
    one (user, post) pair adds to an entry, even for a bot on a pinned post. Views and likes are never joined and
    may arrive in either order.
    """

    inputs = (
        FEED_ACTIONS.narrowed("user_id", "time", "post_id", "action", "received_at"),
    )
    keys = {"event_week": "date", "hour_start": "timestamp_ntz"}
    counts = ("views", "converted_views")

    def changes(self, feed: DataFrame) -> DataFrame:
        sliding_window = window(
            "event_time",
            f"{2 * CONVERSION_MINUTES} minutes",
            f"{CONVERSION_MINUTES} minutes",
        )
        offset = unix_micros("event_time") - unix_micros("window.start")
        buckets = (
            filter_on_time_rows(
                feed.filter(col("post_id").isNotNull() & (is_view() | is_like()))
            )
            .select(
                "user_id",
                "post_id",
                "event_time",
                is_like().alias("is_like"),
                sliding_window,
            )
            .withColumns(
                {
                    "offset": offset,
                    "batch": current_batch_timestamp(),
                    "shard": self.shard_of("user_id", "post_id"),
                }
            )
            .filter(col("is_like") | (col("offset") < _CONVERSION_MICROS))
            .groupBy("shard", "window")
            .agg(
                collect_set(
                    struct("user_id", "post_id", "offset", "is_like", "batch")
                ).alias("now")
            )
            .withColumns(
                {
                    "now": sort_array("now", asc=False),
                    "batch": current_batch_timestamp(),
                }
            )
            .withColumn(
                "before",
                F.filter("now", lambda action: action["batch"] != col("batch")),
            )
        )
        # Inside a generator (``inline``), each array aggregate is evaluated once rather than once per field used.
        counts = struct(
            *[_conversion_counts(col(name)).alias(name) for name in ("now", "before")]
        )
        return (
            buckets.select(
                to_wall_clock(col("window.start")).alias("slot"), inline(array(counts))
            )
            .select(
                "slot",
                *[
                    (col("now")[name] - col("before")[name]).alias(name)
                    for name in self.counts
                ],
            )
            .withColumn("hour_start", time_bucket_start(60, "slot"))
            .withColumn("event_week", week_of("slot"))
        )

    def read(self) -> DataFrame:
        counts = super().read().drop("event_week")
        return counts.withColumn("conversion", col("converted_views") / col("views"))


def _conversion_counts(actions: Column) -> Column:
    """Count ``views`` and ``converted_views`` in one state entry's actions, which must be sorted descending.

    Each (user, post) pair is scanned in reverse time order, so a like precedes views with the same timestamp and
    duplicate views are adjacent. The last like scanned is the earliest one at or after the current view.
    """

    def make_accumulator(
        like: Column, view: Column, views: Column, converted: Column
    ) -> Column:
        return struct(
            like.alias("like"),
            view.alias("view"),
            views.alias("views"),
            converted.alias("converted_views"),
        )

    def accumulate(acc: Column, action: Column) -> Column:
        def is_followed_by(later_action: Column, max_gap_micros: int) -> Column:
            same_key = (later_action["user_id"] == action["user_id"]) & (
                later_action["post_id"] == action["post_id"]
            )
            return same_key & (
                later_action["offset"] <= action["offset"] + max_gap_micros
            )

        like = acc["like"]
        view = acc["view"]
        views = acc["views"]
        converted = acc["converted_views"]
        return (
            when(action["is_like"], make_accumulator(action, view, views, converted))
            .when(is_followed_by(view, 0), acc)
            .otherwise(
                make_accumulator(
                    like,
                    action,
                    views + 1,
                    converted + indicator(is_followed_by(like, _CONVERSION_MICROS)),
                )
            )
        )

    null_action = get(actions, -1)
    return aggregate(
        actions, make_accumulator(null_action, null_action, lit(0), lit(0)), accumulate
    )
