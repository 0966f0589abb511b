"""Streaming versions of the daily report's sections. Every row is counted, however late it arrives."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_remove,
    col,
    collect_set,
    count,
    lit,
    shiftright,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from footfall.defaults import CHANNELS, REPORT_DATE, RETENTION_DAYS
from footfall.functions.aggregates import indicator, explode_rows
from footfall.functions.events import (
    SEGMENTS,
    SERVICES,
    has_user_id,
    is_valid_user_id,
    service_segment,
)
from footfall.functions.periods import week_of
from footfall.operators.retention import (
    explode_cohort_visits,
    get_retention_window,
    visits,
    with_retention_rates,
)
from footfall.sinks.dated import DatedTable, UpsertTable
from footfall.sinks.files import Location
from footfall.sinks.scratch import Scratch
from footfall.sources.activity import combine_activity
from footfall.streaming.changes import deduplicate_stream, current_batch_timestamp
from footfall.streaming.live_table import project_log_tables
from footfall.streaming.totals import SnapshotTotals, WeeklyTotals


def _timestamped_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    return combine_activity(feed, messages).filter(col("time").isNotNull())


class LiveAudienceOverlap(SnapshotTotals):
    """User counts for the three segments. A user who adopts the second service is removed from their old segment."""

    inputs = project_log_tables()
    keys = {}
    counts = (*SEGMENTS, "all_users")

    def changes(self, feed: DataFrame, messages: DataFrame) -> DataFrame:
        def first_and_last_batch(service: str) -> Column:
            """Return the first and last batch with a row for the service, to detect activity in earlier batches."""
            batch_ts = when(col("service") == service, col("batch"))
            return array_compact(array(F.min(batch_ts), F.max(batch_ts))).alias(service)

        users = (
            _timestamped_activity(feed, messages)
            .filter(is_valid_user_id())
            .withColumn("batch", current_batch_timestamp())
            .groupBy("user_id")
            .agg(*map(first_and_last_batch, SERVICES))
            .withColumn("batch", current_batch_timestamp())
        )
        new_segment = service_segment(*[size(service) > 0 for service in SERVICES])
        old_segment = service_segment(
            *[size(array_remove(service, col("batch"))) > 0 for service in SERVICES]
        )
        return users.select(
            *[
                (
                    indicator(new_segment == segment)
                    - indicator(old_segment == segment)
                ).alias(segment)
                for segment in SEGMENTS
            ],
            indicator(old_segment.isNull()).alias("all_users"),
        )


class LiveWeeklyNewUsers(WeeklyTotals):
    """New users per week and channel. A late row from an earlier week reassigns its user to that week.

    State stores two weeks per user: their earliest week and the week they were first counted in. The few
    reassigned users are also tracked in a table, which records the week to decrement if they are reassigned again.
    """

    inputs = project_log_tables("source")
    keys = {"reg_week": "date", "source": "string"}
    counts = ("new_users",)

    def changes(self, feed: DataFrame, messages: DataFrame) -> DataFrame:
        return (
            _timestamped_activity(feed, messages)
            .filter(has_user_id())
            .withColumns({"week": week_of(), "batch": current_batch_timestamp()})
            .groupBy("user_id", "source")
            .agg(
                F.min(struct("week", "batch")).alias("earliest"),
                F.min(struct("batch", "week")).alias("first"),
            )
            .withColumn("batch", current_batch_timestamp())
            .filter(col("earliest.batch") == col("batch"))
            .select(
                "user_id",
                "source",
                col("first.week").alias("first_week"),
                col("earliest.week").alias("week"),
            )
        )

    def batch_totals(self, deltas: DataFrame) -> DataFrame:
        return deltas

    def add(self, batch_id: int, deltas: DataFrame) -> bool:
        is_reassigned = col("week") < col("first_week")
        with Scratch(self.location.spark, "new-users") as scratch:
            users, metrics = scratch.save_and_measure(
                deltas, weeks=collect_set(when(is_reassigned, col("first_week")))
            )
            reassigned_users = users.filter(is_reassigned)
            initial_assignments = reassigned_users.withColumns(
                {"week": col("first_week"), "moves_now": lit(True)}
            )
            decrements = (
                initial_assignments.unionByName(
                    self._moved.table.read_dates(metrics["weeks"]),
                    allowMissingColumns=True,
                )
                .groupBy("user_id", "source")
                .agg(
                    F.min("week").alias("reg_week"),
                    (-count("moves_now")).alias("new_users"),
                )
            )
            increments = users.select(
                "user_id",
                "source",
                col("week").alias("reg_week"),
                lit(1).alias("new_users"),
            )
            # Write the totals first, because they depend on the reassignments as of the previous batch.
            super().add(batch_id, self.summed(increments.unionByName(decrements)))
            return self._moved.apply(batch_id, reassigned_users)

    @property
    def _moved(self) -> UpsertTable:
        schema = StructType.fromDDL(
            "user_id bigint, source string, first_week date, week date"
        )
        return UpsertTable(
            DatedTable(self.location / "moved_users", schema, "first_week"),
            lambda df: df.groupBy("user_id", "source", "first_week").agg(
                F.min("week").alias("week")
            ),
        )


class LiveWeeklyEngagement(WeeklyTotals):
    """Action and exact distinct post counts per week, including the current partial week."""

    inputs = project_log_tables("post_id")
    keys = {"event_week": "date"}
    # ``log_rows`` keeps a week in the table even if none of its rows has a user or a post.
    counts = ("actions", "posts", "log_rows")

    def changes(self, feed: DataFrame, messages: DataFrame) -> DataFrame:
        events = _timestamped_activity(feed, messages).withColumn(
            "event_week", week_of()
        )
        actions = events.select(
            "event_week",
            indicator(has_user_id()).alias("actions"),
            lit(1).alias("log_rows"),
        )
        new_posts = deduplicate_stream(
            events.filter(col("post_id").isNotNull()), "event_week", "post_id"
        )
        return actions.unionByName(
            new_posts.select("event_week", lit(1).alias("posts")),
            allowMissingColumns=True,
        )

    def read(self) -> DataFrame:
        return super().read().drop("log_rows")


class LiveCohortRetention(SnapshotTotals):
    """Retention triangle for one report date. Late rows can move a user and their active days to an earlier cohort."""

    inputs = project_log_tables("source")
    keys = {"source": "string", "start_date": "date", "n_days": "bigint"}
    counts = ("users",)

    def __init__(
        self,
        location: Location,
        report_date: date = REPORT_DATE,
        channels: Sequence[str] = CHANNELS,
        lookback_days: int = RETENTION_DAYS,
    ) -> None:
        # State stores days as offsets from the window start, so each report date needs its own state.
        super().__init__(location / str(report_date))
        self.window = get_retention_window(report_date, lookback_days)
        self.channels = channels

    def changes(self, feed: DataFrame, messages: DataFrame) -> DataFrame:
        """Return retention deltas. State records the batch that first saw each visit, to identify new visits."""

        def active_days(predicate: Callable[[Column], Column]) -> Column:
            return array_compact(
                transform(
                    "seen",
                    lambda seen_at, visit: when(
                        predicate(seen_at), shiftright(visit, 1)
                    ),
                )
            )

        batch_ts = col("batch")
        first_seen = [
            F.min(when(col("visit") == visit, batch_ts))
            for visit in range(2 * len(self.window))
        ]
        current_days = active_days(lambda seen_at: seen_at.isNotNull())
        previous_days = active_days(lambda seen_at: seen_at != batch_ts)
        users = (
            visits(combine_activity(feed, messages), self.window, self.channels)
            .withColumn("batch", current_batch_timestamp())
            .groupBy("source", "user_id")
            .agg(array(*first_seen).alias("seen"))
            .withColumn("batch", current_batch_timestamp())
            .filter(array_contains("seen", batch_ts))
            .select(
                "source",
                explode_rows(
                    {"days": current_days, "users": 1},
                    {"days": previous_days, "users": -1},
                ),
            )
        )
        return explode_cohort_visits(users.filter(size("days") > 0), self.window)

    def read(self) -> DataFrame:
        return with_retention_rates(super().read()).drop("first_cohort")
