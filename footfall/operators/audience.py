"""Audience size and its overlap between the feed and the messenger.

These metrics count accounts, so null user ids and the placeholder id 0 are excluded.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from footfall.functions.aggregates import explode_rows, total
from footfall.functions.clock import start_of_day
from footfall.functions.events import (
    SEGMENTS,
    is_feed_event,
    is_message_event,
    is_valid_user_id,
    service_segment,
)
from footfall.functions.labels import count_label, date_label, format_percent
from footfall.functions.periods import DateRange, before, to_event_date

# Each segment's display name in the daily message and the decimal places of its share.
_SEGMENT_LABELS = {
    "both_services": ("Feed and messenger", 0),
    "only_feed": ("Feed alone", 0),
    "only_messages": ("Messenger alone", 1),
}


def audience_overlap(activity: DataFrame, as_of: date) -> DataFrame:
    """Return a single row with the segment sizes before ``as_of``, their total and the latest feed date.

    Joining the logs would be many-to-many, pairing each of a user's feed events with each of their messages.
    Instead, a single aggregation reduces both logs to one row per user.
    """
    users = (
        activity.filter(before(as_of))
        .groupBy("user_id")
        .agg(
            F.max(when(is_feed_event(), col("time"))).alias("last_feed_time"),
            bool_or(is_message_event()).alias("uses_messages"),
        )
    )
    segment = when(
        is_valid_user_id(),
        service_segment(col("last_feed_time").isNotNull(), col("uses_messages")),
    )
    return users.withColumn("segment", segment).agg(
        *[count_if(col("segment") == name).alias(name) for name in SEGMENTS],
        count("segment").alias("all_users"),
        to_event_date(F.max("last_feed_time")).alias("max_date"),
    )


def audience_summary(overlap: DataFrame) -> DataFrame:
    """Add segment shares, formatted labels and the daily message text to the audience overlap."""
    shares = {f"{name}_share": try_divide(name, "all_users") for name in SEGMENTS}
    labels = {
        f"{name}_label": format_percent(col(f"{name}_share"), decimals)
        for name, (_, decimals) in _SEGMENT_LABELS.items()
    }
    labels["all_users_label"] = count_label(col("all_users"))
    labels["date_label"] = date_label(col("max_date"))

    # concat returns null for a null label, so concat_ws omits that fragment.
    heading = concat_ws(" ", lit("Audience"), concat(lit("through "), "date_label"))
    total_line = concat(lit("All users: "), "all_users_label")
    segment_lines = [
        concat_ws(
            " ",
            lit(f"{title}:"),
            count_label(col(name)),
            concat(lit("("), f"{name}_label", lit(")")),
        )
        for name, (title, _) in _SEGMENT_LABELS.items()
    ]
    text = concat_ws("\n", heading, total_line, *segment_lines)
    return (
        overlap.withColumns(shares).withColumns(labels).withColumn("summary_text", text)
    )


def segment_users_by_service(activity: DataFrame, as_of: date) -> DataFrame:
    """Return each user's segment, event count per service, and first and last active dates."""
    users = (
        activity.filter(is_valid_user_id() & before(as_of))
        .groupBy("user_id")
        .agg(
            count_if(is_feed_event()).alias("feed_rows"),
            count_if(is_message_event()).alias("message_rows"),
            to_event_date(F.min("time")).alias("first_date"),
            to_event_date(F.max("time")).alias("last_date"),
        )
    )
    segment = service_segment(col("feed_rows") > 0, col("message_rows") > 0)
    return users.select("user_id", segment.alias("segment"), *users.columns[1:])


def backfill_audience(activity: DataFrame, report_dates: DateRange) -> DataFrame:
    """Compute the segment sizes for every report date in a range, in a single pass over the logs.

    The counts change only when a user first uses a service, so the series is a running total of new users.
    """
    first_report_date = greatest(date_add(to_event_date(), 1), lit(report_dates.first))
    users = (
        activity.filter(is_valid_user_id() & before(report_dates.last))
        .groupBy("user_id")
        .agg(
            F.min(when(is_feed_event(), first_report_date)).alias("feed"),
            F.min(when(is_message_event(), first_report_date)).alias("messages"),
        )
    )
    new_users = (
        users.select(
            explode_rows(
                *[
                    {"reach": reach, "since": since}
                    for reach, since in _earliest_by_reach().items()
                ]
            )
        )
        .filter(col("since").isNotNull())
        .groupBy("reach", "since")
        .agg(count("*").alias("users"))
    )
    counts_by_report_date = new_users.withColumn(
        "report_date", explode(sequence("since", lit(report_dates.last)))
    )
    date_spine = report_dates.to_frame(activity.sparkSession, "report_date")
    return (
        counts_by_report_date.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("report_date")
        .agg(*_segment_sizes())
    )


def get_latest_successful_runs(runs: DataFrame) -> DataFrame:
    """Return the most recently started successful run for each report date, whose results are authoritative."""
    return (
        runs.filter(col("outcome") == "success")
        .groupBy("report_date")
        .agg(F.max(struct("started_at", "run_id")).alias("last"))
        .select("report_date", "last.run_id", "last.started_at")
    )


def audience_as_published(activity: DataFrame, runs: DataFrame) -> DataFrame:
    """Reconstruct each run's point-in-time audience overlap, using only events received by its start time.

    ``runs`` holds rows from :func:`get_latest_successful_runs`. The logs are read once for all runs and reduced to
    audience deltas by event date and arrival time. Arrivals between consecutive run starts are merged, so the
    number of deltas is bounded by the calendar. Each run takes earlier deltas from a running total, and is joined
    only to those between its report date and its start date.
    """
    activity = activity.filter(col("time").isNotNull())
    feed_days = (
        activity.filter(is_feed_event())
        .groupBy(to_event_date().alias("day"))
        .agg(F.min("received_at").alias("known_at"), lit("feed_day").alias("reach"))
    )
    deltas = _aggregate_changes_by_cutoff(
        _compute_audience_deltas(activity).unionByName(
            feed_days, allowMissingColumns=True
        ),
        runs,
    )

    def is_visible_to_run(run: Column) -> Column:
        return (col("day") < run["report_date"]) & (
            col("known_by") <= run["started_at"]
        )

    first_day, last_day = (
        bound_fn("report_date", to_event_date("started_at"))
        for bound_fn in (least, greatest)
    )
    runs_by_day = (
        runs.withColumn("settled_on", explode(sequence(first_day, last_day)))
        .groupBy("settled_on")
        .agg(collect_list(struct(*runs.columns)).alias("runs"))
    )
    # Emit each delta once with a null run, for the running totals, and once per joined run it is visible to.
    matching_runs = array_append(
        coalesce(F.filter("runs", is_visible_to_run), array()), get("runs", -1)
    )
    run_deltas = (
        deltas.withColumn("settled_on", greatest("day", to_event_date("known_by")))
        .join(runs_by_day, "settled_on", "left")
        .select("reach", "day", "users", "settled_on", inline(matching_runs))
    )
    reaches = explode(lit([*_earliest_by_reach(), "feed_day"])).alias("reach")
    run_baselines = runs.select(
        "*", reaches, date_sub(first_day, 1).alias("settled_on")
    )

    def fill_baseline(agg_fn: Callable[[Column], Column], col_name: str) -> Column:
        reach_window = Window.partitionBy("reach").orderBy("settled_on")
        running_value = agg_fn(when(isnull("run_id"), col(col_name))).over(reach_window)
        return (
            when(isnull("day"), running_value).otherwise(col(col_name)).alias(col_name)
        )

    return (
        run_deltas.unionByName(run_baselines, allowMissingColumns=True)
        .select(
            "report_date",
            "run_id",
            "reach",
            fill_baseline(F.sum, "users"),
            fill_baseline(F.max, "day"),
        )
        .filter(col("run_id").isNotNull())
        .groupBy("report_date", "run_id")
        .agg(
            *_segment_sizes(),
            F.max(when(col("reach") == "feed_day", col("day"))).alias("max_date"),
        )
    )


def _aggregate_changes_by_cutoff(deltas: DataFrame, runs: DataFrame) -> DataFrame:
    """Sum deltas by ``known_by``: the first same-day run start at or after their arrival, or else the next midnight."""
    run_starts = runs.groupBy(to_event_date("started_at").alias("known_on")).agg(
        collect_set("started_at").alias("starts")
    )
    next_start_that_day = array_min(
        F.filter("starts", lambda start: start >= col("known_at"))
    )
    known_by = coalesce(next_start_that_day, start_of_day(date_add("known_on", 1)))
    return (
        deltas.withColumn("known_on", to_event_date("known_at"))
        .join(run_starts, "known_on", "left")
        .groupBy("reach", "day", known_by.alias("known_by"))
        .agg(F.sum("users").alias("users"))
    )


def _compute_audience_deltas(activity: DataFrame) -> DataFrame:
    """Return ``reach, day, known_at, users`` deltas that sum to the user count as of any event date and arrival time.

    A user is counted from the earliest arrival among their events up to a given date. If a later date's event
    arrived before all earlier ones, the user is retracted (-1) at the old arrival time and added (+1) at the new one.
    """
    user_days = (
        activity.filter(is_valid_user_id())
        .groupBy("user_id", to_event_date().alias("day"))
        .agg(
            F.min(when(is_feed_event(), col("received_at"))).alias("feed"),
            F.min(when(is_message_event(), col("received_at"))).alias("messages"),
        )
    )
    earlier_days_window = (
        Window.partitionBy("user_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    arrival_times = _earliest_by_reach()
    arrivals_with_previous = user_days.withColumns(
        {
            f"{reach}_so_far": F.min(arrival).over(earlier_days_window)
            for reach, arrival in arrival_times.items()
        }
    ).select(
        "day",
        explode_rows(
            *[
                {"reach": reach, "new": arrival, "old": col(f"{reach}_so_far")}
                for reach, arrival in arrival_times.items()
            ]
        ),
    )
    return (
        arrivals_with_previous.filter(col("old").isNull() | (col("new") < col("old")))
        .select(
            "reach",
            "day",
            explode_rows(
                {"known_at": col("new"), "users": 1},
                {"known_at": col("old"), "users": -1},
            ),
        )
        .filter(col("known_at").isNotNull())
    )


def _earliest_by_reach() -> dict[str, Column]:
    """Return first-seen expressions for each service and the app, from the ``feed`` and ``messages`` columns."""
    return {
        "feed": col("feed"),
        "messages": col("messages"),
        "app": least("feed", "messages"),
    }


def _segment_sizes() -> list[Column]:
    """Return aggregate expressions that derive segment sizes from ``users`` per ``reach`` by inclusion-exclusion."""
    feed_users, message_users, app_users = (
        total("users", where=col("reach") == reach) for reach in _earliest_by_reach()
    )
    return [
        (feed_users + message_users - app_users).alias("both_services"),
        (app_users - message_users).alias("only_feed"),
        (app_users - feed_users).alias("only_messages"),
        app_users.alias("all_users"),
    ]
