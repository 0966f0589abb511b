"""Deterministic, hash-based user sampling: stable panels and bootstrap confidence intervals."""

from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    percentile,
    shiftrightunsigned,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from footfall.defaults import CHANNELS
from footfall.functions.events import (
    has_user_id,
    is_feed_event,
    is_message_event,
    is_like,
    is_view,
)
from footfall.operators.weekly import filter_complete_weeks

_GROUP_KEY = ["event_week", "source"]


def user_panel(events_df: DataFrame, fraction: float, salt: str = "panel") -> DataFrame:
    """Return all rows for a sample of users. The same ``salt`` selects the same users across logs and runs."""
    if not 0 < fraction <= 1:
        raise ValueError(
            f"a panel's fraction must lie above 0 and up to 1, but is {fraction}"
        )
    normalised_hash = (
        shiftrightunsigned(xxhash64(lit(salt), col("user_id").cast("long")), 11) / 2**53
    )
    return events_df.where(has_user_id() & (normalised_hash < fraction))


def summarise_panel_users(panel_df: DataFrame, fraction: float) -> DataFrame:
    """Return each panel user's feed and message row counts and sampling weight."""
    return panel_df.groupBy("user_id").agg(
        count_if(is_feed_event()).alias("feed_rows"),
        count_if(is_message_event()).alias("message_rows"),
        lit(1 / fraction).alias("weight"),
    )


def bootstrap_like_rate(
    feed_df: DataFrame,
    as_of: date,
    sources: Sequence[str] = CHANNELS,
    num_replicates: int = 2000,
    min_users: int = 10,
) -> DataFrame:
    """Compute weekly likes per view by channel, with a 95% confidence interval from a user-level bootstrap.

    A Poisson bootstrap gives each user an independent Poisson(1) weight, so m users with the same view and
    like counts have a combined Poisson(m) weight. Resampling therefore runs on distinct (views, likes) pairs,
    and its cost barely grows with the number of users.
    """
    histogram_df = (
        filter_complete_weeks(feed_df, as_of)
        .where(has_user_id() & col("source").isin(list(sources)))
        .groupBy(*_GROUP_KEY, "user_id")
        .agg(count_if(is_view()).alias("views"), count_if(is_like()).alias("likes"))
        .where(col("views") > 0)
        .groupBy(*_GROUP_KEY, "views", "likes")
        .agg(count("*").alias("users"))
    )
    is_observed = col("replicate") == 0
    rate = col("rate")
    ci_bounds = percentile(when(~is_observed, rate), [0.025, 0.975])
    return (
        _compute_bootstrap_replicates(histogram_df, num_replicates)
        .groupBy(*_GROUP_KEY)
        .agg(
            F.max(when(is_observed, col("users"))).alias("users"),
            F.max(when(is_observed, rate)).alias("like_rate"),
            ci_bounds[0].alias("rate_low"),
            ci_bounds[1].alias("rate_high"),
        )
        .where(col("users") >= min_users)
    )


def _compute_bootstrap_replicates(
    histogram_df: DataFrame, num_replicates: int
) -> DataFrame:
    """Compute ``users`` and the like ``rate`` per group and replicate. Replicate 0 is the observed sample."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (week, source), group_pdf in batch.groupby(_GROUP_KEY):
                sums = np.zeros((3, num_replicates + 1), dtype=np.int64)
                for row in group_pdf.itertuples():
                    weights = np.random.default_rng(row.seed).poisson(
                        row.users, num_replicates + 1
                    )
                    weights[0] = row.users
                    sums += np.outer((1, row.views, row.likes), weights)
                sums_pdf = pd.DataFrame(sums.T, columns=["users", "views", "likes"])
                yield sums_pdf.assign(
                    event_week=week, source=source, replicate=sums_pdf.index
                )

    # The histogram is small but CPU-heavy to resample, so repartition by group and view-count bucket to use all cores.
    num_partitions = histogram_df.sparkSession.sparkContext.defaultParallelism
    return (
        histogram_df.withColumn(
            "seed", shiftrightunsigned(xxhash64(*_GROUP_KEY, "views", "likes"), 1)
        )
        .repartition(num_partitions, *_GROUP_KEY, floor(sqrt("views") / 16))
        .sortWithinPartitions(*_GROUP_KEY)
        .mapInPandas(
            compute_partial_sums,
            "event_week date, source string, replicate long, users long, views long, likes long",
        )
        .groupBy(*_GROUP_KEY, "replicate")
        .agg(
            F.sum("users").alias("users"),
            try_divide(F.sum("likes"), F.sum("views")).alias("rate"),
        )
    )
