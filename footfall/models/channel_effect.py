"""Estimate how much of the retention gap between two acquisition channels is explained by user mix."""

import json
from collections.abc import Sequence
from datetime import date
from itertools import accumulate

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    count,
    from_json,
    lit,
    pmod,
    regexp_extract,
    sqrt,
    struct,
    to_json,
    try_divide,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from footfall.defaults import CHANNELS
from footfall.functions.aggregates import total
from footfall.functions.profile import profile_categories
from footfall.models.logistic import WEIGHT_DECIMALS, sigmoid
from footfall.operators.cohorts import (
    MILESTONE_DAYS,
    Z_95,
    count_day_n_retention,
    build_user_timelines,
)
from footfall.sinks.scratch import Scratch

PROFILE_COLUMNS = ("age", "gender", "os", "country", "city")

# Cities are hashed into this many buckets so that free-text values do not increase the model size.
CITY_HASH_BUCKETS = 2**16


def channel_effect_adjusted(
    activity_df: DataFrame,
    as_of: date,
    channels: tuple[str, str] = CHANNELS,
    days: Sequence[int] = MILESTONE_DAYS,
    city_slots: int = CITY_HASH_BUCKETS,
) -> DataFrame:
    """Return the raw and adjusted day-N retention gap (first channel minus second) for each N.

    A logistic regression estimates each user's propensity to be acquired through the first channel from their
    age band, gender, OS, country, city and sign-up date. Users are then weighted by their propensity for the
    *other* channel (overlap weights; Li, Morgan and Zaslavsky, JASA 2018). This balances the covariates across
    channels, and unlike inverse propensity weighting, no weight exceeds 1. The confidence interval treats the
    weights as fixed. Confounders that the logs do not record are not adjusted for.
    """
    feature_indices, num_features = _build_feature_indices(city_slots)
    users_df = (
        build_user_timelines(activity_df, as_of, origin=("source", *PROFILE_COLUMNS))
        .filter(col("source").isin(*channels))
        .withColumns(profile_categories())
        .select(
            "reg_date",
            "dates",
            (col("source") == channels[0]).alias("treated"),
            feature_indices.alias("traits"),
        )
    )
    with Scratch(activity_df.sparkSession, "channel-effect") as scratch:
        users_df = scratch.save(users_df)
        scored_df = users_df.withColumn(
            "propensity", _fit_propensity(users_df, num_features, scratch)
        )
        counts_df = count_day_n_retention(
            scored_df, as_of, days, ["treated", "propensity"]
        )
        return scratch.result(
            scratch.save(_compute_retention_gaps(counts_df, channels))
        )


def _build_feature_indices(city_slots: int) -> tuple[Column, int]:
    """Return a user's active feature indices in ascending order, and the total number of features.

    Each covariate has its own index range. Age bands, genders and up to eleven years of dates have no collisions.
    """
    feature_specs = [
        (regexp_extract("age", r"\d+", 0).cast("int"), 128),
        ((col("gender") == "male").cast("int"), 2),
        (unix_date("reg_date"), 4096),
        (xxhash64("os"), 1024),
        (xxhash64("country"), 16384),
        (xxhash64("city"), city_slots),
    ]
    offsets = [0, *accumulate(size for _, size in feature_specs)]
    indices = [
        (offset + pmod(value, size)).cast("int")
        for offset, (value, size) in zip(offsets, feature_specs)
    ]
    return array(*indices), offsets[-1]


def _one_hot(indices: Column, size: int) -> Column:
    """Build a sparse vector with ones at ``indices``, parsing it from JSON to avoid a Python UDF."""
    ones = array_repeat(lit(1.0), F.size(indices))
    sparse_vector = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        ones.alias("values"),
    )
    return from_json(to_json(array(sparse_vector)), ArrayType(VectorUDT()))[0]


def _fit_propensity(users_df: DataFrame, num_features: int, scratch: Scratch) -> Column:
    """Fit a propensity model for ``treated`` and return the score as an expression over the ``traits`` column."""
    label = col("treated").cast("double").alias("label")
    grouped_df, counts = scratch.save_and_measure(
        users_df.groupBy("traits", label).agg(count("*").alias("users")),
        everyone=total("users"),
        treated=total("users", where=col("label") == 1),
    )
    if counts["treated"] in (0, counts["everyone"]):
        return lit(0.5)
    training_df = grouped_df.withColumn(
        "features", _one_hot(col("traits"), num_features)
    )
    # The L2 penalty is a Gaussian prior on each coefficient; it noticeably shrinks only rare categories.
    model = LogisticRegression(
        weightCol="users",
        regParam=1 / counts["everyone"],
        standardization=False,
        maxIter=100,
        tol=1e-4,
    ).fit(training_df)

    # Passing the coefficients to Spark as one JSON string is much faster than using thousands of literals.
    coefficients_json = json.dumps(
        model.coefficients.toArray().round(WEIGHT_DECIMALS).tolist()
    )
    coefficients = from_json(lit(coefficients_json), "array<double>")
    intercept = lit(round(model.intercept, WEIGHT_DECIMALS))
    return sigmoid(
        aggregate("traits", intercept, lambda acc, index: acc + coefficients[index])
    )


def _compute_retention_gaps(
    counts_df: DataFrame, channels: tuple[str, str]
) -> DataFrame:
    treated = col("treated")
    propensity = col("propensity")
    channel_metrics = _retention_metrics(treated, 1 - propensity), _retention_metrics(
        ~treated, propensity
    )

    def get_channel_columns(metric: str) -> list[Column]:
        return [
            metrics[metric].alias(f"{channel}_{metric}")
            for channel, metrics in zip(channels, channel_metrics)
        ]

    treatment, control = channel_metrics
    gap = col("adjusted_gap")
    margin = Z_95 * col("standard_error")
    return (
        counts_df.groupBy("n_days")
        .agg(
            *get_channel_columns("users"),
            *get_channel_columns("retention"),
            (treatment["retention"] - control["retention"]).alias("raw_gap"),
            *get_channel_columns("adjusted_retention"),
            (treatment["adjusted_retention"] - control["adjusted_retention"]).alias(
                "adjusted_gap"
            ),
            sqrt(treatment["variance"] + control["variance"]).alias("standard_error"),
        )
        .withColumns({"gap_low": gap - margin, "gap_high": gap + margin})
        .withColumn("remaining_share", try_divide(gap, "raw_gap"))
    )


def _retention_metrics(in_channel: Column, weight: Column) -> dict[str, Column]:
    """Return one channel's user count, raw and weighted retention, and the weighted rate's sampling variance."""

    def channel_sum(value: Column) -> Column:
        return total(value, where=in_channel).cast("double")

    users = col("users")
    retained = col("retained")
    rate = try_divide(channel_sum(weight * retained), channel_sum(weight * users))
    retained_sq_weights = channel_sum(weight * weight * retained)
    churned_sq_weights = channel_sum(weight * weight * (users - retained))
    return {
        "users": total(users, where=in_channel),
        "retention": try_divide(channel_sum(retained), channel_sum(users)),
        "adjusted_retention": rate,
        "variance": try_divide(
            retained_sq_weights * (1 - rate) ** 2 + churned_sq_weights * rate**2,
            channel_sum(weight * users) ** 2,
        ),
    }
