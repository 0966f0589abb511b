"""Evaluation metrics for predictions on held-out data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, try_divide

from footfall.functions.aggregates import explode_rows, total
from footfall.operators.hot_keys import Running, with_preceding_aggregates

# Buckets per unit of score range. Bucketing only distributes the work; the ranking is still exact.
_NUM_SCORE_BUCKETS = 10_000


def evaluate_ranking(
    predictions: DataFrame, label_col: str, *score_cols: str
) -> DataFrame:
    """Return the ROC AUC, mean score and observed positive rate for each score column."""
    value = col("value")
    positives = col("positives")
    negatives = col("negatives")
    counts_by_score = (
        predictions.select(
            label_col,
            explode_rows(
                *[
                    {"score": name, "value": col(name).cast("double")}
                    for name in score_cols
                ]
            ),
        )
        .groupBy("score", "value")
        .agg(
            count_if(label_col).alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        )
    )
    negatives_below = col("lower") + negatives / 2
    num_examples = F.sum(positives + negatives)
    num_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        with_preceding_aggregates(
            counts_by_score,
            ["score"],
            value,
            floor(value * _NUM_SCORE_BUCKETS),
            {"lower": Running.sum(negatives)},
        )
        .groupBy("score")
        .agg(
            num_examples.alias("examples"),
            try_divide(F.sum(positives * negatives_below), num_pairs).alias(
                "area_under_roc"
            ),
            (F.sum(value * (positives + negatives)) / num_examples).alias("mean_score"),
            (F.sum(positives) / num_examples).alias("outcome_rate"),
        )
    )


def forecast_errors(
    forecasts: DataFrame, actual_col: str, *forecast_cols: str
) -> DataFrame:
    """Return each forecast column's total absolute error and its ratio to the actual total (WAPE)."""
    errors = [
        {"method": name, "error": F.abs(col(name).cast("double") - col(actual_col))}
        for name in forecast_cols
    ]
    return (
        forecasts.select(actual_col, explode_rows(*errors))
        .groupBy("method")
        .agg(
            total("error").alias("absolute_error"),
            total(actual_col).alias("actual_total"),
        )
        .withColumn("relative_error", try_divide("absolute_error", "actual_total"))
    )
