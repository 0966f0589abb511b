"""Data points and display labels for the report's charts."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from footfall.functions.aggregates import explode_rows
from footfall.functions.labels import count_label, date_label, format_percent


def build_chart_points(
    audience: DataFrame,
    new_users: DataFrame,
    retention: DataFrame,
    engagement: DataFrame,
) -> DataFrame:
    """Union the demographic report and the three time series into ``chart, series, item, n_days, value, label`` rows."""
    dimension = col("dimension")
    users = col("users")
    share = col("share")
    is_pie_chart = dimension.isin("gender", "os")
    users_label = when(
        dimension.isin("country", "city"), count_label(users, ",")
    ).otherwise(users.cast("string"))
    value = when(is_pie_chart, share).otherwise(users)
    label = when(is_pie_chart, format_percent(share)).otherwise(users_label)

    source = col("source")
    retention_rate = col("rr")
    cohort = date_label(col("start_date"))
    week = col("event_week")
    actions_point = _chart_point(
        "actions", week, col("actions"), col("actions_millions")
    )
    charts = [
        audience.select(
            explode_rows(_chart_point(dimension, col("category"), value, label))
        ),
        new_users.select(
            explode_rows(
                _chart_point(
                    "new_users", col("reg_week"), col("new_users"), series=source
                )
            )
        ),
        retention.select(
            explode_rows(
                _chart_point(
                    "retention",
                    cohort,
                    retention_rate,
                    format_percent(retention_rate),
                    source,
                    col("n_days"),
                )
            )
        ),
        engagement.select(
            explode_rows(actions_point, _chart_point("posts", week, col("posts")))
        ),
    ]
    return reduce(DataFrame.union, charts)


def _chart_point(
    chart: Column | str,
    item: Column,
    value: Column,
    label: Column | None = None,
    series: Column | None = None,
    n_days: Column | None = None,
) -> dict[str, Column]:
    """Build the columns of one chart point. ``label`` defaults to ``value`` cast to a string."""
    return {
        "chart": lit(chart),
        "series": lit(series).cast("string"),
        "item": item.cast("string"),
        "n_days": lit(n_days).cast("long"),
        "value": value.cast("double"),
        "label": value.cast("string") if label is None else label,
    }
