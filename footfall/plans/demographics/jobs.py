"""Jobs for user demographics. They cover all log rows, including the current day's."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.defaults import REPORT_DATE, TOP_N
from footfall.functions.labels import count_label, format_percent
from footfall.operators import demographics
from footfall.sinks.dated import write_report_partition
from footfall.sources.activity import read_activity


def demographic_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users for each combination of age band, gender, OS, country and city."""
    return demographics.count_users_by_cell(read_activity(spark, data_dir))


def demographic_report(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the audience breakdown by gender, age band and OS, plus the top countries and cities."""
    report = demographics.demographic_report(demographic_cells(spark, data_dir))
    return write_report_partition(report, output_dir, "demographic_report", report_date)


def users_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user counts and shares by gender."""
    return _with_chart_labels(
        demographics.summarise_by_dimension(
            demographic_cells(spark, data_dir), "gender"
        )
    )


def users_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user counts and shares by age band."""
    return _with_chart_labels(
        demographics.summarise_by_dimension(demographic_cells(spark, data_dir), "age")
    )


def users_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user counts and shares by operating system."""
    return _with_chart_labels(
        demographics.summarise_by_dimension(demographic_cells(spark, data_dir), "os")
    )


def top_countries(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` countries by user count."""
    return _with_chart_labels(
        demographics.get_top_categories(
            demographic_cells(spark, data_dir), "country", n
        )
    )


def top_cities(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` city names by user count, regardless of country."""
    return _with_chart_labels(
        demographics.get_top_categories(demographic_cells(spark, data_dir), "city", n)
    )


def demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users for every grouping set of age band, gender, OS and country, without double counting."""
    return demographics.build_demographic_cube(read_activity(spark, data_dir))


def top_cities_per_country(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Return the top ``n`` cities per country, counting same-named cities in different countries separately."""
    return demographics.top_cities_per_country(read_activity(spark, data_dir), n)


def _with_chart_labels(counts: DataFrame) -> DataFrame:
    """Add chart labels: the count with thousands separators and, if present, the share as a percentage."""
    counts = counts.withColumn("users_label", count_label(counts["users"]))
    return (
        counts.withColumn("share_label", format_percent(counts["share"]))
        if "share" in counts.columns
        else counts
    )
