"""Display formatting for numbers and dates. Rounding is half-even, and null inputs return null."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, date_format, format_number, lit, replace


def count_label(count: Column, separator: str = " ") -> Column:
    """Format an integer with a thousands separator, a space by default: ``1 234 567``."""
    return _format_number(count, decimals=0, separator=separator)


def format_percent(ratio: Column, decimals: int = 0) -> Column:
    """Format a ratio as a percentage: 0.125 becomes ``12%``."""
    return concat(_format_number(ratio * 100, decimals), lit("%"))


def millions_label(count: Column) -> Column:
    """Format a count in millions with one decimal place: 250000 becomes ``0.2``."""
    return _format_number(count / 1e6, decimals=1)


def date_label(day: Column) -> Column:
    """Format a date as dd.MM.yyyy: ``05.01.2024``."""
    return date_format(day, "dd.MM.yyyy")


def _format_number(value: Column, decimals: int, separator: str = "") -> Column:
    return replace(format_number(value, decimals), lit(","), lit(separator))
