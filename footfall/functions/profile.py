"""Age and gender categories used in the report."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from footfall.defaults import AGE_BIN_EDGES


def age_band(age: Column, edges: Sequence[int] = AGE_BIN_EDGES) -> Column:
    """Bucket an age into a band. Negative ages fall into the first band and null ages into the last."""
    if not edges or list(edges) != sorted(set(edges)):
        raise ValueError(f"age edges must rise, but are {edges}")
    bounded_bands = [
        when(age < upper, f"{lower}-{upper - 1}")
        for lower, upper in zip((0, *edges), edges)
    ]
    return coalesce(*bounded_bands, lit(f"{edges[-1]}+"))


def gender_label(gender: Column) -> Column:
    """Map code 0 to ``male`` and any other value, including null, to ``female``."""
    return when(gender == 0, "male").otherwise("female")


def profile_categories(age_edges: Sequence[int] = AGE_BIN_EDGES) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that replaces ``age`` and ``gender`` with their category labels."""
    return {
        "age": age_band(col("age"), age_edges),
        "gender": gender_label(col("gender")),
    }
