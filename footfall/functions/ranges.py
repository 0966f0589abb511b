"""Range partitioning by key, using a deterministic expression that any job can reproduce."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    from_json,
    get,
    lit,
    percentile_approx,
    when,
)


@dataclass(frozen=True)
class Ranges:
    """Contiguous ranges of a 64-bit key, defined by their lower bounds. The bounds are stable across task retries."""

    starts: tuple[int, ...]

    @classmethod
    def of_keys(cls, df: DataFrame, key: Column, num_ranges: int) -> "Ranges":
        """Create up to ``num_ranges`` ranges with roughly equal row counts. Each starts at an existing key."""
        probabilities = _array_literal(
            [i / num_ranges for i in range(num_ranges)], "double"
        )
        min_key, quantiles = df.agg(
            F.min(key), percentile_approx(key, probabilities, 20 * num_ranges)
        ).first()
        return cls(tuple(sorted({min_key, *quantiles[1:]})) if quantiles else ())

    @classmethod
    def of_hashes(cls, num_ranges: int) -> "Ranges":
        """Create equal-width ranges for a uniformly distributed 64-bit hash."""
        return cls(tuple(2**64 * i // num_ranges - 2**63 for i in range(num_ranges)))

    def number(self, key: Column) -> Column:
        """Find the zero-based index of the range containing a key by binary search. Null keys map to range 0."""
        steps = lit(
            [2**power for power in range(len(self.starts).bit_length(), -1, -1)]
        )
        return aggregate(
            steps,
            lit(0),
            lambda index, step: when(
                self.start(index + step) <= key, index + step
            ).otherwise(index),
        )

    def start(self, index: Column) -> Column:
        """Return the lower bound of a range, or null if the index is out of bounds."""
        return get(_array_literal(self.starts, "long"), index)


def _array_literal(values: Sequence[float], element_type: str) -> Column:
    """Create an array literal. Serialising it as JSON sends it to the JVM in one call, regardless of length."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
