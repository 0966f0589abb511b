"""Document fingerprints: one-permutation MinHash with optimal densification, stored as a few bits per bin.

Based on Li, Owen and Zhang (NIPS 2012), Shrivastava (ICML 2017), and Li and König (WWW 2010).
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from footfall.llm.corpus import sanitise_text
from footfall.llm.ragged import matrix_to_list_array
from footfall.llm.shingles import SHINGLE_WORDS, random_at_index, hash_shingles
from footfall.llm.workers import apply_batch_udf

_EMPTY_BIN = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of ``bins`` values of ``bits`` bits each, comparable only under identical settings."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if (
            min(self.bins, self.bits) < 1
            or 64 % self.bits
            or self.bins * self.bits % 64
        ):
            raise ValueError("the bins must fill whole 64-bit words")

    def of(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text as an array of 64-bit words, without a shuffle.

        Texts with the same set of shingles have the same fingerprint; null, empty and blank texts share one.
        """
        return apply_batch_udf(self._compute, sanitise_text(text), "array<long>")

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity, from 0 to 1, of two shingle sets from their fingerprints.

        Corrects for bins that match by chance (one in ``2 ** bits``). Returns null if either fingerprint is null.
        """
        low_bit_mask = (
            np.uint64(sum(1 << shift for shift in range(0, 64, self.bits)))
            .astype(np.int64)
            .item()
        )

        def count_mismatched_bins(word: Column) -> Column:
            folded = word
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(shiftrightunsigned(word, shift))
            return bit_count(folded.bitwiseAND(low_bit_mask))

        xor_words = zip_with(left, right, lambda x, y: x.bitwiseXOR(y))
        num_mismatches = aggregate(
            xor_words, lit(0), lambda acc, word: acc + count_mismatched_bins(word)
        )
        estimate = 1 - num_mismatches / (self.bins * (1 - 2.0**-self.bits))
        return when(estimate < 0, 0.0).otherwise(estimate)

    def _compute(self, texts: pa.Array) -> pa.Array:
        shingles = hash_shingles(texts, self.shingle_words)
        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN)
        bins = ((shingles.values >> 32) * self.bins >> 32).astype(np.int64)
        np.minimum.at(
            min_hashes, shingles.rows * self.bins + bins, shingles.values >> 1
        )

        # Rehash per bin; otherwise chance matches would be correlated across bins densified from the same value.
        low_bits = random_at_index(
            _densify(min_hashes.reshape(-1, self.bins)), np.arange(self.bins)
        ) & (2**self.bits - 1)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return matrix_to_list_array(
            np.bitwise_or.reduce(
                low_bits.reshape(len(texts), -1, len(shifts)) << shifts, 2
            ).view(np.int64)
        )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )


def _densify(min_hashes: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its own random probe sequence, shared by all texts."""
    densified = min_hashes.copy()
    rows, empty_bins = np.nonzero(min_hashes == _EMPTY_BIN)
    for probes in _build_probe_table(min_hashes.shape[1]):
        if not len(rows):
            break
        densified[rows, empty_bins] = probed_values = min_hashes[
            rows, probes[empty_bins]
        ]
        rows = rows[probed_values == _EMPTY_BIN]
        empty_bins = empty_bins[probed_values == _EMPTY_BIN]
    return densified


@cache
def _build_probe_table(bins: int) -> np.ndarray:
    """Return the bin to probe for each (attempt, bin) pair. No bin probes the same bin twice."""
    return np.argsort(
        random_at_index(np.arange(bins * bins, dtype=np.uint64)).reshape(bins, bins),
        axis=0,
    )
