"""DartMinHash: MinHash signatures for weighted sets (based on Christiani, 2020).

Each element has a (weight, rank) plane covered by random points, or darts, at a density of one per unit area.
Darts are derived by hashing, so they are identical for every set. A dart hits a set if it falls within the
weight of its element. Each dart is assigned to one signature coordinate, which keeps the lowest-ranked hit.
Two sets then match in a coordinate with probability equal to their weighted Jaccard similarity.

Darts are only generated up to the rank that fills all coordinates, so a set costs O(weight + k log k) steps
for k coordinates, rather than one step per element per coordinate.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np

from footfall.llm.ragged import Ragged
from footfall.llm.shingles import random_at_index

_EMPTY_HASH = np.uint64(2**64 - 1)

# Ranks are fixed-point numbers with enough fractional bits to double as dart identifiers.
_FRACTION_BITS = 40

# Poisson(1) CDF scaled to 64 bits: a unit cell has more than n darts if its hash is at least entry n.
_DART_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(14)]) * 2.0**64
).astype(np.uint64)


def dart_minhash(elements: Ragged, weights: np.ndarray, num_hashes: int) -> np.ndarray:
    """Compute one signature per row of distinct element hashes. Each row's total weight must be about 1 or more."""
    # Split each element's weight into unit-width bins; the last bin may be only partially filled.
    bins = Ragged.counting(np.ceil(weights).astype(np.int64))
    row_ids = bins.spread(elements.rows)
    seeds = random_at_index(bins.spread(elements.values), bins.values)
    cutoffs = np.minimum(bins.spread(weights) - bins.values, 1) * 2.0**32

    target_darts = num_hashes * (math.log(num_hashes) + 2)
    depths = np.ceil(
        target_darts / np.add.reduceat(weights, elements.offsets[:-1])
    ).astype(np.int64)[row_ids]
    signatures = np.full((len(elements), num_hashes), _EMPTY_HASH)
    for attempt in itertools.count():
        cells = Ragged.counting(depths)
        level = (cells.values + attempt * cells.spread(depths)).astype(np.uint64)
        for cell, dart in _iter_darts(random_at_index(cells.spread(seeds), level)):
            bin_ids = cells.rows[cell]
            coordinate = ((dart >> 32) * num_hashes >> 32).astype(np.int64)
            rank = level[cell] << _FRACTION_BITS | random_at_index(dart) >> (
                64 - _FRACTION_BITS
            )
            rank[dart.astype(np.uint32) >= cutoffs[bin_ids]] = _EMPTY_HASH
            np.minimum.at(
                signatures.reshape(-1), row_ids[bin_ids] * num_hashes + coordinate, rank
            )
        unfinished = (signatures == _EMPTY_HASH).any(axis=1)[row_ids]
        if not unfinished.any():
            return signatures
        row_ids = row_ids[unfinished]
        seeds = seeds[unfinished]
        cutoffs = cutoffs[unfinished]
        depths = depths[unfinished]


def _iter_darts(cell_hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n = 1, 2, ..., yield the indices of the cells with at least n darts and the hashes of their n-th darts."""
    cells = np.arange(len(cell_hashes))
    for dart_index, threshold in enumerate(_DART_THRESHOLDS):
        remaining = np.flatnonzero(cell_hashes >= threshold)
        if not len(remaining):
            return
        cells = cells[remaining]
        cell_hashes = cell_hashes[remaining]
        yield cells, random_at_index(cell_hashes, dart_index)
