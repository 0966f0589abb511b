"""Exact weighted Jaccard similarity between texts, with shingles weighted by occurrence count."""

import numpy as np
import pyarrow as pa

from footfall.llm.ragged import Ragged
from footfall.llm.shingles import count_shingles, random_at_index, build_sort_keys

_MATRIX_COLUMNS = 4096


def compute_pair_similarities(
    left: pa.Array, right: pa.Array, width: int
) -> np.ndarray:
    """Return the element-wise similarity of the texts in ``left`` and ``right``."""
    (left_shingles, left_counts), (right_shingles, right_counts) = count_shingles(
        left, width
    ), count_shingles(right, width)
    left_keys = build_sort_keys(left_shingles)
    right_keys = build_sort_keys(right_shingles)
    match_indices = np.searchsorted(right_keys, left_keys).clip(max=len(right_keys) - 1)
    shared_counts = np.minimum(left_counts, right_counts[match_indices]) * (
        right_keys[match_indices] == left_keys
    )
    intersection = np.add.reduceat(shared_counts, left_shingles.offsets[:-1])
    total = np.add.reduceat(left_counts, left_shingles.offsets[:-1]) + np.add.reduceat(
        right_counts, right_shingles.offsets[:-1]
    )
    return intersection / (total - intersection)


def hash_shingle_occurrences(texts: pa.Array, width: int) -> Ragged:
    """Convert each text to a set with one hash per shingle occurrence, so plain Jaccard equals weighted Jaccard."""
    shingles, counts = count_shingles(texts, width)
    occurrences = Ragged.counting(counts)
    hashes = random_at_index(occurrences.spread(shingles.values), occurrences.values)
    return Ragged(hashes.view(np.int64), occurrences.offsets[shingles.offsets])


def find_similar_pairs(
    texts: pa.Array, width: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs with similarity >= ``threshold``, for a block of up to about 1,000 texts."""
    sets = hash_shingle_occurrences(texts, width)
    text_indices, set_sizes = sets.rows, sets.lengths

    # Prune elements that occur in only one text, then texts with too few shared elements to reach the threshold.
    _, element_ids, doc_frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    candidate_mask = doc_frequencies[element_ids] > 1
    candidate_mask &= (
        np.bincount(text_indices, candidate_mask) / set_sizes >= threshold
    )[text_indices]
    candidates, row_indices = np.unique(
        text_indices[candidate_mask], return_inverse=True
    )
    shared_elements, col_indices = np.unique(
        element_ids[candidate_mask], return_inverse=True
    )

    intersection = np.zeros((len(candidates), len(candidates)))
    for chunk_start in range(0, len(shared_elements), _MATRIX_COLUMNS):
        in_chunk = (col_indices >= chunk_start) & (
            col_indices < chunk_start + _MATRIX_COLUMNS
        )
        incidence = np.zeros(
            (len(candidates), min(_MATRIX_COLUMNS, len(shared_elements) - chunk_start)),
            np.float32,
        )
        incidence[row_indices[in_chunk], col_indices[in_chunk] - chunk_start] = 1
        intersection += incidence @ incidence.T
    similarity = intersection / (
        np.add.outer(set_sizes[candidates], set_sizes[candidates]) - intersection
    )
    left_indices, right_indices = np.nonzero(np.triu(similarity >= threshold, 1))
    return candidates[left_indices], candidates[right_indices]
