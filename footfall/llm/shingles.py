"""Hashing of word shingles (word n-grams) for text similarity.

Texts are lowercased and split on whitespace. A text shorter than the shingle width, including an empty
text, yields a single shingle containing all its words.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.ragged import Ragged

SHINGLE_WORDS = 5

# The increment and the multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

# A 64-bit sort key holds the shingle hash in its low bits and the text's row index in the remaining bits.
HASH_BITS = 44


def random_at_index(seeds: np.ndarray, index: np.ndarray | int = 0) -> np.ndarray:
    """Return the value at ``index`` in the SplitMix64 pseudo-random sequence of each 64-bit seed."""
    state = seeds + (np.atleast_1d(index).astype(np.uint64) + 1) * _STEP
    state ^= state >> 30
    state *= _FIRST
    state ^= state >> 27
    state *= _SECOND
    state ^= state >> 31
    return state


def hash_shingles(texts: pa.Array, width: int = SHINGLE_WORDS) -> Ragged:
    """Return the 64-bit hash of every shingle in each text, in order."""
    word_hashes = _hash_words(texts)
    shingles = Ragged.counting(np.maximum(word_hashes.lengths - width + 1, 1))
    starts = shingles.values + shingles.spread(word_hashes.offsets[:-1])
    text_ends = shingles.spread(word_hashes.offsets[1:])
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = hashes * _FIRST + word_hashes.values.take(
            starts + offset, mode="clip"
        ) * (starts + offset < text_ends)
    return Ragged(random_at_index(hashes), shingles.offsets)


def count_shingles(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct shingles as sorted hashes of ``HASH_BITS`` bits, and their occurrence counts."""
    shingles = hash_shingles(texts, width)
    keys = np.sort(
        build_sort_keys(Ragged(shingles.values >> (64 - HASH_BITS), shingles.offsets))
    )
    group_starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    distinct_shingles = Ragged(
        keys[group_starts] & (2**HASH_BITS - 1),
        np.searchsorted(group_starts, shingles.offsets),
    )
    return distinct_shingles, np.diff(group_starts, append=len(keys))


def build_sort_keys(shingles: Ragged) -> np.ndarray:
    """Pack each text's row index and shingle hash (``HASH_BITS`` bits) into a 64-bit sort key."""
    return shingles.rows.astype(np.uint64) << HASH_BITS | shingles.values


def _hash_words(texts: pa.Array) -> Ragged:
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    dict_encoded = words.flatten().dictionary_encode()
    word_bytes = Ragged.of_bytes(dict_encoded.dictionary)
    prefix_sums = np.zeros(len(word_bytes.values) + 1, np.uint64)
    np.cumsum(
        random_at_index(word_bytes.values, Ragged.counting(word_bytes.lengths).values),
        out=prefix_sums[1:],
    )
    hashes = random_at_index(np.diff(prefix_sums[word_bytes.offsets]))
    return Ragged(
        hashes[dict_encoded.indices.to_numpy()],
        words.offsets.to_numpy().astype(np.int64),
    )
