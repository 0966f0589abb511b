"""Split texts into single-script words and hash the character n-grams of each word."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.ragged import lengths_to_offsets

# The main Unicode blocks of each script, as inclusive code point ranges.
SCRIPT_RANGES = {
    "latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "gurmukhi": [(0x0A00, 0x0A7F)],
    "gujarati": [(0x0A80, 0x0AFF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "kannada": [(0x0C80, 0x0CFF)],
    "malayalam": [(0x0D00, 0x0D7F)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x139F)],
    "kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)],
}
# Script id 0 is reserved for non-letters, and the last id for letters outside all ranges.
NUM_SCRIPTS = len(SCRIPT_RANGES) + 2

MAX_NGRAM_LENGTH = 4
SLOT_BITS = 17
NUM_SLOTS = 2**SLOT_BITS

# Number of character positions whose n-grams are held in memory at a time.
_CHUNK_SIZE = 2**16

_LAST_LETTER_PLANE_END = 0x40000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Words:
    """The words in a text batch. Positions are code point offsets into the concatenated, space-terminated texts."""

    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    # The lowercased code point at each position; 0 outside words.
    letters: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into single-script runs of letters and their combining marks."""
        script_table, is_letter, lowercase_table = _build_character_tables()
        joined = " ".join([*texts.to_pylist(), ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        scripts = script_table.take(code_points, mode="clip")
        run_starts = np.flatnonzero(np.r_[True, scripts[1:] != scripts[:-1]])
        is_word = np.logical_or.reduceat(
            is_letter.take(code_points, mode="clip"), run_starts
        )
        starts = run_starts[is_word]
        ends = np.r_[run_starts[1:], len(code_points)][is_word]
        letters = lowercase_table.take(code_points, mode="clip")
        return cls(
            lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1),
            starts,
            ends,
            scripts[starts],
            letters,
        )

    @property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    def gram_slots(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each chunk's start position and the hash slots of the n-grams ending in it, one row per length."""
        for chunk_start in range(0, len(self.letters), _CHUNK_SIZE):
            overlap = min(chunk_start, MAX_NGRAM_LENGTH)
            yield chunk_start, _hash_ngrams_to_slots(
                self.letters[chunk_start - overlap : chunk_start + _CHUNK_SIZE]
            )[:, overlap:]


def _hash_ngrams_to_slots(letters: np.ndarray) -> np.ndarray:
    """Hash n-grams to slots, with 0 for no n-gram. An n-gram may include word boundaries but never spans two words."""
    in_word = letters > 0
    prev_in_word = np.r_[False, in_word[:-1]]
    has_ngram = in_word | prev_in_word
    slots = np.empty((MAX_NGRAM_LENGTH, len(letters)), np.intp)
    hashes = np.zeros(len(letters), np.uint32)
    for length in range(MAX_NGRAM_LENGTH):
        hashes = (
            np.roll(hashes, 1) * prev_in_word + letters + ((length + 1) << 21)
        ) * _HASH_MULTIPLIER
        slots[length] = (hashes >> (32 - SLOT_BITS)) * has_ngram
    return slots


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build code point lookup tables for script id, letter flag and lowercase form. All are 0 outside words."""
    characters = [chr(code_point) for code_point in range(_LAST_LETTER_PLANE_END)]
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    is_word_char = np.isin(categories, ["L", "M"])
    scripts = np.full(len(characters), NUM_SCRIPTS - 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    lowercase = np.array(
        [ord(character.lower()[0]) for character in characters], np.uint32
    )
    return scripts * is_word_char, categories == "L", lowercase * is_word_char
