"""Exact token counts for every prefix of a text, for SentencePiece BPE models.

Truncating a text can change how its last word is tokenised, so a prefix may even have more tokens than a
longer one. A single dynamic programming pass computes all the counts, which reduces truncation and token
budget queries to lookups.

The algorithm relies on a property of BPE: a token sequence is the encoding of its text if and only if every
adjacent pair is the encoding of that pair's text. So exactly one of the tokens ending at a position can follow
the last token of the preceding prefix, and the count at that position is that prefix's count plus one.
"""

from array import array
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_max, greatest, least, lit, size, transform, when
from sentencepiece import SentencePieceProcessor

from footfall.llm.corpus import sanitise_text
from footfall.llm.ragged import Ragged
from footfall.llm.vocabulary import FragmentCache, Vocabulary
from footfall.llm.workers import apply_batch_udf

# SentencePiece's whitespace marker.
_SPACE_MARKER = "▁"

# Prefix counts for this text must match SentencePiece's own, which requires byte fallback and no normalisation.
_PROBE_TEXT = "  The ﬁrst   unbelievably café-like\ttest, 1024 \U0001f9ea日本\n "


def prefix_token_counts(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return an array whose element ``n`` is the token count of the first ``n`` code points of the text.

    BOS and EOS tokens are not counted, and special token names are treated as ordinary text. Null or empty text
    returns ``[0]``. Requires no shuffle.
    """
    # Fail fast on the driver if the model is unsupported, rather than in every task.
    _get_prefix_counter(vocabulary)
    return apply_batch_udf(
        lambda texts: _get_prefix_counter(vocabulary).count(texts).to_lists(),
        sanitise_text(text),
        "array<int>",
    )


def count_tokens(
    prefix_counts: Column, max_chars: Column | int | None = None
) -> Column:
    """Return the token count of the text truncated to ``max_chars`` code points, or of the full text by default."""
    text_length = size(prefix_counts) - 1
    return prefix_counts[
        (
            text_length
            if max_chars is None
            else least(greatest(lit(max_chars), lit(0)), text_length)
        )
    ].cast("long")


def max_chars_within_budget(prefix_counts: Column, budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens, or null if the budget is negative."""
    max_length = array_max(
        transform(prefix_counts, lambda count, length: when(count <= budget, length))
    )
    return (
        when(count_tokens(prefix_counts) <= budget, size(prefix_counts) - 1)
        .otherwise(max_length)
        .cast("long")
    )


class PrefixTokenCounter:
    """Counts prefix tokens within a task. Splits texts at boundaries no token spans and caches frequent fragments."""

    def __init__(self, model_proto: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = [
            token_id
            for token_id in range(len(processor))
            if not any(check(token_id) for check in special_checks)
        ]
        self._ids = {
            processor.id_to_piece(token_id).replace(_SPACE_MARKER, " "): token_id
            for token_id in regular_ids
        }
        self._beginnings = {
            piece[:end] for piece in self._ids for end in range(len(piece) + 1)
        }
        # An out-of-vocabulary character stops the following text from merging with SentencePiece's leading space.
        self._barrier = next(
            chr(code_point)
            for code_point in range(0x110000)
            if chr(code_point) not in self._ids
        )
        self._lead = len(processor.encode(self._barrier))
        self._may_follow = lru_cache(maxsize=2**17)(self._encodes_as_itself)

        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        can_split[
            tuple(
                zip(
                    *{pair for piece in self._ids for pair in pairwise(piece.encode())},
                    strict=True
                )
            )
        ] = False
        self._fragments = FragmentCache(
            lambda content: can_split[np.roll(content, 1), content], self._steps
        )
        expected_counts = [
            len(processor.encode(_PROBE_TEXT[:end]))
            for end in range(len(_PROBE_TEXT) + 1)
        ]
        if self.count(pa.array([_PROBE_TEXT])).values.tolist() != expected_counts:
            raise ValueError(
                "prefix counts need a BPE model with byte fallback that does not normalise its input"
            )

    def count(self, texts: pa.Array) -> Ragged:
        """Return the prefix token counts of each text."""
        padded_texts = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARKER, " "), 0, 0, " "
        )
        deltas = self._fragments.apply(padded_texts, np.int32)
        text_starts = deltas.offsets[:-1]
        counts = np.cumsum(deltas.values, dtype=np.int32)
        counts -= deltas.spread(counts[text_starts] - deltas.values[text_starts])
        # The leading space's position represents the empty prefix, which is encoded without that space.
        counts[text_starts] = 0
        return Ragged(counts, deltas.offsets)

    def _steps(self, fragment: str) -> bytes:
        """Return the change in token count at each character of a fragment."""
        piece_ids = self._ids
        piece_prefixes = self._beginnings
        may_follow = self._may_follow
        last_tokens = [""]
        counts = [0]
        deltas = array("i")
        min_start = 0
        for end in range(1, len(fragment) + 1):
            while fragment[min_start:end] not in piece_prefixes:
                min_start += 1
            for start in range(min_start, end):
                token = fragment[start:end]
                if token in piece_ids and may_follow(last_tokens[start], token):
                    count = counts[start] + 1
                    break
            else:
                token = ""
                count = counts[-1] + len(fragment[end - 1].encode())
            deltas.append(count - counts[-1])
            last_tokens.append(token)
            counts.append(count)
        return deltas.tobytes()

    def _encodes_as_itself(self, previous_token: str, token: str) -> bool:
        encoded = self._library.encode(self._barrier + previous_token + token)[
            self._lead :
        ]
        return encoded == [
            self._ids[piece] for piece in (previous_token, token) if piece
        ]


@lru_cache(maxsize=1)
def _get_prefix_counter(vocabulary: Vocabulary) -> PrefixTokenCounter:
    return PrefixTokenCounter(vocabulary.content.value)
