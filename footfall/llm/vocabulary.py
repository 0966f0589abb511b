"""Fast tokenisation of full texts using a fragment cache.

Each text is split into fragments, mostly words, at boundaries that no token can span. Each distinct fragment
is tokenised once by the underlying tokenizer library, and the results are cached per worker.
"""

import hashlib
import itertools
import json
import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from footfall.llm.corpus import sanitise_text
from footfall.llm.ragged import Ragged, lengths_to_offsets
from footfall.llm.workers import apply_batch_udf

# Per-worker cache sizing, in bytes: maximum fragment length, approximate memory limit and overhead per entry.
_MAX_CACHED_LENGTH = 48
_MAX_CACHE_BYTES = 96 * 2**20
_CACHE_ENTRY_BYTES = 130

# Normalizer and pre-tokenizer steps of the two tokenizer types known to split at every word boundary: byte-level
# tokenizers, which preserve case and whitespace, and normalising ones, which drop both and mark word endings.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_NORMALISING_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False},
]

# A word of Latin-1 letters, which both tokenizer types pass to their model unsplit.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Byte-level alphabet: non-printable bytes map to consecutive code points from U+0100, and all others to themselves.
_BYTE_TO_CODE_POINT = dict(enumerate(range(256))) | dict(
    zip([*range(0x21), *range(0x7F, 0xA1), 0xAD], itertools.count(0x100))
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file, broadcast so that executors do not need a local copy."""

    digest: str
    content: Broadcast = field(compare=False)

    @classmethod
    def load(
        cls, spark: SparkSession, filename: str, directory: str | None = None
    ) -> "Vocabulary":
        """Load and broadcast a tokenizer file from a local directory, which defaults to ``TOKENIZER_DIR``."""
        directory = directory or os.environ.get("TOKENIZER_DIR")
        if not directory:
            raise ValueError("name the folder of the tokenizers, or set TOKENIZER_DIR")
        content = Path(directory, filename).read_bytes()
        return cls(
            hashlib.sha256(content).hexdigest(), spark.sparkContext.broadcast(content)
        )


class FragmentCache:
    """Applies a function to text fragments and caches the results for frequent ones."""

    def __init__(
        self,
        cuts: Callable[[np.ndarray], np.ndarray],
        compute_fn: Callable[[str], bytes],
    ) -> None:
        self._cuts, self._compute = cuts, compute_fn
        self._known: dict[bytes, bytes] = {}
        self._offered = 0

    def apply(self, texts: pa.Array, dtype: DTypeLike) -> Ragged:
        """Return the concatenated fragment results for each text."""
        text_bytes = Ragged.of_bytes(texts)
        is_boundary = np.append(self._cuts(text_bytes.values), True)
        is_boundary[text_bytes.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = (
            Ragged(text_bytes.values, boundaries).to_binary().dictionary_encode()
        )
        distinct_results = pa.array(
            self._results(
                dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
            ),
            pa.large_binary(),
        )
        results = Ragged.of_bytes(distinct_results.take(dict_encoded.indices), dtype)
        return Ragged(
            results.values,
            results.offsets[np.searchsorted(boundaries, text_bytes.offsets)],
        )

    def _results(self, fragments: list[bytes]) -> list[bytes]:
        # Frequent fragments appear early, so a full cache is cleared only once misses total several times its capacity.
        if self._offered > 8 * _MAX_CACHE_BYTES:
            self._known, self._offered = {}, 0
        results = list(map(self._known.get, fragments))
        for index in [index for index, result in enumerate(results) if result is None]:
            fragment = fragments[index]
            results[index] = result = self._compute(fragment.decode())
            if len(fragment) <= _MAX_CACHED_LENGTH:
                self._offered += _CACHE_ENTRY_BYTES + len(fragment) + len(result)
                if self._offered <= _MAX_CACHE_BYTES:
                    self._known[fragment] = result
        return results


class Encoder:
    """Produces the same ids as the ``tokenizers`` library without added special tokens, truncation or padding."""

    def __init__(self, config_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = max(self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.size <= 2**16 else "<u4")
        self._model = self._tokenizer.model
        self._kind = _detect_tokenizer_type(json.loads(config_json))
        find_boundaries = (
            _find_word_boundaries
            if self._kind
            else lambda content: np.zeros(len(content), bool)
        )
        self._fragments = FragmentCache(find_boundaries, self._encode)

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Return the token ids of each text, followed by ``end_id``."""
        ids = self._fragments.apply(texts, self.dtype)
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], end_id),
            lengths_to_offsets(ids.lengths + 1),
        )

    def _encode(self, fragment: str) -> bytes:
        if self._kind and _PLAIN_WORD_PATTERN.fullmatch(fragment):
            # Fast path: for a single word, the normalizer and pre-tokenizer cost more than the model itself.
            word = (
                fragment.lstrip().lower()
                if self._kind is _NORMALISING_STEPS
                else fragment
            )
            ids = [
                token.id
                for token in self._model.tokenize(
                    word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
            ]
        else:
            ids = self._tokenizer.encode_batch_fast(
                [fragment], add_special_tokens=False
            )[0].ids
        return array(self.dtype.char, ids).tobytes()


@lru_cache(maxsize=1)
def encoder_of(vocabulary: Vocabulary) -> Encoder:
    """Return the encoder for a ``.json`` tokenizer. Each process reuses its latest encoder and fragment cache."""
    # Spark already runs one task on each core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(vocabulary.content.value.decode())


def token_ids(text: Column | str, vocabulary: Vocabulary, end_id: int) -> Column:
    """Return a text's token ids followed by ``end_id``, as binary in the encoder's ``dtype``. Null is treated as empty."""
    if not 0 <= end_id < encoder_of(vocabulary).size:
        raise ValueError(f"the vocabulary has no id {end_id}")
    return apply_batch_udf(
        lambda texts: encoder_of(vocabulary).encode(texts, end_id).to_binary(),
        sanitise_text(text),
        "binary",
    )


def _find_word_boundaries(content: np.ndarray) -> np.ndarray:
    """Mark split points: a space before a letter, whitespace after visible ASCII, or a period or comma after a letter."""
    is_space = content == ord(" ")
    is_letter = (content | 32) - ord("a") < 26
    # Two-byte UTF-8 characters with these lead bytes are never whitespace.
    is_two_byte_lead = (content >= 0xC3) & (content <= 0xDF)
    is_visible = (content > ord(" ")) & (content <= ord("~"))
    is_boundary = np.zeros(len(content), bool)
    is_boundary[:-1] = is_space[:-1] & (is_letter | is_two_byte_lead)[1:]
    is_boundary[1:] |= is_visible[:-1] & (is_space | (content == ord("\n")))[1:]
    is_boundary[1:] |= (
        is_letter[:-1] & ((content == ord(".")) | (content == ord(",")))[1:]
    )
    return is_boundary


def _detect_tokenizer_type(config: dict) -> list[dict] | None:
    """Return the matching known pipeline if word-by-word encoding is safe, or None if texts must not be split."""
    if config["model"].get("dropout") or not all(
        map(_is_delimited_token, config["added_tokens"])
    ):
        return None
    steps = []
    for stage, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if config.get(stage):
            steps += config[stage].get(sequence_key, [config[stage]])
    for pipeline in (_BYTE_LEVEL_STEPS, _NORMALISING_STEPS):
        if len(pipeline) == len(steps) and all(
            expected.items() <= step.items() for expected, step in zip(pipeline, steps)
        ):
            return pipeline
    return None


def _is_delimited_token(token: dict) -> bool:
    """Check that an added token is like ``<|end|>``: it contains no word boundary and strips no adjacent whitespace."""
    is_atomic = (
        token["content"].startswith("<")
        and not _find_word_boundaries(
            np.frombuffer(token["content"].encode(), "u1")
        ).any()
    )
    return is_atomic and not (
        token["lstrip"] or token["rstrip"] or token["single_word"]
    )
