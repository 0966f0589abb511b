"""Language identification for texts that may mix languages.

A word's script determines its candidate languages, and character n-grams score the word in each candidate.
Viterbi decoding then finds the highest-scoring segmentation, with a penalty for each language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, desc, lit, pmod, size, xxhash64

from footfall.llm.corpus import doc_id, get_unused_column_names, sanitise_text
from footfall.llm.scripts import NUM_SCRIPTS, NUM_SLOTS, Words
from footfall.llm.viterbi import viterbi_decode
from footfall.llm.workers import apply_batch_udf, sum_count_vectors

UNDETERMINED = "und"

# Caps the model size at 64 MB (two bytes per language and hash slot).
MAX_LANGUAGES = 256

# Scores are fixed-point integers with this many units per nat.
_SCORE_SCALE = 16
# Maximum penalty, in nats, that a single word can give a language that uses its script.
_WORD_LIMIT = 12
# A language uses a script if more than this fraction of its words are written in it.
_MIN_SCRIPT_SHARE = 0.01
# Smoothing weight: the fraction of a language's n-grams assumed to be borrowed from any language.
_FOREIGN_SCRIPT_RATE = 0.02
_EXCLUDED_SCORE = -(2**24)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Languages in descending order of frequency, with the scripts and n-gram slot weights of each."""

    languages: tuple[str, ...]
    scripts: np.ndarray
    weights: np.ndarray

    def identify(self, text: Column | str, switch_penalty: float = 20.0) -> Column:
        """Return a struct of the text's primary ``lang``, its ``score`` and the ``spans`` of all its languages.

        The primary language is the one whose spans cover the most letters; ties go to the more common language.
        The score is its fraction of all letters. A span has ``start`` and exclusive ``end`` offsets in code points,
        and ``lang``. ``switch_penalty`` is the cost of a language switch in nats; with the default, a switch takes
        about four foreign words.

        Null texts and texts without letters are ``und`` with score 0, as is every text if the model has no languages.
        Words in a script that no trained language uses form ``und`` spans; a text with only such words gets the
        most common language with score 0.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        result_type = "struct<lang string, score double, spans array<struct<start long, end long, lang string>>>"
        penalty = round(switch_penalty * _SCORE_SCALE)
        return apply_batch_udf(
            lambda texts: broadcast_model.value.label(texts, penalty),
            sanitise_text(text),
            result_type,
        )

    def label(self, texts: pa.Array, penalty: int) -> pa.Array:
        """Compute the result of ``identify`` for a batch of texts within a task."""
        words = Words.of(texts)
        candidates, scores = self._word_scores(words)
        first_word, last_word, states = viterbi_decode(scores, words.offsets, penalty)
        text_idx = np.searchsorted(words.offsets, first_word, "right") - 1
        lang_idx = candidates[states]

        letter_counts = np.zeros((len(texts), len(self.languages) + 1))
        np.add.at(
            letter_counts,
            (text_idx, lang_idx),
            np.add.reduceat(words.ends - words.starts, first_word),
        )
        total_letters = letter_counts.sum(axis=1)
        letter_counts[:, -1] = 0
        primary_idx = np.where(
            total_letters > 0, letter_counts.argmax(axis=1), len(self.languages)
        )

        names = pa.array([*self.languages, UNDETERMINED])
        origin = words.text_starts[text_idx]
        spans = pa.StructArray.from_arrays(
            [
                words.starts[first_word] - origin,
                words.ends[last_word] - origin,
                names.take(lang_idx),
            ],
            ["start", "end", "lang"],
        )
        spans_by_text = pa.ListArray.from_arrays(
            np.searchsorted(first_word, words.offsets).astype(np.int32), spans
        )
        score = letter_counts.max(axis=1) / np.maximum(total_letters, 1)
        return pa.StructArray.from_arrays(
            [names.take(primary_idx), score, spans_by_text], ["lang", "score", "spans"]
        )

    def _word_scores(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate languages for the words' scripts, plus ``und``, and a row of word scores for each."""
        candidates = np.flatnonzero(
            self.scripts[:, np.unique(words.scripts)].any(axis=1)
        )
        script_mask = self.scripts[candidates].take(words.scripts, axis=1)
        raw_scores = np.zeros(script_mask.shape, np.int64)
        for chunk_start, slots in words.gram_slots():
            first, stop = np.searchsorted(
                words.starts, [chunk_start + 1, chunk_start + slots.shape[1]]
            )
            word_slice = slice(max(first - 1, 0), stop)
            starts = np.maximum(words.starts[word_slice] - chunk_start, 0)
            for row, lang_idx in zip(raw_scores, candidates, strict=True):
                row[word_slice] += np.add.reduceat(
                    sum(map(self.weights[lang_idx].take, slots)), starts, dtype=np.int64
                )
        raw_scores -= raw_scores.max(axis=0, where=script_mask, initial=-(2**62))
        scores = np.full(
            (len(candidates) + 1, len(words.starts)), _EXCLUDED_SCORE, np.int32
        )
        np.maximum(
            raw_scores, -_WORD_LIMIT * _SCORE_SCALE, out=scores[:-1], where=script_mask
        )
        scores[-1, ~script_mask.any(axis=0)] = 0
        return np.r_[candidates, len(self.languages)], scores


def fit_language_model(
    docs: DataFrame, examples_per_language: int = 10_000
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of the documents with a non-null ``lang``.

    Languages with more than ``examples_per_language`` documents are downsampled to that expected size by a
    hash of ``doc_id``. Only aggregated counts leave the executors.
    """
    labelled_df = docs.filter(col("lang").isNotNull()).select(
        doc_id(), col("lang").cast("string"), "text"
    )
    doc_counts = dict(
        labelled_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = tuple(doc_counts)
    width = NUM_SLOTS + NUM_SCRIPTS

    count_map = create_map(
        *[lit(item) for pair in doc_counts.items() for item in pair]
    ).cast("map<string, long>")
    sample_df = labelled_df.filter(
        pmod(xxhash64("doc_id"), count_map[col("lang")]) < examples_per_language
    )

    def count_features(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(len(languages) * width, np.int64)
        for batch in batches:
            words = Words.of(batch["text"])
            row_offsets = (
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy() * width
            )
            char_row_offsets = np.repeat(row_offsets, np.diff(words.text_starts))
            for chunk_start, slots in words.gram_slots():
                np.add.at(
                    counts,
                    (
                        char_row_offsets[chunk_start : chunk_start + slots.shape[1]]
                        + slots
                    ).ravel(),
                    1,
                )
            np.add.at(
                counts,
                np.repeat(row_offsets, np.diff(words.offsets))
                + NUM_SLOTS
                + words.scripts,
                1,
            )
        return counts

    counts = sum_count_vectors(
        sample_df.select("lang", sanitise_text().alias("text")),
        count_features,
        len(languages) * width,
    )
    return _build_model(languages, *np.hsplit(counts.reshape(-1, width), [NUM_SLOTS]))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, whose primary language covers at least ``min_score`` of their letters.

    Null texts and texts without letters are always dropped. A model with no languages drops only those.
    """
    if not model.languages:
        return docs.filter(sanitise_text().rlike(r"\p{L}"))
    (lang_col,) = get_unused_column_names(docs, "language")
    is_identified = (size(col(lang_col).spans) > 0) & (col(lang_col).score >= min_score)
    return (
        docs.withColumn(lang_col, model.identify("text"))
        .filter(is_identified)
        .drop(lang_col)
    )


def _build_model(
    languages: tuple[str, ...], ngram_counts: np.ndarray, script_counts: np.ndarray
) -> LanguageModel:
    """Weight n-grams by the smoothed log-likelihood ratio of each language to the mean. Unseen n-grams score 0."""
    ngram_counts[:, 0] = 0
    freqs = ngram_counts / np.maximum(ngram_counts.sum(axis=1, keepdims=True), 1)
    mean_freqs = freqs.sum(axis=0) / max(len(languages), 1)
    ratios = np.divide(freqs, mean_freqs, out=np.ones_like(freqs), where=mean_freqs > 0)
    weights = np.rint(
        _SCORE_SCALE
        * np.log((1 - _FOREIGN_SCRIPT_RATE) * ratios + _FOREIGN_SCRIPT_RATE)
    ).astype(np.int16)
    return LanguageModel(
        languages,
        script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True),
        weights,
    )
