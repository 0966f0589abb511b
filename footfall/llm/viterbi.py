"""Viterbi decoding of word sequences with a constant penalty for each label change."""

import numpy as np

_BLOCK_WORDS = 128


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first word index, last word index and label of each span on the highest-scoring path, in order.

    ``scores`` is an integer matrix of shape (labels, words). ``offsets`` splits the words into sequences that
    are decoded independently. Ties are broken in favour of longer spans and lower labels.
    """
    score_floors = np.full(scores.shape[1] + 1, -penalty, np.int32)
    score_floors[offsets] = 0
    path_scores = _compute_path_scores(scores, score_floors[:-1])

    # Backpointers: for each label and word, the span starts at the latest word where switching to that label was optimal.
    is_switch = np.roll(path_scores, 1, axis=1) < -penalty
    is_switch[:, offsets[offsets < scores.shape[1]]] = True
    backpointers = np.maximum.accumulate(
        is_switch * np.arange(scores.shape[1], dtype=np.int32), axis=1
    )

    has_words = np.diff(offsets) > 0
    seq_starts = offsets[:-1][has_words]
    span_ends = offsets[1:][has_words] - 1
    spans = [np.empty((3, 0), np.int64)]
    while len(span_ends):
        labels = path_scores[:, span_ends].argmax(axis=0)
        span_starts = backpointers[labels, span_ends]
        spans.append(np.stack([span_starts, span_ends, labels]))
        seq_starts, span_ends = (
            seq_starts[span_starts > seq_starts],
            span_starts[span_starts > seq_starts] - 1,
        )
    all_spans = np.concatenate(spans, axis=1)
    return tuple(all_spans[:, np.argsort(all_spans[0])])


def _compute_path_scores(scores: np.ndarray, score_floors: np.ndarray) -> np.ndarray:
    """Return the score of the best path ending at each label and word, relative to the best path at that word.

    The recurrence is vectorised across blocks of words, each starting from an estimate of the previous block's
    final scores. Blocks with a wrong estimate are recomputed, so the result is exact. The score deficit carried
    forward is capped at the penalty, so errors in an estimate fade quickly and two passes usually suffice.
    """
    num_labels, num_words = scores.shape
    padding = -num_words % _BLOCK_WORDS
    scores = (
        np.pad(scores, [(0, 0), (0, padding)])
        .reshape(num_labels, -1, _BLOCK_WORDS)
        .transpose(2, 0, 1)
    )
    score_floors = np.pad(score_floors, (0, padding)).reshape(-1, _BLOCK_WORDS).T
    path_scores = np.empty(scores.shape, np.int32)
    initial_scores = np.zeros(scores.shape[1:], np.int32)
    pending_blocks = np.arange(initial_scores.shape[1])
    while len(pending_blocks):
        block_scores = scores.take(pending_blocks, axis=2)
        previous_scores = initial_scores[:, pending_blocks]
        for step_scores, floor in zip(
            block_scores, score_floors[:, pending_blocks], strict=True
        ):
            step_scores += np.maximum(previous_scores, floor)
            step_scores -= step_scores.max(axis=0)
            previous_scores = step_scores
        path_scores[:, :, pending_blocks] = block_scores
        pending_blocks = 1 + np.flatnonzero(
            (initial_scores[:, 1:] != path_scores[-1, :, :-1]).any(axis=0)
        )
        initial_scores[:, 1:] = path_scores[-1, :, :-1]
    return path_scores.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_words]
