import random
from collections import Counter, defaultdict
from statistics import pstdev

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm.packing import SequencePacker
from footfall.llm.vocabulary import Vocabulary
from tests.llm.made_up import EDGE_CASE_ROWS, generate_text

TOKENIZER_FILE = "word_bpe_49k.json"


def test_assigns_piece_to_lowest_cost_sequence_rather_than_shortest():
    placements = SequencePacker(sequence_tokens=10, attention_parity=1).balance(
        [2, 7, 4, 4]
    )
    assert [
        (placement.piece, placement.sequence, placement.offset)
        for placement in placements
    ] == [
        (1, 0, 0),
        (2, 1, 0),
        (3, 1, 4),
        (0, 1, 8),
    ]


@given(st.lists(st.integers(1, 32), min_size=1), st.integers(1, 40))
def test_places_every_token_once_without_gaps(lengths, min_split_length):
    placed_tokens = Counter()
    sequence_lengths = Counter()
    for placement in SequencePacker(32, shortest_cut=min_split_length).balance(lengths):
        assert (placement.start, placement.offset) == (
            placed_tokens[placement.piece],
            sequence_lengths[placement.sequence],
        )
        placed_tokens[placement.piece] += placement.length
        sequence_lengths[placement.sequence] += placement.length
    assert (
        placed_tokens == dict(enumerate(lengths))
        and max(sequence_lengths.values()) <= 32
        and max(sequence_lengths) < 2 * len(lengths)
    )
    assert min_split_length > 1 or len(sequence_lengths) == -(-sum(lengths) // 32)


def test_sequences_are_full_with_lower_cost_variance_than_first_fit():
    rng, packer = random.Random(9), SequencePacker()
    lengths = [min(int(rng.lognormvariate(5.5, 0.7)) + 1, 2048) for _ in range(2000)]
    costs, first_fit = Counter(), []
    for placement in packer.balance(lengths):
        costs[placement.sequence] += packer.cost(placement.length)
    for length in sorted(lengths, reverse=True):
        if not any(sum(sequence) + length <= 2048 for sequence in first_fit):
            first_fit.append([])
        next(
            sequence for sequence in first_fit if sum(sequence) + length <= 2048
        ).append(length)
    assert sum(lengths) / (2048 * len(costs)) > 0.99
    assert pstdev(costs.values()) < pstdev(
        sum(map(packer.cost, sequence)) for sequence in first_fit
    )


@pytest.mark.parametrize(
    "packer",
    [SequencePacker(), SequencePacker(pool_pieces=5)],
    ids=["one pool", "many pools"],
)
def test_packs_each_token_of_edge_case_rows_exactly_once(
    spark, odd_docs, tokenizer_path, packer
):
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    expected = Counter()
    actual = Counter()
    sequence_lengths = Counter()
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        ids = [*tokenizer.encode(text or "").ids, 1]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    for piece in (
        packer.pack(odd_docs, Vocabulary.load(spark, TOKENIZER_FILE), 1)
        .orderBy("offset")
        .collect()
    ):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (piece.length, piece.offset) == (
            len(ids),
            sequence_lengths[piece.sequence_id],
        )
        sequence_lengths[piece.sequence_id] += piece.length
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
    assert actual == expected and max(sequence_lengths.values()) <= 2048


def test_stored_order_packs_adjacent_rows_together(spark, corpus):
    packer = SequencePacker(64, pool_pieces=20)
    docs_df = corpus([(seed, generate_text(seed, 3)) for seed in range(100)]).coalesce(
        1
    )
    docs_by_sequence = defaultdict(list)
    for piece in packer.pack(
        docs_df, Vocabulary.load(spark, TOKENIZER_FILE), 1, packer.in_stored_order()
    ).collect():
        docs_by_sequence[piece.sequence_id].append(piece.doc_id)
    pool_by_doc = {
        row.doc_id: index // 10 for index, row in enumerate(docs_df.collect())
    }
    assert all(
        len({pool_by_doc[doc_id] for doc_id in doc_ids}) == 1
        for doc_ids in docs_by_sequence.values()
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    pieces = [(0, 1, [6, 7]), (0, 0, [5]), (1, 0, [1, 2, 3, 4])]
    rows = [
        (sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for sequence_id, offset, ids in pieces
    ]
    schema = "sequence_id long, offset long, length long, ids binary"
    sequences_df = SequencePacker(8).sequences(spark.createDataFrame(rows, schema), 9)
    assert [
        (row.lengths, np.frombuffer(row.ids, "<u4").tolist())
        for row in sorted(sequences_df.collect())
    ] == [
        ([1, 2], [5, 6, 7, 9, 9, 9, 9, 9]),
        ([4], [1, 2, 3, 4]),
    ]
