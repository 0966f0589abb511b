import json
import random
from itertools import accumulate, combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm.huffman import HuffmanCode, compute_code_lengths
from footfall.llm.ragged import Ragged, lengths_to_offsets
from footfall.llm.token_files import read_token_files, write_token_files
from footfall.llm.vocabulary import Encoder, Vocabulary
from tests.llm.made_up import EDGE_CASE_ROWS, row_multiset, generate_text

EDGE_CASE_FRAGMENTS = [
    *" \n\t.,'!aZs1éΣİ́\xa0  \x85\x1c日\U0001f9ea",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize(
    "change",
    [{}, {"normalizer": {"type": "Prepend", "prepend": "x"}}],
    ids=["known", "unknown"],
)
def test_fragment_encoding_matches_reference_tokenizer(tokenizer_path, name, change):
    tokenizer_json = json.dumps(
        json.loads(Path(tokenizer_path(name)).read_bytes()) | change
    )
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 30)))
        for _ in range(5000)
    ]
    texts += [
        f"{character}a x{character} {character}" for character in map(chr, range(0x180))
    ]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    actual = Encoder(tokenizer_json).encode(pa.array(["cut off", *texts])[1:], 2)
    assert actual.to_lists().to_pylist() == [
        [*encoding.ids, 2] for encoding in expected
    ]


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=8), st.integers(3, 5))
@settings(deadline=None)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = compute_code_lengths(np.array([0, *counts]), max_bits).tolist()
    candidates = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    min_cost = min(
        np.dot(candidate, sorted(counts)[::-1])
        for candidate in candidates
        if sum(2**-bits for bits in candidate) <= 1
    )
    assert (
        lengths[0] == 0
        and max(lengths) <= max_bits
        and sum(2**-bits for bits in lengths[1:]) == 1
    )
    assert np.dot(lengths[1:], counts) == min_cost


def test_huffman_codes_are_canonical():
    bits, checkpoints = HuffmanCode(np.array([3, 1, 0, 3, 2]), 2).encode(
        Ragged(np.array([1, 4, 0, 3]), np.r_[0, 4])
    )
    assert (bits.values.tolist(), checkpoints.values.tolist()) == (
        [0b0_10_110_11, 0b1_0000000],
        [0, 3],
    )


@given(
    st.lists(st.lists(st.integers(0, 39), min_size=1), min_size=1), st.integers(1, 9)
)
@settings(deadline=None, max_examples=40)
def test_huffman_encode_decode_round_trip(rows, block_size):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), 20), block_size)
    ids = Ragged(
        np.concatenate(rows), lengths_to_offsets(np.array(list(map(len, rows))))
    )
    bits, checkpoints = code.encode(ids)
    assert (
        code.decode(bits, checkpoints.values, ids.lengths).to_lists().to_pylist()
        == rows
    )


def test_edge_case_rows_round_trip_in_order_for_full_and_range_reads(
    spark, corpus, tokenizer_path, tmp_path
):
    input_rows = [
        *EDGE_CASE_ROWS,
        *[(3**seed % 1009 + 10, generate_text(seed, 200)) for seed in range(60)],
    ]
    path = tmp_path / "tokens"
    vocabulary = Vocabulary.load(spark, "byte_bpe_50k.json")
    write_token_files(corpus(input_rows), str(path), vocabulary, 2)

    def read_tokens(*bounds):
        rows = read_token_files(spark, str(path), *bounds).orderBy("start").collect()
        return rows, b"".join(row.ids for row in rows)

    rows, token_bytes = read_tokens()
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    expected = [(row[0], *tokenizer.encode(row[1] or "").ids, 2) for row in input_rows]
    assert row_multiset(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ) == row_multiset(expected)
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert [row.doc_id for row in rows] == [None] * 3 + sorted(
        row[0] for row in input_rows if row[0] is not None
    )
    stored_offsets = [
        start
        for shard in sorted(path.glob("shard=*"))
        for start in pq.read_table(shard)["start"].to_pylist()
    ]
    assert stored_offsets == [row.start for row in rows]
    for range_start, range_end in [(5000, 5001), (700, len(token_bytes) // 4 - 900)]:
        assert (
            read_tokens(range_start, range_end)[1]
            == token_bytes[4 * range_start : 4 * range_end]
        )
    with pytest.raises(FileExistsError):
        write_token_files(corpus([]), str(path), vocabulary, 2)


def test_corpus_with_one_distinct_token_round_trips(spark, corpus, tmp_path):
    write_token_files(
        corpus([(1, None), (2, "")]),
        f"{tmp_path}/t",
        Vocabulary.load(spark, "byte_bpe_50k.json"),
        2,
    )
    eos_bytes = (2).to_bytes(4, "little")
    assert sorted(read_token_files(spark, f"{tmp_path}/t").collect()) == [
        (1, 0, 1, eos_bytes),
        (2, 1, 1, eos_bytes),
    ]
