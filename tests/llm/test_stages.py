"""Tests for each pipeline stage in isolation, on raw rows that no upstream stage has cleaned."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.made_up import EDGE_CASE_ROWS, row_multiset

STAGES = dict(corpus_pipeline.PIPELINE_STAGES)


@pytest.fixture
def apply_stage(spark, tmp_path):
    """Return a function that runs a stage and reads its output back from Parquet, as the next stage would."""

    def run_stage(name, docs_df):
        STAGES[name](spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    return run_stage


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", (0, 1, 2, 3, 14)),
        ("exact_dedup", (0, 8, 9, 12, 14)),
        ("near_dedup", (0, 1, 5, 8, 9, 12, 14)),
    ],
)
def test_filter_stage_drops_only_expected_edge_case_rows(
    apply_stage, odd_docs, name, dropped
):
    filtered_df = apply_stage(name, odd_docs)
    expected = [row for index, row in enumerate(EDGE_CASE_ROWS) if index not in dropped]
    assert filtered_df.dtypes == odd_docs.dtypes
    assert row_multiset(row[:4] for row in filtered_df.collect()) == row_multiset(
        expected
    )
    assert row_multiset(filtered_df.collect()) <= row_multiset(odd_docs.collect())


def test_mixing_returns_unmodified_rows_from_every_source(apply_stage, odd_docs):
    mixed_df = apply_stage("source_mixing", odd_docs)
    assert mixed_df.dtypes == odd_docs.dtypes
    assert row_multiset(mixed_df.collect()) <= row_multiset(odd_docs.collect())
    assert {row.source for row in mixed_df.collect()} == {"web", "books", None}


def test_packing_preserves_all_tokens_of_edge_case_rows(
    apply_stage, odd_docs, tokenizer_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path(corpus_pipeline.TOKENIZER))
    expected = Counter(
        (doc_id, position, token)
        for doc_id, text, *_ in EDGE_CASE_ROWS
        for position, token in enumerate(
            [
                *tokenizer.encode(text or "", add_special_tokens=False).ids,
                corpus_pipeline.END_ID,
            ]
        )
    )
    actual = Counter(
        (piece.doc_id, position, token)
        for piece in apply_stage("packing", odd_docs).collect()
        for position, token in enumerate(memoryview(piece.ids).cast("I"), piece.start)
    )
    assert actual == expected


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_produces_no_rows(apply_stage, corpus, name):
    assert apply_stage(name, corpus([])).isEmpty()


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("language_id", 0),
        ("exact_dedup", 1),
        ("near_dedup", 1),
        ("source_mixing", 3),
        ("packing", 3),
    ],
)
def test_handles_all_null_input(apply_stage, corpus, name, rows):
    assert apply_stage(name, corpus([(None, None)] * 3)).count() == rows
