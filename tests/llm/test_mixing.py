import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm.mixing import (
    compute_damped_weights,
    select_mixed_documents,
    build_pfair_schedule,
    with_mix_schedule,
)
from tests.llm.made_up import EDGE_CASE_ROWS, row_multiset


def assert_proportional_mix(source_order, weights):
    counts = Counter()
    total_weight = sum(weights.values())
    for prefix_length, source in enumerate(source_order, 1):
        counts[source] += 1
        assert all(
            abs(counts[name] * total_weight - prefix_length * weight) < total_weight
            for name, weight in weights.items()
        )


@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_pfair_schedule_deviates_by_less_than_one_block(shares):
    source_by_slot = {
        slot: source
        for source, slots in enumerate(build_pfair_schedule(shares))
        for slot in slots
    }
    assert_proportional_mix(
        [source_by_slot[slot] for slot in range(sum(shares))], dict(enumerate(shares))
    )


def test_mix_is_proportional_until_first_source_is_exhausted(corpus):
    sources = ["hot"] * 600 + ["b"] * 40 + [None] * 100 + ["unwanted"] * 10
    docs_df = corpus(
        [
            (doc_id, f"{doc_id:09}", None, source)
            for doc_id, source in enumerate(sources)
        ]
    )
    weights = {"hot": 8, "b": 1, None: 2}
    mixed_rows = select_mixed_documents(
        docs_df, weights | {"absent": 5}, block_chars=10
    ).collect()
    assert Counter(row.source for row in mixed_rows) == {"hot": 320, "b": 40, None: 80}
    assert_proportional_mix([row.source for row in mixed_rows], weights)
    assert (
        select_mixed_documents(
            docs_df.repartition(7), weights, block_chars=10
        ).collect()
        == mixed_rows
    )
    assert (
        select_mixed_documents(docs_df, weights, block_chars=10, seed=1).collect()
        != mixed_rows
    )


def test_weights_apply_to_character_counts(corpus):
    docs_df = corpus(
        [
            (doc_id, "x" * (200 if doc_id % 2 else 20), None, f"s{doc_id % 2}")
            for doc_id in range(2000)
        ]
    )
    doc_counts = dict(
        select_mixed_documents(docs_df, {"s0": 0.25, "s1": 0.75}, 500)
        .groupBy("source")
        .count()
        .collect()
    )
    assert doc_counts["s0"] == 1000 and 201 * doc_counts["s1"] == pytest.approx(
        3 * 21 * 1000, abs=201
    )


def test_unselected_text_column_is_pruned_before_shuffle(odd_docs, capsys):
    with_mix_schedule(odd_docs).select("doc_id", "mix").explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)


def test_damping_leaves_small_sources_unchanged():
    assert compute_damped_weights(
        {"hot": 2500, "b": 1, "c": 99, "d": 300, "e": 225}
    ) == dict(hot=1250, b=1, c=99, d=300, e=225)


def test_handles_edge_case_rows(odd_docs):
    rows = with_mix_schedule(odd_docs).orderBy("mix.offset").collect()
    assert row_multiset(row[:4] for row in rows) == row_multiset(EDGE_CASE_ROWS)
    expected_offsets = Counter()
    for row in rows:
        assert (
            row.mix.offset == expected_offsets[row.source]
            and row.mix.release <= row.mix.slot < row.mix.deadline
        )
        expected_offsets[row.source] += len(row.text or "") + 1
    mixed_df = select_mixed_documents(odd_docs)
    assert mixed_df.dtypes == odd_docs.dtypes and mixed_df.count() == sum(
        row.mix.chosen for row in rows
    )
