from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.classes import linked_classes
from footfall.llm.copy_groups import drop_duplicates, label_duplicates
from footfall.llm.darts import dart_minhash
from footfall.llm.near_copies import NearDuplicateFinder
from footfall.llm.ragged import Ragged
from footfall.llm.similarity import compute_pair_similarities, find_similar_pairs
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    replace_random_words,
    row_multiset,
    jaccard,
    generate_text,
    shingle_counts,
)


@pytest.fixture(scope="module")
def texts():
    """Return near-threshold variants, a chain with dissimilar ends, and overlapping, duplicate and unrelated texts."""
    variants = [
        replace_random_words(generate_text(0, 150), seed, 1 + seed % 4)
        for seed in range(90)
    ]
    chain = [generate_text(1, 150)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], seed, 3))
    overlapping = [
        f"{generate_text(2, 100)} {generate_text(seed, 40)}" for seed in range(100, 130)
    ]
    return [
        *variants,
        *chain,
        *overlapping,
        *[generate_text(3, 50)] * 80,
        *(generate_text(seed, 60) for seed in range(200, 220)),
    ]


@pytest.fixture(scope="module")
def true_links(texts):
    indexed_shingles = enumerate(map(shingle_counts, texts))
    return [
        (i, j)
        for (i, left), (j, right) in combinations(indexed_shingles, 2)
        if jaccard(left, right) >= 0.8
    ]


@pytest.mark.parametrize("size", [2, 50, 20_000])
def test_minhash_collision_rate_matches_weighted_jaccard(size):
    weights = np.random.default_rng(size).uniform(0.3, 3, (2, size))
    elements = Ragged(
        np.tile(np.arange(size, dtype=np.uint64), 2), np.array([0, size, 2 * size])
    )
    left, right = dart_minhash(elements, weights.ravel(), 4000)
    assert (left == right).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_similarities_are_exact(texts, true_links):
    assert sorted(zip(*find_similar_pairs(pa.array(texts), 5, 0.8))) == true_links
    pairs = [
        *zip(texts, texts[1:]),
        ("a " * 20, "A\n" * 24),
        ("", " "),
        ("a b", "a b c"),
    ]
    similarities = compute_pair_similarities(*map(pa.array, zip(*pairs)), 5)
    assert similarities.tolist() == [
        jaccard(*map(shingle_counts, pair)) for pair in pairs
    ]


@pytest.mark.parametrize(
    "search",
    [NearDuplicateFinder(), NearDuplicateFinder(block_places=8, task_links=20)],
    ids=["usual", "split"],
)
def test_groups_match_brute_force_connected_components(
    corpus, texts, true_links, search
):
    expected = list(range(len(texts)))
    for pair in true_links:
        lower, higher = sorted(expected[doc_id] for doc_id in pair)
        expected = [higher if keep_id == lower else keep_id for keep_id in expected]
    docs_df = corpus(enumerate(texts))
    labelled_df = label_duplicates(docs_df, search.groups(docs_df)).select(
        "doc_id", "keep_id"
    )
    assert sorted(labelled_df.collect()) == list(enumerate(expected))


def test_large_cluster_and_common_passage_need_no_block_comparison(corpus, monkeypatch):
    cluster = [
        generate_text(0, 150),
        *(replace_random_words(generate_text(0, 150), seed, 3) for seed in range(600)),
    ]
    docs_df = corpus(
        enumerate(
            [
                *cluster,
                *(
                    f"{generate_text(1, 130)} {generate_text(seed, 20)}"
                    for seed in range(100, 700)
                ),
            ]
        )
    )
    original_method = NearDuplicateFinder._links_in_blocks
    unresolved_counts = []

    def spy_links_in_blocks(finder, unresolved_df, candidates_df):
        unresolved_counts.append(unresolved_df.count())
        return original_method(finder, unresolved_df, candidates_df)

    monkeypatch.setattr(NearDuplicateFinder, "_links_in_blocks", spy_links_in_blocks)
    groups_df = NearDuplicateFinder().groups(docs_df)
    assert groups_df.select("keeper.doc_id", "size").distinct().collect() == [
        (600, 601)
    ]
    assert unresolved_counts == [0]


def test_block_pass_links_only_components_not_merged_by_leader_pass(
    corpus, monkeypatch
):
    # Each pair is a near-duplicate, but too dissimilar to the base text, which is the leader of nearly all its buckets.
    base_text = generate_text(0, 400)
    variants = [replace_random_words(base_text, seed, 12) for seed in range(60)]
    docs_df = corpus(
        enumerate([base_text, *variants, *(f"{text} end" for text in variants)])
    )
    components_per_pass = []

    def spy_linked_classes(edges_df, *args):
        components_df = linked_classes(edges_df, *args)
        components_per_pass.append(dict(components_df.collect()))
        return components_df

    monkeypatch.setattr("footfall.llm.near_copies.linked_classes", spy_linked_classes)
    groups_df = NearDuplicateFinder(threshold=0.95, bands=2, band_rows=1).groups(
        docs_df
    )
    labelled_df = label_duplicates(docs_df, groups_df).select("doc_id", "keep_id")
    assert sorted(labelled_df.collect()) == list(
        enumerate([0, *range(61, 121), *range(61, 121)])
    )
    leader_pass, block_pass = components_per_pass
    assert leader_pass and block_pass and block_pass.keys().isdisjoint(leader_pass)


def test_handles_edge_case_rows(odd_docs):
    deduplicated_df = drop_duplicates(odd_docs, NearDuplicateFinder().groups(odd_docs))
    assert deduplicated_df.columns == odd_docs.columns
    assert row_multiset(EDGE_CASE_ROWS) - row_multiset(
        row[:4] for row in deduplicated_df.collect()
    ) == row_multiset(EDGE_CASE_ROWS[index] for index in (0, 1, 5, 8, 9, 12, 14))
