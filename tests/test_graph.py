"""Test the graph jobs on synthetic graphs against brute-force reference implementations."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations, pairwise

import pytest

from footfall.graph.influence import compute_pagerank
from footfall.plans.messenger import jobs
from footfall.sources.tables import MESSAGE_ACTIONS
from tests import brute_force
from tests.comparing import assert_same_rows, rows, sql_rows
from tests.made_up import message, write_tables

# Messages that must not create an edge: self-loop, missing ID (0 or null), null timestamp, or sent on the report date.
NON_LINK_MESSAGES = [
    message(901, "2024-01-10", 901),
    message(0, "2024-01-10", 902),
    message(903, "2024-01-10", None),
    message(904, None, 905),
    message(906, "2024-01-31", 907),
]


@pytest.fixture
def network(tmp_path):
    def write_graph(edges):
        messages = [
            message(sender, "2024-01-10", receiver) for sender, receiver in edges
        ]
        return write_tables(
            tmp_path, messages=[*messages, *messages[::3], *NON_LINK_MESSAGES]
        )

    return write_graph


def generate_community_links(num_communities, size, stray_share):
    rng = random.Random(0)
    users = range(1000, 1000 + num_communities * size)

    def pick_neighbor(user):
        return (
            rng.choice(users)
            if rng.random() < stray_share
            else user - user % size + rng.randrange(size)
        )

    return [
        (user, neighbor)
        for user in users
        for _ in range(6)
        if (neighbor := pick_neighbor(user)) != user
    ]


def assert_valid_communities(result, edges):
    community_by_user = {user: community_id for user, community_id, _ in result}
    component_by_user = brute_force.components(edges)
    sizes = Counter(community_by_user.values())
    assert len(result) == len(component_by_user)
    for user, community_id, size in result:
        assert community_by_user[community_id] == community_id <= user
        assert size == sizes[community_id]
        assert component_by_user[user] == component_by_user[community_id]
    return brute_force.modularity(edges, community_by_user)


def test_connected_components_of_long_chain_star_and_small_groups(spark, network):
    chain = list(pairwise(random.Random(0).sample(range(1000, 9000), 300)))
    edges = [
        *chain,
        *[(leaf, 2**40) for leaf in range(1, 60)],
        (-5, 70),
        (70, -5),
        (80, 81),
        (81, 82),
        (82, 80),
    ]
    component_by_user = brute_force.components(edges)
    sizes = Counter(component_by_user.values())
    expected = [
        (user, component_id, sizes[component_id])
        for user, component_id in component_by_user.items()
    ]
    assert_same_rows(rows(jobs.messenger_components(spark, network(edges))), expected)


def test_pagerank_matches_reference_with_sharded_sender(spark, network):
    edges = {
        *generate_community_links(3, 10, 0.2),
        *[(7, user) for user in range(1000, 1040)],
        (8, 9),
    }
    messages_df = MESSAGE_ACTIONS.read_in(spark, network(edges))
    result = rows(compute_pagerank(messages_df, date(2024, 1, 31), links_per_shard=4))
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    expected = [
        (user, in_degree[user], out_degree[user], rank)
        for user, rank in brute_force.page_rank(edges).items()
    ]
    assert_same_rows(result, expected)


def test_community_detection_splits_bridged_cliques_and_keeps_star_intact(
    spark, network
):
    edges = [
        *combinations(range(1, 7), 2),
        *combinations(range(11, 17), 2),
        (6, 11),
        (30, 31),
    ]
    edges += [(40, leaf) for leaf in range(41, 50)]
    result = rows(jobs.messenger_communities(spark, network(edges)))
    assert_valid_communities(result, edges)
    assert {(community_id, size) for _, community_id, size in result} == {
        (1, 6),
        (11, 6),
        (30, 2),
        (40, 10),
    }


def test_community_detection_approaches_planted_modularity_despite_noise(
    spark, network
):
    edges = generate_community_links(20, 50, stray_share=0.4)
    baseline = brute_force.modularity(
        edges, {user: user // 50 for edge in edges for user in edge}
    )
    assert (
        assert_valid_communities(
            rows(jobs.messenger_communities(spark, network(edges))), edges
        )
        > 0.8 * baseline
    )


def test_sample_communities_have_high_modularity_and_are_deterministic(
    spark, sample_dir
):
    data_dir = sample_dir("sf0.001")
    edges = sql_rows(data_dir, "SELECT user_id, receiver_id FROM {{exchanges}}")
    result = rows(jobs.messenger_communities(spark, data_dir))
    assert assert_valid_communities(result, edges) >= 0.4
    assert_same_rows(rows(jobs.messenger_communities(spark, data_dir)), result)


def test_deep_invitation_chain_resolves_to_root(spark, tmp_path):
    start = datetime(2024, 1, 1)
    messages = [
        message(user, start + timedelta(hours=user), user + 1, source=f"s{user}")
        for user in range(1, 41)
    ]
    chains_df = jobs.invitation_chains(spark, write_tables(tmp_path, messages=messages))
    assert_same_rows(
        rows(chains_df),
        [(user, user - 1 or None, 1, user - 1, "s1") for user in range(1, 41)],
    )
