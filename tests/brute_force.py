"""Single-machine reference implementations for validating the graph jobs and models."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd


def components(edges):
    """Map each user to the smallest user ID in their connected component."""
    neighbours = defaultdict(set)
    for sender, receiver in edges:
        neighbours[sender].add(receiver)
        neighbours[receiver].add(sender)
    component = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (user := stack.pop()) not in component:
                component[user] = start
                stack.extend(neighbours[user])
    return component


def page_rank(edges, iterations=20):
    edges = set(edges)
    users = {user for edge in edges for user in edge}
    out_degree = Counter(sender for sender, _ in edges)
    scores = dict.fromkeys(users, 1 / len(users))
    for _ in range(iterations):
        dangling_mass = sum(
            score for user, score in scores.items() if user not in out_degree
        )
        contributions = Counter()
        for sender, receiver in edges:
            contributions[receiver] += scores[sender] / out_degree[sender]
        scores = {
            user: 0.15 / len(users)
            + 0.85 * (contributions[user] + dangling_mass / len(users))
            for user in users
        }
    return scores


def modularity(edges, community):
    edges = {frozenset(edge) for edge in edges}
    degree_sums = Counter(community[user] for edge in edges for user in edge)
    num_internal_edges = sum(
        len({community[user] for user in edge}) == 1 for edge in edges
    )
    return num_internal_edges / len(edges) - sum(
        (degree / (2 * len(edges))) ** 2 for degree in degree_sums.values()
    )


def area_under_roc(labels, scores):
    labels = np.asarray(labels, dtype=bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def squared_distances(points, centroids):
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def min_k_means_cost(points, num_clusters, num_restarts=20):
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < num_clusters:
            min_sq_distances = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        for _ in range(40):
            assignments = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)
