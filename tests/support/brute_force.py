"""Single-machine reference implementations of the distributed algorithms."""

import numpy as np
import pandas as pd


def exact_page_rank(edges):
    nodes, node_indices = np.unique(edges, return_inverse=True)
    transitions = np.zeros((len(nodes), len(nodes)))
    np.add.at(transitions, (node_indices[:, 0], node_indices[:, 1]), 1)
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(
            nodes.tolist(),
            np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport),
        )
    )


def exact_ratings(results):
    """Fit Bradley-Terry ratings to (winner, loser) pairs with Zermelo's slow but reliable algorithm."""
    teams, team_indices = np.unique(results, return_inverse=True)
    wins = np.zeros((len(teams), len(teams)))
    np.add.at(wins, (team_indices[:, 0], team_indices[:, 1]), 1)
    ratings = np.ones(len(teams))
    prev_ratings = np.zeros(len(teams))
    while not np.allclose(ratings, prev_ratings, rtol=1e-11, atol=0):
        weighted_games = ((wins + wins.T) / np.add.outer(ratings, ratings)).sum(axis=1)
        prev_ratings = ratings
        ratings = (wins.sum(axis=1) + 5) / (weighted_games + 10 / (ratings + 1))
    return dict(zip(teams.tolist(), ratings))


def best_cluster_cost(points, n_clusters, n_restarts=100):
    """Return the lowest k-means cost (within-cluster sum of squares) over random restarts.

    Half of the restarts use the point farthest from the origin as an initial centroid.
    """
    rng, best_cost = np.random.default_rng(7), np.inf
    for restart in range(n_restarts):
        centroids = rng.choice(points, n_clusters, replace=False)
        if restart % 2:
            centroids[0] = points[(points**2).sum(axis=1).argmax()]
        for _ in range(20):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_cost = min(best_cost, squared_distances.min(axis=1).sum())
    return best_cost


def area_under_roc(labels, probabilities):
    labels = np.asarray(labels, dtype=bool)
    ranks = pd.Series(probabilities).rank().to_numpy()
    n_positives = labels.sum()
    return (ranks[labels].mean() - (n_positives + 1) / 2) / (len(labels) - n_positives)


def log_loss(labels, probabilities):
    return -np.log(
        np.where(labels, probabilities, 1 - np.asarray(probabilities))
    ).mean()
