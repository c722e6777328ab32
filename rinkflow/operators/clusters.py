"""Feature scaling, and k-means clustering whose result does not depend on partitioning.

Spark ML's k-means uses a single random initialisation that depends on the partitioning. Here many
hash-seeded k-means++ restarts run together on all points, sharing one aggregation per iteration.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rinkflow.folders import ScratchStore
from rinkflow.operators.reshape import aggregate

NUM_RESTARTS = 32

# A restart converges when an iteration lowers its sum of squared distances by under this fraction.
CONVERGENCE_TOLERANCE = 1e-3

_CENTROIDS_TYPE = "array<array<double>>"


@dataclass(frozen=True)
class StandardisedFeatures:
    """`count` rows of `id` and `features`, each feature with mean 0 and standard deviation 1."""

    points: DataFrame
    count: int
    means: list[float]
    deviations: list[float]


def standardise(
    df: DataFrame, id_column: str, feature_columns: Sequence[str]
) -> StandardisedFeatures:
    """Convert feature columns to z-scores using population statistics. Constants become 0."""
    agg_exprs = {"count": "count(*)"}
    for name in feature_columns:
        agg_exprs[f"{name}_mean"] = f"coalesce(avg({name}), 0)"
        agg_exprs[f"{name}_deviation"] = (
            f"IF(min({name}) < max({name}), stddev_pop({name}), 0)"
        )
    saved_df, stats = ScratchStore(df.sparkSession, "features").save_and_measure(
        "rows", df, **agg_exprs
    )
    means = [stats[f"{name}_mean"] for name in feature_columns]
    stddevs = [stats[f"{name}_deviation"] for name in feature_columns]
    scaled_exprs = ", ".join(
        f"({name} - {mean!r}d) / {stddev!r}d" if stddev else "0d"
        for name, mean, stddev in zip(feature_columns, means, stddevs)
    )
    points_df = saved_df.selectExpr(
        f"{id_column} AS id", f"array({scaled_exprs}) AS features"
    )
    return StandardisedFeatures(points_df, stats["count"], means, stddevs)


def k_means(
    scaled: StandardisedFeatures, num_clusters: int
) -> tuple[DataFrame, np.ndarray]:
    """Return each point's `cluster` and `distance` to its centroid, along with the centroids.

    Every restart runs to convergence, and the one with the lowest total cost is selected.
    """
    active, converged = _init_centroids(scaled, num_clusters), []
    mean_exprs = ", ".join(
        f"avg(features[{axis}])" for axis in range(len(scaled.means))
    )
    while active:
        cluster_stats_df = aggregate(
            _assign_clusters(scaled, active),
            ["start", "cluster"],
            size="count(*)",
            mean=f"array({mean_exprs})",
            cost="sum(square)",
        )
        updated = {restart: centroids.copy() for restart, centroids in active.items()}
        costs = defaultdict(float)
        cost_reductions = defaultdict(float)
        for restart, cluster, size, centroid, cost in cluster_stats_df.collect():
            updated[restart][cluster] = centroid
            costs[restart] += cost
            cost_reductions[restart] += size * np.sum(
                (active[restart][cluster] - centroid) ** 2
            )
        for restart, prev_centroids in active.items():
            if (
                cost_reductions[restart]
                <= CONVERGENCE_TOLERANCE * costs[restart] + 1e-12
            ):
                # Round to float32 so that floating-point summation order cannot decide a tie.
                cost = np.float32(costs[restart] - cost_reductions[restart])
                converged.append((cost, restart, prev_centroids, updated.pop(restart)))
        active = updated

    _, restart, prev_centroids, centroids = min(converged)
    assigned_df = _assign_clusters(scaled, {restart: prev_centroids}).selectExpr(
        "*",
        f"from_json('{json.dumps(centroids.tolist())}', '{_CENTROIDS_TYPE}')[cluster] AS centre",
    )
    return (
        assigned_df.selectExpr(
            "id", "cluster", f"sqrt({_squared_distance(scaled)}) AS distance"
        ),
        centroids,
    )


def _squared_distance(
    scaled: StandardisedFeatures, centroid_expr: str = "centre"
) -> str:
    """Build a SQL expression for the squared distance from `features` to a centroid."""
    return " + ".join(
        f"pow(features[{n}] - {centroid_expr}[{n}], 2)"
        for n in range(len(scaled.means))
    )


def _assign_clusters(
    scaled: StandardisedFeatures, restart_centroids: Mapping[int, np.ndarray]
) -> DataFrame:
    """Assign each point its nearest `cluster` and squared distance (`square`) for each `start`."""
    centroids_json = json.dumps(
        [{"start": n, "centres": c.tolist()} for n, c in restart_centroids.items()]
    )
    schema = f"array<struct<start int, centres {_CENTROIDS_TYPE}>>"
    max_clusters = max(map(len, restart_centroids.values()), default=1)
    distance_exprs = ", ".join(
        _squared_distance(scaled, f"get(centres, {cluster})")
        for cluster in range(max_clusters)
    )
    return (
        scaled.points.selectExpr(
            "*", f"inline(from_json('{centroids_json}', '{schema}'))"
        )
        .selectExpr("*", f"array({distance_exprs}) AS squares")
        .selectExpr("*", "array_min(squares) AS square")
        .selectExpr("*", "int(array_position(squares, square)) - 1 AS cluster")
    )


def _init_centroids(
    scaled: StandardisedFeatures, num_clusters: int
) -> dict[int, np.ndarray]:
    """Initialise each restart with k-means++, weighting points by squared distance to the nearest
    chosen centroid. Each sample is the argmin of exponential variates with those weights as rates.
    """
    zero_centroids = dict.fromkeys(
        range(NUM_RESTARTS), np.zeros((1, len(scaled.means)))
    )
    candidates_df = _assign_clusters(scaled, zero_centroids).withColumn(
        "square", lit(1.0)
    )
    restart_centroids = {}
    for cluster in range(num_clusters):
        uniform_expr = (
            f"(shiftrightunsigned(xxhash64({cluster}, start, id), 11) + 1) / pow(2, 53)"
        )
        sample_expr = f"min_by(features, -ln({uniform_expr}) / square)"
        for restart, point in aggregate(
            candidates_df, ["start"], point=sample_expr
        ).collect():
            restart_centroids[restart] = np.array(
                [*restart_centroids.get(restart, []), point]
            )
        candidates_df = _assign_clusters(scaled, restart_centroids).filter("square > 0")
    return restart_centroids or zero_centroids
