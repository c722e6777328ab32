"""Tests that compare the generic operators with brute-force reference implementations."""

import random

import numpy as np
import pytest

from rinkflow.definitions import build_sql_definition
from rinkflow.folders import ScratchStore
from rinkflow.operators.clusters import k_means, standardise
from rinkflow.operators.graphs import connected_components, page_rank
from rinkflow.operators.json_paths import group_values_by_path
from rinkflow.operators.linear import solve_linear_system
from rinkflow.operators.neighbours import find_nearest_neighbours
from rinkflow.operators.reshape import aggregate
from rinkflow.operators.sequences import (
    ChunkedWindow,
    running_max,
    lag_row,
    lag_values,
    running_sum,
)
from rinkflow.plans.analytics.shots import attempts_in_context
from rinkflow.plans.analytics.teams import form_at_each_game
from rinkflow.sources.inputs import read_table
from tests.support.brute_force import best_cluster_cost, exact_page_rank
from tests.support.comparison import assert_matches_sql, assert_same_rows
from tests.support.tables import values


@pytest.mark.parametrize("chunk_rows", [1, 2, 40, 1000])
def test_look_back_is_independent_of_chunk_size(spark, chunk_rows):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot'", "hot'", "𝔁", "ｚ", f"g{index}"]), index, index % 17)
        for index in range(200)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "name string, at int, n bigint"
    )
    result_df = ChunkedWindow(df, ["name"], ["at"], chunk_rows).look_back(
        df,
        total=running_sum("n"),
        best=running_max("n"),
        previous=lag_row("n"),
        recent=lag_values("n", 3),
    )
    expected = []
    for name, index, value in rows:
        prior_values = [row[2] for row in rows[:index] if row[0] == name][::-1]
        prior_max = max(prior_values, default=None)
        previous_row = tuple(prior_values[:1]) or None
        expected.append(
            (
                name,
                index,
                value,
                sum(prior_values),
                prior_max,
                previous_row,
                prior_values[:3],
            )
        )
    assert_same_rows(result_df.collect(), expected)


def test_team_form_matches_sql_when_teams_are_chunked(spark, small_dir):
    form_df = form_at_each_game(read_table(spark, small_dir, "games"), chunk_rows=4)
    assert_matches_sql(form_df, build_sql_definition("team_form"), small_dir)


def test_shot_context_matches_sql_when_games_are_chunked(spark, small_dir):
    attempts_df = attempts_in_context(
        read_table(spark, small_dir, "plays"), chunk_rows=50
    )
    columns = (
        "game_id",
        "event_id",
        "previous_type",
        "seconds_since",
        "rebound",
        "owner_lead",
    )
    assert_matches_sql(
        attempts_df.select(*columns), build_sql_definition("shot_context"), small_dir
    )


def test_page_rank_with_hub_cycle_and_dangling_nodes(spark):
    edges = [(node, 0) for node in range(1, 300)]
    edges += [(0, 1), (0, 1), (0, -5), (400, 401), (401, 400)]
    ranks_df = page_rank(spark.createDataFrame(edges, "source bigint, target bigint"))
    assert dict(values(ranks_df, "node", "rank")) == pytest.approx(
        exact_page_rank(edges), rel=1e-3
    )
    assert values(ranks_df.filter("links_in > 1"), "node", "links_in") == [
        (0, 299),
        (1, 2),
    ]


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(1).sample(range(1, 1001), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((2050, leaf) for leaf in range(2000, 2050)),
        (-2, -1),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "source bigint, target bigint")
    )
    sizes_df = aggregate(
        components_df, ["component", "size"], nodes="count(*)", degree="max(degree)"
    )
    assert values(sizes_df, "component", "size", "nodes", "degree") == [
        (-2, 2, 2, 1),
        (1, 1000, 1000, 2),
        (2000, 51, 51, 50),
    ]


def test_solve_linear_system_matches_direct_solver(spark):
    rng = np.random.default_rng(1)
    factor = rng.normal(size=(5, 5))
    target = rng.normal(size=5)
    gram_matrix = factor @ factor.T
    matrix = gram_matrix + np.eye(5)
    entries = [
        (row, column, float(value))
        for (row, column), value in np.ndenumerate(gram_matrix)
    ]
    entries_df = spark.createDataFrame(entries, "row int, id int, entry double")
    rows = zip(range(5), target.tolist(), matrix.diagonal().tolist())
    equations_df = spark.createDataFrame(rows, "id int, target double, diagonal double")
    equations_df = equations_df.selectExpr("*", "1 AS own_weight")

    def compute_product_terms(vector_df):
        return entries_df.join(vector_df, "id").selectExpr(
            "row AS id", "entry * value AS term"
        )

    scratch = ScratchStore(spark, "test")
    solution_df = solve_linear_system(
        equations_df,
        ["id"],
        compute_product_terms,
        lambda residual, _: residual < 1e-12,
        scratch,
    )
    solution = [value for _, value in values(solution_df, "id", "solution")]
    assert solution == pytest.approx(np.linalg.solve(matrix, target), abs=1e-5)


@pytest.mark.parametrize(
    ("size", "cell_points"), [(1, 16), (4, 16), (300, 2), (300, 32), (300, 512)]
)
def test_nearest_neighbours_are_exact_with_duplicates_ties_and_outliers(
    spark, size, cell_points
):
    points = np.random.default_rng(1).normal(size=(size, 3)).round(1)
    points[::3] = points[0]
    points[-1] += 100
    df = spark.createDataFrame(
        enumerate(points.tolist()), "id bigint, features array<double>"
    )
    expected = []
    for point_id, point in enumerate(points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1)).tolist()
        nearest = sorted(
            (distance, neighbour_id)
            for neighbour_id, distance in enumerate(distances)
            if neighbour_id != point_id
        )[:5]
        expected += [
            (point_id, rank, neighbour_id, distance)
            for rank, (distance, neighbour_id) in enumerate(nearest, 1)
        ]
    assert_same_rows(find_nearest_neighbours(df, 5, cell_points).collect(), expected)


def standardise_points(spark, points, num_partitions=1):
    rows = [(index, *point) for index, point in enumerate(points.tolist())]
    df = spark.createDataFrame(rows, "id bigint, a double, b double").repartition(
        num_partitions
    )
    return standardise(df, "id", ["a", "b"])


def test_constant_feature_is_scaled_to_zero(spark):
    scaled = standardise_points(spark, np.array([[0.1, 1], [0.1, 3]]))
    assert values(scaled.points, "features") == [[0, -1], [0, 1]]


def test_k_means_isolates_outlier_regardless_of_partitioning(spark):
    points = np.random.default_rng(1).normal(size=(9000, 2))
    points[77] = [3000, 0]
    single_partition_df, multi_partition_df = (
        k_means(standardise_points(spark, points, num_partitions), 4)[0]
        for num_partitions in (1, 7)
    )
    assert values(single_partition_df, "id", "cluster") == values(
        multi_partition_df, "id", "cluster"
    )
    best_cost = best_cluster_cost(
        (points - points.mean(axis=0)) / points.std(axis=0), 4
    )
    assert (
        values(single_partition_df, "sum(distance * distance)")[0] <= 1.05 * best_cost
    )


def test_k_means_with_fewer_distinct_points_than_clusters(spark):
    assignments_df, centroids = k_means(
        standardise_points(spark, np.array([[1.0, 1], [1, 1], [2, 5]])), 4
    )
    assert len(centroids) == 2 and values(assignments_df, "distance") == pytest.approx(
        [0, 0, 0]
    )


def test_json_paths_cover_nested_values_and_merge_on_collision():
    values_by_path = group_values_by_path(
        {"a": {"b": 1}, "a.b": 2, "c": [[{"d": None}], 3]}
    )
    assert sorted(values_by_path["a.b", "number"]) == [1, 2]
    assert values_by_path["c[][].d", "null"] == [None] and values_by_path[
        "c[]", "number"
    ] == [3]
