"""Exact k-nearest-neighbour search in a low-dimensional space.

A quadtree is built by recursively splitting any cell with too many points. Cells are stored as
DataFrames, so there can be any number of them. A point's own cell bounds the distance to its
neighbours, and the search then descends only into the cells within that radius.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rinkflow.folders import ScratchStore
from rinkflow.operators.dedup import top_n_per_key
from rinkflow.operators.joins import join_aggregated
from rinkflow.operators.reshape import aggregate, union_all

MAX_CELL_POINTS = 128

# Added to each search radius, so that floating-point error cannot exclude a point on the boundary.
EPSILON = 1e-9


@dataclass(frozen=True)
class _VectorExpressions:
    """Builds SQL expressions over all dimensions of coordinate arrays."""

    dimensions: int

    def array(self, component_fn: Callable[[int], str]) -> str:
        return f"array({', '.join(map(component_fn, range(self.dimensions)))})"

    def length(self, component_fn: Callable[[int], str]) -> str:
        components = map(component_fn, range(self.dimensions))
        return f"sqrt({' + '.join(f'({expr}) * ({expr})' for expr in components)})"


def find_nearest_neighbours(
    points_df: DataFrame, k: int, max_cell_points: int = MAX_CELL_POINTS
) -> DataFrame:
    """Return the `k` nearest neighbours of each `id`, by Euclidean distance between `features`.

    The columns are `id`, `rank` from 1, `neighbour_id` and `distance`; ties go to the smaller id.
    Points with identical coordinates share one query, and only as many of them as could appear in
    a result are indexed, so many duplicates cost no more than a few points.
    """
    num_candidates = k + 1
    scratch = ScratchStore(points_df.sparkSession, "neighbours")
    candidates_df, metrics = scratch.save_and_measure(
        "candidates",
        top_n_per_key(
            points_df.select("id", "features"),
            ["features"],
            ["id"],
            num_candidates,
            "copy",
        ),
        dimensions="max(size(features))",
    )
    vector_exprs = _VectorExpressions(metrics["dimensions"] or 1)
    levels, indexed_df = _partition_into_cells(
        candidates_df, vector_exprs, max_cell_points, num_candidates, scratch
    )

    def find_nearest_in_cells(query_cells_df: DataFrame) -> DataFrame:
        distance_expr = vector_exprs.length(
            lambda axis: f"place[{axis}] - features[{axis}]"
        )
        pairs_df = query_cells_df.join(indexed_df, "cell").selectExpr(
            "place", "radius", "id AS neighbour_id", f"{distance_expr} AS distance"
        )
        in_radius_df = pairs_df.filter("distance <= radius")
        return top_n_per_key(
            in_radius_df,
            ["place"],
            ["distance", "neighbour_id"],
            num_candidates,
            "nearness",
        )

    initial_queries_df = indexed_df.filter("copy = 1").selectExpr(
        "features AS place", "cell", f"reach + {EPSILON} AS radius"
    )
    radius_expr = (
        f"IF(count(*) = {num_candidates}, max(distance) + {EPSILON}, max(radius))"
    )
    queries_df = scratch.save(
        "searches",
        aggregate(
            find_nearest_in_cells(initial_queries_df), ["place"], radius=radius_expr
        ),
    )
    nearest_df = scratch.save(
        "nearby",
        find_nearest_in_cells(
            _find_cells_within_radius(queries_df, levels, vector_exprs)
        ),
    )
    scratch.keep_only("nearby")

    neighbours_df = points_df.join(
        nearest_df, points_df["features"] == nearest_df["place"]
    ).filter("id != neighbour_id")
    ranked_df = top_n_per_key(
        neighbours_df, ["id"], ["distance", "neighbour_id"], k, "rank"
    )
    return ranked_df.select("id", "rank", "neighbour_id", "distance")


def _partition_into_cells(
    points_df: DataFrame,
    vector_exprs: _VectorExpressions,
    max_cell_points: int,
    num_candidates: int,
    scratch: ScratchStore,
) -> tuple[list[DataFrame], DataFrame]:
    """Return each level's cells with their bounding boxes, and each point with its leaf `cell`.

    A cell's ID is its parent's plus a digit. A point's `reach` is the diagonal of the smallest
    enclosing cell that holds at least `num_candidates` points.
    """
    points_df = points_df.selectExpr("*", "'0' AS cell", "double('Infinity') AS reach")
    diagonal_expr = vector_exprs.length(lambda axis: f"high[{axis}] - low[{axis}]")
    # Split at the mean of the two highest-variance axes. The min and max are always separated.
    split_template = """int(features[{0}] > low[{0}]
        AND (features[{0}] >= mean[{0}] OR features[{0}] = high[{0}]))"""
    axes = [
        f"spreads[{rank}].axis" for rank in (0, min(1, vector_exprs.dimensions - 1))
    ]
    quadrant_expr = (
        f"2 * {split_template.format(axes[0])} + {split_template.format(axes[1])}"
    )
    stddevs_expr = vector_exprs.array(
        lambda n: f"struct(stddev_pop(features[{n}]) AS spread, {n} AS axis)"
    )

    levels, leaf_point_dfs, needs_split = [], [], True
    while needs_split:
        cells_df = aggregate(
            points_df,
            ["cell"],
            size="count(*)",
            is_cut=f"count_if(copy = 1) > {max_cell_points}",
            low=vector_exprs.array(lambda axis: f"min(features[{axis}])"),
            high=vector_exprs.array(lambda axis: f"max(features[{axis}])"),
            mean=vector_exprs.array(lambda axis: f"avg(features[{axis}])"),
            spreads=f"sort_array({stddevs_expr}, false)",
        )
        cells_df, metrics = scratch.save_and_measure(
            f"cells-{len(levels)}", cells_df, crowded="count_if(is_cut)"
        )
        assigned_df = points_df.join(cells_df, "cell").selectExpr(
            "id",
            "features",
            "copy",
            f"IF(is_cut, cell || ({quadrant_expr}), cell) AS cell",
            f"IF(size >= {num_candidates}, {diagonal_expr}, reach) AS reach",
            "is_cut AS goes_on",
        )
        assigned_df = scratch.save(f"points-{len(levels)}", assigned_df)
        levels.append(cells_df)
        leaf_point_dfs.append(assigned_df.filter("NOT goes_on"))
        points_df = assigned_df.filter("goes_on")
        needs_split = metrics["crowded"]
    return levels, union_all(leaf_point_dfs)


def _find_cells_within_radius(
    queries_df: DataFrame, levels: list[DataFrame], vector_exprs: _VectorExpressions
) -> DataFrame:
    """Pair each query with every leaf `cell` whose bounding box comes within its radius."""
    min_distance_expr = vector_exprs.length(
        lambda n: f"greatest(low[{n}] - place[{n}], place[{n}] - high[{n}], 0)"
    )
    query_cells_df = queries_df.selectExpr("*", "'0' AS cell")
    for cells_df in levels[1:]:
        children_df = cells_df.selectExpr(
            "left(cell, len(cell) - 1) AS cell", "cell AS part", "low", "high"
        )
        query_cells_df = (
            join_aggregated(query_cells_df, children_df, ["cell"], "left")
            .filter(f"part IS NULL OR {min_distance_expr} <= radius")
            .selectExpr("place", "radius", "coalesce(part, cell) AS cell")
        )
    return query_cells_df
