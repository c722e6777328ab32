"""Graph algorithms as joins and aggregations over an edge list of `source` and `target`.

No step collects a node's neighbours: sums and minima are partially aggregated before each shuffle.
"""

from pyspark.sql import DataFrame

from rinkflow.folders import ScratchStore
from rinkflow.operators.joins import join_aggregated
from rinkflow.operators.reshape import aggregate, explode_variants, union_all

# Number of iterations planned as one query before the lineage is truncated.
ITERATIONS_PER_PASS = 8


def to_bidirectional_edges(edges_df: DataFrame) -> DataFrame:
    """Emit each edge once per endpoint, with `node`, the `other` endpoint and an `inward` flag."""
    return explode_variants(
        edges_df,
        {"node": "source", "other": "target", "inward": "false"},
        {"node": "target", "other": "source", "inward": "true"},
    )


def page_rank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Return each `node` with its in-degree (`links_in`) and PageRank (`rank`).

    Duplicate edges count. Dangling nodes spread their rank over all nodes, as teleportation does,
    so ranks are proportional to the scores in: score = 1 + damping * (incoming contributions).
    Once an iteration adds less than `tolerance` to every score, each has a relative error within
    that tolerance.
    """
    scratch = ScratchStore(edges_df.sparkSession, "page-rank")
    edge_counts_df = scratch.save(
        "pairs", aggregate(edges_df, ["source", "target"], links="count(*)")
    )
    transitions_df = scratch.save(
        "flows", _build_transition_weights(edge_counts_df, damping)
    )
    scores_df = transitions_df.filter("links_in IS NOT NULL").selectExpr(
        "target", "1d AS score"
    )
    while True:
        for _ in range(ITERATIONS_PER_PASS):
            scores_df = aggregate(
                join_aggregated(
                    transitions_df,
                    scores_df.selectExpr("target AS source", "score"),
                    ["source"],
                ),
                ["target"],
                score="1 + sum(share * score)",
                score_before="max(IF(links_in IS NULL, NULL, score))",
                links_in="max(links_in)",
            )
        scores_df, metrics = scratch.save_and_measure(
            "scores", scores_df, total="sum(score)", change="max(score - score_before)"
        )
        if (metrics["change"] or 0) < tolerance:
            scratch.keep_only("scores")
            rank_expr = f"score / {metrics['total'] or 1.0!r}d AS rank"
            return scores_df.selectExpr("target AS node", "links_in", rank_expr)


def _build_transition_weights(edge_counts_df: DataFrame, damping: float) -> DataFrame:
    """Return each edge's damped transition weight (`share`), plus a self-loop for each node.

    Self-loops have zero weight but carry the node's score and in-degree forward. Each iteration
    then references the previous one only once, which keeps a multi-iteration query plan small.
    """
    degrees_df = aggregate(
        to_bidirectional_edges(edge_counts_df),
        ["node"],
        links_in="sum(IF(inward, links, 0))",
        links_out="sum(IF(inward, 0, links))",
    )
    out_degrees_df = degrees_df.selectExpr("node AS source", "links_out")
    weights_df = join_aggregated(edge_counts_df, out_degrees_df, ["source"]).selectExpr(
        "source", "target", f"{damping}d * links / links_out AS share"
    )
    self_loops_df = degrees_df.selectExpr(
        "node AS source", "node AS target", "0d AS share", "links_in"
    )
    return union_all([weights_df, self_loops_df])


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` with its `degree`, `component` (minimum node ID) and component `size`."""
    edges_df = ScratchStore(edges_df.sparkSession, "links").save(
        "links", edges_df.select("source", "target")
    )
    degrees_df = aggregate(
        to_bidirectional_edges(edges_df), ["node"], degree="count(*)"
    )
    roots_df = links_to_least(edges_df).selectExpr("source AS node", "target")
    nodes_df = degrees_df.join(roots_df, "node", "left").selectExpr(
        "node", "degree", "coalesce(target, node) AS component"
    )
    return join_aggregated(
        nodes_df, aggregate(nodes_df, ["component"], size="count(*)"), ["component"]
    )


def links_to_least(edges_df: DataFrame) -> DataFrame:
    """Return one edge from each node to its component's minimum node, which itself has none.

    Uses star contraction, after Kiveris et al. (2014). Every edge points to its smaller endpoint.
    Each pass reconnects a node's other targets to its minimum one, then shortcuts every edge to
    the minimum target of its target. A star takes one pass, and each pass halves a chain.
    """
    scratch = ScratchStore(edges_df.sparkSession, "components")
    oriented_df = edges_df.filter("source != target").selectExpr(
        "greatest(source, target) AS source", "least(source, target) AS target"
    )
    edges_df, metrics = scratch.save_and_measure("links", oriented_df, moves="count(*)")
    while metrics["moves"]:
        min_targets_df = aggregate(edges_df, ["source"], best="min(target)")
        reconnected_df = join_aggregated(
            edges_df, min_targets_df, ["source"]
        ).selectExpr(
            "IF(target = best, source, target) AS source",
            "best AS target",
            "target != best AS moved",
        )
        next_hops_df = min_targets_df.selectExpr("source AS target", "best")
        shortcut_df = join_aggregated(
            reconnected_df, next_hops_df, ["target"], "left"
        ).selectExpr(
            "source",
            "coalesce(best, target) AS target",
            "moved OR best IS NOT NULL AS moved",
        )
        edges_df, metrics = scratch.save_and_measure(
            "links",
            aggregate(shortcut_df, ["source", "target"], moved="max(moved)"),
            moves="count_if(moved)",
        )
    return edges_df.select("source", "target")
