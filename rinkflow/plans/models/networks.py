"""Build and analyze player assist and linemate graphs."""

from pyspark.sql import DataFrame, SparkSession

from rinkflow.functions.hockey import NOT_SHOOTOUT
from rinkflow.operators.graphs import connected_components, page_rank
from rinkflow.operators.reshape import aggregate
from rinkflow.plans.analytics.ice_time import compute_teammate_overlaps
from rinkflow.session import job
from rinkflow.sources.inputs import read_table, read_tables

MIN_LINEMATE_SECONDS = 600


def assist_links(plays: DataFrame) -> DataFrame:
    """Build an edge from each goal's scorer to each assisting player, excluding self-loops."""
    edges = plays.filter(f"event_type = 'goal' AND {NOT_SHOOTOUT}").selectExpr(
        "scoring_player_id AS source",
        "explode(array(assist1_player_id, assist2_player_id)) AS target",
    )
    return edges.filter("source != target")


def build_linemate_edges(
    shifts: DataFrame, players: DataFrame, min_seconds: int
) -> DataFrame:
    """Build an edge per skater pair with at least `min_seconds` of shared ice time across teams."""
    goalies = players.filter("position_code = 'G'").select("player_id")
    overlaps = compute_teammate_overlaps(shifts.join(goalies, "player_id", "left_anti"))
    pairs = aggregate(overlaps, ["player_a", "player_b"], seconds="sum(seconds)")
    linemate_pairs = pairs.filter(f"seconds >= {min_seconds:d}")
    return linemate_pairs.selectExpr("player_a AS source", "player_b AS target")


@job
def assist_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank playmakers by PageRank, which gives more weight to assisting other playmakers."""
    ranks = page_rank(assist_links(read_table(spark, data_dir, "plays")))
    return ranks.selectExpr(
        "node AS player_id", "links_in AS assists", "rank AS influence"
    )


@job
def linemate_groups(
    spark: SparkSession, data_dir: str, min_seconds: int = MIN_LINEMATE_SECONDS
) -> DataFrame:
    """Group skaters into connected components of the linemate graph, across teams and seasons."""
    edges = build_linemate_edges(
        *read_tables(spark, data_dir, "shifts", "players"), min_seconds
    )
    return connected_components(edges).selectExpr(
        "node AS player_id",
        "component AS group_id",
        "size AS group_size",
        "degree AS linemates",
    )
