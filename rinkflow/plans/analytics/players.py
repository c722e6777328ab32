"""Skater and goalie season totals aggregated from plays, excluding shootouts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rinkflow.functions.hockey import NOT_SHOOTOUT
from rinkflow.operators.dedup import top_n_per_key
from rinkflow.operators.reshape import aggregate
from rinkflow.session import job
from rinkflow.sources.inputs import read_tables

# Maps each stat to the (event type, player ID column) pairs that credit a player with it.
STAT_ATTRIBUTIONS = {
    "goals": [("goal", "scoring_player_id")],
    "assists": [("goal", "assist1_player_id"), ("goal", "assist2_player_id")],
    "shots_on_goal": [
        ("shot-on-goal", "shooting_player_id"),
        ("goal", "scoring_player_id"),
    ],
    "hits": [("hit", "hitting_player_id")],
    "blocks": [("blocked-shot", "blocking_player_id")],
    "faceoff_wins": [("faceoff", "winning_player_id")],
    "faceoff_losses": [("faceoff", "losing_player_id")],
    "giveaways": [("giveaway", "player_id")],
    "takeaways": [("takeaway", "player_id")],
}


def with_season(df: DataFrame, games: DataFrame) -> DataFrame:
    """Add `season` from `games`, dropping rows with no matching game."""
    return df.join(games.select("game_id", "season"), "game_id")


def count_player_stats(
    plays: DataFrame, group_cols: Sequence[str], stats: Sequence[str]
) -> DataFrame:
    """Count each of `stats` by `group_cols` and player, for players credited with at least one."""
    rules = [
        (stat, event, column)
        for stat in stats
        for event, column in STAT_ATTRIBUTIONS[stat]
    ]
    player_ids_sql = ", ".join(
        f"IF(event_type = '{event}', {column}, NULL)" for _, event, column in rules
    )
    attributions = (
        plays.filter(NOT_SHOOTOUT)
        .filter(col("event_type").isin(sorted({event for _, event, _ in rules})))
        .selectExpr(
            *group_cols, f"posexplode(array({player_ids_sql})) AS (way, player_id)"
        )
        .filter("player_id IS NOT NULL")
    )
    count_exprs = {}
    for stat in stats:
        rule_indexes = ", ".join(
            str(index) for index, rule in enumerate(rules) if rule[0] == stat
        )
        count_exprs[stat] = f"count_if(way IN ({rule_indexes}))"
    return aggregate(attributions, [*group_cols, "player_id"], **count_exprs)


def compute_season_totals(
    plays: DataFrame, games: DataFrame, players: DataFrame
) -> DataFrame:
    """Compute season totals per player. Players not on a current roster get a null name."""
    totals = count_player_stats(
        with_season(plays, games), ["season"], list(STAT_ATTRIBUTIONS)
    )
    return totals.join(
        players.select("player_id", "last_name"), "player_id", "left"
    ).selectExpr(
        "season",
        "player_id",
        "last_name",
        "goals",
        "assists",
        "goals + assists AS points",
        "shots_on_goal",
        "hits",
        "blocks",
        "faceoff_wins",
        "faceoff_losses",
        "try_divide(faceoff_wins, faceoff_wins + faceoff_losses) AS faceoff_rate",
        "giveaways",
        "takeaways",
    )


def rank_top_scorers(plays: DataFrame, games: DataFrame, count: int) -> DataFrame:
    """Return the top `count` players per team and season, ranked by points, goals, then ID."""
    team_plays = plays.selectExpr("*", "event_owner_team_id AS team_id").filter(
        "team_id IS NOT NULL"
    )
    group_cols = ["season", "team_id"]
    totals = count_player_stats(
        with_season(team_plays, games), group_cols, ["goals", "assists"]
    )
    scorers = totals.selectExpr("*", "goals + assists AS points")
    order_by = ["points DESC", "goals DESC", "player_id"]
    leaders = top_n_per_key(scorers, group_cols, order_by, count, "team_rank")
    return leaders.select(
        *group_cols, "team_rank", "player_id", "goals", "assists", "points"
    )


def compute_save_rates(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Compute shots, goals against and save rates per goalie and season, excluding empty nets."""
    shots_against = plays.filter(
        f"event_type IN ('shot-on-goal', 'goal') AND goalie_in_net_id IS NOT NULL AND {NOT_SHOOTOUT}"
    ).selectExpr(
        "game_id",
        "distance",
        "goalie_in_net_id AS goalie_id",
        "event_type = 'goal' AS scored",
        "strength = 'PP' AS power_play",
    )
    return aggregate(
        with_season(shots_against, games),
        ["season", "goalie_id"],
        shots="count(*)",
        goals="count_if(scored)",
        save_rate="count_if(NOT scored) / count(*)",
        pp_shots="count_if(power_play)",
        pp_goals="count_if(power_play AND scored)",
        pp_save_rate="try_divide(count_if(power_play AND NOT scored), count_if(power_play))",
        mean_distance="avg(distance)",
    )


@job
def player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's goals, assists, shots, hits, blocks, faceoffs and turnovers by season."""
    return compute_season_totals(
        *read_tables(spark, data_dir, "plays", "games", "players")
    )


@job
def scoring_leaders(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """List each team's top scorers per season. Traded players are counted separately per team."""
    return rank_top_scorers(*read_tables(spark, data_dir, "plays", "games"), count)


@job
def goalie_save_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each goalie's save rate per season, overall and against the power play."""
    return compute_save_rates(*read_tables(spark, data_dir, "plays", "games"))
