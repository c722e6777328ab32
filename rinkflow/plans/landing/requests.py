"""Build the requests for each feed."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rinkflow.defaults import CURRENT_SEASON, ODDS_PARTNER, REQUEST_DATE
from rinkflow.operators.reshape import explode_variants, union_all
from rinkflow.plans.explore.samples import sample_first_elements, sample_roster_players
from rinkflow.plans.ingest.work_list import get_completed_game_ids
from rinkflow.session import job
from rinkflow.sources.feeds import (
    FEEDS,
    GAME_FEEDS,
    GOALIE_FEEDS,
    LEAGUE_FEEDS,
    SKATER_FEEDS,
    TEAM_FEEDS,
    requests_for,
)
from rinkflow.sources.inputs import read_table


def build_team_requests(clubs: DataFrame, season: int) -> DataFrame:
    """Build schedule and roster requests. Club rank sets precedence for duplicate games or players."""
    keys = clubs.selectExpr("team AS request_key", "request_rank", "team")
    return requests_for(keys.withColumn("season", lit(season)), TEAM_FEEDS)


def build_game_requests(game_ids: DataFrame) -> DataFrame:
    """Build play-by-play, shift chart and boxscore requests for each game."""
    return requests_for(_to_request_keys(game_ids, "game_id"), GAME_FEEDS)


def build_player_requests(players: DataFrame) -> DataFrame:
    """Build tracking requests for each player. Players with a null position are treated as skaters."""
    goalies = _to_request_keys(players.filter("position_code = 'G'"), "player_id")
    skaters = _to_request_keys(players.filter("NOT position_code <=> 'G'"), "player_id")
    return requests_for(skaters, SKATER_FEEDS).unionByName(
        requests_for(goalies, GOALIE_FEEDS)
    )


def build_league_requests(
    clubs: DataFrame, request_date: date, partner: int
) -> DataFrame:
    """Build requests for each league's weekly schedule, daily scores and one bookmaker's odds."""
    leagues = _to_request_keys(
        clubs.filter("league_id IS NOT NULL"), "league_id"
    ).distinct()
    keys = leagues.withColumns(
        {"request_date": lit(request_date), "partner": lit(partner)}
    )
    return requests_for(keys, LEAGUE_FEEDS)


def _to_request_keys(df: DataFrame, key_column: str) -> DataFrame:
    return df.selectExpr(
        f"string({key_column}) AS request_key", "0 AS request_rank", key_column
    )


def build_refresh_requests(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[str],
    season: int,
    request_date: date,
    partner: int,
) -> DataFrame:
    """Build the requests for `feeds`, reading only the tables that supply their keys."""
    if not feeds or not set(feeds) <= set(FEEDS):
        raise ValueError(f"Choose feeds from: {', '.join(FEEDS)}")
    read_input = partial(read_table, spark, data_dir)
    builders = {
        TEAM_FEEDS: lambda: build_team_requests(read_input("clubs"), season),
        GAME_FEEDS: lambda: build_game_requests(
            get_completed_game_ids(read_input("games"), season)
        ),
        SKATER_FEEDS
        + GOALIE_FEEDS: lambda: build_player_requests(read_input("players")),
        LEAGUE_FEEDS: lambda: build_league_requests(
            read_input("clubs"), request_date, partner
        ),
    }
    request_dfs = [
        build()
        for group, build in builders.items()
        if any(feed.name in feeds for feed in group)
    ]
    return union_all(request_dfs).filter(col("feed").isin(*feeds))


@job
def build_requests(
    spark: SparkSession,
    data_dir: str,
    season: int = CURRENT_SEASON,
    request_date: date = REQUEST_DATE,
    partner: int = ODDS_PARTNER,
) -> DataFrame:
    """List the requests for a full refresh of all thirteen feeds."""
    requests = build_refresh_requests(
        spark, data_dir, list(FEEDS), season, request_date, partner
    )
    return requests.select("feed", "request_key", "request_path")


@job
def build_sample_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List a small sample of requests for exploring the per-game and tracking feeds.

    The sample covers the first game of each weekly schedule, plus one skater and goalie per team.
    """
    first_games = sample_first_elements(spark, data_dir).filter(
        "source_table = 'raw_daily' AND feed = 'week_schedule'"
    )
    sampled_players = explode_variants(
        sample_roster_players(spark, data_dir),
        {"player_id": "skater_id", "position_code": "NULL"},
        {"player_id": "goalie_id", "position_code": "'G'"},
    )
    game_requests = build_game_requests(
        first_games.withColumnRenamed("sample_id", "game_id")
    )
    requests = union_all(
        [
            game_requests,
            build_player_requests(sampled_players.filter("player_id IS NOT NULL")),
        ]
    )
    return requests.select("feed", "request_key", "request_path").distinct()
