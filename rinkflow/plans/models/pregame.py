"""Point-in-time pregame features for each team, for model training.

Every metric is aggregated per team and day before any lookback, so window and array sizes are
bounded by the number of dates, however many games one club plays.
"""

from pyspark.sql import DataFrame, SparkSession

from rinkflow.functions.frames import PRECEDING_ROWS_FRAME
from rinkflow.functions.hockey import SHOT_ATTEMPT, DECIDED_GAME
from rinkflow.operators.joins import join_aggregated
from rinkflow.operators.reshape import aggregate, alias_expressions
from rinkflow.plans.derived.betting import ODDS_FEED, closing_quotes
from rinkflow.plans.derived.goalie_tracking import goalie_figures
from rinkflow.plans.derived.skater_tracking import skater_figures
from rinkflow.plans.lookups.games import explode_game_sides
from rinkflow.session import job
from rinkflow.sources.inputs import read_unretracted, read_unretracted_feed, read_tables
from rinkflow.specs import Layout
from rinkflow.warehouse import Warehouse

TEAM_DAY_KEY = ["team", "game_date"]


def compute_prior_results(
    games: DataFrame, clubs: DataFrame, plays: DataFrame
) -> DataFrame:
    """Compute running totals per season, team and game date over decided games on earlier dates.

    Shot attempts for and against are null for a team that is missing from `clubs`.
    """
    attempts = plays.filter(
        f"{SHOT_ATTEMPT} AND event_owner_team_id IS NOT NULL"
    ).selectExpr("game_id", "event_owner_team_id AS team_id")
    team_attempts = aggregate(attempts, ["game_id", "team_id"], own="count(*)")
    team_ids = aggregate(clubs, ["team"], team_id="min(team_id)")
    sides = (
        join_aggregated(explode_game_sides(games), team_ids, ["team"], "left")
        .join(team_attempts, ["game_id", "team_id"], "left")
        .join(
            aggregate(team_attempts, ["game_id"], in_game="sum(own)"), "game_id", "left"
        )
    )
    metrics = {
        "prior_games": "1",
        "prior_wins": "int(goals_for > goals_against)",
        "attempts_for": "own",
        "attempts_against": "in_game - coalesce(own, 0)",
    }
    sums = {
        name: f"sum({expr}) FILTER (WHERE {DECIDED_GAME})"
        for name, expr in metrics.items()
    }
    daily_totals = aggregate(sides, ["season", *TEAM_DAY_KEY, "team_id"], **sums)
    prior_window = (
        f"OVER (PARTITION BY season, team ORDER BY game_date {PRECEDING_ROWS_FRAME})"
    )
    running_totals = {
        name: f"coalesce(sum({name}) {prior_window}, 0)" for name in metrics
    }
    for name in "attempts_for", "attempts_against":
        running_totals[name] = f"IF(team_id IS NULL, NULL, {running_totals[name]})"
    return daily_totals.selectExpr(
        "season", *TEAM_DAY_KEY, *alias_expressions(running_totals)
    )


def compute_roster_average_as_of(
    snapshots: DataFrame, metric: str, games: DataFrame
) -> DataFrame:
    """Average `metric` over each player's latest prior snapshot, per team and game date.

    This is an as-of join. A snapshot is valid from the following day through the date of the
    player's next snapshot, and is attributed to the team recorded in it.
    """
    valid_to = "lead(snapshot_date) OVER (PARTITION BY player_id ORDER BY snapshot_date) AS until"
    intervals = aggregate(
        snapshots.selectExpr("*", valid_to).filter(f"{metric} IS NOT NULL"),
        ["team", "snapshot_date", "until"],
        total=f"sum({metric})",
        players="count(*)",
    )
    game_dates = aggregate(
        explode_game_sides(games), ["team"], days="collect_set(game_date)"
    )
    covered_dates = (
        "filter(days, day -> day > snapshot_date AND day <= coalesce(until, day))"
    )
    exploded = join_aggregated(intervals, game_dates, ["team"]).selectExpr(
        "team", f"explode({covered_dates}) AS game_date", "total", "players"
    )
    return aggregate(exploded, TEAM_DAY_KEY, **{metric: "sum(total) / sum(players)"})


def pregame_features(
    games: DataFrame,
    clubs: DataFrame,
    plays: DataFrame,
    tracking: DataFrame,
    closing_odds: DataFrame,
) -> DataFrame:
    """Build one row per game and side. Only `won` reflects results from the game date or later."""
    speeds = compute_roster_average_as_of(
        skater_figures(tracking), "top_speed_mph", games
    )
    save_rates = compute_roster_average_as_of(
        goalie_figures(tracking), "save_pctg", games
    )
    features = compute_prior_results(games, clubs, plays).join(
        speeds, TEAM_DAY_KEY, "left"
    )
    features = features.join(save_rates, TEAM_DAY_KEY, "left")
    market = aggregate(
        closing_odds, ["game_id"], home_chance="avg(closing_home_chance)"
    )
    sides = explode_game_sides(games.join(market, "game_id", "left"))
    return join_aggregated(sides, features, ["season", *TEAM_DAY_KEY]).selectExpr(
        "game_id",
        "side",
        "team",
        f"IF({DECIDED_GAME}, goals_for > goals_against, NULL) AS won",
        "prior_games",
        "prior_wins",
        "attempts_for",
        "attempts_against",
        "top_speed_mph AS skater_speed_mph",
        "save_pctg AS goalie_save_pctg",
        "IF(side = 'home', home_chance, 1 - home_chance) AS market_chance",
    )


@job
def build_pregame_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pregame features for both teams in every game, including upcoming games.

    The features are the season-to-date record and shot attempts, the latest tracked skater top
    speed and goalie save percentage, and the closing implied win probability. `won` is the label.
    """
    inputs = read_tables(spark, data_dir, "games", "clubs", "plays")
    tracking = read_unretracted(spark, data_dir, "raw_tracking", output_dir)
    odds = read_unretracted_feed(spark, data_dir, ODDS_FEED, output_dir)
    features = pregame_features(*inputs, tracking, closing_quotes(odds))
    layout = Layout(sort_by=("game_id", "side"))
    return Warehouse(spark, output_dir).publish("pregame_features", features, layout)
