"""Tests for estimates and models, checked against exact solutions or by held-out accuracy."""

from datetime import date

import numpy as np
import pytest

from rinkflow.definitions import build_sql_definition
from rinkflow.plans.analytics.usage import approx_active_players
from rinkflow.plans.models.in_game import (
    STATE_FEATURES,
    build_game_states,
    in_game_win_chance,
)
from rinkflow.plans.models.networks import assist_network_rank, linemate_groups
from rinkflow.plans.models.predictions import (
    GAME_FEATURES,
    SHOT_FEATURES,
    expected_goals_model,
    build_game_features,
    game_winner_model,
    build_shot_features,
)
from rinkflow.plans.models.pregame import build_pregame_features
from rinkflow.plans.models.ratings import adjusted_player_impact, team_strength_ratings
from rinkflow.plans.models.styles import similar_skaters, skater_style_clusters
from rinkflow.sources.inputs import read_table, read_tables
from tests.support import brute_force
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.tables import (
    march_timestamp,
    make_game_row,
    make_odds_update,
    make_play_row,
    make_player_row,
    response,
    make_shift_row,
    values,
)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def profiles(large_dir):
    """Return the skater IDs and their standardised features."""
    rows = run_sql(build_sql_definition("skater_profiles"), large_dir)[1]
    player_ids, features = zip(*sorted(rows))
    return player_ids, (features - np.mean(features, axis=0)) / np.std(features, axis=0)


def test_active_player_estimates_are_within_tolerance(spark, large_dir):
    exact_counts = sorted(run_sql(build_sql_definition("active_players"), large_dir)[1])
    estimated_df = approx_active_players(spark, large_dir)
    assert values(estimated_df, "span_name", "shift_count", "active_players") == [
        (span, shift_count, pytest.approx(player_count, rel=0.03))
        for span, shift_count, player_count in exact_counts
    ]


def assert_exact_ratings(spark, data_dir):
    results_sql = build_sql_definition("team_results")
    query = f"SELECT season || team, season || opponent FROM ({results_sql}) WHERE won"
    expected = brute_force.exact_ratings(run_sql(query, data_dir)[1])
    ratings = values(team_strength_ratings(spark, data_dir), "season || team", "rating")
    assert dict(ratings) == pytest.approx(expected, rel=1e-3)


def test_team_ratings_match_exact_solution(spark, small_dir):
    assert_exact_ratings(spark, small_dir)


def test_team_ratings_with_skewed_matchups(spark, tables):
    matchups = (
        [("AAA", "BBB")] * 900
        + [("BBB", "CCC")] * 60
        + [("CCC", "AAA"), ("aaa", "DDD")]
    )
    games = [
        make_game_row(game_id, home_team=home, away_team=away)
        for game_id, (home, away) in enumerate(matchups)
    ]
    undecided_games = [
        make_game_row(-1, away_score=1),
        make_game_row(-2, away_team="AAA"),
        make_game_row(-3, home_score=None),
    ]
    assert_exact_ratings(spark, tables(games=games + undecided_games))


def assert_near_optimal_loss(spark, data_dir):
    query = f"""
        SELECT DISTINCT dense_rank() OVER (ORDER BY game_id, event_id) - 1, player_id, shoots
        FROM ({build_sql_definition("attempt_witnesses")})
        WHERE situation_code = '1551' AND player_id IS NOT NULL"""
    attempt_indices, player_ids, is_attacking = map(
        np.array, zip(*run_sql(query, data_dir)[1])
    )
    unique_ids, player_indices = np.unique(player_ids, return_inverse=True)
    design_matrix = np.zeros((attempt_indices.max() + 1, len(unique_ids)))
    np.add.at(
        design_matrix, (attempt_indices, player_indices), np.where(is_attacking, 1, -1)
    )

    def ridge_loss(impacts):
        return ((1 - design_matrix @ impacts) ** 2).sum() + 50 * (impacts**2).sum()

    optimal_impacts = np.linalg.solve(
        design_matrix.T @ design_matrix + 50 * np.eye(len(unique_ids)),
        design_matrix.sum(axis=0),
    )
    result_pdf = adjusted_player_impact(spark, data_dir).orderBy("player_id").toPandas()
    assert result_pdf.player_id.tolist() == unique_ids.tolist()
    assert (
        result_pdf.attempts_for.tolist()
        == np.bincount(player_indices, is_attacking).tolist()
    )
    assert (
        result_pdf.attempts_against.tolist()
        == np.bincount(player_indices, ~is_attacking).tolist()
    )
    assert ridge_loss(result_pdf.impact.to_numpy()) <= 1.001 * ridge_loss(
        optimal_impacts
    )


def test_player_impacts_minimise_ridge_loss(spark, small_dir):
    assert_near_optimal_loss(spark, small_dir)


def test_player_impacts_with_empty_lineups_and_player_on_both_teams(spark, tables):
    clock_times = ["00:10", "00:10", "00:50", "05:00", "bad"]
    shot_fields = {"situation_code": "1551", "event_owner_team_id": 7}
    plays = [
        make_play_row(event_id, "goal", time_in_period=clock, **shot_fields)
        for event_id, clock in enumerate(clock_times)
    ]
    shifts = [
        make_shift_row(1),
        make_shift_row(1, team_id=8),
        make_shift_row(2),
        make_shift_row(3, end="01:00", team_id=8),
    ]
    assert_near_optimal_loss(spark, tables(plays=plays, shifts=shifts))


def test_assist_ranks_match_exact_page_rank(spark, small_dir):
    expected = brute_force.exact_page_rank(
        run_sql(build_sql_definition("assist_links"), small_dir)[1]
    )
    ranks = dict(
        values(assist_network_rank(spark, small_dir), "player_id", "influence")
    )
    assert ranks == pytest.approx(expected, rel=1e-3)
    assert sum(ranks.values()) == pytest.approx(1, abs=1e-12)


def test_assist_ranks_exclude_shootouts_and_invalid_edges(spark, tables):
    def make_goal_row(event_id, scorer_id, assist1_id, assist2_id, **overrides):
        assist_fields = {
            "assist1_player_id": assist1_id,
            "assist2_player_id": assist2_id,
        }
        return make_play_row(
            event_id, "goal", scoring_player_id=scorer_id, **assist_fields, **overrides
        )

    shootout_goal = make_goal_row(4, 6, 7, 8, period_type="SO")
    goals = [
        make_goal_row(1, 1, 2, 2),
        make_goal_row(2, 1, 1, 3),
        make_goal_row(3, None, 4, 5),
        shootout_goal,
    ]
    ranks_df = assist_network_rank(spark, tables(plays=goals))
    expected = brute_force.exact_page_rank([(1, 2), (1, 2), (1, 3)])
    assert dict(values(ranks_df, "player_id", "influence")) == pytest.approx(
        expected, rel=1e-3
    )
    assert values(ranks_df, "player_id", "assists") == [(1, 0), (2, 2), (3, 1)]


def test_skaters_are_compared_by_latest_profile_only_if_complete(spark, tables):
    def make_detail_response(player_id, shot_mph, **overrides):
        body = {
            "topShotSpeed": {"imperial": shot_mph},
            "skatingSpeed": {"speedMax": {"imperial": 22.1}},
            "distanceMaxGame": {"imperial": 3},
            "zoneTimeDetails": {"offensiveZonePctg": 0.4},
        }
        return response(body, feed="skater_detail", player_id=player_id, **overrides)

    valid_responses = [
        make_detail_response(1, 80),
        make_detail_response(2, 70),
        make_detail_response(2, 90, at=march_timestamp(3)),
    ]
    excluded_responses = [
        make_detail_response(1, 99, http_status=500),
        make_detail_response(3, 85),
        make_detail_response(3, None, at=march_timestamp(3)),
    ]
    data_dir = tables(raw_tracking=valid_responses + excluded_responses)
    assert_same_rows(
        similar_skaters(spark, data_dir).collect(), [(1, 1, 2, 2.0), (2, 1, 1, 2.0)]
    )
    styles_df = skater_style_clusters(spark, data_dir)
    assert values(styles_df, "style_id", "distance") == [(0, 0), (1, 0)]


def test_linemates_aggregate_across_teams_and_exclude_goalies(spark, tables):
    shifts = [
        make_shift_row(player_id, end="05:00", team_id=team_id)
        for player_id in (1, 2, 3)
        for team_id in (7, 8)
    ]
    goalie = make_player_row(3, position_code="G")
    data_dir = tables(
        shifts=[*shifts, make_shift_row(4, end="20:00")], players=[goalie]
    )
    assert_same_rows(
        linemate_groups(spark, data_dir).collect(), [(1, 1, 2, 1), (2, 1, 2, 1)]
    )


def test_similar_skaters_match_exact_nearest_neighbours(spark, large_dir, profiles):
    expected = []
    for player_id, point in zip(*profiles):
        candidates = zip(
            np.linalg.norm(profiles[1] - point, axis=1).tolist(), profiles[0]
        )
        nearest = sorted(pair for pair in candidates if pair[1] != player_id)[:5]
        expected += [
            (player_id, rank, neighbour_id, distance)
            for rank, (distance, neighbour_id) in enumerate(nearest, 1)
        ]
    assert_same_rows(similar_skaters(spark, large_dir).collect(), expected)


def test_style_clusters_are_near_optimal_and_saved(
    spark, large_dir, profiles, output_dir, warehouse
):
    player_ids, points = profiles
    result_pdf = (
        skater_style_clusters(spark, large_dir, output_dir)
        .orderBy("player_id")
        .toPandas()
    )
    centroids = np.array(
        [points[result_pdf.style_id == style_id].mean(axis=0) for style_id in range(4)]
    )
    distances = np.linalg.norm(points - centroids[result_pdf.style_id], axis=1)
    assert tuple(result_pdf.player_id) == player_ids
    assert result_pdf.distance.to_numpy() == pytest.approx(distances)
    assert (distances**2).sum() <= 1.05 * brute_force.best_cluster_cost(points, 4)
    assert warehouse.models("skater_styles").latest()["centres"] == pytest.approx(
        centroids
    )


def assert_prediction_metrics(
    labels, probabilities, base_rate, min_auc, reported_metrics
):
    auc = brute_force.area_under_roc(labels, probabilities)
    loss = brute_force.log_loss(labels, probabilities)
    assert auc >= min_auc and loss < brute_force.log_loss(labels, base_rate)
    expected = {"rows": len(labels), "log_loss": loss, "area_under_roc": auc}
    assert reported_metrics == pytest.approx(expected, abs=1e-3)


def test_expected_goals_model_predicts_held_out_season(
    spark, large_dir, output_dir, warehouse
):
    shots_pdf = expected_goals_model(spark, large_dir, output_dir).toPandas()
    model_store = warehouse.models("expected_goals")
    held_out_pdf = shots_pdf[shots_pdf.held_out]
    base_rate = shots_pdf[~shots_pdf.held_out].is_goal.mean()
    reported_metrics = model_store.latest()["held_out"]
    assert_prediction_metrics(
        held_out_pdf.is_goal,
        held_out_pdf.goal_chance,
        base_rate,
        0.68,
        reported_metrics,
    )

    features_df = build_shot_features(*read_tables(spark, large_dir, "plays", "games"))
    rescored = values(model_store.load().score(features_df, "chance"), "chance")
    assert rescored == pytest.approx(sorted(shots_pdf.goal_chance))


def test_game_winner_model_predicts_held_out_season(
    spark, large_dir, output_dir, warehouse
):
    games_pdf = game_winner_model(spark, large_dir, output_dir).toPandas().dropna()
    query = f"""SELECT avg(won::INT) FROM ({build_sql_definition("team_results")})
        WHERE side = 'home' AND season < 20252026"""
    base_rate = run_sql(query, large_dir)[1][0][0]
    reported_metrics = warehouse.models("game_winner").latest()["held_out"]
    assert_prediction_metrics(
        games_pdf.home_won.astype(bool),
        games_pdf.home_chance,
        base_rate,
        0.62,
        reported_metrics,
    )


def test_shot_features_have_no_target_leakage(spark, tables):
    location = {"x_coord": 80, "y_coord": 3, "zone_code": "O"}
    plays = [
        make_play_row(
            1,
            "goal",
            game_id=1,
            scoring_player_id=4,
            home_score=1,
            type_code=5,
            **location,
        ),
        make_play_row(2, "faceoff", game_id=1),
        make_play_row(
            1,
            "missed-shot",
            game_id=2,
            goalie_in_net_id=6,
            miss_reason="wide",
            **location,
        ),
    ]
    data_dir = tables(plays=plays, games=[make_game_row(1), make_game_row(2)])
    features_df = build_shot_features(*read_tables(spark, data_dir, "plays", "games"))
    goal_features, miss_features = values(features_df, *SHOT_FEATURES)
    assert goal_features == miss_features


def test_game_features_use_only_earlier_days(spark, tables):
    games = [
        make_game_row(1),
        make_game_row(2),
        make_game_row(3, game_date=date(2026, 1, 2), completed=False),
    ]
    features_df = build_game_features(read_table(spark, tables(games=games), "games"))
    first, second, upcoming = values(features_df, "game_id", *GAME_FEATURES)
    assert not any(first[1:] + second[1:]) and min(upcoming[1:]) > 0


@pytest.mark.parametrize("history", [0, 3], ids=["no-history", "one-outcome"])
def test_models_return_valid_probabilities_with_minimal_training_data(
    spark, tables, history
):
    games = [
        make_game_row(0, home_team="NEW"),
        *(make_game_row(i + 1, season=20242025) for i in range(history)),
    ]
    plays = [make_play_row(1, "goal", game_id=row["game_id"]) for row in games]
    outlier_shot = make_play_row(2, "goal", game_id=0, x_coord=-32768, y_coord=0)
    data_dir = tables(games=games, plays=[*plays, outlier_shot])
    probabilities = values(expected_goals_model(spark, data_dir), "goal_chance")
    probabilities += values(game_winner_model(spark, data_dir), "home_chance")
    assert len(probabilities) == history + 3 and all(
        0 < probability < 1 for probability in probabilities
    )


def test_in_game_model_predicts_held_out_season(
    spark, large_dir, output_dir, warehouse
):
    predictions_df = in_game_win_chance(spark, large_dir, output_dir)
    plays_df = predictions_df.join(
        read_table(spark, large_dir, "plays"), ["game_id", "event_id"]
    )
    held_out_pdf = (
        plays_df.where("held_out")
        .select("period_number", "home_won", "home_chance")
        .toPandas()
    )
    reported_metrics = warehouse.models("in_game_win_chance").latest()["held_out"]
    third_period_pdf = held_out_pdf[held_out_pdf.period_number == 3]
    for segment, pdf, min_auc, max_loss in (
        ("overall", held_out_pdf, 0.75, 0.6),
        ("period_3", third_period_pdf, 0.87, 0.45),
    ):
        auc = brute_force.area_under_roc(pdf.home_won, pdf.home_chance)
        loss = -np.log(
            np.where(pdf.home_won, pdf.home_chance, 1 - pdf.home_chance)
        ).mean()
        assert auc >= min_auc and loss <= max_loss
        expected = {"rows": len(pdf), "log_loss": loss, "area_under_roc": auc}
        assert reported_metrics[segment] == pytest.approx(expected)


def test_game_state_uses_only_current_and_earlier_plays(spark, tables):
    def make_opening_plays(game_id):
        return [
            make_play_row(1, "goal", game_id=game_id, event_owner_team_id=8),
            make_play_row(
                2,
                "shot-on-goal",
                game_id=game_id,
                event_owner_team_id=7,
                time_in_period="?",
            ),
            make_play_row(
                3, "goal", game_id=game_id, home_score=3, away_score=1, period_number=2
            ),
            make_play_row(4, "hit", game_id=game_id, period_number=3, sort_order=None),
        ]

    closing_plays = [
        make_play_row(5, "goal", home_score=3, away_score=9, period_number=4),
        make_play_row(6, "goal", period_number=5, period_type="SO"),
    ]
    data_dir = tables(
        clubs=[{"team": "AAA", "team_id": 7}, {"team": "BBB", "team_id": 8}],
        games=[
            make_game_row(1, away_score=9),
            make_game_row(2),
            make_game_row(3, completed=False),
        ],
        plays=[
            *make_opening_plays(1),
            *closing_plays,
            *make_opening_plays(2),
            *make_opening_plays(3),
        ],
    )
    states_df = build_game_states(
        *read_tables(spark, data_dir, "plays", "games", "clubs"), chunk_rows=2
    )
    columns = "event_id", *STATE_FEATURES
    loss_states, win_states = (
        values(states_df.where(f"game_id = {game_id}"), *columns) for game_id in (1, 2)
    )
    assert [row[:2] for row in loss_states] == [
        (1, -1),
        (2, -1),
        (3, 2),
        (4, 2),
        (5, -5),
    ]
    assert loss_states[:4] == win_states and states_df.count() == 9


def test_pregame_features_are_computed_as_of_previous_day(spark, tables):
    def make_tracking_response(player_id, team, speed, day):
        body = {
            "player": {"team": {"abbrev": team}},
            "skatingSpeed": {"speedMax": speed},
        }
        return response(
            body, feed="skater_detail", player_id=player_id, at=march_timestamp(day)
        )

    def make_money_line(price):
        return [("MONEY_LINE_2_WAY", None, price)]

    day_by_game_id = {2: 2, 3: 4, 4: 4, 1: 10}
    data_dir = tables(
        clubs=[{"team": "AAA", "team_id": 7}, {"team": "AAA", "team_id": 9}],
        games=[
            make_game_row(
                game_id, game_date=march_timestamp(day).date(), completed=game_id > 1
            )
            for game_id, day in day_by_game_id.items()
        ],
        plays=[
            make_play_row(
                event_id, "missed-shot", game_id=2, event_owner_team_id=team_id
            )
            for event_id, team_id in enumerate([7, 9, 9, None])
        ],
        raw_tracking=[
            make_tracking_response(1, "AAA", {"imperial": 20}, 2),
            make_tracking_response(2, "AAA", {"imperial": 23}, 3),
            make_tracking_response(1, "BBB", {"imperial": 21}, 4),
            make_tracking_response(2, "AAA", None, 9),
        ],
        raw_daily=[
            make_odds_update(
                "2026-03-09T00:00:00Z", make_money_line(-300), make_money_line(300)
            )
        ],
    )
    assert_same_rows(
        build_pregame_features(spark, data_dir).where("game_id != 4").collect(),
        [
            (2, "home", "AAA", True, 0, 0, 0, 0, None, None, None),
            (2, "away", "BBB", False, 0, 0, None, None, None, None, None),
            (3, "home", "AAA", True, 1, 1, 1, 2, 21.5, None, None),
            (3, "away", "BBB", False, 1, 0, None, None, None, None, None),
            (1, "home", "AAA", None, 3, 3, 1, 2, None, None, 0.75),
            (1, "away", "BBB", None, 3, 0, None, None, 21.0, None, 0.25),
        ],
    )
