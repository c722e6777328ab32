"""Tests for the reports, audits and derived tables, using inputs small enough to check by hand."""

import random
from datetime import date

import pytest

from rinkflow import jobs
from rinkflow.definitions import build_sql_definition
from tests.support.comparison import assert_matches_sql
from tests.support.tables import (
    march_timestamp,
    make_game_row,
    listed_play,
    make_odds_update,
    make_play_row,
    make_play_by_play_response,
    response,
    make_shift_row,
    values,
)


@pytest.fixture
def line_change(tables):
    """Player 1 stays on across duplicate and adjacent shifts while 3 replaces 2 at 01:30."""
    shifts = [
        make_shift_row(1, "00:00", "01:00", shift_id=1),
        make_shift_row(1, "0:00", "1:00", shift_id=2),
        make_shift_row(1, "01:00", "02:00", shift_id=3),
        make_shift_row(1, "01:50", "03:10", shift_id=4, duration="01:00"),
        make_shift_row(2, "00:00", "01:30", shift_id=5),
        make_shift_row(3, "01:30", "03:10", shift_id=6),
        make_shift_row(3, "04:00", "04:10", shift_id=7),
        make_shift_row(3, "04:05", "04:05", shift_id=8),
        make_shift_row(3, "05:00", "04:00", shift_id=9),
        make_shift_row(3, "--:--", "04:00", shift_id=10),
        make_shift_row(10, "00:00", "20:00", shift_id=11, team_id=8),
    ]
    shots = [
        make_play_row(
            event_id,
            "goal",
            time_in_period=clock,
            event_owner_team_id=7,
            situation_code="1551",
        )
        for event_id, clock in enumerate(["00:00", "01:30", "01:31", "01:55"])
    ]
    return tables(shifts=shifts, plays=shots)


def test_ice_time_does_not_double_count_overlapping_shifts(spark, line_change):
    columns = ("player_id", "shift_rows", "spells", "ice_seconds")
    ice_times = values(jobs.player_ice_time(spark, line_change), *columns)
    assert ice_times == [
        (1, 4, 1, 190),
        (2, 1, 1, 90),
        (3, 2, 2, 110),
        (10, 1, 1, 1200),
    ]
    shared_time_df = jobs.shared_ice_time(spark, line_change)
    assert values(shared_time_df, "player_a", "player_b", "shared_seconds") == [
        (1, 2, 90),
        (1, 3, 100),
    ]


def test_stints_end_only_on_lineup_changes(spark, line_change):
    stints = values(
        jobs.lineup_stints(spark, line_change), "start_second", "end_second", "lineup"
    )
    assert stints == [
        (0, 90, "1,2"),
        (0, 1200, "10"),
        (90, 190, "1,3"),
        (240, 250, "3"),
    ]


def test_on_ice_interval_excludes_shift_start_and_includes_shift_end(
    spark, line_change
):
    lineups_df = jobs.players_on_ice(spark, line_change)
    assert values(lineups_df, "event_id", "for_players", "against_players") == [
        (0, "", ""),
        (1, "1,2", "10"),
        (2, "1,3", "10"),
        (3, "1,3", "10"),
    ]
    shot_share_df = jobs.on_ice_shot_share(spark, line_change)
    assert values(shot_share_df, "player_id", "goals_for - goals_against") == [
        (1, 3),
        (2, 1),
        (3, 2),
        (10, -3),
    ]


def test_shift_anomalies(spark, line_change):
    assert values(jobs.shift_anomalies(spark, line_change), "shift_id", "problem") == [
        (2, "duplicate"),
        (3, "overlap"),
        (4, "overlap"),
        (4, "wrong_duration"),
        (9, "reversed"),
        (10, "unreadable"),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "player_ice_time",
        "shared_ice_time",
        "lineup_stints",
        "players_on_ice",
        "on_ice_shot_share",
        "shift_anomalies",
    ],
)
def test_random_overlapping_shifts_match_per_second_reference_sql(spark, tables, name):
    rng = random.Random(1)

    def random_clock(base_second):
        # Most times fall on or next to a time bucket boundary.
        second = max(
            0, base_second + 30 * rng.randint(0, 7) + rng.choice([-1, 0, 0, 1])
        )
        return f"{second // 60}:{second % 60:02}"

    shifts, shots = [], []
    for event_id in range(400):
        base_second, team_id = 90 * rng.randint(0, 60), rng.choice([7, 7, 8, 9, None])
        shifts.append(
            make_shift_row(
                rng.randint(8, 12),
                random_clock(base_second),
                random_clock(base_second),
                team_id=team_id,
            )
        )
        shot_fields = {
            "time_in_period": random_clock(base_second),
            "event_owner_team_id": team_id,
        }
        event_type = rng.choice(["goal", "missed-shot"])
        shots.append(
            make_play_row(event_id, event_type, situation_code="1551", **shot_fields)
        )
    data_dir = tables(shifts=shifts, plays=shots)
    assert_matches_sql(
        jobs.JOBS[name](spark, data_dir), build_sql_definition(name), data_dir
    )


def test_tied_teams_share_a_rank(spark, tables):
    tied_game = make_game_row(3, away_score=1)
    games = [
        make_game_row(1, overtime=True),
        make_game_row(2, home_team="CCC", away_team="DDD"),
        tied_game,
    ]
    standings_df = jobs.team_standings(spark, tables(games=games))
    assert values(standings_df, "team", "points", "league_rank") == [
        ("AAA", 2, 1),
        ("BBB", 1, 3),
        ("CCC", 2, 1),
        ("DDD", 0, 4),
    ]


def test_closing_line_is_last_two_sided_quote_before_game_start(spark, tables):
    def make_quote(day, home_price, away_price, at=march_timestamp(12)):
        sides = (
            [("MONEY_LINE_2_WAY", "", price)] for price in (home_price, away_price)
        )
        return make_odds_update(f"2026-03-{day:02}T00:00:00Z", *sides, at=at)

    withdrawn_quotes = [
        make_quote(9, -500, 400),
        make_quote(9, -500, 0, at=march_timestamp(13)),
    ]
    updates = [
        make_quote(7, 100, 100),
        make_quote(8, -300, 300),
        *withdrawn_quotes,
        make_quote(10, -900, 800),
    ]
    data_dir = tables(raw_daily=updates, games=[make_game_row()])
    closing_lines_df = jobs.closing_lines(spark, data_dir)
    assert values(closing_lines_df, "quotes", "opening_home_chance", "home_price") == [
        (2, 0.5, -300)
    ]
    assert values(
        jobs.settle_closing_lines(spark, data_dir), "expected_wins", "returned"
    ) == [
        (0.25, 0),
        (0.75, pytest.approx(4 / 3)),
    ]


def test_latest_usable_boxscore_replaces_earlier_versions(spark, tables):
    def make_boxscore_response(home_players, away_players, **columns):
        teams = {
            "homeTeam": {"defense": home_players},
            "awayTeam": {"forwards": away_players},
        }
        return response({"playerByGameStats": teams}, **columns)

    boxscores = [
        make_boxscore_response([{"playerId": 1}, {"playerId": 2}], []),
        make_boxscore_response(
            [{"playerId": 1}, {"toi": "01:00"}],
            [{"playerId": 1, "toi": "61:05"}],
            at=march_timestamp(3),
        ),
        make_boxscore_response(
            [{"playerId": 3}], [], at=march_timestamp(4), http_status=500
        ),
    ]
    skaters_df = jobs.boxscore_skaters(spark, tables(raw_boxscores=boxscores))
    assert values(skaters_df, "player_id", "side", "toi_seconds", "goals") == [
        (1, "away", 3665, None)
    ]


def test_play_corrections(spark, tables):
    stored_plays = [
        make_play_row(event_id, sort_order=None, period_type="REG")
        for event_id in (1, 2, 3)
    ]
    api_plays = [
        listed_play(1),
        listed_play(2, "goal", timeInPeriod="01:01"),
        listed_play(4),
    ]
    data_dir = tables(
        plays=[*stored_plays, make_play_row(game_id=2)],
        raw_plays=[
            make_play_by_play_response(*api_plays),
            make_play_by_play_response(at=march_timestamp(3)),
        ],
    )
    corrections_df = jobs.play_corrections(spark, data_dir)
    assert values(corrections_df, "event_id", "change_kind", "changed_columns") == [
        (2, "changed", "event_type,time_in_period"),
        (3, "withdrawn", None),
        (4, "added", None),
    ]


def test_player_active_in_two_months_counts_once_per_season(spark, tables):
    games = [make_game_row(1), make_game_row(2, game_date=date(2026, 2, 28))]
    shifts = [
        make_shift_row(1),
        make_shift_row(1, game_id=2),
        make_shift_row(-(2**63), "", ""),
        make_shift_row(3, game_id=9),
    ]
    active_players_df = jobs.approx_active_players(
        spark, tables(games=games, shifts=shifts)
    )
    assert values(
        active_players_df, "span_kind", "span_name", "shift_count", "active_players"
    ) == [
        ("all", "all", 3, 2),
        ("month", "2026-01", 2, 2),
        ("month", "2026-02", 1, 1),
        ("season", "20252026", 3, 2),
    ]
