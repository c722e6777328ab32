"""Tests for audits, lookups, samples and reports on small tables with hand-computed results."""

from datetime import date

import pytest

from rinkflow.jobs import JOBS
from tests.support.comparison import assert_same_rows
from tests.support.tables import (
    ABSENT,
    march_timestamp,
    make_game_row,
    make_api_game,
    listed_play,
    make_play_row,
    make_play_by_play_response,
    make_player_row,
    response,
    make_schedule_response,
    make_shift_row,
    shift_chart,
)

SEASON, NEW_YEAR = 20252026, date(2026, 1, 1)


@pytest.fixture
def check(spark):
    def assert_job_output(job_name, data_dir, expected, columns=("*",), **options):
        result_df = JOBS[job_name](spark, data_dir, **options)
        assert_same_rows(result_df.select(*columns).collect(), expected)

    return assert_job_output


def make_team_row(team, league_id=None):
    return {"team_id": 7, "team": team, "request_rank": 0, "league_id": league_id}


def make_goal_row(event_id, scorer_id, first=None, second=None, **columns):
    assists = {"assist1_player_id": first, "assist2_player_id": second}
    return make_play_row(
        event_id, "goal", scoring_player_id=scorer_id, **assists, **columns
    )


def test_samples_and_sample_requests(tables, check):
    week = {"gameWeek": [{"games": [{"id": 5}, {"id": 6}]}]}
    week_with_empty_first_day = {"gameWeek": [{"games": []}, {"games": [{"id": 7}]}]}
    roster = {
        "forwards": [{"id": 0}, {"id": 2}],
        "defensemen": [{"id": 3}],
        "goalies": [{}],
    }
    data_dir = tables(
        raw_daily=[
            *[response(week, feed="week_schedule", response_id=1)] * 2,
            response(week_with_empty_first_day, feed="week_schedule", response_id=2),
            response({"games": [{"id": 0}]}, feed="daily_scores", response_id=3),
            response({"games": [{"id": 9}]}, feed="odds"),
        ],
        raw_shifts=[response({"data": None}, response_id=4)],
        raw_rosters=[
            response({"goalies": [{"id": 1}]}),
            response(roster, at=march_timestamp(3)),
            response("[]", at=march_timestamp(4)),
            response({}, team="aaa"),
        ],
    )
    expected_first_elements = [
        ("raw_daily", 1, "week_schedule", 5, True),
        ("raw_daily", 2, "week_schedule", 2024021000, False),
        ("raw_daily", 3, "daily_scores", 0, True),
        ("raw_shifts", 4, "feed", None, False),
    ]
    check("sample_first_elements", data_dir, expected_first_elements)
    check("sample_roster_players", data_dir, [("AAA", 3, None), ("aaa", None, None)])
    game_feeds = ("play_by_play", "shift_chart", "boxscore")
    expected_requests = [
        (feed, key) for feed in game_feeds for key in ("5", "2024021000")
    ]
    expected_requests += [("skater_detail", "3"), ("skater_comparison", "3")]
    check("build_sample_requests", data_dir, expected_requests, ["feed", "request_key"])


def test_feed_event_types(tables, check):
    event_types = ["hit", "hit", None, "Hit", "goal", "a", "b", "c"]
    latest_response = make_play_by_play_response(
        *map(listed_play, range(8, 0, -1), event_types),
        at=march_timestamp(3),
        response_id=2
    )
    older_response = make_play_by_play_response(listed_play(1, "old"), response_id=1)
    data_dir = tables(
        raw_plays=[
            older_response,
            latest_response,
            latest_response,
            response({}, game_id=2, response_id=3),
        ]
    )
    check("distinct_event_types", data_dir, [(1, "Hit,a,b,c,goal,hit", 6), (2, "", 0)])
    expected_samples = [
        (1, 1, "hit", 0, 8, "01:00"),
        (1, 2, "unknown", 2, 6, "01:00"),
        (1, 3, "Hit", 3, 5, "01:00"),
        (1, 4, "goal", 4, 4, "01:00"),
        (1, 5, "a", 5, 3, "01:00"),
        (1, 6, "b", 6, 2, "01:00"),
    ]
    check("sample_plays_by_type", data_dir, expected_samples)
    expected_counts = [
        (1, march_timestamp(2), 1),
        (2, march_timestamp(3), 8),
        (3, march_timestamp(2), 0),
    ]
    check(
        "count_elements",
        data_dir,
        expected_counts,
        ["response_id", "fetched_at", "elements"],
    )


def test_profile_json_keys(tables, check):
    duplicate_responses = [response('{"a": 1, "A": null}')] * 2
    other_responses = [
        response(body) for body in ('{"a": 1.0, "b": []}', '{"a": 2}', '"text"', "{")
    ]
    expected = [
        ("feed", "a", "integer", 2),
        ("feed", "a", "float", 1),
        ("feed", "A", "null", 1),
        ("feed", "b", "array", 1),
        ("feed", "(root)", "string", 1),
    ]
    check(
        "profile_json_keys",
        tables(raw_plays=duplicate_responses, raw_daily=other_responses),
        expected,
    )


def test_stale_schedule_entries(tables, check):
    stored_fields = {"game_date": date(2026, 1, 10), "start_time": "19:00:00"}
    latest_games = (
        make_api_game(1, gameDate="never"),
        make_api_game(2, venue=ABSENT),
        make_api_game(3),
    )
    data_dir = tables(
        games=[make_game_row(1, **stored_fields), make_game_row(2, **stored_fields)],
        raw_schedules=[
            make_schedule_response(make_api_game(2)),
            make_schedule_response(*latest_games, at=march_timestamp(3)),
        ],
    )
    expected = [
        (1, "game_date", "2026-01-10", "never", march_timestamp(3)),
        (1, "venue", None, "North Rink", march_timestamp(3)),
    ]
    check("stale_schedule_entries", data_dir, expected)


def test_unknown_players(tables, check):
    data_dir = tables(
        players=[make_player_row(1)],
        plays=[
            make_goal_row(1, 2, 2, 1),
            make_play_row(2, game_id=5, goalie_in_net_id=3),
        ],
        shifts=[
            make_shift_row(2),
            make_shift_row(2, game_id=4, start="bad"),
            make_shift_row(1),
        ],
    )
    check("unknown_players", data_dir, [(2, 2, 2, 2, 4), (3, 1, 0, 1, 5)])


def test_game_lookups(tables, check):
    games = [
        make_game_row(1, away_team="AAA", home_score=None),
        make_game_row(2, game_date=date(2026, 3, 15), home_team="aaa", completed=False),
        make_game_row(3, game_date=date(2026, 3, 16), home_team="CCC"),
        make_game_row(4, season=20242025, home_team="CCC"),
    ]
    data_dir = tables(games=games, clubs=[make_team_row("AAA")])
    check("completed_games", data_dir, [(1,), (3,)])
    check("games_by_date", data_dir, [(1, None), (2, 1)], ["game_id", "home_score"])
    expected_home_and_away = [
        (1, "home", "AAA", "AAA", SEASON, NEW_YEAR, None, 0, True),
        (1, "away", "AAA", "AAA", SEASON, NEW_YEAR, 0, None, True),
    ]
    check("games_by_team", data_dir, expected_home_and_away)
    check("games_by_team", data_dir, [(3,), (4,)], ["game_id"], teams=["CCC", "CCC"])


def test_play_and_shift_lookups(tables, check):
    data_dir = tables(
        games=[make_game_row(1), make_game_row(2, completed=False)],
        players=[
            make_player_row(1, position_code="D"),
            make_player_row(2, position_code="C"),
            make_player_row(3),
        ],
        plays=[
            make_goal_row(1, 1, shooting_player_id=1, player_id=2, period_type="SO"),
            make_play_row(2, "Goal"),
            make_play_row(3, "shot-on-goal", game_id=2, shooting_player_id=9),
        ],
        shifts=[
            make_shift_row(2, "bad"),
            make_shift_row(2, "bad"),
            make_shift_row(9, game_id=2, period_number=3),
        ],
    )
    columns = ["game_id", "event_id", "x_coord"]
    check("plays_by_game_type", data_dir, [(1, 1, None)], columns)
    check("plays_by_game_type", data_dir, [(2, 3, None)], columns, game_ids=[2])
    columns = ["event_id", "player_role", "player_id"]
    check("plays_by_player", data_dir, [(1, "shooter", 1), (1, "scorer", 1)], columns)
    check("plays_by_player", data_dir, [(3, "shooter", 9)], columns, player_ids=[9])
    columns = ["player_id", "start_time"]
    check("shifts_by_player", data_dir, [(2, "bad")] * 2, columns)
    check("shifts_by_player", data_dir, [(9, "00:00")], columns, player_ids=[9, 2**40])
    check("shifts_by_game_period", data_dir, [(9, "00:00")], columns, game_ids=[2])


def test_player_game_log(tables, check):
    shifts = [
        make_shift_row(1, team_abbrev=team) for team in ("BBB", "AAA", None, None)
    ]
    shifts += [
        make_shift_row(1, "00:30", "01:00"),
        make_shift_row(4, "bad"),
        make_shift_row(1, game_id=2, team_abbrev="BBB"),
    ]
    data_dir = tables(
        games=[make_game_row(1), make_game_row(2)],
        players=[make_player_row(1, team="ZZZ")],
        plays=[
            make_goal_row(1, 1, 2),
            make_goal_row(2, 3, period_type="SO"),
            make_goal_row(1, 1, game_id=9),
        ],
        shifts=shifts,
    )
    expected = [
        (1, 1, SEASON, NEW_YEAR, "Tamlin", "AAA", "home", "BBB", 1, 0, 1, 60),
        (2, 1, SEASON, NEW_YEAR, None, None, None, None, 0, 1, 0, 0),
        (1, 2, SEASON, NEW_YEAR, "Tamlin", "BBB", "away", "AAA", 0, 0, 0, 40),
    ]
    check("player_game_log", data_dir, expected)
    check("player_game_log", data_dir, expected[:1], player_ids=[1], game_ids=[1])
    check("player_game_log", data_dir, expected[2:], teams=["BBB"])


def test_season_totals_and_leaders(tables, check):
    team_fields = {"event_owner_team_id": 7}
    plays = [
        make_goal_row(1, 1, 2, 2, **team_fields),
        make_goal_row(2, 4, 1, **team_fields),
        make_goal_row(3, 3, **team_fields),
    ]
    plays += [
        make_goal_row(4, 4, period_type="SO", **team_fields),
        make_goal_row(5, 4, game_id=9, **team_fields),
    ]
    plays += [
        make_play_row(6, "faceoff", winning_player_id=1),
        make_play_row(7, "giveaway", player_id=2),
    ]
    data_dir = tables(
        games=[make_game_row()], players=[make_player_row(1)], plays=plays
    )
    expected_totals = [
        (SEASON, 1, "Tamlin", 1, 1, 2, 1, 0, 0, 1, 0, 1.0, 0, 0),
        (SEASON, 2, None, 0, 2, 2, 0, 0, 0, 0, 0, None, 1, 0),
        (SEASON, 3, None, 1, 0, 1, 1, 0, 0, 0, 0, None, 0, 0),
        (SEASON, 4, None, 1, 0, 1, 1, 0, 0, 0, 0, None, 0, 0),
    ]
    check("player_season_stats", data_dir, expected_totals)
    expected_leaders = [
        (SEASON, 7, 1, 1, 1, 1, 2),
        (SEASON, 7, 2, 2, 0, 2, 2),
        (SEASON, 7, 3, 3, 1, 0, 1),
    ]
    check("scoring_leaders", data_dir, expected_leaders)


def test_shot_reports(tables, check):
    shot_fields = {"event_owner_team_id": 7, "zone_code": "O", "goalie_in_net_id": 30}
    plays = [
        make_play_row(
            1, "goal", x_coord=80, y_coord=-1, distance=9, strength="PP", **shot_fields
        ),
        make_play_row(2, "shot-on-goal", x_coord=-84, y_coord=5, **shot_fields),
        make_play_row(3, "blocked-shot", x_coord=80, y_coord=0, **shot_fields),
        make_play_row(4, "shot-on-goal", event_owner_team_id=8, goalie_in_net_id=31),
        make_play_row(5, "goal", x_coord=0, y_coord=4, zone_code="O", shot_type="slap"),
        make_play_row(
            6, "goal", x_coord=80, y_coord=0, period_type="SO", **shot_fields
        ),
    ]
    data_dir = tables(games=[make_game_row()], plays=plays)
    expected_save_rates = [
        (SEASON, 30, 2, 1, 0.5, 1, 1, 0.0, 9.0),
        (SEASON, 31, 1, 0, 1.0, 0, 0, None, None),
    ]
    check("goalie_save_rates", data_dir, expected_save_rates)
    expected_shot_shares = [
        (1, 7, 3, 2, 2, 1, 1, 0, 1, 0.75),
        (1, 8, 1, 1, 1, 0, 0, 0, 3, 0.25),
    ]
    check("team_shot_share", data_dir, expected_shot_shares)
    expected_grid_cells = [
        ("unknown", 16, -1, 2, 1, 0.5, 9.0),
        ("slap", 0, 0, 1, 1, 1.0, None),
    ]
    check("shot_map", data_dir, expected_grid_cells)


def test_shift_length_quantiles(tables, check):
    shifts = (
        [make_shift_row(1, end="00:30")] * 8
        + [make_shift_row(1, end="01:00")] * 2
        + [make_shift_row(1, end="05:00")]
    )
    shifts += [
        make_shift_row(2),
        make_shift_row(2, end="00:00"),
        make_shift_row(2, end="bad"),
    ]
    data_dir = tables(shifts=shifts, players=[make_player_row(1, position_code="C")])
    expected = [("C", 1, 11, 30, 60, 300), ("unknown", 1, 1, 40, 40, 40)]
    check("shift_length_quantiles", data_dir, expected)


def test_power_play_efficiency(tables, check):
    events = [
        ("01:00", "1451", "faceoff"),
        ("01:30", "1451", "goal"),
        ("01:40", "odd", "hit"),
        ("01:50", "1351", "goal"),
        ("02:00", "0651", "hit"),
        ("02:05", "1551", "hit"),
        ("19:00", "1451", "faceoff"),
        ("19:20", "1451", "hit"),
    ]
    plays = [
        make_play_row(
            event_id,
            event_type,
            time_in_period=clock,
            situation_code=code,
            strength="PP",
            sort_order=None,
        )
        for event_id, (clock, code, event_type) in enumerate(events)
    ]
    expected = [
        (SEASON, "AAA", 2, 80, 2, 1.0, 1, 5, 0, 1.0),
        (SEASON, "BBB", 1, 5, 0, 0.0, 2, 80, 2, 0.5),
    ]
    check(
        "power_play_efficiency", tables(games=[make_game_row()], plays=plays), expected
    )


def test_season_outlook(spark, tables):
    # AAA and BBB have one win each, so their ratings are equal. Half of all games go to overtime.
    games = [
        make_game_row(1, overtime=True),
        make_game_row(2, home_score=0, away_score=1),
        make_game_row(3, completed=False),
    ]
    games.append(make_game_row(4, home_team="CCC", away_team="DDD", completed=False))
    teams = [make_team_row("AAA", 1), make_team_row("BBB", 1), make_team_row("CCC", 2)]
    outlook = sorted(
        JOBS["season_outlook"](spark, tables(games=games, clubs=teams)).collect()
    )
    assert outlook == [
        ("AAA", 1, 2, 1, 3.25, pytest.approx(0.375, abs=0.02)),
        ("BBB", 1, 3, 1, 4.25, pytest.approx(0.625, abs=0.02)),
        ("CCC", 2, 0, 1, 1.25, 1.0),
        ("DDD", None, 0, 1, 1.25, 1.0),
    ]
