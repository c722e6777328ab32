"""Helpers for writing input tables and reading results. Test teams, people and places are fictional."""

import json
from datetime import date, datetime
from itertools import count
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from rinkflow.defaults import CURRENT_SEASON
from rinkflow.sources.inputs import SCHEMAS

ARROW_TYPES = {
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Sentinel for an omitted JSON key, as opposed to an explicit null.
ABSENT = object()

_id_counter = count(1_000)


def arrow_schema(table):
    columns = (column.split() for column in SCHEMAS[table].split(", "))
    return pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])


def write_tables(data_dir: Path, **rows) -> str:
    """Append one Parquet file to each named table. Other missing tables are created empty."""
    for table in SCHEMAS:
        path = data_dir / f"{table}.parquet"
        if table in rows or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(rows.get(table, []), arrow_schema(table))
            pq.write_table(arrow_table, path / f"{uuid4().hex}.parquet")
    return str(data_dir)


def values(df, *columns):
    """Collect the given columns into a sorted list: scalars for one column, tuples for several."""
    rows = sorted(map(tuple, df.selectExpr(*columns).collect()), key=nulls_first)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def nulls_first(row):
    return [(value is not None, value) for value in row]


def march_timestamp(day, hour=9):
    """Return a timestamp on the given day of March 2026."""
    return datetime(2026, 3, day, hour)


def present(**fields):
    return {name: value for name, value in fields.items() if value is not ABSENT}


def response(body, at=march_timestamp(2), **columns):
    """Build a row for any response table, serializing `body` as JSON unless it is a string or None."""
    return {
        "response_id": next(_id_counter),
        "feed": "feed",
        "request_path": "path",
        "request_label": "Label",
        "request_rank": 0,
        "fetched_at": at,
        "http_status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        "team": "AAA",
        "season": CURRENT_SEASON,
        "game_id": 1,
        "player_id": 1,
        "league_id": 1,
        "request_date": at.date(),
    } | columns


def make_api_game(game_id=1, home_score=3, away_score=2, **fields):
    defaults = {
        "id": game_id,
        "season": CURRENT_SEASON,
        "gameType": 2,
        "gameDate": "2026-01-10",
        "startTimeUTC": "2026-01-11T00:00:00Z",
        "easternUTCOffset": "-05:00",
        "gameState": "OFF",
        "venue": {"default": "North Rink"},
        "homeTeam": {"abbrev": "AAA", "score": home_score},
        "awayTeam": {"abbrev": "BBB", "score": away_score},
    }
    return present(**defaults | fields)


def make_schedule_response(*games, **columns):
    return response({"games": games}, **columns)


def make_api_player(player_id=1, **fields):
    defaults = {
        "id": player_id,
        "firstName": {"default": "Ilo"},
        "lastName": {"default": "Verrin"},
        "positionCode": "C",
        "birthDate": "2000-05-06",
        "sweaterNumber": 9,
        "shootsCatches": "L",
    }
    return present(**defaults | fields)


def make_roster_response(*forwards, **columns):
    return response({"forwards": forwards}, **columns)


def listed_play(event_id=1, event_type="hit", details=ABSENT, **fields):
    defaults = {
        "eventId": event_id,
        "typeDescKey": event_type,
        "periodDescriptor": {"number": 1, "periodType": "REG"},
        "timeInPeriod": "01:00",
        "details": details,
    }
    return present(**defaults | fields)


def make_play_by_play_response(*plays, **columns):
    return response({"homeTeam": {"id": 7}, "plays": plays}, **columns)


def make_api_shift(shift_id=1, **fields):
    defaults = {
        "id": shift_id,
        "gameId": 1,
        "playerId": 1,
        "period": 1,
        "startTime": "00:00",
        "endTime": "00:40",
    }
    return present(**defaults | fields)


def shift_chart(*shifts, **columns):
    return response({"data": shifts}, **columns)


def make_odds_update(quoted_at, home_odds, away_odds=(), **columns):
    """Build an odds response from (market, qualifier, price) tuples for game 1, starting 10 March."""

    def make_team_odds(odds):
        return {
            "odds": [
                present(description=m, qualifier=q, value=price) for m, q, price in odds
            ]
        }

    game = {
        "gameId": 1,
        "startTimeUTC": "2026-03-10T00:00:00Z",
        "homeTeam": make_team_odds(home_odds),
        "awayTeam": make_team_odds(away_odds),
    }
    body = {
        "lastUpdatedUTC": quoted_at,
        "bettingPartner": {"partnerId": 5},
        "games": [game],
    }
    return response(body, feed="odds", **columns)


def make_game_row(game_id=1, **columns):
    return {
        "game_id": game_id,
        "season": CURRENT_SEASON,
        "game_date": date(2026, 1, 1),
        "home_team": "AAA",
        "away_team": "BBB",
        "home_score": 1,
        "away_score": 0,
        "completed": True,
        "created_at": march_timestamp(1),
        "updated_at": march_timestamp(1),
    } | columns


def make_player_row(player_id=1, **columns):
    names = {"first_name": "Osk", "last_name": "Tamlin"}
    return {
        "player_id": player_id,
        **names,
        "created_at": march_timestamp(1),
        "updated_at": march_timestamp(1),
    } | columns


def make_play_row(event_id=1, event_type="hit", **columns):
    return {
        "game_id": 1,
        "event_id": event_id,
        "sort_order": event_id,
        "period_number": 1,
        "time_in_period": "01:00",
        "event_type": event_type,
        "created_at": march_timestamp(1),
        "updated_at": march_timestamp(1),
    } | columns


def make_shift_row(player_id=1, start="00:00", end="00:40", **columns):
    return {
        "shift_id": next(_id_counter),
        "game_id": 1,
        "player_id": player_id,
        "period_number": 1,
        "start_time": start,
        "end_time": end,
        "team_id": 7,
        "created_at": march_timestamp(1),
        "updated_at": march_timestamp(1),
    } | columns
