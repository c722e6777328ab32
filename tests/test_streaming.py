"""Tests for streaming across batches and restarts. Each job call restarts from its checkpoint."""

import os
import random
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rinkflow.definitions import build_sql_definition
from rinkflow.sources.inputs import RESPONSE_TABLES, SCHEMAS
from rinkflow.specs import PLAYERS
from rinkflow.streaming import jobs
from tests.support.comparison import assert_matches_sql
from tests.support.mangling import write_fuzzed_copy
from tests.support.tables import (
    march_timestamp,
    make_game_row,
    make_api_game,
    make_api_player,
    make_odds_update,
    response,
    make_roster_response,
    make_schedule_response,
    values,
)


@pytest.fixture(scope="module")
def source_rows(tiny_dir, tmp_path_factory):
    source_dir = write_fuzzed_copy(tiny_dir, tmp_path_factory.mktemp("source"), seed=2)
    return {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (jobs.catch_up_line_moves, "catch_up_line_moves"),
        (jobs.stream_feed_health, "stream_feed_health"),
        (jobs.stream_game_readiness, "stream_game_readiness"),
    ],
)
def test_output_matches_reference_sql_after_each_out_of_order_batch(
    spark, tables, output_dir, source_rows, job, definition
):
    rng = random.Random(3)
    tables(
        **{
            name: rows
            for name, rows in source_rows.items()
            if name not in RESPONSE_TABLES
        }
    )
    shuffled_rows = {
        name: rng.sample(source_rows[name], len(source_rows[name]))
        for name in RESPONSE_TABLES
    }
    for batch in range(3):
        data_dir = tables(
            **{name: rows[batch::3] for name, rows in shuffled_rows.items()}
        )
        assert_matches_sql(
            job(spark, data_dir, output_dir), build_sql_definition(definition), data_dir
        )


def test_late_responses_can_invalidate_and_restore_a_loaded_run(
    spark, tables, output_dir
):
    def ingest_schedules(*responses):
        games_df = jobs.catch_up_games(
            spark, tables(raw_schedules=list(responses)), output_dir
        )
        return values(
            games_df, "game_id", "home_score", "day(created_at)", "day(updated_at)"
        )

    tables(games=[make_game_row(1)])
    initial_response = make_schedule_response(
        make_api_game(1, 5), make_api_game(2, 5), make_api_game(3, 5), request_rank=3
    )
    later_run_response = make_schedule_response(
        make_api_game(3, 9), at=march_timestamp(4)
    )
    assert ingest_schedules(initial_response, later_run_response) == [
        (1, 5, 1, 2),
        (2, 5, 2, 2),
        (3, 9, 2, 4),
    ]

    invalid_response = make_schedule_response(
        make_api_game(2, gameDate="never"), request_rank=2
    )
    assert ingest_schedules(invalid_response) == [(1, 1, 1, 1), (3, 9, 4, 4)]

    superseding_response = make_schedule_response(make_api_game(2, 6), request_rank=1)
    assert ingest_schedules(superseding_response) == [
        (1, 5, 1, 2),
        (2, 6, 2, 2),
        (3, 9, 2, 4),
    ]


def land_responses_in_order(tables, table_name, responses):
    """Write each response to its own file, with modification times in the given order."""
    for index, response_row in enumerate(responses):
        table_dir = Path(tables(), f"{table_name}.parquet")
        existing_files = set(table_dir.iterdir())
        tables(**{table_name: [response_row]})
        (new_file,) = set(table_dir.iterdir()) - existing_files
        os.utime(new_file, (2e9 + index, 2e9 + index))
    return tables(), new_file


def test_corrupt_file_fails_stream_after_committing_earlier_batches(
    spark, tables, output_dir, warehouse
):
    rosters = [
        make_roster_response(make_api_player(n), at=march_timestamp(n)) for n in (1, 2)
    ]
    data_dir, last_file = land_responses_in_order(tables, "raw_rosters", rosters)
    # Simulate a corrupt Parquet file.
    last_file.write_bytes(b"not Parquet")
    os.utime(last_file, (3e9, 3e9))
    with pytest.raises(StreamingQueryException):
        jobs.catch_up_players(spark, data_dir, output_dir, portion_bytes=1)
    assert values(warehouse.keyed(PLAYERS).read(), "player_id") == [1]


def test_ingests_late_file_with_old_modification_time(spark, tables, output_dir):
    data_dir = tables(raw_rosters=[make_roster_response(make_api_player(1))])
    jobs.catch_up_players(spark, data_dir, output_dir)
    existing_files = set(Path(data_dir).glob("raw_rosters.parquet/*"))
    tables(raw_rosters=[make_roster_response(make_api_player(2))])
    (late_file,) = set(Path(data_dir).glob("raw_rosters.parquet/*")) - existing_files
    os.utime(late_file, (1_000_000, 1_000_000))
    assert values(jobs.catch_up_players(spark, data_dir, output_dir), "player_id") == [
        1,
        2,
    ]


def test_late_and_revised_quotes_update_line_moves(spark, tables, output_dir):
    def ingest_quotes(prices_by_day, fetched_at):
        updates = [
            make_odds_update(
                f"2026-03-0{day}T00:00:00Z", [("WIN", None, price)], at=fetched_at
            )
            for day, price in prices_by_day.items()
        ]
        line_moves_df = jobs.catch_up_line_moves(
            spark, tables(raw_daily=updates), output_dir
        )
        return values(line_moves_df, "quotes", "moves", "last_price")

    assert ingest_quotes({1: 110, 3: 110}, march_timestamp(5)) == [(2, 0, 110)]
    assert ingest_quotes({2: 120, 3: 500}, march_timestamp(4)) == [(3, 2, 110)]
    assert ingest_quotes({1: 0, 2: None, 3: 0}, march_timestamp(6)) == []
