"""Tests for the command-line interface."""

import inspect

import pytest

from rinkflow.cli import build_parser, main
from rinkflow.jobs import JOBS
from tests.support.tables import make_game_row, make_player_row, make_shift_row, values


@pytest.mark.parametrize("name", JOBS)
def test_job_parameters_are_exposed_as_cli_options(name):
    options = vars(build_parser().parse_args([name, "input"]))
    assert set(inspect.signature(JOBS[name]).parameters) - set(options) <= {
        "spark",
        "transport",
    }


def test_result_is_printed(spark, tables, capsys):
    players = [
        make_player_row(71, team="AAA", position_code="C"),
        make_player_row(72, team="BBB", position_code="C"),
    ]
    data_dir = tables(players=players)
    main(["players_by_team_position", data_dir, "--teams", "BBB", "--positions", "C"])
    stdout = capsys.readouterr().out
    assert "|72 " in stdout and "|71 " not in stdout


def test_result_is_saved(spark, tables, output_dir):
    data_dir = tables(
        games=[make_game_row()],
        shifts=[make_shift_row(period_number=period) for period in (1, 3)],
    )
    main(["shifts_by_game_period", data_dir, "--period", "all", "--save", output_dir])
    assert values(spark.read.parquet(output_dir), "period_number") == [1, 3]
