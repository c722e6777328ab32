"""Tests for retrying failed requests."""

from dataclasses import dataclass
from pathlib import Path

import pytest
from rinkflow.plans.landing.fetching import fetch_responses, refresh_from_transport
from rinkflow.plans.landing.requests import build_game_requests
from rinkflow.sources.fetch import FetchResult, RequestPolicy, ConcurrentTransport
from rinkflow.sources.inputs import read_table
from rinkflow.specs import PLAYERS
from rinkflow.warehouse import Warehouse
from tests.support.tables import (
    make_game_row,
    make_api_player,
    make_roster_response,
    values,
)


def make_flaky_service(log_dir: Path, stop_in_pass=None):
    """Build a fake transport that fails game n's first n requests and logs all to `log_dir`."""
    log_dir.mkdir(exist_ok=True)
    failures = [
        FetchResult(404, None, None),
        FetchResult(200, None, "[]"),
        FetchResult(200, None, "{"),
    ]

    @dataclass
    class FlakyTransport(ConcurrentTransport):
        def sender(self):
            def send(request, timeout):
                with open(log_dir / str(request["game_id"]), "a") as log_file:
                    prior_calls = log_file.tell()
                    log_file.write(str(request["attempt"]))
                return (
                    FetchResult(200, None, "{}")
                    if prior_calls >= request["game_id"]
                    else failures[prior_calls]
                )

            return send

        def waves(self, requests_df, policy):
            for batch in super().waves(requests_df, policy):
                yield batch
                if (
                    stop_in_pass
                    and not requests_df.filter(f"attempt = {stop_in_pass}").isEmpty()
                ):
                    raise InterruptedError

    return FlakyTransport()


def test_retries_only_failed_requests_across_restarts(spark, warehouse, tmp_path):
    def read_call_log():
        return {int(file.name): file.read_text() for file in log_dir.iterdir()}

    def reopen_queue():
        return Warehouse(spark, warehouse.folder.path).queue("test", requests_df)

    log_dir = tmp_path / "calls"
    policy = RequestPolicy(max_in_flight=2, wave_requests=2)
    requests_df = build_game_requests(spark.range(5).toDF("game_id")).filter(
        "feed = 'boxscore'"
    )
    with pytest.raises(InterruptedError):
        reopen_queue().run(make_flaky_service(log_dir, stop_in_pass=2), 3, policy)
    for _ in range(2):
        attempts_df = reopen_queue().run(make_flaky_service(log_dir), 3, policy)
        assert read_call_log() == {0: "1", 1: "12", 2: "123", 3: "123", 4: "123"}
    two_games_df = attempts_df.filter("game_id IN (1, 3)")
    assert values(two_games_df, "game_id", "attempt", "failure", "outcome") == [
        (1, 1, "http", "retried"),
        (1, 2, None, "done"),
        (3, 1, "http", "retried"),
        (3, 2, "not_object", "retried"),
        (3, 3, "malformed", "given_up"),
    ]
    assert (
        spark.read.parquet(warehouse.landing.path).count() == attempts_df.count() == 12
    )

    four_passes_df = reopen_queue().run(make_flaky_service(log_dir), 4, policy)
    final_attempts = values(
        four_passes_df.filter("attempt = 4"), "game_id", "failure", "outcome"
    )
    assert final_attempts == [(3, None, "done"), (4, "transport", "given_up")]


def test_retried_response_preserves_request_rank(spark, tables, warehouse):
    body = make_roster_response(make_api_player())["body"]

    class FailFirstTeamOnceTransport(ConcurrentTransport):
        def sender(self):
            def send(request, timeout):
                should_fail = request["team"] == "AAA" and request["attempt"] == 1
                return FetchResult(500 if should_fail else 200, None, body)

            return send

    teams = [{"team": "AAA", "request_rank": 0}, {"team": "BBB", "request_rank": 1}]
    data_dir = tables(clubs=teams)
    transport = FailFirstTeamOnceTransport()
    report_df = fetch_responses(
        spark, data_dir, feeds=["roster"], transport=transport, passes=3
    )
    assert values(report_df, "request_key", "usable") == [("AAA", True), ("BBB", True)]
    refresh_from_transport(
        transport, read_table(spark, data_dir, "clubs"), warehouse, 20252026, passes=2
    )
    assert values(warehouse.keyed(PLAYERS).read(), "team") == ["AAA"]
