"""Tests for fetching, archiving and saving responses. APIs are mocked, so no network is used."""

import hashlib
import io
import json
import subprocess
import sys
import time
import urllib.error
import urllib.request
from pathlib import Path

import pytest
from pyspark import cloudpickle
from rinkflow.plans.landing.archive import (
    archive_responses,
    list_saved_documents,
    quarantine_failed_responses,
    read_saved_documents,
    save_feed_documents,
)
from rinkflow.plans.landing.fetching import (
    fetch_and_load_season,
    fetch_live_feeds,
    fetch_responses,
    replay_season,
)
from rinkflow.plans.landing.requests import build_game_requests
from rinkflow.sources.fetch import (
    FetchResult,
    HttpTransport,
    RequestPolicy,
    ConcurrentTransport,
    send_requests,
    fetch,
)
from rinkflow.specs import PLAYS
from rinkflow.streaming.jobs import catch_up_players
from tests.support.tables import (
    march_timestamp,
    make_game_row,
    make_api_game,
    listed_play,
    make_api_player,
    make_api_shift,
    response,
    make_roster_response,
    make_schedule_response,
    values,
)

TEAM_ROW = {"team_id": 7, "team": "ÅAA", "request_rank": 0}
REQUEST = {"feed": "roster", "request_path": "roster/Å A/current", "game_id": 5}


def write_mock_api(api_dir: Path, bodies: dict) -> str:
    """Write response bodies to a directory that mocks the API and return its base URL."""
    for path, body in bodies.items():
        (api_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (api_dir / path).write_text(json.dumps(body))
    return api_dir.as_uri()


def test_slow_request_times_out_and_next_request_is_sent():
    def send(request, timeout):
        time.sleep(request["seconds"])
        return FetchResult(200, None, "{}")

    start_time = time.monotonic()
    results = send_requests(
        send, [{"seconds": 5}, {"seconds": 0}], RequestPolicy(timeout_seconds=0.5)
    )
    assert results == [
        FetchResult(None, "timed out after 0.5 s", None),
        FetchResult(200, None, "{}"),
    ]
    assert time.monotonic() - start_time < 2


def test_urls_are_encoded_and_can_be_overridden_per_feed():
    url_overrides = {"shift_chart": "https://b.invalid?g={game_id}"}
    transport = HttpTransport("https://a.invalid/v1/", url_overrides)
    assert transport.url_of(REQUEST) == "https://a.invalid/v1/roster/%C3%85%20A/current"
    assert (
        transport.url_of(REQUEST | {"feed": "shift_chart"}) == "https://b.invalid?g=5"
    )


def test_sender_unpickles_without_library_installed(tmp_path):
    unpickle_script = "import pickle, sys; pickle.load(sys.stdin.buffer)"
    pickled_sender = cloudpickle.dumps(HttpTransport("https://a.invalid").sender())
    subprocess.run(
        [sys.executable, "-E", "-c", unpickle_script],
        input=pickled_sender,
        cwd=tmp_path,
        check=True,
    )


def test_http_error_returns_status_and_body(monkeypatch):
    def raise_http_error(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, 429, "busy", {}, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    results = send_requests(
        HttpTransport("https://a.invalid").sender(),
        [REQUEST],
        RequestPolicy(backoff_seconds=0),
    )
    assert results == [FetchResult(429, None, "slow down")]


def test_requests_are_sent_once_within_concurrency_limit_despite_failures(
    spark, warehouse
):
    class TimingTransport(ConcurrentTransport):
        def sender(self):
            def send(request, timeout):
                if request["game_id"] == 3:
                    raise ConnectionResetError("lost")
                start_time = time.time()
                time.sleep(0.03)
                return FetchResult(200, None, json.dumps([start_time, time.time()]))

            return send

    requests_df = build_game_requests(spark.range(0, 10, 1, 8).toDF("game_id"))
    landed_df = fetch(
        requests_df,
        TimingTransport(),
        warehouse.landing,
        march_timestamp(2),
        RequestPolicy(max_in_flight=2),
    )
    assert (
        values(landed_df.filter("body IS NULL"), "fetch_error")
        == ["ConnectionResetError: lost"] * 3
    )
    bodies = values(landed_df.filter("body IS NOT NULL"), "body")
    assert len(bodies) == 27 and bodies == values(
        landed_df.filter("body IS NOT NULL"), "body"
    )
    intervals = list(map(json.loads, bodies))
    assert (
        max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 2
    )


def test_each_run_appends_to_landing_zone(
    spark, tables, tmp_path, output_dir, warehouse
):
    base_url = write_mock_api(
        tmp_path / "mirror", {"roster/ÅAA/current": {"forwards": []}}
    )
    data_dir = tables(clubs=[TEAM_ROW])
    for _ in range(2):
        report_df = fetch_live_feeds(spark, data_dir, output_dir, base_url=base_url)
        assert values(report_df, "feed", "usable") == [
            ("club_schedule", False),
            ("roster", True),
        ]
    assert (
        len(set(values(spark.read.parquet(warehouse.landing.path), "response_id"))) == 4
    )


def test_unknown_feed_is_rejected(spark, tables):
    with pytest.raises(ValueError, match="Choose feeds"):
        fetch_responses(spark, tables(), feeds=["weather"])


def test_missing_base_url_is_reported_as_fetch_error(spark, tables):
    errors = values(fetch_live_feeds(spark, tables(clubs=[TEAM_ROW])), "fetch_error")
    assert len(errors) == 2 and all("no address" in error for error in errors)


def test_season_is_fetched_and_loaded(spark, tables, tmp_path, output_dir, warehouse):
    games = [make_api_game(1), make_api_game(2, gameState="FUT")]
    bodies_by_path = {
        "club-schedule-season/ÅAA/20252026": {"games": games},
        "roster/ÅAA/current": {"forwards": [make_api_player()]},
        "gamecenter/1/play-by-play": {
            "homeTeam": {"id": 7},
            "plays": [listed_play(1, "goal")],
        },
        "gamecenter/2/play-by-play": {"homeTeam": {"id": 7}, "plays": [listed_play()]},
        "shiftcharts?gameId=1": {"data": [make_api_shift(1), make_api_shift(2)]},
    }
    base_url = write_mock_api(tmp_path / "mirror", bodies_by_path)
    summary_df = fetch_and_load_season(
        spark, tables(clubs=[TEAM_ROW]), output_dir, base_url=base_url
    )
    inserted_counts = dict(values(summary_df, "table_name", "rows_inserted"))
    assert inserted_counts == {"games": 2, "players": 1, "plays": 1, "shifts": 2}
    assert values(warehouse.keyed(PLAYS).read(), "game_id", "event_type") == [
        (1, "goal")
    ]


def test_replay_uses_latest_recorded_response_even_if_failed(spark, tables):
    schedule_path = {"request_path": "club-schedule-season/ÅAA/20252026"}
    roster_path = {"request_path": "roster/ÅAA/current"}
    latest_schedule = make_schedule_response(
        make_api_game(2), make_api_game(3), at=march_timestamp(3), **schedule_path
    )
    failed_roster = response(
        None, at=march_timestamp(3), http_status=503, **roster_path
    )
    data_dir = tables(
        clubs=[TEAM_ROW],
        raw_schedules=[
            make_schedule_response(make_api_game(1), **schedule_path),
            latest_schedule,
            latest_schedule,
        ],
        raw_rosters=[
            make_roster_response(make_api_player(), **roster_path),
            failed_roster,
        ],
    )
    inserted_counts = dict(
        values(replay_season(spark, data_dir), "table_name", "rows_inserted")
    )
    assert inserted_counts == {"games": 2, "players": 0, "plays": 0, "shifts": 0}


def test_season_fetch_does_not_fall_back_to_replay(spark, tables):
    with pytest.raises(ValueError, match="replay_season"):
        fetch_and_load_season(spark, tables(clubs=[TEAM_ROW]))


def test_live_fetch_lands_every_core_feed(spark, tables, tmp_path):
    paths = ["club-schedule-season/ÅAA/20252026", "gamecenter/1/play-by-play"]
    paths += ["roster/ÅAA/current", "shiftcharts?gameId=1"]
    base_url = write_mock_api(
        tmp_path / "mirror", {path: {"path": path} for path in paths}
    )
    report_df = fetch_live_feeds(
        spark, tables(clubs=[TEAM_ROW], games=[make_game_row()]), base_url=base_url
    )
    assert values(
        report_df, "request_path", "http_status", "usable", "body_sha256"
    ) == [
        (
            path,
            200,
            True,
            hashlib.sha256(json.dumps({"path": path}).encode()).hexdigest(),
        )
        for path in paths
    ]


def test_resumed_fetch_skips_already_landed_requests(spark, warehouse):
    class InterruptibleTransport(ConcurrentTransport):
        def __init__(self, body, stop_at=None):
            self.word, self.stop_at = body, stop_at

        def sender(self):
            return lambda request, timeout: FetchResult(200, None, self.word)

        def waves(self, requests_df, policy):
            for batch_index, batch in enumerate(super().waves(requests_df, policy)):
                if batch_index == self.stop_at:
                    raise InterruptedError
                yield batch

    requests_df = build_game_requests(spark.range(10).toDF("game_id"))
    fetch_args = warehouse.landing, march_timestamp(2), RequestPolicy(wave_requests=10)
    with pytest.raises(InterruptedError):
        fetch(requests_df, InterruptibleTransport("before", stop_at=2), *fetch_args)
    initial_count = spark.read.parquet(warehouse.landing.path).count()
    landed_df = fetch(requests_df, InterruptibleTransport("resumed"), *fetch_args)
    assert 0 < initial_count < 30 and len(set(values(landed_df, "request_path"))) == 30
    assert values(landed_df, "body") == ["before"] * initial_count + ["resumed"] * (
        30 - initial_count
    )


def test_requests_respect_rate_limit_and_retry_with_backoff():
    statuses = [200, 429, 503, 200, 404]
    send_times = []

    def send(request, timeout):
        send_times.append(time.monotonic())
        return FetchResult(statuses[len(send_times) - 1], None, None)

    policy = RequestPolicy(max_in_flight=2, requests_per_second=20, backoff_seconds=0.1)
    assert [
        result.http_status for result in send_requests(send, [REQUEST] * 3, policy)
    ] == [200, 200, 404]
    delays = [later - earlier for earlier, later in zip(send_times, send_times[1:])]
    assert all(
        delay > min_delay - 0.05
        for delay, min_delay in zip(delays, [0.1, 0.2, 0.3, 0.1], strict=True)
    )


def test_archive_stores_valid_bodies_idempotently(spark, tables, output_dir):
    request_fields = {"request_label": "Roster: ŽΣ/A b", "feed": "roster"}
    data_dir = tables(
        raw_rosters=[
            response('{"a": 1}\n', **request_fields),
            response("[]", at=march_timestamp(3), response_id=5, **request_fields),
            response("{}", at=march_timestamp(4), http_status=503, **request_fields),
            response("{", at=march_timestamp(5), **request_fields),
        ]
    )
    for _ in range(2):
        index_df = archive_responses(spark, data_dir, output_dir)
        latest = values(index_df, "archive_name", "response_id", "versions")
        assert latest == [("roster_žς_a_b.json", 5, 2)]
    archived_df = spark.read.parquet(f"{output_dir}/archive/feed=roster")
    assert values(archived_df, "body") == ["[]", '{"a": 1}\n']


def test_quarantine_records_first_failure_reason_and_body(
    spark, tables, output_dir, warehouse
):
    data_dir = tables(
        raw_plays=[
            response("{}", fetch_error="", http_status=500, at=march_timestamp(1)),
            response(None, http_status=404, at=march_timestamp(2)),
            response("{}", at=march_timestamp(2)),
            response("", at=march_timestamp(3)),
            response("{} {}", at=march_timestamp(4)),
            response("null", at=march_timestamp(5)),
        ]
    )
    quarantine_failed_responses(spark, data_dir, output_dir)
    quarantine_df = warehouse.table("quarantine").read()
    assert values(quarantine_df, "day(fetched_at)", "failure", "body", "recovered") == [
        (1, "transport", "{}", True),
        (2, "http", None, True),
        (3, "empty", "", False),
        (4, "malformed", "{} {}", False),
        (5, "not_object", "null", False),
    ]


def test_each_body_is_saved_as_one_file(spark, tables, output_dir):
    body = json.dumps(
        {"goalies": [{}, {"id": 4, "lastName": {"default": " Žur"}}]}, indent=2
    )
    data_dir = tables(
        raw_rosters=[
            response(body, response_id=-1, http_status=500),
            response("<html>é", response_id=2),
            response("", response_id=3),
            *[make_roster_response(response_id=4)] * 2,
        ]
    )
    players_df = read_saved_documents(spark, data_dir, output_dir)
    columns = ("response_id", "group_index", "last_name")
    assert values(players_df, *columns) == [(-1, 0, None), (-1, 1, " Žur")]
    files = {
        file.name: file.read_text()
        for file in Path(output_dir).glob("saved_rosters/*/*")
    }
    assert files == {"-1.json": body, "2.json": "<html>é", "4.json": '{"forwards": []}'}
    rejected_df = spark.read.parquet(f"{output_dir}/rejects/saved_rosters")
    assert values(rejected_df, "file_name", "failure") == [("2.json", "malformed")]


def test_latest_response_per_label_is_saved_as_indented_json(spark, tables, output_dir):
    document = {"z": [1.5, {}, [], None], 'a,"é😀': {"text": "{[ ]}: \\"}}
    data_dir = tables(
        raw_rosters=[
            response("[1]", request_label="Roster: A/B"),
            response(
                json.dumps(document, ensure_ascii=False),
                march_timestamp(3),
                request_label="roster a b",
            ),
            response("{", march_timestamp(4), request_label="Roster: A/B"),
        ],
        raw_plays=[
            response(" [ \n ] ", request_label=" Hidden"),
            response("-1e5", request_label="Number"),
            response("{}", request_label="x" * 251, response_id=9),
        ],
    )
    for _ in range(2):
        assert sorted(save_feed_documents(spark, data_dir, output_dir).collect()) == [
            ("_hidden.json", "array", None, 1),
            ("number.json", "number", None, 1),
            ("roster_a_b.json", "object", 'z,a,"é😀', 11),
        ]
    saved_path = Path(output_dir, "documents", "roster_a_b.json")
    assert saved_path.read_text() == json.dumps(document, indent=2) + "\n"
    assert values(
        spark.read.parquet(f"{output_dir}/rejects/documents"), "response_id"
    ) == [9]

    saved_path.write_text("not JSON")
    json_types = values(
        list_saved_documents(spark, str(saved_path.parent)), "json_type"
    )
    assert json_types == [None, "array", "number"]
