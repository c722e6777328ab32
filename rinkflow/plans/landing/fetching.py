"""Fetch feeds from the league's web service or replay recorded responses."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from rinkflow.defaults import CURRENT_SEASON, ODDS_PARTNER, REQUEST_DATE
from rinkflow.operators.dedup import last_per_key
from rinkflow.operators.reshape import filter_by_values
from rinkflow.plans.ingest.season import Refresh
from rinkflow.plans.landing.requests import (
    build_game_requests,
    build_refresh_requests,
    build_team_requests,
)
from rinkflow.session import job
from rinkflow.sources.feeds import FEEDS
from rinkflow.sources.fetch import (
    REQUEST_PATH_KEY,
    HttpTransport,
    RequestPolicy,
    ReplayTransport,
    Transport,
    fetch,
)
from rinkflow.sources.inputs import read_responses, read_table
from rinkflow.sources.responses import decode
from rinkflow.warehouse import Warehouse

logger = logging.getLogger(__name__)

CORE_FEEDS = ("club_schedule", "roster", "play_by_play", "shift_chart")

# Spark config key for the web service's base URL. Append `.<feed>` to set the URL template
# for a feed that is hosted elsewhere.
SERVICE_URL_SETTING = "spark.rinkflow.service.url"


def make_http_transport(
    spark: SparkSession, base_url: str | None = None
) -> HttpTransport:
    """Create an HTTP transport for `base_url`, falling back to the URL in the Spark config."""
    base_url = base_url or spark.conf.get(SERVICE_URL_SETTING, None)
    url_templates = {
        feed: spark.conf.get(f"{SERVICE_URL_SETTING}.{feed}", None) for feed in FEEDS
    }
    return HttpTransport(
        base_url, {feed: url for feed, url in url_templates.items() if url}
    )


def make_replay_transport(
    spark: SparkSession, data_dir: str, feeds: Sequence[str] = CORE_FEEDS
) -> ReplayTransport:
    """Create a transport that replays the responses recorded in `data_dir` for `feeds`."""
    table_names = sorted({FEEDS[feed].table for feed in feeds})
    return ReplayTransport(read_responses(spark, data_dir, table_names))


def fetch_with_retries(
    queue_name: str,
    requests: DataFrame,
    transport: Transport,
    warehouse: Warehouse,
    run_time: datetime,
    policy: RequestPolicy,
    passes: int,
) -> DataFrame:
    """Send requests and land the responses, using a named retry queue for multiple `passes`."""
    if passes == 1:
        return fetch(requests, transport, warehouse.landing, run_time, policy)
    queue = warehouse.queue(
        f"{run_time:%Y%m%dT%H%M%S%f}-{queue_name}", requests, run_time
    )
    queue.run(transport, passes, policy)
    return queue.responses()


@job
def fetch_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feeds: Sequence[str] = CORE_FEEDS,
    season: int = CURRENT_SEASON,
    request_date: date = REQUEST_DATE,
    partner: int = ODDS_PARTNER,
    max_in_flight: int = RequestPolicy.max_in_flight,
    requests_per_second: float | None = None,
    run_time: datetime | None = None,
    transport: Transport | None = None,
    passes: int = 1,
) -> DataFrame:
    """Fetch and land feeds through any transport, and return the status of each request.

    Failures and timeouts (15 seconds) are recorded without stopping other requests. By default,
    the responses in `data_dir` are replayed to simulate a refresh offline.
    To resume an interrupted run, pass its `run_time` (UTC), which is logged at startup.
    When `passes` exceeds 1, each extra pass retries the requests that still lack a usable response.
    """
    warehouse = Warehouse(spark, output_dir, run_time=run_time)
    logger.info("Fetching as the run of %s", warehouse.run_time.isoformat())
    requests = build_refresh_requests(
        spark, data_dir, feeds, season, request_date, partner
    )
    transport = transport or make_replay_transport(spark, data_dir, feeds)
    policy = RequestPolicy(max_in_flight, requests_per_second)
    run_args = warehouse, warehouse.run_time, policy, passes
    responses = fetch_with_retries(
        "+".join(sorted(feeds)), requests, transport, *run_args
    )
    decoded = decode(filter_by_values(responses, feed=feeds)).selectExpr(
        "*", "sha2(body, 256) AS body_sha256", "doc IS NOT NULL AS usable"
    )
    return (
        decoded if passes == 1 else last_per_key(decoded, REQUEST_PATH_KEY, ["attempt"])
    ).selectExpr(
        "feed",
        "request_key",
        "request_path",
        "http_status",
        "fetch_error",
        "body_sha256",
        "usable",
    )


@job
def fetch_live_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feeds: Sequence[str] = CORE_FEEDS,
    season: int = CURRENT_SEASON,
    request_date: date | None = None,
    partner: int = ODDS_PARTNER,
    max_in_flight: int = RequestPolicy.max_in_flight,
    requests_per_second: float | None = None,
    run_time: datetime | None = None,
    base_url: str | None = None,
    passes: int = 1,
) -> DataFrame:
    """Fetch and land feeds from the web service (by default schedules, rosters, plays and shifts).

    The URL comes from `base_url` or `spark.rinkflow.service.url`; there is no default. Daily feeds
    use `request_date`, which defaults to today. Returns the same report as `fetch_responses`.
    """
    transport = make_http_transport(spark, base_url)
    if not transport.base_url:
        logger.warning(
            "%s is not set; requests will be recorded as failed", SERVICE_URL_SETTING
        )
    request_date = request_date or date.today()
    request_args = (feeds, season, request_date, partner)
    rate_limits = (max_in_flight, requests_per_second)
    return fetch_responses(
        spark,
        data_dir,
        output_dir,
        *request_args,
        *rate_limits,
        run_time,
        transport,
        passes,
    )


@job
def fetch_and_load_season(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = CURRENT_SEASON,
    max_in_flight: int = RequestPolicy.max_in_flight,
    requests_per_second: float | None = None,
    run_time: datetime | None = None,
    base_url: str | None = None,
    passes: int = 1,
) -> DataFrame:
    """Fetch and load a season's four core feeds, returning the same report as `load_season`.

    Plays and shifts are requested for games marked completed in the new schedules. Requests go
    to the web service at `base_url` or `spark.rinkflow.service.url`; one of them is required.
    An interrupted job resumes with the remaining requests and loads. Each request is attempted
    up to `passes` times before its feed is loaded.
    """
    transport = make_http_transport(spark, base_url)
    if not transport.base_url:
        raise ValueError(
            f"Give base_url or set {SERVICE_URL_SETTING}, or run replay_season"
        )
    warehouse = Warehouse(spark, output_dir, data_dir, run_time)
    clubs = read_table(spark, data_dir, "clubs")
    policy = RequestPolicy(max_in_flight, requests_per_second)
    return refresh_from_transport(transport, clubs, warehouse, season, policy, passes)


@job
def replay_season(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Run the `fetch_and_load_season` pipeline offline against the latest recorded responses.

    Responses keep their original fetch timestamps, so they never overwrite newer data.
    """
    transport = make_replay_transport(spark, data_dir)
    clubs = read_table(spark, data_dir, "clubs")
    return refresh_from_transport(
        transport, clubs, Warehouse(spark, output_dir, data_dir), season
    )


def refresh_from_transport(
    transport: Transport,
    clubs: DataFrame,
    warehouse: Warehouse,
    season: int,
    policy: RequestPolicy = RequestPolicy(),
    passes: int = 1,
) -> DataFrame:
    """Refresh the four core tables, fetching each feed on demand, and return the summary."""
    # Loads run concurrently, but fetches are serialized so the rate limits apply across all loads.
    fetch_lock = Lock()

    def fetch_feed(feed: str, game_ids: DataFrame | None) -> DataFrame:
        requests = (
            build_team_requests(clubs, season)
            if game_ids is None
            else build_game_requests(game_ids)
        )
        run_args = warehouse, refresh.run_time, policy, passes
        with fetch_lock:
            responses = fetch_with_retries(
                feed, filter_by_values(requests, feed=[feed]), transport, *run_args
            )
        return filter_by_values(responses, feed=[feed])

    refresh = Refresh(warehouse, fetch_feed, season)
    refresh.run()
    return refresh.summary()
