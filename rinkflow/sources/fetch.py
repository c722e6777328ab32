"""Send requests from the executors and write the responses to the landing directory."""

import math
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from rinkflow.folders import DOCUMENT_ROW_GROUP_OPTIONS, StorageFolder
from rinkflow.operators.dedup import last_per_key, split_by_bloom_filter, top_n_per_key
from rinkflow.sources.responses import FETCH_ORDER

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSES_PER_BATCH = 32

# The columns that uniquely identify a request.
REQUEST_PATH_KEY = ["source_table", "request_path"]

# HTTP statuses that tell the client to back off.
RETRYABLE_STATUSES = (429, 503)


@dataclass(frozen=True)
class RequestPolicy:
    """Concurrency, rate limit, timeout and retry settings for a service.

    A throttled request is retried up to `retries` times, with exponential backoff starting at
    `backoff_seconds`. Responses are committed in batches of about `wave_requests` requests.
    """

    max_in_flight: int = 8
    requests_per_second: float | None = None
    timeout_seconds: float = 15.0
    retries: int = 3
    backoff_seconds: float = 1.0
    wave_requests: int = 20_000

    @property
    def interval(self) -> float:
        """The minimum number of seconds between two requests from the same task."""
        return (
            self.max_in_flight / self.requests_per_second
            if self.requests_per_second
            else 0.0
        )


class FetchResult(NamedTuple):
    """The result of a request. If no response was received, only `fetch_error` is set."""

    http_status: int | None
    fetch_error: str | None
    body: str | None


SendFunction = Callable[[Mapping[str, Any], float], FetchResult]


class Transport(ABC):
    """Interface for fetching responses to requests."""

    @abstractmethod
    def waves(self, requests: DataFrame, policy: RequestPolicy) -> Iterator[DataFrame]:
        """Yield the requests with `FetchResult` columns, in batches to be committed separately."""


class ConcurrentTransport(Transport):
    """Sends requests from `max_in_flight` tasks, each with one request in flight at a time.

    The class may be pickled with its send function, so it must not use other rinkflow modules.
    """

    @abstractmethod
    def sender(self) -> SendFunction:
        """Return the function that executors call with a request and a timeout. It may raise."""

    def waves(self, requests: DataFrame, policy: RequestPolicy) -> Iterator[DataFrame]:
        send = self.sender()
        result_type = pa.struct(
            zip(FetchResult._fields, (pa.int32(), pa.string(), pa.string()))
        )

        def fetch_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, RESPONSES_PER_BATCH):
                    chunk = batch.slice(start, RESPONSES_PER_BATCH)
                    results = pa.array(
                        send_requests(send, chunk.to_pylist(), policy), result_type
                    )
                    yield chunk.append_column("answer", results)

        result_expr = "cast(NULL AS struct<http_status int, fetch_error string, body string>) AS answer"
        output_schema = requests.selectExpr("*", result_expr).schema
        num_batches = math.ceil(requests.persist().count() / policy.wave_requests)
        try:
            for batch_index in range(num_batches):
                yield (
                    requests.filter(
                        f"pmod(xxhash64(response_id), {num_batches}) = {batch_index}"
                    )
                    .repartition(policy.max_in_flight, "response_id")
                    .mapInArrow(fetch_batches, output_schema)
                    .selectExpr(*requests.columns, "answer.*")
                )
        finally:
            requests.unpersist()


@dataclass(frozen=True)
class HttpTransport(ConcurrentTransport):
    """Fetches each `request_path` relative to `base_url`.

    `feed_urls` overrides the full URL of any feed that is served elsewhere, as a template over the
    request's columns, such as `https://stats.example.org/shifts?game={game_id}`.
    """

    base_url: str | None
    feed_urls: Mapping[str, str] = field(default_factory=dict)

    def sender(self) -> SendFunction:
        return self._get

    def url_of(self, request: Mapping[str, Any]) -> str:
        """Return the request's URL, with unsafe characters percent-encoded."""
        if request["feed"] in self.feed_urls:
            url = self.feed_urls[request["feed"]].format_map(request)
        elif self.base_url:
            url = f"{self.base_url.rstrip('/')}/{request['request_path']}"
        else:
            raise ValueError(f"no address is set for the {request['feed']} feed")
        return urllib.parse.quote(url, safe="%/:?&=@[]")

    def _get(self, request: Mapping[str, Any], timeout: float) -> FetchResult:
        deadline = time.monotonic() + timeout
        headers = {"Accept": "application/json", "User-Agent": "rinkflow"}
        http_request = urllib.request.Request(self.url_of(request), headers=headers)
        try:
            response = urllib.request.urlopen(http_request, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        body = bytearray()
        with response:
            # The socket timeout applies per read, so a slow response needs an overall deadline.
            while chunk := response.read1(1 << 16):
                body += chunk
                if time.monotonic() > deadline:
                    raise TimeoutError
        # A `file:` URL, such as a local mirror of the service, has no HTTP status.
        return FetchResult(
            response.status or 200, None, body.decode("utf-8", errors="replace")
        )


@dataclass(frozen=True)
class ReplayTransport(Transport):
    """Replays the latest recorded response for each path, failed or not, or 404 if there is none.

    A replayed response keeps its id and its position in fetch order. It is a duplicate delivery of
    the recorded response, so it never supersedes one that was fetched later.
    """

    recorded: DataFrame

    def answers_to(self, requests: DataFrame) -> DataFrame:
        """Return at most one recorded response per request path."""
        return last_per_key(self.recorded, REQUEST_PATH_KEY, FETCH_ORDER)

    def waves(self, requests: DataFrame, policy: RequestPolicy) -> Iterator[DataFrame]:
        recorded_expr = (
            f"struct({', '.join([*FETCH_ORDER, *FetchResult._fields])}) AS recorded"
        )
        responses = self.answers_to(requests).selectExpr(
            *REQUEST_PATH_KEY, recorded_expr
        )
        # Force a sort-merge join: bodies compress so well that file size could trigger a broadcast.
        yield requests.join(
            responses.hint("merge"), REQUEST_PATH_KEY, "left"
        ).selectExpr(
            *(name for name in requests.columns if name not in FETCH_ORDER),
            *(f"coalesce(recorded.{name}, {name}) AS {name}" for name in FETCH_ORDER),
            "IF(recorded IS NULL, 404, recorded.http_status) AS http_status",
            "recorded.fetch_error",
            "recorded.body",
        )


class OrderedReplayTransport(ReplayTransport):
    """Replays the n-th recorded response for the n-th `attempt`, falling back to the last one."""

    def answers_to(self, requests: DataFrame) -> DataFrame:
        (max_attempt,) = requests.selectExpr("coalesce(max(attempt), 0)").first()
        keys = self.recorded.select(*REQUEST_PATH_KEY, *FETCH_ORDER).distinct()
        ranked = top_n_per_key(keys, REQUEST_PATH_KEY, FETCH_ORDER, max_attempt, "turn")
        eligible = ranked.join(
            requests.select(*REQUEST_PATH_KEY, "attempt"), REQUEST_PATH_KEY
        ).filter("turn <= attempt")
        join_key = [*REQUEST_PATH_KEY, "response_id"]
        selected = last_per_key(eligible, REQUEST_PATH_KEY, ["turn"]).select(join_key)
        # Select on the keys alone, so a retry pass shuffles only the few bodies that it needs.
        _, candidates = split_by_bloom_filter(self.recorded, selected, join_key)
        return last_per_key(
            candidates.join(selected, join_key, "semi"), REQUEST_PATH_KEY, FETCH_ORDER
        )


def send_requests(
    send: SendFunction, requests: Iterable[Mapping[str, Any]], policy: RequestPolicy
) -> list[FetchResult]:
    """Send requests sequentially. Errors and timeouts are returned as results, not raised."""
    results = []
    for request in requests:
        result = _send_with_timeout(send, request, policy)
        for retry in range(policy.retries):
            if result.http_status in RETRYABLE_STATUSES:
                time.sleep(policy.backoff_seconds * 2**retry)
                result = _send_with_timeout(send, request, policy)
        results.append(result)
    return results


def _send_with_timeout(
    send: SendFunction, request: Mapping[str, Any], policy: RequestPolicy
) -> FetchResult:
    next_send_time = time.monotonic() + policy.interval
    # Use a separate thread so that a request that ignores its timeout can be abandoned.
    pool = ThreadPoolExecutor(max_workers=1)
    try:
        return pool.submit(send, request, policy.timeout_seconds).result(
            policy.timeout_seconds
        )
    except TimeoutError:
        return FetchResult(None, f"timed out after {policy.timeout_seconds:g} s", None)
    except Exception as error:
        return FetchResult(None, f"{type(error).__name__}: {error}", None)
    finally:
        pool.shutdown(wait=False)
        time.sleep(max(next_send_time - time.monotonic(), 0))


def fetch(
    requests: DataFrame,
    transport: Transport,
    landing: StorageFolder,
    run_time: datetime,
    policy: RequestPolicy = RequestPolicy(),
    attempt: int = 1,
) -> DataFrame:
    """Fetch the requests that this run has not landed yet, then return all of its responses.

    A run is identified by `run_time`, so restarting with the same value resumes an interrupted run.
    Failures are landed too; a `RetryQueue` retries those requests as the run's next `attempt`.

    Spark may recompute a lazy DataFrame, so the responses are written under
    `source_table=<table>/run=<time>` before anything reads them.
    """
    run_id = _format_pass_name(run_time, attempt)
    pending = _with_fetch_metadata(requests, run_time, run_id)
    landing.create()
    if _list_landed_folders(landing, run_id):
        landed = read_landed_responses(requests, landing, run_time, attempt)
        pending = pending.join(landed, REQUEST_PATH_KEY, "anti")
    for responses in transport.waves(pending, policy):
        writer = responses.write.options(**DOCUMENT_ROW_GROUP_OPTIONS).partitionBy(
            "source_table", "run"
        )
        writer.mode("append").parquet(landing.path)
    return read_landed_responses(requests, landing, run_time, attempt)


def read_landed_responses(
    requests: DataFrame, landing: StorageFolder, run_time: datetime, attempt: int
) -> DataFrame:
    """Read the responses landed so far by one pass of a run, with the columns of `requests`."""
    run_id = _format_pass_name(run_time, attempt)
    request_ddl = _with_fetch_metadata(requests, run_time, run_id).schema.toDDL()
    schema = f"{request_ddl}, http_status int, fetch_error string, body string"
    reader = landing.spark.read.schema(schema).option("basePath", landing.path)
    return reader.parquet(*_list_landed_folders(landing, run_id)).drop("run")


def _format_pass_name(run_time: datetime, attempt: int) -> str:
    return f"{run_time:%Y%m%dT%H%M%S%fZ}" + (f"-{attempt}" if attempt > 1 else "")


def _with_fetch_metadata(
    requests: DataFrame, run_time: datetime, run_id: str
) -> DataFrame:
    # Games share one rank, so add the game id to a common base to make fetch order follow it.
    game_id_expr = "game_id" if "game_id" in requests.columns else "NULL"
    game_response_id = (
        f"try_add(shiftright(xxhash64('{run_id}', feed), 1), {game_id_expr})"
    )
    return requests.selectExpr(
        f"coalesce({game_response_id}, xxhash64('{run_id}', feed, request_path)) AS response_id",
        f"TIMESTAMP_NTZ '{run_time:%Y-%m-%d %H:%M:%S.%f}' AS fetched_at",
        "*",
        f"'{run_id}' AS run",
    )


def _list_landed_folders(landing: StorageFolder, run_id: str) -> list[str]:
    folders = (landing / table / f"run={run_id}" for table in landing.names())
    return [folder.path for folder in folders if folder.exists()]
