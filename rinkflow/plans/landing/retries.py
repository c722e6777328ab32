"""Reconstruct requests from landed responses and retry them."""

from pyspark.sql import DataFrame, SparkSession

from rinkflow.operators.dedup import first_per_key, last_per_key
from rinkflow.operators.reshape import union_all
from rinkflow.plans.landing.fetching import make_http_transport
from rinkflow.session import job
from rinkflow.sources.fetch import (
    REQUEST_PATH_KEY,
    OrderedReplayTransport,
    RequestPolicy,
    Transport,
)
from rinkflow.sources.inputs import RESPONSE_TABLES, find_table
from rinkflow.sources.responses import FETCH_ORDER, decode
from rinkflow.warehouse import Warehouse

MAX_PASSES = 3


def reconstruct_requests(responses: DataFrame, only_failed: bool = False) -> DataFrame:
    """Return distinct requests and their keys, optionally only those whose latest response is unusable."""
    if only_failed:
        outcomes = decode(responses).drop("body", "doc")
        deduplicated = last_per_key(outcomes, REQUEST_PATH_KEY, FETCH_ORDER).filter(
            "failure IS NOT NULL"
        )
    else:
        deduplicated = first_per_key(responses, REQUEST_PATH_KEY, FETCH_ORDER)
    return deduplicated.drop(
        "response_id", "fetched_at", "http_status", "fetch_error", "body", "failure"
    )


@job
def retry_failed_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    passes: int = MAX_PASSES,
    only_failed: bool = False,
    queue: str = "requests",
    max_in_flight: int = RequestPolicy.max_in_flight,
    requests_per_second: float | None = None,
    base_url: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Resend the requests for all landed responses, retry failures, and return one row per attempt.

    With `only_failed`, the first pass sends only requests whose latest response is unusable.
    Every response is landed, and each attempt times out after 15 seconds. Rerunning with the same
    `output_dir` and `queue` resumes the job; use a new queue name for a new batch.

    Requests go to `transport` or to the service at `base_url`. If neither is given, recorded
    responses are replayed in order: a request's n-th attempt gets its n-th recorded response.
    """
    tables = {name: find_table(spark, data_dir, name) for name in RESPONSE_TABLES}
    response_dfs = [
        df.selectExpr(f"'{name}' AS source_table", "*")
        for name, df in tables.items()
        if df is not None
    ]
    if not response_dfs:
        raise FileNotFoundError(f"There are no responses in {data_dir}")
    responses = union_all(response_dfs)
    if transport is None and base_url:
        transport = make_http_transport(spark, base_url)
    retry_queue = Warehouse(spark, output_dir).queue(
        queue, reconstruct_requests(responses, only_failed)
    )
    policy = RequestPolicy(max_in_flight, requests_per_second)
    attempts = retry_queue.run(
        transport or OrderedReplayTransport(responses), passes, policy
    )
    return attempts.select(
        *REQUEST_PATH_KEY,
        "attempt",
        "http_status",
        "fetch_error",
        "body_sha256",
        "failure",
        "outcome",
    )
