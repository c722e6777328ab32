"""A persistent retry queue for failed requests."""

from datetime import datetime

from pyspark.sql import DataFrame

from rinkflow.folders import StorageFolder
from rinkflow.operators.reshape import union_all
from rinkflow.sources.fetch import (
    RequestPolicy,
    Transport,
    fetch,
    read_landed_responses,
)
from rinkflow.sources.responses import decode
from rinkflow.tables.versioned import VersionedTable


class RetryQueue:
    """Tracks attempts in a table so that each pass retries the previous pass's failed requests.

    All passes share one run time, persisted on first start, so a club's roster keeps its position
    in fetch order however late it succeeds. Each pass commits one table version: a completed pass
    is never rerun, and an interrupted one sends only the requests that it has not landed.
    """

    def __init__(
        self,
        folder: StorageFolder,
        landing: StorageFolder,
        requests: DataFrame,
        run_time: datetime,
    ):
        self.attempts = VersionedTable(folder)
        self.landing = landing
        self.requests = requests
        self.run_time = datetime.fromisoformat(
            folder.note_once("run_time", run_time.isoformat())
        )

    def run(
        self, transport: Transport, passes: int, policy: RequestPolicy = RequestPolicy()
    ) -> DataFrame:
        """Run any remaining passes up to `passes` and return all attempts through that pass.

        Each row has the request's columns, the pass number as `attempt`, the response's status,
        error and `body_sha256`, the `failure` type, if any, and the `outcome`.
        """
        if passes < 1:
            raise ValueError("There must be one pass or more")
        result_exprs = (
            "response_id",
            "http_status",
            "fetch_error",
            "sha2(body, 256) AS body_sha256",
        )
        for attempt in range(self.attempts.version + 1, passes + 1):
            pending = self._due(attempt)
            landed = fetch(
                pending, transport, self.landing, self.run_time, policy, attempt
            )
            self.attempts.append(
                decode(landed).selectExpr(*pending.columns, *result_exprs, "failure")
            )
        outcome_expr = f"""CASE WHEN failure IS NULL THEN 'done' WHEN attempt < {passes} THEN 'retried'
            ELSE 'given_up' END AS outcome"""
        return (
            self.attempts.read()
            .filter(f"attempt <= {passes}")
            .selectExpr("*", outcome_expr)
        )

    def responses(self) -> DataFrame:
        """Return all responses from completed passes, including failures, with their `attempt`."""
        return union_all(
            read_landed_responses(
                self._due(attempt), self.landing, self.run_time, attempt
            )
            for attempt in range(1, self.attempts.version + 1)
        )

    def _due(self, attempt: int) -> DataFrame:
        pending = self.requests
        if attempt > 1:
            pending = self.attempts.read().filter(
                f"attempt = {attempt - 1} AND failure IS NOT NULL"
            )
        return pending.selectExpr(*self.requests.columns, f"{attempt} AS attempt")
