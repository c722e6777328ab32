"""Tracking of retracted responses, which are excluded from every load."""

from pyspark.sql import DataFrame

from rinkflow.folders import StorageFolder
from rinkflow.operators.dedup import last_per_key
from rinkflow.tables.ledger import Ledger


class RetractionLog:
    """A feed's log of retractions and reinstatements. The latest `turn` per response applies."""

    def __init__(self, folder: StorageFolder):
        self._decisions = Ledger(folder, ["response_id", "turn"])

    def without(self, responses: DataFrame) -> DataFrame:
        """Filter out rows whose `response_id` is currently retracted."""
        if not self._decisions.folder.exists():
            return responses
        retracted = self._latest().filter("is_retracted")
        return responses.join(retracted, "response_id", "anti")[responses.columns]

    def decide(
        self, responses: DataFrame, is_retracted: bool, correction_id: int
    ) -> None:
        """Retract or reinstate responses as part of the given correction.

        Idempotent: responses that are already in the requested state are skipped.
        """
        targets = responses.select("response_id", "fetched_at")
        if targets.isEmpty():
            return
        current_state = targets.join(self._latest(), "response_id", "left")
        entries = current_state.filter(
            f"coalesce(is_retracted, false) != {is_retracted}"
        ).selectExpr(
            *targets.columns,
            "coalesce(turn, 0) + 1 AS turn",
            f"{is_retracted} AS is_retracted",
            f"{correction_id} AS correction",
        )
        self._decisions.add(entries)

    def decided_in(self, correction_id: int) -> DataFrame:
        """Return each `response_id` changed by a correction, including in interrupted runs."""
        return (
            self._read().filter(f"correction = {correction_id}").select("response_id")
        )

    def _latest(self) -> DataFrame:
        return last_per_key(self._read().drop("correction"), ["response_id"], ["turn"])

    def _read(self) -> DataFrame:
        schema_df = self._decisions.folder.spark.range(0).selectExpr(
            "id AS response_id", "0 AS turn", "false AS is_retracted", "0 AS correction"
        )
        return self._decisions.read_like(schema_df)
