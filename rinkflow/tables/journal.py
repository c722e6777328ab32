"""A change log of the rows each response wrote to a keyed table, used to roll them back."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rinkflow.folders import StorageFolder
from rinkflow.operators.dedup import last_per_key, split_by_bloom_filter
from rinkflow.operators.joins import join_aggregated
from rinkflow.operators.reshape import aggregate, union_all
from rinkflow.specs import TableSpec
from rinkflow.tables.versioned import VersionedTable

LINEAGE_COLUMNS = ["feed", "response_id"]


class Journal:
    """A Parquet table of the accepted rows of every load, with one `entry` number per load.

    An entry can also retract responses, which invalidates their changes in all earlier entries.
    """

    def __init__(self, folder: StorageFolder, spec: TableSpec):
        self.spec = spec
        self.files = VersionedTable(folder)
        self._merges = folder / "merged"

    def record(
        self, feed: str, changes: DataFrame, withdrawn: DataFrame | None = None
    ) -> DataFrame:
        """Append an entry and return its changes, read back from storage."""
        dfs = [changes.selectExpr("*", "false AS withdraws")]
        if withdrawn is not None:
            dfs.append(
                withdrawn.selectExpr("response_id", "true AS withdraws").distinct()
            )
        metadata_exprs = f"'{feed}' AS feed", f"{self.files.version + 1} AS entry"
        return self.files.append(
            union_all(dfs).selectExpr("*", *metadata_exprs)
        ).filter("NOT withdraws")

    def mark_merged(self) -> None:
        """Checkpoint the latest entry as merged, and earlier unmarked entries as interrupted."""
        (last_merged, interrupted), entry = self._progress(), self.files.version
        checkpoint = {
            "entry": entry,
            "stopped": [*interrupted, *range(last_merged + 1, entry)],
        }
        self._merges.write_note(self._merges.last_note_number() + 1, checkpoint)

    def unmerged(self, feed: str, responses: DataFrame) -> DataFrame:
        """Return the responses that have no merged rows or have since been retracted.

        Ids are compared first to avoid shuffling the bodies of already merged responses.
        """
        last_merged, interrupted = self._progress()
        if not last_merged:
            return responses
        is_merged = (col("entry") <= last_merged) & ~col("entry").isin(interrupted)
        entries = (
            self.files.read()
            .filter(f"feed = '{feed}'")
            .filter(col("withdraws") | is_merged)
        )
        join_key = ["response_id", "fetched_at"]
        latest_fetch = "max(struct(entry, fetched_at)).fetched_at"
        # Retractions have a null `fetched_at`, so a response whose latest entry is one never matches.
        merged_df = aggregate(entries, ["response_id"], fetched_at=latest_fetch)
        pending_df = responses.select(join_key).join(merged_df, join_key, "anti")
        _, candidates_df = split_by_bloom_filter(responses, pending_df, join_key)
        return candidates_df.join(pending_df, join_key, "semi")[responses.columns]

    def written_by(self, feed: str) -> DataFrame:
        """Return all changes recorded for a feed, including retracted ones."""
        return self.files.read().filter(f"feed = '{feed}' AND NOT withdraws")

    def changes(self) -> DataFrame:
        """Return all changes, with a `stands` flag that is false for retracted ones."""
        df = self.files.read()
        retractions = aggregate(
            df.filter("withdraws"), LINEAGE_COLUMNS, withdrawn_in="max(entry)"
        )
        return join_aggregated(
            df.filter("NOT withdraws"), retractions, LINEAGE_COLUMNS, "left"
        ).selectExpr(*df.columns, "coalesce(entry >= withdrawn_in, true) AS stands")

    def compact(self) -> None:
        """Compact the entries into one folder, deduplicating changes repeated across loads."""
        if self.files.version:
            dedup_key = dict.fromkeys(
                [*self.spec.key, *self.spec.write_columns, *LINEAGE_COLUMNS]
            )
            self.files.replace(
                last_per_key(self.files.read(), list(dedup_key), ["entry"])
            )

    def _progress(self) -> tuple[int, list[int]]:
        """Return the last merged entry number and the earlier entries that were interrupted."""
        checkpoint = self._merges.read_note(self._merges.last_note_number())
        return (checkpoint["entry"], checkpoint["stopped"]) if checkpoint else (0, [])
