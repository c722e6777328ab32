"""A Merkle manifest: one digest for a whole dataset, and a short inclusion proof for each row.

Every row is a leaf. The leaves of each source form a tree whose root is that source's subroot, and
the subroots form a tree that yields the dataset root. Trees are split into aligned blocks of
bounded size (see `hash_blocks`), so the largest source is distributed over many tasks. The roots of
one tier of blocks are the input to the next. Proofs are propagated down once per block, and are
completed for each row only after the last shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    octet_length,
    sha2,
    spark_partition_id,
    unhex,
)

from rinkflow.folders import (
    DOCUMENT_ROW_GROUP_OPTIONS,
    StorageFolder,
    create_shared_folder,
)
from rinkflow.llm.arrays import (
    Batches,
    RaggedArray,
    changes,
    append_columns,
    rebatch_by_group,
)
from rinkflow.llm.corpus import StagingStore, corpus_job, read_corpus, write_table
from rinkflow.llm.hash_blocks import DIGEST_DTYPE, FAN_OUT, Block, tree_height
from rinkflow.llm.numbering import add_row_numbers
from rinkflow.operators.dedup import first_per_key
from rinkflow.operators.joins import join_aggregated
from rinkflow.operators.reshape import aggregate, union_all

HASHED_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A block of this height covers 4,096 digests and takes 140 kB.
BLOCK_HEIGHT = 3
PROOFS_PER_BATCH = 512

_SOURCE_EXPR = "string(source) AS source"
_PROOF_STEP_TYPE = pa.struct({"left": pa.string(), "right": pa.string()})
_EMPTY_PROOF = "cast(array() AS array<struct<left string, right string>>)"


class Manifest:
    """A manifest stored in a folder: the Parquet tables `leaves` and `blocks/tier=<n>`, and a summary.

    All returned digests are SHA-256 in lowercase hex. Anyone who can modify a dataset can often
    write a matching manifest, so pass a `trusted_root` that was published out of band: a manifest
    with any other root is rejected, and `verify` then relies on that root alone.
    """

    def __init__(self, folder: StorageFolder, trusted_root: str | None = None):
        summary = folder.read_note("manifest")
        if summary is None:
            raise FileNotFoundError(f"There is no manifest in {folder.path}")
        if trusted_root is not None and trusted_root.lower() != summary["root"]:
            raise ValueError(
                f"The manifest in {folder.path} does not have the root {trusted_root}"
            )
        self.folder = folder
        self.root: str | None = summary["root"]
        self.rows: int = summary["rows"]
        self.fields: list[str] = summary["fields"]
        self._tiers = _TierLayout(**summary["tiers"])

    @staticmethod
    def build(
        docs: DataFrame,
        folder: StorageFolder | None = None,
        fields: Sequence[str] = HASHED_FIELDS,
        block_height: int = BLOCK_HEIGHT,
    ) -> Manifest:
        """Write the manifest of rows with `doc_id`, `source` and the `fields` to an unused folder.

        A leaf is the digest of the fields, each encoded as `<bytes>:<value>` or as `-` if null, so
        null and empty texts differ. Sources are sorted bytewise, nulls first. A source's leaves are
        sorted by `doc_id`, nulls last, and then by digest; each duplicate row gets its own leaf.
        Other columns are not read. The manifest of an empty table has no root.
        """
        if block_height < 1:
            raise ValueError("A block needs a height of 1 or more")
        with StagingStore(docs.sparkSession, "leaves") as staging:
            hashed = staging.save("hashed", _hash_leaves(docs, fields, _SOURCE_EXPR))
            return Manifest._over(hashed, folder, fields, block_height)

    def amended(
        self,
        docs: DataFrame,
        removed: DataFrame | None = None,
        folder: StorageFolder | None = None,
    ) -> Manifest:
        """Write a new manifest with upserts and deletes applied, reading only the new texts.

        `docs` replace all recorded rows with the same ids, and recorded rows whose `doc_id` is in
        `removed` are deleted. Ids are matched null-safely, unknown ids in `removed` are ignored, and
        either table may be empty. The result equals a full `build`. This manifest is not modified.
        """
        with StagingStore(docs.sparkSession, "leaves") as staging:
            upserts = staging.save(
                "hashed", _hash_leaves(docs, self.fields, _SOURCE_EXPR)
            )
            change_dfs = (df for df in (upserts, removed) if df is not None)
            changed_ids = union_all(
                df.selectExpr("bigint(doc_id) AS gone_id") for df in change_dfs
            )
            unchanged = self._read("leaves").join(
                changed_ids, expr("doc_id <=> gone_id"), "anti"
            )
            hashed = upserts.union(unchanged[upserts.columns])
            return Manifest._over(hashed, folder, self.fields, self._tiers.height)

    @staticmethod
    def _over(
        hashed: DataFrame,
        folder: StorageFolder | None,
        fields: Sequence[str],
        block_height: int,
    ) -> Manifest:
        folder = folder or create_shared_folder(hashed.sparkSession, "manifest")
        leaves, num_rows, num_sources, max_source_rows = _assign_leaf_positions(hashed)
        leaves = write_table(leaves, folder / "leaves")
        tiers = _TierLayout.of(block_height, max_source_rows, num_sources)
        nodes = leaves.selectExpr("tree", "place", "size", "leaf AS digest")
        for tier in range(tiers.total):
            blocks = write_table(
                _build_blocks(nodes, tiers),
                folder / f"blocks/tier={tier}",
                **DOCUMENT_ROW_GROUP_OPTIONS,
            )
            size_expr = f"{num_sources}L" if tier == tiers.last_of_sources else "blocks"
            nodes = blocks.selectExpr(
                *tiers.place_above(tier), f"{size_expr} AS size", "root AS digest"
            )
        root = blocks.selectExpr("lower(hex(max(root)))").first()[0]
        summary = {
            "root": root,
            "rows": num_rows,
            "fields": list(fields),
            "tiers": vars(tiers),
        }
        folder.write_note("manifest", summary)
        return Manifest(folder)

    def sources(self) -> DataFrame:
        """Return each `source` with its number of `rows` and its `subroot`."""
        first_leaves = self._read("leaves").filter("place = 0")
        subroots = self._blocks(self._tiers.last_of_sources).select("tree", "root")
        return first_leaves.join(subroots, "tree").selectExpr(
            "source", "size AS rows", "lower(hex(root)) AS subroot"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a dataset, or any subset of it, against the manifest. Return one result per row.

        A result has the `doc_id`; the recorded `leaf`, `subroot` and `root`; the `proof`, which
        lists the `left` and `right` siblings from the leaf upwards; the `folded_root` recomputed
        from the proof and the row's current content; and whether it matches the root: `verified`.

        A row is matched to the first leaf with the same digest, or else the first with the same id.
        An unmatched row is not verified and has a null `leaf`, `subroot`, `proof` and `folded_root`.
        """
        id_key_expr = "coalesce(string(doc_id), '') AS id_text"
        leaves = self._read("leaves").selectExpr(
            "*", id_key_expr, "struct(tree, place, leaf) AS entry"
        )
        hashed = _hash_leaves(docs, self.fields).selectExpr("*", id_key_expr)
        for join_key, alias in ("leaf", "same_row"), ("id_text", "same_id"):
            first_leaves = first_per_key(leaves, [join_key], ["tree", "place"])
            hashed = join_aggregated(
                hashed,
                first_leaves.selectExpr(join_key, f"entry AS {alias}"),
                [join_key],
                "left",
            )
        proof_requests = hashed.selectExpr(
            "*", "coalesce(same_row, same_id) AS entry"
        ).selectExpr(
            # Spread unmatched rows over nonexistent tree ids to avoid skew.
            "coalesce(entry.tree, xxhash64(leaf) | shiftleft(1L, 63)) AS tree",
            "coalesce(entry.place, 0) AS place",
            "struct(doc_id, leaf AS found, entry.leaf AS recorded) AS item",
        )
        root = lit(self.root).cast("string")
        results = self._with_proofs(proof_requests, tier=0).select(
            "item.doc_id",
            lower(F.hex("item.recorded")).alias("leaf"),
            lower(F.hex("subroot")).alias("subroot"),
            root.alias("root"),
            "proof",
            compute_root_from_proof(lower(F.hex("item.found")), col("proof")).alias(
                "folded_root"
            ),
        )
        return results.selectExpr(
            "*", "coalesce(folded_root = root, false) AS verified"
        )

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return each `source` and `doc_id` whose rows differ from those in a previous manifest.

        A result has the counts `rows_added` and `rows_removed`, and the `change` type: added,
        removed or, if both, changed. Ids and sources are matched null-safely, and every duplicate
        row is counted. No text is read, and blocks with the same root in both manifests are skipped.
        """
        if self.fields != previous.fields:
            raise ValueError(
                f"The manifests cover different fields: {self.fields}, {previous.fields}"
            )
        key_columns = ["source", "doc_id"]
        leaves = union_all(
            manifest._leaves_apart_from(other).selectExpr(
                *key_columns, "leaf", f"{sign} AS sign"
            )
            for manifest, other, sign in ((self, previous, 1), (previous, self, -1))
        )
        deltas = aggregate(leaves, [*key_columns, "leaf"], gain="sum(sign)").filter(
            "gain != 0"
        )
        count_exprs = {
            "rows_added": "sum(greatest(gain, 0))",
            "rows_removed": "sum(greatest(-gain, 0))",
        }
        return aggregate(deltas, key_columns, **count_exprs).selectExpr(
            "*",
            """CASE WHEN rows_removed = 0 THEN 'added' WHEN rows_added = 0 THEN 'removed'
                ELSE 'changed' END AS change""",
        )

    def compare(self, docs: DataFrame) -> DataFrame:
        """Diff a whole dataset against the recorded one, in the format of `changes_since`.

        Unlike `verify`, this also detects missing and duplicated rows.
        """
        return Manifest.build(
            docs, None, self.fields, self._tiers.height
        ).changes_since(self)

    def _leaves_apart_from(self, other: Manifest) -> DataFrame:
        """Return the leaves of the tier 0 blocks that have no match in the other manifest."""
        unmatched_blocks = self._lowest_blocks().join(
            other._lowest_blocks(), "content", "anti"
        )
        # Materialize the list so Spark knows its size and, if small, avoids shuffling the other leaves.
        unmatched_blocks = StagingStore(self.folder.spark, "changes").save(
            "blocks", unmatched_blocks.drop("content")
        )
        return self._leaves_by_block().join(unmatched_blocks, ["tree", "block"], "semi")

    def _lowest_blocks(self) -> DataFrame:
        first_leaves = self._leaves_by_block().filter(
            f"place % {self._tiers.width} = 0"
        )
        blocks = first_leaves.join(self._blocks(0), ["tree", "block"])
        return blocks.selectExpr(
            "tree", "block", "struct(source, block, root) AS content"
        )

    def _leaves_by_block(self) -> DataFrame:
        return self._read("leaves").selectExpr(
            "*", f"place div {self._tiers.width} AS block"
        )

    def _with_proofs(self, proof_requests: DataFrame, tier: int) -> DataFrame:
        """Return each request's `item`, with the `subroot` and `proof` for its `tree` and `place`."""
        blocks = self._blocks(tier)
        if tier + 1 < self._tiers.total:
            parent_requests = blocks.selectExpr(
                *self._tiers.place_above(tier), "struct(*) AS item"
            )
            blocks = self._with_proofs(parent_requests, tier + 1).select(
                "item.*", "subroot", "proof"
            )
        else:
            blocks = blocks.selectExpr(
                "*", "root AS subroot", f"{_EMPTY_PROOF} AS proof"
            )
        if tier == self._tiers.last_of_sources:
            blocks = blocks.withColumn("subroot", col("root"))
        return _attach_proofs(proof_requests, blocks, self._tiers.width)

    def _blocks(self, tier: int) -> DataFrame:
        return self._read(f"blocks/tier={tier}")

    def _read(self, name: str) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / name).path)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its proof. This is all a consumer needs to verify a row."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


@dataclass(frozen=True)
class _TierLayout:
    """The block height, the last tier of the per-source trees, and the total number of tiers."""

    height: int
    last_of_sources: int
    total: int

    @staticmethod
    def of(height: int, max_source_rows: int, num_sources: int) -> _TierLayout:
        source_tiers, upper_tiers = (
            max(-(-tree_height(n) // height), 1) for n in (max_source_rows, num_sources)
        )
        return _TierLayout(height, source_tiers - 1, source_tiers + upper_tiers)

    @property
    def width(self) -> int:
        return FAN_OUT**self.height

    def place_above(self, tier: int) -> tuple[str, str]:
        """Return SQL for a block root's position in the next tier. All subroots share one tree."""
        if tier == self.last_of_sources:
            return "0L AS tree", "tree AS place"
        return "tree", "block AS place"


def _hash_leaves(
    docs: DataFrame, fields: Sequence[str], *extra_exprs: str
) -> DataFrame:
    values = (docs[f"`{name}`"].cast("string") for name in fields)
    encoded_fields = (
        coalesce(concat(octet_length(value).cast("string"), lit(":"), value), lit("-"))
        for value in values
    )
    leaf = unhex(sha2(concat(*encoded_fields), 256)).alias("leaf")
    return docs.select(expr("bigint(doc_id) AS doc_id"), *map(expr, extra_exprs), leaf)


def _assign_leaf_positions(hashed: DataFrame) -> tuple[DataFrame, int, int, int]:
    """Return the leaves with their source index (`tree`), position (`place`) and tree `size`,
    followed by the leaf count, the source count and the leaf count of the largest source.
    """
    keyed = hashed.selectExpr("*", "coalesce('+' || source, '') AS source_key")
    sort_keys = "source_key", asc_nulls_last("doc_id"), "leaf"
    # The last column is a salt that lets even duplicates of one row span several range partitions.
    partitioned = keyed.withColumn("copy", spark_partition_id()).repartitionByRange(
        *sort_keys, "copy"
    )
    leaves, num_rows = add_row_numbers(
        partitioned.drop("copy").sortWithinPartitions(*sort_keys), "rank"
    )
    source_ranges = aggregate(
        leaves, ["source_key"], first_rank="min(rank)", size="count(*)"
    )
    trees, num_sources = add_row_numbers(source_ranges.sort("source_key"), "tree")
    indexed_leaves = leaves.join(trees, "source_key").selectExpr(
        "doc_id", "source", "leaf", "tree", "rank - first_rank AS place", "size"
    )
    return (
        indexed_leaves,
        num_rows,
        num_sources,
        trees.selectExpr("coalesce(max(size), 0)").first()[0],
    )


def _build_blocks(nodes: DataFrame, tiers: _TierLayout) -> DataFrame:
    """Build one block for each aligned range of the `size` digests of a `tree`.

    A tree with a single block uses the minimum height. If there are several `blocks`, all have the
    full height, because any level with more than one node is hashed in its entirety.
    """
    width, full_height = tiers.width, tiers.height

    def build_partition_blocks(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, "run", "one", width):
            digests = RaggedArray.from_binary(batch["digest"], DIGEST_DTYPE).values
            starts = np.flatnonzero(changes(batch["run"].to_numpy()))
            sizes = batch["size"].to_numpy()[starts]
            blocks = [
                Block.over(digests[start:stop], min(tree_height(size), full_height))
                for size, (start, stop) in zip(
                    sizes.tolist(), pairwise([*starts, len(batch)])
                )
            ]
            yield append_columns(
                batch.select(["tree", "block"]).take(starts),
                blocks=-(-sizes // width),
                width=np.array([block.width for block in blocks]),
                height=np.array([block.height for block in blocks]),
                root=pa.array([block.root for block in blocks]),
                nodes=pa.array([block.nodes.tobytes() for block in blocks]),
            )

    keyed_nodes = nodes.selectExpr("*", f"place div {width} AS block", "1 AS one")
    keyed_nodes = keyed_nodes.selectExpr(
        "*", "xxhash64(tree, block) AS run"
    ).repartition("run")
    columns = "tree long, block long, blocks long, width long, height long"
    return keyed_nodes.sortWithinPartitions("tree", "place").mapInArrow(
        build_partition_blocks, f"{columns}, root binary, nodes binary"
    )


def _attach_proofs(
    proof_requests: DataFrame, blocks: DataFrame, width: int
) -> DataFrame:
    """Build each request's proof from its siblings in the block, followed by the block's own proof.

    Each block is sorted ahead of its requests, so a partition is processed in a single pass.
    """

    def build_partition_proofs(batches: Batches) -> Batches:
        block_cache = {}
        for batch in filter(len, batches):
            tree_ids = batch["tree"].to_numpy()
            block_ids = batch["block"].to_numpy()
            slots = batch["slot"].to_numpy()
            output_batches = []
            is_group_start = changes(
                tree_ids,
                block_ids,
                slots < 0,
                np.arange(len(batch)) // PROOFS_PER_BATCH,
            )
            for start, stop in pairwise([*np.flatnonzero(is_group_start), len(batch)]):
                key = tree_ids[start], block_ids[start]
                if slots[start] < 0:
                    block_cache = {key: batch["stored"][start].as_py()}
                    continue
                proof_columns = _extract_block_proofs(
                    block_cache.get(key), slots[start:stop]
                )
                output_batches.append(
                    append_columns(batch.select(["item"])[start:stop], **proof_columns)
                )
                if sum(map(len, output_batches)) >= PROOFS_PER_BATCH:
                    yield pa.concat_batches(output_batches)
                    output_batches = []
            if output_batches:
                yield pa.concat_batches(output_batches)

    block_expr = "struct(width, height, nodes, subroot, proof) AS stored"
    request_exprs = (
        "tree",
        f"place div {width} AS block",
        f"place % {width} AS slot",
        "item",
    )
    combined = union_all(
        [
            blocks.selectExpr("tree", "block", "-1L AS slot", block_expr),
            proof_requests.selectExpr(*request_exprs),
        ]
    )
    sorted_rows = combined.repartition("tree", "block").sortWithinPartitions(
        "tree", "block", "slot"
    )
    return sorted_rows.mapInArrow(
        build_partition_proofs,
        combined.select("item", "stored.subroot", "stored.proof").schema,
    )


def _extract_block_proofs(
    block_record: dict | None, slots: np.ndarray
) -> dict[str, pa.Array]:
    """Return the `subroot` and `proof` columns for the given slots, or nulls if there is no block."""
    if block_record is None:
        column_types = {"subroot": pa.binary(), "proof": pa.list_(_PROOF_STEP_TYPE)}
        return {
            name: pa.nulls(len(slots), dtype) for name, dtype in column_types.items()
        }
    block = Block(
        np.frombuffer(block_record["nodes"], DIGEST_DTYPE),
        block_record["width"],
        block_record["height"],
    )
    steps = [(step["left"], step["right"]) for step in block_record["proof"]]
    step_indices = np.empty((len(slots), block.height + len(steps)), np.int64)
    step_indices[:, block.height :] = np.arange(len(steps))
    for level in range(block.height):
        ancestors, ancestor_indices = np.unique(
            slots // FAN_OUT**level, return_inverse=True
        )
        step_indices[:, level] = len(steps) + ancestor_indices
        steps += block.siblings(level, ancestors)
    offsets = step_indices.shape[1] * np.arange(len(slots) + 1, dtype=np.int32)
    return {
        "subroot": pa.repeat(block_record["subroot"], len(slots)),
        "proof": pa.ListArray.from_arrays(
            offsets, pa.array(steps, _PROOF_STEP_TYPE).take(step_indices.ravel())
        ),
    }


@corpus_job
def write_manifest(
    spark: SparkSession, data_dir: str, manifest_dir: str | None = None
) -> DataFrame:
    """Write the Merkle manifest of all documents, and list each source's subroot and the root."""
    folder = StorageFolder(spark, manifest_dir) if manifest_dir else None
    return _get_source_roots(Manifest.build(read_corpus(spark, data_dir), folder))


@corpus_job
def amend_manifest(
    spark: SparkSession,
    data_dir: str,
    manifest_dir: str | None = None,
    output_dir: str | None = None,
    removed_dir: str | None = None,
) -> DataFrame:
    """Write an updated manifest from the previous one and the new or changed documents.

    `data_dir` contains only those documents, and the Parquet table at `removed_dir` contains the
    `doc_id` of each deleted one. The result lists each source's subroot and the root.
    """
    removed = spark.read.parquet(removed_dir) if removed_dir else None
    folder = StorageFolder(spark, output_dir) if output_dir else None
    previous = _open_manifest(spark, data_dir, manifest_dir)
    return _get_source_roots(
        previous.amended(read_corpus(spark, data_dir), removed, folder)
    )


@corpus_job
def verify_documents(
    spark: SparkSession,
    data_dir: str,
    manifest_dir: str | None = None,
    trusted_root: str | None = None,
) -> DataFrame:
    """Verify every document against a manifest, by default the one in the `manifest` folder."""
    manifest = _open_manifest(spark, data_dir, manifest_dir, trusted_root)
    return manifest.verify(read_corpus(spark, data_dir)).drop("proof")


@corpus_job
def compare_documents(
    spark: SparkSession, data_dir: str, manifest_dir: str | None = None
) -> DataFrame:
    """List the documents that were added, removed or changed since a manifest was written."""
    return _open_manifest(spark, data_dir, manifest_dir).compare(
        read_corpus(spark, data_dir)
    )


def _get_source_roots(manifest: Manifest) -> DataFrame:
    return manifest.sources().withColumn("root", lit(manifest.root).cast("string"))


def _open_manifest(
    spark: SparkSession,
    data_dir: str,
    manifest_dir: str | None,
    trusted_root: str | None = None,
) -> Manifest:
    folder = (
        StorageFolder(spark, manifest_dir)
        if manifest_dir
        else StorageFolder(spark, data_dir) / "manifest"
    )
    return Manifest(folder, trusted_root)
