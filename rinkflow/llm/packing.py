"""Pack documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence length. Documents are randomly assigned to
groups of bounded size, and each group is packed independently, so no task processes the whole
corpus and no source or set of duplicates is concentrated in one group.
"""

import math
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rinkflow.llm.arrays import (
    Batches,
    RaggedArray,
    lengths_to_offsets,
    append_columns,
    ranges,
    split_batches_by_bytes,
)
from rinkflow.llm.corpus import broadcast, corpus_job, keyed, read_corpus
from rinkflow.llm.tokens import TextEncoder, CachedWordEncoder
from rinkflow.operators.reshape import aggregate

SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1
TOKENIZER_NAME = "word_bpe_49k.json"

# Limits on the expected group size. Larger groups barely reduce padding.
GROUP_DOCUMENTS = 8192
GROUP_BYTES = 32 << 20

ENCODE_BYTES = 1 << 20


class BinTournamentTree:
    """Tournament tree over equal-capacity bins, tracking the maximum free space in each subtree."""

    def __init__(self, bins: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << (bins - 1).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it and return the bin index and offset."""
        free_space, node = self._room, 1
        if free_space[node] < size:
            raise ValueError(f"No bin has room for {size} tokens")
        while node < self._first_leaf:
            node = 2 * node + (free_space[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = EOS_TOKEN_ID,
    use_word_cache: bool = True,
) -> DataFrame:
    """Tokenize each row, append `eos_token_id` and split it into pieces of `capacity` tokens.

    The last piece may be shorter. Each piece has `doc_id`, `start`, `length`, `doc_tokens`, its
    `ids` as little-endian uint32 values, and a `ticket`, the row's key for random group assignment.
    A null or empty text yields one piece containing only `eos_token_id`. All rows are processed,
    including duplicates and rows with a null ID. The tokenizer defaults to a file in
    `TOKENIZER_DIR`. For `use_word_cache`, see `CachedWordEncoder`.
    """
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    encoder = broadcast(
        docs.sparkSession,
        (CachedWordEncoder if use_word_cache else TextEncoder)(tokenizer_json),
    )

    def tokenize_batches(batches: Batches) -> Batches:
        variant_counts = Counter()

        def next_shuffle_key(variant: int) -> int:
            variant_counts[variant] += 1
            return variant ^ variant_counts[variant]

        for batch in split_batches_by_bytes(batches, "text", ENCODE_BYTES):
            ids = encoder.value.encode(batch["text"])
            ids_with_eos = np.insert(ids.values, ids.bounds[1:], eos_token_id).astype(
                "<u4"
            )
            doc_tokens = ids.lengths + 1
            n_pieces = -(-doc_tokens // capacity)
            row_indices = np.repeat(np.arange(len(batch)), n_pieces)
            start = capacity * ranges(0, n_pieces)
            length = np.minimum(doc_tokens[row_indices] - start, capacity)
            yield append_columns(
                batch.select(["doc_id"]).take(row_indices),
                start=start,
                length=length,
                doc_tokens=doc_tokens[row_indices],
                ids=RaggedArray(ids_with_eos, lengths_to_offsets(length)).to_binary(),
                ticket=np.fromiter(
                    map(next_shuffle_key, batch["variant"].to_pylist()), np.int64
                )[row_indices],
            )

    schema = (
        "doc_id long, start long, length long, doc_tokens long, ids binary, ticket long"
    )
    return (
        keyed(docs)
        .select("doc_id", "variant", "text")
        .mapInArrow(tokenize_batches, schema)
    )


def count_groups(docs: DataFrame) -> int:
    """Return the number of groups needed to meet the per-group document and byte limits."""
    n_rows, total_bytes = docs.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    return max(
        1, math.ceil(n_rows / GROUP_DOCUMENTS), math.ceil(total_bytes / GROUP_BYTES)
    )


def pack_pieces(
    pieces: DataFrame, n_groups: int, capacity: int = SEQUENCE_TOKENS, seed: int = 0
) -> DataFrame:
    """Assign each piece from `tokenize_and_split` a `sequence_id` and a contiguous `offset` in it.

    Ties in length are broken by the seeded hash of `ticket`. The upper 32 bits of a sequence ID
    hold its group. Omit the `ids` column to plan the packing without shuffling any tokens.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("lot", "ascending"),
            ("start", "ascending"),
        ]
        group = group.sort_by(sort_keys)
        bins = BinTournamentTree(len(group), capacity)
        bin_index, offset = np.array(
            list(map(bins.place, group["length"].to_pylist()))
        ).T
        sequence_id = (group["pack_group"][0].as_py() << 32) + bin_index
        return (
            group.drop_columns(["lot", "pack_group"])
            .append_column("sequence_id", [sequence_id])
            .append_column("offset", [offset])
        )

    hashed = pieces.selectExpr("* EXCEPT (ticket)", f"xxhash64({seed}L, ticket) AS lot")
    # Assign groups to partitions round-robin. Hash partitioning would often put several in one.
    n_partitions = min(
        n_groups, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    assigned = hashed.selectExpr("*", f"int(pmod(lot, {n_groups})) AS pack_group")
    assigned = assigned.repartitionById(n_partitions, "pack_group")
    output_template = pieces.selectExpr(
        "* EXCEPT (ticket)", "0L AS sequence_id", "0L AS offset"
    )
    return assigned.groupBy("pack_group").applyInArrow(
        pack_group, output_template.schema
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_token_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, piece `offsets` and `ids`.

    Sequences are padded to `capacity` unless their length is a power of two. All pieces are
    included, even those from null texts or duplicate rows. Empty input produces no sequences.
    """
    sequences = aggregate(
        packed,
        ["sequence_id"],
        n_tokens="sum(length)",
        pieces="sort_array(collect_list(struct(offset, ids)))",
    )
    concat_expr = "aggregate(pieces.ids, X'', (so_far, piece) -> concat(so_far, piece))"
    padded_length_expr = f"IF(bit_count(n_tokens) = 1, n_tokens, {capacity})"
    pad_hex = pad_token_id.to_bytes(4, "little").hex()
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.offset AS offsets",
        f"rpad({concat_expr}, int(4 * {padded_length_expr}), X'{pad_hex}') AS ids",
    )


def plan_packing(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    seed: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Return the sequence and offset of every document piece, with a checksum of its token IDs.

    If `with_ids` is set, `ids` is included as the last column for use by `assemble_sequences`.
    """
    token_columns = ["ids"] if with_ids else []
    pieces = tokenize_and_split(docs, tokenizer_file, capacity).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "ticket",
        *token_columns,
    )
    packed = pack_pieces(pieces, count_groups(docs), capacity, seed)
    return packed.select(*packed.drop("ids").columns, *token_columns)


@corpus_job
def packing_plan(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Tokenize every document and pack its pieces into sequences that need little padding."""
    return plan_packing(read_corpus(spark, data_dir), tokenizer_file, capacity, seed)
