"""Detect documents that contain exact or approximate matches of benchmark items.

The corpus is scanned once, regardless of benchmark size. The scan keeps only candidate passages
(see `seeds`), and a join routes each one to the item blocks it shares a seed with. Each task then
indexes its block's embedded windows (see `cgk`) and probes the index with the passages' windows.
Every candidate is verified by exact edit distance, so false negatives are possible at the
configured recall, but false positives are not.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rinkflow.llm.arrays import (
    Batches,
    RaggedArray,
    append_columns,
    split_batches_by_bytes,
)
from rinkflow.llm.cgk import ItemIndex, MatchTolerance
from rinkflow.llm.corpus import (
    DOC_KEY_COLUMNS,
    StagingStore,
    broadcast,
    corpus_job,
    keyed,
    read_corpus,
)
from rinkflow.llm.seeds import (
    Seeds,
    SeedBloomFilter,
    compute_seed_masks,
    bloom_filter_size,
)
from rinkflow.llm.words import STRIP_PUNCTUATION_TABLE, WordSpans, casefold_texts
from rinkflow.operators.dedup import first_per_key
from rinkflow.operators.joins import join_aggregated
from rinkflow.operators.reshape import aggregate

# Target text size per block of items. A block's index is roughly 50 times larger.
BLOCK_BYTES = 1 << 16
# Each block's passages are salted into groups of about this many words, searched independently.
WORDS_PER_SALT = 1 << 16

_CLOSEST_MATCH_COLUMNS = ["edits", "first_word", "n_words"]
_DOCUMENT_SCHEMA = "doc_key long, variant long, doc_id long, doc_words long"


def find_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
    lane_words: int = WORDS_PER_SALT,
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (`item_id`, `text`).

    Each row has the document key, `doc_id`, `item_id`, and the closest match's word-level `edits`,
    `first_word` and `n_words`. Ties go to the earliest match. Matching ignores case (in any script)
    and ASCII punctuation. Exact matches are always found. Null and empty texts never match. IDs may
    be null, and duplicate documents or items count once.

    Items shorter than `tolerance.min_words` are flagged `is_short` and must match exactly. They can
    occur by chance within a longer document, so such matches are flagged `incidental`.
    """
    staging = StagingStore(docs_df.sparkSession, "leaks")
    items_df = benchmark_df.selectExpr(
        "bigint(item_id) AS item_id", "string(text) AS text"
    )
    items_df = staging.save("items", _assign_item_blocks(items_df, block_bytes))
    metric_exprs = {"total": "count(*)", "kinds": "collect_set(array(length, reach))"}
    seeds, metrics = staging.save_and_measure(
        "seeds", _extract_seeds(items_df, tolerance), **metric_exprs
    )
    passages_df = staging.save(
        "passages",
        _extract_candidate_passages(
            keyed(docs_df), _build_bloom_filter(seeds, **metrics)
        ),
    )
    passage_matches_df = _search_passages(
        passages_df,
        _route_passages_to_blocks(passages_df, seeds),
        items_df,
        tolerance,
        lane_words,
    )
    matches_df = first_per_key(
        passage_matches_df, [*DOC_KEY_COLUMNS, "item_key"], _CLOSEST_MATCH_COLUMNS
    ).selectExpr(
        *DOC_KEY_COLUMNS,
        "doc_id",
        "item_id",
        *_CLOSEST_MATCH_COLUMNS,
        "is_short",
        "is_short AND n_words < doc_words AS incidental",
    )
    matches_df = staging.save("leaks", matches_df)
    staging.keep_only("leaks")
    return matches_df


def _hash_words(texts: pa.Array) -> RaggedArray:
    return WordSpans(casefold_texts(texts), STRIP_PUNCTUATION_TABLE).hashes()


def _assign_item_blocks(items_df: DataFrame, block_bytes: int) -> DataFrame:
    """Deduplicate items and assign each a `block` by range-partitioning on text.

    This co-locates items that share a template prefix, so matching passages fan out to few blocks.
    """
    (total_bytes,) = items_df.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    partitioned_df = items_df.distinct().repartitionByRange(
        max(math.ceil(total_bytes / block_bytes), 1), "text"
    )
    return partitioned_df.selectExpr(
        "*", "xxhash64(item_id, text) AS item_key", "spark_partition_id() AS block"
    )


def _extract_seeds(items_df: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    def generate_seeds(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text"):
            seeds = Seeds.of(_hash_words(batch["text"]), tolerance)
            yield append_columns(
                batch.select(["block"]).take(seeds.item),
                seed=seeds.code.view(np.int64),
                bits=compute_seed_masks(seeds.code, seeds.reach).view(np.int64),
                length=seeds.length,
                reach=seeds.reach,
            )

    schema = "block int, seed long, bits long, length long, reach long"
    return items_df.select("block", "text").mapInArrow(generate_seeds, schema)


def _build_bloom_filter(
    seeds: DataFrame, total: int, kinds: list[list[int]]
) -> SeedBloomFilter:
    """Build a bounded-size Bloom filter of all seeds, aggregating its cells on the executors."""
    cells = np.zeros(bloom_filter_size(total), np.int64)
    reaches_by_length = {}
    masks_df = seeds.selectExpr(f"int(seed & {len(cells) - 1}) AS cell", "bits")
    cell_masks = aggregate(masks_df, ["cell"], bits="bit_or(bits)").toArrow()
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    for length, reach in kinds:
        reaches_by_length.setdefault(length, []).append(reach)
    return SeedBloomFilter(cells.view(np.uint64), reaches_by_length)


def _extract_candidate_passages(
    docs_df: DataFrame, bloom_filter: SeedBloomFilter
) -> DataFrame:
    """Return each `passage` that passes the Bloom filter, with its `start`, `words` and `seeds`."""
    broadcast_filter = broadcast(docs_df.sparkSession, bloom_filter)

    def scan_documents(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text"):
            words = _hash_words(batch["text"])
            starts, stops, seeds = broadcast_filter.value.passages(words)
            rows = words.row_of(starts)
            yield append_columns(
                batch.drop_columns("text").take(rows),
                doc_words=words.lengths[rows],
                start=starts - words.starts[rows],
                length=stops - starts,
                words=RaggedArray.from_slices(
                    words.values, starts, stops - starts
                ).to_binary(),
                seeds=seeds.to_lists(),
            )

    schema = (
        f"{_DOCUMENT_SCHEMA}, start long, length long, words binary, seeds array<long>"
    )
    passages_df = docs_df.select(*DOC_KEY_COLUMNS, "doc_id", "text").mapInArrow(
        scan_documents, schema
    )
    return passages_df.selectExpr("*", "monotonically_increasing_id() AS passage")


def _route_passages_to_blocks(passages_df: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the distinct (`passage`, `block`) pairs that share at least one seed."""
    passage_seeds_df = passages_df.selectExpr(
        "passage", "length", "explode(array_distinct(seeds)) AS seed"
    )
    return (
        passage_seeds_df.join(seeds.select("seed", "block").distinct(), "seed")
        .drop("seed")
        .distinct()
    )


def _search_passages(
    passages_df: DataFrame,
    routes_df: DataFrame,
    items_df: DataFrame,
    tolerance: MatchTolerance,
    lane_words: int,
) -> DataFrame:
    """Find the closest match of each item in each passage routed to its block."""
    # Workers reuse broadcast values across tasks, so this dict caches calibrated walks per worker.
    walks_cache = broadcast(passages_df.sparkSession, {})

    def search_group(group_items: pa.Table, group_passages: pa.Table) -> pa.Table:
        words = _hash_words(group_items["text"].combine_chunks())
        texts = RaggedArray.from_binary(
            group_passages["words"].combine_chunks(), np.uint64
        )
        matches = (
            ItemIndex(words, tolerance, walks_cache.value).search(texts)
            if len(texts)
            else []
        )
        row, item, edits, start, stop = np.array(matches, np.int64).reshape(-1, 5).T
        documents = group_passages.select(
            [*DOC_KEY_COLUMNS, "doc_id", "doc_words"]
        ).take(row)
        return pa.table(
            dict(zip(documents.column_names, documents.columns))
            | {name: group_items[name].take(item) for name in ("item_id", "item_key")}
            | {
                "edits": edits,
                "first_word": group_passages["start"].to_numpy()[row] + start,
                "n_words": stop - start,
                "is_short": words.lengths[item] < tolerance.min_words,
            }
        )

    salt_counts_df = aggregate(
        routes_df, ["block"], lanes=f"least(ceil(sum(length) / {lane_words}), count(*))"
    )
    salted_routes_df = join_aggregated(routes_df, salt_counts_df, ["block"]).selectExpr(
        "passage", "xxhash64(block, pmod(xxhash64(passage), lanes)) AS lane"
    )
    replicated_items_df = items_df.join(salt_counts_df, "block").selectExpr(
        "*", "explode(sequence(0, lanes - 1)) AS number"
    )
    replicated_items_df = replicated_items_df.selectExpr(
        "item_id", "item_key", "text", "xxhash64(block, number) AS lane"
    )
    salted_passages_df = passages_df.drop("seeds").join(salted_routes_df, "passage")
    schema = f"""{_DOCUMENT_SCHEMA}, item_id long, item_key long, edits long, first_word long,
        n_words long, is_short boolean"""
    return (
        replicated_items_df.groupBy("lane")
        .cogroup(salted_passages_df.groupBy("lane"))
        .applyInArrow(search_group, schema)
    )


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    spare_incidental: bool = False,
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and the number of matched items.

    The closest match, by edit distance and then position, is described by the same columns as in
    `find_benchmark_matches`. All matches count unless `spare_incidental` is set, which excludes
    incidental ones. `n_short_items` always counts every matched short item.
    """
    match_condition = "NOT incidental" if spare_incidental else "true"
    match_stats_df = aggregate(
        find_benchmark_matches(docs_df, benchmark_df, tolerance),
        DOC_KEY_COLUMNS,
        n_items=f"count_if({match_condition})",
        closest=f"min(IF({match_condition}, struct({', '.join(_CLOSEST_MATCH_COLUMNS)}, item_id), NULL))",
        n_short_items="count_if(is_short)",
    )
    return join_aggregated(
        keyed(docs_df), match_stats_df, DOC_KEY_COLUMNS, "left"
    ).selectExpr(
        "doc_id",
        "coalesce(n_items, 0) > 0 AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "closest.*",
        "coalesce(n_short_items, 0) AS n_short_items",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    spare_incidental: bool = False,
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag and return the rest unchanged."""
    matches_df = find_benchmark_matches(docs_df, benchmark_df, tolerance)
    matches_df = matches_df.filter("NOT incidental") if spare_incidental else matches_df
    return (
        keyed(docs_df)
        .join(matches_df.select(DOC_KEY_COLUMNS), DOC_KEY_COLUMNS, "anti")
        .select("row.*")
    )


@corpus_job
def contamination_report(
    spark: SparkSession,
    data_dir: str,
    edit_percent: int = MatchTolerance.edit_percent,
    recall: float = MatchTolerance.recall,
    spare_incidental: bool = False,
) -> DataFrame:
    """Report whether each document contains a benchmark item, and locate its closest match.

    With `spare_incidental`, an item under five words flags a document only if it is the entire text.
    """
    docs_df = read_corpus(spark, data_dir)
    benchmark_df = read_corpus(spark, data_dir, "benchmark")
    return flag_contaminated(
        docs_df, benchmark_df, MatchTolerance(edit_percent, recall), spare_incidental
    )
