"""Near-duplicate document clustering: MinHash candidates, verified on their full shingle sets.

Documents with identical sets collapse into one node, so exact duplicates add no further cost.
MinHash buckets are never expanded into candidate pairs. Nodes are compared in tiles of bounded
size, each of which emits only a spanning forest of its edges, in two passes:

1. Assign each node to a tile with other nodes that have the same bucket leader. This connects
   almost all of a near-duplicate group at linear cost, even if the group is very large.
2. Resolve buckets that still span multiple clusters exactly, using prefix filtering. With shingles
   ordered rarest first, two similar sets must share a prefix shingle, so boilerplate generates no
   candidates. Candidates are prefiltered with bitmaps about 50 times smaller than their sets, and
   only those that pass are compared in full. Neither filter introduces false negatives.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rinkflow.llm.arrays import (
    Batches,
    RaggedArray,
    lengths_to_offsets,
    changes,
    append_columns,
    split_batches_by_bytes,
    rebatch_by_group,
)
from rinkflow.llm.corpus import (
    DOC_KEY_COLUMNS,
    StagingStore,
    corpus_job,
    deduplicate_documents,
    keyed,
    read_corpus,
)
from rinkflow.llm.minhash import (
    Banding,
    find_shared_buckets,
    compute_shingle_sets,
    compute_sketches,
)
from rinkflow.operators.dedup import first_per_key
from rinkflow.operators.graphs import links_to_least
from rinkflow.operators.joins import join_aggregated
from rinkflow.operators.reshape import aggregate

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# Probability that two sets at the similarity threshold share no bucket. It drops quickly above it.
MISS_PROBABILITY = 2.5e-5

# Target block size: this many nodes, or fewer if they reach the total shingle count first.
BLOCK_NODES = 512
BLOCK_SHINGLES = 1 << 17
# Fan-out of the first-pass block tree, and the expected number of nodes a block sends its parent.
REPRESENTATIVES_PER_BLOCK = 16
MATRIX_COLUMNS = 2048

_HAS_MULTIPLE_CLUSTERS = "min(root) != max(root)"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return each row's document key, `doc_id`, `n_shingles`, `component_id` and `kept` flag.

    Text is split on ASCII whitespace and A-Z is lowercased. Two documents share an edge if their
    shingle sets have a Jaccard similarity of at least `percent`. Each connected component is a
    cluster, whose first document is kept and provides the cluster ID. Null texts and texts without
    words match nothing. Null IDs sort last, and duplicate rows get the same result.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must be 1 to 100 percent"
        )
    staging = StagingStore(docs.sparkSession, "near-duplicates")
    banding = Banding.for_similarity(percent / 100, MISS_PROBABILITY)
    texts = keyed(docs)
    sketches = staging.save("sketches", compute_sketches(texts, shingle_words, banding))
    unique_sketches = first_per_key(
        sketches.filter("n_shingles > 0"), ["digest"], DOC_KEY_COLUMNS
    )
    nodes = staging.save(
        "nodes",
        unique_sketches.selectExpr("*", "monotonically_increasing_id() AS node"),
    )
    buckets = staging.save("buckets", find_shared_buckets(nodes, banding))
    candidates = nodes.join(aggregate(buckets, ["node"], leader="min(leader)"), "node")
    shingle_sets = staging.save(
        "sets", _attach_shingle_sets(candidates, texts, shingle_words)
    )

    links = links_to_least(
        _verified_links(_build_initial_tiles(shingle_sets, block_nodes), percent)
    )
    unresolved = staging.save(
        "unsettled", _find_unresolved_sets(buckets, links, shingle_sets)
    )
    prefixes = staging.save("openings", _select_prefix_shingles(unresolved, percent))
    candidate_groups = staging.save(
        "neighbours", _build_candidate_groups(prefixes, percent)
    )
    tiles = _build_block_pair_tiles(candidate_groups, block_nodes).join(
        _compute_parity_bitmaps(unresolved), "node"
    )
    filtered_groups = staging.save("close", _filter_groups_by_parity(tiles, percent))
    new_links = _verified_links(
        _build_block_pair_tiles(filtered_groups, block_nodes).join(unresolved, "node"),
        percent,
    )
    links = links_to_least(links.unionByName(new_links))

    clusters = staging.save(
        "classes", _assign_document_clusters(sketches, nodes, links)
    )
    staging.keep_only("classes")
    return clusters


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Return the first document of each cluster unchanged, keeping one copy of duplicate rows."""
    canonical_docs = cluster_near_duplicates(docs, shingle_words, percent).filter(
        "kept"
    )
    unique_docs = deduplicate_documents(keyed(docs).select(*DOC_KEY_COLUMNS, "row"))
    return unique_docs.join(
        canonical_docs.select(DOC_KEY_COLUMNS).distinct(), DOC_KEY_COLUMNS, "semi"
    ).select("row.*")


def _attach_shingle_sets(
    candidates: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each candidate `node` with its `leader`, `n_shingles` and full set of `shingles`."""

    def shingle_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text"):
            shingle_sets = compute_shingle_sets(batch["text"], shingle_words)
            yield append_columns(
                batch.drop_columns("text"),
                n_shingles=shingle_sets.lengths,
                shingles=shingle_sets.to_lists(),
            )

    candidate_texts = deduplicate_documents(
        texts.select(*DOC_KEY_COLUMNS, "text")
    ).join(candidates, DOC_KEY_COLUMNS)
    schema = "node long, leader long, n_shingles long, shingles array<long>"
    return candidate_texts.select("node", "leader", "text").mapInArrow(
        shingle_batches, schema
    )


def _block_count_expr(predicate: str, block_nodes: int) -> str:
    """Build a SQL aggregate for the number of blocks needed by the rows matching `predicate`."""
    node_count = f"count_if({predicate})"
    shingle_count = f"sum(IF({predicate}, n_shingles, 0))"
    blocks_by_shingles = f"least({shingle_count} / {BLOCK_SHINGLES}, {node_count} / 4)"
    return f"ceil(greatest(1, {node_count} / {block_nodes}, {blocks_by_shingles}))"


def _build_initial_tiles(shingle_sets: DataFrame, block_nodes: int) -> DataFrame:
    """Hash nodes into their leader's blocks, replicating a sample of each block to its parent."""
    group_sizes = aggregate(
        shingle_sets,
        ["leader"],
        size="count(*)",
        blocks=_block_count_expr("true", block_nodes),
    )
    assigned = join_aggregated(shingle_sets, group_sizes, ["leader"]).selectExpr(
        "*",
        "pmod(xxhash64(node), blocks) AS block",
        f"pmod(xxhash64(node, leader), size) < {REPRESENTATIVES_PER_BLOCK} * blocks AS is_delegate",
    )
    parent_expr = f"IF(is_delegate, block div {REPRESENTATIVES_PER_BLOCK}, block)"
    tiles_expr = f"array_distinct(array(xxhash64(leader, block), xxhash64(leader, {parent_expr})))"
    return assigned.selectExpr(
        f"explode({tiles_expr}) AS tile", "node", "n_shingles", "shingles"
    )


def _with_cluster_roots(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add a `root` column with the smallest node ID in each row's cluster."""
    joined = nodes.join(links.selectExpr("source AS node", "target"), "node", "left")
    return joined.selectExpr("* EXCEPT (target)", "coalesce(target, node) AS root")


def _find_unresolved_sets(
    buckets: DataFrame, links: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Return the distinct sets that share a bucket with another cluster, each with its `root`."""
    with_roots = _with_cluster_roots(shingle_sets.drop("leader"), links)
    members = buckets.select("node", "bucket").join(
        with_roots.select("node", "root"), "node"
    )
    mixed_buckets = aggregate(
        members, ["bucket"], is_mixed=_HAS_MULTIPLE_CLUSTERS
    ).filter("is_mixed")
    return with_roots.join(
        join_aggregated(members, mixed_buckets, ["bucket"]).select("node").distinct(),
        "node",
    )


def _select_prefix_shingles(unresolved: DataFrame, percent: int) -> DataFrame:
    """Return each node's prefix: every `shingle` that could be the rarest shared with a new match.

    Only shingles found in multiple clusters are considered. `rest` counts those from the current
    shingle to the most frequent, and is an upper bound on the overlap. It must meet the threshold
    for at least the smallest possible matching set.
    """
    shingles = unresolved.selectExpr(
        "node", "root", "n_shingles", "explode(shingles) AS shingle"
    )
    frequencies = aggregate(
        shingles, ["shingle"], holders="count(*)", is_shared=_HAS_MULTIPLE_CLUSTERS
    )
    ranked = join_aggregated(
        shingles, frequencies.filter("is_shared"), ["shingle"]
    ).selectExpr(
        *shingles.columns,
        "bigint(row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle)) AS rest",
    )
    return ranked.filter(f"100 * rest >= {percent} * n_shingles")


def _build_candidate_groups(prefixes: DataFrame, percent: int) -> DataFrame:
    """Group the candidates for each prefix shingle, using its largest cluster as `leader`.

    This merges the many prefix shingles shared by a set of near duplicates into one group.
    """

    def min_overlap_predicate(other_size: str) -> str:
        return f"{100 + percent} * rest >= {percent} * (n_shingles + {other_size})"

    smaller_side = prefixes.filter(min_overlap_predicate("n_shingles"))
    min_sizes = aggregate(smaller_side, ["shingle"], smallest="min(n_shingles)")
    candidates = join_aggregated(prefixes, min_sizes, ["shingle"]).filter(
        f"n_shingles >= smallest AND {min_overlap_predicate('smallest')}"
    )
    cluster_sizes = aggregate(candidates, ["shingle", "root"], size="count(*)")
    leaders = aggregate(
        cluster_sizes, ["shingle"], n="count(*)", leader="max(struct(size, root)).root"
    )
    with_leaders = join_aggregated(candidates, leaders.filter("n > 1"), ["shingle"])
    return with_leaders.select("leader", "node", "root", "n_shingles").distinct()


def _build_block_pair_tiles(members: DataFrame, block_nodes: int) -> DataFrame:
    """Assign each `node` to tiles so that every pair of blocks in a group is compared once.

    If the leader's cluster spans multiple blocks, it gets dedicated blocks that do not need to be
    compared with each other.
    """
    block_counts = aggregate(
        members,
        ["leader"],
        all_blocks=_block_count_expr("true", block_nodes),
        own_blocks=_block_count_expr("root = leader", block_nodes),
        other_blocks=_block_count_expr("root != leader", block_nodes),
    ).selectExpr(
        "leader",
        "IF(own_blocks > 1, other_blocks, all_blocks) AS outer_blocks",
        "IF(own_blocks > 1, own_blocks, 0) AS inner_blocks",
    )
    assigned = join_aggregated(members, block_counts, ["leader"]).selectExpr(
        "*", "root = leader AND inner_blocks > 0 AS is_inner"
    )
    assigned = assigned.selectExpr(
        "*",
        """IF(is_inner, outer_blocks + pmod(xxhash64(node), inner_blocks),
              pmod(xxhash64(node), outer_blocks)) AS block""",
        "explode(sequence(0, outer_blocks + IF(is_inner, 0, inner_blocks) - 1)) AS other",
    )
    tile_expr = "xxhash64(leader, least(block, other), greatest(block, other)) AS tile"
    block_pairs = assigned.filter("block != other OR outer_blocks + inner_blocks = 1")
    return block_pairs.selectExpr(tile_expr, "node")


def _compute_parity_bitmaps(shingle_sets: DataFrame) -> DataFrame:
    """Encode each set as a `parity` bitmap in which every shingle toggles one bit.

    The bitmap width is a power of two and at least the number of shingles.
    """

    def encode_bitmaps(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            sizes = batch["n_shingles"].to_numpy()
            widths = 1 << np.ceil(np.log2(np.maximum(sizes, 64))).astype(np.int64)
            offsets = lengths_to_offsets(widths)
            bit_indices = batch["shingles"].flatten().to_numpy() & np.repeat(
                widths - 1, sizes
            )
            toggle_counts = np.bincount(
                bit_indices + np.repeat(offsets[:-1], sizes), minlength=offsets[-1]
            )
            parity = RaggedArray(np.packbits(toggle_counts & 1), offsets // 8)
            yield append_columns(
                batch.drop_columns("shingles"), parity=parity.to_binary()
            )

    schema = "node long, root long, n_shingles long, parity binary"
    return shingle_sets.select("node", "root", "n_shingles", "shingles").mapInArrow(
        encode_bitmaps, schema
    )


def _filter_groups_by_parity(tiles: DataFrame, percent: int) -> DataFrame:
    """Keep nodes that may match another cluster, with their group's largest cluster as `leader`.

    The Hamming distance between two bitmaps, XOR-folded to the same width, is a lower bound on the
    size of the symmetric difference of their sets.
    """

    def filter_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        roots = tile["root"].to_numpy()
        sizes = tile["n_shingles"].to_numpy()
        bitmaps = RaggedArray.from_binary(tile["parity"])
        width = bitmaps.lengths.min()
        folded = np.bitwise_xor.reduceat(
            bitmaps.values.reshape(-1, width), bitmaps.starts // width
        )
        bits = np.unpackbits(folded, axis=1).astype(np.float64)
        distances = bits.sum(axis=1)[:, None] + bits.sum(axis=1) - 2 * bits @ bits.T
        distances = np.maximum(distances, np.abs(sizes[:, None] - sizes))
        is_candidate = (100 + percent) * distances <= (100 - percent) * (
            sizes[:, None] + sizes
        )
        is_candidate &= roots[:, None] != roots
        indices = np.flatnonzero(is_candidate.any(axis=1))
        groups = _label_components(is_candidate[np.ix_(indices, indices)])
        leaders = roots[indices]
        for group in np.unique(groups):
            clusters, counts = np.unique(leaders[groups == group], return_counts=True)
            leaders[groups == group] = clusters[counts.argmax()]
        return append_columns(
            tile.select(["node", "root", "n_shingles"]).take(indices), leader=leaders
        )

    schema = "node long, root long, n_shingles long, leader long"
    return _map_tiles(tiles, filter_tile, schema).distinct()


def _verified_links(tiles: DataFrame, percent: int) -> DataFrame:
    """Check exact Jaccard similarity per tile and link each node to the first in its component."""

    def verify_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        nodes = tile["node"].to_numpy()
        sizes = tile["n_shingles"].to_numpy()
        intersections = _count_intersections(
            tile["shingles"].flatten().to_numpy(), sizes
        )
        adjacency = 100 * intersections >= percent * (
            sizes[:, None] + sizes - intersections
        )
        return pa.record_batch(
            {"source": nodes, "target": nodes[_label_components(adjacency)]}
        )

    return _map_tiles(tiles, verify_tile, "source long, target long")


def _map_tiles(
    tiles: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], columns: str
) -> DataFrame:
    """Apply `func` to each tile's rows, sorted by node."""

    def map_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, "tile", "n_shingles", BLOCK_SHINGLES):
            tile_starts = np.flatnonzero(changes(batch["tile"].to_numpy()))
            tile_bounds = pairwise([*tile_starts, len(batch)])
            yield pa.concat_batches(
                [func(batch[start:stop]) for start, stop in tile_bounds]
            )

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(map_batches, columns)
    )


def _count_intersections(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as the incidence matrix times its transpose.

    Only the off-diagonal entries are valid.
    """
    order = np.argsort(shingles)
    is_first = changes(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    chunk_ids, columns = np.divmod(np.cumsum(is_first[is_shared]) - 1, MATRIX_COLUMNS)
    intersections = np.zeros((len(sizes), len(sizes)))
    for start, stop in pairwise([*np.flatnonzero(changes(chunk_ids)), len(chunk_ids)]):
        incidence = np.zeros((len(sizes), columns[stop - 1] + 1), np.float32)
        incidence[rows[start:stop], columns[start:stop]] = 1
        intersections += incidence @ incidence.T
    return intersections


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the smallest index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def _assign_document_clusters(
    sketches: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    doc_expr = "struct(doc_key, variant, doc_id)"
    with_roots = _with_cluster_roots(
        nodes.select("node", "digest", *DOC_KEY_COLUMNS, "doc_id"), links
    )
    canonical_by_root = aggregate(with_roots, ["root"], head=f"min({doc_expr})")
    canonical_by_digest = join_aggregated(
        with_roots, canonical_by_root, ["root"]
    ).select("digest", "head")
    return sketches.join(canonical_by_digest, "digest", "left").selectExpr(
        *DOC_KEY_COLUMNS,
        "doc_id",
        "n_shingles",
        "IF(head IS NULL, doc_id, head.doc_id) AS component_id",
        f"head IS NULL OR head = {doc_expr} AS kept",
    )


@corpus_job
def near_duplicate_report(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = 4,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Report each document's near-duplicate cluster and whether the document is kept."""
    return cluster_near_duplicates(
        read_corpus(spark, data_dir), shingle_words, percent
    ).drop(*DOC_KEY_COLUMNS)
