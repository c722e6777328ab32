import numpy as np
import pytest
from pyspark.sql.functions import lit

from rinkflow.folders import StorageFolder
from rinkflow.llm.hash_blocks import FAN_OUT, node_offsets
from rinkflow.llm.manifest import (
    HASHED_FIELDS,
    Manifest,
    amend_manifest,
    compare_documents,
    verify_documents,
    write_manifest,
)
from tests.llm.plain_versions import (
    compute_root_from_proof,
    leaf_of,
    build_manifest_entries,
)
from tests.llm.support import make_edge_case_rows, read_rows, collect_rows, table
from tests.support.comparison import assert_same_rows
from tests.support.metrics import get_executed_plan_nodes, get_metric


def make_document(doc_id, source="web", text="Some text."):
    return dict(
        zip(HASHED_FIELDS, (doc_id, source, "en", text and len(text) or None, text))
    )


def make_corpus_df(spark, rows):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    extra_columns = (
        lit("extra").alias(name) for name in ("leaf", "tree", "place", "size", "a.b")
    )
    return table(spark, schema, [tuple(row.values()) for row in rows]).select(
        "*", *extra_columns
    )


def layout(levels, depth=0, index=0):
    """Recursively list the (depth, index) of each node in a subtree, in van Emde Boas order."""
    if levels == 1:
        return [(depth, index)]
    top_levels = levels // 2
    bottom_roots = range(index * FAN_OUT**top_levels, (index + 1) * FAN_OUT**top_levels)
    bottom_nodes = [
        node
        for root in bottom_roots
        for node in layout(levels - top_levels, depth + top_levels, root)
    ]
    return layout(top_levels, depth, index) + bottom_nodes


@pytest.mark.parametrize("levels", range(1, 6))
def test_node_offsets_follow_van_emde_boas_layout(levels):
    expected = {node: offset for offset, node in enumerate(layout(levels))}
    for depth in range(levels):
        actual = node_offsets(levels, depth, np.arange(FAN_OUT**depth)).tolist()
        assert actual == [expected[depth, index] for index in range(FAN_OUT**depth)]


@pytest.mark.parametrize(
    "block_height, sizes",
    [(1, [1, 2, 15, 16, 17, 256, 257, 273, *[1] * 10]), (3, [4097, 1, 300])],
)
def test_proofs_match_reference_merkle_tree_across_blocks_and_tiers(
    spark, block_height, sizes
):
    rows = [
        make_document(7919 * n % size * 100 + source, f"source {source}")
        for source, size in enumerate(sizes)
        for n in range(size)
    ]
    docs_df = make_corpus_df(spark, rows)
    verified_df = Manifest.build(docs_df, block_height=block_height).verify(docs_df)
    expected = [(*entry, entry[3], True) for entry in build_manifest_entries(rows)]
    assert_same_rows(verified_df.collect(), expected)


def test_verify_accepts_edge_cases_and_rejects_changed_or_unknown_rows(spark):
    sources = [None, "", "😀", "￿", "Z", "a"]
    rows = [
        make_document(doc_id, sources[n // 2], text)
        for n, (doc_id, text) in enumerate(make_edge_case_rows())
    ]
    manifest = Manifest.build(make_corpus_df(spark, rows))
    # Duplicate rows are verified against the first matching leaf.
    entries_by_leaf = {
        entry[1]: entry for entry in reversed(build_manifest_entries(rows))
    }
    changed_doc = rows[0] | {"text": ""}
    unknown_doc = make_document(99)
    original_entry = entries_by_leaf[leaf_of(rows[0])]
    assert_same_rows(
        manifest.verify(
            make_corpus_df(spark, [*rows, changed_doc, unknown_doc])
        ).collect(),
        [
            *((*entries_by_leaf[leaf_of(row)], manifest.root, True) for row in rows),
            (
                *original_entry,
                compute_root_from_proof(leaf_of(changed_doc), original_entry[4]),
                False,
            ),
            (99, None, None, manifest.root, None, None, False),
        ],
    )


def test_single_leaf_is_the_root(spark):
    docs_df = make_corpus_df(spark, [make_document(1)])
    leaf = leaf_of(make_document(1))
    assert collect_rows(Manifest.build(docs_df).verify(docs_df), "*") == [
        (1, *[leaf] * 3, [], leaf, True)
    ]


def test_empty_table(spark):
    manifest = Manifest.build(make_corpus_df(spark, []))
    assert (manifest.root, manifest.verify(make_corpus_df(spark, [])).collect()) == (
        None,
        [],
    )
    assert collect_rows(
        manifest.verify(make_corpus_df(spark, [make_document(1)])), "verified"
    ) == [(False,)]


def test_manifest_write_read_round_trip(spark, tiny_dir, output_dir):
    with pytest.raises(FileNotFoundError):
        Manifest(StorageFolder(spark, output_dir))
    entries = build_manifest_entries(read_rows(tiny_dir))
    roots_df = write_manifest(spark, tiny_dir, output_dir)
    assert_same_rows(
        collect_rows(roots_df, "subroot", "root"), {entry[2:4] for entry in entries}
    )
    verified_df = verify_documents(spark, tiny_dir, output_dir)
    assert_same_rows(
        collect_rows(verified_df, "doc_id", "verified"),
        [(entry[0], True) for entry in entries],
    )
    assert compare_documents(spark, tiny_dir, output_dir).collect() == []


def test_compare_detects_removed_duplicated_changed_and_added_rows(spark):
    unchanged = [
        *(make_document(n) for n in range(40)),
        make_document(None, None, None),
        make_document(7, ""),
    ]
    before = [
        *unchanged,
        make_document(50),
        make_document(51),
        make_document(52),
        make_document(None, "old"),
    ]
    after = [
        *unchanged,
        make_document(51),
        make_document(51),
        make_document(52, text=""),
        make_document(None, None),
    ]
    assert_same_rows(
        Manifest.build(make_corpus_df(spark, before))
        .compare(make_corpus_df(spark, after))
        .collect(),
        [
            ("web", 50, 0, 1, "removed"),
            ("web", 51, 1, 0, "added"),
            ("web", 52, 1, 1, "changed"),
            ("old", None, 0, 1, "removed"),
            (None, None, 1, 0, "added"),
        ],
    )


def test_diff_shuffles_only_leaves_of_changed_blocks(spark):
    rows = [make_document(n) for n in range(3000)]
    old_manifest, new_manifest, empty_manifest = (
        Manifest.build(make_corpus_df(spark, snapshot), block_height=2)
        for snapshot in (
            rows,
            [
                make_document(0, "a new source"),
                make_document(0, text="New."),
                *rows[1:],
            ],
            [],
        )
    )
    changes_df = new_manifest.changes_since(old_manifest)
    shuffle_record_counts = [
        get_metric(node, "shuffleRecordsWritten")
        for node in get_executed_plan_nodes(changes_df, "Exchange")
    ]
    assert max(shuffle_record_counts) <= 2 * FAN_OUT**2 + 1
    assert sorted(collect_rows(changes_df, "doc_id", "change")) == [
        (0, "added"),
        (0, "changed"),
    ]
    assert collect_rows(empty_manifest.changes_since(old_manifest), "change") == [
        ("removed",)
    ] * len(rows)


def test_amended_manifest_matches_reference_merkle_tree(spark):
    unchanged = [
        *(make_document(n) for n in range(1, 20)),
        make_document(30, None, None),
    ]
    before = [
        *unchanged,
        make_document(40),
        make_document(40),
        make_document(41, "gone"),
        make_document(None),
    ]
    upserts = [
        make_document(0),
        make_document(40, "moved", ""),
        make_document(42, None),
    ]
    removed_ids_df = table(spark, "doc_id long", [(41,), (41,), (None,), (99,), (42,)])
    new_manifest = Manifest.build(make_corpus_df(spark, before)).amended(
        make_corpus_df(spark, upserts), removed_ids_df
    )
    expected = [
        (*entry, entry[3], True)
        for entry in build_manifest_entries(unchanged + upserts)
    ]
    assert_same_rows(
        new_manifest.verify(make_corpus_df(spark, unchanged + upserts)).collect(),
        expected,
    )


def test_amends_from_and_to_empty_manifest(spark, tiny_dir, output_dir):
    empty_df = make_corpus_df(spark, [])
    roots_df = amend_manifest(
        spark, tiny_dir, Manifest.build(empty_df).folder.path, output_dir
    )
    entries = build_manifest_entries(read_rows(tiny_dir))
    assert_same_rows(
        collect_rows(roots_df, "subroot", "root"), {entry[2:4] for entry in entries}
    )
    all_ids_df = table(spark, "doc_id long", [entry[:1] for entry in entries])
    empty_manifest = Manifest(StorageFolder(spark, output_dir)).amended(
        empty_df, all_ids_df
    )
    assert (empty_manifest.root, empty_manifest.rows) == (None, 0)


def test_rejects_manifest_that_does_not_match_trusted_root(spark, tiny_dir, output_dir):
    tampered_doc = make_document(1, text="Other text.")
    Manifest.build(
        make_corpus_df(spark, [tampered_doc]), StorageFolder(spark, output_dir)
    )
    assert (
        Manifest(StorageFolder(spark, output_dir), leaf_of(tampered_doc).upper()).rows
        == 1
    )
    with pytest.raises(ValueError, match="does not have the root"):
        verify_documents(
            spark, tiny_dir, output_dir, trusted_root=leaf_of(make_document(1))
        )
