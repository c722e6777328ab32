import random
from collections import defaultdict

import pytest

from rinkflow.folders import ScratchStore
from rinkflow.llm.line_dedup import (
    LineDedupRule,
    apply_bitmaps,
    common_lines_report,
    drop_common_lines,
    build_keep_bitmaps,
)
from tests.llm.support import (
    CLASHING_COLUMNS,
    assert_matches_sql_definition,
    documents,
    lower_ascii,
    make_edge_case_rows,
    collect_rows,
)
from tests.support.comparison import assert_same_rows

FOOTER = "All rights to this made-up page are kept"
RESULT_COLUMNS = "doc_id", "n_lines", "n_dropped", "kept_text"


def reference_line_dedup(rows, min_chars, min_documents, select_owner):
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in map(normalize, text.split("\n")):
            if len(line) >= min_chars:
                doc_ids_by_line[line].add(doc_id)
    owner_by_line = {
        line: select_owner(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = text.split("\n")
        kept_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


@pytest.mark.parametrize("keeper, lane_lines", [(max, 1024), (max, 2), (min, 20)])
def test_result_is_independent_of_line_partitioning(spark, keeper, lane_lines):
    rng = random.Random(lane_lines)
    line_pool = [f"{pad}Line {n}{pad}" for n in range(300) for pad in ("", " \t", "\r")]
    line_pool += ["", "line 1", "LINE 1", "Été 1", "été 1"]
    weights = [1 / (1 + n // 3) for n in range(900)] + [1] * 5
    sizes = [1, 63, 64, 65, 128, 400, *range(1, 40)]
    rows = [
        (n, "\n".join(rng.choices(line_pool, weights, k=size)))
        for n, size in enumerate(sizes)
    ]
    rows += [(100 + n, "\n".join(["in four documents"] * 90)) for n in range(4)]
    rows.append(
        (99, "\n".join(["Line 0", *map("own {}".format, range(300)), "Line 1", "own"]))
    )
    docs_df = documents(spark, rows)
    bitmaps_df = build_keep_bitmaps(
        docs_df, LineDedupRule(5, 5, keep_last=keeper is max), lane_lines
    )
    assert_same_rows(
        collect_rows(apply_bitmaps(docs_df, bitmaps_df), *RESULT_COLUMNS),
        reference_line_dedup(rows, 5, 5, keeper),
    )


def test_keeps_only_first_occurrence_when_configured(spark):
    rows = [
        (1, "a\nb\n" + "A\n" * 50),
        (1, "a\nb\n" + "A\n" * 50),
        (2, "c\nb\nc\na"),
        (3, None),
    ]
    docs_df = documents(spark, rows)
    bitmaps_df = build_keep_bitmaps(
        docs_df, LineDedupRule(1, 1, keep_last=False, keep_copies=False), lane_lines=4
    )
    actual = collect_rows(apply_bitmaps(docs_df, bitmaps_df), "doc_id", "kept_text")
    assert_same_rows(actual, [(1, "a\nb\n"), (1, "a\nb\n"), (2, "c"), (3, None)])


def test_sparse_bitmap_stores_only_words_with_dropped_lines(spark):
    text = "\n".join([*["short"] * 200, FOOTER, "é" * 39, "é" * 40, *["short"] * 200])
    bitmaps_df = build_keep_bitmaps(documents(spark, [(n, text) for n in range(5)]))
    assert_same_rows(
        collect_rows(bitmaps_df, "doc_key", "keep"),
        [(n, [(3, ~0b101_0000_0000)]) for n in range(4)],
    )


def test_handles_edge_case_rows(spark):
    footer_rows = [
        (7, f"a\n{FOOTER}"),
        (7, f"a\n{FOOTER}"),
        (8, FOOTER),
        (9, FOOTER),
        (10, FOOTER),
    ]
    unchanged_df = drop_common_lines(
        documents(spark, make_edge_case_rows() + footer_rows)
    )
    assert_same_rows(
        collect_rows(unchanged_df, "doc_id", "text"),
        make_edge_case_rows() + footer_rows,
    )

    docs_df = documents(spark, [*footer_rows, (None, FOOTER)])
    deduplicated_df = drop_common_lines(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(7, "a"), (7, "a"), (8, ""), (9, ""), (10, ""), (None, FOOTER)]
    assert_same_rows(
        deduplicated_df.collect(),
        [(*row, *["extra"] * len(CLASHING_COLUMNS)) for row in expected],
    )


def test_plans_range_partition_hashes_and_have_no_python_udfs(spark, monkeypatch):
    plans, original_save = [], ScratchStore.save

    def capture_plan_and_save(scratch, name, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_save(scratch, name, df)

    monkeypatch.setattr(ScratchStore, "save", capture_plan_and_save)
    ScratchStore(spark, "test").save(
        "kept", drop_common_lines(documents(spark, [(1, FOOTER)]))
    )
    assert "rangepartitioning(high" in "".join(plans)
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "InArrow", "InPandas")
    )


def test_report_matches_sql_definition(spark, small_dir):
    assert_matches_sql_definition(common_lines_report, spark, small_dir)


def test_empty_table(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []
