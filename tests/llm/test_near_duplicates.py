import random
from itertools import combinations

import numpy as np
import pytest

from rinkflow.llm import near_duplicates
from rinkflow.llm.arrays import RaggedArray
from rinkflow.llm.minhash import Banding
from rinkflow.llm.near_duplicates import cluster_near_duplicates, near_duplicate_report
from tests.llm.support import (
    assert_matches_sql_definition,
    documents,
    apply_random_edits,
    lower_ascii,
    make_edge_case_rows,
    generate_prose,
    collect_rows,
    split_words,
)
from tests.support.comparison import assert_same_rows

RESULT_COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def brute_force_near_duplicates(rows, shingle_size, threshold_percent):
    shingles, components = {}, {doc_id: doc_id for doc_id, _ in rows}
    for doc_id, text in rows:
        words = split_words(lower_ascii(text))
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if a and 100 * len(a & b) >= threshold_percent * len(a | b):
            min_id, max_id = sorted([components[id_a], components[id_b]])
            components = {
                doc_id: min_id if component == max_id else component
                for doc_id, component in components.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component, doc_id == component)
        for doc_id, component in components.items()
    ]


def test_clusters_match_brute_force_when_groups_span_many_blocks(spark):
    base = generate_prose(110, "base")
    boilerplate = generate_prose(70, "boilerplate")
    texts = [apply_random_edits(base, 1 + seed % 4, seed) for seed in range(150)] + [
        base.upper()
    ] * 20
    texts += [
        f"{boilerplate} {generate_prose(4 + seed % 30, seed)}" for seed in range(100)
    ]
    chain_words = generate_prose(400, "chain").split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += ["a b", "A\tB", "a b c", "É", "é", "", ""]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    clusters_df = cluster_near_duplicates(documents(spark, rows), 4, 80, block_nodes=8)
    assert_same_rows(
        collect_rows(clusters_df, *RESULT_COLUMNS),
        brute_force_near_duplicates(rows, 4, 80),
    )


def make_templated_pages(n_pages, pool_size):
    """Generate pages with a long shared header and eight short blocks sampled from a pool."""
    rng = random.Random(0)
    blocks = [generate_prose(12, seed) for seed in range(pool_size)]
    header = generate_prose(200, "header")
    return [(n, " ".join([header, *rng.choices(blocks, k=8)])) for n in range(n_pages)]


@pytest.mark.parametrize("pool", [14, 18])
def test_templated_page_clusters_match_brute_force(spark, pool):
    rows = make_templated_pages(300, pool)
    clusters_df = cluster_near_duplicates(documents(spark, rows), 4, 80, block_nodes=16)
    expected = brute_force_near_duplicates(rows, 4, 80)
    assert 1 < sum(is_kept for *_, is_kept in expected) < len(rows)
    assert_same_rows(collect_rows(clusters_df, *RESULT_COLUMNS), expected)


def test_second_pass_shuffles_few_shingle_sets_for_templated_pages(spark, monkeypatch):
    original_verify = near_duplicates._verified_links
    shingle_set_counts = []

    def count_and_verify(tiles_df, percent):
        shingle_set_counts.append(tiles_df.count())
        return original_verify(tiles_df, percent)

    monkeypatch.setattr(near_duplicates, "_verified_links", count_and_verify)
    cluster_near_duplicates(documents(spark, make_templated_pages(4000, 60)), 4, 80)
    assert shingle_set_counts[1] < 4000 <= shingle_set_counts[0]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = generate_prose(104, "edge").split()
    # These have 100, 80 and 79 five-word shingles. Documents 10 and 11 are exactly at the
    # similarity threshold; document 12 is below it for both.
    boundary_rows = [
        (10, " ".join(words)),
        (11, " ".join(words[:84])),
        (12, " ".join(words[21:])),
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, make_edge_case_rows() + boundary_rows)
    )
    singletons = [
        (doc_id, doc_id, True)
        for doc_id in (1, 2, 3, 4, 6, 6, 12, -(2**63), 2**63 - 1, None)
    ]
    clustered = [
        (5, 5, True),
        (5, 5, True),
        (None, 5, False),
        (10, 10, True),
        (11, 10, False),
    ]
    assert_same_rows(
        collect_rows(clusters_df, "doc_id", "component_id", "kept"),
        singletons + clustered,
    )


@pytest.mark.parametrize("shared, expected", [(80, 1.0), (30, 0.126), (5, 0.0)])
def test_banding_candidate_rate_matches_theoretical_probability(shared, expected):
    banding = Banding.for_similarity(0.8, 2.5e-5)
    union = np.random.default_rng(0).integers(2**64, size=(3000, 100), dtype=np.uint64)
    set_size = shared + (100 - shared) // 2
    left_keys, right_keys = (
        banding.half_keys(RaggedArray(sets.ravel(), set_size * np.arange(3001)))
        for sets in (union[:, :set_size], union[:, -set_size:])
    )
    is_candidate = (
        (left_keys == right_keys)
        .reshape(3000, 2, banding.halves)
        .any(axis=2)
        .all(axis=1)
    )
    assert banding.halves == 16
    assert is_candidate.mean() == pytest.approx(
        expected, abs=0.02 if 0 < expected < 1 else 0
    )


def test_report_matches_sql_definition(spark, small_dir):
    assert_matches_sql_definition(near_duplicate_report, spark, small_dir)


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
