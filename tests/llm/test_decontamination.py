import numpy as np
import pyarrow as pa
import pytest

from rinkflow.llm.cgk import ItemIndex, MatchTolerance, find_closest_span
from rinkflow.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from rinkflow.llm.seeds import MIN_CELLS, Seeds, SeedBloomFilter, compute_seed_masks
from rinkflow.llm.words import STRIP_PUNCTUATION_TABLE, WordSpans
from tests.llm.support import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_prose,
    read_rows,
    collect_rows,
)
from tests.support.comparison import assert_same_rows


def hash_words(texts):
    return WordSpans(pa.array(texts), STRIP_PUNCTUATION_TABLE).hashes()


def min_edit_distance(item, words):
    """Return the minimum edit distance from an item to any word span, using dynamic programming."""
    row = [0] * (len(words) + 1)
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(prev_row[i] + (word != item_word), prev_row[i + 1] + 1, row[-1] + 1)
            )
    return min(row)


def make_benchmark_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("lengths", [range(7, 20), range(20, 64), range(64, 300, 9)])
def test_recall_meets_target_at_max_edit_distance(lengths):
    items = [generate_prose(lengths[n % len(lengths)], n) for n in range(400)]
    copies = [
        apply_random_edits(item, len(item.split()) * 15 // 100, n)
        for n, item in enumerate(items)
    ]
    texts = [
        f"{generate_prose(n % 3 * 20, 'a')} {copy} {generate_prose(n % 2, 'b')}"
        for n, copy in enumerate(copies)
    ]
    matches = ItemIndex(hash_words(items), MatchTolerance(15, 0.95)).search(
        hash_words(texts)
    )
    assert all(text_idx == item_idx for text_idx, item_idx, *_ in matches)
    assert len(matches) >= 0.95 * len(items)
    for text_idx, item_idx, edits, _, _ in matches[:40]:
        assert edits == min_edit_distance(
            items[item_idx].split(), texts[text_idx].split()
        )


def test_finds_very_long_items_at_max_edit_distance():
    items = [generate_prose(length, length) for length in range(500, 3000, 125)]
    texts = [
        apply_random_edits(item, len(item.split()) * 15 // 100, n)
        for n, item in enumerate(items)
    ]
    matches = ItemIndex(hash_words(items), MatchTolerance()).search(hash_words(texts))
    assert [match[:2] for match in matches] == [(n, n) for n in range(len(items))]


@pytest.mark.parametrize("percent", [0, 15, 25])
def test_bloom_filter_retains_full_matches_and_prunes_most_text(percent):
    items = [
        generate_prose(1 + n % 90, n).replace("the", f"item{n}") for n in range(600)
    ]
    copies = [
        apply_random_edits(item, len(item.split()) * percent // 100, n)
        for n, item in enumerate(items)
    ]
    seeds = Seeds.of(hash_words(items), MatchTolerance(percent))
    cells = np.zeros(MIN_CELLS, np.uint64)
    np.bitwise_or.at(
        cells, seeds.code % MIN_CELLS, compute_seed_masks(seeds.code, seeds.reach)
    )
    reaches_by_length = {
        n: np.unique(seeds.reach[seeds.length == n]) for n in set(seeds.length.tolist())
    }
    filler = " ".join(map("other{}".format, range(1000)))
    texts = hash_words([f"{filler} {copy} {filler}" for copy in copies])
    starts, stops, _ = SeedBloomFilter(cells, reaches_by_length).passages(texts)
    passage_indices = np.searchsorted(starts, texts.starts + 1000, side="right") - 1
    assert (stops[passage_indices] >= texts.bounds[1:] - 1000).all()
    assert (stops - starts).sum() < 0.15 * len(texts.values)


def test_matches_agree_with_brute_force_edit_distance(spark):
    items = [generate_prose(length, length) for length in range(3, 75, 4)]
    items += [
        f"{generate_prose(20, 'template')} {generate_prose(6, n)}" for n in range(4)
    ]
    rows = []
    for n in range(110):
        item = items[n % len(items)]
        copy = apply_random_edits(item, len(item.split()) * (n % 5 * 6) // 100, n)
        rows.append(
            (
                n,
                f"{generate_prose(n % 4 * 15, -n)} {copy} {generate_prose(n % 3 * 15, n + 0.5)}",
            )
        )
    expected = {
        (doc_id, item_id, edits)
        for doc_id, text in rows
        for item_id, item in enumerate(map(str.split, items))
        if (edits := min_edit_distance(item, text.split())) <= len(item) * 15 // 100
    }
    matches_df = find_benchmark_matches(
        documents(spark, rows),
        make_benchmark_df(spark, list(enumerate(items))),
        block_bytes=1000,
        lane_words=300,
    )
    actual = set(collect_rows(matches_df, "doc_id", "item_id", "edits"))
    assert {match for match in expected if match[2] == 0} <= actual <= expected
    assert len(expected) > 60 and len(actual) >= 0.95 * len(expected)


def test_corpus_is_scanned_once_for_large_benchmark(spark):
    words_expr = "transform(sequence(1, 40), n -> hex(xxhash64(id, n)))"
    benchmark_df = spark.range(5000).selectExpr(
        "id AS item_id", f"array_join({words_expr}, ' ') AS text"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = benchmark_df.filter("item_id % 100 = 0").selectExpr(
        "item_id AS doc_id", "text"
    )
    matches_df = find_benchmark_matches(
        docs_df.mapInArrow(count_rows_read, docs_df.schema), benchmark_df
    )
    assert_same_rows(
        collect_rows(matches_df, "doc_id", "item_id"),
        [(n, n) for n in range(0, 5000, 100)],
    )
    assert rows_read.value == 50


@pytest.mark.parametrize("seed", range(20))
def test_closest_span_minimizes_edit_distance(seed):
    rng = np.random.default_rng(seed)
    item = rng.integers(3, size=8)
    words = rng.integers(3, size=seed)
    edits, start, stop = find_closest_span(item, words)
    assert (
        edits
        == min_edit_distance(item, words)
        == min_edit_distance(item, words[start:stop])
    )


def test_reports_only_matches_within_tolerance_across_blocks(spark):
    item = generate_prose(40, "item")
    other_item = generate_prose(20, "other")
    words = item.split()

    def substitute_words(count):
        return " ".join(words[:10] + ["changed"] * count + words[10 + count :])

    rows = [
        (1, f"{generate_prose(7, 1)} {item.replace('the', 'THE,')} {item}"),
        (2, substitute_words(6)),
        (3, substitute_words(7)),
        (4, " ".join(words[:20])),
        (5, " ".join(words[20:])),
        (6, f"{other_item}. {item}"),
    ]
    benchmark_df = make_benchmark_df(spark, [(10, item), (11, other_item)])
    matches_df = find_benchmark_matches(
        documents(spark, rows, partitions=1), benchmark_df, block_bytes=150
    )
    assert_same_rows(
        collect_rows(matches_df, "doc_id", "item_id", "edits", "first_word", "n_words"),
        [(1, 10, 0, 7, 40), (2, 10, 6, 0, 40), (6, 11, 0, 0, 20), (6, 10, 0, 20, 40)],
    )


def test_matching_is_case_insensitive_for_non_ascii_text(spark):
    # Synthetic benchmark items.
    items = [
        "où l'élève a déjà été reçu après la fête",
        "el niño pequeño comió más piña allí",
        "die große straße führt über süße wiesen",
        "ΠΟΙΟΣ ΔΡΌΜΟΣ ΠΆΕΙ ΠΡΟΣ ΤΟΥΣ ΛΌΦΟΥΣ",
    ]
    rows = [
        (n, f"İki Maße: {item.swapcase()} {generate_prose(9, n)}")
        for n, item in enumerate(items)
    ]
    matches_df = find_benchmark_matches(
        documents(spark, rows), make_benchmark_df(spark, list(enumerate(items)))
    )
    assert_same_rows(
        collect_rows(matches_df, "doc_id", "item_id", "edits", "first_word", "n_words"),
        [(0, 0, 0, 2, 10), (1, 1, 0, 2, 7), (2, 2, 0, 2, 7), (3, 3, 0, 2, 6)],
    )


def test_invalid_utf8_does_not_prevent_match(spark):
    item = generate_prose(20, "item")
    # Prepend a synthetic word containing invalid UTF-8.
    docs_df = documents(spark, [(1, item)]).selectExpr(
        "doc_id", "string(X'FFC320') || text AS text"
    )
    matches_df = find_benchmark_matches(docs_df, make_benchmark_df(spark, [(10, item)]))
    assert collect_rows(matches_df, "doc_id", "edits", "first_word") == [(1, 0, 1)]


def test_short_items_require_exact_match(spark):
    # Synthetic benchmark items.
    long_item = generate_prose(20, "item")
    short_items = [
        (10, "Who scored it first?"),
        (11, "who scored it first"),
        (12, "icing"),
        (13, "?"),
    ]
    benchmark_df = make_benchmark_df(spark, [*short_items, (14, long_item)])
    rows = [
        (1, "WHO scored it first"),
        (2, "an icing call and another icing"),
        (3, "ask who scored"),
        (4, "it first and who scored it last"),
        (5, f"icing {long_item}"),
        (6, None),
    ]
    docs_df = documents(spark, rows, partitions=1)
    contaminated_df = flag_contaminated(docs_df, benchmark_df).filter("contaminated")
    assert_same_rows(
        collect_rows(contaminated_df, "doc_id", "n_items"), [(1, 2), (2, 1), (5, 2)]
    )
    assert_same_rows(
        collect_rows(drop_contaminated(docs_df, benchmark_df), "doc_id"),
        [(3,), (4,), (6,)],
    )

    flagged_df = flag_contaminated(docs_df, benchmark_df, spare_incidental=True)
    assert_same_rows(
        collect_rows(
            flagged_df.filter("contaminated"),
            "doc_id",
            "n_items",
            "item_id",
            "first_word",
        ),
        [(1, 2, 10, 0), (5, 1, 14, 1)],
    )
    short_item_counts = dict(collect_rows(flagged_df, "doc_id", "n_short_items"))
    assert short_item_counts == {1: 2, 2: 1, 3: 0, 4: 0, 5: 1, 6: 0}
    decontaminated_df = drop_contaminated(docs_df, benchmark_df, spare_incidental=True)
    assert_same_rows(
        collect_rows(decontaminated_df, "doc_id"), [(2,), (3,), (4,), (6,)]
    )


def test_handles_edge_cases_in_corpus_and_benchmark(spark):
    suffix = " ".join(generate_prose(150_000, "long").split()[-30:])
    items = [
        (None, generate_prose(30, "twice")),
        (1, suffix),
        (1, suffix),
        (2, None),
        (3, ""),
        (4, "the"),
    ]
    docs_df = documents(spark, make_edge_case_rows())
    items = make_benchmark_df(spark, items)
    assert_same_rows(
        collect_rows(
            flag_contaminated(docs_df, items).filter("contaminated"),
            "doc_id",
            "n_items",
        ),
        [(5, 2), (5, 2), (None, 2), (-(2**63), 2), (6, 1), (6, 1)],
    )
    flagged_df = flag_contaminated(docs_df, items, spare_incidental=True)
    assert flagged_df.count() == len(make_edge_case_rows())
    assert_same_rows(
        collect_rows(
            flagged_df.filter("contaminated"),
            "doc_id",
            "n_items",
            "item_id",
            "first_word",
        ),
        [
            (5, 1, None, 0),
            (5, 1, None, 0),
            (None, 1, None, 0),
            (-(2**63), 1, 1, 149_970),
        ],
    )


def test_empty_tables(spark):
    rows = [(1, generate_prose(30, 1))]
    assert (
        flag_contaminated(
            documents(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        not flag_contaminated(documents(spark, rows), make_benchmark_df(spark, []))
        .first()
        .contaminated
    )


def test_report_finds_every_verbatim_item(spark, small_dir):
    items = [item["text"] for item in read_rows(small_dir, "benchmark")]
    docs = read_rows(small_dir)
    expected = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    report = contamination_report(spark, small_dir).collect()
    assert len(report) == len(docs)
    assert expected and {row.doc_id for row in report if row.contaminated} == expected
