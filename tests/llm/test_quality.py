import random
import re
from collections import Counter

import pytest

from rinkflow.llm.quality import (
    QualityRule,
    assess_quality,
    drop_low_quality,
    quality_report,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_prose,
    read_rows,
    collect_rows,
    split_words,
)
from tests.support.comparison import assert_same_rows

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_reference_on_edge_cases_and_random_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "\n", "a\r\n", "<é> "]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(7, 120)
    ]
    actual = collect_rows(
        assess_quality(documents(spark, rows)), "doc_id", *BASE_COLUMNS
    )
    assert_same_rows(
        actual, [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows]
    )


def test_each_rule_rejects_text_that_violates_it(spark):
    # Derive each synthetic low-quality sample from the same clean text.
    clean_text = generate_prose(96, 1)
    words = clean_text.split()
    lines = clean_text.split("\n")
    texts_by_rule = {
        "word_length": " ".join(word if len(word) < 4 else word * 3 for word in words),
        "symbols": " ".join(word if len(word) < 4 else f"{word}#" for word in words),
        "exclamations": " ".join(
            word if len(word) < 4 else f"{word}!" for word in words
        ),
        "stop_words": " ".join(word for word in words if len(word) > 3),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "repeated_lines": "\nmenu\nmenu\n".join(lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "...\n".join(lines),
    }
    rows = list(enumerate([*texts_by_rule.values(), clean_text]))
    actual = collect_rows(
        assess_quality(documents(spark, rows)).sort("doc_id"), "failed_rules", "kept"
    )
    assert actual == [([name], False) for name in texts_by_rule] + [([], True)]


@pytest.mark.parametrize(
    "rules, kept",
    [([], [20, 21, 22]), ([QualityRule("long", "n_words", at_most=21)], [20, 21])],
)
def test_bounds_are_inclusive_and_base_rule_always_applies(spark, rules, kept):
    docs_df = documents(spark, [(n, generate_prose(n, n)) for n in range(19, 23)])
    assert (
        sorted(row.doc_id for row in drop_low_quality(docs_df, rules).collect()) == kept
    )


def test_report_matches_quality_labels(spark, small_dir):
    report = {row.doc_id: row for row in quality_report(spark, small_dir).collect()}
    for doc in read_rows(small_dir):
        assert tuple(
            report[doc["doc_id"]][name] for name in BASE_COLUMNS
        ) == reference_quality_metrics(doc["text"])
    for label in read_rows(small_dir, "labels"):
        report_row = report[label["doc_id"]]
        assert report_row.base_failed or report_row.kept == bool(label["quality"])


def test_plan_has_no_shuffle_or_python_udfs(spark, small_dir):
    plan = (
        quality_report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)


def test_empty_table(spark):
    assert assess_quality(documents(spark, [])).collect() == []


def test_report_accepts_custom_stop_words(spark, output_dir):
    # Synthetic Russian-like text.
    text = " ".join(f"и слово{n} дело{n}" for n in range(10))
    documents(spark, [(1, text)]).write.parquet(f"{output_dir}/documents.parquet")
    assert quality_report(spark, output_dir).first().failed_rules == "stop_words"
    assert quality_report(spark, output_dir, stop_words=["и", "в"]).first().kept
