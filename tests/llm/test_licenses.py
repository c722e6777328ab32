import random
import re

import pytest

from rinkflow.llm.license_templates import NOTICES, LicenseTemplate
from rinkflow.llm.licenses import (
    TemplateAligner,
    find_licenses,
    license_report,
    summarize_licenses,
)
from tests.llm.support import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_prose,
    read_rows,
    collect_rows,
)
from tests.support.comparison import assert_same_rows

BASE_COLUMNS = "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"
LICENSE_NAMES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}


def searched(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    labels_by_offset = {
        offset: label
        for label, name in (
            (label, name.split()) for label, name in LICENSE_NAMES.items()
        )
        for offset in range(len(words))
        if words[offset : offset + len(name)] == name
    }
    first = min(labels_by_offset, default=None)
    last = max(labels_by_offset, default=None)
    return (
        doc_id,
        len(words),
        len(labels_by_offset),
        first,
        last,
        ",".join(sorted(set(labels_by_offset.values()))),
    )


def max_span_similarity(words, template_words):
    """Return the highest longest-common-subsequence similarity of any span to the template."""
    best = 0
    for start in range(len(words)):
        row = [0] * (len(template_words) + 1)
        for length, word in enumerate(words[start:], 1):
            prev_row, row = row, [0]
            for i, template_word in enumerate(template_words):
                row.append(
                    max(prev_row[i] + (word == template_word), prev_row[i + 1], row[-1])
                )
            best = max(best, row[-1] / max(len(template_words), length))
    return best


def test_license_name_detection_matches_reference_on_edge_cases(spark):
    rows = make_edge_case_rows() + [
        (10, "MIT License, mit_license MIT\n-\nLICENSE"),
        (11, "submit license; mit licenses; émit license; general public; mit license"),
        (12, "General Public License apache-license"),
        (12, "General Public License apache-license"),
        (12, "an Apache License"),
        (13, "ends with mit"),
        (14, "license comes first"),
        (None, "the MIT license " * 500),
    ]
    actual = collect_rows(
        summarize_licenses(documents(spark, rows, partitions=1)), *BASE_COLUMNS
    )
    assert_same_rows(actual, [searched(*row) for row in rows])


def test_finds_every_notice_despite_insertions_and_deletions(spark):
    rows = []
    for doc_id, notice in enumerate(NOTICES):
        words = notice.text.split()
        edited_words = [*words[:8], "kindly", "so", *words[8:16], *words[17:]]
        rows.append(
            (
                doc_id,
                f"{generate_prose(30, doc_id)} {' '.join(edited_words)} {generate_prose(30, 'after')}",
            )
        )
    spans = find_licenses(documents(spark, rows), NOTICES).sort("doc_id").collect()
    assert [(span.label, span.start) for span in spans] == [
        (template.label, 30) for template in NOTICES
    ]
    assert all(0.85 < span.similarity < 1 for span in spans)


def test_span_verification_respects_word_order(spark):
    words = [f"w{n}" for n in range(20)]
    reordered = [
        word for offset in (4, 0, 12, 8, 16) for word in words[offset : offset + 4]
    ]
    texts = [
        words * 2,
        reordered,
        words[:14],
        words[:15],
        [*words[:10], "x", "y", *words[10:]],
    ]
    docs_df = documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    spans_df = find_licenses(
        docs_df, [LicenseTemplate("test", " ".join(words), percent=75)]
    )
    assert_same_rows(
        collect_rows(spans_df, "doc_id", "start", "stop", "similarity"),
        [(0, 0, 20, 1.0), (0, 20, 40, 1.0), (3, 0, 15, 0.75), (4, 0, 22, 20 / 22)],
    )


def test_short_runs_between_edits_count_toward_similarity(spark):
    words = [f"w{n}" for n in range(30)]
    texts = [
        ["x" if n in (1, 10, 12, 15, 27) else word for n, word in enumerate(words)],
        ["x" if n in range(2, 21, 3) else word for n, word in enumerate(words)],
        ["x" if n in range(2, 24, 3) else word for n, word in enumerate(words)],
        [*words[:15], *["x"] * 10, *words[15:]],
        # This text shares no word trigram with the template.
        [
            f"{word} x" if n % 5 == 1 else word
            for n, word in enumerate(words)
            if n % 5 < 4
        ],
    ]
    docs_df = documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    spans_df = find_licenses(
        docs_df, [LicenseTemplate("test", " ".join(words), percent=75)]
    )
    assert_same_rows(
        collect_rows(spans_df, "doc_id", "start", "stop", "similarity"),
        [(0, 0, 30, 25 / 30), (1, 0, 30, 23 / 30), (3, 0, 40, 0.75), (4, 0, 30, 0.8)],
    )


def test_edited_notice_similarity_matches_brute_force(spark):
    # Apply synthetic random edits to the notices.
    rng, rows, expected = random.Random(0), [], []
    for doc_id in range(140):
        template_idx = doc_id % len(NOTICES)
        template_words = re.findall("[a-z0-9]+", NOTICES[template_idx].text.lower())
        words = list(template_words)
        for _ in range(rng.randrange(3, 16)):
            offset = rng.randrange(len(words))
            new_word = rng.choice(["other", rng.choice(template_words)])
            words[offset : offset + 1] = rng.choice(
                [[new_word], [new_word, words[offset]], []]
            )
        words = [
            *rng.choices(template_words, k=5),
            *words,
            *rng.choices(template_words, k=5),
        ]
        rows.append((doc_id, " ".join(words)))
        if (similarity := max_span_similarity(words, template_words)) >= 0.75:
            expected.append((doc_id, template_idx, similarity))
    spans_df = find_licenses(documents(spark, rows + rows[:20]), NOTICES)
    assert 0 < len(expected) < len(rows)
    assert_same_rows(
        collect_rows(spans_df, "doc_id", "template", "similarity"), expected
    )


def test_aligner_spans_match_brute_force():
    def find_spans_brute_force(words, template_words, percent):
        candidates, spans = [], []
        for start in range(len(words)):
            row = [0] * (len(template_words) + 1)
            for length, word in enumerate(words[start:], 1):
                prev_row = row
                row = [0]
                max_length = max(len(template_words), length)
                for i, template_word in enumerate(template_words):
                    row.append(
                        max(
                            prev_row[i] + (word == template_word),
                            prev_row[i + 1],
                            row[-1],
                        )
                    )
                if 100 * row[-1] >= percent * max_length:
                    candidates.append((-row[-1] / max_length, length, start))
        for neg_similarity, length, start in sorted(candidates):
            if all(
                span_stop <= start or start + length <= span_start
                for span_start, span_stop, _ in spans
            ):
                spans.append((start, start + length, -neg_similarity))
        return sorted(spans)

    rng = random.Random(0)
    for _ in range(1000):
        template_words = rng.choices("abcd", k=rng.randint(1, 8))
        words, percent = rng.choices("abcdx", k=rng.randrange(30)), rng.choice(
            [50, 75, 100]
        )
        assert TemplateAligner(template_words, percent).spans(
            words
        ) == find_spans_brute_force(words, template_words, percent)


def test_merges_additional_labels_with_base_labels(spark):
    rows = [(1, "MIT License. All rights reserved. CC BY-NC 4.0"), (2, "nothing")]
    actual = collect_rows(
        summarize_licenses(documents(spark, rows)), "base_labels", "labels", "score"
    )
    assert sorted(actual) == [
        ("", "", 0.0),
        ("mit", "all-rights-reserved,cc-by-nc,mit", 1.0),
    ]


def test_report_matches_reference(spark, small_dir):
    expected = [searched(doc["doc_id"], doc["text"]) for doc in read_rows(small_dir)]
    assert_same_rows(
        collect_rows(license_report(spark, small_dir), *BASE_COLUMNS), expected
    )


def test_empty_inputs(spark):
    assert summarize_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="templates"):
        find_licenses(documents(spark, []), [LicenseTemplate("blank", "...")])
