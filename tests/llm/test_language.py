import math
import random
import zlib
from itertools import combinations, product
from statistics import fmean

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from rinkflow.llm.corpus import read_corpus
from rinkflow.llm.language import (
    NUM_HASH_BINS,
    LANGUAGE_PENALTY,
    document_languages,
    identify_languages,
    train_language_model,
)
from tests.llm.support import documents, make_edge_case_rows, read_rows, collect_rows

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ka lo mi ter un", "bb": "sch ö ver ung ka", "cc": "да не то ми"}


def speech(lang, n_words, seed=0):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(lang, speech(lang, 300, seed)) for lang in SYLLABLES for seed in (1, 2, 2)]
    rows += [(None, speech("aa", 50)), ("dd", None), ("ee", "1234")]
    return train_language_model(spark.createDataFrame(rows, "lang string, text string"))


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ["aa", "bb", "cc"]


def test_detects_languages_and_shares_in_multilingual_documents(spark, model):
    doc_word_counts = [
        {"aa": 300},
        {"bb": 200, "aa": 80},
        {"cc": 200, "aa": 150, "bb": 50},
        {"cc": 1},
    ]
    doc_segments = [
        {lang: speech(lang, n) for lang, n in counts.items()}
        for counts in doc_word_counts
    ]
    docs_df = documents(
        spark,
        [(n, " ".join(segments.values())) for n, segments in enumerate(doc_segments)],
    )
    for row, segments in zip(
        identify_languages(docs_df, model).sort("doc_id").collect(), doc_segments
    ):
        sizes = {lang: len(text.encode()) for lang, text in segments.items()}
        shares = {lang: size / sum(sizes.values()) for lang, size in sizes.items()}
        assert row.lang_pred == next(iter(segments))
        assert dict(row.languages) == pytest.approx(shares, abs=0.03)


def brute_force_language_shares(likelihoods, penalty):
    """Fit every language subset by expectation-maximization and return the best fit's shares."""
    segments, fits = likelihoods.T.tolist(), []
    languages = range(len(likelihoods))
    for subset in (
        combo for size in languages for combo in combinations(languages, size + 1)
    ):
        shares = dict.fromkeys(subset, 1 / len(subset))
        for _ in range(200):
            evidence = [
                sum(shares[lang] * segment[lang] for lang in subset)
                for segment in segments
            ]
            shares = {
                lang: fmean(
                    share * segment[lang] / total
                    for segment, total in zip(segments, evidence)
                )
                for lang, share in shares.items()
            }
        cost = penalty * (len(subset) - 1) * math.log(1 + len(segments))
        fits.append((sum(map(math.log, evidence)) - cost, shares))
    return max(fits, key=lambda fit: fit[0])[1]


def test_language_selection_matches_brute_force(spark, model):
    doc_word_counts = product([0, 2, 9, 40], [0, 3, 25], [1, 6, 30])
    texts = [" ".join(map(speech, SYLLABLES, counts)) for counts in doc_word_counts]
    predictions_df = identify_languages(documents(spark, list(enumerate(texts))), model)
    for row in predictions_df.collect():
        likelihoods, _ = model.likelihoods(pa.array([texts[row.doc_id]]))
        shares = {
            model.languages[i]: share
            for i, share in brute_force_language_shares(
                likelihoods, LANGUAGE_PENALTY
            ).items()
        }
        assert dict(row.languages) == pytest.approx(shares, abs=0.01)


def test_bin_count_is_independent_of_language_count(spark):
    labelled_df = spark.range(257).selectExpr("string(id) AS lang", "'word' AS text")
    assert train_language_model(labelled_df.limit(130)).log_probabilities.shape == (
        130,
        NUM_HASH_BINS,
    )
    with pytest.raises(ValueError, match="fewer bins"):
        train_language_model(labelled_df)
    assert train_language_model(labelled_df, bins=1024).log_probabilities.shape == (
        257,
        1024,
    )


def test_high_penalty_selects_single_language(spark, model):
    docs_df = documents(spark, [(1, f"{speech('aa', 200)} {speech('bb', 20)}")])
    assert identify_languages(docs_df, model, penalty=1000).first().languages == [
        ("aa", 1.0)
    ]


def test_handles_edge_case_rows(spark, model):
    predictions = identify_languages(
        documents(spark, [*make_edge_case_rows(), (7, "12 € 34!")]), model
    ).collect()
    assert len(predictions) == len(make_edge_case_rows()) + 1
    assert all(0 <= row.score <= 1 for row in predictions)
    undetermined = {
        row.doc_id: (row.score, row.languages)
        for row in predictions
        if row.lang_pred == "und"
    }
    assert undetermined == dict.fromkeys([1, 2, 3, 7, None], (0, []))
    assert len({row.score for row in predictions if row.doc_id == 5}) == 1


def test_predicts_undetermined_without_training_data(spark):
    empty_df = documents(spark, []).withColumn("lang", lit("aa"))
    empty_model = train_language_model(empty_df)
    assert identify_languages(empty_df, empty_model).collect() == []
    assert (
        identify_languages(documents(spark, [(1, "word")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, small_dir):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in read_rows(small_dir)}
    predictions = document_languages(spark, small_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(true_labels) and sum(is_correct) >= 0.98 * len(
        is_correct
    )


def test_held_out_labels_do_not_affect_predictions(spark, tiny_dir, tmp_path):
    corrupted_lang = expr("IF(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    relabelled_df = read_corpus(spark, tiny_dir).withColumn("lang", corrupted_lang)
    relabelled_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    original_predictions, relabelled_predictions = (
        sorted(
            collect_rows(
                document_languages(spark, data_dir), "doc_id", "lang_pred", "score"
            )
        )
        for data_dir in (tiny_dir, str(tmp_path))
    )
    assert original_predictions == relabelled_predictions
