"""Threshold-based quality rules, compiled into a single projection of built-in functions.

No shuffles or UDFs are used, so the cost is one scan regardless of corpus size.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from rinkflow.llm.corpus import WORDS_EXPR, corpus_job, read_corpus

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by this are at from have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par pas sur au avec
    el y los se del las por no con una su es para lo al
""".split()


@dataclass(frozen=True)
class QualityRule:
    """A rule requiring the ratio of two document metrics to lie within inclusive bounds.

    A zero denominator passes. If `per` is not set, the bounds apply to the raw count.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float = 0
    at_most: float = float("inf")

    def is_broken(self, metrics: Column) -> Column:
        ratio = try_divide(
            metrics[self.count], metrics[self.per] if self.per else lit(1)
        )
        return ~coalesce(ratio.between(self.at_least, self.at_most), lit(True))


DEFAULT_RULES = (
    QualityRule("word_length", "word_chars", per="n_words", at_least=2.5, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("exclamations", "n_exclamations", per="n_words", at_most=0.3),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("stuttering", "n_stutters", per="n_words", at_most=0.3),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, text metrics, `base_failed`, `failed_rules` and `kept` flag.

    Regardless of `rules`, a text fails if it has fewer than 20 words or if repeated 8-grams cover
    more than 30% of its words. Null and empty texts have zero counts and therefore fail.
    Rows are evaluated independently, so null IDs and duplicate rows do not affect the result.
    """
    return docs.select("doc_id", inline(array(_build_quality_expr(rules, stop_words))))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass `assess_quality`, unchanged."""
    return docs.filter(_build_quality_expr(rules, stop_words)["kept"])


def _build_quality_expr(
    rules: Sequence[QualityRule], stop_words: Sequence[str]
) -> Column:
    """Build a single expression for the full quality assessment of the `text` column."""

    def build_metrics(parsed: Column) -> Column:
        metrics = _compute_text_metrics(
            parsed["text"], parsed["words"], parsed["lines"], stop_words
        )
        return struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    def evaluate_rules(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        too_repetitive = 100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        base_failed = (n_words < MIN_WORDS) | too_repetitive
        rule_names = array(
            *(when(rule.is_broken(metrics), rule.name) for rule in rules)
        )
        failed_rules = array_compact(rule_names.cast("array<string>"))
        return (
            metrics.withField("base_failed", base_failed)
            .withField("failed_rules", failed_rules)
            .withField("kept", ~base_failed & (size(failed_rules) == 0))
        )

    text = coalesce(col("text"), lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parsed = struct(
        text.alias("text"), expr(WORDS_EXPR).alias("words"), lines.alias("lines")
    )
    return _bind_once(_bind_once(parsed, build_metrics), evaluate_rules)


def _compute_text_metrics(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Mapping[str, Column]:
    """Return the metrics that rules can reference. Line counts exclude blank lines."""

    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    case_funcs = str.lower, str.capitalize, str.upper
    stop_word_variants = sorted(
        {case_func(word) for word in stop_words for case_func in case_funcs}
    )
    return {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_exclamations": regexp_count(text, lit("!")),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(*stop_word_variants))
        ),
        "n_stutters": size(
            F.filter(words, lambda word, pos: word == get(words, pos - 1))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)\s*$"),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once in the text.

    Identical windows have equal hashes, so windows are only compared in texts with duplicate hashes.
    """

    def hash_window(pos: Column) -> Column:
        return xxhash64(*(words[pos + offset] for offset in range(0, REPEAT_WINDOW, 2)))

    def build_window(pos: Column) -> Column:
        text = concat_ws(" ", F.slice(words, pos + 1, REPEAT_WINDOW))
        return struct(text.alias("text"), pos.alias("at"))

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_repeated(window: Column, index: Column) -> Column:
            prev_window = get(sorted_windows, index - 1)
            next_window = get(sorted_windows, index + 1)
            return (window["text"] == prev_window["text"]) | (
                window["text"] == next_window["text"]
            )

        return sort_array(F.filter(sorted_windows, is_repeated)["at"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda pos, index: least(pos - get(starts, index - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    n_windows = size(words) - REPEAT_WINDOW + 1
    positions = sequence(lit(0), n_windows - 1)
    may_repeat = (n_windows > 1) & (
        size(array_distinct(transform(positions, hash_window))) < n_windows
    )
    starts = _bind_once(
        sort_array(transform(positions, build_window)), find_repeated_starts
    )
    return when(may_repeat, _bind_once(starts, count_covered_words)).otherwise(0)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if it is used repeatedly or in a loop."""
    return transform(array(value), func)[0]


@corpus_job
def quality_report(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Report each document's metrics, its failed rules and whether it is kept for training.

    The default `stop_words` cover English, German, French and Spanish. Other languages require a
    custom list.
    """
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assess_quality(
        read_corpus(spark, data_dir), stop_words=stop_words
    ).selectExpr(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules"
    )
