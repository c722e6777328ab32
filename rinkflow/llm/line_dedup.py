"""Remove lines shared by many documents, such as footers, using only built-in Spark functions.

Each long line is reduced to a 128-bit hash, its document key and its position. These rows are range
partitioned by hash and sorted by document and position, so a single pass sees each line's first
occurrence before its duplicates. The result is a compressed bitmap per document rather than text.

A line that is frequent enough to cause skew is salted. The line's first few documents are
replicated to every salt, so the result is the same as it would be without salting.
"""

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from rinkflow.llm.corpus import (
    DOC_KEY_COLUMNS,
    StagingStore,
    corpus_job,
    keyed,
    read_corpus,
)
from rinkflow.operators.reshape import aggregate

# Target number of lines per salt. Exceeded if more than `MAX_SALTS` salts would be needed.
LINES_PER_SALT = 1024
MAX_SALTS = 1 << 16
SAMPLES_PER_SALT = 16

_HASH_COLUMNS = ["high", "low"]
_LINES_EXPR = r"split(coalesce(text, ''), '\n')"
_STRIPPED_EXPR = r"btrim(line, ' \t\n\u000B\u000C\r')"
# `lower` is much faster, but on non-ASCII text it would change characters other than A to Z.
_LOWERCASE_EXPR = f"""IF(chars = octet_length(stripped), lower(stripped),
    translate(stripped, '{string.ascii_uppercase}', '{string.ascii_lowercase}'))"""


@dataclass(frozen=True)
class LineDedupRule:
    """Settings that define which lines are common and which occurrences to keep.

    A line is common if it has at least `min_chars` code points and appears in at least
    `min_documents` documents. It is kept only in the last document, or the first if `keep_last` is
    false. That document keeps every occurrence, or only the first if `keep_copies` is false.
    """

    min_chars: int = 40
    min_documents: int = 5
    keep_last: bool = True
    keep_copies: bool = True

    def __post_init__(self) -> None:
        if self.min_documents < 1:
            raise ValueError("A line stands in one document or more")

    @property
    def document_order(self) -> str:
        return ", ".join(
            f"{name} {'DESC' if self.keep_last else 'ASC'}" for name in DOC_KEY_COLUMNS
        )


def build_keep_bitmaps(
    docs: DataFrame,
    rule: LineDedupRule = LineDedupRule(),
    lane_lines: int = LINES_PER_SALT,
) -> DataFrame:
    """Return the key and `keep` bitmap of each document that has lines to drop.

    Texts are split on line feeds. Lines are compared and measured after trimming ASCII whitespace
    and lowercasing A to Z. Duplicate rows count as one document.

    The bitmap is a sorted list of each 64-line `word` that is not all ones, with its `bits`: bit
    i is set if line `64 * word + i` is kept.
    """
    staging = StagingStore(docs.sparkSession, "lines")
    lines, metrics = staging.save_and_measure(
        "lines", _hash_eligible_lines(docs, rule), total="count(*)"
    )
    skewed_hashes = staging.save(
        "crowded", _find_skewed_hashes(lines, metrics["total"], lane_lines)
    )
    partition_by = "PARTITION BY high, low, lane"
    direction = desc if rule.keep_last else asc
    duplicates = (
        _salt_lines(lines, skewed_hashes, rule)
        .repartitionByRange(*_HASH_COLUMNS, "lane")
        .sortWithinPartitions(
            *_HASH_COLUMNS, "lane", *map(direction, DOC_KEY_COLUMNS), "position"
        )
        .selectExpr(
            "*",
            f"rank() OVER ({partition_by} ORDER BY {rule.document_order}, position) AS turn",
        )
        .selectExpr(
            "*",
            f"dense_rank() OVER ({partition_by} ORDER BY {rule.document_order}) AS holder",
        )
        .filter("holder > 1" if rule.keep_copies else "turn > 1")
        .selectExpr("*", f"max(holder) OVER ({partition_by}) AS holders")
    )
    dropped_lines = duplicates.filter(f"holders >= {rule.min_documents}").selectExpr(
        *DOC_KEY_COLUMNS,
        "shiftright(position, 6) AS word",
        "shiftleft(1L, position & 63) AS bit",
    )
    bitmap_words = aggregate(
        dropped_lines, [*DOC_KEY_COLUMNS, "word"], bits="~bit_or(bit)"
    )
    bitmaps = aggregate(
        bitmap_words,
        DOC_KEY_COLUMNS,
        keep="sort_array(collect_list(struct(word, bits)))",
    )
    bitmaps = staging.save("bitmaps", bitmaps)
    staging.keep_only("bitmaps")
    return bitmaps


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each input row as `row`, with its `doc_id`, `n_lines`, `n_dropped` and `kept_text`.

    A null or empty text counts as one empty line. A text with no dropped lines is left unchanged.
    """
    # The bitmaps grow with the corpus and are never broadcast. A hash join avoids sorting the text.
    joined = (
        keyed(docs)
        .drop("text")
        .join(bitmaps.hint("shuffle_hash"), DOC_KEY_COLUMNS, "left")
    )
    with_lines = joined.selectExpr("*", "string(row.text) AS text").selectExpr(
        "*", f"{_LINES_EXPR} AS lines"
    )
    word_end_template = "64 * coalesce(get(keep, {}).word + 1, 0)"
    kept_lines_expr = f"""concat(
        flatten(transform(keep, (entry, at) -> concat(
            slice(lines, {word_end_template.format("at - 1")} + 1,
                  64 * entry.word - {word_end_template.format("at - 1")}),
            filter(slice(lines, 64 * entry.word + 1, 64), (_, i) -> getbit(entry.bits, i) = 1)))),
        slice(lines, {word_end_template.format("size(keep) - 1")} + 1, size(lines)))"""
    return with_lines.selectExpr(
        "row",
        "doc_id",
        "bigint(size(lines)) AS n_lines",
        "coalesce(aggregate(keep, 0L, (n, entry) -> n + bit_count(~entry.bits)), 0) AS n_dropped",
        rf"IF(keep IS NULL, text, array_join({kept_lines_expr}, '\n')) AS kept_text",
    )


def drop_common_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Filter each text to the lines that `build_keep_bitmaps` keeps. Other columns are unchanged."""
    deduped = apply_bitmaps(docs, build_keep_bitmaps(docs, rule))
    return deduped.select(
        deduped["row"].withField("text", deduped["kept_text"]).alias("row")
    ).select("row.*")


def _hash_eligible_lines(docs: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return the hash, document key and `position` of each line that meets the minimum length."""
    return (
        keyed(docs)
        .selectExpr(*DOC_KEY_COLUMNS, f"posexplode({_LINES_EXPR}) AS (position, line)")
        .filter(f"octet_length(line) >= {rule.min_chars}")
        .selectExpr(
            *DOC_KEY_COLUMNS,
            "position",
            f"explode(array({_STRIPPED_EXPR})) AS stripped",
        )
        .selectExpr("*", "explode(array(length(stripped))) AS chars")
        .filter(f"chars >= {rule.min_chars}")
        .selectExpr(*DOC_KEY_COLUMNS, "position", f"{_LOWERCASE_EXPR} AS plain")
        .selectExpr(
            "xxhash64(plain) AS high",
            "xxhash64(1, plain) AS low",
            *DOC_KEY_COLUMNS,
            "position",
        )
    )


def _find_skewed_hashes(
    lines: DataFrame, total_lines: int, lane_lines: int
) -> DataFrame:
    """Return the hashes that need salting (at most about `MAX_SALTS`), with salt counts as `lanes`.

    They are estimated from a sample, which only affects partitioning, never which lines are dropped.
    """
    samples_per_salt = min(SAMPLES_PER_SALT, lane_lines)
    sample = lines.sample(
        samples_per_salt / max(lane_lines, total_lines / MAX_SALTS), seed=0
    )
    return aggregate(
        sample, _HASH_COLUMNS, lanes=f"int(ceil(count(*) / {samples_per_salt}))"
    ).filter("lanes > 1")


def _salt_lines(
    lines: DataFrame, skewed_hashes: DataFrame, rule: LineDedupRule
) -> DataFrame:
    """Add the salt column `lane`, and replicate each skewed line's first documents to all its salts."""
    skewed_hashes = skewed_hashes.hint("broadcast")
    salt_expr = f"coalesce(pmod(hash({', '.join(DOC_KEY_COLUMNS)}, position), lanes), 0) AS lane"
    salted = lines.join(skewed_hashes, _HASH_COLUMNS, "left").selectExpr(
        *lines.columns, salt_expr
    )
    # Spark also applies the rank limit in each map task, so few rows of a skewed line are shuffled.
    doc_rank_expr = f"dense_rank() OVER (PARTITION BY high, low ORDER BY {rule.document_order}) AS holder"
    ranked = lines.join(skewed_hashes, _HASH_COLUMNS).selectExpr("*", doc_rank_expr)
    top_ranked = ranked.filter(f"holder <= {rule.min_documents}")
    to_replicate = aggregate(
        top_ranked,
        [*_HASH_COLUMNS, *DOC_KEY_COLUMNS, "lanes"],
        position="min(position)",
    )
    return salted.union(
        to_replicate.selectExpr(*lines.columns, "explode(sequence(0, lanes - 1))")
    )


@corpus_job
def common_lines_report(
    spark: SparkSession,
    data_dir: str,
    min_chars: int = LineDedupRule.min_chars,
    min_documents: int = LineDedupRule.min_documents,
    keep_last: bool = LineDedupRule.keep_last,
    keep_copies: bool = LineDedupRule.keep_copies,
) -> DataFrame:
    """Count the common lines dropped from each document, with a digest of the remaining text."""
    docs = read_corpus(spark, data_dir)
    rule = LineDedupRule(min_chars, min_documents, keep_last, keep_copies)
    deduped = apply_bitmaps(docs, build_keep_bitmaps(docs, rule))
    digest_expr = "sha2(coalesce(kept_text, ''), 256) AS kept_sha256"
    return deduped.selectExpr("doc_id", "n_lines", "n_dropped", digest_expr)
