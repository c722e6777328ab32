"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. Every stage except the last preserves its input columns,
regardless of their names. All stages accept an empty table, and texts of any length are processed
without truncation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rinkflow.folders import StorageFolder, create_shared_folder
from rinkflow.llm.corpus import StagingStore, corpus_job, read_corpus, write_table
from rinkflow.llm.decontamination import drop_contaminated
from rinkflow.llm.near_duplicates import drop_near_duplicates
from rinkflow.llm.packing import assemble_sequences, plan_packing
from rinkflow.llm.quality import STOP_WORDS, drop_low_quality
from rinkflow.llm.repeats import apply_kept_text
from rinkflow.llm.suffix_dedup import remove_repeated_bytes


@corpus_job
def filter_quality(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Drop rows that fail a quality rule, including null and empty texts. Does not deduplicate."""
    return drop_low_quality(docs, stop_words=stop_words)


@corpus_job
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of documents that share 80% of their five-word shingles.

    The row with the lowest id is kept, with nulls last. Documents with no words are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


@corpus_job
def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 100-byte substring that occurred earlier, and drop rows left with no text.

    Null and empty texts are unchanged. Duplicate rows are kept and all receive the same edits. An
    `n_chars` column is updated to the new length only if its type is int or bigint.
    """
    return apply_kept_text(remove_repeated_bytes(docs, window=100))


@corpus_job
def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str, spare_incidental: bool = False
) -> DataFrame:
    """Drop rows that contain an item from the `benchmark` table. Does not deduplicate.

    With `spare_incidental`, an item under five words only matches rows that have no other words.
    """
    benchmark = read_corpus(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, spare_incidental=spare_incidental)


@corpus_job
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token `ids` into pieces and pack them into 2048-token sequences.

    A null or empty text becomes a single end token. Duplicate rows are each packed separately.
    """
    return plan_packing(docs, with_ids=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]

# Maps each stage whose result is retained to its table name in the output directory.
STAGE_OUTPUT_TABLES = {"benchmark_decontamination": "documents", "packing": "pieces"}


@corpus_job
def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    stop_words: Sequence[str] = STOP_WORDS,
    spare_incidental: bool = False,
) -> DataFrame:
    """Filter, deduplicate, decontaminate and pack the `documents` table, and return the pieces.

    Each stage is materialized as Parquet for the next one to read, so losing an executor recomputes
    only part of one stage. Three tables are written to `output_dir` and must not already exist: the
    cleaned `documents`, their `pieces`, and the padded training `sequences`. `output_dir` defaults
    to a new directory under `spark.checkpoint.dir`.
    """
    output = (
        StorageFolder(spark, output_dir)
        if output_dir
        else create_shared_folder(spark, "corpus")
    )
    targets = {
        name: output / f"{name}.parquet"
        for name in (*STAGE_OUTPUT_TABLES.values(), "sequences")
    }
    if any(target.exists() for target in targets.values()):
        raise FileExistsError(f"{output.path} already holds a corpus")
    stage_options = {
        filter_quality: {"stop_words": stop_words},
        remove_benchmark_leaks: {"spare_incidental": spare_incidental},
    }
    docs = read_corpus(spark, sf_dir)
    with StagingStore(spark, "pipeline") as staging:
        for name, stage in STAGES:
            result_df = stage(spark, docs, sf_dir, **stage_options.get(stage, {}))
            if name in STAGE_OUTPUT_TABLES:
                docs = write_table(result_df, targets[STAGE_OUTPUT_TABLES[name]])
            else:
                docs = staging.save("documents", result_df)
    write_table(assemble_sequences(docs), targets["sequences"])
    return docs
