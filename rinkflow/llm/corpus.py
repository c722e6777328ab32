"""Utilities for reading a corpus, assigning document keys and staging intermediate tables."""

import pickle
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from rinkflow.folders import StorageFolder, ScratchStore
from rinkflow.operators.dedup import first_per_key
from rinkflow.session import RECOMMENDED_SETTINGS, job
from rinkflow.sources.inputs import table_path

# Composite key that identifies a document and defines the corpus order. Both columns are non-null.
DOC_KEY_COLUMNS = ["doc_key", "variant"]

# SQL expression that splits the `text` column into words on ASCII whitespace.
WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), r'[^\x20\x09-\x0D]+', 0)"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Keep Arrow batches small because tasks allocate arrays many times the size of their input text.
corpus_job = partial(
    job,
    settings=RECOMMENDED_SETTINGS
    | {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"},
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table such as `documents`, `pages` or `benchmark` from the input directory."""
    return spark.read.parquet(table_path(data_dir, table))


def keyed(docs_df: DataFrame) -> DataFrame:
    """Return `DOC_KEY_COLUMNS`, `doc_id`, `text` and the original record as the struct `row`."""
    return docs_df.selectExpr(
        f"coalesce(bigint(doc_id), {2**63 - 1}) AS doc_key",
        "xxhash64(bigint(doc_id), string(text)) AS variant",
        "bigint(doc_id) AS doc_id",
        "string(text) AS text",
        "struct(*) AS row",
    )


def deduplicate_documents(rows: DataFrame) -> DataFrame:
    """Deduplicate on `DOC_KEY_COLUMNS`, map-side first. A join on that key reuses the shuffle."""
    return first_per_key(rows, DOC_KEY_COLUMNS, DOC_KEY_COLUMNS)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""

    class CloudPickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudPickleWrapper())


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def write_table(rows: DataFrame, folder: StorageFolder, **options: str) -> DataFrame:
    """Write a persistent output table to a new folder as Parquet and read it back."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.options(**options).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


class StagingStore(ScratchStore):
    """Store for intermediate tables that cleans up shuffle files after each write.

    Peak shuffle disk usage is then that of the job's largest step, not the sum of all steps.
    """

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        with _shuffle_cleanup_enabled(rows.sparkSession):
            return super().save(name, rows)
