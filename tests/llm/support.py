"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from rinkflow.definitions import build_sql_definition
from tests.support.comparison import assert_same_rows

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = [
    "row",
    "doc_key",
    "variant",
    "kept",
    "spans",
    "words",
    "start",
    "score",
    "a.b",
]


def generate_prose(n_words, seed):
    """Generate lines of synthetic words and English stop words that pass the quality rules."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ter",
        "un",
        "sa",
        "vé",
        "por",
        "di",
        "gen",
        "ul",
        "ra",
    ]
    words = [
        (
            rng.choice(["the", "of", "and", "to"])
            if pos % 5 == 0
            else "".join(rng.choices(syllables, k=3))
        )
        for pos in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def apply_random_edits(text, n_edits, seed):
    """Apply random word substitutions, insertions and deletions to `text`."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        new_word = f"new{rng.getrandbits(32)}"
        words[pos : pos + 1] = rng.choice([[new_word], [new_word, words[pos]], []])
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def documents(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) pairs, with extra columns to test name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    arrow_table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_cols = (lit("extra").alias(name) for name in CLASHING_COLUMNS)
    return (
        spark.createDataFrame(arrow_table)
        .select("*", *extra_cols)
        .repartition(partitions)
    )


def table(spark, ddl, rows):
    """Create a DataFrame from tuples and a DDL schema of `name long` or `name string` columns."""
    arrow_types = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema(
        (name, arrow_types[dtype]) for name, dtype in map(str.split, ddl.split(", "))
    )
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def make_edge_case_rows():
    """Return rows with nulls, empty and very long texts, duplicates, and conflicting IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "\x00 ünï cödé 😀"),
        (5, generate_prose(120, "twice")),
        (5, generate_prose(120, "twice")),
        (6, generate_prose(60, "one")),
        (6, generate_prose(60, "other")),
        (None, generate_prose(120, "twice")),
        (None, None),
        (-(2**63), generate_prose(150_000, "long")),
        (2**63 - 1, "x" * 300_000),
    ]


def read_rows(data_dir, table_name="documents"):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def collect_rows(df, *columns):
    return [tuple(row) for row in df.select(*columns).collect()]


def assert_matches_sql_definition(job, spark, data_dir):
    result = job(spark, data_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(build_sql_definition(job.__name__))
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())
