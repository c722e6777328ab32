import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from rinkflow.cli import main
from rinkflow.llm.jobs import JOBS
from rinkflow.llm.packing import EOS_TOKEN_ID, TOKENIZER_NAME
from tests.llm.support import (
    CLASHING_COLUMNS,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_prose,
    read_rows,
    collect_rows,
)
from tests.support.comparison import assert_same_rows

ITEM = generate_prose(30, "item")
PASSAGE = generate_prose(60, "passage")
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_each_stage_and_writes_corpus(spark, data_dir, output_dir):
    texts = {
        1: generate_prose(2000, 1),
        2: "too short",
        3: apply_random_edits(generate_prose(2000, 1), 1, 0),
        4: f"{generate_prose(100, 4)}.{PASSAGE}",
        5: f"{generate_prose(100, 5)}:{PASSAGE}",
        6: f"{generate_prose(100, 6)} {apply_random_edits(ITEM, 1, 0)}",
        7: PASSAGE,
    }
    docs_df = documents(spark, list(texts.items())).withColumn(
        "n_chars", length("text")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        [1, 3, 4, 5, 6, 7],
        [1, 4, 5, 6, 7],
        [1, 4, 5, 6],
        [1, 4, 5],
    ]
    expected_texts = [texts[1], texts[4], f"{generate_prose(100, 5)}:"]
    assert collect_rows(docs_df.sort("doc_id"), "text", "n_chars") == [
        (text, len(text)) for text in expected_texts
    ]
    packed_df = STAGES["packing"](spark, docs_df, data_dir)
    chunks = (
        corpus_pipeline.run(spark, data_dir, output_dir)
        .sort("doc_id", "start")
        .collect()
    )
    assert_same_rows(chunks, packed_df.collect())

    sequences = {
        row["sequence_id"]: row["ids"] for row in read_rows(output_dir, "sequences")
    }
    token_ids_by_doc = defaultdict(list)
    for chunk in chunks:
        token_bytes = sequences[chunk.sequence_id][4 * chunk.offset :][
            : 4 * chunk.length
        ]
        assert zlib.crc32(token_bytes) == chunk.ids_crc32
        token_ids_by_doc[chunk.doc_id] += np.frombuffer(token_bytes, "<u4").tolist()
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_NAME}")
    assert len(chunks) > len(token_ids_by_doc) and token_ids_by_doc == {
        row["doc_id"]: [
            *tokenizer.encode(row["text"], add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
        for row in read_rows(output_dir)
    }
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, data_dir, output_dir)


def test_preserves_non_numeric_n_chars_column(spark, data_dir):
    docs_df = documents(spark, [(1, PASSAGE), (2, f"cut:{PASSAGE}")]).withColumn(
        "n_chars", lit("?")
    )
    deduplicated_df = STAGES["suffix_array_dedup"](spark, docs_df, data_dir)
    assert_same_rows(
        collect_rows(deduplicated_df, "text", "n_chars"),
        [(PASSAGE, "?"), ("cut:", "?")],
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_rules", [1, 2, 3, 4, None, 2**63 - 1]),
        ("minhash_near_dedup", [5, None]),
        ("suffix_array_dedup", [None]),
        ("benchmark_decontamination", []),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, data_dir, name, dropped
):
    docs_df = documents(spark, make_edge_case_rows()).withColumn(
        "n_chars", lit(None).cast("long")
    )
    result = STAGES[name](spark, docs_df, data_dir)
    assert result.dtypes == docs_df.dtypes
    result = result.drop("text").collect()
    assert {row[column] for row in result for column in CLASHING_COLUMNS} == {"extra"}
    doc_ids = [(row.doc_id,) for row in result] + [(doc_id,) for doc_id in dropped]
    assert_same_rows(doc_ids, [row[:1] for row in make_edge_case_rows()])


def test_empty_corpus(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_jobs_run_from_cli(spark, tiny_dir, output_dir):
    main(["shard_assignments", tiny_dir, "--shards", "2", "--save", output_dir], JOBS)
    assert set(collect_rows(spark.read.parquet(output_dir), "shard")) == {(0,), (1,)}
