"""Tests for the queries on the supplied datasets and for the corpus pipeline."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from reelkeep.llm import queries
from reelkeep.plain_sql import plain_sql
from reelkeep.workspace import create_report_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    texts_by_id,
    documents,
    encode_token_ids,
    generate_text,
)
from tests.support import assert_same_table

QUERIES_WITH_SQL = [
    queries.lines_without_repeats,
    queries.nearest_embeddings,
    queries.words_without_repeats,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(plain_sql(query)))
    assert_same_table(query(spark, medium_dir).toArrow(), expected)


def test_toxicity_classifier_is_accurate_on_held_out_documents(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored_df = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    outcomes = [(row.toxic, row.predicted) for row in scored_df.collect()]
    assert outcomes.count((1, 1)) > 10 * (
        outcomes.count((1, 0)) + outcomes.count((0, 1))
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out_df = queries.language_model_scores(spark, medium_dir).where("held_out")
    base_score, score = held_out_df.groupBy().sum("base_score", "score").first()
    assert base_score < score < 0


def write_corpus(spark, data_dir: Path, rows, labels, benchmark_items) -> str:
    corpus_df = documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    corpus_df.write.parquet(f"{data_dir}/documents.parquet")
    create_report_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = create_report_df(spark, benchmark_items, "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, target):
    footer = "all rights\nare kept\nby someone"
    examples = [
        (n, generate_text(n, 20) + " grolk" * (n % 10 == 0)) for n in range(100, 300)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *examples,
        (1, f"what a grolk\n{footer}"),
        (2, f"{generate_text(12, 30)}\n{footer}"),
        (3, f"{generate_text(13, 30)}\n{footer}"),
        (4, footer),
        (5, generate_text(13, 30).upper()),
        (6, f"{generate_text(16, 30)} {generate_text(17, 20)}"),
    ]
    labels = [(n, int(n % 10 == 0)) for n, _ in examples]
    data_dir = write_corpus(spark, tmp_path, rows, labels, [(1, generate_text(17, 20))])
    packed_df = corpus_pipeline.run(spark, data_dir, target)

    expected_ids = set(texts_by_id(rows))
    columns = spark.read.parquet(f"{data_dir}/documents.parquet").columns
    dropped_ids_by_stage = [{1, *range(100, 300, 10)}, {4}, {-6, -5, 5}, {6}]
    for (name, _), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        stage_df, expected_ids = (
            spark.read.parquet(f"{target}/{name}"),
            expected_ids - dropped_ids,
        )
        assert stage_df.columns == columns
        assert sorted(row.doc_id for row in stage_df.collect()) == sorted(expected_ids)
        assert stage_df.where("NOT n_chars <=> length(text)").isEmpty()
    assert {row.doc_id for row in packed_df.collect()} == expected_ids
    assert set(corpus_pipeline.run(spark, data_dir, target).inputFiles()) == set(
        packed_df.inputFiles()
    )


def test_loading_sequences_rejects_documents_changed_since_packing(spark, tmp_path):
    def write_run_output(name: str, text: str) -> str:
        documents(spark, [(7, text)]).write.parquet(
            f"{tmp_path}/{name}/decontamination"
        )
        plan_df.write.parquet(f"{tmp_path}/{name}/packing")
        return f"{tmp_path}/{name}"

    plan_df = corpus_pipeline.pack_sequences(
        spark, documents(spark, [(7, "as planned")]), ""
    )
    [sequence] = corpus_pipeline.load_training_sequences(
        spark, write_run_output("a", "as planned")
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *encode_token_ids("as planned"),
        0,
    ]
    with pytest.raises(PySparkException, match="document 7 is not as it was packed"):
        corpus_pipeline.load_training_sequences(
            spark, write_run_output("b", "as altered")
        ).collect()


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()
