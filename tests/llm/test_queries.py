"""End-to-end tests for the corpus queries and pipeline on data directories. The injected texts are synthetic."""

import os
import random
import zlib
from functools import partial

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from forgelake.llm import frames, queries, sql
from forgelake.session import create_local_df, run_concurrently
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_tables, values
from tests.test_scale import simulate_executor_loss

QUERIES = [
    queries.raked_mixture,
    queries.balanced_shards,
    queries.benchmark_leaks,
    queries.packed_token_ids,
    queries.predicted_languages,
    queries.document_licenses,
    queries.language_model_scores,
    queries.near_copy_components,
    queries.toxicity_scores,
    queries.nearest_embeddings,
    corpus_pipeline.run,
]


def run_sql(statement, **tables):
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def test_empty_tables_give_empty_results(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark", "embeddings"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )

    def collect_rows(query):
        return query(spark.newSession(), str(tmp_path)).collect()

    assert run_concurrently(
        spark, *(partial(collect_rows, query) for query in QUERIES)
    ) == [[]] * len(QUERIES)


def test_near_copy_components_match_reference_sql(spark, sample_dir):
    expected = run_sql(
        sql.NEAR_COPY_COMPONENTS,
        documents=pq.read_table(f"{sample_dir}/documents.parquet"),
    )
    assert_same_tables(
        queries.near_copy_components(spark, sample_dir).toArrow(), expected
    )


def test_unigram_scores_match_reference_sql_and_model_beats_baseline(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in docs["doc_id"].to_pylist()
    ]
    scores = queries.language_model_scores(spark, sample_dir)
    expected = run_sql(
        sql.UNIGRAM_SCORES, folds=docs.append_column("held_out", pa.array(held_out))
    )
    assert_same_tables(scores.drop("score", "perplexity").toArrow(), expected)
    assert (
        scores.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.1
    )


@pytest.mark.parametrize(
    ("query", "truth", "is_right"),
    [
        (queries.predicted_languages, "documents", "lang_pred = lang"),
        (queries.toxicity_scores, "labels", "predicted = toxic"),
    ],
)
def test_held_out_accuracy_exceeds_threshold(spark, sample_dir, query, truth, is_right):
    labels_df = queries.read_corpus_table(spark, sample_dir, truth)
    eval_df = query(spark, sample_dir).filter("held_out").join(labels_df, "doc_id")
    assert eval_df.selectExpr(f"avg(int({is_right}))").first()[0] > 0.96


def test_pipeline_stages_succeed_with_executor_loss_and_broadcasts_disabled(
    spark, tmp_path, monkeypatch, set_conf
):
    rng = random.Random(1)
    question = generate_text(rng, 30)
    clean_rows = [
        (n, generate_text(rng, 150), rng.choice(["en", "de", "fr"]), rng.choice("aab"))
        for n in range(200)
    ]
    toxic_rows = [
        (n, f"{generate_text(rng, 60)} you stupid pathetic idiot, you scum")
        for n in range(200, 230)
    ]
    duplicates = [(300, clean_rows[0][1]), (301, f"{clean_rows[1][1]} and more")]
    edge_cases = [row for row in EDGE_CASE_ROWS if row[0] != 908]
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *clean_rows,
                *toxic_rows,
                *duplicates,
                (400, f"{generate_text(rng, 50)} {question}"),
                *edge_cases,
            ],
        )
    )
    create_local_df(
        spark, [(1, question)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    create_local_df(
        spark, [(0, 0), (200, 1)], "doc_id bigint, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")

    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args: (simulate_executor_loss(spark), original_write(*args)),
    )
    monkeypatch.setattr(frames, "BROADCAST_KEYS", 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    ids_by_stage, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = frames.stored(stage(spark, docs, os.fspath(tmp_path)), name)
        ids_by_stage[name] = values(docs, "doc_id")

    edge_case_ids = [900, 901, 902, 904, 905, 905, 906, 907]
    assert ids_by_stage["toxicity"] == [
        None,
        None,
        *range(200),
        300,
        301,
        400,
        *sorted([904, *edge_case_ids]),
    ]
    assert ids_by_stage["near_duplicates"] == [
        None,
        None,
        *range(200),
        400,
        *edge_case_ids,
    ]
    assert ids_by_stage["decontamination"] == [None, None, *range(200), *edge_case_ids]
    assert (
        20 < len(ids_by_stage["mixing"]) < 140
        and ids_by_stage["sharding"] == ids_by_stage["mixing"]
    )
    assert set(values(docs, "shard")) == set(range(8))
