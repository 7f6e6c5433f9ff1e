"""Queries that apply the corpus operators to the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from forgelake.llm.decontamination import find_leaks
from forgelake.llm.jaccard_join import group_near_duplicates
from forgelake.llm.language_id import fit_language_models, identify_languages
from forgelake.llm.licenses import fit_license_classifier, scan_licenses
from forgelake.llm.mixing import mix_documents
from forgelake.llm.neighbours import nearest_neighbours
from forgelake.llm.perplexity import score_texts
from forgelake.llm.pitman_yor import fit_pitman_yor
from forgelake.llm.sharding import pack_shards, with_load_metrics
from forgelake.llm.token_files import read_token_files, write_token_files
from forgelake.llm.toxicity import fit_toxicity, score_toxicity
from forgelake.sources.files import escape_glob
from forgelake.sources.scratch import create_scratch_folder

SHARDS = 8


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{table_name}.parquet"))


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return a predicate that is true when ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome for a more uniform source, language and topic mix."""
    return mix_documents(read_corpus_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes, tokens and rows across eight shards."""
    loads_df = with_load_metrics(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    metadata_df = loads_df.withColumn(
        "text_crc32", crc32(coalesce("text", lit("")))
    ).drop("text")
    return pack_shards(metadata_df, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "n_tokens",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    return find_leaks(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def packed_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum."""
    token_dir = output_dir or create_scratch_folder(spark, "token-files")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), token_dir, tokenizer_path
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the corpus. The rest is marked ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(4, 2)
    )
    models = fit_language_models(docs.filter("NOT held_out"))
    return identify_languages(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score", "code_bits"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license families in each document, with the supporting paragraph for the most likely one."""
    return scan_licenses(
        read_corpus_table(spark, data_dir, "documents"), fit_license_classifier(spark)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability and perplexity under a model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(7, 2)
    model = fit_pitman_yor(docs.filter(~held_out))
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components (Jaccard similarity >= 0.8 on five-word shingles)."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for a fifth of the documents are ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is a multiple of 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)
