"""Ready-made jobs over a folder of tables: ``documents``, ``pages``, ``labels``, ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notaflow.llm import decontamination, divergence, language_model, line_runs, pieces, quality, search, secrets, token_store, toxicity, warc
from notaflow.llm import near_duplicates as jaccard
from notaflow.sources.tables import table_path

END_ID = 2  # closes each document in the token files


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts per kind, a digest of the plain ones, and every span."""
    return secrets.secret_report(_table(spark, folder, "documents"))


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the piece ids of all documents and of the texts decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.token_digests(pieces.encode_and_decode(_table(spark, folder, "documents"), model))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as a web archive and read back through its capture index."""
    return warc.archive_round_trip(_table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones outside the held-out fold."""
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from the labelled ones outside the held-out fold."""
    return quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of all documents under the backoff automaton and under single words."""
    return language_model.language_model_scores(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, each named by its smallest doc_id."""
    return jaccard.near_duplicate_groups(_table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back by key, with a checksum of their ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = _table(spark, folder, "documents")
    return token_store.read_tokens(token_store.write_tokens(documents, tokenizer, END_ID), documents)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return decontamination.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all documents for every document whose id is divisible by 50."""
    documents = _table(spark, folder, "documents")
    return search.search(documents, documents.where("doc_id % 50 = 0").select(F.col("doc_id").alias("query_id"), "text"), k=10)


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten or more of them share."""
    return line_runs.line_report(_table(spark, folder, "documents"))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms by which each stands out."""
    return divergence.source_divergence(_table(spark, folder, "documents"))
