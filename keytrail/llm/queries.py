"""Ready-to-run jobs over a folder of corpus tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.llm import (
    byte_bpe, contamination, languages, line_duplicates, near_duplicates, nearest, passages, toxicity, vector_duplicates, warc,
)
from keytrail.sources.storage import scratch


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents, and the one of each group to keep."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items."""
    return contamination.contamination_report(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines that many documents share, as a digest."""
    return line_duplicates.drop_repeated_lines(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def rank_file() -> str:
    """The multilingual byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's tokens and of the bytes that they decode to."""
    return byte_bpe.token_digests(_table(spark, tables_dir, "documents"), rank_file())


def page_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    folder = scratch(spark, "warc")
    written = warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(written, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with nearly the same direction, and the one of each group to keep."""
    return vector_duplicates.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def _held_out() -> Column:
    """A fixed quarter of all documents, from which no classifier learns."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _language_model(docs: DataFrame) -> languages.LanguageModel:
    learned = docs.where(~_held_out())
    return languages.fit(learned, learned.select("doc_id", "text", "lang"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    found = languages.identify(docs, _language_model(docs))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, learned from the labels of three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic")
    found = toxicity.score(docs, toxicity.fit(docs.where(~_held_out()), labels, _language_model(docs)))
    return found.select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that stand in several documents."""
    return passages.repeated_passages(_table(spark, tables_dir, "documents"))
