"""Prepare a corpus for training: from raw documents to tokens.

`run(spark, tables_dir)` applies STAGES in order to the table `documents` in a folder.
Each stage takes (spark, docs, tables_dir) and gives the next one's documents; what it
decides takes effect on the texts or rows. Between stages the documents are written to
shared storage, so a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.llm import byte_bpe, contamination, languages, line_duplicates, near_duplicates
from keytrail.llm.queries import rank_file
from keytrail.llm.sizes import broadcast_if_small
from keytrail.sources.storage import materialize


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't in `ids`, without a shuffle of texts if the ids are few."""
    return docs.join(broadcast_if_small(materialize(ids.select("doc_id"), "rejected")), "doc_id", "left_anti")


def one_row_each(docs: DataFrame) -> DataFrame:
    """`docs` with one row for each doc_id.

    Rows that repeat a doc_id are copies, of which one stays. Each row without a doc_id is a
    document of its own and gets an id above all others.
    """
    name = F.col("doc_id")
    counts = docs.groupBy("doc_id").agg(F.count("*").alias("rows"))
    repeated = materialize(counts.where(name.isNull() | (F.col("rows") > 1)).select("doc_id"), "repeated_ids")
    if repeated.isEmpty():
        return docs
    again = broadcast_if_small(repeated.where(name.isNotNull()))
    last = docs.agg(F.coalesce(F.max("doc_id"), F.lit(0))).first()[0]
    named = docs.where(name.isNotNull())
    unnamed = docs.where(name.isNull()).withColumn("doc_id", F.monotonically_increasing_id() + last + 1)
    once = named.join(again, "doc_id", "left_anti").union(named.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return materialize(once.union(unnamed).select(docs.columns), "documents")


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be told, and name that of documents without one.

    Null texts and those without letters have no language.
    The others stay even if no document names its language, so that none can be learned.
    Later stages get one row for each doc_id.
    """
    docs = one_row_each(docs)
    return languages.with_language(docs, languages.fit(docs, docs.select("doc_id", "text", "lang")))


def distinct_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that three documents or more share, except in the last of them."""
    lines = line_duplicates.drop_repeated_lines(docs).select("doc_id", "text", F.length("text").cast("long").alias("n_chars"))
    return docs.drop("text", "n_chars").join(lines, "doc_id").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _without(docs, near_duplicates.near_duplicates(docs).where(~F.col("kept")))


def uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, contamination.contamination_report(docs, benchmark).where("contaminated"))


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text as little-endian 32-bit integers, and whether they decode to it."""
    return byte_bpe.round_trip(docs, rank_file()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language identification", known_language),
    ("line deduplication", distinct_lines),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", uncontaminated),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table `documents` in `tables_dir`."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables_dir)
