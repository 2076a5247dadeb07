"""Readers of the input tables with their declared schemas.

A tables directory holds one Parquet file (or folder) per table, named
`{table}.parquet`. Columns are read with the declared types; nothing is
inferred, and Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytrail import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def keystrokes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "keystrokes")


def essay_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "essay_scores")


def essay_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "essay_texts")


def fold_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fold_predictions")


def model_presets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_presets")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table delivered as CSV text with its declared schema.

    Each file starts with a header line. Quoted fields may span lines and hold
    doubled quotes, commas, lone spaces and backslashes; an empty unquoted field
    is NULL and the text `NA` stays text. A file is read by one task, so large
    deliveries should come in many files and be converted once to Parquet.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_keystrokes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Keystroke logs delivered as CSV files."""
    return read_csv(spark, path, schemas.KEYSTROKES)


def convert_scores_csv(spark: SparkSession, csv_path: str, parquet_path: str) -> DataFrame:
    """Convert essay scores delivered as CSV files once to a Parquet table and return the table."""
    read_csv(spark, csv_path, schemas.ESSAY_SCORES).write.mode("overwrite").parquet(parquet_path)
    return spark.read.schema(schemas.ESSAY_SCORES).parquet(parquet_path)


def convert_keystrokes_csv(spark: SparkSession, csv_path: str, parquet_path: str) -> DataFrame:
    """Convert a CSV delivery once to a Parquet table and return the table."""
    read_keystrokes_csv(spark, csv_path).write.mode("overwrite").parquet(parquet_path)
    return spark.read.schema(schemas.KEYSTROKES).parquet(parquet_path)


def scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One score per essay id: repeated rows kept once, NULL scores dropped.

    Rows repeating an id repeat its score, so `max` is exact and lets Spark
    combine rows map-side before the shuffle.
    """
    return (
        essay_scores(spark, tables_dir)
        .where(F.col("score").isNotNull())
        .groupBy("id")
        .agg(F.max("score").alias("score"))
    )
