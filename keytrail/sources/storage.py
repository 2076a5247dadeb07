"""Where jobs keep intermediate and output tables.

Intermediate results that several branches of a plan read are written once to
storage that every executor sees: the folder in `spark.checkpoint.dir` or, where
that is unset, the warehouse folder. A lost executor then costs no recomputation
of the shuffles behind them. Intermediate tables go when the application ends;
tables that a job was asked to write stay.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's folder for data that all executors read."""
    return (
        spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.checkpoint.dir", None)
        or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_work")
    )


def workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, for tables that stay."""
    return os.path.join(shared_dir(spark), "keytrail", job, uuid.uuid4().hex)


def _hadoop_path(spark: SparkSession, path: str):
    """A path and its file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finish(spark: SparkSession, folder: str) -> None:
    """Mark what was written to `folder` as whole."""
    hadoop_path, file_system = _hadoop_path(spark, f"{folder}/_FINISHED")
    file_system.create(hadoop_path).close()


def folders_with(spark: SparkSession, pattern: str) -> list[str]:
    """The folders that hold a file of this pattern."""
    hadoop_path, file_system = _hadoop_path(spark, pattern)
    return [found.getPath().getParent().toString() for found in file_system.globStatus(hadoop_path) or []]


def finished(spark: SparkSession, folder: str) -> str | None:
    """A subfolder of `folder` that is marked as whole, if there is one."""
    return next(iter(folders_with(spark, f"{folder}/*/_FINISHED")), None)


def scratch(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run, deleted when the application ends."""
    path = workspace(spark, name)
    hadoop_path, file_system = _hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write a DataFrame once as an intermediate Parquet table and read it back.

    Later plans start from the written files, and each reads only the columns it
    needs.
    """
    path = os.path.join(scratch(df.sparkSession, name), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
