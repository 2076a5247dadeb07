"""Per-session counts: vocabulary counts, distinct values and distinct events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytrail.functions.vocabulary import CATEGORICAL_COLUMNS, COUNTED
from keytrail.operators.events import deduplicate


def _count_exprs() -> list[Column]:
    """One `count_if(column == value)` per vocabulary entry, named `{column}_{i}_cnt`."""
    return [
        F.count_if(F.col(column) == F.lit(value)).alias(f"{column}_{i}_cnt")
        for column, values in COUNTED
        for i, value in enumerate(values)
    ]


EVENT_COUNT_COLUMNS = [f"{column}_{i}_cnt" for column, values in COUNTED for i in range(len(values))]


def event_counts_agg() -> list[Column]:
    """Aggregate expressions of the 35 vocabulary counts over distinct events."""
    return _count_exprs()


def event_counts(events: DataFrame) -> DataFrame:
    """Wide table: one row per session with the 35 counts; NULL equals nothing."""
    return deduplicate(events).groupBy("id").agg(*_count_exprs())


def value_counts(events: DataFrame) -> DataFrame:
    """Long table: one row per (session, column, vocabulary entry) with its count."""
    wide = event_counts(events)
    entries = []
    for column, values in COUNTED:
        for i, value in enumerate(values):
            entries.append(
                F.struct(
                    F.lit(column).alias("column_name"),
                    F.lit(i).alias("value_index"),
                    F.lit(value).alias("value"),
                    F.col(f"{column}_{i}_cnt").alias("n"),
                )
            )
    return (
        wide.select("id", F.explode(F.array(*entries)).alias("e"))
        .select("id", "e.column_name", "e.value_index", "e.value", "e.n")
    )


def distinct_counts_agg() -> list[Column]:
    """Distinct values per column, NULL counting as one value when present.

    Exact repeats do not change distinct counts, so this runs on raw events.
    Spark plans the distinct counts as a two-level aggregation, which keeps
    memory bounded however many distinct texts one session holds.
    """
    return [
        (F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))).cast("long").alias(c)
        for c in CATEGORICAL_COLUMNS
    ]


def distinct_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("id").agg(*distinct_counts_agg())


def approx_distinct_counts(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts without NULL; fixed-size state per session."""
    return events.groupBy("id").agg(
        *[F.approx_count_distinct(c, rsd).cast("long").alias(c) for c in CATEGORICAL_COLUMNS]
    )


def distinct_sessions(events: DataFrame) -> DataFrame:
    """Sessions with their number of distinct events."""
    return events.groupBy("id").agg(F.count_distinct("event_id").cast("long").alias("n_events"))
