"""Production (p) and revision (r) bursts: runs of Input or Remove/Cut events.

A pause never ends a burst; any other activity does. Burst time is summed key
hold time. The session's first event and rows with a NULL in any of the
eleven columns are left out of the statistics without splitting their run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytrail.operators.events import has_null

BURST_KINDS = ["p", "r"]

BURST_STAT_NAMES = [
    "keypress_count_sum", "keypress_count_mean", "keypress_count_std", "keypress_count_max",
    "timespent_sum", "timespent_mean", "timespent_std", "timespent_max",
    "keypress_timespent_mean", "keypress_timespent_std",
    "keypress_timestamp_first", "keypress_timestamp_last",
]


def burst_columns(kind: str) -> list[str]:
    return [f"{kind}_burst_{name}" for name in BURST_STAT_NAMES]


BURST_FEATURE_COLUMNS = [c for k in BURST_KINDS for c in burst_columns(k)]


def burst_table(annotated: DataFrame) -> DataFrame:
    """One row per (id, kind, run) with at least one burst row.

    `timespent_ms` keeps the exact integer sum for later session totals.
    """
    rows = annotated.where(
        (F.col("p_run").isNotNull() | F.col("r_run").isNotNull())
        & ~F.col("is_first") & ~has_null()
    ).select(
        "id",
        F.when(F.col("p_run").isNotNull(), F.lit("p")).otherwise(F.lit("r")).alias("kind"),
        F.coalesce("p_run", "r_run").alias("run"),
        "action_time", "up_time",
    )
    sec = F.lit(1000.0)
    return rows.groupBy("id", "kind", "run").agg(
        F.count("*").alias("keypress_count"),
        F.sum("action_time").alias("timespent_ms"),
        (F.sum("action_time") / sec).alias("timespent"),
        (F.avg("action_time") / sec).alias("keypress_timespent_mean"),
        (F.stddev_samp("action_time") / sec).alias("keypress_timespent_std"),
        (F.min("up_time") / sec).alias("timestamp_first"),
        (F.max("up_time") / sec).alias("timestamp_last"),
    )


def burst_summary_agg(kind: str, conditional: bool = True) -> list[Column]:
    """Session statistics of one kind's bursts over `burst_table` rows."""
    def c(name: str) -> Column:
        return F.when(F.col("kind") == kind, F.col(name)) if conditional else F.col(name)

    sec = F.lit(1000.0)
    p = f"{kind}_burst_"
    return [
        F.sum(c("keypress_count")).cast("long").alias(p + "keypress_count_sum"),
        F.avg(c("keypress_count")).alias(p + "keypress_count_mean"),
        F.stddev_samp(c("keypress_count")).alias(p + "keypress_count_std"),
        F.max(c("keypress_count")).cast("long").alias(p + "keypress_count_max"),
        (F.sum(c("timespent_ms")) / sec).alias(p + "timespent_sum"),
        (F.avg(c("timespent_ms")) / sec).alias(p + "timespent_mean"),
        (F.stddev_samp(c("timespent_ms")) / sec).alias(p + "timespent_std"),
        (F.max(c("timespent_ms")) / sec).alias(p + "timespent_max"),
        F.avg(c("keypress_timespent_mean")).alias(p + "keypress_timespent_mean"),
        F.avg(c("keypress_timespent_std")).alias(p + "keypress_timespent_std"),
        F.min(c("timestamp_first")).alias(p + "keypress_timestamp_first"),
        F.max(c("timestamp_last")).alias(p + "keypress_timestamp_last"),
    ]


def bursts(annotated: DataFrame, kind: str) -> DataFrame:
    """Burst statistics of one kind; sessions without such a burst are absent."""
    table = burst_table(annotated).where(F.col("kind") == kind)
    return table.groupBy("id").agg(*burst_summary_agg(kind, conditional=False))


def burst_features(annotated: DataFrame) -> DataFrame:
    """Both kinds side by side from one pass over the burst table.

    A session with bursts of only one kind gets NULL in the other kind's block.
    """
    table = burst_table(annotated)
    return table.groupBy("id").agg(*burst_summary_agg("p"), *burst_summary_agg("r"))
