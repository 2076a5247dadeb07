"""Numeric profile and typing rate of each session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytrail.functions.vocabulary import NUMERIC_COLUMNS
from keytrail.operators.events import deduplicate, is_keypress
from keytrail.operators.medians import group_medians
from keytrail.sources.storage import materialize

NUMERIC_PROFILE_COLUMNS = (
    ["action_time_sum"]
    + [f"{c}_std" for c in NUMERIC_COLUMNS]
    + [f"{c}_median" for c in NUMERIC_COLUMNS]
    + [f"{c}_min" for c in NUMERIC_COLUMNS]
    + [f"{c}_max" for c in NUMERIC_COLUMNS]
)


def numeric_median_agg() -> list[Column]:
    """Exact medians of the six columns (mean of the middle two for an even count)."""
    return [F.median(c).cast("double").alias(f"{c}_median") for c in NUMERIC_COLUMNS]


def numeric_median_measures() -> list[tuple[str, Column]]:
    """The six median columns as (name, value) pairs for `group_medians`."""
    return [(f"{c}_median", F.col(c)) for c in NUMERIC_COLUMNS]


def numeric_profile_agg(with_medians: bool = True) -> list[Column]:
    """Sum of action time; sample std, exact median, min and max of six columns.

    Exact medians keep each group's values, which moves the whole aggregate off
    the code-generated hash path; `with_medians=False` leaves them out so a
    caller can compute them in an aggregate of their own.
    """
    return (
        [F.sum("action_time").cast("long").alias("action_time_sum")]
        + [F.stddev_samp(c).alias(f"{c}_std") for c in NUMERIC_COLUMNS]
        + (numeric_median_agg() if with_medians else [])
        + [F.min(c).alias(f"{c}_min") for c in NUMERIC_COLUMNS]
        + [F.max(c).alias(f"{c}_max") for c in NUMERIC_COLUMNS]
    )


def numeric_profile(events: DataFrame) -> DataFrame:
    """Exact medians come from `group_medians`, bounded for very large sessions."""
    distinct = materialize(deduplicate(events), "distinct_events")
    plain = distinct.groupBy("id").agg(*numeric_profile_agg(with_medians=False))
    medians = group_medians(distinct, "id", numeric_median_measures())
    return plain.join(medians, "id", "left").select("id", *NUMERIC_PROFILE_COLUMNS)


def approx_numeric_profile(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Medians from mergeable quantile sketches (rank error about 1/accuracy).

    Each value is one of the column's own values. The sketch has a fixed size,
    so even a session with a large share of all rows merges in bounded memory.
    """
    return deduplicate(events).groupBy("id").agg(
        *[F.percentile_approx(c, 0.5, accuracy).alias(f"{c}_median_approx") for c in NUMERIC_COLUMNS]
    )


def typing_rate_agg() -> list[Column]:
    """Keypresses per second over the span from the first press to the last release."""
    span_s = (F.max("up_time") - F.min("down_time")) / F.lit(1000.0)
    return [
        F.count_if(is_keypress()).alias("_keypresses"),
        F.try_divide(F.count_if(is_keypress()), span_s).alias("keys_per_second"),
    ]


def typing_rate(events: DataFrame) -> DataFrame:
    """Sessions with at least one keypress; NULL when the span is 0."""
    return (
        deduplicate(events).groupBy("id").agg(*typing_rate_agg())
        .where(F.col("_keypresses") > 0)
        .select("id", "keys_per_second")
    )
