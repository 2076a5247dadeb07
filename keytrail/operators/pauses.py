"""Pause features: the gap before keypresses, overall and between segments.

Gaps are kept in integer milliseconds until the last step, so sums are exact
and are divided by 1000 once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytrail.functions.vocabulary import PAUSE_BANDS
from keytrail.operators.events import is_keypress
from keytrail.operators.medians import DETECT, group_medians, large_groups

PAUSE_PREFIXES = ["iw", "bww", "bws", "bwp"]

# Segment level of each between-segment prefix.
SEGMENT_LEVELS = [("bww", "word", "word_id"), ("bws", "sentence", "sentence_id"), ("bwp", "paragraph", "paragraph_id")]


def pause_columns(prefix: str) -> list[str]:
    return [
        f"{prefix}_max_pause_time", f"{prefix}_median_pause_time", f"{prefix}_mean_pause_time",
        f"{prefix}_min_pause_time", f"{prefix}_std_pause_time", f"{prefix}_total_pause_time",
    ] + [f"{prefix}_pauses_{suffix}" for suffix, _, _ in PAUSE_BANDS]


PAUSE_FEATURE_COLUMNS = [c for p in PAUSE_PREFIXES for c in pause_columns(p)]


def pause_median(ms: Column, prefix: str) -> Column:
    return (F.median(ms) / F.lit(1000.0)).alias(f"{prefix}_median_pause_time")


def pause_stats(ms: Column, prefix: str, with_median: bool = True) -> list[Column]:
    """Max, median, mean, min, sample std, total and band counts of pauses in ms.

    NULL inputs are skipped, so a conditional `when(...)` selects the values.
    """
    sec = F.lit(1000.0)
    out = [
        (F.max(ms) / sec).alias(f"{prefix}_max_pause_time"),
        *([pause_median(ms, prefix)] if with_median else []),
        (F.avg(ms) / sec).alias(f"{prefix}_mean_pause_time"),
        (F.min(ms) / sec).alias(f"{prefix}_min_pause_time"),
        (F.stddev_samp(ms) / sec).alias(f"{prefix}_std_pause_time"),
        (F.sum(ms) / sec).alias(f"{prefix}_total_pause_time"),
    ]
    for suffix, low, high in PAUSE_BANDS:
        cond = ms > low if high is None else (ms > low) & (ms <= high)
        out.append(F.count_if(cond).cast("long").alias(f"{prefix}_pauses_{suffix}"))
    return out


def keypress_gap() -> Column:
    return F.when(is_keypress(), F.col("gap_ms"))


def keypress_pause_agg(with_median: bool = True) -> list[Column]:
    """iw_* features: every keypress gap, gaps taken over all events first."""
    return pause_stats(keypress_gap(), "iw", with_median)


def segment_first_pauses(annotated: DataFrame, levels=SEGMENT_LEVELS) -> DataFrame:
    """Gap of the first keypress of every segment of the given levels.

    Keypress rows are fanned out to their segments and reduced with
    `min_by` per (id, level, segment); Spark combines map-side before the
    shuffle, so a session's segments never meet in one place as raw events.
    """
    kp = annotated.where(is_keypress()).select(
        "id", "event_id", "gap_ms",
        F.explode(F.array(*[
            F.struct(F.lit(level).alias("level"), F.col(col).alias("segment"))
            for _, level, col in levels
        ])).alias("s"),
    )
    return kp.groupBy("id", "s.level", "s.segment").agg(
        F.count("*").alias("keypresses"),
        F.min_by("gap_ms", "event_id").alias("first_gap_ms"),
    )


def segment_pause_agg(with_median: bool = True, levels=SEGMENT_LEVELS) -> list[Column]:
    """bww_*, bws_*, bwp_* features over `segment_first_pauses` rows."""
    out = []
    for prefix, level, _ in levels:
        out += pause_stats(F.when(F.col("level") == level, F.col("first_gap_ms")), prefix, with_median)
    return out


def median_seconds(medians_ms: DataFrame, names: list[str]) -> DataFrame:
    """Medians of gaps in ms, from `group_medians`, turned into seconds."""
    return medians_ms.select("id", *[(F.col(n) / F.lit(1000.0)).alias(n) for n in names])


def keypress_pause_medians(annotated: DataFrame, large=DETECT) -> DataFrame:
    """`iw_median_pause_time` per session, exact and bounded for very large sessions."""
    name = "iw_median_pause_time"
    return median_seconds(group_medians(annotated, "id", [(name, keypress_gap())], large=large), [name])


def segment_pause_medians(firsts: DataFrame, large=None, levels=SEGMENT_LEVELS) -> DataFrame:
    """`bww/bws/bwp_median_pause_time` per session over `segment_first_pauses` rows.

    `large` is `large_groups` of the annotated events: a session has at most
    three first pauses per event (one per level), so its segment rows per level
    never outnumber its events.
    """
    measures = [(f"{prefix}_median_pause_time", F.when(F.col("level") == level, F.col("first_gap_ms")))
                for prefix, level, _ in levels]
    return median_seconds(group_medians(firsts, "id", measures, large=large), [n for n, _ in measures])


def segment_pause_features(annotated: DataFrame, large=DETECT, levels=SEGMENT_LEVELS) -> DataFrame:
    """Pause features between segments of the given levels, for every session with a keypress."""
    if large is DETECT:
        large = large_groups(annotated, "id")
    firsts = segment_first_pauses(annotated, levels)
    plain = firsts.groupBy("id").agg(*segment_pause_agg(with_median=False, levels=levels))
    return plain.join(segment_pause_medians(firsts, large, levels), "id", "left")


def pauses_all(annotated: DataFrame, large=DETECT) -> DataFrame:
    """iw_* features of every session with a keypress."""
    plain = (
        annotated.groupBy("id")
        .agg(F.count_if(is_keypress()).alias("_kp"), *keypress_pause_agg(with_median=False))
        .where(F.col("_kp") > 0)
        .drop("_kp")
    )
    return plain.join(keypress_pause_medians(annotated, large), "id", "left").select("id", *pause_columns("iw"))


def pauses_between(annotated: DataFrame, prefix: str, large=DETECT) -> DataFrame:
    """One of bww, bws or bwp for every session with a keypress."""
    levels = [level for level in SEGMENT_LEVELS if level[0] == prefix]
    return segment_pause_features(annotated, large, levels).select("id", *pause_columns(prefix))


def pause_features(annotated: DataFrame, large=DETECT) -> DataFrame:
    """The 40 pause features of every session with a keypress.

    `large` may come from `large_groups` of the raw events, which have at
    least as many rows per session.
    """
    if large is DETECT:
        large = large_groups(annotated, "id")
    iw = pauses_all(annotated, large)
    seg = segment_pause_features(annotated, large)
    return iw.join(seg, "id", "left").select("id", *PAUSE_FEATURE_COLUMNS)


def approx_pause_quantiles(annotated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 20th, 50th and 80th percentiles of keypress gaps, in seconds."""
    q = F.percentile_approx(F.when(is_keypress(), F.col("gap_ms")), [0.2, 0.5, 0.8], accuracy)
    return (
        annotated.groupBy("id")
        .agg(F.count_if(is_keypress()).alias("_kp"), q.alias("_q"))
        .where(F.col("_kp") > 0)
        .select(
            "id",
            *[(F.col("_q")[i] / F.lit(1000.0)).alias(name)
              for i, name in enumerate(["pause_p20", "pause_p50", "pause_p80"])],
        )
    )


def segment_table(annotated: DataFrame) -> DataFrame:
    """One row per (id, level, segment): events, keypresses, first pause, first event."""
    rows = annotated.select(
        "id", "event_id", "gap_ms", is_keypress().alias("_kp"),
        F.explode(F.array(*[
            F.struct(F.lit(level).alias("level"), F.col(col).alias("segment"))
            for _, level, col in SEGMENT_LEVELS
        ])).alias("s"),
    )
    return rows.groupBy("id", F.col("s.level").alias("level"), F.col("s.segment").alias("segment")).agg(
        F.count("*").alias("events"),
        F.count_if("_kp").alias("keypresses"),
        (F.min_by(F.when(F.col("_kp"), F.col("gap_ms")), F.when(F.col("_kp"), F.col("event_id"))) / F.lit(1000.0))
        .alias("first_pause"),
        F.min("event_id").alias("first_event_id"),
    )
