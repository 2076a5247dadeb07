"""The 137 per-session features of the event log.

One shuffle by (id, chunk) orders the events; windows annotate them; then
every block is an aggregation that Spark combines map-side before its
shuffle by session. The per-session blocks are hash-partitioned by `id`
alike, so joining them adds no exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytrail.operators import bursts, counts, pauses, profile
from keytrail.operators.events import annotate, is_keypress
from keytrail.operators.medians import DETECT, group_medians, large_groups
from keytrail.sources.storage import materialize

TIME_RATIO_COLUMNS = [
    "p_bursts_timeratio", "r_bursts_timeratio", "action_timeratio", "pause_timeratio",
    "pausecount_timeratio", "word_time_ratio", "word_event_ratio", "event_time_ratio",
]

LOG_FEATURE_COLUMNS = (
    ["keys_per_second"]
    + counts.EVENT_COUNT_COLUMNS
    + profile.NUMERIC_PROFILE_COLUMNS
    + ["activity", "down_event", "up_event", "text_change"]
    + pauses.PAUSE_FEATURE_COLUMNS
    + bursts.BURST_FEATURE_COLUMNS
    + TIME_RATIO_COLUMNS
)


def time_ratio_columns() -> list[Column]:
    """Shares and rates per second of session time D = up_time_max / 1000.

    `word_event_ratio` repeats `word_time_ratio` and `pausecount_timeratio`
    counts only pauses of (2, 3] s; both are kept as the feature set defines
    them. Any NULL operand or D = 0 gives NULL.
    """
    d = F.col("up_time_max") / F.lit(1000.0)
    return [
        F.try_divide(F.col("p_burst_timespent_sum"), d).alias("p_bursts_timeratio"),
        F.try_divide(F.col("r_burst_timespent_sum"), d).alias("r_bursts_timeratio"),
        F.try_divide(F.col("action_time_sum").cast("double"), F.col("up_time_max").cast("double")).alias("action_timeratio"),
        F.try_divide(F.col("iw_total_pause_time"), d).alias("pause_timeratio"),
        F.try_divide(F.col("iw_pauses_2_sec").cast("double"), d).alias("pausecount_timeratio"),
        F.try_divide(F.col("word_count_max").cast("double"), d).alias("word_time_ratio"),
        F.try_divide(F.col("word_count_max").cast("double"), d).alias("word_event_ratio"),
        F.try_divide(F.col("event_id_max").cast("double"), d).alias("event_time_ratio"),
    ]


def session_block(annotated: DataFrame, large=DETECT) -> DataFrame:
    """Typing rate, event counts, numeric profile and keypress pauses.

    Plain sums, counts and extremes form one aggregation that runs in
    generated code; the exact medians come from `group_medians`, whose
    buffers stay bounded even for a session with a large share of all rows.
    """
    plain = (
        annotated.groupBy("id")
        .agg(
            *profile.typing_rate_agg(),
            *counts.event_counts_agg(),
            *profile.numeric_profile_agg(with_medians=False),
            *pauses.keypress_pause_agg(with_median=False),
        )
        .where(F.col("_keypresses") > 0)
        .drop("_keypresses")
    )
    iw = "iw_median_pause_time"
    medians = group_medians(annotated, "id", profile.numeric_median_measures() + [(iw, pauses.keypress_gap())],
                            large=large)
    medians = medians.withColumn(iw, F.col(iw) / F.lit(1000.0))
    return plain.join(medians, "id", "left")


def log_features_wide(events: DataFrame, chunk_size: int | None = None) -> DataFrame:
    """One row per session with a keypress: `id` and the 137 features in order."""
    annotated = annotate(events) if chunk_size is None else annotate(events, chunk_size)
    annotated = materialize(annotated, "annotated_events")
    large = large_groups(annotated, "id")
    main = session_block(annotated, large)
    distinct = counts.distinct_counts(annotated)
    segments = pauses.segment_pause_features(annotated, large)
    burst = bursts.burst_features(annotated)
    wide = (
        main.join(distinct, "id", "left")
        .join(segments, "id", "left")
        .join(burst, "id", "left")
    )
    wide = wide.select("*", *time_ratio_columns())
    return wide.select("id", *LOG_FEATURE_COLUMNS)


def to_long(wide: DataFrame, features: list[str]) -> DataFrame:
    """(id, pos, feature, value) rows from a wide table, values as double."""
    entries = [
        F.struct(F.lit(i).alias("pos"), F.lit(name).alias("feature"), F.col(name).cast("double").alias("value"))
        for i, name in enumerate(features)
    ]
    return (
        wide.select("id", F.inline(F.array(*entries)))
        .select("id", "pos", "feature", "value")
    )


def log_features(events: DataFrame) -> DataFrame:
    """Long form: exactly 137 rows per session with a keypress."""
    return to_long(log_features_wide(events), LOG_FEATURE_COLUMNS)


def time_ratios(events: DataFrame) -> DataFrame:
    return log_features_wide(events).select("id", *TIME_RATIO_COLUMNS)


def keypress_sessions(annotated: DataFrame) -> DataFrame:
    return annotated.where(is_keypress()).select("id").distinct()
