"""Event-level operators: de-duplication, filters and per-event annotations.

Sessions are ordered by `event_id`. Rows that repeat an `(id, event_id)` pair
are exact copies, so keeping one of them is exact de-duplication.

Ordered per-session logic (the previous event's release, running counts of
delimiter keys, numbering of activity runs) is computed without putting a
whole session into one task: events are cut into chunks of `event_id div
chunk_size`, each chunk is scanned in order on its own, and the few values
that cross a chunk boundary come from a small per-chunk summary table whose
prefix sums are joined back. Most sessions are a single chunk and need none. A session holding a large share of all rows is
then spread over many tasks, and no step holds more than one chunk in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytrail.functions.vocabulary import KEYPRESS_ACTIVITIES, SEGMENT_DELIMITERS
from keytrail.operators.medians import maybe_broadcast
from keytrail.schemas import KEYSTROKE_COLUMNS
from keytrail.sources.storage import materialize

DEFAULT_CHUNK_SIZE = 4096
#: Activities whose runs are production (p) and revision (r) bursts.
RUN_ACTIVITIES = {"p": "Input", "r": "Remove/Cut"}


def deduplicate(events: DataFrame) -> DataFrame:
    """Keep one row per (id, event_id); repeated rows are identical copies."""
    return events.dropDuplicates(["id", "event_id"])


def is_keypress(activity: Column | str = "activity") -> Column:
    """True for Input and Remove/Cut events (exact, case-sensitive)."""
    c = F.col(activity) if isinstance(activity, str) else activity
    return c.isin(*KEYPRESS_ACTIVITIES)


def production_edits(events: DataFrame) -> DataFrame:
    """Distinct events that edit the text: activity is not exactly Nonproduction."""
    return deduplicate(events).where(F.col("activity") != "Nonproduction")


def keypress_events(events: DataFrame) -> DataFrame:
    """Distinct events whose activity is Input or Remove/Cut."""
    return deduplicate(events).where(is_keypress())


def literal_changes(events: DataFrame) -> DataFrame:
    """Distinct events whose text change is literal text, not `a => b` nor NoChange."""
    tc = F.col("text_change")
    return (
        deduplicate(events.select("id", "event_id", "activity", "text_change"))
        .where(tc.isNotNull() & ~tc.contains("=>") & (tc != "NoChange"))
    )


def _is(value: Column, wanted: str) -> Column:
    return F.coalesce(value == wanted, F.lit(False))


def _flag(column: str, value: str) -> Column:
    return _is(F.col(column), value).cast("int")


def _within_chunks(x: DataFrame) -> DataFrame:
    """Distinct events with what their own chunk tells: earlier delimiters, run starts and the previous release."""
    w = Window.partitionBy("id", "_ck").orderBy("event_id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Copies of an event stand side by side and are alike, so the row before the first one is as good as any.
    x = x.select(
        "*", F.lag("event_id").over(w).alias("_prev_event"), F.lag("up_time").over(w).alias("_prev_up_local"),
        F.lag("activity").over(w).alias("_prev_act"))
    x = x.where(F.col("_prev_event").isNull() | (F.col("_prev_event") != F.col("event_id")))
    flags = {seg: _flag("up_event", key) for seg, key in SEGMENT_DELIMITERS}
    starts = {
        kind: (_is(F.col("activity"), act) & ~_is(F.col("_prev_act"), act)).cast("int") for kind, act in RUN_ACTIVITIES.items()}
    return x.select(
        "*", F.col("_prev_event").isNull().alias("_head"),
        *[flag.alias(f"_f_{seg}") for seg, flag in flags.items()],
        *[(F.sum(flag).over(upto) - flag).alias(f"_l_{seg}") for seg, flag in flags.items()],
        *[F.sum(start).over(upto).alias(f"_l_{kind}") for kind, start in starts.items()],
    ).drop("_prev_event", "_prev_act")


def _carried(flags: list[str]) -> list[str]:
    return ["_fix_p", "_fix_r", *[f"_o_{name}" for name in (*flags, *RUN_ACTIVITIES)]]


def _chunk_summary(x: DataFrame) -> DataFrame | None:
    """The values that cross chunk boundaries, for each chunk of the sessions that have several; None without such sessions."""
    spans = x.groupBy("id").agg(F.min("_ck").alias("first"), F.max("_ck").alias("last"))
    long = materialize(spans.where("first != last").select("id"), "long_sessions")
    n = long.count()
    if not n:
        return None
    flags = [seg for seg, _ in SEGMENT_DELIMITERS]
    x = x.select("id", "_ck", "event_id", "up_time", "activity", "up_event").join(maybe_broadcast(long, n), "id", "left_semi")
    summary = _within_chunks(x).groupBy("id", "_ck").agg(
        F.max_by("up_time", "event_id").alias("_c_last_up"),
        F.max_by("activity", "event_id").alias("_c_last_act"),
        F.min_by("activity", "event_id").alias("_c_first_act"),
        *[F.sum(f"_f_{seg}").alias(f"_c_{seg}") for seg in flags],
        # Run starts are counted up, so the last number is their sum.
        *[F.max(f"_l_{kind}").alias(f"_c_{kind}") for kind in RUN_ACTIVITIES],
    )
    wc = Window.partitionBy("id").orderBy("_ck")
    prior = wc.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        "*",
        F.lag("_c_last_up").over(wc).alias("_prev_up_chunk"),
        (F.row_number().over(wc) == 1).alias("_first_chunk"),
        *[
            # A chunk that opens with the same activity the previous chunk ended
            # with continues that run rather than starting a new one.
            (_is(F.col("_c_first_act"), act) & _is(F.lag("_c_last_act").over(wc), act)).cast("int").alias(f"_fix_{kind}")
            for kind, act in RUN_ACTIVITIES.items()
        ],
    )
    return summary.select(
        "id", "_ck", "_prev_up_chunk", "_first_chunk", "_fix_p", "_fix_r",
        *[F.coalesce(F.sum(f"_c_{seg}").over(prior), F.lit(0)).alias(f"_o_{seg}") for seg in flags],
        *[
            F.coalesce(F.sum(F.col(f"_c_{k}") - F.col(f"_fix_{k}")).over(prior), F.lit(0)).alias(f"_o_{k}")
            for k in RUN_ACTIVITIES
        ],
    )


def annotate(events: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """De-duplicate events and add the ordered per-session annotations.

    Added columns:
      is_first      the session's first event (lowest event_id)
      prev_up_time  up_time of the previous event of the session, NULL for the first
      gap_ms        |down_time - prev_up_time| in ms, 0 for the first event
      word_id, sentence_id, paragraph_id
                    number of earlier events whose up_event is Space, '.' or Enter;
                    the first event takes its own flag, so a leading delimiter
                    joins the next segment
      p_run, r_run  1-based ordinal of the event's maximal run of consecutive
                    Input (p) or Remove/Cut (r) events; NULL for other events
    """
    x = events.where(F.col("id").isNotNull() & F.col("event_id").isNotNull())
    x = x.withColumn("_ck", F.expr(f"event_id div {int(chunk_size)}"))
    summary = _chunk_summary(x)
    x = _within_chunks(x)
    flags = [seg for seg, _ in SEGMENT_DELIMITERS]
    if summary is None:
        y = x.select(
            "*", F.lit(None).cast("long").alias("_prev_up_chunk"), F.lit(True).alias("_first_chunk"),
            *[F.lit(0).alias(c) for c in _carried(flags)])
    else:
        y = x.join(summary, ["id", "_ck"], "left").withColumns(
            {"_first_chunk": F.coalesce("_first_chunk", F.lit(True)),
             **{c: F.coalesce(c, F.lit(0)) for c in _carried(flags)}})
    first = F.col("_head") & F.col("_first_chunk")
    prev_up = F.when(F.col("_head"), F.col("_prev_up_chunk")).otherwise(F.col("_prev_up_local"))
    out = [
        first.alias("is_first"),
        prev_up.alias("prev_up_time"),
        F.when(first, F.lit(0).cast("long"))
        .otherwise(F.abs(F.col("down_time") - prev_up)).alias("gap_ms"),
    ]
    for seg in flags:
        out.append(
            F.when(first, F.col(f"_f_{seg}"))
            .otherwise(F.col(f"_o_{seg}") + F.col(f"_l_{seg}"))
            .cast("long").alias(seg)
        )
    for kind, act in RUN_ACTIVITIES.items():
        out.append(
            F.when(F.col("activity") == act, F.col(f"_o_{kind}") + F.col(f"_l_{kind}") - F.col(f"_fix_{kind}"))
            .cast("long").alias(f"{kind}_run")
        )
    keep = [c for c in events.columns]
    return y.select(*keep, *out)


def has_null(columns: list[str] = KEYSTROKE_COLUMNS) -> Column:
    """True when any of the given columns is NULL."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def event_gaps(annotated: DataFrame) -> DataFrame:
    """Pause in seconds between the previous event's release and this press."""
    return annotated.select("id", "event_id", (F.col("gap_ms") / F.lit(1000.0)).alias("time_diff"))


def segment_ids(annotated: DataFrame) -> DataFrame:
    """Word, sentence and paragraph segment numbers of every distinct event."""
    return annotated.select("id", "event_id", "word_id", "sentence_id", "paragraph_id")


def burst_runs(annotated: DataFrame) -> DataFrame:
    """Production and revision run ordinals of every distinct event."""
    return annotated.select("id", "event_id", "p_run", "r_run")


def running_totals(
    df: DataFrame,
    order: str,
    sums: dict[str, Column] | None = None,
    maxes: dict[str, Column] | None = None,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Inclusive running sums and maxima per session in `order` order.

    The same chunked scan as `annotate`: each chunk of `order div chunk_size`
    is ordered on its own and a per-chunk summary supplies what came before,
    so a long session is spread over many tasks. `order` must be unique
    within a session.
    """
    sums = sums or {}
    maxes = maxes or {}
    w = Window.partitionBy("id", "_ck").orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = df.withColumn("_ck", F.expr(f"`{order}` div {int(chunk_size)}"))
    x = x.select(
        "*",
        *[expr.alias(f"_v_{n}") for n, expr in sums.items()],
        *[expr.alias(f"_m_{n}") for n, expr in maxes.items()],
    )
    x = x.select(
        "*",
        *[F.sum(f"_v_{n}").over(upto).alias(f"_ls_{n}") for n in sums],
        *[F.max(f"_m_{n}").over(upto).alias(f"_lm_{n}") for n in maxes],
    )
    summary = x.groupBy("id", "_ck").agg(
        *[F.sum(f"_v_{n}").alias(f"_cs_{n}") for n in sums],
        *[F.max(f"_m_{n}").alias(f"_cm_{n}") for n in maxes],
    )
    wc = Window.partitionBy("id").orderBy("_ck").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        "id", "_ck",
        *[F.coalesce(F.sum(f"_cs_{n}").over(wc), F.lit(0)).alias(f"_os_{n}") for n in sums],
        *[F.max(f"_cm_{n}").over(wc).alias(f"_om_{n}") for n in maxes],
    )
    y = x.join(summary, ["id", "_ck"], "inner")
    return y.select(
        *df.columns,
        *[(F.col(f"_os_{n}") + F.coalesce(F.col(f"_ls_{n}"), F.lit(0))).alias(n) for n in sums],
        *[F.greatest(F.col(f"_om_{n}"), F.col(f"_lm_{n}")).alias(n) for n in maxes],
    )
