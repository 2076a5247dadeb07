"""Session-level reports: typed word runs and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytrail.operators.events import annotate, has_null, is_keypress, literal_changes, running_totals
from keytrail.operators.medians import group_medians
from keytrail.sources.storage import materialize


def typed_word_runs(events: DataFrame) -> DataFrame:
    """Lengths of the maximal runs of 'q' in each session's joined literal changes.

    The literal changes are joined in event order, so a run may continue across
    events. Instead of building each session's joined string, every change is
    cut into a leading run, complete inner runs and a trailing run; runs that
    cross events are then summed per boundary, whose number comes from a
    running count of changes that are not all 'q'. Output: (id, run_length).
    """
    lit = literal_changes(events)
    tc = F.col("text_change")
    all_q = tc.rlike(r"^q*\z")  # an empty change ends no run
    lead = F.char_length(F.regexp_extract(tc, "^q*", 0))
    trail = F.char_length(F.regexp_extract(tc, r"q*\z", 0))
    runs = F.transform(F.regexp_extract_all(tc, F.lit("q+"), F.lit(0)), lambda r: F.char_length(r))
    inner_n = F.size(runs) - (lead > 0).cast("int") - (trail > 0).cast("int")
    rows = lit.select(
        "id", "event_id",
        all_q.alias("all_q"),
        F.when(all_q, F.char_length(tc)).otherwise(lead).alias("lead"),
        F.when(all_q, F.lit(0)).otherwise(trail).alias("trail"),
        F.when(~all_q & (inner_n > 0), F.slice(runs, F.when(lead > 0, 2).otherwise(1), inner_n)).alias("inner"),
    )
    ranked = running_totals(rows, "event_id", sums={"breaks": (~F.col("all_q")).cast("long")})
    inner = ranked.select("id", F.explode("inner").alias("run_length")).select(
        "id", F.col("run_length").cast("long").alias("run_length"))
    pieces = ranked.select(
        "id",
        F.explode(F.array(
            F.struct(F.when(F.col("all_q"), F.col("breaks") + 1).otherwise(F.col("breaks")).alias("k"),
                     F.col("lead").alias("n")),
            F.struct((F.col("breaks") + 1).alias("k"), F.col("trail").alias("n")),
        )).alias("p"),
    )
    crossing = (
        pieces.groupBy("id", F.col("p.k").alias("k")).agg(F.sum("p.n").cast("long").alias("run_length"))
        .where(F.col("run_length") > 0)
        .select("id", "run_length")
    )
    return inner.unionByName(crossing)


def typed_word_stats(events: DataFrame) -> DataFrame:
    """Statistics of typed word lengths per session with a literal change.

    Std and skew are population forms; with no run all but skew are 0; skew is
    NULL when the spread is 0 or there is no run.
    """
    sessions = literal_changes(events).select("id").distinct()
    runs = materialize(typed_word_runs(events), "typed_word_runs")
    stats = runs.groupBy("id").agg(
        F.count("*").alias("n"),
        F.avg("run_length").alias("mean"),
        F.max("run_length").alias("max"),
        F.stddev_pop("run_length").alias("std"),
        F.skewness("run_length").alias("skew"),
    ).join(group_medians(runs, "id", [("median", F.col("run_length"))]), "id", "left")
    j = sessions.join(stats, "id", "left")
    return j.select(
        "id",
        F.coalesce("n", F.lit(0)).cast("long").alias("input_word_count"),
        F.coalesce("mean", F.lit(0.0)).alias("input_word_length_mean"),
        F.coalesce("max", F.lit(0)).cast("long").alias("input_word_length_max"),
        F.coalesce("std", F.lit(0.0)).alias("input_word_length_std"),
        F.coalesce("median", F.lit(0.0)).alias("input_word_length_median"),
        F.when(F.col("std") > 0, F.col("skew")).alias("input_word_length_skew"),
    )


def delivery_positions(raw: DataFrame) -> DataFrame:
    """Rows with `position`: file order, then row order within the file, as delivered.

    Files are numbered in path order from the distinct file paths of the scan
    itself (one row per file, so the ordering window is small), and the
    numbers are joined back; adaptive execution broadcasts that table when it
    is small enough. Positions are unique: a file's rows occupy their own
    block of 2^40 numbers.
    """
    rows = raw.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = rows.select("_file").distinct()
    numbered = files.select(
        "_file", (F.row_number().over(Window.orderBy("_file")) - 1).cast("long").alias("_file_no"))
    return rows.join(numbered, "_file").select(
        *raw.columns,
        (F.col("_file_no") * F.lit(1 << 40) + F.col("_row")).alias("position"),
    )


def session_quality_report(raw: DataFrame) -> DataFrame:
    """Per session: repeats, delivery disorder, gaps in event numbers, NULLs and shape.

    `raw` must be the table as delivered (a file scan), since delivery order is
    read from each row's file and position.
    """
    delivered = running_totals(
        delivery_positions(raw).select("id", "event_id", "position"),
        "position",
        maxes={"max_before": F.col("event_id")},
    )
    delivery = delivered.groupBy("id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("event_id") < F.col("max_before")).alias("out_of_order"),
    )
    ev = annotate(raw)
    shape = ev.groupBy("id").agg(
        F.count("*").alias("events"),
        (F.max("event_id") - F.min("event_id") + 1 - F.count("*")).alias("missing_event_ids"),
        F.count_if(has_null()).alias("null_rows"),
        F.count_if(is_keypress()).alias("keypresses"),
        F.bool_and(F.col("activity") == "Nonproduction").alias("nonproduction_only"),
        F.count_if(F.col("down_time") < F.col("prev_up_time")).alias("overlapping"),
    )
    return delivery.join(shape, "id").select(
        "id", "rows", (F.col("rows") - F.col("events")).alias("repeated_rows"), "events", "out_of_order",
        "missing_event_ids", "null_rows", "keypresses", "nonproduction_only", "overlapping",
    )
