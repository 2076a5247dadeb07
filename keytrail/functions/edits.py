"""Parsing of editing events into what they do to a text.

Offsets follow slice semantics on code points: an index past the end means
the end, and a negative index i means max(len + i, 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytrail.functions.vocabulary import MOVE_PATTERN

REPLACE_SEPARATOR = " => "
_LONG_MAX = 9223372036854775807


def edit_kind(activity: Column | None = None) -> Column:
    a = F.col("activity") if activity is None else activity
    return (
        F.when(a == "Replace", F.lit("replace"))
        .when(a == "Remove/Cut", F.lit("remove"))
        .when(a.rlike(MOVE_PATTERN), F.lit("move"))
        .otherwise(F.lit("insert"))
    )


def _move_offset(i: int) -> Column:
    # Offsets too large for a long still mean "past the end".
    raw = F.regexp_extract(F.col("activity"), MOVE_PATTERN, i)
    return F.when(F.col("activity").rlike(MOVE_PATTERN), F.coalesce(raw.try_cast("bigint"), F.lit(_LONG_MAX)))


def parsed_edit_columns() -> list[Column]:
    """kind, old_text, new_text and the four move offsets of an editing event."""
    kind = edit_kind()
    tc = F.col("text_change")
    has_sep = F.coalesce(tc.contains(REPLACE_SEPARATOR), F.lit(False))
    old = (
        F.when(kind == "replace", F.when(has_sep, F.split_part(tc, F.lit(REPLACE_SEPARATOR), F.lit(1))))
        .when(kind.isin("remove", "move"), tc)
    )
    new = (
        F.when(kind == "replace", F.when(has_sep, F.split_part(tc, F.lit(REPLACE_SEPARATOR), F.lit(2))))
        .when(kind.isin("insert", "move"), tc)
    )
    return [
        kind.alias("kind"), old.alias("old_text"), new.alias("new_text"),
        *[_move_offset(i).alias(name) for i, name in
          enumerate(["from_start", "from_end", "to_start", "to_end"], start=1)],
    ]


def with_edits(events: DataFrame) -> DataFrame:
    """Add `edit`: what an event does to a text t, or NULL if it does nothing.

    A splice gives `t[:start] + new_text + t[end:]`; a move has the four offsets instead.
    The columns are added step by step, so that no pattern is matched twice for an event.
    """
    kind, p, old_length = F.col("_kind"), F.col("cursor_position"), F.char_length("_old")
    tc = F.col("text_change")
    offsets = F.when(kind == "move", F.regexp_extract_all("activity", F.lit(r"(\d+)"), F.lit(1)))
    # Offsets too large for a long still mean "past the end".
    offset = lambda i: F.when(kind == "move", F.coalesce(F.col("_offsets")[i].try_cast("bigint"), F.lit(_LONG_MAX)))
    edit = F.struct(
        "event_id",
        F.col("_start").cast("long").alias("start"),
        (F.col("_start") + old_length).cast("long").alias("end"),
        F.col("_new").alias("new_text"),
        *[offset(i).alias(name) for i, name in enumerate(["from_start", "from_end", "to_start", "to_end"])],
    )
    return (
        events.withColumn("_kind", F.when(F.col("activity") != "Nonproduction", edit_kind()))
        .withColumn("_parts", F.when(kind == "replace", F.split(tc, REPLACE_SEPARATOR, -1)))
        .withColumn("_offsets", offsets)
        .withColumn("_old", F.when(kind == "replace", F.get("_parts", F.lit(0))).when(kind == "remove", tc).when(kind == "insert", ""))
        .withColumn("_new", F.when(kind == "replace", F.get("_parts", F.lit(1))).when(kind == "insert", tc).when(kind == "remove", ""))
        .withColumn("_start", F.when(kind == "remove", p).otherwise(p - F.char_length("_new")))
        .withColumn("edit", F.when((kind == "move") | (F.col("_start") + old_length).isNotNull(), edit))
        .drop("_kind", "_parts", "_offsets", "_old", "_new", "_start")
    )
