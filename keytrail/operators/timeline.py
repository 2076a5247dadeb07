"""How a text grew: characters produced and removed per minute of writing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytrail.functions.edits import parsed_edit_columns
from keytrail.operators.events import production_edits

MINUTE_MS = 60_000


def burst_timeline(events: DataFrame) -> DataFrame:
    """One row per session and minute with an edit: characters put in and taken out, with running totals.

    Inserts and replacements produce text, removals and replacements remove it; moves do
    neither. Lengths are those that the log states, whether or not an edit fits the text.
    Minutes are summed before the running totals, so these sort few rows per session.
    """
    edits = production_edits(events).select(
        "id", F.floor(F.col("down_time") / MINUTE_MS).alias("minute"), *parsed_edit_columns()
    )
    length = lambda text, *kinds: F.coalesce(F.when(F.col("kind").isin(*kinds), F.char_length(text)), F.lit(0))
    minutes = edits.groupBy("id", "minute").agg(
        F.sum(length("new_text", "insert", "replace")).alias("produced"),
        F.sum(length("old_text", "remove", "replace")).alias("removed"),
    )
    so_far = Window.partitionBy("id").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    return minutes.select(
        "*", F.sum("produced").over(so_far).alias("produced_total"), F.sum("removed").over(so_far).alias("removed_total")
    )
