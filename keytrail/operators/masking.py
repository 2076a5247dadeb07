"""Mask raw keystroke logs, so that they tell how a text was written but not what it says."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _masked(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"[\p{L}\p{Nd}]"), F.lit("q"))


def mask_keystrokes(events: DataFrame) -> DataFrame:
    """`events` with every letter and decimal digit of the texts turned into one `q`.

    Texts keep their length in code points, so every cursor position still fits. The change
    `NoChange` and key names of several characters, such as `Space`, are no text and stay.
    """
    change = F.col("text_change")
    key = lambda name: F.when(F.char_length(name) == 1, _masked(F.col(name))).otherwise(F.col(name))
    return events.withColumns({
        "text_change": F.when(change == "NoChange", change).otherwise(_masked(change)),
        "down_event": key("down_event"),
        "up_event": key("up_event"),
    })
