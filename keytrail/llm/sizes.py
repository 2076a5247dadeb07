"""Choose a join by the checked size of its smaller side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers each that fit easily beside other data in every executor.
BROADCAST_ROWS = 500_000


def is_small(table: DataFrame, most: int = BROADCAST_ROWS) -> bool:
    return table.limit(most + 1).count() <= most


def broadcast_if_small(table: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """`table`, marked for broadcast if it has at most `most` rows; else Spark shuffles both sides.

    Left to itself, Spark would judge a stored table by its compressed files, and send
    through the driver what takes many times their size in memory.
    """
    return F.broadcast(table) if is_small(table, most) else table.hint("merge")
