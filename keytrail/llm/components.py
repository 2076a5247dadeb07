"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytrail.llm.sizes import broadcast_if_small
from keytrail.sources.storage import materialize


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every node of `edges`; component is its smallest reachable id.

    In each round every node is merged into the first of its neighbours and itself,
    in an order given by a hash of the ids, and edges between merged nodes vanish.
    Peaks of that order disappear in every round, so long chains take a number of
    rounds that grows with the logarithm of their length. Neighbours are reduced by a
    map-side minimum: a node with many edges is no burden for one task. Each round's
    tables are written to shared storage. Edges with a null end, loops and repeated
    edges are ignored; an empty table gives an empty result.
    """
    rest = materialize(
        edges.select(F.col(a).alias("a"), F.col(b).alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct(),
        "edges",
    )
    merged = None
    while not rest.isEmpty():
        ends = rest.union(rest.select("b", "a"))
        rank = lambda node: F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("id"))
        step = materialize(
            ends.groupBy("a")
            .agg(F.min(rank("b")).alias("b"))
            .select(F.col("a").alias("node"), F.least(rank("a"), "b")["id"].alias("to")),
            "merge_step",
        )
        joined = broadcast_if_small(step)
        if merged is None:
            merged = step.select(F.col("node").alias("id"), F.col("to").alias("at"))
        else:
            merged = materialize(
                merged.join(joined, F.col("at") == F.col("node"), "left").select(
                    "id", F.coalesce("to", "at").alias("at")
                ),
                "merged_nodes",
            )
        to_a = joined.select(F.col("node").alias("a"), F.col("to").alias("a_to"))
        to_b = joined.select(F.col("node").alias("b"), F.col("to").alias("b_to"))
        rest = materialize(
            rest.join(to_a, "a")
            .join(to_b, "b")
            .where(F.col("a_to") != F.col("b_to"))
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
            .distinct(),
            "edges",
        )
    if merged is None:
        return rest.select(F.col("a").alias("id"), F.col("b").alias("component"))
    smallest = merged.groupBy("at").agg(F.min("id").alias("component"))
    return merged.join(smallest.hint("merge"), "at").select("id", "component")
