"""Near-duplicate vectors through an index of pivot permutations.

A few reference vectors (pivots) are chosen from the table. Each vector is described by its
nearest pivots; vectors with a small angle between them have most of these in common.
Inverted lists name the vectors near each pivot. Vectors that share pivots meet there and
are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytrail.llm.components import connected_components
from keytrail.llm.sizes import broadcast_if_small
from keytrail.sources.storage import materialize

SIMILARITY = 0.9
#: Nearest pivots that describe a vector, and how many of them two vectors must share to be compared.
NEAREST = 10
SHARED = 2
#: Pivots grow with the square root of the number of vectors, up to this many.
MOST_PIVOTS = 16_384
#: Vectors on either side that a task compares at once.
BLOCK = 2048


def usable(x: Column) -> Column:
    """Whether an array of numbers has a direction: not null or zero, and all components finite."""
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(sound & F.exists(x, lambda v: v != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array, kind: type = np.float64) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, without overflow for very large or small components."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def choose_pivots(sample: np.ndarray, similarity: float) -> np.ndarray:
    """Directions of `sample`, without those that are near copies of an earlier one.

    A dense group of vectors thus gives few pivots, which all its members share.
    """
    left, chosen = _directions(sample), []
    while len(left):
        chosen.append(left[0])
        left = left[left @ left[0] < similarity]
    return np.array(chosen)


def _described(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add `pivots`: the numbers of each vector's nearest pivots, ascending."""
    most = min(NEAREST, len(pivots))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                near = _directions(_matrix(block.column("embedding"))) @ pivots.T
                order = np.sort(np.argpartition(-near, most - 1, axis=1)[:, :most].astype(np.int32), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*block.columns, pa.ListArray.from_arrays(np.arange(0, order.size + 1, most, dtype=np.int32), order.ravel())],
                    names=[*block.schema.names, "pivots"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInArrow(describe, f"id long, copies long, embedding {kind}, pivots array<int>")


def _shared_before(pivot: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many pivots below `pivot` each row of `left` shares with each row of `right`."""
    shared = np.zeros((len(left), len(right)), dtype=np.uint8)
    sides = []
    for side in (left, right):
        row, place = np.nonzero(side < pivot)
        lists: dict[int, list[int]] = {}
        for name, r in zip(side[row, place].tolist(), row.tolist()):
            lists.setdefault(name, []).append(r)
        sides.append(lists)
    for name, rows in sides[0].items():
        if name in sides[1]:
            shared[np.ix_(rows, sides[1][name])] += 1
    return shared


def _smallest_reachable(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the nodes on both sides of a table of links, the smallest id reachable over these links."""
    none = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(linked, right, none).min(axis=1))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], none).min(axis=0))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def _links(described: DataFrame, similarity: float, shared: int) -> DataFrame:
    """(id, links, near): for each vector with links found in a list, their number and the smallest id reachable there.

    Vectors that share pivots meet in several lists. They are compared in that of the
    `shared`-th pivot they have in common, so each link is found once.
    """
    posted = described.select("id", F.explode(F.slice("pivots", shared, NEAREST)).alias("pivot"))
    # One row for each pivot.
    sizes = F.broadcast(
        materialize(posted.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).alias("parts")), "list_sizes"))
    part, other = F.pmod(F.xxhash64("id"), "parts"), F.col("other")
    members = (
        described.select("*", F.explode(F.slice("pivots", shared, NEAREST)).alias("pivot"))
        .join(sizes, "pivot")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("id", "copies", "embedding", "pivots", "pivot", "part",
                F.least("part", other).alias("row"), F.greatest("part", other).alias("column"))
    )

    def compare(group: pa.Table) -> pa.Table:
        pivot, row, column = (group.column(c)[0].as_py() for c in ("pivot", "row", "column"))
        part = group.column("part").to_numpy()
        ids, copies = (group.column(c).to_numpy() for c in ("id", "copies"))
        pivots, at = _matrix(group.column("pivots"), np.int32), _directions(_matrix(group.column("embedding")))
        a, b = np.flatnonzero(part == row), np.flatnonzero(part == column)
        linked = _shared_before(pivot, pivots[a], pivots[b]) == shared - 1
        linked &= at[a] @ at[b].T >= similarity
        if row == column:
            np.fill_diagonal(linked, False)
        near_a, near_b = _smallest_reachable(linked, ids[a], ids[b])
        found = [(ids[a], linked @ copies[b], near_a)]
        if row != column:
            found.append((ids[b], copies[a] @ linked, near_b))
        ids, links, near = (np.concatenate(x) for x in zip(*found))
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some], "near": near[some]})

    return members.groupBy("pivot", "row", "column").applyInArrow(compare, "id long, links long, near long")


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Link vectors whose cosine is at least `similarity`, and group them by their links.

    `vectors` has vec_id and embedding; other columns are not read. Links below `similarity`
    are never made. Some just above it can be missed; see `NEAREST` and `SHARED`.

    Returns for each row vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable over links) and kept (whether that is its own). Vectors that
    are null, empty, zero, or hold a null or non-finite component link with nothing, nor do rows without
    vec_id. Repeated rows are copies and linked. Vectors are compared only with those of the same length.
    """
    named = vectors.select("vec_id", "embedding", (usable(F.col("embedding")) & F.col("vec_id").isNotNull()).alias("usable"))
    distinct = materialize(
        named.where("usable").groupBy("embedding").agg(F.min("vec_id").cast("long").alias("id"), F.count("*").alias("copies"))
        .select("id", "copies", "embedding"),
        "distinct_vectors",
    )
    found = None
    for row in distinct.groupBy(F.size("embedding").alias("size")).count().collect():
        wanted = min(MOST_PIVOTS, 64 + 4 * math.isqrt(row["count"]))
        same_size = distinct.where(F.size("embedding") == row["size"])
        sample = same_size.orderBy(F.xxhash64("id"), "id").limit(wanted).select("embedding").toArrow()
        pivots = choose_pivots(_matrix(sample.column("embedding")), similarity)
        described = materialize(_described(same_size, pivots), "described_vectors")
        links = _links(described, similarity, min(SHARED, len(pivots)))
        found = links if found is None else found.union(links)
    if found is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"),
                              F.lit(True).alias("kept"))
    found = materialize(found, "vector_links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    copied = broadcast_if_small(distinct.where("copies > 1").withColumn("usable", F.lit(True)), BLOCK)
    name = F.col("vec_id").cast("long")
    return (
        named.join(copied, ["embedding", "usable"], "left")
        .select("vec_id", F.coalesce("id", name).alias("id"), F.coalesce("copies", F.lit(1)).alias("copies"))
        .join(links.hint("merge"), "id", "left")
        .join(components.hint("merge"), "id", "left")
        .select(
            "vec_id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
            F.coalesce(F.coalesce("component", "id") == name, F.lit(True)).alias("kept"),
        )
    )
