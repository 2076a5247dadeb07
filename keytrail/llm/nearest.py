"""Exact nearest vectors by inner product, with a scan over quantised approximations."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 64
#: Cells into which the range of each component is cut.
CELLS = 256
#: Vectors and queries whose bounds are held at a time.
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024
#: Vectors and queries that meet in one group, at most (about).
GROUP_VECTORS = 1 << 16
GROUP_QUERIES = 1 << 15
#: Exact scores that are computed at a time.
STEP = 1 << 16

_FOUND = "query_id long, vec_id long, score long"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


class _Block:
    """Vectors with, for each component, the cell of its value, the lowest value and the width of a cell."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        low, high = vectors.min(axis=0).astype(float), vectors.max(axis=0).astype(float)
        self.low, self.width = low, np.maximum((high - low) / CELLS, 1e-9)
        self.cells = np.clip((vectors - low) // self.width, 0, CELLS - 1).astype(np.uint8)


def _first(k: int, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores of each row with their ids, smaller ids first among equal scores."""
    order = np.lexsort((ids, -scores, rows))
    rows = rows[order]
    keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[keep], scores[order][keep], ids[order][keep]


def _search(query_ids: np.ndarray, queries: np.ndarray, blocks: list[_Block], k: int) -> tuple:
    """(rows of `queries`, scores, ids) of the k best vectors for each query, itself left out.

    Bounds of all scores come from the cells. A score is computed only where its upper
    bound reaches the k-th best one known so far.
    """
    weights, sizes = queries.astype(float), np.abs(queries).astype(float)
    best = (np.zeros(0, dtype=np.int64),) * 3
    reached = np.full(len(queries), -np.inf)
    for number, block in enumerate(blocks):
        low, width = block.low, block.width
        # A value lies within half a cell of its cell's middle; the last part covers rounding.
        middle, half = weights @ (low + width / 2), sizes @ width / 2
        half += 1e-3 + 1e-9 * sizes @ np.maximum(np.abs(low), np.abs(low + CELLS * width))
        scaled = (weights * width) @ block.cells.T.astype(float)
        if number == 0 and len(block.ids) > k:
            # One of the k + 1 highest can be the query itself.
            last = len(block.ids) - k - 1
            reached = np.partition(scaled, last, axis=1)[:, last] + middle - half
        rows, places = np.nonzero(scaled >= (reached - middle - half)[:, None])
        for at in range(0, len(rows), STEP):
            row, place = rows[at : at + STEP], places[at : at + STEP]
            other = block.ids[place] != query_ids[row]
            row, place = row[other], place[other]
            scores = np.einsum("ij,ij->i", queries[row], block.vectors[place])
            best = _first(k, *(np.concatenate(x) for x in zip(best, (row, scores, block.ids[place]))))
        full = np.flatnonzero(np.bincount(best[0], minlength=len(queries)) == k)
        reached[full] = best[1][np.searchsorted(best[0], full, side="right") - 1]
    return best


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k vectors with the largest inner product for each query, exactly.

    `vectors` has vec_id (distinct) and embedding. A component x counts as the integer
    floor(64 * x). Rows for which `is_query` holds are matched with every row but
    themselves. Returns query_id, rank (from 1), vec_id and score; equal scores are ranked
    by vec_id, and queries with fewer than k others get them all. Vectors that are null,
    empty, or hold a null or non-finite component take no part. Vectors of different
    lengths are only compared within a length.

    Vectors and queries are dealt into parts, and each pair of parts meets in a group of
    bounded size. There, the cells of a vector-approximation file give bounds of all scores
    with one matrix product, and exact vectors are read only where a bound reaches the k-th
    score. Each group gives k rows per query.
    """
    x = F.col("embedding")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = vectors.where(x.isNotNull() & (F.size(x) > 0) & sound).select(
        "vec_id",
        F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("long")).alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    total, asked = whole.agg(F.count("*"), F.count_if("is_query")).first()
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = math.ceil(asked / GROUP_QUERIES) or 1
    # Small tables are cut further, as long as a part fills a block.
    rows = max(math.ceil(total / GROUP_VECTORS), min(tasks // columns, total // BLOCK_VECTORS), 1)

    def dealt(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Each row once for every part of the other side, in groups that aren't merged into fewer tasks."""
        return (
            table.select("vec_id", "v", F.size("v").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own))
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))
            .repartition(4 * rows * columns, "size", "row", "column").groupBy("size", "row", "column")
        )

    def search(queries: pa.Table, group: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and group.num_rows:
            query_ids, ids = (t.column("vec_id").to_numpy() for t in (queries, group))
            wanted, held = (_matrix(t.column("v")) for t in (queries, group))
            cut = lambda start, most: slice(start, start + most)
            blocks = [_Block(ids[c], held[c]) for c in (cut(n, BLOCK_VECTORS) for n in range(0, len(ids), BLOCK_VECTORS))]
            for part in (cut(n, BLOCK_QUERIES) for n in range(0, len(query_ids), BLOCK_QUERIES)):
                names = query_ids[part]
                row, scores, near = _search(names, wanted[part], blocks, k)
                found.append(pa.table({"query_id": names[row], "vec_id": near, "score": scores}))
        return pa.concat_tables(found) if found else pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        dealt(whole.where("is_query"), "column", columns, "row", rows)
        .cogroup(dealt(whole, "row", rows, "column", columns))
        .applyInArrow(search, _FOUND)
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
