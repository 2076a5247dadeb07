"""Exact per-group medians that stay bounded when one group is very large.

A median needs all values of its group in one place, which is fine for ordinary
sessions but not for a session holding a large share of all rows. Groups are
therefore split by size:

- groups with at most `group_limit` rows are brought together by a shuffle and
  sorted, many at a time, with one group at most kept from batch to batch;
- larger groups find their two middle order statistics by rounds of
  histograms. Each round counts the candidate values per (group, bucket),
  which Spark combines map-side, so no task ever holds a large group's raw
  values; the bucket holding the wanted rank becomes the next round's range.
  With `buckets` buckets per round, a range of R integers takes
  ceil(log(R) / log(buckets)) rounds.

The result equals the built-in median bit for bit: the two order statistics
are interpolated with the same arithmetic, `0.5 * a + 0.5 * b`.

Values must be integral (they are cast to bigint); NULLs are skipped. Only the
number of large groups and the widest value range reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytrail.sources.storage import materialize

# Rows above which a group is no longer sorted in one task.
DEFAULT_GROUP_LIMIT = 200_000
# Histogram buckets per narrowing round.
DEFAULT_BUCKETS = 4096
# Most large groups whose key table is broadcast; beyond it the joins shuffle
# and adaptive execution splits skewed partitions.
BROADCAST_GROUPS = 200_000


def maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_GROUPS else df


def _cut(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small table by writing it to shared storage."""
    return materialize(df, "median_ranges")


def _rounds(span: int, buckets: int) -> int:
    """Narrowing rounds until every range holds one value; a range shrinks to span div buckets."""
    n = 0
    while span > 0:
        span //= buckets
        n += 1
    return n


def _order_statistics(stacked: DataFrame, key: str, buckets: int) -> DataFrame:
    """(key, measure, median) for the stacked (key, measure, v) rows of large groups."""
    spark = stacked.sparkSession
    stats = stacked.groupBy(key, "measure").agg(
        F.count("v").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
    # Ranks of the two middle values (0-based); equal for an odd count.
    targets = stats.select(
        key, "measure", "low", "high",
        F.explode(F.array(
            F.struct(F.lit(0).alias("t"), F.floor((F.col("n") - 1) / 2).cast("long").alias("rank")),
            F.struct(F.lit(1).alias("t"), F.ceil((F.col("n") - 1) / 2).cast("long").alias("rank")),
        )).alias("target"),
    ).select(key, "measure", "target.t", "target.rank", "low", "high")
    targets = _cut(targets)
    summary = targets.agg(F.count("*").alias("rows"), F.max(F.col("high") - F.col("low")).alias("span")).first()
    rows, span = summary["rows"], summary["span"]
    if not rows:
        return spark.createDataFrame([], f"{key} string, measure string, median double")
    by_target = Window.partitionBy(key, "measure", "t").orderBy("bucket")
    for _ in range(_rounds(span, buckets)):
        # Buckets of equal integer width covering [low, high]; at most `buckets` of them.
        t = targets.withColumn("width", F.expr(f"(high - low) div {buckets} + 1"))
        hist = (
            stacked.join(maybe_broadcast(t.select(key, "measure", "t", "low", "high", "width"), rows),
                         [key, "measure"])
            .where(F.col("v").between(F.col("low"), F.col("high")))
            .select(key, "measure", "t", F.expr("(v - low) div width").alias("bucket"))
            .groupBy(key, "measure", "t", "bucket").count()
        )
        below = F.coalesce(
            F.sum("count").over(by_target.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long")
        hist = hist.withColumn("below", below)
        picked = hist.join(t, [key, "measure", "t"]).where(
            (F.col("below") <= F.col("rank")) & (F.col("rank") < F.col("below") + F.col("count")))
        start = F.col("low") + F.col("bucket") * F.col("width")
        targets = picked.select(
            key, "measure", "t",
            (F.col("rank") - F.col("below")).alias("rank"),
            start.alias("low"),
            F.least(F.col("high"), start + F.col("width") - 1).alias("high"),
        )
        targets = _cut(targets)
    values = targets.groupBy(key, "measure").agg(
        F.max(F.when(F.col("t") == 0, F.col("low"))).cast("double").alias("a"),
        F.max(F.when(F.col("t") == 1, F.col("low"))).cast("double").alias("b"),
    )
    return values.select(
        key, "measure",
        F.when(F.col("a") == F.col("b"), F.col("a"))
        .otherwise(F.lit(0.5) * F.col("a") + F.lit(0.5) * F.col("b")).alias("median"),
    )


def large_groups(rows: DataFrame, key: str, group_limit: int | None = None) -> DataFrame | None:
    """Keys of the groups with more than `group_limit` rows, or None when there are none.

    A group with at most that many rows here also has at most that many rows
    in any table derived from it with one row or less per row, so one check
    can serve several `group_medians` calls.
    """
    group_limit = DEFAULT_GROUP_LIMIT if group_limit is None else group_limit
    # No group can exceed the limit when the whole table does not.
    if rows.count() <= group_limit:
        return None
    large = rows.groupBy(key).count().where(F.col("count") > group_limit).select(key)
    return None if large.isEmpty() else _cut(large)


def _middle_values(values: pa.Array, group: np.ndarray, groups: int) -> pa.Array:
    """The median of each group; `group` numbers the group of every value."""
    known = pc.is_valid(values).to_numpy(zero_copy_only=False)
    group, values = group[known], pc.drop_null(values).to_numpy(zero_copy_only=False)
    values = values[np.lexsort((values, group))]
    sizes = np.bincount(group, minlength=groups)
    starts = np.cumsum(sizes) - sizes
    found, some = np.zeros(groups), sizes > 0
    low, high = (values[(starts + (sizes - odd) // 2)[some]].astype(float) for odd in (1, 0))
    found[some] = np.where(low == high, low, 0.5 * low + 0.5 * high)
    return pa.array(found, mask=~some)


def _sorted_medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Medians of every column but the first, by which the rows are sorted."""

    def medians(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        starts = _starts(rows.column(0))
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, rows.num_rows)))
        found = [_middle_values(column, group, len(starts)) for column in rows.columns[1:]]
        return pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(starts)), *found], names=rows.schema.names)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = int(_starts(batch.column(0))[-1])
        if held and (last or held[-1].column(0)[-1] != batch.column(0)[0]):
            yield medians([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield medians([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield medians(held)


def _starts(keys: pa.Array) -> np.ndarray:
    """First rows of the runs of equal keys; nulls are equal."""
    codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))


def _small_medians(rows: DataFrame, key: str, measures: list[tuple[str, Column]]) -> DataFrame:
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = rows.select(key, *[c.cast("long").alias(name) for name, c in measures])
    schema = ", ".join([f"{key} {rows.schema[key].dataType.simpleString()}", *[f"{name} double" for name, _ in measures]])
    return values.repartition(parts, key).sortWithinPartitions(key).mapInArrow(_sorted_medians, schema)


# Default of `large`: find the large groups of `rows` itself.
DETECT = object()


def group_medians(rows: DataFrame, key: str, measures: list[tuple[str, Column]],
                  group_limit: int | None = None, buckets: int | None = None,
                  large=DETECT) -> DataFrame:
    """One row per group of `rows`: `key` and the exact median of each measure.

    `measures` are (output name, integral column) pairs; a measure with no
    value in a group gives NULL, like the built-in median. The limit and
    bucket count default to the module's settings at call time. `large` may
    pass the result of `large_groups` computed on a table with at least as
    many rows per group.
    """
    buckets = DEFAULT_BUCKETS if buckets is None else buckets
    if large is DETECT:
        large = large_groups(rows, key, group_limit)
    if large is None:
        return _small_medians(rows, key, measures)
    n_large = large.count()
    small = _small_medians(rows.join(maybe_broadcast(large, n_large), key, "left_anti"), key, measures)
    big = rows.join(maybe_broadcast(large, n_large), key, "left_semi")
    stacked = big.select(key, F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), c.cast("long").alias("v")) for name, c in measures
    ]))).where(F.col("v").isNotNull())
    stacked = materialize(stacked, "median_values")
    names = [name for name, _ in measures]
    found = _order_statistics(stacked, key, buckets)
    wide = large.join(
        found.groupBy(key).pivot("measure", names).agg(F.first("median")), key, "left")
    return small.unionByName(wide.select(key, *[F.col(n).cast("double").alias(n) for n in names]))
