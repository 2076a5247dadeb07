"""b-bit MinHash: candidate pairs by bands, similarity by counting equal low bits.

A text is the set of hashes of its shingles. For each of `bands * rows` random
orders of all hashes, the set's first member (its minimum) is found. Sets that agree
on all minima of a band meet in a bucket. Of every minimum only the lowest two bits
are kept beside that; they are packed into 64-bit integers, and the share of equal
bit pairs, corrected for those equal by chance, estimates the Jaccard similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytrail.llm.components import connected_components
from keytrail.llm.words import mix
from keytrail.sources.storage import materialize

BITS = 2
_PER_LONG = 64 // BITS
_LOW_BITS = 0x5555555555555555
_CHANCE = 1 / 2**BITS
#: Hashes of shingles that a task compares at once on either side.
BLOCK_SHINGLES = 1_000_000


@dataclass(frozen=True)
class Bands:
    """How candidates are found: the similarity sought, and bands of so many minima."""

    similarity: float
    rows: int
    bands: int

    @property
    def minima(self) -> int:
        """Minima per set, in whole 64-bit integers of packed bits."""
        return -(-self.rows * self.bands // _PER_LONG) * _PER_LONG

    @property
    def least_estimate(self) -> float:
        """Four standard errors under the similarity sought: lower estimates are no candidates."""
        equal = _CHANCE + (1 - _CHANCE) * self.similarity
        return self.similarity - 4 * math.sqrt(equal * (1 - equal) / self.minima) / (1 - _CHANCE)

    def sketch(self, shingles: np.ndarray, starts: np.ndarray, for_buckets: bool = False) -> np.ndarray:
        """(sets, minima) of sets that lie end to end in `shingles`, none of them empty.

        Buckets need only the first minima; with `for_buckets` the others are left out.
        """
        orders = np.random.default_rng(20).integers(0, 2**63, self.minima, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        orders = orders[: self.rows * self.bands] if for_buckets else orders
        return np.stack([np.minimum.reduceat(shingles * order, starts) for order in orders], axis=1)

    def buckets(self, minima: np.ndarray) -> np.ndarray:
        """(sets, bands) bucket numbers for (sets, minima)."""
        own = minima[:, : self.rows * self.bands].reshape(len(minima), self.bands, self.rows)
        keys = np.zeros(own.shape[:2], dtype=np.uint64) + np.arange(1, self.bands + 1, dtype=np.uint64)
        for k in range(self.rows):
            keys = mix(keys + own[:, :, k])
        return keys.view(np.int64)


def packed(minima: np.ndarray) -> np.ndarray:
    """The low bits of (sets, minima), packed into 64-bit integers."""
    # The lowest bits of a product with an odd number follow the hash too closely; take higher ones.
    low = ((minima >> np.uint64(32)) & np.uint64(2**BITS - 1)).reshape(len(minima), minima.shape[1] // _PER_LONG, _PER_LONG)
    return (low << (np.arange(_PER_LONG, dtype=np.uint64) * np.uint64(BITS))).sum(axis=2, dtype=np.uint64).view(np.int64)


def estimated(a: Column, b: Column, minima: int) -> Column:
    """Similarity of two sets from their packed bits, as a column."""
    differing = F.lit(0)
    for k in range(minima // _PER_LONG):
        x = a[k].bitwiseXOR(b[k])
        differing += F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(_LOW_BITS)))
    return ((1 - differing / minima) - _CHANCE) / (1 - _CHANCE)


def estimates(a: np.ndarray, b: np.ndarray, minima: int) -> np.ndarray:
    """Similarities of every row of packed bits `a` to every row of `b`."""
    differing = np.zeros((len(a), len(b)), dtype=np.int32)
    for k in range(a.shape[1]):
        x = a[:, None, k].view(np.uint64) ^ b[None, :, k].view(np.uint64)
        differing += np.bitwise_count((x | (x >> np.uint64(1))) & np.uint64(_LOW_BITS))
    return ((1 - differing / minima) - _CHANCE) / (1 - _CHANCE)


def sketched(ids: np.ndarray, shingles: np.ndarray, sizes: np.ndarray, bands: Bands) -> pa.RecordBatch:
    """Sketch columns of sets that lie end to end in `shingles`, `sizes` giving their lengths (1 or more)."""
    starts = np.cumsum(sizes) - sizes
    minima = bands.sketch(shingles, starts) if len(ids) else np.zeros((0, bands.minima), dtype=np.uint64)
    prints = [
        np.add.reduceat(x, starts).view(np.int64) if len(ids) else np.zeros(0, dtype=np.int64)
        for x in (shingles, mix(shingles * np.uint64(3)))
    ]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(prints[0]), pa.array(prints[1]),
            _lists(bands.buckets(minima)), _lists(packed(minima)),
        ],
        names=["id", "n", "print_a", "print_b", "buckets", "bits"],
    )


SKETCH = "id long, n long, print_a long, print_b long, buckets array<long>, bits array<long>"


def _lists(x: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())


def similar_components(sketches: DataFrame, shingles_of, bands: Bands) -> DataFrame:
    """(id, component) for every sketched set that has a partner.

    Partners are sets that meet in a bucket and whose exact Jaccard similarity is at
    least the one sought; component is the smallest id reachable over partners.
    `shingles_of(ids)` gives the table (id, shingles) for a table of ids.

    1. Equal sets are one class, represented by the smallest id.
    2. In each bucket every set is compared with the bucket's smallest id only. These
       few pairs join most of any group of near copies into one component.
    3. Where a bucket still holds several components, the sets outside its main one
       are compared with all others in the bucket, in blocks of bounded size. Only
       links leave the task, one for each set and component. So every pair of a bucket
       is either compared or already known to be connected, and no pairs of a large
       group are listed.
    """
    same = ["n", "print_a", "print_b"]
    unique = materialize(
        sketches.groupBy(*same)
        .agg(F.min(F.struct("id", "buckets", "bits")).alias("first"), F.count("*").alias("copies"))
        .select("first.*", "copies", *same),
        "distinct_sets",
    )
    classes = unique.where("copies > 1").select(F.col("id").alias("b"), *same)
    copies = sketches.join(classes, same).select(F.col("id").alias("a"), "b")
    placed = unique.select("id", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("size")).where("size > 1")
    met = materialize(placed.join(shared, "bucket"), "buckets")

    stars = met.where("id != hub").select("id", "hub").distinct()
    bits = unique.select(F.col("id").alias("hub"), F.col("bits").alias("hub_bits"))
    likely = materialize(
        stars.join(unique.select("id", "bits"), "id")
        .join(bits, "hub")
        .where(estimated(F.col("bits"), F.col("hub_bits"), bands.minima) >= bands.least_estimate)
        .select("id", "hub"),
        "likely_pairs",
    )
    sets = materialize(shingles_of(met.select("id").distinct()), "shingles")
    hub_sets = sets.select(F.col("id").alias("hub"), F.col("shingles").alias("hub_shingles"))
    common = F.size(F.array_intersect("shingles", "hub_shingles"))
    union = F.size("shingles") + F.size("hub_shingles") - common
    links = likely.join(sets, "id").join(hub_sets, "hub").where(common >= bands.similarity * union)
    first = materialize(
        connected_components(links.select(F.col("id").alias("a"), F.col("hub").alias("b"))), "components"
    )

    more = _links_between_components(met, unique, sets, first, bands)
    edges = first.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more).union(copies)
    return connected_components(edges)


def _links_between_components(
    met: DataFrame, unique: DataFrame, sets: DataFrame, first: DataFrame, bands: Bands
) -> DataFrame:
    """Links (a, b) between sets that share a bucket but no component yet."""
    members = met.where("size > 2").join(first, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = members.join(unique.select("id", "n"), "id").groupBy("bucket", "component").agg(
        F.count("*").alias("size"), F.sum("n").alias("n")
    )
    open_buckets = (
        sizes.groupBy("bucket")
        .agg(
            F.max(F.struct("size", "component"))["component"].alias("main"),
            F.count("*").alias("parts"),
            F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"),
        )
        .where("parts > 1")
        .drop("parts")
    )
    held = materialize(
        members.select("id", "bucket", "component")
        .join(open_buckets, "bucket")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks")),
        "open_buckets",
    )
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    outside = held.where("component != main").select(
        "id", "bucket", "component", "main", F.lit(True).alias("outside"), F.col("block").alias("row"), every.alias("column")
    )
    all_members = held.select(
        "id", "bucket", "component", "main", F.lit(False).alias("outside"), every.alias("row"), F.col("block").alias("column")
    )
    least, minima = bands.least_estimate, bands.minima

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        left, right = group[group["outside"]], group[~group["outside"]]
        found = []
        if len(left) and len(right):
            bucket = group["bucket"].iloc[0]
            right_bits, right_buckets = np.stack(right["bits"]), np.stack(right["buckets"])
            right_ids, right_parts = right["id"].to_numpy(), right["component"].to_numpy()
            right_outside = right_parts != right["main"].to_numpy()
            right_sets = right["shingles"].to_numpy()
            for name, part, bits, buckets, shingles in zip(
                left["id"], left["component"], left["bits"], left["buckets"], left["shingles"]
            ):
                near = (right_parts != part) & ~(right_outside & (right_ids < name))
                near &= estimates(bits[None, :], right_bits, minima)[0] >= least
                at = np.flatnonzero(near)
                # A pair is compared in the first bucket that its sets share.
                at = at[buckets[np.argmax(right_buckets[at] == buckets, axis=1)] == bucket] if len(at) else at
                if not len(at):
                    continue
                lengths = np.array([len(right_sets[k]) for k in at])
                within = np.isin(np.concatenate([right_sets[k] for k in at]), shingles)
                common = np.add.reduceat(within, np.cumsum(lengths) - lengths, dtype=np.int64)
                linked = at[common >= bands.similarity * (lengths + len(shingles) - common)]
                _, one_each = np.unique(right_parts[linked], return_index=True)
                found += [(name, other) for other in right_ids[linked[one_each]]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return (
        outside.union(all_members)
        .join(unique.select("id", "buckets", "bits"), "id")
        .join(sets, "id")
        .groupBy("bucket", "row", "column")
        .applyInPandas(compare, "a long, b long")
    )
