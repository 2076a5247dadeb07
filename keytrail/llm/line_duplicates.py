"""Drop lines that many documents share, finding suspects with two Bloom filters."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytrail.llm.batches import blocks
from keytrail.llm.sizes import broadcast_if_small
from keytrail.llm.words import mix
from keytrail.sources.storage import materialize

_STRIPPED = b" \t\n\x0b\x0c\r"
#: A filter is a row of blocks of 2**16 bits; each line sets four bits of one block.
_BLOCK_BITS = 1 << 16
_PROBES = 4
#: Blocks per 1,000 documents (about 16 bits for each line of an average text), and the
#: most there can be (32 MB a filter). A filter that is too small lets more lines through
#: to the exact count; it changes no result.
BLOCKS_PER_1000 = 4
MOST_BLOCKS = 4096
_HELD_LINES = 1_000_000


class SeenTwice:
    """Two Bloom filters: hashes seen once, and hashes seen at least twice."""

    def __init__(self, n_blocks: int):
        self.once = np.zeros((n_blocks, _BLOCK_BITS // 8), dtype=np.uint8)
        self.twice = np.zeros_like(self.once)

    @staticmethod
    def _bits(hashes: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
        places = mix(hashes)[:, None] >> (np.arange(_PROBES, dtype=np.uint64) * np.uint64(16))
        return (hashes % np.uint64(n_blocks)).astype(np.int64), (places & np.uint64(_BLOCK_BITS - 1)).astype(np.int64)

    def _filter(self, hashes: np.ndarray) -> np.ndarray:
        block, places = self._bits(hashes, len(self.once))
        bits = np.zeros(self.once.size * 8, dtype=bool)
        bits[(block[:, None] * _BLOCK_BITS + places).ravel()] = True
        return np.packbits(bits, bitorder="little").reshape(self.once.shape)

    def add(self, hashes: np.ndarray) -> None:
        distinct, counts = np.unique(hashes, return_counts=True)
        self.merge(self._filter(distinct), self._filter(distinct[counts > 1]))

    def merge(self, once: np.ndarray, twice: np.ndarray) -> None:
        self.twice |= twice | (self.once & once)
        self.once |= once


def suspected(hashes: np.ndarray, twice: np.ndarray) -> np.ndarray:
    """Which hashes may have been seen twice; none that was is missed."""
    block, places = SeenTwice._bits(hashes, len(twice))
    return (twice[block[:, None], places >> 3] >> (places & 7).astype(np.uint8) & 1).all(axis=1)


def _keys(text: str | None, least: int) -> dict[bytes, list[int]]:
    """Line numbers by key (the line stripped, A-Z in lower case), for keys of `least` characters or more."""
    found: dict[bytes, list[int]] = {}
    for number, line in enumerate((text or "").encode("utf-8", "surrogatepass").lower().split(b"\n")):
        key = line.strip(_STRIPPED)
        if len(key) >= least and (len(key) >= 4 * least or len(key.decode("utf-8", "replace")) >= least):
            found.setdefault(key, []).append(number)
    return found


def _digests(keys: dict[bytes, list[int]]) -> list[bytes]:
    return [hashlib.blake2b(key, digest_size=16).digest() for key in keys]


def _hashes(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype="<u8")[::2]


def drop_repeated_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """Drop every line that `least_docs` documents or more hold, except in the last of them.

    `docs` has doc_id (distinct) and text. Lines part at \\n only. Two lines are equal if
    they are so without ASCII white space at their ends and with A-Z in lower case; those
    with fewer than `least_chars` characters always stay. The document with the largest
    doc_id keeps all its copies of the line, others lose all of theirs.

    Returns doc_id, text (lines that stay, joined by \\n), n_lines (before) and n_dropped.
    A null text counts as one empty line and comes back empty.

    1. Every task enters its lines into two Bloom filters, for hashes seen once and seen
       twice. Filters are merged block by block: what two tasks saw once was seen twice.
    2. Only lines that the second filter suspects are shuffled, as 128-bit digests, and
       counted exactly. Counts and last documents are combined before the shuffle.
    """
    texts = docs.select("doc_id", "text")
    spark = docs.sparkSession
    n_blocks = min(MOST_BLOCKS, texts.count() * BLOCKS_PER_1000 // 1000 + 1)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held, n = SeenTwice(n_blocks), [], 0
        for block in blocks(batches, "text"):
            for text in block.column("text").to_pylist():
                held.append(_hashes(_digests(_keys(text, least_chars))))
                n += len(held[-1])
            if n > _HELD_LINES:
                seen.add(np.concatenate(held))
                held, n = [], 0
        if held:
            seen.add(np.concatenate(held))
        used = np.flatnonzero(seen.once.any(axis=1))
        yield pa.RecordBatch.from_pydict(
            {
                "block": pa.array(used, pa.int64()),
                "once": pa.array([zlib.compress(seen.once[k].tobytes(), 1) for k in used], pa.binary()),
                "twice": pa.array([zlib.compress(seen.twice[k].tobytes(), 1) for k in used], pa.binary()),
            }
        )

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        seen = SeenTwice(1)
        for once, twice in zip(group["once"], group["twice"]):
            seen.merge(*(np.frombuffer(zlib.decompress(x), dtype=np.uint8)[None, :] for x in (once, twice)))
        return pd.DataFrame({"block": group["block"].iloc[:1], "twice": [zlib.compress(seen.twice.tobytes(), 1)]})

    merged = (
        texts.mapInArrow(fill, "block long, once binary, twice binary")
        .groupBy("block")
        .applyInPandas(merge, "block long, twice binary")
        .collect()  # at most MOST_BLOCKS blocks of 8 kB
    )
    filters = spark.sparkContext.broadcast({row.block: bytes(row.twice) for row in merged})

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = np.zeros((n_blocks, _BLOCK_BITS // 8), dtype=np.uint8)
        for k, bits in filters.value.items():
            twice[k] = np.frombuffer(zlib.decompress(bits), dtype=np.uint8)
        for block in blocks(batches, "text"):
            ids, lines, numbers = [], [], []
            for name, text in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist()):
                keys = _keys(text, least_chars)
                digests = _digests(keys)
                numbers_of = list(keys.values())
                for k in np.flatnonzero(suspected(_hashes(digests), twice)):
                    ids.append(name)
                    lines.append(digests[k])
                    numbers.append(numbers_of[k])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lines, pa.binary()), pa.array(numbers, pa.list_(pa.int32()))],
                names=["doc_id", "line", "numbers"],
            )

    found = materialize(texts.mapInArrow(suspects, "doc_id long, line binary, numbers array<int>"), "suspected_lines")
    repeated = (
        found.groupBy("line")
        .agg(F.count("*").alias("docs"), F.max("doc_id").alias("last"))
        .where(F.col("docs") >= least_docs)
        .select("line", "last")
    )
    dropped = (
        found.join(broadcast_if_small(materialize(repeated, "repeated_lines")), "line")
        .where("doc_id < last")
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("numbers")).alias("dropped"))
    )
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    rest = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    return (
        texts.join(dropped, "doc_id", "left")
        .withColumn("lines", lines)
        .select(
            "doc_id",
            F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit("")))
            .otherwise(F.array_join(F.transform(rest, lambda k: F.col("lines")[k]), "\n"))
            .alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )
