"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytrail.llm.batches import blocks
from keytrail.llm.minhash import SKETCH, Bands, similar_components, sketched
from keytrail.llm.words import shingles, words
from keytrail.sources.storage import materialize

#: A pair at a similarity of exactly 0.75 shares none of the 32 buckets once in 200,000 times.
BANDS = Bands(similarity=0.75, rows=4, bands=32)
SHINGLE_WORDS = 5


def near_duplicates(docs: DataFrame, bands: Bands = BANDS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents that are near copies of each other and choose one of each group.

    `docs` has doc_id and text; other columns are not read. Rows that repeat a doc_id are copies. Words are runs
    of characters other than ASCII white space, with A-Z lower-cased. A document's set
    holds its distinct runs of `shingle_words` words, or all its words as one run if it
    has fewer. Documents whose sets have a Jaccard similarity of at least
    `bands.similarity` are linked, whatever the length of the texts.

    Returns, for each row of `docs`, doc_id, n_shingles (size of its set), component_id (the
    smallest doc_id reachable over links) and kept (whether that is its own). A null or
    empty text, or one of white space only, has an empty set and is linked with nothing.
    So has a row without doc_id.
    """
    texts = docs.select(F.col("doc_id").alias("id"), "text")

    def sets(block: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        found = words(block.column("text").to_pylist())
        for row, name in enumerate(block.column("id").to_pylist()):
            distinct = np.unique(shingles(found.of(row), shingle_words))
            if len(distinct) and name is not None:
                yield name, distinct

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            found = dict(sets(block))
            sizes = np.array([len(s) for s in found.values()], dtype=np.int64)
            flat = np.concatenate([np.zeros(0, dtype=np.uint64), *found.values()])
            yield sketched(np.array(list(found), dtype=np.int64), flat, sizes, bands)

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            found = list(sets(block))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([name for name, _ in found], pa.int64()),
                    pa.array([s.view(np.int64) for _, s in found], pa.list_(pa.int64())),
                ],
                names=["id", "shingles"],
            )

    sketches = materialize(texts.mapInArrow(sketch, SKETCH), "sketches")
    components = similar_components(
        sketches,
        lambda ids: texts.join(ids, "id", "left_semi").mapInArrow(full_sets, "id long, shingles array<long>"),
        bands,
    )
    return (
        texts.select("id")
        .join(sketches.groupBy("id").agg(F.max("n").alias("n")), "id", "left")
        .join(components, "id", "left")
        .select(
            F.col("id").alias("doc_id"),
            F.coalesce("n", F.lit(0)).alias("n_shingles"),
            F.coalesce("component", "id").alias("component_id"),
            F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
