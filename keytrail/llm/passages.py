"""Passages that repeat across documents: MinHash over paragraphs with borders chosen by content."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytrail.llm.batches import blocks
from keytrail.llm.minhash import SKETCH, Bands, similar_components, sketched
from keytrail.llm.sizes import broadcast_if_small
from keytrail.llm.words import Words, mix, shingles, words
from keytrail.sources.storage import materialize

#: A pair at a similarity of exactly 0.75 meets with a probability of 0.94, equal paragraphs always do.
BANDS = Bands(similarity=0.75, rows=1, bands=2)
SHINGLE_WORDS = 5
#: Of as many neighbouring places in a text one at least is a border.
BORDER_WORDS = 18
#: A border is chosen by the words that follow it, so many.
MARK_WORDS = 3
#: Most copied words that can be left out after the last whole paragraph; before the first it is BORDER_WORDS - 1.
EDGE_WORDS = BORDER_WORDS + MARK_WORDS + SHINGLE_WORDS - 2
#: Shorter runs are mostly stock sentences. Whole paragraphs cover about 30 of 51 copied words.
PASSAGE_WORDS = 15


def paragraphs(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """First words and ends of the paragraphs of all texts, counted over the whole batch.

    A border stands where the hash of the next words is the smallest of BORDER_WORDS
    neighbours, so it depends on the words nearby only: a passage has the same borders in
    every text. A paragraph runs from one border to the next; those of fewer than
    SHINGLE_WORDS words are left out. In a run of one repeated word only the first place
    can be a border.
    """
    n = len(found.hashes)
    if not n:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    text_ends = np.repeat(found.first[1:], np.diff(found.first))
    left = text_ends - np.arange(n)
    marks = np.full(n, np.iinfo(np.uint64).max)
    runs = shingles(found.hashes, MARK_WORDS)
    marks[: len(runs)] = runs
    marks[left < MARK_WORDS] = np.iinfo(np.uint64).max
    border = np.zeros(n, dtype=bool)
    if n >= BORDER_WORDS:
        windows = n - BORDER_WORDS + 1
        least = marks[:windows].copy()
        for k in range(1, BORDER_WORDS):
            np.minimum(least, marks[k : k + windows], out=least)
        inside = left[:windows] >= BORDER_WORDS
        for k in range(BORDER_WORDS):
            border[k : k + windows] |= inside & (least == marks[k : k + windows])
        border[1:] &= marks[1:] != marks[:-1]
    border[found.first[:-1][np.diff(found.first) > 0]] = True
    starts = np.flatnonzero(border)
    ends = np.append(starts[1:], n)
    long = ends - starts >= SHINGLE_WORDS
    return starts[long], ends[long]


def paragraph_shingles(found: Words, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of the given paragraphs, end to end, and how many each has."""
    sizes = ends - starts - SHINGLE_WORDS + 1
    at = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return (shingles(found.hashes, SHINGLE_WORDS)[at] if len(at) else found.hashes[:0]), sizes


def _buckets(flat: np.ndarray, sizes: np.ndarray, bands: Bands) -> np.ndarray:
    if not len(sizes):
        return np.zeros((0, bands.bands), dtype=np.int64)
    return bands.buckets(bands.sketch(flat, np.cumsum(sizes) - sizes, for_buckets=True))


def _distinct(flat: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each paragraph's shingles without repeats."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((flat, owner))
    flat, owner = flat[order], owner[order]
    new = np.ones(len(flat), dtype=bool)
    new[1:] = (flat[1:] != flat[:-1]) | (owner[1:] != owner[:-1])
    return flat[new], np.bincount(owner[new], minlength=len(sizes))


def repeated_passages(docs: DataFrame, bands: Bands = BANDS, least_words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages of documents that other documents hold too, exactly or with small changes.

    `docs` has doc_id and text; other columns are not read. Words are runs of characters other
    than ASCII white space, with A-Z lower-cased. Texts are cut into paragraphs at borders
    chosen by the words themselves, as copied passages often stand inside another paragraph.
    Paragraphs are linked if the Jaccard similarity of their runs of SHINGLE_WORDS words is at
    least `bands.similarity`, and components of links that reach several documents are repeats.

    Returns the runs of neighbouring repeated paragraphs that have `least_words` words: doc_id,
    first_word (from 0), n_words, first_doc_id (the smallest doc_id that holds its first
    paragraph) and kept (whether its paragraphs are the first of their components, so that they
    stay when repeats are removed). A run of which only
    a part is kept gives a row for each part. Runs of 51 words or more that were copied unchanged
    give a row in each document, but for the rare ones of which whole paragraphs cover fewer than
    `least_words`; up to EDGE_WORDS words at either end may be left out, and a few own words
    beside a passage be taken in. Shorter copies are found in part. Documents without repeated
    passages, null or empty texts and rows without doc_id give no row. Rows that repeat a doc_id
    are taken for copies of one document.

    1. Each document's buckets show which of them other documents share.
    2. Only paragraphs in shared buckets are sketched, compared on full sets and grouped.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            found = words(block.column("text").to_pylist())
            starts, ends = paragraphs(found)
            buckets = _buckets(*paragraph_shingles(found, starts, ends), bands)
            row = np.searchsorted(found.first, starts, side="right") - 1
            names = np.repeat(block.column("doc_id").to_numpy()[row], bands.bands)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(buckets.ravel())], names=["doc_id", "bucket"])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            found = words(block.column("text").to_pylist())
            starts, ends = paragraphs(found)
            row = np.searchsorted(found.first, starts, side="right") - 1
            buckets = _buckets(*paragraph_shingles(found, starts, ends), bands)
            shared = np.zeros(len(starts), dtype=bool)
            of_row = np.searchsorted(row, np.arange(block.num_rows + 1))
            for k, wanted in enumerate(block.column("shared")):
                own = slice(of_row[k], of_row[k + 1])
                shared[own] = np.isin(buckets[own], wanted.values.to_numpy()).any(axis=1)
            following = np.append(starts[1:], len(found.hashes))[shared]
            starts, ends, row = starts[shared], ends[shared], row[shared]
            flat, sizes = _distinct(*paragraph_shingles(found, starts, ends))
            names, first = block.column("doc_id").to_numpy()[row], starts - found.first[row]
            ids = mix(mix(names.astype(np.uint64)) + first.astype(np.uint64)).view(np.int64)
            out = sketched(ids, flat, sizes, bands)
            sets = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), flat.view(np.int64))
            more = {
                "doc_id": pa.array(names), "start": pa.array(first), "end": pa.array(first + ends - starts),
                "next": pa.array(first + following - starts), "shingles": sets,
            }
            yield pa.RecordBatch.from_arrays([*out.columns, *more.values()], names=[*out.schema.names, *more])

    placed = materialize(texts.mapInArrow(place, "doc_id long, bucket long"), "paragraph_buckets")
    shared = (
        placed.groupBy("bucket")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first != last")
        .select("bucket")
    )
    wanted = materialize(
        placed.join(shared, "bucket").groupBy("doc_id").agg(F.collect_set("bucket").alias("shared")), "shared_buckets"
    )
    sharing = texts.join(broadcast_if_small(wanted.select("doc_id")), "doc_id", "left_semi")
    candidates = materialize(
        sharing.join(wanted, "doc_id").mapInArrow(
            sketch, f"{SKETCH}, doc_id long, start long, end long, next long, shingles array<long>"
        ),
        "shared_paragraphs",
    )
    components = similar_components(
        candidates.select("id", "n", "print_a", "print_b", "buckets", "bits"),
        lambda ids: candidates.select("id", "shingles").join(ids, "id", "left_semi"),
        bands,
    )
    grouped = materialize(candidates.select("id", "doc_id", "start", "end", "next").join(components, "id"), "grouped_paragraphs")
    repeats = (
        grouped.groupBy("component")
        .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
        .where("first_doc_id != last")
        .drop("last")
    )
    in_order = Window.partitionBy("doc_id").orderBy("start")
    touching = F.coalesce(F.col("start") <= F.lag("next").over(in_order), F.lit(False))
    alike = F.coalesce(F.col("kept") == F.lag("kept").over(in_order), F.lit(False))
    whole_run = Window.partitionBy("doc_id", "run")
    number = lambda begins: F.sum((~begins).cast("int")).over(in_order)
    return (
        grouped.join(repeats, "component")
        .withColumn("kept", F.col("first_doc_id") == F.col("doc_id"))
        .select("*", touching.alias("touching"), (touching & alike).alias("joined"))
        .select("*", number(F.col("touching")).alias("run"), number(F.col("joined")).alias("passage"))
        .groupBy("doc_id", "run", "passage", "kept")
        .agg(
            F.min("start").alias("first_word"),
            F.max("end").alias("end"),
            F.min_by("first_doc_id", "start").alias("first_doc_id"),
        )
        .withColumn("run_words", F.max("end").over(whole_run) - F.min("first_word").over(whole_run))
        .where(F.col("run_words") >= least_words)
        .select("doc_id", "first_word", (F.col("end") - F.col("first_word")).alias("n_words"), "first_doc_id", "kept")
    )
