"""Byte-level BPE by tree reduction: halves are encoded apart and joined at their border."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytrail.llm.batches import blocks

#: Splits a text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters, or tokens, up to which a text is encoded or decoded in one go.
LEAF = 16_384
FIRST_WINDOW = 64


class ByteBpe:
    """Encode and decode texts with the ranks of a `.tiktoken` file, without special tokens."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN, leaf: int = LEAF):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._leaf = leaf

    def _whole(self, text: str) -> np.ndarray:
        return np.asarray(self._encoding.encode_to_numpy(text, disallowed_special=()), dtype=np.uint32)

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self._leaf:
            return self._whole(text)
        half = len(text) // 2
        left, right = text[:half], text[half:]
        return self._join(left, self.encode(left), right, self.encode(right))

    def _join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        """Tokens of `left + right` from those of either.

        Between a letter or digit and a following space two pieces always part,
        whatever stands before or after. So tokens beyond such a place on either side
        of the border can't change, and only the window between the two is encoded anew.
        """
        start, end = _last_parting(left), _first_parting(right)
        before, after = self._whole(left[start:]), self._whole(right[:end])
        window = self._whole(left[start:] + right[:end])
        return np.concatenate([left_ids[: len(left_ids) - len(before)], window, right_ids[len(after) :]])

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self._leaf:
            return self._encoding.decode_bytes(ids.tolist())
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def _partings(text: str, offset: int) -> Iterator[int]:
    at = text.find(" ", 1)
    while at > 0:
        if text[at - 1].isalnum():
            yield offset + at
        at = text.find(" ", at + 1)


def _first_parting(text: str) -> int:
    """The first place where two pieces always part, searched in a growing window; else the end."""
    window = FIRST_WINDOW
    while True:
        found = next(_partings(text[:window], 0), None)
        if found is not None:
            return found
        if window >= len(text):
            return len(text)
        window *= 2


def _last_parting(text: str) -> int:
    """The last place where two pieces always part, searched in a growing window; else the start."""
    window = FIRST_WINDOW
    while True:
        start = max(len(text) - window, 0)
        found = list(_partings(text[start:], start))
        if found:
            return found[-1]
        if not start:
            return 0
        window *= 2


@lru_cache(maxsize=2)
def _tokenizer(rank_file: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(rank_file, pattern)


def encode(docs: DataFrame, rank_path: str, pattern: str = PATTERN) -> DataFrame:
    """(doc_id, ids): the token ids of each whole text, as little-endian unsigned 32-bit integers.

    `rank_path` names a `.tiktoken` file that the submitting process can read; executors
    get its contents. A null or empty text has no tokens. Other columns are not read.
    """
    ranks = _shared(docs, rank_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(ranks.value, pattern)
        for block in blocks(batches, "text"):
            ids = [tokenizer.encode(t or "").astype("<u4").tobytes() for t in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode(tokens: DataFrame, rank_path: str, pattern: str = PATTERN) -> DataFrame:
    """(doc_id, ids, decoded): the bytes that the tokens of `encode` stand for."""
    ranks = _shared(tokens, rank_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(ranks.value, pattern)
        for block in blocks(batches, "ids"):
            decoded = [tokenizer.decode(np.frombuffer(ids or b"", dtype="<u4")) for ids in block.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("ids"), pa.array(decoded, pa.binary())],
                names=["doc_id", "ids", "decoded"],
            )

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def round_trip(docs: DataFrame, rank_path: str, pattern: str = PATTERN) -> DataFrame:
    """(doc_id, ids, decoded): `encode` and `decode` in one step, for half the Python workers."""
    ranks = _shared(docs, rank_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(ranks.value, pattern)
        for block in blocks(batches, "text"):
            ids = [tokenizer.encode(t or "").astype("<u4") for t in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(map(tokenizer.decode, ids), pa.binary())],
                names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Encode and decode every text: (doc_id, n_tokens, ids_sha256, decoded_sha256)."""
    return round_trip(docs, rank_path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _shared(table: DataFrame, rank_path: str):
    with open(rank_path, "rb") as file:
        return table.sparkSession.sparkContext.broadcast(file.read())
