"""Spelling variants: words one edit apart, found by scanning sorted lists of words.

Two words that differ by one inserted, deleted or replaced character agree before and
after the edit. Each word is therefore filed under its first and under its last half,
and only words with an equal half are compared. Within such a file the words are sorted,
and a word is compared with all of them in one scan: the rows of its edit matrix that
belong to the beginning which a word shares with the previous one are used again, and all
words are skipped that share a beginning already more than one edit away.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytrail.llm.batches import blocks
from keytrail.sources.storage import materialize

#: Runs of Latin letters, those with accents included.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LENGTH = 6
LEAST_COUNT = 5
#: A word is a variant of a near one that is at least so many times as frequent.
TIMES = 5
#: Different words that a task counts before it hands them on.
HELD_WORDS = 200_000
#: Words filed together. With the place of the edit known, at most 90 + 90**2 words of `RUN` remain.
MOST_FILED = 20_000

_LAST = "\U0010ffff"
_FILE = ["size", "low", "high", "head", "tail"]


def lower_ascii(text: str) -> str:
    """`text` with A-Z in lower case and all else as it is."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """(word, n): how often each word of `least_length` characters or more stands in the column text."""

    def batch(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for block in blocks(batches, "text"):
            for text in block.column("text").to_pylist():
                found.update(w for w in RUN.findall(lower_ascii(text or "")) if len(w) >= least_length)
            if len(found) > HELD_WORDS:
                yield batch(found)
                found.clear()
        yield batch(found)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class SortedWords:
    """A sorted list of words that can be searched for those near a given one."""

    def __init__(self, words: list[str]):
        self.words = sorted(words)
        self.shared = [0] + [_common(a, b) for a, b in zip(self.words, self.words[1:])]

    def near(self, word: str) -> Iterator[str]:
        """The words of the list exactly one edit from `word`.

        `rows[k]` is the part of the edit matrix that belongs to the first k characters of
        the word at hand: the edits between them and the first k - 1, k and k + 1 characters
        of `word`. No other entry can be 1 or less.
        """
        asked = word + "\0\0"
        rows = [(2, 0, 1)]
        at, words = 0, self.words
        while at < len(words):
            other = words[at]
            del rows[self.shared[at] + 1 :]
            for k in range(len(rows) - 1, min(len(other), len(word) + 1)):
                before, same, after = rows[k]
                c = other[k]
                x = min(before + (k == 0 or asked[k - 1] != c), same + 1)
                y = min(same + (asked[k] != c), after + 1, x + 1)
                z = min(after + (asked[k + 1 : k + 2] != c), y + 1)
                rows.append((x, y, z))
                if x > 1 and y > 1 and z > 1:
                    at = bisect_left(words, other[: k + 1] + _LAST, at + 1)
                    break
            else:
                beyond = len(word) - len(other)
                if -1 <= beyond <= 1 and rows[len(other)][beyond + 1] == 1:
                    yield other
                at += 1


def _common(a: str, b: str) -> int:
    """Number of characters that two words share at their beginning."""
    k = 0
    for x, y in zip(a, b):
        if x != y:
            break
        k += 1
    return k


def _halves(words: DataFrame) -> DataFrame:
    """File each word under two halves of the places where the edit may be.

    `size` is the length of the shorter of two near words and [low, high) the places of the
    edit in it. Near words then agree in the characters before (`head`) and behind (`tail`).
    """
    middle = F.expr("(low + high) div 2").cast("int")
    place = F.explode(F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high")))
    parts = words.select("word", "n", "size", place.alias("place")).select("word", "n", "size", "place.*")
    return parts.select(
        "*", F.left("word", F.col("low")).alias("head"), F.right("word", F.col("size") - F.col("high")).alias("tail"))


def _files(words: DataFrame) -> DataFrame:
    """Words filed together, at most `MOST_FILED` of them: fuller files are halved again."""
    length = F.char_length("word")
    whole = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"))
    parts, ready = _halves(whole.select("*", F.lit(0).alias("low"), F.col("size").alias("high"))), []
    while True:
        full = materialize(
            parts.groupBy(*_FILE).count().where((F.col("count") > MOST_FILED) & (F.col("high") - F.col("low") > 1)).drop("count"),
            "full_files",
        )
        if full.isEmpty():
            break
        ready.append(parts.join(full, _FILE, "left_anti"))
        parts = materialize(_halves(parts.join(full, _FILE, "left_semi").drop("head", "tail")), "halved_files")
    for more in ready:
        parts = parts.union(more.select(parts.columns))
    return parts.groupBy(*_FILE).agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("counts")).where(F.size("words") > 1)


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, near, n) for each word and each near one of its file, n being the near one's count.

    Words near each other meet in several files; the one counts that holds the first place
    where they differ.
    """
    for batch in batches:
        found: list[tuple[str, str, int]] = []
        for file in batch.to_pylist():
            counts = dict(zip(file["words"], file["counts"]))
            # Sort by the longer part that all words of the file share, so that scans skip more.
            spelt = (lambda w: w[::-1]) if len(file["tail"]) > len(file["head"]) else (lambda w: w)
            words = SortedWords([spelt(w) for w in counts])
            for word in counts:
                if len(word) > file["size"]:
                    continue
                for other in map(spelt, words.near(spelt(word))):
                    place = min(_common(word, other), file["size"] - 1)
                    if not file["low"] <= place < file["high"]:
                        continue
                    found.append((word, other, counts[other]))
                    if len(other) > len(word):
                        found.append((other, word, counts[word]))
        columns = list(zip(*found)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64())],
            names=["word", "near", "n"])


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each (word, form): the last word reached from one form to the next.

    Every round doubles the steps taken. Forms grow `TIMES` as frequent with each step, so few are needed.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        reached = materialize(
            reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(counts: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """Group rare spellings under the frequent word that they are one edit away from.

    `counts` has (word, n), as from `word_counts`; words with n below `least_count`, and null ones, are left out,
    and each word must stand in one row. Two words are near if they differ by exactly one
    inserted, deleted or replaced character.

    Returns for each word its n, n_near (number of near words), form (the near word of
    largest n, the first in code-point order among equals, if it is at least `TIMES` as
    frequent; else null), form_n (the form's n) and root (the word at the end of the chain of
    forms, or the word itself). An empty table gives an empty result.
    """
    words = materialize(counts.where(F.col("word").isNotNull() & (F.col("n") >= least_count)).select("word", "n"), "words")
    first: Column = F.min(F.struct((-F.col("n")).alias("less"), F.col("near").alias("form")))
    near = (
        _files(words)
        .mapInArrow(_near_pairs, "word string, near string, n long")
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), first.alias("best"))
        .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))
    )
    is_form = F.col("form_n") >= TIMES * F.col("n")
    judged = materialize(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")),
        "forms",
    )
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
