"""Identify the language of texts: sparse logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytrail.llm.averaging import improved
from keytrail.llm.batches import blocks

#: Features are hashes of 1 to 3 characters, in so many buckets.
BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
#: The first weights come from at most so many texts of each language, read so often. All texts improve them.
TEXTS_PER_LANGUAGE = 1000
PASSES = 3
UNKNOWN = "und"


def has_letters(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def ngram_counts(text: str) -> np.ndarray:
    """Occurrences in each bucket of the character n-grams of a text in lower case."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    counts, value = np.zeros(BUCKETS, dtype=np.int64), np.zeros(len(points), dtype=np.uint32)
    for order in range(1, max(ORDERS) + 1):
        if len(points) < order:
            break
        value = value[: len(points) - order + 1] * np.uint32(0x01000193) + points[order - 1 :] + np.uint32(order)
        if order in ORDERS:
            counts += np.bincount((value * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15), minlength=BUCKETS)
    return counts


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets in use, and their weights scaled to length 1."""
    used = np.flatnonzero(counts)
    weights = (1 + np.log(counts[used])) * idf[used]
    return used, weights / max(np.sqrt(weights @ weights), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    """Weights (buckets, languages), inverse document frequencies, and a temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; `und` with 0 for a text without letters, or if none was learned."""
        if not has_letters(text) or not self.languages:
            return UNKNOWN, 0.0
        used, values = _tf_idf(ngram_counts(text), self.idf)
        shares = _softmax((values @ self.weights[used]) / self.temperature)
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each n-gram bucket occurs; one addition per task and bucket is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, dtype=np.int64)
        for block in blocks(batches, "text"):
            for text in block.column("text").to_pylist():
                found += ngram_counts(text or "") > 0
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"bucket": used, "texts": found[used]})

    rows = docs.select("text").mapInArrow(count, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts"))
    out = np.zeros(BUCKETS, dtype=np.int64)
    for row in rows.collect():  # at most BUCKETS rows
        out[row.bucket] = row.texts
    return out


class Leader:
    """Multinomial weights (buckets, classes) by FTRL-proximal with an elastic-net penalty."""

    def __init__(self, state: np.ndarray, rate: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> None:
        """`state` has gradient sums and sums of squares, (2, buckets, classes), and changes while learning."""
        (self.z, self.n), self.rate, self.l1, self.l2 = state, rate, l1, l2

    def weights(self, used: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[used], self.n[used]
        return np.where(np.abs(z) > self.l1, -(z - np.sign(z) * self.l1) / ((1 + np.sqrt(n)) / self.rate + self.l2), 0.0)

    def learn(self, used: np.ndarray, values: np.ndarray, right: int) -> None:
        w = self.weights(used)
        error = _softmax(values @ w)
        error[right] -= 1
        gradient, n = values[:, None] * error, self.n[used]
        self.z[used] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.rate * w
        self.n[used] += gradient**2


def smallest_hashes(known: DataFrame, most: int) -> DataFrame:
    """(doc_id, lang) of the `most` rows of each language whose ids have the smallest hashes.

    Hashes are evenly spread, so those below a limit are counted on to hold the smallest
    ones; only they are ranked, about twice `most` for each language.
    """
    ids, place = known.select("doc_id", "lang"), F.xxhash64("doc_id")
    share = (2.0 * most + 100) / F.count("*")
    limits = ids.groupBy("lang").agg(share.alias("share"))
    few = ids.join(limits, "lang").where(place / F.lit(2.0**64) + 0.5 <= F.col("share"))
    in_order = Window.partitionBy("lang").orderBy(place, "doc_id")
    return few.withColumn("k", F.row_number().over(in_order)).where(F.col("k") <= most).select("doc_id", "lang")


def _apart() -> Column:
    """A random fifth of the texts, which set the temperature."""
    return F.pmod(F.xxhash64("doc_id", F.lit("apart")), F.lit(5)) == 4


def fit(docs: DataFrame, labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn languages from `labelled` (doc_id, text, lang); n-gram frequencies come from all of `docs`.

    First weights come from at most `texts_per_language` texts of each language, chosen by a hash of
    their ids. All texts then improve them. A random fifth is kept apart to set the temperature, by
    which probabilities become as large as the share of right predictions.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = smallest_hashes(known, texts_per_language)
    sample = known.select("doc_id", "text", _apart().alias("apart")).join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("text", "lang", "apart")

    total, frequencies = docs.count(), document_frequencies(docs)
    idf = np.log((1 + total) / (1 + frequencies)) + 1
    rows, names = [], []
    languages = set()
    for text, lang, apart in sample.toLocalIterator():
        if has_letters(text):
            languages.add(lang)
            if not apart:
                rows.append(_tf_idf(ngram_counts(text), idf))
                names.append(lang)
    languages = sorted(languages)
    if not languages:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0)), 1.0)
    state, classes, order = np.zeros((2, BUCKETS, len(languages))), np.searchsorted(languages, names), np.random.default_rng(3)
    leader = Leader(state)
    for _ in range(PASSES):
        for k in order.permutation(len(rows)):
            leader.learn(*rows[k], classes[k])

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        for block in blocks(batches, "text"):
            for text, lang in zip(block.column("text").to_pylist(), block.column("lang").to_pylist()):
                if has_letters(text) and lang in languages:
                    yield *_tf_idf(ngram_counts(text), idf), languages.index(lang)

    def learn(start: np.ndarray, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        leader = Leader(start.reshape(state.shape))
        for example in examples(batches):
            leader.learn(*example)
        return start

    state = improved(known.where(~_apart()).select("text", "lang"), state.ravel(), learn).reshape(state.shape)
    state[1] = np.maximum(state[1], 0)
    weights = Leader(state).weights()
    return LanguageModel(languages, idf, weights, _temperature(known.where(_apart()).select("text", "lang"), weights, examples))


def _temperature(rows: DataFrame, weights: np.ndarray, examples: Callable) -> float:
    """The temperature at which the right classes are likeliest; 1 without texts."""
    shared, tried = rows.sparkSession.sparkContext.broadcast(weights), np.geomspace(0.05, 20, 121)

    def losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(tried))
        for used, values, right in examples(batches):
            found -= np.log(_softmax((values @ shared.value[used]) / tried[:, None])[:, right] + 1e-12)
        if found.any():
            yield pa.RecordBatch.from_pydict({"k": np.arange(len(tried)), "loss": found})

    found = rows.mapInArrow(losses, "k long, loss double").groupBy("k").agg(F.sum("loss").alias("loss")).collect()
    return float(tried[min(found, key=lambda r: (r.loss, r.k)).k]) if found else 1.0


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for each whole text; null texts and those without letters are `und`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            found = [shared.value.predict(text) for text in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"), pa.array([f[0] for f in found], pa.string()),
                    pa.array([f[1] for f in found], pa.float64()),
                ],
                names=["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of `docs` whose text has a language, with a null `lang` filled in.

    If the model has learned no language, all rows stay whose text has letters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            texts = block.column("text").to_pylist()
            found = pa.array([shared.value.predict(text)[0] for text in texts], pa.string())
            known = pc.not_equal(found, UNKNOWN)
            if not shared.value.languages:
                found, known = pa.nulls(len(texts), pa.string()), pa.array(map(has_letters, texts), pa.bool_())
            lang = block.schema.get_field_index("lang")
            filled = pc.coalesce(block.column("lang").cast(pa.string()), found)
            yield block.set_column(lang, "lang", filled).filter(known)

    return docs.mapInArrow(choose, docs.schema)
