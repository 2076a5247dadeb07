"""Score texts for toxicity with a small convolutional network over hashed words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytrail.llm.averaging import improved
from keytrail.llm.batches import blocks
from keytrail.llm.languages import LanguageModel
from keytrail.llm.sizes import broadcast_if_small
from keytrail.llm.words import NOT_ALPHANUMERIC, Words, words
from keytrail.sources.storage import materialize

BUCKETS = 1 << 16
SIZE = 12
WIDTHS = (1, 2, 3)
FILTERS = 8
#: First bytes of a word that have an embedding beside the word's own.
STEMS = (4, 6)
#: Embeddings, filters, their biases, output weights and offset.
SHAPES = [(BUCKETS, SIZE), *[(width * SIZE, FILTERS) for width in WIDTHS], *[(len(WIDTHS) * FILTERS,)] * 2, (1,)]
#: The network begins with at most so many texts of each class. All texts then improve it.
TEXTS_PER_CLASS = 2500
#: Log odds are told apart by the inverse of this when thresholds are set.
STEPS = 64
#: Scores from here on count as toxic.
THRESHOLD = 0.3


def features(found: Words) -> np.ndarray:
    """(words, 1 + stems) embedding buckets: of each word and of its first bytes."""
    columns = [found.hashes, *(found.stems(n) for n in STEMS)]
    return np.stack([(c >> np.uint64(64 - 16)).astype(np.int64) for c in columns], axis=1)


@dataclass
class Network:
    """Embeddings, filters of several widths, and weights of their maxima over the text."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, state: np.ndarray) -> tuple[Network, list[np.ndarray]]:
        """A network, and sums of the squares of its changes, whose arrays are parts of `state`."""
        found, first = [], 0
        for shape in SHAPES * 2:
            found.append(state[first : first + np.prod(shape)].reshape(shape))
            first += np.prod(shape)
        parts, squares = found[: len(SHAPES)], found[len(SHAPES) :]
        return cls(parts[0], parts[1:-3], *parts[-3:]), squares

    def state(self) -> np.ndarray:
        """The parameters of a network that hasn't learned, for `of`."""
        parts = [self.embeddings, *self.filters, self.biases, self.output, self.offset]
        return np.concatenate([x.ravel() for x in (*parts, *[np.full_like(x, 1e-3) for x in parts])]).astype(np.float32)

    @classmethod
    def new(cls, seed: int = 11) -> Network:
        random = np.random.default_rng(seed)
        return cls(
            (random.normal(size=(BUCKETS, SIZE)) * 0.05).astype(np.float32),
            [(random.normal(size=(w * SIZE, FILTERS)) * 0.3).astype(np.float32) for w in WIDTHS],
            np.zeros(len(WIDTHS) * FILTERS, dtype=np.float32),
            (random.normal(size=len(WIDTHS) * FILTERS) * 0.3).astype(np.float32),
            np.array([-1], dtype=np.float32),
        )

    def _responses(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each width, what its filters give at every word; texts end in empty words."""
        out = []
        for width, weights in zip(WIDTHS, self.filters):
            sums = vectors @ weights[:SIZE]
            for k in range(1, width):
                sums[:-k] += vectors[k:] @ weights[k * SIZE : (k + 1) * SIZE]
            out.append(sums)
        return out

    def scores(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log odds for every text of a batch; `first` has the bounds of their words."""
        lengths, gap = np.diff(first), max(WIDTHS)
        starts = first[:-1] + gap * np.arange(len(lengths))
        vectors = np.zeros((len(buckets) + gap * len(lengths), SIZE), dtype=np.float32)
        at = np.arange(len(buckets)) + gap * np.repeat(np.arange(len(lengths)), lengths)
        for column in buckets.T:
            vectors[at] += self.embeddings[column]
        if not len(lengths):
            return np.zeros(0)
        maxima = np.concatenate([np.maximum.reduceat(r, starts) for r in self._responses(vectors)], axis=1)
        return np.maximum(maxima + self.biases, 0) @ self.output + self.offset

    def learn(
        self, squares: list[np.ndarray], texts: list[np.ndarray], toxic: np.ndarray, passes: int = 4, rate: float = 0.05, seed: int = 5
    ) -> None:
        """Adagrad steps, one text at a time; only the words that gave a maximum change."""
        random = np.random.default_rng(seed)
        for _ in range(passes):
            for k in random.permutation(len(texts)):
                buckets = texts[k]
                vectors = np.zeros((len(buckets) + max(WIDTHS), SIZE), dtype=np.float32)
                vectors[: len(buckets)] = self.embeddings[buckets].sum(axis=1)
                responses = self._responses(vectors)
                peaks = [r.argmax(axis=0) for r in responses]
                maxima = np.concatenate([r[p, np.arange(FILTERS)] for r, p in zip(responses, peaks)]) + self.biases
                active = np.maximum(maxima, 0)
                error = 1 / (1 + np.exp(-np.clip(active @ self.output + self.offset[0], -30, 30))) - toxic[k]
                back = (error * self.output * (maxima > 0)).astype(np.float32)
                changes = []
                for w, (width, weights, peak) in enumerate(zip(WIDTHS, self.filters, peaks)):
                    own = back[w * FILTERS : (w + 1) * FILTERS]
                    near = np.minimum(peak[:, None] + np.arange(width), len(vectors) - 1)
                    changes.append((vectors[near].reshape(FILTERS, -1) * own[:, None]).T)
                    for place in range(width):
                        rows = near[:, place]
                        inside = rows < len(buckets)
                        step = (weights[place * SIZE : (place + 1) * SIZE] * own).T[inside]
                        for column in buckets[rows[inside]].T:
                            np.add.at(squares[0], column, step**2)
                            np.subtract.at(self.embeddings, column, rate * step / np.sqrt(squares[0][column]))
                for value, total, change in zip(
                    (*self.filters, self.biases, self.output), squares[1:-1], (*changes, back, error * active)
                ):
                    total += change**2
                    value -= rate * (change + 1e-4 * value) / np.sqrt(total)
                squares[-1] += error**2
                self.offset -= rate * error / np.sqrt(squares[-1])


@dataclass(frozen=True)
class ToxicityModel:
    """A network, and for each language the log odds from which its texts count as toxic."""

    network: Network
    languages: LanguageModel
    thresholds: dict[str, float]
    default: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        found = words(texts, NOT_ALPHANUMERIC)
        odds = self.network.scores(features(found), found.first)
        cut = np.array([self.thresholds.get(self.languages.predict(t)[0], self.default) for t in texts])
        return 1 / (1 + np.exp(-np.clip(odds - cut + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))


def _threshold(counts: dict[int, np.ndarray]) -> float:
    """The log odds that give the best F1, midway to the next lower ones; `counts` has the texts and the toxic ones of each step."""
    steps = sorted(counts, reverse=True)
    found, hits = np.cumsum([counts[k] for k in steps], axis=0).T
    best = int(np.argmax(2 * hits / (found + hits[-1])))
    after = steps[best + 1] if best + 1 < len(steps) else steps[best] - 2 * STEPS
    return (steps[best] + after) / 2 / STEPS


def smallest_hashes(known: DataFrame, classes: list[int], most: int) -> DataFrame:
    """(doc_id, toxic) of the `most` rows of each class whose ids have the smallest hashes.

    Every task reduces its rows to that number before they meet.
    """
    ids = known.select("doc_id", "toxic")
    first = [ids.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for k in classes]
    return reduce(DataFrame.union, first, ids.limit(0))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[np.ndarray], np.ndarray]]:
    """Texts with words, the features of these, and whether they are toxic."""
    for block in blocks(batches, "text"):
        texts = block.column("text").to_pylist()
        found = words(texts, NOT_ALPHANUMERIC)
        buckets = np.split(features(found), found.first[1:-1])
        some = [k for k, own in enumerate(buckets) if len(own)]
        toxic = np.array([label == 1 for label in block.column("toxic").to_pylist()], dtype=float)
        yield [texts[k] for k in some], [buckets[k] for k in some], toxic[some]


def fit(docs: DataFrame, labels: DataFrame, languages: LanguageModel, texts_per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """Learn from `docs` (doc_id, text) and `labels` (doc_id, toxic).

    The network begins with at most `texts_per_class` texts of either class, which are chosen by ids and
    labels alone. All labelled texts then improve it.

    A random quarter is kept apart to set a threshold for each language, as `languages`
    tells it from the text. Languages with fewer than 30 toxic texts there share one.
    """
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    known = materialize(labels.where(F.col("toxic").isNotNull()).join(texts.select("doc_id"), "doc_id").select("doc_id", "toxic"), "labels")
    classes = sorted(row.toxic for row in known.select("toxic").distinct().collect())
    apart = F.pmod(F.xxhash64("doc_id", F.lit("apart")), F.lit(4)) == 3
    wanted = broadcast_if_small(labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic"))
    labelled = materialize(texts.join(wanted, "doc_id").select("text", "toxic", apart.alias("apart")), "labelled_texts")

    chosen = smallest_hashes(known.where(~apart), classes, texts_per_class)
    sample = texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("text", "toxic")
    buckets, toxic = [], []
    for text, label in sample.toLocalIterator():
        found = features(words([text], NOT_ALPHANUMERIC))
        if len(found):
            buckets.append(found)
            toxic.append(float(label == 1))
    state = Network.new().state()
    network, squares = Network.of(state)
    network.learn(squares, buckets, np.array(toxic))

    def learn(start: np.ndarray, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        network, squares = Network.of(start)
        for _, buckets, toxic in _examples(batches):
            network.learn(squares, buckets, toxic, passes=1)
        return start

    network, _ = Network.of(improved(labelled.where(~F.col("apart")).select("text", "toxic"), state, learn))
    return ToxicityModel(network, languages, *_thresholds(labelled.where("apart").select("text", "toxic"), network, languages))


def _thresholds(rows: DataFrame, network: Network, languages: LanguageModel) -> tuple[dict[str, float], float]:
    """The best log odds for each language with enough toxic texts, and for the others."""
    shared = rows.sparkSession.sparkContext.broadcast((network, languages))

    def odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, languages = shared.value
        for texts, buckets, toxic in _examples(batches):
            if texts:
                found = network.scores(np.concatenate(buckets), np.cumsum([0, *map(len, buckets)]))
                steps = np.round(np.clip(found, -30, 30) * STEPS).astype(np.int64)
                spoken = [languages.predict(text)[0] for text in texts]
                yield pa.RecordBatch.from_pydict({"lang": spoken, "step": steps, "toxic": toxic.astype(np.int64)})

    found = rows.mapInArrow(odds, "lang string, step long, toxic long").groupBy("lang", "step").agg(
        F.count("*").alias("texts"), F.sum("toxic").alias("toxic"))
    own, together = defaultdict(dict), defaultdict(lambda: np.zeros(2))
    for row in found.collect():  # at most 60 * STEPS rows for each language
        own[row.lang][row.step] = np.array([row.texts, row.toxic])
        together[row.step] += own[row.lang][row.step]
    toxic = {lang: sum(n for _, n in counts.values()) for lang, counts in own.items()}
    if not sum(toxic.values()):
        return {}, 0.0
    return {lang: _threshold(counts) for lang, counts in own.items() if toxic[lang] >= 30}, _threshold(together)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for each whole text, from 0 to 1; null and empty texts have one low score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(shared.value.score(block.column("text").to_pylist()), pa.float64())],
                names=["doc_id", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
