"""Find and remove benchmark passages in documents, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytrail.llm.sizes import BROADCAST_ROWS, is_small
from keytrail.sources.storage import materialize

WINDOW_WORDS = 13
#: A word is a run of digits, letters and non-ASCII characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """Words as written; lower-casing them doesn't move their borders."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SEPARATORS + "+", -1), lambda w: w != "")


def _normal(words: Column) -> Column:
    """Words with A-Z in lower case and other letters as they are."""
    return F.split(F.translate(F.array_join(words, " "), _CAPITALS, _SMALL), " ", -1)


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(words, items, key, place): each distinct window and the items that have it.

    An item with fewer words than a window, but not none, is one window. `key` is the
    window's longest word in lower case, and so mostly a rare one; it is the `place`-th.
    """
    items = benchmark.select("item_id", _normal(_words(F.col("text"))).alias("words")).where("words[0] != ''")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    longest = F.array_max(F.transform("words", lambda w, k: F.struct(F.length(w), (-1 - k).alias("at"), w.alias("word"))))
    return (
        items.select("item_id", F.explode(F.transform(starts, lambda at: F.slice("words", at, window_words))).alias("words"))
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("items"))
        .select("words", "items", F.lower(longest["word"]).alias("key"), (-longest["at"]).alias("place"))
    )


def nearby_words(placed: DataFrame, window_words: int) -> DataFrame:
    """`placed` with only those words in `found` that a window around the word can hold."""
    reach = window_words - 1
    return placed.withColumns(
        {
            "found": F.slice("found", F.greatest(F.col("number") + 1 - reach, F.lit(1)), F.least("number", F.lit(reach)) + 1 + reach),
            "before": F.least("before", F.lit(reach)),
        }
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """(doc_id, n_words, hits, items) for each document.

    `docs` has doc_id (distinct) and text, `benchmark` item_id and text. A word of a
    document is hit if it lies in a run of words that equals a window of an item; `hits`
    has the numbers of those words, from 1, and `items` the ids of such items. A null
    text has no words.

    Every word of a document is looked up among the windows' keys. Where it is one, the
    words around it are compared with the whole window. The benchmark's windows are
    broadcast if there are at most `broadcast_rows`, else both sides are shuffled by key, and
    each word takes only its neighbours along.
    """
    windows = materialize(benchmark_windows(benchmark, window_words), "benchmark_windows")
    texts = docs.select("doc_id", "text")
    counted = texts.select("doc_id", F.size(_words(F.col("text"))).cast("long").alias("n_words"))
    at, length = F.col("number") + 2 - F.col("place"), F.size("words")
    around = _normal(F.slice("found", F.greatest(F.col("before") + 2 - F.col("place"), F.lit(1)), length))
    placed = (
        texts.select("doc_id", _words(F.col("text")).alias("found"))
        .select("doc_id", "found", F.posexplode("found").alias("number", "word"))
        .withColumn("before", F.col("number"))
    )
    small = is_small(windows, broadcast_rows)
    by_doc = (
        (placed if small else nearby_words(placed, window_words))
        .join(F.broadcast(windows) if small else windows, F.lower("word") == F.col("key"))
        .where((at >= 1) & (around == F.col("words")))
        .select("doc_id", F.sequence(at, at + length - 1).alias("hits"), "items")
        .groupBy("doc_id")
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        )
    )
    no_hits, no_items = F.array().cast("array<int>"), F.array().cast(windows.schema["items"].dataType)
    return counted.join(by_doc, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("hits", no_hits).alias("hits"), F.coalesce("items", no_items).alias("items")
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word is hit, and at least one in twenty."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) for each document.

    items_sha256 is the digest of the items' ids, sorted as strings and joined by commas.
    """
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    n_hit = F.size("hits").cast("long")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        is_contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )


def remove_hits(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(doc_id, text): texts without the words in `hits` of `find_contamination` and what follows each."""
    pieces = F.regexp_extract_all("text", F.lit(f"{SEPARATORS}*[^{SEPARATORS[1:]}+{SEPARATORS}*"), F.lit(0))
    kept = F.array_except(F.sequence(F.lit(1), F.size("pieces")), "hits")
    return (
        docs.select("doc_id", "text")
        .join(found.select("doc_id", "hits"), "doc_id")
        .withColumn("pieces", pieces)
        .select(
            "doc_id",
            F.when(F.size("hits") == 0, F.col("text"))
            .otherwise(F.array_join(F.transform(kept, lambda k: F.col("pieces")[k - 1]), ""))
            .alias("text"),
        )
    )
