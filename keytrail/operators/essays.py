"""Features of essay texts: counts, punctuation, readability and unit statistics.

Every feature is a per-row expression on the normalized text, so these
operators add no shuffle; a long text is handled by the task that holds it.

The work is staged in successive projections: the text is split into tokens,
words, sentences and paragraphs once; each unit list is measured once; each
measure list is sorted and summed once; the statistics then read those
columns. Array lambdas run outside whole-stage code generation, where a
repeated expression would be evaluated again for every statistic, and
Catalyst keeps projections apart when merging them would repeat such work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytrail.functions import liststats
from keytrail.functions import text as tx

TEXT_COUNT_COLUMNS = ["text_length", "num_newlines", "repetitiveness"]
WHITESPACE_WORD_COLUMNS = ["avg_word_length", "word_count", "word_lexical_diversity"]
PUNCTUATION_COUNT_COLUMNS = [
    "num_s_quotations", "num_d_quotations", "qm_count", "excm_count", "comma_count", "dot_count",
    "num_prelist_count",
]
MISTAKE_COLUMNS = [
    "space_n_dot_mistake", "space_n_comma_mistake", "comma_n_nonspace_mistake",
    "dot_n_nonspace_mistake", "total_punc_mistake", "punc_mistake_ratio",
]
READABILITY_COLUMNS = ["automated_readability_index", "mcalpine_eflaw", "coleman_liau"]
STAT_SUFFIXES = ["min", "max", "first", "last", "median", "sum", "std"]
MEASURES = ["word_len", "sent_len", "sent_word_count", "paragraph_len", "paragraph_word_count", "paragraph_sent_count"]
WORD_STAT_COLUMNS = ["word_len_count"] + [f"word_len_{s}" for s in STAT_SUFFIXES]
SENTENCE_STAT_COLUMNS = ["sent_count"] + [f"sent_{m}_{s}" for m in ("len", "word_count") for s in STAT_SUFFIXES]
PARAGRAPH_STAT_COLUMNS = ["paragraph_count"] + [
    f"paragraph_{m}_{s}" for m in ("len", "word_count", "sent_count") for s in STAT_SUFFIXES
]
UNIT_PERCENTILE_COLUMNS = [f"{m}_{s}" for m in MEASURES for s in ("p20", "p80", "mean")]

# Order of the 69 text features.
TEXT_FEATURE_COLUMNS = (
    ["text_length", "num_newlines"]
    + READABILITY_COLUMNS
    + ["repetitiveness"]
    + WHITESPACE_WORD_COLUMNS
    + PUNCTUATION_COUNT_COLUMNS
    + MISTAKE_COLUMNS
    + ["unique_word_count", "punctuation_count"]
    + WORD_STAT_COLUMNS
    + SENTENCE_STAT_COLUMNS
    + PARAGRAPH_STAT_COLUMNS
)


def normalize_texts(texts: DataFrame, column: str = "revealed_text") -> DataFrame:
    """(id, text) with the blank guard and white-space normalization applied."""
    return texts.select("id", tx.normalize(F.col(column)).alias("text"))


def measured(normalized: DataFrame) -> DataFrame:
    """(id, text) plus the unit lists and their measures, each computed once.

    Added columns: `_tokens` (white-space tokens), `_lwords` (lower-cased runs
    of word characters), `_rchars` (word characters of each token holding one),
    and for every measure m in MEASURES the list `m`, its sorted copy `_s_m`
    and its sum `_sum_m`.
    """
    t = F.col("text")
    split = normalized.select(
        "id", "text",
        tx.ws_tokens(t).alias("_tokens"),
        F.regexp_extract_all(F.lower(t), F.lit(f"{tx.WORD}+"), F.lit(0)).alias("_lwords"),
        tx.words(t).alias("_words"),
        tx.sentences(t).alias("_sents"),
        tx.paragraphs(t).alias("_paras"),
    )
    lists = split.select(
        "id", "text", "_tokens", "_lwords",
        F.transform(F.filter("_tokens", lambda x: x.rlike(tx.WORD)), tx.word_chars).alias("_rchars"),
        F.transform("_words", lambda x: F.char_length(x)).alias("word_len"),
        F.transform("_sents", lambda x: F.char_length(x)).alias("sent_len"),
        F.transform("_sents", tx.space_pieces).alias("sent_word_count"),
        F.transform("_paras", lambda x: F.char_length(x)).alias("paragraph_len"),
        F.transform("_paras", tx.space_pieces).alias("paragraph_word_count"),
        F.transform("_paras", tx.sentence_pieces).alias("paragraph_sent_count"),
    )
    return lists.select(
        "*",
        *[F.array_sort(m).alias(f"_s_{m}") for m in MEASURES],
        *[liststats.total(F.col(m)).alias(f"_sum_{m}") for m in MEASURES],
    )


def text_counts_cols() -> list[Column]:
    t = F.col("text")
    length = F.char_length(t).cast("long")
    return [
        length.alias("text_length"),
        tx.count_char(t, "\n").alias("num_newlines"),
        (tx.count_char(t, "q") / F.greatest(length, F.lit(1))).alias("repetitiveness"),
    ]


def whitespace_word_cols() -> list[Column]:
    n = F.size("_tokens").cast("long")
    chars = F.char_length(F.regexp_replace(F.col("text"), F.lit(tx.WS), F.lit("")))
    return [
        (chars / F.greatest(n, F.lit(1))).alias("avg_word_length"),
        n.alias("word_count"),
        F.try_divide(F.size(F.array_distinct("_tokens")).cast("double"), n.cast("double")).alias("word_lexical_diversity"),
    ]


def punctuation_count_cols() -> list[Column]:
    t = F.col("text")
    return [
        tx.count_char(t, "'").alias("num_s_quotations"),
        tx.count_char(t, '"').alias("num_d_quotations"),
        tx.count_char(t, "?").alias("qm_count"),
        tx.count_char(t, "!").alias("excm_count"),
        tx.count_char(t, ",").alias("comma_count"),
        tx.count_char(t, ".").alias("dot_count"),
        (tx.count_char(t, ":") + tx.count_char(t, ";")).alias("num_prelist_count"),
    ]


def mistake_cols() -> list[Column]:
    t = F.col("text")
    sd = tx.count_matches(t, tx.WS + r"\.")
    sc = tx.count_matches(t, tx.WS + ",")
    cn = tx.count_matches(t, "," + tx.NWS)
    dn = tx.count_matches(t, r"\." + tx.NWS)
    total = sd + sc + cn + dn
    marks = tx.count_char(t, "?") + tx.count_char(t, "!") + tx.count_char(t, ",") + tx.count_char(t, ".")
    return [
        sd.alias("space_n_dot_mistake"), sc.alias("space_n_comma_mistake"),
        cn.alias("comma_n_nonspace_mistake"), dn.alias("dot_n_nonspace_mistake"),
        total.alias("total_punc_mistake"),
        F.try_divide(total.cast("double"), marks.cast("double")).alias("punc_mistake_ratio"),
    ]


def unique_word_count_col() -> Column:
    """Distinct lower-cased runs of word characters."""
    return F.size(F.array_distinct("_lwords")).cast("long").alias("unique_word_count")


def punctuation_total_col() -> Column:
    t = F.col("text")
    return (F.char_length(t) - F.char_length(F.regexp_replace(t, F.lit(tx.PUNCT), F.lit("")))).cast("long").alias(
        "punctuation_count")


def readability_cols() -> list[Column]:
    """ARI, McAlpine EFLAW and Coleman-Liau by their published formulas, unrounded.

    Words are white-space tokens holding a word character; characters count
    word characters; sentences are those of the sentence statistics, at least 1.
    """
    w = F.size("_rchars").cast("double")
    c = liststats.total(F.col("_rchars")).cast("double")
    short = F.size(F.filter("_rchars", lambda x: x <= 3)).cast("double")
    s = F.greatest(F.size("sent_len"), F.lit(1)).cast("double")
    has = w > 0
    return [
        F.when(has, 4.71 * c / w + 0.5 * w / s - 21.43).alias("automated_readability_index"),
        F.when(has, (w + short) / s).alias("mcalpine_eflaw"),
        F.when(has, 0.0588 * (100.0 * c / w) - 0.296 * (100.0 * s / w) - 15.8).alias("coleman_liau"),
    ]


def unpunctuated_line_breaks_col() -> Column:
    """Newlines preceded by a character that is neither a newline nor ASCII punctuation."""
    return tx.count_matches(F.col("text"), tx.NOT_PUNCT_OR_NEWLINE + "\n").alias("newline_without_punct")


def _stats(m: str, with_count: bool = True, count_name: str | None = None) -> list[Column]:
    return liststats.ordered_stats(F.col(m), F.col(f"_s_{m}"), F.col(f"_sum_{m}"), m, with_count, count_name)


def word_stat_cols() -> list[Column]:
    return _stats("word_len")


def sentence_stat_cols() -> list[Column]:
    return _stats("sent_len", count_name="sent_count") + _stats("sent_word_count", with_count=False)


def paragraph_stat_cols() -> list[Column]:
    return (
        _stats("paragraph_len", count_name="paragraph_count")
        + _stats("paragraph_word_count", with_count=False)
        + _stats("paragraph_sent_count", with_count=False)
    )


def unit_percentile_cols() -> list[Column]:
    out = []
    for m in MEASURES:
        s, total = F.col(f"_s_{m}"), F.col(f"_sum_{m}")
        out += [
            liststats.percentile(s, 0.2).alias(f"{m}_p20"),
            liststats.percentile(s, 0.8).alias(f"{m}_p80"),
            F.when(F.size(m) > 0, total / F.size(m)).alias(f"{m}_mean"),
        ]
    return out


def text_features_wide(normalized: DataFrame) -> DataFrame:
    """`id` and the 69 text features, in feature order."""
    cols = (
        text_counts_cols() + readability_cols() + whitespace_word_cols() + punctuation_count_cols()
        + mistake_cols() + [unique_word_count_col(), punctuation_total_col()]
        + word_stat_cols() + sentence_stat_cols() + paragraph_stat_cols()
    )
    return measured(normalized).select("id", *cols).select("id", *TEXT_FEATURE_COLUMNS)


def text_units(normalized: DataFrame) -> DataFrame:
    """One row per word, sentence and paragraph with its position and measures.

    The three unit lists are tagged and exploded together from one projection.
    """
    t = F.col("text")
    null = F.lit(None).cast("long")

    def tagged(kind: str, units: Column, words: bool, sentences: bool) -> Column:
        return F.transform(units, lambda u, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("pos"), u.alias("text"),
            F.char_length(u).cast("long").alias("len"),
            (tx.space_pieces(u) if words else null).alias("word_count"),
            (tx.sentence_pieces(u) if sentences else null).alias("sent_count"),
        ))

    units = F.concat(
        tagged("word", tx.words(t), False, False),
        tagged("sentence", tx.sentences(t), True, False),
        tagged("paragraph", tx.paragraphs(t), True, True),
    )
    return normalized.select("id", F.inline(units)).select(
        "id", "kind", "pos", "text", "len", "word_count", "sent_count")
