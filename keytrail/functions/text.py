"""Text expressions on code points, evaluated per row inside the JVM.

Java's `\\s` and `\\w` are ASCII-only, so the classes are spelled out:
white space is the 29 characters tab to carriage return, U+001C to U+001F,
U+0085 and the Unicode separators; a word character is a Unicode letter, a
Unicode number or '_'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: \t..\r, U+001C..U+001F, U+0085 and Unicode separators (Z*).
WS = r"[\p{Z}\t-\r\x1c-\x1f\x85]"
NWS = r"[^\p{Z}\t-\r\x1c-\x1f\x85]"
# Word characters: Unicode letters, Unicode numbers and underscore.
WORD = r"[\p{L}\p{N}_]"
NOT_WORD = r"[^\p{L}\p{N}_]"
# The 32 ASCII punctuation marks !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ as ranges.
PUNCT = r"[!-/:-@\[-`{-~]"
NOT_PUNCT_OR_NEWLINE = r"[^\n!-/:-@\[-`{-~]"
SENTENCE_MARKS = r"[.?!]"
WORD_SPLIT = r"[ \n.?!]"


def strip_ws(t: Column) -> Column:
    """Remove leading and trailing white space (all 29 characters, not only spaces)."""
    return F.regexp_replace(t, F.lit(rf"^{WS}+|{WS}+\z"), F.lit(""))


def blank_guard(t: Column) -> Column:
    """A text that is empty or only spaces becomes 'q'."""
    return F.when(t.rlike(r"^ *\z"), F.lit("q")).otherwise(t)


def normalize(t: Column) -> Column:
    """Blank guard, then delete tabs, tidy spaces around newlines, collapse runs, strip."""
    t = blank_guard(t)
    t = F.regexp_replace(t, F.lit("\t"), F.lit(""))
    t = F.regexp_replace(t, F.lit("\n +"), F.lit("\n"))
    t = F.regexp_replace(t, F.lit(" +\n"), F.lit("\n"))
    t = F.regexp_replace(t, F.lit("\n{2,}"), F.lit("\n"))
    t = F.regexp_replace(t, F.lit(" {2,}"), F.lit(" "))
    return strip_ws(t)


def count_char(t: Column, ch: str) -> Column:
    """Occurrences of one character, in code points."""
    return (F.char_length(t) - F.char_length(F.replace(t, F.lit(ch), F.lit("")))).cast("long")


def count_matches(t: Column, pattern: str) -> Column:
    """Non-overlapping matches scanned left to right."""
    return F.regexp_count(t, F.lit(pattern)).cast("long")


def ws_tokens(t: Column) -> Column:
    """Maximal runs of non-white-space characters."""
    return F.regexp_extract_all(t, F.lit(f"{NWS}+"), F.lit(0))


def word_chars(x: Column) -> Column:
    return F.char_length(F.regexp_replace(x, F.lit(NOT_WORD), F.lit("")))


def sentences(t: Column) -> Column:
    """Pieces between '.', '?' and '!', newlines deleted, stripped, empties dropped."""
    pieces = F.transform(F.split(t, SENTENCE_MARKS), lambda x: strip_ws(F.replace(x, F.lit("\n"), F.lit(""))))
    return F.filter(pieces, lambda x: x != "")


def words(t: Column) -> Column:
    """Pieces between spaces, newlines and sentence marks, empties dropped."""
    return F.filter(F.split(t, WORD_SPLIT), lambda x: x != "")


def paragraphs(t: Column) -> Column:
    """Lines longer than 2 characters."""
    return F.filter(F.split(t, "\n"), lambda x: F.char_length(x) > 2)


def space_pieces(x: Column) -> Column:
    """Number of pieces when split at each single space; empty pieces count."""
    return F.size(F.split(x, " ")).cast("long")


def sentence_pieces(x: Column) -> Column:
    """Occurrences of '.', '?' and '!' plus one."""
    return F.size(F.split(x, SENTENCE_MARKS)).cast("long")
