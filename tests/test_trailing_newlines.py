"""Whole-string patterns must not accept a final newline."""

from pyspark.sql import functions as F

from keytrail.functions.text import normalize
from keytrail.functions.vocabulary import MOVE_PATTERN
from keytrail.operators.sessions import typed_word_runs
from keytrail.schemas import KEYSTROKES


def test_normalized_texts(spark):
    expected = {
        "": "q", "   ": "q", "\n": "", "\n\t": "", " qq\t q ": "qq q",
        "q  \n  q": "q\nq", "q\n\n\nq": "q\nq", "qq   qq\n": "qq qq",
    }
    rows = spark.createDataFrame([(t,) for t in expected], "t string")
    assert {r.t: r.n for r in rows.select("t", normalize(F.col("t")).alias("n")).collect()} == expected


def test_a_move_ends_with_its_bracket(spark):
    move = "Move From [1, 2] To [3, 4]"
    rows = spark.createDataFrame([(move,), (move + "\n",)], "a string")
    assert [r[0] for r in rows.select(F.col("a").rlike(MOVE_PATTERN)).collect()] == [True, False]


def test_a_newline_ends_a_typed_word(spark):
    # Made-up events: "qq" and a newline, then "q".
    rows = [("s", n, 0, 0, 0, "Input", "q", "q", text, 0, 0) for n, text in ((1, "qq\n"), (2, "q"))]
    events = spark.createDataFrame(rows, KEYSTROKES)
    assert sorted(r.run_length for r in typed_word_runs(events).collect()) == [1, 2]
