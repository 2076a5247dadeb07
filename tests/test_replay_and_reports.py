"""Replay-based queries and the quality report against plain-Python restatements."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keytrail import jobs, schemas
from keytrail.functions.text import normalize
from keytrail.operators import replay
from keytrail.operators.sessions import typed_word_stats

SINGLE_EDITS = [
    ("Input", "X", 3, "abXcdef"),
    ("Paste", "XY", 2, "XYabcdef"),
    ("Remove/Cut", "zz", 1, "adef"),
    ("Replace", "bc => XYZ", 4, "aXYZdef"),
    ("Move From [0, 2] To [3, 5]", "ab", 5, "cdeabf"),
    ("Move From [3, 5] To [0, 2]", "de", 2, "deabcf"),
    ("Move From [1, 3] To [1, 3]", "bc", 3, "abcdef"),
    ("Nonproduction", "NoChange", 0, "abcdef"),
    ("Input", "X", 99, "abcdefX"),
    ("Paste", "XY", 1, "abcdeXYf"),
    ("Input", None, 2, "abcdef"),
    ("Replace", "no separator", 2, "abcdef"),
]


def test_single_edits(spark):
    rows = []
    for i, (act, tc, p, _) in enumerate(SINGLE_EDITS):
        rows.append((str(i), 1, 0, 0, 0, "Paste", "v", "v", "abcdef", 6, 1))
        rows.append((str(i), 2, 0, 0, 0, act, "q", "q", tc, p, 1))
        # a repeated row must be applied once
        rows.append((str(i), 2, 0, 0, 0, act, "q", "q", tc, p, 1))
    got = {r.id: r.revealed_text for r in replay.replay(spark.createDataFrame(rows, schemas.KEYSTROKES)).collect()}
    for i, (*_, expected) in enumerate(SINGLE_EDITS):
        assert got[str(i)] == expected, (SINGLE_EDITS[i], got[str(i)])


def test_session_without_edits_gets_empty_text(spark):
    rows = [("s", 1, 0, 5, 5, "Nonproduction", "Shift", "Shift", "NoChange", 0, 0)]
    got = replay.replay(spark.createDataFrame(rows, schemas.KEYSTROKES)).collect()
    assert [(r.id, r.revealed_text) for r in got] == [("s", "")]


def test_replay_ignores_row_order_and_partitioning(spark, sf_small):
    base = jobs.essay_replay(spark, sf_small).collect()
    shuffled = spark.read.parquet(f"{sf_small}/keystrokes.parquet").orderBy(F.rand(3)).repartition(7)
    again = replay.replay(shuffled).collect()
    assert sorted(map(tuple, base)) == sorted(map(tuple, again))


def test_session_quality_report(spark, data_root):
    d = f"{data_root}/odd"
    raw = pd.read_parquet(f"{d}/keystrokes.parquet")
    got = {r.id: r.asDict() for r in jobs.session_quality_report(spark, d).collect()}
    assert set(got) == set(raw.id)
    for i, g in raw.groupby("id", sort=False):
        r = got[i]
        eids = list(g.event_id)
        ooo = sum(1 for k, e in enumerate(eids) if k and e < max(eids[:k]))
        dist = g.drop_duplicates(["id", "event_id"]).sort_values("event_id")
        prev_up = dist.up_time.shift()
        assert r["rows"] == len(g)
        assert r["events"] == len(dist)
        assert r["repeated_rows"] == len(g) - len(dist)
        assert r["out_of_order"] == ooo
        assert r["missing_event_ids"] == dist.event_id.max() - dist.event_id.min() + 1 - len(dist)
        assert r["null_rows"] == int(dist.isna().any(axis=1).sum())
        assert r["keypresses"] == int(dist.activity.isin(["Input", "Remove/Cut"]).sum())
        assert r["nonproduction_only"] == bool((dist.activity == "Nonproduction").all())
        assert r["overlapping"] == int((dist.down_time < prev_up).sum())


def test_delivery_order_spans_files_in_path_order(spark, data_root, workdir):
    raw = pd.read_parquet(f"{data_root}/odd/keystrokes.parquet")
    folder = f"{workdir}/keystrokes.parquet"
    os.makedirs(folder)
    # Three files whose names sort in the reverse of the order their rows are taken.
    parts = [raw.iloc[i::3].reset_index(drop=True) for i in range(3)]
    for name, part in zip(["c.parquet", "b.parquet", "a.parquet"], parts):
        part.to_parquet(f"{folder}/{name}", index=False)
    delivered = pd.concat([parts[2], parts[1], parts[0]], ignore_index=True)
    got = {r.id: r.out_of_order for r in jobs.session_quality_report(spark, workdir).collect()}
    for i, g in delivered.groupby("id", sort=False):
        eids = list(g.event_id)
        running = float("-inf")
        ooo = 0
        for e in eids:
            ooo += e < running
            running = max(running, e)
        assert got[i] == ooo, i


def test_an_empty_change_ends_no_typed_word(spark):
    # Made-up events: the second one changes nothing.
    rows = [("s", k, 0, 0, 0, "Input", "q", "q", change, 0, 1) for k, change in enumerate(["q", "", "q", " ", "q"], 1)]
    rows.append(("t", 1, 0, 0, 0, "Input", "q", "q", "", 0, 1))
    found = {r.id: (r.input_word_count, r.input_word_length_max) for r in typed_word_stats(spark.createDataFrame(rows, schemas.KEYSTROKES)).collect()}
    assert found == {"s": (2, 2), "t": (0, 0)}
