"""Bounded exact medians agree with Spark's built-in median bit for bit."""

import os
import random

import pytest
from pyspark.sql import functions as F

from keytrail.operators.medians import _rounds, group_medians


def _rows(seed: int):
    rng = random.Random(seed)
    out = []
    # Group sizes straddle the limit used below; values include repeats,
    # negatives, NULLs, a constant group and a group without values.
    for gid, size in [("a", 1), ("b", 2), ("c", 7), ("d", 40), ("e", 41), ("f", 300), ("g", 301)]:
        for i in range(size):
            x = rng.choice([None, rng.randint(-5, 5), rng.randint(-10**6, 10**6), rng.randint(0, 3000)])
            y = rng.randint(0, 9)
            out.append((gid, x, y, 7, None))
    return out


def test_large_groups_match_builtin_median(spark):
    df = spark.createDataFrame(_rows(3), "g string, x bigint, y bigint, c bigint, nothing bigint")
    measures = [("x_median", F.col("x")), ("y_median", F.col("y")), ("c_median", F.col("c")),
                ("none_median", F.col("nothing")), ("even_x", F.when(F.col("y") % 2 == 0, F.col("x")))]
    expected = {r["g"]: r.asDict() for r in df.groupBy("g").agg(
        *[F.median(c).cast("double").alias(n) for n, c in measures]).collect()}
    for limit, buckets in [(40, 16), (10**9, 4096)]:
        got = {r["g"]: r.asDict() for r in group_medians(df, "g", measures, limit, buckets).collect()}
        assert got == expected, (limit, buckets)


def test_rounds_shrink_range_to_one_value():
    assert _rounds(0, 16) == 0
    assert _rounds(15, 16) == 1
    assert _rounds(16, 16) == 2
    assert _rounds(2**62, 4096) == 6


def test_log_features_same_with_large_session_path(spark, data_root, monkeypatch):
    from keytrail.operators import medians
    from keytrail.plans import log_features as LF
    from keytrail.sources import tables

    events = tables.keystrokes(spark, os.path.join(data_root, "odd"))
    built_in = {r["id"]: r.asDict() for r in LF.log_features_wide(events).collect()}
    # Every session with more than 2000 rows now takes the histogram path.
    monkeypatch.setattr(medians, "DEFAULT_GROUP_LIMIT", 2000)
    split = {r["id"]: r.asDict() for r in LF.log_features_wide(events).collect()}
    assert split.keys() == built_in.keys()
    for sid, row in built_in.items():
        for name, value in row.items():
            if isinstance(value, float) and "median" not in name:
                assert split[sid][name] == pytest.approx(value, rel=1e-12), (sid, name)
            else:
                assert split[sid][name] == value, (sid, name)
