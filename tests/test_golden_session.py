"""A hand-worked ten-event session and edge sessions, checked value by value."""

import math

import pytest
from pyspark.sql import functions as F

from keytrail import schemas
from keytrail.operators import bursts, events, pauses, profile, replay
from keytrail.plans import log_features as LF

# A made-up session: (event_id, down, up, activity, key, text_change, cursor, word_count).
SESSION_A = [
    (1, 1000, 1100, "Input", "q", "q", 1, 1),
    (2, 1600, 1700, "Input", "q", "q", 2, 1),
    (3, 1650, 1850, "Input", "Space", " ", 3, 1),
    (4, 2850, 2950, "Input", "q", "q", 4, 2),
    (5, 4950, 5050, "Remove/Cut", "Backspace", "q", 3, 1),
    (6, 9050, 9100, "Nonproduction", "Shift", "NoChange", 3, 1),
    (7, 12100, 12200, "Input", "q", "q", 4, 2),
    (8, 12300, 12400, "Input", ".", ".", 5, 2),
    (9, 15900, 16000, "Input", "Enter", "\n", 6, 2),
    (10, 16700, 17000, "Input", "q", "q", 7, 3),
]


def rows(session_id, spec):
    return [(session_id, e, d, u, u - d, a, k, k, t, c, w) for e, d, u, a, k, t, c, w in spec]


@pytest.fixture(scope="module")
def session_a(spark):
    data = rows("a", SESSION_A)
    # Deliver out of order with one repeated row: results must not change.
    data = data[::-1] + [data[3]]
    return spark.createDataFrame(data, schemas.KEYSTROKES)


def test_replayed_text(session_a):
    assert replay.replay(session_a).collect()[0].revealed_text == "qq q.\nq"


@pytest.mark.parametrize("chunk", [2, 3, 4096])
def test_gaps_segments_and_runs(session_a, chunk):
    got = sorted(events.annotate(session_a, chunk).collect(), key=lambda r: r.event_id)
    assert [r.gap_ms / 1000 for r in got] == [0, 0.5, 0.05, 1, 2, 4, 3, 0.1, 3.5, 0.7]
    assert [r.p_run for r in got] == [1, 1, 1, 1, None, None, 2, 2, 2, 2]
    assert [r.r_run for r in got] == [None] * 4 + [1] + [None] * 5
    assert [r.word_id for r in got] == [0, 0, 0, 1, 1, 1, 1, 1, 1, 1]
    assert [r.sentence_id for r in got] == [0] * 8 + [1, 1]
    assert [r.paragraph_id for r in got] == [0] * 9 + [1]


def test_typing_rate(session_a):
    assert profile.typing_rate(session_a).collect()[0].keys_per_second == pytest.approx(9 / 16)


def test_keypress_pauses(session_a):
    r = pauses.pauses_all(events.annotate(session_a)).collect()[0]
    assert r.iw_min_pause_time == 0
    assert r.iw_median_pause_time == pytest.approx(0.7)
    assert r.iw_max_pause_time == pytest.approx(3.5)
    assert r.iw_total_pause_time == pytest.approx(10.85, abs=1e-12)
    assert (r.iw_pauses_half_sec, r.iw_pauses_1_sec, r.iw_pauses_2_sec, r.iw_pauses_3_sec) == (2, 1, 1, 1)


def test_segment_pauses(session_a):
    firsts = pauses.segment_first_pauses(events.annotate(session_a)).collect()
    by_level = {}
    for r in firsts:
        by_level.setdefault(r.level, []).append((r.segment, r.first_gap_ms / 1000))
    assert [v for _, v in sorted(by_level["word"])] == [0, 1]
    assert [v for _, v in sorted(by_level["sentence"])] == [0, 3.5]
    assert [v for _, v in sorted(by_level["paragraph"])] == [0, 0.7]


def test_bursts(session_a):
    annotated = events.annotate(session_a)
    p = bursts.bursts(annotated, "p").collect()[0]
    assert p.p_burst_keypress_count_sum == 7
    assert p.p_burst_keypress_count_mean == pytest.approx(3.5)
    assert p.p_burst_keypress_count_std == pytest.approx(0.707107, abs=1e-6)
    assert p.p_burst_keypress_count_max == 4
    assert p.p_burst_timespent_sum == pytest.approx(1.0)
    assert p.p_burst_timespent_mean == pytest.approx(0.5)
    assert p.p_burst_timespent_std == pytest.approx(0.141421, abs=1e-6)
    assert p.p_burst_timespent_max == pytest.approx(0.6)
    assert p.p_burst_keypress_timespent_mean == pytest.approx(0.141667, abs=1e-6)
    assert p.p_burst_keypress_timespent_std == pytest.approx(0.078868, abs=1e-6)
    assert p.p_burst_keypress_timestamp_first == pytest.approx(1.7)
    assert p.p_burst_keypress_timestamp_last == pytest.approx(17.0)
    r = bursts.bursts(annotated, "r").collect()[0]
    assert r.r_burst_keypress_count_sum == 1 and r.r_burst_timespent_sum == pytest.approx(0.1)
    assert r.r_burst_keypress_count_std is None and r.r_burst_timespent_std is None
    assert r.r_burst_keypress_timespent_std is None


def test_edge_sessions(spark):
    data = (
        rows("single", [(1, 0, 10, "Input", "q", "q", 1, 1)])
        + rows("idle", [(1, 0, 10, "Nonproduction", "Shift", "NoChange", 0, 0),
                        (2, 20, 30, "Nonproduction", "Shift", "NoChange", 0, 0)])
        + rows("space_first", [(1, 0, 10, "Input", "Space", " ", 1, 0), (2, 20, 30, "Input", "q", "q", 2, 1)])
        + rows("no_time", [(1, 0, 0, "Input", "q", "q", 1, 1)])
    )
    df = spark.createDataFrame(data, schemas.KEYSTROKES)
    wide = {r.id: r.asDict() for r in LF.log_features_wide(df).collect()}
    assert "idle" not in wide
    single = wide["single"]
    assert single["p_burst_keypress_count_sum"] is None  # the first event is never a burst row
    assert single["iw_std_pause_time"] is None and single["r_burst_timespent_sum"] is None
    assert wide["no_time"]["keys_per_second"] is None and wide["no_time"]["event_time_ratio"] is None
    segs = {r.event_id: r.word_id for r in events.annotate(df).where(F.col("id") == "space_first").collect()}
    assert segs == {1: 1, 2: 1}
    for r in LF.log_features(df).collect():
        assert r.value is None or math.isfinite(r.value)
    texts = {r.id: r.revealed_text for r in replay.replay(df).collect()}
    assert texts["idle"] == ""


def test_interleaved_sessions_match_separate_runs(spark):
    a = rows("a", SESSION_A)
    b = rows("b", [(e, d + 7, u + 9, act, k, t, c, w) for e, d, u, act, k, t, c, w in SESSION_A[::2]])
    mixed = [r for pair in zip(a, b + b) for r in pair]
    together = {r.id: r for r in LF.log_features_wide(spark.createDataFrame(mixed, schemas.KEYSTROKES)).collect()}
    alone = LF.log_features_wide(spark.createDataFrame(a, schemas.KEYSTROKES)).collect()[0]
    got = together["a"].asDict()
    # Sums over differently split partitions may differ in the last bit.
    for name, value in alone.asDict().items():
        if isinstance(value, float):
            assert got[name] == pytest.approx(value, rel=1e-12), name
        else:
            assert got[name] == value, name
