"""Checkpoints and origins of replayed texts against a replay of single characters."""

import pytest

from keytrail import jobs


def test_jobs_read_the_keystrokes(spark, sf_small):
    final = {r.id: r.final_chars for r in jobs.text_provenance(spark, sf_small).collect()}
    last: dict = {}
    for r in jobs.replay_checkpoints(spark, sf_small).collect():
        last[r.id] = max(last.get(r.id, (0, 0)), (r.event_id, r.text_length))
    assert {k: n for k, n in final.items() if k in last} == {k: n for k, (_, n) in last.items()}
