"""Folds, blending, feature contracts, query plans, ingest and merges."""

import math

import numpy as np
import pytest

from keytrail import jobs
from keytrail.operators import essays


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plans_stay_in_the_jvm(spark, sf_small):
    plan = _plan(jobs.feature_matrix(spark, sf_small))
    assert "PythonEval" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_text_features_add_no_exchange(spark):
    texts = spark.createDataFrame([("a", "qq q. q!\nqqq, q")], "id string, revealed_text string")
    plan = _plan(essays.text_features_wide(essays.normalize_texts(texts)))
    assert "Exchange" not in plan


def test_log_feature_scan_prunes_columns(spark, sf_small):
    df = jobs.typing_rate(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "text_change" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_approximate_queries_stay_within_bounds(spark, sf_mid):
    exact = {r.id: r for r in jobs.distinct_counts(spark, sf_mid).collect()}
    for r in jobs.approx_distinct_counts(spark, sf_mid).collect():
        e = exact[r.id]
        for c in ["activity", "down_event", "up_event", "text_change"]:
            true = e[c]  # exact count includes NULL as a value; the sketch skips NULL
            assert abs(r[c] - true) <= max(1, 0.05 * true) + 1
    med = {r.id: r for r in jobs.numeric_profile(spark, sf_mid).collect()}
    for r in jobs.approx_numeric_profile(spark, sf_mid).collect():
        assert r.event_id_median_approx == pytest.approx(med[r.id].event_id_median, rel=0.02, abs=1)
    for r in jobs.approx_pause_quantiles(spark, sf_mid).collect():
        assert r.pause_p20 <= r.pause_p50 <= r.pause_p80
        assert math.isfinite(r.pause_p50)
