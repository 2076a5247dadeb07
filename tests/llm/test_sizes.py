"""Joins chosen by the number of rows."""

from keytrail.llm.sizes import broadcast_if_small
from keytrail.sources.storage import materialize


def test_only_small_tables_are_broadcast(spark):
    stored = materialize(spark.range(100).selectExpr("id", "id % 7 AS other"), "numbers")
    for most, kind in {100: "BroadcastHashJoin", 99: "SortMergeJoin"}.items():
        joined = spark.range(200).join(broadcast_if_small(stored, most), "id")
        assert joined.count() == 100
        joined.collect()
        assert kind in joined._jdf.queryExecution().executedPlan().toString()
