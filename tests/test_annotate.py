"""Sessions of one chunk are annotated in a single pass, and medians don't depend on how rows are batched."""

from pyspark.sql import functions as F

from keytrail.operators.events import annotate
from keytrail.operators.medians import group_medians
from keytrail.schemas import KEYSTROKES


def _events(spark, numbers):
    rows = [("a", n, 100 * n, 100 * n + 30, 30, "Input" if n % 5 else "Remove/Cut", "q", "Space" if n % 4 == 0 else "q", "q", n, 1)
            for n in numbers]
    return spark.createDataFrame(rows, KEYSTROKES)


def test_short_sessions_are_shuffled_once(spark):
    plan = annotate(_events(spark, range(1, 20)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_chunks_and_repeated_rows_change_no_annotation(spark):
    events = _events(spark, [1, 2, 3, 3, 4, 5, 6, 11, 12, 12, 12, 13, 21])
    columns = ["event_id", "is_first", "prev_up_time", "gap_ms", "word_id", "sentence_id", "paragraph_id", "p_run", "r_run"]
    whole, cut = (sorted(map(tuple, annotate(events, size).select(*columns).collect())) for size in (4096, 3))
    assert whole == cut and len(whole) == 10


def test_medians_of_groups_that_span_batches(spark):
    rows = spark.range(1000).select((F.col("id") % 7).cast("string").alias("g"), F.xxhash64("id").alias("v") % 1000)
    rows = rows.toDF("g", "v").withColumn("v", F.when(F.col("v") % 3 != 0, F.col("v")))
    rows = rows.withColumn("g", F.when(F.col("g") != "6", F.col("g")))
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "50")
    try:
        found = {tuple(r) for r in group_medians(rows, "g", [("m", F.col("v"))]).collect()}
    finally:
        spark.conf.set(setting, before)
    assert found == {tuple(r) for r in rows.groupBy("g").agg(F.median("v")).collect()}
