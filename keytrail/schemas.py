"""Explicit schemas of the input tables; nothing is inferred."""

from pyspark.sql import types as T

KEYSTROKES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("down_time", T.LongType()),
    T.StructField("up_time", T.LongType()),
    T.StructField("action_time", T.LongType()),
    T.StructField("activity", T.StringType()),
    T.StructField("down_event", T.StringType()),
    T.StructField("up_event", T.StringType()),
    T.StructField("text_change", T.StringType()),
    T.StructField("cursor_position", T.LongType()),
    T.StructField("word_count", T.LongType()),
])

KEYSTROKE_COLUMNS = [f.name for f in KEYSTROKES.fields]

ESSAY_SCORES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

ESSAY_TEXTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("revealed_text", T.StringType()),
])

FOLD_PREDICTIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("prediction", T.DoubleType()),
])

MODEL_PRESETS = T.StructType([
    T.StructField("preset", T.StringType()),
    T.StructField("max_iter", T.IntegerType()),
    T.StructField("step_size", T.DoubleType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("min_instances_per_node", T.IntegerType()),
    T.StructField("subsampling_rate", T.DoubleType()),
    T.StructField("feature_subset", T.DoubleType()),
    T.StructField("seed", T.LongType()),
    T.StructField("l1_reg", T.DoubleType()),
    T.StructField("l2_reg", T.DoubleType()),
])

TABLES = {
    "keystrokes": KEYSTROKES,
    "essay_scores": ESSAY_SCORES,
    "essay_texts": ESSAY_TEXTS,
    "fold_predictions": FOLD_PREDICTIONS,
    "model_presets": MODEL_PRESETS,
}
