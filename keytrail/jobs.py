"""Ready-to-run jobs over a tables directory.

Each function takes a SparkSession and a folder holding the input tables
(`keystrokes`, `essay_scores`, `essay_texts`, `fold_predictions`,
`model_presets`, each as `{name}.parquet`) and returns a DataFrame. Jobs that
write tables put them in a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytrail.operators import bursts as B
from keytrail.operators import counts as C
from keytrail.operators import essays as ES
from keytrail.operators import events as EV
from keytrail.operators.medians import large_groups
from keytrail.operators import pauses as PA
from keytrail.operators import profile as PR
from keytrail.operators import replay as RP
from keytrail.operators import sessions as SE
from keytrail.operators import text_history as TH
from keytrail.plans import comparable as CO
from keytrail.plans import feature_matrix as FM
from keytrail.plans import feature_reports as FR
from keytrail.plans import log_features as LF
from keytrail.plans import training as TR
from keytrail.operators import timeline as TL
from keytrail.operators import validation as V
from keytrail.operators import writing as WR
from keytrail.sources import ingest as IN
from keytrail.sources import tables
from keytrail.sources.storage import workspace

log = logging.getLogger(__name__)


def _keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.keystrokes(spark, tables_dir)


def _annotated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.annotate(_keys(spark, tables_dir))


def _essays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported essays: one row per id, NULL texts left out.

    Texts are hashed by id into the configured number of partitions first:
    text features are CPU-heavy per row, so they need tasks, not bytes.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        tables.essay_texts(spark, tables_dir)
        .where(F.col("revealed_text").isNotNull())
        .repartition(parts, "id")
        .dropDuplicates(["id"])
    )


def _normalized_essays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ES.normalize_texts(_essays(spark, tables_dir))


def _measured_essays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ES.measured(_normalized_essays(spark, tables_dir))


# Event-level queries -------------------------------------------------------

def distinct_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of the event log with their number of distinct events."""
    return C.distinct_sessions(_keys(spark, tables_dir))


def production_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events that edit the text (activity is not Nonproduction)."""
    return EV.production_edits(_keys(spark, tables_dir))


def keypress_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct Input and Remove/Cut events."""
    return EV.keypress_events(_keys(spark, tables_dir))


def literal_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events whose text change is literal text."""
    return EV.literal_changes(_keys(spark, tables_dir))


def event_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds between the previous event's release and each press."""
    return EV.event_gaps(_annotated(spark, tables_dir))


def segment_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, sentence and paragraph segment numbers of every event."""
    return EV.segment_ids(_annotated(spark, tables_dir))


def burst_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production and revision run ordinals of every event."""
    return EV.burst_runs(_annotated(spark, tables_dir))


def parsed_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structured edits: kind, removed and inserted text, move offsets."""
    return RP.parsed_edits(_keys(spark, tables_dir))


def burst_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters produced and removed per session and minute of writing time."""
    return TL.burst_timeline(_keys(spark, tables_dir))


def segment_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per segment with its events, keypresses and first pause."""
    return PA.segment_table(_annotated(spark, tables_dir))


def burst_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per production or revision burst."""
    return B.burst_table(_annotated(spark, tables_dir)).drop("timespent_ms")


# Per-session log features --------------------------------------------------

def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session, events equal to each vocabulary entry (long form)."""
    return C.value_counts(_keys(spark, tables_dir))


def event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session, the 35 vocabulary counts (wide form)."""
    return C.event_counts(_keys(spark, tables_dir))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session, distinct values of four categorical columns."""
    return C.distinct_counts(_keys(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session, approximate distinct non-NULL values with fixed-size sketches."""
    return C.approx_distinct_counts(_keys(spark, tables_dir))


def numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session, sum of action time and std, median, min and max of six columns."""
    return PR.numeric_profile(_keys(spark, tables_dir))


def approx_numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session, medians of six columns from mergeable quantile sketches."""
    return PR.approx_numeric_profile(_keys(spark, tables_dir))


def typing_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keypresses per second over each session's whole span."""
    return PR.typing_rate(_keys(spark, tables_dir))


def _annotated_with_large(spark: SparkSession, tables_dir: str):
    """Annotated events and the sessions too large to be sorted in one task.

    Sessions are sized on the raw scan, which has at least as many rows per
    session as the annotated events and is cheap to count.
    """
    keys = _keys(spark, tables_dir)
    return EV.annotate(keys), large_groups(keys, "id")


def pauses_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of the pause before every keypress."""
    return PA.pauses_all(*_annotated_with_large(spark, tables_dir))


def pauses_between_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of the pause before each word segment's first keypress."""
    annotated, large = _annotated_with_large(spark, tables_dir)
    return PA.pauses_between(annotated, "bww", large)


def pauses_between_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of the pause before each sentence segment's first keypress."""
    annotated, large = _annotated_with_large(spark, tables_dir)
    return PA.pauses_between(annotated, "bws", large)


def pauses_between_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of the pause before each paragraph segment's first keypress."""
    annotated, large = _annotated_with_large(spark, tables_dir)
    return PA.pauses_between(annotated, "bwp", large)


def pause_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 40 pause features of every session with a keypress."""
    return PA.pause_features(*_annotated_with_large(spark, tables_dir))


def approx_pause_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 20th, 50th and 80th percentiles of keypress pauses."""
    return PA.approx_pause_quantiles(_annotated(spark, tables_dir))


def production_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each session's production bursts."""
    return B.bursts(_annotated(spark, tables_dir), "p")


def revision_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each session's revision bursts."""
    return B.bursts(_annotated(spark, tables_dir), "r")


def time_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares and rates per second of session time."""
    return LF.time_ratios(_keys(spark, tables_dir))


def log_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 137 log features per session, one row per (session, feature)."""
    return LF.log_features(_keys(spark, tables_dir))


# Replay and essays ---------------------------------------------------------

def essay_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session's final text, rebuilt from its editing events."""
    return RP.replay(_keys(spark, tables_dir))


def text_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each session's final text was typed, pasted or put in by replacements."""
    return TH.text_provenance(_keys(spark, tables_dir))


def replay_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replayed text's length and words after every edit, to find logs whose edits don't fit."""
    return TH.replay_checkpoints(_keys(spark, tables_dir))


def sentence_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each sentence of a session's final text was begun and last added to."""
    return WR.sentence_history(_keys(spark, tables_dir))


def writing_curves_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long the texts of each score are at every tenth of their sessions."""
    return WR.writing_curves(_keys(spark, tables_dir), tables.scores(spark, tables_dir))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported essays with blank guard and white-space normalization."""
    return _normalized_essays(spark, tables_dir)


def text_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, newlines and share of masked letters of each essay."""
    return _measured_essays(spark, tables_dir).select("id", *ES.text_counts_cols())


def whitespace_word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count, mean word length and lexical diversity of white-space tokens."""
    return _measured_essays(spark, tables_dir).select("id", *ES.whitespace_word_cols())


def punctuation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes, question and exclamation marks, commas, dots, colons and semicolons."""
    return _measured_essays(spark, tables_dir).select("id", *ES.punctuation_count_cols())


def punctuation_mistakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spacing mistakes around dots and commas and their share of sentence marks."""
    return _measured_essays(spark, tables_dir).select("id", *ES.mistake_cols())


def unique_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lower-cased words of each essay."""
    return _measured_essays(spark, tables_dir).select("id", ES.unique_word_count_col())


def punctuation_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of the 32 ASCII punctuation marks in each essay."""
    return _measured_essays(spark, tables_dir).select("id", ES.punctuation_total_col())


def readability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automated readability index, McAlpine EFLAW and Coleman-Liau of each essay."""
    return _measured_essays(spark, tables_dir).select("id", *ES.readability_cols())


def unpunctuated_line_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line breaks not preceded by punctuation in each essay."""
    return _measured_essays(spark, tables_dir).select("id", ES.unpunctuated_line_breaks_col())


def word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of word lengths of each essay with at least one word."""
    out = _measured_essays(spark, tables_dir).select("id", *ES.word_stat_cols())
    return out.where(F.col("word_len_count").isNotNull())


def sentence_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of sentence lengths and word counts of each essay with a sentence."""
    out = _measured_essays(spark, tables_dir).select("id", *ES.sentence_stat_cols())
    return out.where(F.col("sent_count").isNotNull())


def paragraph_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of paragraph lengths, word and sentence counts of each essay with a paragraph."""
    out = _measured_essays(spark, tables_dir).select("id", *ES.paragraph_stat_cols())
    return out.where(F.col("paragraph_count").isNotNull())


def unit_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20th and 80th percentiles and means of word, sentence and paragraph measures."""
    return _measured_essays(spark, tables_dir).select("id", *ES.unit_percentile_cols())


def text_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each essay exploded into words, sentences and paragraphs."""
    return ES.text_units(_normalized_essays(spark, tables_dir))


def text_features_given(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 69 text features of each exported essay, one row per (essay, feature)."""
    wide = ES.text_features_wide(_normalized_essays(spark, tables_dir))
    return LF.to_long(wide, ES.TEXT_FEATURE_COLUMNS)


def text_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 69 text features of each session's replayed essay."""
    normalized = ES.normalize_texts(RP.replay(_keys(spark, tables_dir)))
    return LF.to_long(ES.text_features_wide(normalized), ES.TEXT_FEATURE_COLUMNS)


# Session reports and the feature table -------------------------------------

def product_to_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replayed essay length per keypress of each session."""
    return RP.product_to_keys(_keys(spark, tables_dir))


def typed_word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of runs of masked letters in each session's joined literal changes."""
    return SE.typed_word_stats(_keys(spark, tables_dir))


def session_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: repeats, delivery disorder, missing event numbers, NULLs and shape."""
    return SE.session_quality_report(_keys(spark, tables_dir))


def score_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One non-NULL score per essay id."""
    return tables.scores(spark, tables_dir)


def labelled_essays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session's replayed essay with its score."""
    return FM.labelled_essays(_keys(spark, tables_dir), tables.scores(spark, tables_dir))


def text_length_timeratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized replayed text length per second of session time."""
    return FM.text_length_timeratio(_keys(spark, tables_dir))


def _feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide = FM.feature_matrix_wide(_keys(spark, tables_dir), tables.scores(spark, tables_dir))
    return FM.write_feature_table(wide, workspace(spark, "feature_matrix"))


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled 207 features per session, one row per (session, feature)."""
    return FM.feature_matrix_long(_feature_table(spark, tables_dir))


def feature_score_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear and rank correlation of each feature with the essay score."""
    return FR.feature_score_correlation(_feature_table(spark, tables_dir))


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature of unscored sessions has moved from that of scored ones."""
    return FR.feature_drift(_feature_table(spark, tables_dir))


def comparable_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five scored sessions most like each unscored one, to check predicted scores against."""
    return CO.comparable_sessions(_feature_table(spark, tables_dir))


def model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input columns of the feature table, in matrix order."""
    wide = FM.feature_matrix_wide(_keys(spark, tables_dir), tables.scores(spark, tables_dir))
    names = FM.model_input_columns(wide)
    return spark.createDataFrame(list(enumerate(names)), "pos int, name string")


# Folds, stored predictions and blending ------------------------------------

def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten folds over the scored essays, stratified on score, seed 1111111."""
    return V.stratified_folds(tables.scores(spark, tables_dir))


def fold_split(spark: SparkSession, tables_dir: str, fold: int = 0) -> DataFrame:
    """Training and validation roles of every scored essay for one fold."""
    return V.fold_split(V.stratified_folds(tables.scores(spark, tables_dir)), fold)


def oof_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored out-of-fold predictions of the three models side by side with the score."""
    return V.oof_wide(tables.fold_predictions(spark, tables_dir), tables.scores(spark, tables_dir))


def rmse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of stored predictions per model and fold, and pooled per model."""
    return V.rmse_report(tables.fold_predictions(spark, tables_dir), tables.scores(spark, tables_dir))


def blend_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blend weights of the stored predictions, normalized to sum to one."""
    oof = oof_wide(spark, tables_dir).where(F.col("score").isNotNull())
    return V.weights_frame(spark, V.blend_weights(oof))


def blended_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session's weighted blend of the stored predictions; logs the pooled blend RMSE."""
    oof = oof_wide(spark, tables_dir)
    weights = V.blend_weights(oof.where(F.col("score").isNotNull()))
    out = V.blended_predictions(oof, weights)
    log.info("blend weights %s, pooled blend RMSE %s (fitted on the same rows, so optimistic)",
             weights, V.pooled_rmse(out, "ensemble_optimized_preds"))
    return out


# Training and scoring -------------------------------------------------------

def _labelled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feature_table(spark, tables_dir)


def _presets(spark: SparkSession, tables_dir: str) -> dict:
    return TR.load_presets(tables.model_presets(spark, tables_dir))


def _quick_presets(spark: SparkSession, tables_dir: str) -> dict:
    """The settings of the `quick` preset for each of the three models."""
    quick = TR.preset(_presets(spark, tables_dir), "quick")
    return {m: TR.Preset(**{**TR.asdict(quick), "name": m}) for m in V.MODELS}


def preset_fit(spark: SparkSession, tables_dir: str, preset: str = "quick") -> DataFrame:
    """Per fold of one preset: training and validation rows and validation RMSE; the models are saved."""
    p = TR.preset(_presets(spark, tables_dir), preset)
    wide = _labelled_features(spark, tables_dir)
    feats = FM.model_input_columns(wide)
    table = TR.prepare(wide.drop("score").join(stratified_folds(spark, tables_dir), "id"), feats)
    results = TR.fit_preset(table, feats, p)
    folder = workspace(spark, "fold_models")
    for r in results:
        r.fitted.write().save(f"{folder}/{preset}/{r.fold}")
    log.info("fold models saved to %s", folder)
    return spark.createDataFrame(
        [(preset, r.fold, r.train_rows, r.valid_rows, r.valid_rmse) for r in results],
        "model string, fold int, train_rows bigint, valid_rows bigint, valid_rmse double")


def _cross_validation(spark: SparkSession, tables_dir: str, presets: dict | None = None,
                      wide: DataFrame | None = None, folder: str | None = None) -> "TR.CrossValidation":
    wide = wide or _labelled_features(spark, tables_dir)
    feats = FM.model_input_columns(wide)
    cv = TR.cross_validate(wide, feats, presets or _presets(spark, tables_dir), stratified_folds(spark, tables_dir), folder=folder)
    log.info("cross-validation report %s", cv.report)
    return cv


def oof_predictions(spark: SparkSession, tables_dir: str, presets: dict | None = None) -> DataFrame:
    """Every scored session predicted by each preset's model of the fold that did not see it."""
    return TR.stacked_predictions(_cross_validation(spark, tables_dir, presets).results)


def train_bundle(spark: SparkSession, tables_dir: str, presets: dict | None = None, wide: DataFrame | None = None,
                 folder: str | None = None):
    """Cross-validate the three presets and save their fold models; returns (result, bundle path).

    `wide` is the feature table, if it has been built already. With a `folder`, a stopped run goes on where it was.
    """
    cv = _cross_validation(spark, tables_dir, presets, wide, folder)
    path = TR.save_bundle(cv, workspace(spark, "model_bundle"))
    log.info("model bundle saved to %s", path)
    return cv, path


def quick_bundle(spark: SparkSession, tables_dir: str, wide: DataFrame | None = None) -> str:
    """Path of a bundle whose three models have the settings of the `quick` preset."""
    return train_bundle(spark, tables_dir, _quick_presets(spark, tables_dir), wide)[1]


def cv_blend_training(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Ten-fold training of the three presets, blend and saved bundle; returns the OOF table.

    The presets take many hours. With a `folder`, each finished fold is saved there and not fitted again.
    """
    cv, _ = train_bundle(spark, tables_dir, folder=folder)
    return cv.oof.select("id", "score", "fold", "lgbm_preds", "xgboost_preds", "catboost_preds",
                         "ensemble_optimized_preds")


def text_only_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-fold training and blend on the 69 text features of exported essays."""
    wide = ES.text_features_wide(_normalized_essays(spark, tables_dir))
    cv = TR.cross_validate(wide, ES.TEXT_FEATURE_COLUMNS, _presets(spark, tables_dir), stratified_folds(spark, tables_dir))
    log.info("text-only cross-validation report %s", cv.report)
    TR.save_bundle(cv, workspace(spark, "text_model_bundle"))
    return cv.oof.select("id", "score", "fold", "lgbm_preds", "xgboost_preds", "catboost_preds",
                         "ensemble_optimized_preds")


def model_bundle_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold models saved and reloaded predict exactly what they predicted before."""
    wide = _labelled_features(spark, tables_dir)
    cv = _cross_validation(spark, tables_dir, _quick_presets(spark, tables_dir), wide)
    path = TR.save_bundle(cv, workspace(spark, "roundtrip_bundle"))
    bundle = TR.load_bundle(spark, path)
    table = TR.fill_missing(wide.select("id", *bundle.features), bundle.features)
    parts = []
    for m in V.MODELS:
        for r in cv.results[m]:
            ids = r.predictions.select("id", F.col("prediction").alias("before"))
            again = bundle.models[m][r.fold].transform(table.join(ids.select("id"), "id"))
            parts.append(ids.join(again.select("id", F.col("prediction").alias("after")), "id")
                         .select("id", F.lit(m).alias("model"), "before", "after"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_new_sessions(spark: SparkSession, tables_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Predicted scores of unscored sessions, written as a table.

    Without a bundle, one with the settings of the `quick` preset is trained first.
    """
    wide = _labelled_features(spark, tables_dir)
    bundle = TR.load_bundle(spark, bundle_path or quick_bundle(spark, tables_dir, wide))
    path = workspace(spark, "predictions")
    TR.score(bundle, wide.where(F.col("score").isNull())).write.parquet(path)
    return spark.read.parquet(path)


def feature_importance(spark: SparkSession, tables_dir: str, bundle_path: str | None = None, seed: int = 7) -> DataFrame:
    """What a bundle's predictions lose without each feature.

    Without a bundle, one with the settings of the `quick` preset is trained first.
    """
    wide = _labelled_features(spark, tables_dir)
    bundle = TR.load_bundle(spark, bundle_path or quick_bundle(spark, tables_dir, wide))
    return FR.feature_importance(wide, stratified_folds(spark, tables_dir), bundle, seed)


def hyperparameter_search(spark: SparkSession, tables_dir: str, trials: int = 2, seed: int = 7,
                          folder: str | None = None) -> DataFrame:
    """Random search around each preset, scored by pooled out-of-fold RMSE; resumed from `folder` if given."""
    wide = _labelled_features(spark, tables_dir)
    rows = TR.search(wide, FM.model_input_columns(wide), _presets(spark, tables_dir), trials, seed,
                     stratified_folds(spark, tables_dir), folder=folder)
    return spark.createDataFrame(
        [(r["model"], r["trial"], r["max_iter"], r["step_size"], r["max_depth"], r["min_instances_per_node"],
          r["subsampling_rate"], r["feature_subset"], r["cv_rmse"], r["best"]) for r in rows],
        "model string, trial int, max_iter int, step_size double, max_depth int, min_instances_per_node int, "
        "subsampling_rate double, feature_subset double, cv_rmse double, best boolean")


# Ingest ----------------------------------------------------------------------

def keystroke_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean event table: validated, de-duplicated, quarantined rows set aside, written by session."""
    return IN.keystroke_ingest(_keys(spark, tables_dir), workspace(spark, "keystroke_ingest"))


def essay_text_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean essay table: one row per id, NULL texts quarantined, texts unchanged."""
    return IN.essay_text_ingest(tables.essay_texts(spark, tables_dir), workspace(spark, "essay_text_ingest"))
