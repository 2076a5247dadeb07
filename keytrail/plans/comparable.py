"""Find scored sessions that are most like new ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytrail.plans.feature_matrix import FEATURE_COLUMNS, feature_matrix_long
from keytrail.plans.feature_reports import nine_digits
from keytrail.sources.storage import materialize

#: Sessions of either kind that a task compares at once; their features take some 10 MB.
BLOCK_ROWS = 5_000


def _standardized(wide: DataFrame) -> DataFrame:
    """(id, score, features): each feature minus its mean, in standard deviations, both over scored sessions; null features are 0."""
    known = feature_matrix_long(wide.where("score IS NOT NULL")).select("pos", nine_digits(F.col("value")).alias("value"))
    spread = F.when(F.min("value") < F.max("value"), F.stddev_samp("value"))
    # One row for each feature.
    scales = {r.pos: (r.mean, r.spread) for r in known.groupBy("pos").agg(F.avg("value").alias("mean"), spread.alias("spread")).collect()}
    features = []
    for pos, name in enumerate(FEATURE_COLUMNS):
        mean, deviation = scales.get(pos, (None, None))
        value = (nine_digits(F.col(name).cast("double")) - mean) / deviation if deviation else F.lit(None)
        features.append(F.coalesce(value, F.lit(0.0)))
    return materialize(wide.select("id", "score", F.array(*features).alias("features")), "standardized_features")


def comparable_sessions(wide: DataFrame, most: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The `most` scored sessions nearest to each session without a score, by all standardized features.

    `wide` is the feature table. Sessions are ranked by their distance to six significant digits, and
    equally distant ones by id. Every new session is compared with every scored one, in
    blocks of about `block_rows` of each; only a block's nearest sessions leave its task.
    """
    table = _standardized(wide)
    new = F.col("score").isNull()
    sizes = table.agg(F.count_if(new).alias("new"), F.count_if(~new).alias("known")).first()
    rows, columns = (max(1, -(-n // block_rows)) for n in (sizes.new, sizes.known))
    own = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    blocks = table.where(new).select("*", own(rows).alias("row"), every(columns).alias("column")).union(
        table.where(~new).select("*", every(rows).alias("row"), own(columns).alias("column")))

    def nearest(block: pd.DataFrame) -> pd.DataFrame:
        asked, known = block[block["score"].isna()], block[block["score"].notna()]
        found = []
        if len(asked) and len(known):
            ids, scores, features = known["id"].to_numpy(), known["score"].to_numpy(), np.stack(known["features"])
            for name, own_features in zip(asked["id"], asked["features"]):
                distances = np.sqrt(np.square(features - own_features).sum(axis=1))
                k = min(most, len(ids)) - 1
                # Slightly farther ones may be as near when rounded.
                near = np.flatnonzero(distances <= np.partition(distances, k)[k] * (1 + 1e-4))
                ranked = sorted((float(f"{distances[i]:.5e}"), ids[i], scores[i], distances[i]) for i in near)
                found += [(name, *r) for r in ranked[:most]]
        return pd.DataFrame(found, columns=["id", "rounded", "known_id", "known_score", "distance"])

    in_order = Window.partitionBy("id").orderBy("rounded", "known_id")
    return (
        blocks.groupBy("row", "column")
        .applyInPandas(nearest, "id string, rounded double, known_id string, known_score double, distance double")
        .withColumn("rank", F.row_number().over(in_order))
        .where(F.col("rank") <= most)
        .select("id", "rank", "known_id", "known_score", "distance")
    )
