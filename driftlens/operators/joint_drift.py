"""Drift in all features together, measured by how well a classifier tells two tables apart."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftlens import FEATURES
from driftlens.functions.columns import all_finite
from driftlens.functions.random import uniform
from driftlens.operators import classify
from driftlens.sources.scratch import materialize


def roc_auc(scored: DataFrame, score: str = "score", positive: str = "positive") -> float | None:
    """The chance that a positive row has a higher score than a negative one, ties counting half.

    Exact at any size: equal scores are counted together, dealt out by ranges of scores, and
    each range starts from the totals of those below it.  None if a side has no row.
    """
    counts = scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(positive).alias("ups"), F.count_if(~F.col(positive)).alias("downs"))
    dealt = materialize(counts.repartitionByRange("score").withColumn("range", F.spark_partition_id()))
    ranges = dealt.groupBy("range").agg(F.sum("ups").alias("ups"), F.sum("downs").alias("downs"))
    lower = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    starts = ranges.select("range", F.coalesce(F.sum("downs").over(lower), F.lit(0)).alias("start"))
    below = Window.partitionBy("range").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    beaten = F.col("start") + F.coalesce(F.sum("downs").over(below), F.lit(0))
    won = F.col("ups").cast("decimal(38,0)") * (2 * beaten + F.col("downs"))  # twice the pairs won, a whole number
    totals = dealt.join(starts, "range").select("ups", "downs", won.alias("won")).agg(
        F.sum("ups").alias("ups"), F.sum("downs").alias("downs"), F.sum("won").alias("won")).first()
    if not totals["ups"] or not totals["downs"]:
        return None
    return int(totals["won"]) / (2 * totals["ups"] * totals["downs"])


def joint_drift(base: DataFrame, current: DataFrame, id_col: str = "frame_id", features=FEATURES, held_out: float = 0.3,
                num_trees: int = 40, max_depth: int = 6, seed: int = 42) -> DataFrame:
    """One row ``(n_base, n_current, n_eval, roc_auc)``: how well a forest tells current rows from baseline rows.

    A random share of the ids of both tables is held out; rows with these ids are scored and
    all others are fitted, so copies of a row never lie on both sides.  Only rows whose features
    are all finite count.  0.5 means that the tables cannot be told apart, and 1 that they have
    nothing in common.  ``roc_auc`` is NULL if a table has no row to fit or none to score.
    """
    side = lambda df, name: df.where(all_finite(features)).select(
        *features, F.lit(name).alias("label"), (uniform(seed, "joint_drift", F.col(id_col)) < held_out).alias("held"))
    # The names sort so that the second class of the forest is the current table.
    rows = side(base, "baseline").unionByName(side(current, "current"))
    n = {(r["label"], r["held"]): r["count"] for r in rows.groupBy("label", "held").count().collect()}
    size = lambda label, *held: sum(n.get((label, h), 0) for h in held)
    auc = None
    if len(n) == 4:
        forest = classify.train_forest(rows.where(~F.col("held")), features=features, num_trees=num_trees,
                                       max_depth=max_depth, seed=seed).model
        scored = classify.classify_rows(forest, rows.where("held"), ["_probability"]).select(
            vector_to_array("_probability")[1].alias("score"), (F.col("label") == "current").alias("positive"))
        auc = roc_auc(scored)
    return base.sparkSession.createDataFrame(
        [(size("baseline", True, False), size("current", True, False), size("baseline", True) + size("current", True), auc)],
        "n_base bigint, n_current bigint, n_eval bigint, roc_auc double")
