"""Model jobs: train the baseline forest, score, evaluate, compare on held-out
rows, retrain on drift, and record each monitoring run in the history table.

Models and the history table are written below the session's shared
checkpoint folder (see :mod:`driftlens.sources.scratch`).
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlens import FEATURES
from driftlens.functions.columns import all_finite
from driftlens.operators import classify, drift, prepare, sampling
from driftlens.sources import history, models
from driftlens.sources.scratch import materialize, shared_dir, work_dir
from driftlens.sources.tables import ROW_ID, read_table, read_with_identity

SEED = 42
ADAPTATION_FRAC = 0.3


def _model_rows(spark: SparkSession, data_dir: str, name: str, identity: bool = False) -> DataFrame:
    df = read_with_identity(spark, data_dir, name) if identity else read_table(spark, data_dir, name)
    return prepare.model_rows(df)


def _with_adaptation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and features of the current model rows; ``_picked`` marks those drawn for retraining.

    Stored, as fitting and evaluation read the rows several times and would draw again each time.
    """
    flagged = sampling.flag_smallest(
        _model_rows(spark, data_dir, "frames", identity=True),
        lambda n: sampling.round_half_even(n.cast("double") * F.lit(ADAPTATION_FRAC)), SEED, "adaptation", list(ROW_ID))
    return materialize(flagged.select("label", *FEATURES, "_picked"))


def _evaluate(model, rows: DataFrame, classes: list[str] | None = None) -> DataFrame:
    if classes is not None:
        rows = rows.where(F.col("label").isin(classes))
    scored = classify.classify_rows(model, rows.select("label", *FEATURES))
    return classify.classification_metrics(classify.confusion_counts(scored))


def _metrics_row(model, rows: DataFrame, classes=None) -> dict:
    r = _evaluate(model, rows, classes).collect()[0]
    return {"n": int(r["n"] or 0), "accuracy": r["accuracy"], "f1_weighted": r["f1_weighted"]}


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.class_weights(_model_rows(spark, data_dir, "baseline_frames"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = classify.rule_prediction(_model_rows(spark, data_dir, "holdout_frames"))
    return classify.confusion_counts(rows)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.classification_metrics(confusion_matrix(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.classification_report(confusion_matrix(spark, data_dir))


def fit_baseline(spark: SparkSession, data_dir: str) -> classify.FittedForest:
    """Fit the baseline forest, save it and record its path for later jobs."""
    fitted = classify.train_forest(_model_rows(spark, data_dir, "baseline_frames"))
    path = models.save_model(fitted.model, os.path.join(work_dir(spark, "models"), "baseline"))
    models.record_model(spark, "baseline", data_dir, path)
    return fitted


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = fit_baseline(spark, data_dir)
    forest = classify.forest_of(fitted.model)
    return spark.createDataFrame(
        [(fitted.n_train, fitted.classes, forest.getNumTrees, forest.getOrDefault("maxDepth"))],
        "n_train bigint, classes array<string>, num_trees bigint, max_depth bigint",
    )


def score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of every current frame by the recorded baseline forest; nothing is fitted."""
    frames = read_table(spark, data_dir, "frames").where(all_finite(FEATURES))
    return classify.predict(models.load_newest(spark, "baseline", data_dir), frames, keep=("frame_id",))


def baseline_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = fit_baseline(spark, data_dir)
    m = _metrics_row(fitted.model, _model_rows(spark, data_dir, "holdout_frames"), fitted.classes)
    return spark.createDataFrame([(fitted.n_train, m["n"], m["accuracy"], m["f1_weighted"])],
                                 "n_train bigint, n_eval bigint, accuracy double, f1_weighted double")


def scored_before_saving(spark: SparkSession, data_dir: str) -> str:
    """Fit and record the baseline forest, and store the current frames with its predictions; returns their path."""
    fitted = fit_baseline(spark, data_dir)
    frames = read_table(spark, data_dir, "frames").where(all_finite(FEATURES)).select("frame_id", *FEATURES)
    path = os.path.join(work_dir(spark, "scored"), "frames")
    classify.predict(fitted.model, frames, keep=("frame_id", *FEATURES)).write.parquet(path)
    return path


def score_again(spark: SparkSession, data_dir: str, scored: str) -> DataFrame:
    """Predictions stored at ``scored`` next to those of the recorded model, loaded from where it was saved."""
    rows = spark.read.parquet(scored).withColumnRenamed("prediction", "_before")
    again = classify.predict(models.load_newest(spark, "baseline", data_dir), rows, keep=("frame_id", "_before"))
    return again.select("frame_id", F.col("_before").alias("prediction"), F.col("prediction").alias("prediction_reloaded"))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a saved model predicts as it did before; the second job knows it only by its record."""
    return score_again(spark, data_dir, scored_before_saving(spark, data_dir))


def model_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of capture, how well the recorded baseline forest still classifies production frames.

    ``accuracy_change`` is against its accuracy on the clean holdout frames.  Rows count for the
    metrics if their features are finite and their label is one that the model knows.
    """
    model = models.load_newest(spark, "baseline", data_dir)
    known = F.col("label").isin(models.class_names(model))
    day = F.date_from_unix_date(F.floor(F.unix_micros("captured_at") / 86_400_000_000).cast("int")).alias("day")
    frames = read_table(spark, data_dir, "frames")
    scored = classify.classify_rows(model, prepare.model_rows(frames).where(known).select(day, "label", *FEATURES))
    metrics = classify.metrics_by(scored.groupBy("day", "label", "prediction").agg(F.count(F.lit(1)).alias("n_rows")), "day")
    clean = _metrics_row(model, _model_rows(spark, data_dir, "holdout_frames").where(known))["accuracy"]
    return (frames.groupBy(day).agg(F.count(F.lit(1)).alias("n_rows")).join(metrics, "day", "left")
            .select("day", "n_rows", F.coalesce("n", F.lit(0)).alias("n_eval"), "accuracy", "f1_weighted",
                    (F.col("accuracy") - F.lit(clean).cast("double")).alias("accuracy_change")))


def model_comparison_heldout(spark: SparkSession, data_dir: str) -> DataFrame:
    base_rows = _model_rows(spark, data_dir, "baseline_frames")
    flagged = _with_adaptation_sample(spark, data_dir)
    drawn = flagged.where("_picked").select("label", *FEATURES)
    held = flagged.where(~F.col("_picked")).select("label", *FEATURES)
    baseline = classify.train_forest(base_rows)
    retrained = classify.train_forest(base_rows.select("label", *FEATURES).unionByName(drawn))
    out = []
    for name, fitted in (("baseline", baseline), ("retrained", retrained)):
        m = _metrics_row(fitted.model, held)
        out.append((name, m["n"], m["accuracy"], m["f1_weighted"]))
    return spark.createDataFrame(out, "model string, n_eval bigint, accuracy double, f1_weighted double")


class MonitorRun:
    """One monitoring run: baseline model, drift tests, vote, retraining if voted.

    Every fitted model is saved and its path recorded.  All parameters and metrics go to the
    history table, where each stage is a run of its own, ``<run_id>-<stage>``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.root = root or work_dir(spark, "monitor")
        self.run_id = run_id or uuid.uuid4().hex
        self.history_path = shared_dir(spark, "run-history") if root is None else os.path.join(self.root, "history")

    def stage_id(self, stage: str) -> str:
        return f"{self.run_id}-{stage}"

    def compare(self) -> drift.FrameComparison:
        return drift.FrameComparison(read_table(self.spark, self.data_dir, "baseline_frames"),
                                     read_table(self.spark, self.data_dir, "frames"))

    def _drift(self, comp: drift.FrameComparison | None):
        """KS, PSI, dataset share and vote rows: all small summaries."""
        comp = comp or self.compare()
        ks = comp.numeric.ks().select("feature", "p_value").collect()
        ps = comp.numeric.psi().select("feature", "psi").collect()
        ds = comp.dataset_drift().collect()[0]
        vote = comp.drift_vote().collect()[0]
        return ks, ps, ds, vote

    def run(self, compared: drift.FrameComparison | None = None) -> dict:
        """``compared`` are the drift tests, if they have run already."""
        spark, d = self.spark, self.data_dir
        base_rows = _model_rows(spark, d, "baseline_frames")
        holdout = _model_rows(spark, d, "holdout_frames")
        # The drift tests are many small jobs and the forest fit a few wide
        # ones; submitting both from two threads keeps the cores busy.
        with ThreadPoolExecutor(max_workers=1) as pool:
            pending = pool.submit(self._drift, compared)
            fitted = classify.train_forest(base_rows)
            base_path = models.save_model(fitted.model, os.path.join(self.root, "models", self.run_id, "baseline"),
                                          replace=True)  # a rerun of this run id replaces its models
            base_m = _metrics_row(fitted.model, holdout, fitted.classes)
            ks, ps, ds, vote = pending.result()

        rows = [
            ("baseline", "param", "n_estimators", float(classify.NUM_TREES), str(classify.NUM_TREES)),
            ("baseline", "param", "max_depth", float(classify.MAX_DEPTH), str(classify.MAX_DEPTH)),
            ("baseline", "param", "training_samples", float(fitted.n_train), str(fitted.n_train)),
            ("baseline", "param", "model_path", None, base_path),
            ("baseline", "metric", "accuracy", base_m["accuracy"], None),
            ("baseline", "metric", "f1_weighted", base_m["f1_weighted"], None),
        ]
        rows += [("drift", "metric", f"ks_{r['feature']}_p_value", r["p_value"], None) for r in ks]
        rows += [("drift", "metric", f"psi_{r['feature']}", r["psi"], None) for r in ps]
        rows += [
            ("drift", "metric", "dataset_drift_share", ds["drift_share"], None),
            ("drift", "param", "retrain", None, "true" if vote["retrain"] else "false"),
            ("drift", "param", "reason", None, vote["reason"]),
        ]
        result = {"retrained": bool(vote["retrain"]), "training_samples": None, "retrained_accuracy": None,
                  "retrained_f1_weighted": None, "accuracy_delta": None}
        if vote["retrain"]:
            cur = _with_adaptation_sample(spark, d)
            drawn = cur.where("_picked").select("label", *FEATURES)
            adaptation = base_rows.select("label", *FEATURES).unionByName(drawn)
            new = classify.train_forest(adaptation)
            new_path = models.save_model(new.model, os.path.join(self.root, "models", self.run_id, "retrained"),
                                         replace=True)
            new_m = _metrics_row(new.model, cur)
            delta = round(new_m["accuracy"], 4) - round(base_m["accuracy"], 4)
            result.update(training_samples=new.n_train, retrained_accuracy=new_m["accuracy"],
                          retrained_f1_weighted=new_m["f1_weighted"], accuracy_delta=delta)
            rows += [
                ("retrained", "param", "training_samples", float(new.n_train), str(new.n_train)),
                ("retrained", "param", "parent_drift_run_id", None, self.stage_id("drift")),
                ("retrained", "param", "parent_baseline_run_id", None, self.stage_id("baseline")),
                ("retrained", "param", "model_path", None, new_path),
                ("retrained", "metric", "retrained_accuracy", new_m["accuracy"], None),
                ("retrained", "metric", "retrained_f1_weighted", new_m["f1_weighted"], None),
                ("retrained", "metric", "accuracy_delta", delta, None),
            ]
        rec = spark.createDataFrame(
            [(self.stage_id(s), s, k, n, None if v is None else float(v), t) for s, k, n, v, t in rows], history.HISTORY_SCHEMA)
        history.append_history(rec, self.history_path)
        result["history"] = history.read_history(spark, self.history_path, *{self.stage_id(r[0]) for r in rows})
        return result


def drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return MonitorRun(spark, data_dir).run()["history"]


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and evaluate the model if the drift vote asks for it; otherwise nothing is fitted."""
    monitor = MonitorRun(spark, data_dir)
    compared = monitor.compare()
    r = monitor.run(compared) if compared.drift_vote().first()["retrain"] else {"retrained": False, **dict.fromkeys(
        ("training_samples", "retrained_accuracy", "retrained_f1_weighted", "accuracy_delta"))}
    return spark.createDataFrame(
        [(r["retrained"], r["training_samples"], r["retrained_accuracy"], r["retrained_f1_weighted"],
          r["accuracy_delta"])],
        "retrained boolean, training_samples bigint, retrained_accuracy double, retrained_f1_weighted double, "
        "accuracy_delta double",
    )


def run_history(spark: SparkSession, data_dir: str, run_id: str = "drift-run") -> DataFrame:
    """Record one drift run (scores and vote) in the history table; reruns replace it."""
    comp = drift.FrameComparison(read_table(spark, data_dir, "baseline_frames"), read_table(spark, data_dir, "frames"))
    scores = comp.numeric.ks().select("feature", "ks_statistic", "p_value").join(
        comp.numeric.psi().select("feature", "psi"), "feature").join(
        comp.numeric.wasserstein().select("feature", "wasserstein_normed"), "feature")
    metrics = scores.select(F.explode(F.array(
        F.struct(F.format_string("ks_%s_statistic", "feature").alias("name"), F.col("ks_statistic").alias("v")),
        F.struct(F.format_string("ks_%s_p_value", "feature").alias("name"), F.col("p_value").alias("v")),
        F.struct(F.format_string("psi_%s", "feature").alias("name"), F.col("psi").alias("v")),
        F.struct(F.format_string("wasserstein_%s", "feature").alias("name"), F.col("wasserstein_normed").alias("v")),
    )).alias("e")).select(
        F.lit("drift").alias("stage"), F.lit("metric").alias("kind"), "e.name",
        F.col("e.v").alias("num_value"), F.lit(None).cast("string").alias("str_value"),
    )
    vote = comp.drift_vote()
    vote_metric = history.metric_rows(vote, "drift", {"votes": F.col("votes")})
    vote_params = history.param_rows(vote, "drift", {
        "retrain": F.when(F.col("retrain"), F.lit("true")).otherwise(F.lit("false")),
        "reason": F.col("reason"),
    })
    rows = metrics.unionByName(vote_metric).unionByName(vote_params)
    path = shared_dir(spark, "run-history")
    history.append_history(rows, path, run_id)
    return history.read_history(spark, path, run_id)


def detector_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which detection layers fire when the current frames are stressed by the perturbations."""
    from driftlens.operators import perturb

    rules = perturb.rules_from_table(read_table(spark, data_dir, "shift_rules"))
    cur = read_with_identity(spark, data_dir, "frames")
    stressed = perturb.perturb(cur, rules, list(ROW_ID), SEED).drop(ROW_ID[1], "appended", "spiked")
    comp = drift.FrameComparison(read_table(spark, data_dir, "baseline_frames"), stressed)
    ks = comp.numeric.ks().agg(F.lit("ks").alias("layer"), F.count_if("drift_detected").alias("flagged"),
                               F.count(F.lit(1)).alias("compared"))
    ps = comp.numeric.psi_severity().agg(F.lit("psi").alias("layer"),
                                         F.count_if(F.col("severity") == "critical").alias("flagged"),
                                         F.count(F.lit(1)).alias("compared"))
    ds = comp.dataset_drift().select(F.lit("dataset").alias("layer"), F.col("n_drifted").alias("flagged"),
                                     F.col("n_columns").alias("compared"))
    layers = ks.unionByName(ps).unionByName(ds).withColumn(
        "fired", F.when(F.col("layer") == "dataset", F.col("flagged") / F.col("compared") >= 0.5)
        .otherwise(F.col("flagged") / F.col("compared") >= 0.5)).withColumn("detail", F.lit(None).cast("string"))
    vote = comp.drift_vote().select(F.lit("vote").alias("layer"), F.col("votes").alias("flagged"),
                                    F.lit(3).cast("long").alias("compared"), F.col("retrain").alias("fired"),
                                    F.col("reason").alias("detail"))
    return layers.select("layer", F.col("flagged").cast("long"), F.col("compared").cast("long"), "fired", "detail") \
        .unionByName(vote)
