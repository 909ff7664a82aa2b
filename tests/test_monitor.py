"""Monitoring runs on small built frame tables: both branches of the retraining vote,
plus the statistical laws of the noisy perturbations."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftlens.operators import perturb
from driftlens.plans import model_jobs
from driftlens.sources import history

SCHEMA = ("frame_id bigint, device_id bigint, image_name string, captured_at timestamp, received_at timestamp, "
          "firmware string, ir_mode boolean, mean_intensity double, contrast double, sharpness double, "
          "noise_level double, label string")
CENTRES = {"blur": (100, 40, 100, 1600), "dark": (30, 20, 300, 400), "clear": (130, 45, 3000, 2000),
           "noisy": (140, 75, 9000, 5600)}


def make_frames(rng, n, shift=1.0, start=0):
    rows = []
    t0 = dt.datetime(2025, 6, 1)
    for i in range(n):
        lab = list(CENTRES)[i % 4]
        f = [c * shift * rng.uniform(0.9, 1.1) for c in CENTRES[lab]]
        lab_text = f" {lab.upper()}\t" if i % 13 == 0 else lab  # raw spellings
        rows.append((start + i, 7, f"img{i}.jpg", t0, t0, "fw-2.4.1", bool(i % 2), *f, lab_text))
    return rows


def write_tables(spark, root, shift):
    rng = np.random.default_rng(0)
    os.makedirs(root, exist_ok=True)
    for name, n, s, start in (("baseline_frames", 400, 1.0, 0), ("holdout_frames", 120, 1.0, 10_000),
                              ("frames", 300, shift, 20_000)):
        spark.createDataFrame(make_frames(rng, n, s, start), SCHEMA).coalesce(1).write.parquet(
            os.path.join(root, f"{name}.parquet"))


@pytest.mark.parametrize("shift,retrain", [(1.0, False), (1.8, True)])
def test_monitor_run_branches(spark, scratch, shift, retrain):
    data = os.path.join(scratch, "data")
    write_tables(spark, data, shift)
    run = model_jobs.MonitorRun(spark, data, root=os.path.join(scratch, "mon"), run_id="r1")
    out = run.run()
    assert out["retrained"] is retrain
    rows = {(r.stage, r.name): r for r in out["history"].collect()}
    assert {(r.stage, r.run_id) for r in rows.values()} == {(stage, f"r1-{stage}") for stage, _ in rows}
    assert rows[("baseline", "n_estimators")].num_value == 150
    assert rows[("drift", "retrain")].str_value == ("true" if retrain else "false")
    assert 0.0 <= rows[("baseline", "accuracy")].num_value <= 1.0
    if retrain:
        assert rows[("retrained", "training_samples")].num_value == 400 + round(0.3 * 300)
        assert rows[("retrained", "parent_drift_run_id")].str_value == "r1-drift"
        assert rows[("retrained", "parent_baseline_run_id")].str_value == "r1-baseline"
        assert os.path.exists(rows[("retrained", "model_path")].str_value.replace("file:", ""))
        delta = rows[("retrained", "accuracy_delta")].num_value
        acc = rows[("retrained", "retrained_accuracy")].num_value
        assert delta == pytest.approx(round(acc, 4) - round(rows[("baseline", "accuracy")].num_value, 4))
    else:
        assert not any(stage == "retrained" for stage, _ in rows)
    again = model_jobs.MonitorRun(spark, data, root=os.path.join(scratch, "mon"), run_id="r1").run()
    assert history.read_history(spark, run.history_path).count() == again["history"].count() == len(rows)


def test_covariate_noise_law(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "noisy", *rng.uniform(50, 150, 4).tolist()) for i in range(4000)]
    df = spark.createDataFrame(rows, "rid long, label string, mean_intensity double, contrast double, "
                                     "sharpness double, noise_level double")
    rule = perturb.ShiftRule("contrast", 1.0, 15.0, 5.0, labels=("noisy",), rule_id=4)
    out = perturb.covariate_shift(df, [rule], ["rid"], seed=9).select("rid", F.col("contrast").alias("new")) \
        .join(df.select("rid", "contrast"), "rid").toPandas()
    d = out.new - out.contrast
    r = len(d)
    assert abs(d.mean() - 15.0) <= 4 * 5.0 / np.sqrt(r)
    assert abs(d.std(ddof=0) / 5.0 - 1) <= 4 / np.sqrt(2 * r)


def test_retraining_reuses_the_drift_tests_of_its_vote(spark, monkeypatch):
    from driftlens.plans import model_jobs

    made, passed = [], []

    class Compared:
        def __init__(self, base, current):
            made.append(self)

        def drift_vote(self):
            return spark.createDataFrame([(True,)], "retrain boolean")

    def run(self, compared=None):
        passed.append(compared)
        return {"retrained": True, "training_samples": 1, "retrained_accuracy": 1.0, "retrained_f1_weighted": 1.0,
                "accuracy_delta": 0.0}

    monkeypatch.setattr(model_jobs.drift, "FrameComparison", Compared)
    monkeypatch.setattr(model_jobs, "read_table", lambda *args: None)
    monkeypatch.setattr(model_jobs.MonitorRun, "run", run)
    assert model_jobs.retrain_on_drift(spark, "").first()["retrained"]
    assert len(made) == 1 and passed == made
