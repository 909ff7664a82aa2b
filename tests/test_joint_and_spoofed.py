"""Exact quantiles, spoofed frames and joint drift against brute force, on small made-up rows."""

import os
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftlens.operators import joint_drift, perturb, quantiles, spoofing
from driftlens.plans import drift_jobs
from tests.test_monitor import SCHEMA, make_frames

FEATURE_DDL = "mean_intensity double, contrast double, sharpness double, noise_level double"


@pytest.mark.parametrize("accuracy", [10_000, 20])
def test_exact_quantiles(spark, monkeypatch, accuracy):
    monkeypatch.setattr(quantiles, "ACCURACY", accuracy)  # a coarse sketch needs several rounds
    rng = np.random.default_rng(accuracy)
    n = 4000
    columns = {
        "tied": rng.integers(0, 5, n).astype(float), "heavy": rng.pareto(0.3, n), "one": np.full(n, 7.0),
        "odd": np.where(rng.random(n) < 0.3, np.nan, rng.normal(size=n)), "two": np.where(np.arange(n) < n // 2, -1.0, 1e300),
        "none": np.full(n, np.inf)}
    rows = list(zip(*[[None if i % 17 == 0 else float(x) for i, x in enumerate(v)] for v in columns.values()]))
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).repartition(5)
    for share in (Fraction(999, 1000), Fraction(1, 2), Fraction(1, 10**6), Fraction(1)):
        found = quantiles.exact_quantiles(df, list(columns), share)
        for name, values in columns.items():
            kept = np.sort([x for i, x in enumerate(values) if i % 17 and np.isfinite(x)])
            expected = kept[-(-len(kept) * share.numerator // share.denominator) - 1] if len(kept) else None
            assert found[name] == expected, (name, share)


def test_spoofed_frames(spark, scratch):
    rng = np.random.default_rng(1)
    data, inf, nan = os.path.join(scratch, "data"), float("inf"), float("nan")
    base = make_frames(rng, 2000)
    odd = [(1000 + i, device, None, *base[0][3:7], *features, "blur") for i, (device, features) in enumerate([
        (1, (inf, 1e9, None, nan)), (1, (inf, 1.0, None, nan)), (1, (1e9, 1e9, 1e9, 1e9)), (1, (1e9, 1e9, 1e9, 1e9)),
        (2, (nan, nan, nan, nan)), (3, (None,) * 4)])]
    spark.createDataFrame(base, SCHEMA).write.parquet(os.path.join(data, "baseline_frames.parquet"))
    spark.createDataFrame(base + odd, SCHEMA).write.parquet(os.path.join(data, "frames.parquet"))
    kept = os.path.join(scratch, "quarantine")
    found = {r.device_id: r for r in drift_jobs.quarantine_spoofed_frames(spark, data, kept).collect()}
    bounds = [sorted(row[7 + i] for row in base)[-(-999 * 2000 // 1000) - 1] for i in range(4)]
    high = lambda row: sum(x is not None and x > b for x, b in zip(row[7:11], bounds)) >= 2
    expected = [row for row in base + odd if high(row)]
    assert sorted(r.frame_id for r in spark.read.parquet(kept).collect()) == sorted(row[0] for row in expected)
    assert {d: (r.n_frames, r.n_suspect) for d, r in found.items()} == {
        d: (sum(x[1] == d for x in base + odd), sum(x[1] == d for x in expected)) for d in (1, 2, 3, 7)}
    assert found[1].suspect_share == 0.75 and found[1].first_suspect_at is not None and found[2].last_suspect_at is None
    nothing = spoofing.healthy_bounds(spark.createDataFrame([], FEATURE_DDL))
    assert spark.createDataFrame(odd, SCHEMA).where(spoofing.looks_spoofed(nothing)).count() == 0


def test_roc_auc_with_ties(spark):
    draw = random.Random(3)
    for n, values in ((300, 5), (300, 10**6), (2, 1)):
        rows = [(draw.randrange(values) / 7, i % 3 == 0) for i in range(n)]
        ups, downs = ([s for s, p in rows if p is side] for side in (True, False))
        expected = sum((u > d) + (u == d) / 2 for u in ups for d in downs) / (len(ups) * len(downs))
        scored = spark.createDataFrame(rows, "score double, positive boolean")
        assert joint_drift.roc_auc(scored) == pytest.approx(expected, abs=1e-12)
        assert joint_drift.roc_auc(scored.where("positive")) is None


def test_joint_drift(spark):
    frames = spark.createDataFrame(make_frames(np.random.default_rng(4), 3000), SCHEMA)
    odd = spark.createDataFrame([(1, None, 1.0, 1.0, 1.0), (2, float("nan"), 1.0, 1.0, 1.0)], f"frame_id bigint, {FEATURE_DDL}")
    frames = frames.select(odd.columns).unionByName(odd)
    same = joint_drift.joint_drift(frames, frames).first()
    assert (same.n_base, same.n_current, same.roc_auc) == (3000, 3000, 0.5) and same.n_eval % 2 == 0
    assert 0.25 < same.n_eval / 6000 < 0.35
    noisier = joint_drift.joint_drift(frames, frames.withColumn("noise_level", F.col("noise_level") * 1.6)).first()
    assert noisier.roc_auc > 0.9
    assert joint_drift.joint_drift(frames, frames.limit(0)).first().roc_auc is None


def test_appended_copies_keep_their_frame_id(spark):
    frames = spark.createDataFrame(make_frames(np.random.default_rng(5), 200), SCHEMA).withColumn("_copy", F.lit(1))
    out = perturb.label_shift(frames, ("blur", "dark"), 0.5, ["frame_id", "_copy"], seed=2)
    same = ["frame_id", "device_id", "image_name", "captured_at", "received_at", "firmware", "ir_mode", "label"]
    copies = out.where("appended")
    assert copies.count() == 50
    assert copies.join(frames, same, "left_semi").count() == 50
    assert out.select("frame_id", "_copy").distinct().count() == 250
