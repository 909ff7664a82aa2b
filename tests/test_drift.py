"""Drift detectors on hand-worked inputs and against NumPy brute force."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftlens.operators import drift

FEATS = ("a",)


def frame(spark, values, col="a"):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], f"{col} double")


def by_feature(df):
    return {r["feature"]: r.asDict() for r in df.collect()}


def test_hand_worked_scores(spark):
    base, cur = frame(spark, [1, 2, 3, 4]), frame(spark, [3, 4, 5, 6])
    s = by_feature(drift.feature_drift_scores(base, cur, FEATS))["a"]
    assert s["ks_statistic"] == pytest.approx(0.5)
    assert s["psi"] == pytest.approx(13.8155, abs=1e-4)
    assert s["wasserstein_normed"] == pytest.approx(1.7889, abs=1e-4)
    w = by_feature(drift.wasserstein(base, cur, FEATS))["a"]
    assert w["wasserstein"] == pytest.approx(2.0)


def test_identical_tables_score_zero(spark):
    base = frame(spark, [1, 2, 2, 3, 7])
    s = by_feature(drift.feature_drift_scores(base, base, FEATS))["a"]
    assert s["ks_statistic"] == 0.0 and s["p_value"] == 1.0
    assert s["psi"] == pytest.approx(0.0, abs=1e-12)
    assert s["wasserstein_normed"] == 0.0


def test_constant_feature_lands_in_last_bin(spark):
    base, cur = frame(spark, [5, 5, 5]), frame(spark, [5, 5])
    hist = {r["bin"]: r for r in drift.shared_histogram(base, cur, FEATS).collect()}
    assert sorted(hist) == list(range(10))
    assert hist[9]["count_base"] == 3 and hist[9]["count_cur"] == 2
    assert sum(h["count_base"] for h in hist.values()) == 3
    psi = by_feature(drift.psi(base, cur, FEATS))["a"]["psi"]
    assert round(psi, 4) == 0.0


def test_non_finite_values_are_dropped_and_counted(spark):
    base = frame(spark, [1, None, float("nan"), 2, float("inf")])
    cur = frame(spark, [None, float("nan"), float("-inf")])
    ks = by_feature(drift.ks_test(base, cur, FEATS))["a"]
    assert ks["status"] == "insufficient_data" and ks["ks_statistic"] is None
    assert ks["drift_detected"] is False and ks["n"] == 2 and ks["m"] == 0 and ks["n_dropped"] == 6
    sev = by_feature(drift.psi_severity(base, cur, FEATS))["a"]
    assert sev["psi"] is None and sev["severity"] is None and sev["drift_detected"] is False
    assert drift.shared_histogram(base, cur, FEATS).count() == 0


def test_severity_boundaries(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.2000001,), (None,)], "psi double")
    got = [r[0] for r in df.select(drift.severity(F.col("psi"))).collect()]
    assert got == ["none", "warning", "critical", None]


def _numpy_scores(b, c, bins=10):
    b, c = np.sort(np.asarray(b, float)), np.sort(np.asarray(c, float))
    xs = np.unique(np.concatenate([b, c]))
    fb = np.searchsorted(b, xs, side="right") / len(b)
    fc = np.searchsorted(c, xs, side="right") / len(c)
    ks = np.max(np.abs(fb - fc))
    w = np.sum(np.abs(fb - fc)[:-1] * np.diff(xs))
    lo, hi = min(b.min(), c.min()), max(b.max(), c.max())
    edges = np.linspace(lo, hi, bins + 1)
    hb, _ = np.histogram(b, bins=edges)
    hc, _ = np.histogram(c, bins=edges)
    p, q = (hb + 1e-6) / len(b), (hc + 1e-6) / len(c)
    return ks, w, float(np.sum((q - p) * np.log(q / p))), hb, hc


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_against_numpy_with_ties(spark, seed):
    rng = np.random.default_rng(seed)
    b = np.round(rng.gamma(2.0, 3.0, 700), 1)
    c = np.round(rng.gamma(2.2, 3.0, 450), 1)
    b[:40] = 0.0  # many exact zeros, as after clipping
    ks, w, psi, hb, hc = _numpy_scores(b, c)
    base, cur = frame(spark, b.tolist()), frame(spark, c.tolist())
    nc = drift.NumericComparison(base, cur, FEATS, per_range=50)  # force several value ranges
    row = by_feature(nc.wasserstein().join(nc.ks().select("feature", "ks_statistic"), "feature"))["a"]
    assert row["ks_statistic"] == pytest.approx(ks, abs=1e-12)
    assert row["wasserstein"] == pytest.approx(w, rel=1e-9)
    assert by_feature(nc.psi())["a"]["psi"] == pytest.approx(psi, rel=1e-9)
    hist = sorted(nc.histogram().collect(), key=lambda r: r["bin"])
    assert [r["count_base"] for r in hist] == hb.tolist()
    assert [r["count_cur"] for r in hist] == hc.tolist()
    assert by_feature(drift.ks_test(cur, base, FEATS))["a"]["ks_statistic"] == pytest.approx(ks, abs=1e-12)


def test_ks_pvalue_series(spark):
    # Asymptotic series with the small-sample correction, computed by hand.
    n, m, d = 628, 299, 0.094
    e = n * m / (n + m)
    lam = (math.sqrt(e) + 0.12 + 0.11 / math.sqrt(e)) * d
    p = min(1.0, max(0.0, 2 * sum((-1) ** (j - 1) * math.exp(-2 * j * j * lam * lam) for j in range(1, 101))))
    from driftlens.functions.stats import ks_pvalue

    got = spark.range(1).select(ks_pvalue(F.lit(d), F.lit(n), F.lit(m))).first()[0]
    assert got == pytest.approx(p, rel=1e-12)


def cat_frame(spark, counts):
    rows = [(k,) for k, c in counts.items() for _ in range(c)]
    return spark.createDataFrame(rows, "label string").withColumns(
        {"firmware": F.lit("fw"), "ir_mode": F.lit(True)})


def test_chi_square_hand_worked(spark):
    base = cat_frame(spark, {"clear": 157, "blur": 157, "dark": 157, "noisy": 157})
    cur = cat_frame(spark, {"clear": 68, "blur": 80, "dark": 83, "noisy": 68})
    r = {x["column"]: x for x in drift.chi_square(base, cur).collect()}
    assert r["label"]["statistic"] == pytest.approx(2.4983, abs=1e-4)
    assert r["label"]["p_value"] == pytest.approx(0.4756, abs=1e-4)
    assert r["label"]["dof"] == 3 and r["label"]["drift_detected"] is False
    assert r["firmware"]["statistic"] == 0.0 and r["firmware"]["p_value"] == 1.0


def test_chi_square_new_category_is_infinite(spark):
    base = cat_frame(spark, {"a": 10, "b": 5})
    cur = cat_frame(spark, {"a": 3, "c": 1})
    r = {x["column"]: x for x in drift.chi_square(base, cur).collect()}["label"]
    assert math.isinf(r["statistic"]) and r["p_value"] == 0.0 and r["drift_detected"] is True


def test_jensen_shannon_symmetric_and_bounded(spark):
    base = cat_frame(spark, {"a": 10, "b": 5, " A ": 2})
    cur = cat_frame(spark, {"a": 1, "c": 9})
    one = {x["column"]: x["js_distance"] for x in drift.jensen_shannon(base, cur).collect()}
    two = {x["column"]: x["js_distance"] for x in drift.jensen_shannon(cur, base).collect()}
    assert one["label"] == pytest.approx(two["label"])
    assert 0 <= one["label"] <= math.sqrt(math.log(2)) + 1e-12


def test_proportion_z(spark):
    b = spark.createDataFrame([(True,)] * 30 + [(False,)] * 70 + [(None,)] * 3, "ir_mode boolean")
    c = spark.createDataFrame([(True,)] * 50 + [(False,)] * 50, "ir_mode boolean")
    r = drift.proportion_z_test(b, c).first()
    pooled = 80 / 200
    z = (0.5 - 0.3) / math.sqrt(pooled * (1 - pooled) * (1 / 100 + 1 / 100))
    assert r["z"] == pytest.approx(z) and r["n_dropped"] == 3
    assert r["p_value"] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-9)


def test_vote_reasons(spark):
    ks = spark.createDataFrame([(True,), (True,), (False,), (False,)], "drift_detected boolean")
    psi = spark.createDataFrame([("none",), ("warning",), ("none",), ("critical",)], "severity string")
    ds = spark.createDataFrame([(0.4, False)], "drift_share double, dataset_drift_detected boolean")
    r = drift.drift_vote_from(ks, psi, ds).first()
    assert (r["votes"], r["retrain"], r["reason"]) == (1, False, "KS: 2/4 features drifted")
    ds2 = spark.createDataFrame([(0.6, True)], "drift_share double, dataset_drift_detected boolean")
    r = drift.drift_vote_from(ks, psi, ds2).first()
    assert r["retrain"] is True
    assert r["reason"] == "KS: 2/4 features drifted; Dataset: dataset drift detected (60% features)"
    none = spark.createDataFrame([(False,)] * 4, "drift_detected boolean")
    r = drift.drift_vote_from(none, psi.where("false"), ds).first()
    assert r["reason"] == "No significant drift detected" and r["votes"] == 0


def test_proportion_z_uses_share_of_true(spark):
    b = spark.createDataFrame([(False,)] * 40, "ir_mode boolean")
    c = spark.createDataFrame([(True,)] * 10 + [(False,)] * 30, "ir_mode boolean")
    r = drift.proportion_z_test(b, c).first()
    assert r["share_base"] == 0.0 and r["share_cur"] == 0.25 and r["z"] > 0


def test_histogram_and_psi_alone_equal_those_of_the_shared_counts(spark):
    rng = np.random.default_rng(12)

    def table(n, shift):
        x = np.round(rng.lognormal(1 + shift, 1, n), 2)
        odd = [None, float("nan"), float("inf"), -0.0, 0.0]
        return spark.createDataFrame([(v, 7.0, None) for v in [*map(float, x), *odd]], "a double, b double, c double")

    base, cur, features = table(400, 0), table(300, 0.4), ["a", "b", "c"]
    together = drift.NumericComparison(base, cur, features)
    alone = drift.shared_histogram(base, cur, features)
    assert sorted(alone.collect()) == sorted(together.histogram().collect())
    for mine, other in zip(drift.psi_severity(base, cur, features).collect(), together.psi_severity().collect()):
        # Column c has no values, and so no score.
        assert (mine["psi"] is None) == (other["psi"] is None) == (mine["feature"] == "c")
        assert mine["psi"] is None or mine["psi"] == pytest.approx(other["psi"], rel=1e-12)
        assert (mine[:3], mine[4:]) == (other[:3], other[4:])
    # Values are never shuffled, only counts of bins.
    plan = alone._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert keys and not any("x#" in key for key in keys)


def test_segments_of_any_name_are_scored_apart(spark):
    rows = [(segment, float(x)) for segment in ("a|b", "a", "", "NULL", None) for x in range(5)]
    table = spark.createDataFrame(rows, "camera string, `x|y` double")
    scores = drift.segment_drift_scores(table, table, "camera", ["x|y"]).collect()
    assert {(r["camera"], r["feature"], r["n"], r["ks_statistic"]) for r in scores} == {
        (segment, "x|y", 5, 0.0) for segment in ("a|b", "a", "", "NULL", None)}
