"""Property checks: detector laws and sampling laws on generated inputs."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from driftlens.operators import drift, sampling

values = st.lists(st.one_of(st.integers(-5, 5).map(float), st.floats(-1e3, 1e3, allow_nan=False, width=32)),
                  min_size=1, max_size=40)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, vals):
    return spark.createDataFrame([(float(v),) for v in vals], "a double")


@SETTINGS
@given(values, values)
def test_ks_symmetric_bounded_and_psi_nonnegative(spark, b, c):
    one = drift.feature_drift_scores(frame(spark, b), frame(spark, c), ("a",)).first()
    two = drift.feature_drift_scores(frame(spark, c), frame(spark, b), ("a",)).first()
    assert 0.0 <= one["ks_statistic"] <= 1.0
    assert one["ks_statistic"] == pytest.approx(two["ks_statistic"], abs=1e-12)
    assert one["psi"] >= -1e-12
    assert 0.0 <= one["p_value"] <= 1.0
    w1 = drift.wasserstein(frame(spark, b), frame(spark, c), ("a",)).first()["wasserstein"]
    w2 = drift.wasserstein(frame(spark, c), frame(spark, b), ("a",)).first()["wasserstein"]
    assert w1 == pytest.approx(w2, rel=1e-9, abs=1e-9)
    bb, cc = np.sort(b), np.sort(c)
    xs = np.unique(np.concatenate([bb, cc]))
    gap = np.abs(np.searchsorted(bb, xs, "right") / len(bb) - np.searchsorted(cc, xs, "right") / len(cc))
    assert one["ks_statistic"] == pytest.approx(gap.max(), abs=1e-12)


@SETTINGS
@given(st.lists(st.sampled_from(["a", "b", "c"]), min_size=1, max_size=60), st.integers(0, 1000),
       st.floats(0.0, 1.0))
def test_split_is_disjoint_complete_and_exact(spark, labels, seed, ratio):
    rows = [(f"n{i}", lab) for i, lab in enumerate(labels)]
    df = spark.createDataFrame(rows, "image_name string, label string")
    out = sampling.stratified_split(df, "label", ["image_name"], ratio, seed).collect()
    assert sorted(r.image_name for r in out) == sorted(r[0] for r in rows)
    for lab in set(labels):
        n = labels.count(lab)
        got = sum(1 for r in out if r.label == lab and r.side == "baseline")
        assert got == int(n * ratio)
    again = sampling.stratified_split(df.repartition(5), "label", ["image_name"], ratio, seed).collect()
    assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in out)
