"""Preparation, sampling, neighbours, balancing and perturbation on small built tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftlens.functions.columns import clip_at_zero, normalize_label
from driftlens.operators import neighbors, perturb, profile, sampling


def test_normalize_label_unicode_space(spark):
    raw = ["\t Blur \n", " Dark ", "\r\nclear\r\n", "", "   ", None, "Noisy x "]
    df = spark.createDataFrame([(r,) for r in raw], "label string")
    got = [r[0] for r in df.select(normalize_label("label")).collect()]
    assert got == ["blur", "dark", "clear", "", "", None, "noisy x"]
    again = df.select(normalize_label(normalize_label("label"))).collect()
    assert [r[0] for r in again] == got


def test_clip_features(spark):
    vals = [-1.0, 0.0, None, -0.0, float("nan"), float("-inf"), float("inf"), 2.5]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(clip_at_zero("x")).collect()]
    assert got[:3] == [0.0, 0.0, None]
    assert got[3] == 0.0 and math.copysign(1, got[3]) == 1.0
    assert math.isnan(got[4]) and got[5] == 0.0 and got[6] == float("inf") and got[7] == 2.5


def test_class_distribution_ties_and_nulls(spark):
    df = spark.createDataFrame([(x,) for x in ["b", "B ", "a", None, None, "", "c"]], "label string")
    rows = [tuple(r) for r in profile.class_distribution(df).orderBy("rank").collect()]
    assert rows == [("b", 2, 1), (None, 2, 2), ("", 1, 3), ("a", 1, 4), ("c", 1, 5)]


def test_table_overview_keeps_repeats(spark):
    df = spark.createDataFrame([(i % 4, "x") for i in range(9)], "frame_id long, v string")
    r = profile.table_overview(df).first()
    assert r["n_rows"] == 9 and r["n_columns"] == 2 and r["first_frame_ids"] == [0, 0, 0, 1, 1]


def ids(n, dup_every=0):
    return [(i, i if not dup_every or i % dup_every else i - 1) for i in range(n)]


@pytest.mark.parametrize("n,expected", [(25, 2), (35, 4), (299, 30), (0, 0), (1, 0)])
def test_sample_exact_size(spark, n, expected):
    df = spark.createDataFrame(ids(n), "rid long, key long")
    assert sampling.sample_exact(df, 0.1, 42, ["rid"]).count() == expected


def test_sample_exact_independent_of_partitioning(spark):
    df = spark.createDataFrame(ids(1000, dup_every=3), "rid long, key long")
    a = {r.rid for r in sampling.sample_exact(df.repartition(1), 0.3, 7, ["rid"]).collect()}
    b = {r.rid for r in sampling.sample_exact(df.repartition(13, "key"), 0.3, 7, ["rid"]).collect()}
    c = {r.rid for r in sampling.sample_exact(df, 0.3, 8, ["rid"]).collect()}
    assert a == b and len(a) == 300 and a != c
    everything = sampling.sample_exact(df, 1.0, 7, ["rid"]).count()
    assert everything == 1000


def test_sample_with_replacement(spark):
    df = spark.createDataFrame(ids(500), "rid long, key long")
    out = sampling.sample_with_replacement(df, 0.2, 42, ["rid"])
    rows = out.collect()
    assert sorted(r.draw_no for r in rows) == list(range(100))
    again = sampling.sample_with_replacement(df.repartition(9), 0.2, 42, ["rid"]).collect()
    assert sorted((r.draw_no, r.rid) for r in rows) == sorted((r.draw_no, r.rid) for r in again)


def test_stratified_split_counts(spark):
    rows = [(f"a{i}", "a") for i in range(225)] + [(f"b{i}", "b") for i in range(90)]
    df = spark.createDataFrame(rows, "image_name string, label string")
    out = sampling.stratified_split(df, "label", ["image_name"], 0.7, 42)
    counts = {(r["label"], r["side"]): r["count"] for r in out.groupBy("label", "side").count().collect()}
    assert counts == {("a", "baseline"): 157, ("a", "current"): 68, ("b", "baseline"): 62, ("b", "current"): 28}
    assert out.select("image_name").distinct().count() == 315


def seed_points(spark, n_per_class=(40, 30, 25), seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for ci, n in enumerate(n_per_class):
        for i in range(n):
            v = rng.integers(0, 20, 4).astype(float) if i % 7 else np.zeros(4)  # ties, and all-zero rows
            rows.append((f"img {ci}-{i:03d}", f"c{ci}", *v.tolist()))
    return spark.createDataFrame(
        rows, "image_name string, label string, mean_intensity double, contrast double, sharpness double, "
              "noise_level double"), rows


def brute_knn(rows, k):
    out = {}
    for name, lab, *v in rows:
        cands = sorted((math.dist(v, w), n2) for n2, l2, *w in rows if l2 == lab and n2 != name)
        out[name] = cands[:k]
    return out


def test_class_knn_exact_matches_brute_force(spark):
    df, rows = seed_points(spark)
    got = neighbors.class_knn(df, 3).collect()
    expected = brute_knn(rows, 3)
    mine = {}
    for r in got:
        mine.setdefault(r["image_name"], []).append((r["neighbor_rank"], r["distance"], r["neighbor_name"]))
    assert set(mine) == set(expected)
    for name, lst in mine.items():
        lst.sort()
        assert [n for _, _, n in lst] == [n for _, n in expected[name]]
        assert [d for _, d, _ in lst] == pytest.approx([d for d, _ in expected[name]], rel=1e-12)


def test_class_knn_approx_recall(spark):
    df, rows = seed_points(spark, (80, 60), seed=3)
    got = neighbors.class_knn_approx(df, 3).collect()
    expected = brute_knn(rows, 3)
    hits = total = 0
    for r in got:
        kth = expected[r["image_name"]][-1][0]
        exact = {n for d, n in brute_knn_all(rows, r["image_name"]) if d <= kth + 1e-12}
        hits += r["neighbor_name"] in exact
        total += 1
    assert total == 3 * len(rows) and hits / total >= 0.9


def test_class_knn_in_large_classes(spark, monkeypatch):
    # The small range splits classes over many tasks, some with only a few of their vectors.
    monkeypatch.setattr(neighbors, "RANGE_VECTORS", 700)
    rng = np.random.default_rng(8)
    rows, kth = [], {}
    for label, n in (("small", 1500), ("large", 15000), ("few", 4)):
        contrast = rng.gamma(3.0, 10.0, n)
        x = np.column_stack([rng.uniform(0, 255, n), contrast, rng.lognormal(5, 1.5, n), contrast ** 2])
        x[: n // 20] = 0.0
        names = [f"{label}{i:05d}" for i in range(n)]
        rows += [(name, label, *map(float, v)) for name, v in zip(names, x)]
        for i in range(n):
            distances = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
            kth[names[i]] = np.partition(distances, 3)[3]  # the point itself is at 0
    df = spark.createDataFrame(rows, "image_name string, label string, mean_intensity double, contrast double, "
                                     "sharpness double, noise_level double")
    for search, least in ((neighbors.class_knn_approx, 0.9), (neighbors.class_knn, 1.0)):
        got = search(df, 3).collect()
        assert len({(r["image_name"], r["neighbor_name"]) for r in got}) == 3 * len(rows)
        for label in ("small", "large", "few"):
            hits = [r["distance"] <= kth[r["image_name"]] * (1 + 1e-9) for r in got if r["image_name"].startswith(label)]
            assert sum(hits) / len(hits) >= least


def brute_knn_all(rows, name):
    me = next(x for x in rows if x[0] == name)
    return [(math.dist(me[2:], w), n2) for n2, l2, *w in rows if l2 == me[1] and n2 != name]


FRAME_SCHEMA = ("rid long, label string, mean_intensity double, contrast double, sharpness double, "
                "noise_level double")


def frames(spark, n=400):
    rng = np.random.default_rng(1)
    labs = ["blur", " Dark", "clear", "noisy\t", None]
    rows = []
    for i in range(n):
        f = rng.uniform(1, 100, 4).tolist()
        if i % 50 == 0:
            f[2] = None
        if i % 61 == 0:
            f[3] = float("nan")
        rows.append((i, labs[i % 5], *f))
    return spark.createDataFrame(rows, FRAME_SCHEMA)


def test_covariate_shift_exact_rules(spark):
    df = frames(spark)
    rules = [perturb.ShiftRule("sharpness", 0.5, labels=("blur", "clear")),
             perturb.ShiftRule("mean_intensity", 0.8, labels=("dark",), rule_id=3)]
    out = {r.rid: r for r in perturb.covariate_shift(df, rules, ["rid"]).collect()}
    for r in df.collect():
        o = out[r.rid]
        lab = (r.label or "").strip().lower()
        if lab in ("blur", "clear") and r.sharpness is not None:
            assert o.sharpness == pytest.approx(max(0.0, r.sharpness * 0.5), abs=1e-12)
        elif r.sharpness is None:
            assert o.sharpness is None
        if lab == "dark":
            assert o.mean_intensity == pytest.approx(r.mean_intensity * 0.8, abs=1e-12)


def test_inject_spikes_exact_count_and_ranges(spark):
    df = frames(spark, 350)
    out = perturb.inject_spikes(df, 0.1, ["rid"], seed=3).collect()
    spiked = [r for r in out if r.spiked]
    assert len(spiked) == 35
    orig = {r.rid: r for r in df.collect()}
    for r in spiked:
        o = orig[r.rid]
        assert 200 <= r.mean_intensity <= 255
        if o.sharpness is not None:
            assert 8 <= r.sharpness / o.sharpness <= 15
        else:
            assert r.sharpness is None


def test_label_shift_appends_rows_of_chosen_classes(spark):
    df = frames(spark, 400)
    out = perturb.label_shift(df, ("blur", "dark"), 0.2, ["rid"], seed=2)
    added = out.where("appended").collect()
    assert len(added) == round(0.2 * 160)
    assert all((r.label or "").strip().lower() in ("blur", "dark") for r in added)
    assert all(v is None or math.isnan(v) or v >= 0 for r in added
               for v in (r.mean_intensity, r.contrast, r.sharpness, r.noise_level))
    assert out.where(~F.col("appended")).count() == 400


def test_class_knn_exact_when_candidates_fall_short(spark):
    # One neighbour per side on each curve is fewer than k = 3.
    df, rows = seed_points(spark, (12, 9), seed=5)
    got = neighbors.class_knn(df, 3, window=1).collect()
    expected = brute_knn(rows, 3)
    mine = {}
    for r in got:
        mine.setdefault(r["image_name"], []).append((r["neighbor_rank"], r["neighbor_name"]))
    assert {k: [n for _, n in sorted(v)] for k, v in mine.items()} == \
        {k: [n for _, n in v] for k, v in expected.items()}


def test_sample_exact_refined_buckets_match(spark, monkeypatch):
    df = spark.createDataFrame(ids(3000), "rid long, key long")
    plain = {r.rid for r in sampling.sample_exact(df, 0.37, 11, ["rid"]).collect()}
    monkeypatch.setattr(sampling, "MAX_RANKED_ROWS", 0)  # force the second bucket level
    refined = {r.rid for r in sampling.sample_exact(df, 0.37, 11, ["rid"]).collect()}
    assert plain == refined and len(plain) == round(0.37 * 3000)
