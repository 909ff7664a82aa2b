"""Inputs that once gave wrong results: sides without values, large offsets, long records, moved files."""

import math

import pytest
from pyspark.sql import functions as F

from driftlens import FEATURES
from driftlens.operators import drift, neighbors, profile, sampling
from driftlens.sources.tables import ROW_ID, with_row_identity

FRAME = "frame_id long, firmware string, ir_mode boolean, label string, " + ", ".join(f"{f} double" for f in FEATURES)


def frames(spark, n, label, offset=0.0):
    return spark.createDataFrame(
        [(i, "fw-1", i % 2 == 0, label, *[offset + (i % 2) + k for k in range(4)]) for i in range(n)], FRAME)


def test_unlabelled_current_frames_still_get_a_verdict(spark):
    base, current = frames(spark, 40, "clear"), frames(spark, 40, None)
    by_column = {r["column"]: r for r in drift.chi_square(base, current).collect()}
    assert by_column["label"]["status"] == "insufficient_data" and by_column["label"]["statistic"] is None
    assert {r["column"]: r["js_distance"] for r in drift.jensen_shannon(base, current).collect()}["label"] is None
    assert drift.FrameComparison(base, current).drift_vote().count() == 1


def test_spread_survives_a_large_offset(spark):
    base, current = frames(spark, 40, "clear", 1e8), frames(spark, 40, "clear", 1e8 + 2.5)
    scores = drift.NumericComparison(base, current, FEATURES).wasserstein().collect()
    assert [r["wasserstein_normed"] for r in scores] == pytest.approx([5.0] * 4)


def test_draw_does_not_depend_on_how_the_table_is_stored(spark, scratch):
    rows = frames(spark, 300, "clear").union(frames(spark, 20, "clear"))
    drawn = []
    for files in (1, 5):
        path = f"{scratch}/{files}"
        rows.orderBy(F.rand(files)).repartition(files).write.parquet(path)
        table = with_row_identity(spark.read.parquet(path))
        drawn.append(sorted(r["frame_id"] for r in sampling.sample_exact(table, 0.2, 42, list(ROW_ID)).collect()))
    assert drawn[0] == drawn[1] and len(drawn[0]) == 64


def test_points_on_a_line_keep_all_neighbours(spark):
    points = [(f"p{i:02}", "clear", *[0.1 * (i + 1) * w for w in (1.0, 2.0, 3.0, 4.0)]) for i in range(60)]
    table = spark.createDataFrame(points, "image_name string, label string, " + ", ".join(f"{f} double" for f in FEATURES))
    found = {(r["image_name"], r["neighbor_rank"]): r["neighbor_name"] for r in neighbors.class_knn(table, 3).collect()}
    expected = {}
    for name, _, *x in points:
        others = sorted((math.sqrt(sum((a - b) ** 2 for a, b in zip(x, y))), other) for other, _, *y in points if other != name)
        expected |= {(name, rank): other for rank, (_, other) in enumerate(others[:3], 1)}
    assert found == expected


def test_change_in_mean_splits_into_mix_and_readings(spark):
    def table(rows):
        return spark.createDataFrame([(label, *[x] * 4) for label, x in rows],
                                     "label string, " + ", ".join(f"{f} double" for f in FEATURES))

    base = table([("x", 10.0), (" X ", 10.0), ("y", 20.0), ("y", 20.0), (None, 5.0), ("only here", 7.0)])
    current = table([("x", 12.0), ("y", 20.0), ("y", 20.0), ("Y", 20.0), ("y", float("nan")), ("", 3.0)])
    rows = profile.mean_change_causes(base, current).collect()
    assert {r["feature"] for r in rows} == set(FEATURES)
    for r in rows:
        assert (r["mix_effect"], r["reading_effect"], r["mean_change"]) == pytest.approx((2.25, 0.75, 3.0))
        assert r["n_left_out"] == 4
    assert {(r["mean_change"], r["n_left_out"]) for r in profile.mean_change_causes(base, current.limit(0)).collect()} == {(None, 6)}
