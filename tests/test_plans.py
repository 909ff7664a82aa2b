"""Plan shape checks: pruned scans, partitioned windows, no nested-loop or cartesian joins."""

import os

from driftlens.operators import ecdf, sampling
from driftlens.sources.tables import ROW_ID, read_table, read_with_identity


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_value_counts_prune_columns(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    b, c = read_table(spark, d, "baseline_frames"), read_table(spark, d, "frames")
    plan = plan_of(ecdf.long_values(b, c, ["contrast", "sharpness"]).groupBy("feature", "x").count())
    assert "ReadSchema: struct<contrast:double,sharpness:double>" in plan
    assert "label" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_cdf_window_is_partitioned(spark):
    vc = spark.createDataFrame([("a", float(i), 1, 0) for i in range(50)], "feature string, x double, cb long, cc long")
    plan = plan_of(ecdf.cdf_steps(vc, {"a": 50}, per_range=10))
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition(" in line:
            assert "windowspecdefinition(feature" in line


def test_exact_sample_has_no_nested_loop_or_cartesian_join(spark, data_root):
    df = read_with_identity(spark, os.path.join(data_root, "sf0.01"), "frames")
    plan = plan_of(sampling.sample_exact(df, 0.1, 42, list(ROW_ID)))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
