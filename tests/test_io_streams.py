"""Landing CSV parsing, CSV round trip, run history, models and stream restarts."""

import datetime as dt
import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftlens.plans import io_jobs
from driftlens.sources import csv_io, history
from driftlens.streaming import frames as frame_streams

HEADER = "mean_intensity,contrast,sharpness,noise_level,label"
# Landing file bodies made up for the test: line-end styles, a reordered and a
# widened header, quoted labels with commas and line breaks, and bad records.
BODIES = {
    "a.csv": HEADER + "\n1.5,2,3e2,4,blur\n,NaN,0.0,1,\"Dark, \"\"x\"\"\"\n",
    "b.csv": "label,mean_intensity,contrast,sharpness,noise_level\r\nclear,1,2,3,4\r\nnoisy,n/a,2,3,4\r\n",
    "c.csv": HEADER + ",device_ref\n5,6,7,8,\"\nblur\n\",node-1\n9,9,9,9",
    "d.csv": HEADER + "\n",
    "e.csv": "mean_intensity,contrast,label\n1,2,blur\n",
    "f.csv": HEADER + "\n1,2,3,4,clear\n1,2,3",
}


def test_csv_roundtrip_exact(spark, scratch):
    # Made-up frame rows with awkward values for the test.
    rows = [(1, "a,b \"q\"\nline", dt.datetime(2025, 6, 1, 0, 0, 0, 123456), -0.0, float("nan")),
            (2, None, dt.datetime(2025, 6, 2, 1, 2, 3, 1), float("inf"), 1e-300),
            (2, " pad ", None, 0.1 + 0.2, float("-inf"))]
    df = spark.createDataFrame(rows, "frame_id long, label string, captured_at timestamp, x double, y double")
    path = os.path.join(scratch, "csv")
    csv_io.write_csv(df, path)
    with pytest.raises(Exception):
        csv_io.write_csv(df, path)
    csv_io.write_csv(df, path, replace=True)
    back = sorted(csv_io.read_csv(spark, path, df.schema).collect(), key=lambda r: (r.frame_id, r.x))
    want = sorted(df.collect(), key=lambda r: (r.frame_id, r.x))
    for a, b in zip(back, want):
        assert a.frame_id == b.frame_id and a.label == b.label and a.captured_at == b.captured_at
        for u, v in ((a.x, b.x), (a.y, b.y)):
            assert (np.isnan(u) and np.isnan(v)) or np.float64(u).tobytes() == np.float64(v).tobytes()


def test_history_rerun_replaces(spark, scratch):
    path = os.path.join(scratch, "hist")
    rows = spark.createDataFrame([("drift", "metric", "votes", 2.0, None)],
                                 "stage string, kind string, name string, num_value double, str_value string")
    history.append_history(rows, path, "r1")
    history.append_history(rows, path, "r1")
    history.append_history(rows, path, "r2")
    assert history.read_history(spark, path, "r1").count() == 1
    assert history.read_history(spark, path).count() == 2


def _write(root, name, body, t):
    p = os.path.join(root, name)
    os.makedirs(os.path.dirname(p), exist_ok=True)
    with open(p, "w", newline="") as fh:
        fh.write(body)
    os.utime(p, (t, t))


def test_frame_stream_profile_and_sink(spark, scratch):
    feed, out, ckpt, sink, sckpt = (os.path.join(scratch, x) for x in ("feed", "out", "ckpt", "sink", "sckpt"))
    base = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    rows = [(i, base + dt.timedelta(minutes=25 * i), float(i), 3999.0 + i) for i in range(12)]
    df = spark.createDataFrame(rows, "frame_id long, received_at timestamp, mean_intensity double, "
                                     "noise_level double")
    df = df.withColumns({"contrast": F.lit(1.0), "sharpness": F.lit(None).cast("double")})
    schema = df.schema
    t0 = int(time.time()) - 1000
    for part, lo, hi in ((0, 0, 6), (1, 6, 12)):
        p = os.path.join(feed, f"part{part}")
        df.where((F.col("frame_id") >= lo) & (F.col("frame_id") < hi)).coalesce(1).write.parquet(p)
        for f in os.listdir(p):
            os.utime(os.path.join(p, f), (t0 + part, t0 + part))
    for _ in range(2):  # a second run resumes from the checkpoint and adds nothing
        stream = frame_streams.frame_stream(spark, feed, schema, files_per_trigger=1)
        frame_streams.start_hourly_profile(stream, out, ckpt).awaitTermination()
        stream = frame_streams.frame_stream(spark, feed, schema, files_per_trigger=1)
        frame_streams.start_batch_sink(stream, sink, sckpt).awaitTermination()
    prof = {(r.batch_id, r.feature): r for r in frame_streams.read_profile(spark, out).collect()}
    expected = {}
    for i, ts, mi, nl in rows:
        expected.setdefault(int((ts - base).total_seconds() // 3600), []).append(nl)
    for h, nls in expected.items():
        assert prof[(h, "noise_level")].n_rows == len(nls)
        assert prof[(h, "noise_level")].mean == pytest.approx(sum(nls) / len(nls))
        assert prof[(h, "noise_level")].alert is (sum(nls) / len(nls) > 4000)
        assert prof[(h, "sharpness")].mean is None
    back = frame_streams.read_sink(spark, sink, schema).collect()
    assert sorted(r.frame_id for r in back) == list(range(12))


def test_ingest_writes_each_record_once(spark, scratch):
    # Landing files made up for this test.
    header = "mean_intensity,contrast,sharpness,noise_level,label\n"
    files = [("a.csv", header + "1,2,3,4,clear\n1,n/a,3,4,blur\n1,2\n"), ("b.csv", header), ("c.csv", None)]
    spark.createDataFrame(files, "file_name string, body string").selectExpr(
        "file_name", "timestamp'2025-06-01' landed_at", "body").write.parquet(f"{scratch}/landing_files.parquet")
    good = io_jobs.ingest_landing_files(spark, scratch, f"{scratch}/records").collect()
    assert [(r["file_name"], r["record_no"], r["contrast"], r["label"]) for r in good] == [("a.csv", 1, 2.0, "clear")]
    bad = spark.read.parquet(f"{scratch}/records").where("good = 'false'").orderBy("record_no").collect()
    assert [(r["file_name"], r["record_no"], r["raw"]) for r in bad] == [("a.csv", 2, "1,n/a,3,4,blur"), ("a.csv", 3, "1,2")]
    spark.read.parquet(f"{scratch}/landing_files.parquet").limit(0).write.parquet(f"{scratch}/empty/landing_files.parquet")
    assert io_jobs.ingest_landing_files(spark, f"{scratch}/empty", f"{scratch}/no records").count() == 0
