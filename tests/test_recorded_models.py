"""Recorded models in later jobs and streams, and landing files without a declared schema."""

import datetime as dt
import os
import time

import numpy as np
import pytest
from driftlens.plans import io_jobs
from driftlens.sources import discovery


def test_discovered_table(spark, scratch):
    # Made-up files with clashing names, numbers at the edge of 64 bits and records of the wrong length.
    bodies = ["a,b ,A\n1,2.5,x\n-3,,\n1,2\n", "b ,a\nNaN,9223372036854775807\r\n", "big,empty,a\n9223372036854775808,,+7\n",
              "only,a,a\n", "", "a,mixed\n4,1e3\n5,n/a\n"]
    path = os.path.join(scratch, "files")
    files = spark.createDataFrame([(f"f{i}", b) for i, b in enumerate(bodies)], "file_name string, body string")
    files.write.parquet(os.path.join(path, "landing_files.parquet"))
    table = os.path.join(scratch, "table")
    found = {r.column: tuple(r)[1:] for r in io_jobs.discover_landing_table(spark, path, table).collect()}
    assert found == {
        "a": (5, 6, 6, 6, "BIGINT"), "b ": (2, 3, 2, 2, "DOUBLE"), "A": (1, 2, 1, 0, "STRING"), "big": (1, 1, 1, 1, "DOUBLE"),
        "empty": (1, 1, 0, 0, "STRING"), "only": (1, 0, 0, 0, "STRING"), "mixed": (1, 2, 2, 1, "STRING")}
    with discovery.exact_names(spark):
        written = spark.read.parquet(table)
        assert dict(written.dtypes) == {c: r[-1].lower() for c, r in found.items()}
        numbers = written.where("`b ` is null or not isnan(`b `)")
        rows = sorted((r["a"], r["b "], r["A"], r["mixed"]) for r in numbers.collect())
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
    assert rows == sorted([(1, 2.5, "x", None), (-3, None, None, None), (7, None, None, None), (4, None, None, "1e3"),
                           (5, None, None, "n/a")], key=lambda r: r[0])
    assert discovery.load_untyped(files.limit(0), table + "2").count() == 0
