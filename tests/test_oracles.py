"""Each deterministic job against its DuckDB statement, on the shared tables."""

import os

import duckdb
import pytest

from driftlens.plans import drift_jobs, io_jobs, model_jobs, table_jobs
from driftlens.plans.oracles import oracle_queries
from tests.compare import assert_same_rows

TABLES = ("baseline_frames", "holdout_frames", "frames", "labelled_images", "landing_files", "alert_rules",
          "shift_rules")
JOB_MODULES = (drift_jobs, table_jobs, model_jobs, io_jobs)
ORACLES = oracle_queries()


def job(name):
    for m in JOB_MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def run_duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.normpath(os.path.join(data_root, folder))
    df = job(name)(spark, data_dir)
    cols, expected = run_duck(data_dir, ORACLES[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, expected, cols)
