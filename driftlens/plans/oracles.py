"""DuckDB SQL stating the results of the deterministic jobs.

Each ``<query>.sql`` beside the jobs reads the tables as views named after
them (``baseline_frames``, ``frames``, ...) and returns the job's columns.
The tests compare each Spark job with its SQL.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for entry in resources.files("driftlens.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
