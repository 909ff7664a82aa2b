"""Run history: a long, append-only table of run parameters and metrics.

Rows are ``(run_id, stage, kind, name, num_value, str_value)`` and the table
is partitioned by ``run_id``.  Writing a run replaces that run's partition
only (dynamic partition overwrite), so a rerun leaves one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HISTORY_SCHEMA = "run_id string, stage string, kind string, name string, num_value double, str_value string"


def metric_rows(df: DataFrame, stage: str, names_values: dict[str, "F.Column"]) -> DataFrame:
    """One-row ``df`` to ``metric`` rows ``(stage, kind, name, num_value, str_value)``."""
    cols = [F.struct(F.lit(n).alias("name"), v.cast("double").alias("num_value")) for n, v in names_values.items()]
    return df.select(F.explode(F.array(*cols)).alias("e")).select(
        F.lit(stage).alias("stage"), F.lit("metric").alias("kind"), "e.name", "e.num_value",
        F.lit(None).cast("string").alias("str_value"),
    )


def param_rows(df: DataFrame, stage: str, names_values: dict[str, "F.Column"], numeric: bool = False) -> DataFrame:
    cols = [F.struct(F.lit(n).alias("name"), v.cast("string").alias("str_value"),
                     (v.cast("double") if numeric else F.lit(None).cast("double")).alias("num_value"))
            for n, v in names_values.items()]
    return df.select(F.explode(F.array(*cols)).alias("e")).select(
        F.lit(stage).alias("stage"), F.lit("param").alias("kind"), "e.name", "e.num_value", "e.str_value",
    )


def append_history(rows: DataFrame, path: str, run_id: str | None = None) -> None:
    """Write the rows of ``run_id`` into the history table at ``path``, replacing that run only.

    Without ``run_id``, the rows name their runs in a column of that name.
    """
    out = rows.select(
        F.col("run_id") if run_id is None else F.lit(run_id).alias("run_id"), "stage", "kind", "name",
        F.col("num_value").cast("double"), F.col("str_value").cast("string"),
    )
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(path))


def read_history(spark: SparkSession, path: str, *run_ids: str) -> DataFrame:
    """The rows of the given runs, or of all."""
    df = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    if run_ids:
        df = df.where(F.col("run_id").isin(*run_ids))
    return df.select("run_id", "stage", "kind", "name", "num_value", "str_value")
