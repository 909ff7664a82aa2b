"""Shared working folders for jobs that write intermediate or output tables.

A cluster names a shared folder in ``spark.checkpoint.dir`` (or through
``SparkContext.setCheckpointDir``).  Jobs write their models, history tables
and stream checkpoints below it, never to a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel


def checkpoint_root(spark: SparkSession) -> str | None:
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder ``<checkpoint dir>/driftlens/<name>-<uuid>`` for one run."""
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running this job"
        )
    return os.path.join(root, "driftlens", f"{name}-{uuid.uuid4().hex[:12]}")


def shared_dir(spark: SparkSession, name: str) -> str:
    """The folder ``<checkpoint dir>/driftlens/<name>``, the same for every run."""
    return os.path.join(os.path.dirname(work_dir(spark, name)), name)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage of a result that several later steps reuse.

    Writes it as a parquet table in the shared folder when one is configured,
    so a lost executor does not force the upstream plan to rerun and later
    scans are vectorised; otherwise falls back to a memory-and-disk cache.
    """
    spark = df.sparkSession
    if checkpoint_root(spark):
        path = work_dir(spark, "stage")
        df.write.parquet(path)
        return spark.read.parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def local_copy(df: DataFrame) -> DataFrame:
    """Pin a result whose size is bounded by the number of compared columns.

    Per-feature summaries are reused by several detectors; keeping them as a
    local relation evaluates them once instead of once per consumer.  Only
    use this for results with a fixed, small bound on their rows.
    """
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def merge_small(frames: list[DataFrame], key: str) -> DataFrame:
    """Left-merge small per-key results on ``key`` into one local relation.

    The first frame fixes the rows and their order.  Every input must be
    bounded by the number of compared columns; joining them as local data
    avoids a broadcast exchange per join for a handful of rows.
    """
    from pyspark.sql import types as T

    spark = frames[0].sparkSession
    first = frames[0].collect()
    fields = list(frames[0].schema.fields)
    extra = []
    for df in frames[1:]:
        rows = {r[key]: r for r in df.collect()}
        new = [f for f in df.schema.fields if f.name != key and f.name not in {x.name for x in fields}]
        fields += new
        extra.append((rows, [f.name for f in new]))
    out = []
    for r in first:
        vals = list(r)
        for rows, names in extra:
            other = rows.get(r[key])
            vals += [other[n] if other is not None else None for n in names]
        out.append(tuple(vals))
    nullable = [T.StructField(f.name, f.dataType, True) for f in fields]
    return spark.createDataFrame(out, T.StructType(nullable))


def spread(df: DataFrame) -> DataFrame:
    """Give a CPU-heavy step at least one partition per core.

    Large inputs already have many partitions and pass through unchanged;
    a small table stored as one file would otherwise run in a single task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
