"""Ingest and export jobs: landing CSV files to typed rows, frames to CSV and back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from driftlens.sources import csv_io, discovery, landing
from driftlens.sources.scratch import work_dir
from driftlens.sources.tables import read_table


def ingest_landing_files(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Typed good rows of every landing file.

    All records go to ``table``, by default a new folder in the shared folder, partitioned by
    ``good``: typed rows in one part; in the other the quarantine, with each bad record's raw text.
    """
    table = table or os.path.join(work_dir(spark, "ingest"), "records")
    records = landing.sorted_records(read_table(spark, data_dir, "landing_files"))
    records.write.partitionBy("good").parquet(table)
    return spark.read.schema(records.schema).parquet(table).where("good").select(
        "file_name", "record_no", "landed_at", *landing.FRAME_CSV_COLUMNS)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write frames to a CSV folder (replacing it) and read it back with the frames schema."""
    frames = read_table(spark, data_dir, "frames")
    path = os.path.join(work_dir(spark, "csv"), "frames")
    csv_io.write_csv(frames, path, replace=True)
    return csv_io.read_csv(spark, path, frames.schema)


def discover_landing_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load all landing files as one typed table without a declared schema, and report its columns.

    The table is written to ``table``, by default to a new folder in the shared folder.
    """
    files = read_table(spark, data_dir, "landing_files")
    return discovery.load_untyped(files, table or os.path.join(work_dir(spark, "landing"), "records"))
