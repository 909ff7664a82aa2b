"""Read the parquet tables a job works on.

Tables live as ``<data_dir>/<name>.parquet``.  Frame tables can carry a row
identity: the frame's id and, for frames that were sent again, the number of
the copy.  Copies are equal, so it does not matter which is which, and draws
that hash this identity do not depend on how the table is stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROW_ID = ("frame_id", "_copy")
"""Columns that identify a row of a frame table."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def with_row_identity(df: DataFrame) -> DataFrame:
    """Add ``_copy``: 1 for a frame's first row, 2 for the next equal one, and so on."""
    return df.withColumn(ROW_ID[1], F.row_number().over(Window.partitionBy(ROW_ID[0]).orderBy(ROW_ID[0])))


def read_with_identity(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return with_row_identity(read_table(spark, data_dir, name))


def drop_identity(df: DataFrame) -> DataFrame:
    return df.drop(ROW_ID[1])
