"""Add columns computed from a text column, one Arrow batch at a time."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, whose Python may not have it installed."""
    context = spark.sparkContext
    if any(os.path.basename(path) == "driftlens.zip" for path in context._python_includes):
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    context._driftlens_archive = tempfile.TemporaryDirectory()  # executors fetch it later; it goes with the context
    archive = os.path.join(context._driftlens_archive.name, "driftlens")
    context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))


def _parts(batch: pa.RecordBatch, part_bytes: int | None) -> Iterator[pa.RecordBatch]:
    """The batch, cut where the texts of its last column exceed ``part_bytes``."""
    if part_bytes is None:
        return iter([batch] if batch.num_rows else [])
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy()
    part = np.cumsum(sizes) // part_bytes
    firsts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part)).tolist()
    return (batch.slice(a, b - a) for a, b in zip(firsts, firsts[1:]))


def with_text_columns(docs: DataFrame, text: str, added: str, compute: Callable[[pa.Array], Sequence[pa.Array]],
                      keep: Sequence[str] | None = None, part_bytes: int | None = None) -> DataFrame:
    """``docs`` with the columns of the DDL string ``added``, made by ``compute`` from the texts of a batch.

    ``keep`` names the input columns to return (default: all).  An input column that has
    the name of an added one is replaced.  Rows are neither moved nor shuffled.  With
    ``part_bytes``, ``compute`` gets texts of about that size at a time, or one longer text.
    """
    fields = T._parse_datatype_string(added).fields
    names = {f.name for f in fields}
    ship_package(docs.sparkSession)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in names]
    source = "_text"
    while source in docs.columns:
        source += "_"
    schema = T.StructType([docs.schema[c] for c in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch, part_bytes):
                columns = compute(part.column(part.num_columns - 1))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], names=schema.names)

    return docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias(source)).mapInArrow(run, schema)
