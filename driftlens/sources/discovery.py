"""Load CSV files whose columns nobody declared.

Files may have different headers.  One pass over the cells finds all columns and the narrowest
type that fits each of them; a second one writes the records with these columns and types.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlens.sources.landing import NUMBER_PATTERN, file_header, split_records


def _records(files: DataFrame, body: str) -> DataFrame:
    return split_records(files.select(body), body).where(F.size("cells") == F.size("header"))


def discover_columns(files: DataFrame, body: str = "body") -> DataFrame:
    """One row for each distinct header cell of the files, with the type that its cells have.

    ``n_files`` counts files whose header has the column, ``n_cells`` its cells in records that
    have as many cells as their header, ``n_filled`` those that are not empty and ``n_numbers``
    the numbers among these, NaN included.  ``data_type`` is BIGINT if all filled cells are whole
    numbers of 64 bits, else DOUBLE if all are numbers, else STRING.  Names that differ in case
    or spaces are different columns.  If a header repeats a name, the first such cell counts.
    """
    headers = (files.select(F.explode(F.array_distinct(file_header(body))).alias("column"))
               .groupBy("column").agg(F.count(F.lit(1)).alias("n_files")))
    column, cell = F.col("x.column"), F.col("x.cell")
    pairs = F.transform(F.array_distinct("header"), lambda name: F.struct(
        name.alias("column"), F.element_at("cells", F.array_position("header", name).cast("int")).alias("cell")))
    filled = cell != ""
    number = filled & (cell.rlike(NUMBER_PATTERN) | (cell == "NaN"))
    whole = filled & cell.rlike("^[+-]?[0-9]+$") & cell.try_cast("bigint").isNotNull()
    cells = _records(files, body).select(F.explode(pairs).alias("x")).groupBy(column.alias("column")).agg(
        F.count(F.lit(1)).alias("n_cells"), F.count_if(filled).alias("n_filled"), F.count_if(number).alias("n_numbers"),
        F.count_if(whole).alias("n_whole"))
    kind = (F.when(F.coalesce("n_filled", F.lit(0)) == 0, "STRING").when(F.col("n_whole") == F.col("n_filled"), "BIGINT")
            .when(F.col("n_numbers") == F.col("n_filled"), "DOUBLE").otherwise("STRING"))
    return headers.join(cells, "column", "left").select(
        "column", "n_files", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_cells", "n_filled", "n_numbers")],
        kind.alias("data_type"))


@contextmanager
def exact_names(spark: SparkSession) -> Iterator[None]:
    """Columns whose names differ only in case are different ones."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def load_untyped(files: DataFrame, table: str, body: str = "body") -> DataFrame:
    """Write the records of all files to a new parquet table and return its columns (see ``discover_columns``).

    Records whose cell count differs from their header's are left out.  Empty cells and columns
    that a file lacks are NULL.  Columns are in alphabetical order.
    """
    spark = files.sparkSession
    found = spark.createDataFrame(  # a row for each column of the table
        discover_columns(files, body).orderBy("column").collect(),
        "column string, n_files bigint, n_cells bigint, n_filled bigint, n_numbers bigint, data_type string")

    def typed(name: str, kind: str):
        at = F.array_position("header", F.lit(name)).cast("int")
        text = F.nullif(F.when(at > 0, F.element_at("cells", F.greatest(at, F.lit(1)))), F.lit(""))
        return text.try_cast(kind).alias(name)

    columns = [(r["column"], r["data_type"]) for r in found.collect()]
    if columns:
        with exact_names(spark):
            _records(files, body).select(*[typed(*c) for c in columns]).write.parquet(table)
    return found
