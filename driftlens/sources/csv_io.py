"""CSV folders that round-trip a frame table exactly.

Written with a header, timestamps to the microsecond with their offset, and
quoting for text with commas, quotes or line breaks; read back by header name
with the table's schema.  Spark writes doubles in their shortest exact form
(``NaN``, ``Infinity`` and ``-Infinity`` included), so values return bit for bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_OPTIONS = {
    "header": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "escape": '"',
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    # Keep white space around text: Spark trims it on write by default.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write ``df`` to the folder ``path`` with a header line.

    With ``replace`` an earlier folder at ``path`` is replaced; otherwise an
    existing folder is an error, so a caller never loses data it did not ask
    to overwrite.
    """
    mode = "overwrite" if replace else "errorifexists"
    df.write.mode(mode).options(**_OPTIONS).option("quoteAll", "false").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with a header, binding columns by header name to ``schema``."""
    raw = (spark.read.options(**_OPTIONS).option("multiLine", "true").option("enforceSchema", "false")
           .option("mode", "FAILFAST").schema(schema).csv(path))
    return raw.select(*[f.name for f in schema.fields])
