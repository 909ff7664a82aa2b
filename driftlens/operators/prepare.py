"""Row-wise preparation of frame tables: projections, label clean-up, masks, clipping.

These are narrow transformations: no shuffle, one pass, whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftlens import FEATURES
from driftlens.functions.columns import all_finite, clip_at_zero, normalize_label


def normalize_labels(df: DataFrame, id_col: str = "frame_id", label: str = "label") -> DataFrame:
    """``(id, raw_label, label)``: the stored label and its normalised form."""
    return df.select(id_col, F.col(label).alias("raw_label"), normalize_label(label).alias("label"))


def with_normalized_label(df: DataFrame, label: str = "label") -> DataFrame:
    return df.withColumn(label, normalize_label(label))


def select_features(df: DataFrame, features=FEATURES, label: str | None = "label") -> DataFrame:
    cols = list(features) + ([label] if label else [])
    return df.select(*cols)


def filter_by_label(df: DataFrame, classes: Iterable[str], label: str = "label") -> DataFrame:
    """Rows whose normalised label is one of ``classes``; stored labels are kept."""
    return df.where(normalize_label(label).isin(list(classes)))


def masked_update(df: DataFrame, rules) -> DataFrame:
    """Apply ``(predicate, column, new_value)`` rules together, each only where its predicate holds.

    Predicates are evaluated on the input row, so rules do not see each
    other's results.  A NULL predicate leaves the value unchanged.
    """
    updates: dict[str, Column] = {}
    for predicate, column, value in rules:
        current = updates.get(column, F.col(column))
        updates[column] = F.when(F.coalesce(predicate, F.lit(False)), value).otherwise(current)
    return df.withColumns(updates)


def clip_features(df: DataFrame, features=FEATURES) -> DataFrame:
    return df.withColumns({f: clip_at_zero(f) for f in features})


def usable_rows(df: DataFrame, features=FEATURES) -> DataFrame:
    """Rows whose features are all non-NULL, not NaN and finite."""
    return df.where(all_finite(features))


def model_rows(df: DataFrame, features=FEATURES, label: str = "label") -> DataFrame:
    """Rows fit for training or evaluation: a non-empty normalised label and finite features."""
    lab = normalize_label(label)
    return df.withColumn(label, lab).where(
        F.col(label).isNotNull() & (F.col(label) != "") & all_finite(features)
    )


def encode_labels(base: DataFrame, cur: DataFrame, label: str = "label") -> tuple[DataFrame, DataFrame]:
    """Class codes in code-point order of the baseline's normalised labels.

    Returns ``(codes, unseen)``: ``codes`` has ``(label, code, n_baseline,
    n_current)``; ``unseen`` lists normalised current labels that have no
    code (with their counts) so that callers can report them.
    """
    b = base.select(normalize_label(label).alias("label")).where(
        F.col("label").isNotNull() & (F.col("label") != "")
    ).groupBy("label").agg(F.count(F.lit(1)).alias("n_baseline"))
    c = cur.select(normalize_label(label).alias("label")).groupBy("label").agg(
        F.count(F.lit(1)).alias("n_current")
    )
    # The class table is small (one row per class); the code is its row number
    # in code-point order, computed on that small table.
    codes = b.withColumn(
        "code", (F.row_number().over(_class_order()) - 1).cast("long")
    )
    out = codes.join(c, "label", "left").select(
        "label", "code", F.col("n_baseline").cast("long"),
        F.coalesce("n_current", F.lit(0)).cast("long").alias("n_current"),
    )
    unseen = c.join(b, "label", "left_anti").select("label", F.col("n_current").cast("long"))
    return out, unseen


def _class_order():
    from pyspark.sql import Window

    return Window.orderBy(F.col("label"))


def decode_labels(df: DataFrame, codes: DataFrame, code_col: str = "code", out: str = "label") -> DataFrame:
    return df.join(F.broadcast(codes.select(F.col("code").alias(code_col), F.col("label").alias(out))),
                   code_col, "left")
