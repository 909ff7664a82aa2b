"""Table summaries: overview, class counts, feature statistics, mean shift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftlens import FEATURES
from driftlens.functions.columns import is_finite, normalize_label
from driftlens.operators import ecdf


def table_overview(df: DataFrame, id_col: str = "frame_id", first: int = 5) -> DataFrame:
    """Row and column counts, column names, and the ``first`` smallest ids (repeats kept).

    The smallest ids come from a top-k aggregate (a bounded per-task heap),
    not a sort of the table.
    """
    cols = df.columns
    smallest = df.select(F.lit(None).cast("long").alias("n"), F.col(id_col).alias("id")) \
        .orderBy(F.col("id").asc_nulls_last()).limit(first)
    total = df.agg(F.count(F.lit(1)).cast("long").alias("n")).select("n", F.lit(None).cast(df.schema[id_col].dataType).alias("id"))
    both = smallest.unionByName(total).agg(
        F.max("n").alias("n_rows"), F.sort_array(F.collect_list("id")).alias("first_ids")
    )
    return both.select(
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.lit(len(cols)).cast("long").alias("n_columns"),
        F.array(*[F.lit(c) for c in cols]).alias("column_names"),
        F.col("first_ids").cast("array<bigint>").alias(f"first_{id_col}s"),
    )


def class_distribution(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per normalised label, largest first; ties by label in code-point order, NULL last."""
    counts = df.groupBy(normalize_label(label).alias("label")).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows")
    )
    # One row per class: ranking this small table needs no partitioning.
    w = Window.orderBy(F.desc("n_rows"), F.col("label").asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w).cast("long"))


def feature_stats(df: DataFrame, features=FEATURES) -> DataFrame:
    """Per feature over kept (finite) values: n, n_dropped, mean, min, max, population and sample std."""
    long = df.select(*[F.col(f).cast("double") for f in features]).unpivot(
        [], list(features), "feature", "x"
    )
    kept = F.when(is_finite("x"), F.col("x"))
    agg = long.groupBy("feature").agg(
        F.count(kept).cast("long").alias("n"),
        F.count_if(~is_finite("x")).cast("long").alias("n_dropped"),
        F.avg(kept).alias("mean"),
        F.min(kept).alias("min"),
        F.max(kept).alias("max"),
        F.stddev_pop(kept).alias("stddev_pop"),
        F.stddev_samp(kept).alias("stddev_samp"),
    )
    names = ecdf.feature_list(df.sparkSession, features)
    return names.join(F.broadcast(agg), "feature", "left").select(
        "feature",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        "mean", "min", "max", "stddev_pop",
        F.when(F.col("n") > 1, F.col("stddev_samp")).alias("stddev_samp"),
    )


def mean_shift(base: DataFrame, cur: DataFrame, features=FEATURES) -> DataFrame:
    """Per feature, ``100 * (mean_cur - mean_base) / (mean_base + 1e-9)`` over kept values."""
    long = ecdf.long_values(base, cur, features)
    kept = F.when(is_finite("x"), F.col("x"))
    agg = long.groupBy("feature").agg(
        F.avg(F.when(F.col("side") == ecdf.BASE, kept)).alias("mean_base"),
        F.avg(F.when(F.col("side") == ecdf.CUR, kept)).alias("mean_cur"),
    )
    names = ecdf.feature_list(base.sparkSession, features)
    out = names.join(F.broadcast(agg), "feature", "left")
    both = F.col("mean_base").isNotNull() & F.col("mean_cur").isNotNull()
    return out.select(
        "feature",
        F.when(both, F.col("mean_base")).alias("mean_base"),
        F.when(both, F.col("mean_cur")).alias("mean_cur"),
        F.when(both, F.lit(100.0) * (F.col("mean_cur") - F.col("mean_base"))
               / (F.col("mean_base") + F.lit(1e-9))).alias("shift_pct"),
    )


def mean_change_causes(base: DataFrame, cur: DataFrame, features=FEATURES) -> DataFrame:
    """Per feature, how much of the change in mean comes from the class mix and how much from the readings.

    A value counts when it is finite, its row has a label and the class has such values in both
    tables; ``n_left_out`` counts the others.  ``mix_effect`` weighs the change of each class's share
    with its mean over both tables, ``reading_effect`` the change of its mean with its share over both;
    together they are ``mean_change``.  The three are NULL for a feature without a counted value.
    """
    def one(df: DataFrame, side: int) -> DataFrame:
        return df.select(
            F.lit(side).alias("side"), F.nullif(normalize_label("label"), F.lit("")).alias("class"),
            *[F.col(f).cast("double").alias(f) for f in features],
        ).unpivot(["side", "class"], list(features), "feature", "x")

    usable = is_finite("x") & F.col("class").isNotNull()
    sides = {"b": usable & (F.col("side") == ecdf.BASE), "a": usable & (F.col("side") == ecdf.CUR)}
    classes = one(base, ecdf.BASE).unionByName(one(cur, ecdf.CUR)).groupBy("feature", "class").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(rows).alias(f"n_{s}") for s, rows in sides.items()],
        *[F.avg(F.when(rows, F.col("x"))).alias(s) for s, rows in sides.items()],
    )
    counted = (F.col("n_b") > 0) & (F.col("n_a") > 0)
    total = Window.partitionBy("feature")  # one row per class
    share = lambda n: F.try_divide(F.col(n), F.sum(F.when(counted, F.col(n))).over(total))
    shares = classes.withColumns({"p": share("n_b"), "q": share("n_a")})
    p, q, b, a = (F.col(c) for c in "pqba")
    effects = shares.groupBy("feature").agg(
        F.sum(F.when(counted, q * a - p * b)).alias("mean_change"),
        F.sum(F.when(counted, (q - p) * (a + b) / 2)).alias("mix_effect"),
        F.sum(F.when(counted, (a - b) * (p + q) / 2)).alias("reading_effect"),
        F.sum(F.when(counted, F.col("n") - F.col("n_b") - F.col("n_a")).otherwise(F.col("n"))).alias("n_left_out"),
    )
    names = ecdf.feature_list(base.sparkSession, features)
    return names.join(effects, "feature", "left").withColumn("n_left_out", F.coalesce("n_left_out", F.lit(0)).cast("bigint"))
