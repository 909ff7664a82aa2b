"""Drift detectors between a baseline table and a current table.

Numeric features: two-sample Kolmogorov-Smirnov, Population Stability Index
(with severity grades) and the first Wasserstein distance.  Categorical
columns: chi-square goodness of fit, pooled two-proportion z test and
Jensen-Shannon distance.  A per-column table picks one method per column from
a baseline profile, a dataset verdict counts drifted columns, and a vote of
three layers decides on retraining.

Detectors that run together read one shared table of per-value counts, so each
input table is scanned once; the histogram and PSI alone need no such table.  Per column, NULL, NaN and
infinite values are dropped and counted in ``n_dropped``; if a side keeps no
value the scores are NULL, the flag false and ``status`` is
``insufficient_data``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftlens import FEATURES
from driftlens.functions.columns import is_finite, normalize_label
from driftlens.functions.stats import chi2_sf, ks_pvalue
from driftlens.operators import ecdf
from driftlens.sources.scratch import local_copy, materialize, merge_small

KS_ALPHA = 0.05
PSI_WARNING = 0.1
PSI_CRITICAL = 0.2
WASSERSTEIN_THRESHOLD = 0.1
JS_THRESHOLD = 0.1
CATEGORICAL_ALPHA = 0.05
DATASET_SHARE = 0.5
SMALL_TABLE_ROWS = 1000
MAX_CATEGORICAL_DISTINCT = 5

OK = "ok"
INSUFFICIENT = "insufficient_data"


def _status(n: Column, m: Column) -> Column:
    return F.when((n > 0) & (m > 0), F.lit(OK)).otherwise(F.lit(INSUFFICIENT))


def _if_ok(value: Column) -> Column:
    return F.when(F.col("status") == OK, value)


class NumericComparison:
    """Shared per-value counts of the numeric features of two tables."""

    def __init__(self, base: DataFrame | None, cur: DataFrame | None, features=FEATURES,
                 per_range: int = 1_000_000, bins: int = 10, counts: DataFrame | None = None):
        self.features = tuple(features)
        self.per_range = per_range
        self.bins = bins
        self.counts = counts if counts is not None else ecdf.all_value_counts(base, cur, self.features)
        # One row per feature: evaluated once and kept as a local relation.
        self.summary = local_copy(ecdf.side_summary(self.counts, self.features).withColumn(
            "status", _status(F.col("n"), F.col("m"))
        ))
        self.n_values = {r["feature"]: r["n_values"] for r in self.summary.select("feature", "n_values").collect()}
        self._table = None

    def kept(self) -> DataFrame:
        return ecdf.kept(self.counts)

    def histogram(self) -> DataFrame:
        return ecdf.histogram(self.kept(), self.summary, self.bins)

    def table(self) -> DataFrame:
        """One local row per feature with counts, spread, KS, Wasserstein and PSI.

        One distributed pass yields per-bin maxima, areas and counts (at most
        features x bins rows); the per-feature scores are folded from those.
        """
        if self._table is None:
            parts = local_copy(ecdf.scores_by_bin(self.kept(), self.summary, self.n_values, self.bins,
                                                  self.per_range))
            ranked = parts.groupBy("feature").agg(
                F.max("gap_max").alias("ks_statistic"), F.sum("area").alias("wasserstein"))
            grid = self.summary.where((F.col("n") > 0) & (F.col("m") > 0)).select(
                "feature", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(self.bins - 1).cast("long"))).alias("bin"))
            hist = grid.join(parts, ["feature", "bin"], "left").select(
                "feature", "bin", F.coalesce("count_base", F.lit(0)).alias("count_base"),
                F.coalesce("count_cur", F.lit(0)).alias("count_cur"))
            psi = ecdf.psi_from_histogram(hist, self.summary)
            self._table = merge_small([self.summary, ranked, psi], "feature")
        return self._table

    def ranked(self) -> DataFrame:
        return self.table().select("feature", "ks_statistic", "wasserstein")

    def ks(self, alpha: float = KS_ALPHA) -> DataFrame:
        d = _if_ok(F.col("ks_statistic"))
        p = _if_ok(ks_pvalue(F.col("ks_statistic"), F.col("n"), F.col("m")))
        return self.table().select(
            "feature", "n", "m",
            d.alias("ks_statistic"),
            p.alias("p_value"),
            F.coalesce(p < F.lit(alpha), F.lit(False)).alias("drift_detected"),
            "status", "n_dropped",
        )

    def psi(self) -> DataFrame:
        return self.table().select("feature", "n", "m", _if_ok(F.col("psi")).alias("psi"), "status", "n_dropped")

    def psi_severity(self) -> DataFrame:
        return graded(self.psi())

    def wasserstein(self, threshold: float = WASSERSTEIN_THRESHOLD) -> DataFrame:
        w = _if_ok(F.col("wasserstein"))
        normed = w / F.greatest(F.col("std_base"), F.lit(0.001))
        return self.table().select(
            "feature", "n", "m",
            w.alias("wasserstein"),
            normed.alias("wasserstein_normed"),
            F.coalesce(normed >= F.lit(threshold), F.lit(False)).alias("drift_detected"),
            "status", "n_dropped",
        )

    def scores(self, alpha: float = KS_ALPHA) -> DataFrame:
        """One row per feature: KS, PSI with severity and normed Wasserstein."""
        ok = F.col("status") == OK
        p = F.when(ok, ks_pvalue(F.col("ks_statistic"), F.col("n"), F.col("m")))
        psi_v = F.when(ok, F.col("psi"))
        return self.table().select(
            "feature", "n", "m",
            F.when(ok, F.col("ks_statistic")).alias("ks_statistic"),
            p.alias("p_value"),
            F.coalesce(p < F.lit(alpha), F.lit(False)).alias("ks_drift"),
            psi_v.alias("psi"),
            severity(psi_v).alias("severity"),
            F.when(ok, F.col("wasserstein") / F.greatest(F.col("std_base"), F.lit(0.001))).alias("wasserstein_normed"),
            "status", "n_dropped",
        )


def segment_drift_scores(base: DataFrame, cur: DataFrame, segment: str, features=FEATURES) -> DataFrame:
    """``feature_drift_scores`` per value of ``segment`` (for example per camera).

    One row per (segment, feature) seen in either table.
    """
    counts = ecdf.segment_value_counts(base, cur, segment, features)
    keys = sorted(r["feature"] for r in counts.select("feature").distinct().collect())  # segments x features
    scores = NumericComparison(None, None, keys, counts=counts).scores()
    parts = F.split(F.col("feature"), r"\|", 2)
    names = F.array(*[F.lit(f) for f in features])
    return scores.select(
        F.get(parts, 1).alias(segment), F.get(names, F.get(parts, 0).cast("int")).alias("feature"), "n", "m", "ks_statistic", "p_value", "ks_drift", "psi", "severity",
        "wasserstein_normed", "status", "n_dropped",
    )


def severity(psi: Column) -> Column:
    """critical above 0.2, warning above 0.1, else none; NULL stays NULL."""
    return (
        F.when(psi.isNull(), F.lit(None).cast("string"))
        .when(psi > F.lit(PSI_CRITICAL), F.lit("critical"))
        .when(psi > F.lit(PSI_WARNING), F.lit("warning"))
        .otherwise(F.lit("none"))
    )


def graded(psi: DataFrame) -> DataFrame:
    """PSI scores with their severity; only critical ones count as drift."""
    return psi.select(
        "feature", "n", "m", "psi",
        severity(F.col("psi")).alias("severity"),
        F.coalesce(F.col("psi") > F.lit(PSI_CRITICAL), F.lit(False)).alias("drift_detected"),
        "status", "n_dropped",
    )


def shared_histogram(base: DataFrame, cur: DataFrame, features=FEATURES, bins: int = 10) -> DataFrame:
    """Equal-width bin counts of both tables, from one pass for the ranges and one for the bins."""
    values = ecdf.single_values(base, cur, features)
    return ecdf.histogram(ecdf.kept(values), ecdf.side_ranges(values, features), bins)


def ks_test(base: DataFrame, cur: DataFrame, features=FEATURES, alpha: float = KS_ALPHA) -> DataFrame:
    return NumericComparison(base, cur, features).ks(alpha)


def psi(base: DataFrame, cur: DataFrame, features=FEATURES, bins: int = 10) -> DataFrame:
    """Population Stability Index per feature, from the bins of ``shared_histogram`` alone."""
    values = ecdf.single_values(base, cur, features)
    ranges = ecdf.side_ranges(values, features).withColumn("status", _status(F.col("n"), F.col("m")))
    scores = ecdf.psi_from_histogram(ecdf.histogram(ecdf.kept(values), ranges, bins), ranges)
    return merge_small([ranges, scores], "feature").select(
        "feature", "n", "m", _if_ok(F.col("psi")).alias("psi"), "status", "n_dropped")


def psi_severity(base: DataFrame, cur: DataFrame, features=FEATURES, bins: int = 10) -> DataFrame:
    return graded(psi(base, cur, features, bins))


def wasserstein(base: DataFrame, cur: DataFrame, features=FEATURES) -> DataFrame:
    return NumericComparison(base, cur, features).wasserstein()


def feature_drift_scores(base: DataFrame, cur: DataFrame, features=FEATURES) -> DataFrame:
    return NumericComparison(base, cur, features).scores()


# ---------------------------------------------------------------- categorical

def frame_categories() -> dict[str, Column]:
    """The categorical columns of a frame table, as compared strings."""
    return {
        "label": normalize_label("label"),
        "firmware": F.col("firmware"),
        "ir_mode": F.col("ir_mode").cast("string"),
    }


def category_counts(base: DataFrame, cur: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``(column, value, cb, cc)``, NULL values included (as value NULL)."""
    names = list(columns)

    def one(df: DataFrame, side: int) -> DataFrame:
        return df.select(
            F.lit(side).alias("side"), *[columns[c].cast("string").alias(c) for c in names]
        ).unpivot(["side"], names, "column", "value")

    long = one(base, ecdf.BASE).unionByName(one(cur, ecdf.CUR))
    return long.groupBy("column", "value").agg(
        F.count_if(F.col("side") == ecdf.BASE).alias("cb"),
        F.count_if(F.col("side") == ecdf.CUR).alias("cc"),
    )


def numeric_as_categories(counts: DataFrame) -> DataFrame:
    """Per-value counts of numeric features recast as categories (non-finite kept as NULL)."""
    return counts.select(
        F.col("feature").alias("column"),
        F.when(is_finite("x"), F.col("x").cast("string")).alias("value"),
        "cb", "cc",
    ).groupBy("column", "value").agg(F.sum("cb").alias("cb"), F.sum("cc").alias("cc"))


def categorical_stats(counts: DataFrame, columns, success: str | None = None) -> DataFrame:
    """Chi-square, two-proportion z and Jensen-Shannon per column from category counts.

    ``counts`` holds ``(column, value, cb, cc)`` with NULL as a value; NULL is
    dropped and counted.  The z test compares the shares of ``success``
    (default: the largest baseline category of each column).
    """
    spark = counts.sparkSession
    kept = counts.where(F.col("value").isNotNull())
    totals = counts.groupBy("column").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("cb")).otherwise(0)).alias("n"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("cc")).otherwise(0)).alias("m"),
        F.sum(F.when(F.col("value").isNull(), F.col("cb") + F.col("cc")).otherwise(0)).alias("n_dropped"),
        (F.lit(success) if success is not None else
         F.max(F.when(F.col("value").isNotNull() & (F.col("cb") > 0), F.col("value")))).alias("success"),
    )
    # totals has one row per compared column: a bounded broadcast.
    j = kept.join(F.broadcast(totals), "column")
    # A side without a kept value leaves shares NULL, not a division by zero.
    e = F.try_divide(F.col("cb").cast("double") * F.col("m"), F.col("n"))
    pshare = F.try_divide(F.col("cb").cast("double"), F.col("n"))
    qshare = F.try_divide(F.col("cc").cast("double"), F.col("m"))
    mid = (pshare + qshare) / F.lit(2.0)
    stats = j.groupBy("column").agg(
        F.count_if(F.col("cb") > 0).alias("n_base_categories"),
        F.count_if((F.col("cb") == 0) & (F.col("cc") > 0)).alias("n_new"),
        F.sum(F.when(F.col("cb") > 0, F.try_divide((F.col("cc") - e) * (F.col("cc") - e), e))).alias("chi"),
        F.sum(F.when(pshare > 0, pshare * F.log(F.try_divide(pshare, mid))).otherwise(F.lit(0.0))).alias("kl_p"),
        F.sum(F.when(qshare > 0, qshare * F.log(F.try_divide(qshare, mid))).otherwise(F.lit(0.0))).alias("kl_q"),
        F.sum(F.when(F.col("value") == F.col("success"), F.col("cb")).otherwise(0)).alias("succ_b"),
        F.sum(F.when(F.col("value") == F.col("success"), F.col("cc")).otherwise(0)).alias("succ_c"),
    )
    names = spark.createDataFrame([(c,) for c in columns], "column string")
    out = names.join(F.broadcast(totals), "column", "left").join(F.broadcast(stats), "column", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    m = F.coalesce(F.col("m"), F.lit(0)).cast("long")
    out = out.select(
        "column", n.alias("n"), m.alias("m"),
        F.coalesce(F.col("n_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.coalesce(F.col("n_base_categories"), F.lit(0)).cast("long").alias("n_base_categories"),
        "n_new", "chi", "kl_p", "kl_q", "succ_b", "succ_c",
    ).withColumn("status", _status(F.col("n"), F.col("m")))
    statistic = F.when(F.col("n_new") > 0, F.lit(float("inf"))).otherwise(F.coalesce(F.col("chi"), F.lit(0.0)))
    dof = F.col("n_base_categories") - 1
    share_b = F.try_divide(F.col("succ_b").cast("double"), F.col("n"))
    share_c = F.try_divide(F.col("succ_c").cast("double"), F.col("m"))
    pooled = F.try_divide((F.col("succ_b") + F.col("succ_c")).cast("double"), F.col("n") + F.col("m"))
    z = F.when((pooled <= 0) | (pooled >= 1), F.lit(0.0)).otherwise(
        F.try_divide(share_c - share_b, F.sqrt(
            pooled * (F.lit(1.0) - pooled) * (F.try_divide(F.lit(1.0), F.col("n")) + F.try_divide(F.lit(1.0), F.col("m")))))
    )
    js = F.sqrt(F.greatest((F.col("kl_p") + F.col("kl_q")) / F.lit(2.0), F.lit(0.0)))
    return out.select(
        "column", "n", "m", "n_dropped", "status", "n_base_categories",
        _if_ok(statistic).alias("statistic"),
        _if_ok(dof).cast("long").alias("dof"),
        _if_ok(chi2_sf(statistic, dof)).alias("chi_p_value"),
        _if_ok(share_b).alias("share_base"),
        _if_ok(share_c).alias("share_cur"),
        _if_ok(z).alias("z"),
        _if_ok(chi2_sf(z * z, F.lit(1))).alias("z_p_value"),
        _if_ok(js).alias("js_distance"),
    )


def chi_square(base: DataFrame, cur: DataFrame, alpha: float = CATEGORICAL_ALPHA) -> DataFrame:
    cols = frame_categories()
    s = categorical_stats(category_counts(base, cur, cols), list(cols))
    return s.select(
        "column", "n", "m", "n_base_categories", "statistic", "dof",
        F.col("chi_p_value").alias("p_value"),
        F.coalesce(F.col("chi_p_value") < F.lit(alpha), F.lit(False)).alias("drift_detected"),
        "status", "n_dropped",
    )


def proportion_z_test(base: DataFrame, cur: DataFrame, column: str = "ir_mode",
                      alpha: float = CATEGORICAL_ALPHA) -> DataFrame:
    cols = {column: F.col(column).cast("string")}
    s = categorical_stats(category_counts(base, cur, cols), [column], success="true")
    return s.select(
        "column", "n", "m", "share_base", "share_cur", "z",
        F.col("z_p_value").alias("p_value"),
        F.coalesce(F.col("z_p_value") < F.lit(alpha), F.lit(False)).alias("drift_detected"),
        "status", "n_dropped",
    )


def jensen_shannon(base: DataFrame, cur: DataFrame, threshold: float = JS_THRESHOLD) -> DataFrame:
    cols = frame_categories()
    s = categorical_stats(category_counts(base, cur, cols), list(cols))
    return s.select(
        "column", "n", "m", "js_distance",
        F.coalesce(F.col("js_distance") >= F.lit(threshold), F.lit(False)).alias("drift_detected"),
        "status", "n_dropped",
    )


# ------------------------------------------------------------- column table

class FrameComparison:
    """Baseline against current frames over the four features and the label.

    Categorical tests run on the label and only on features with at most
    five distinct baseline values; the profile of the other features comes
    from the numeric summary, so no per-value table is built twice.
    """

    def __init__(self, base: DataFrame, cur: DataFrame, features=FEATURES, label: str = "label"):
        self.features = tuple(features)
        self.label = label
        self.numeric = NumericComparison(base, cur, self.features)
        summary = {r["feature"]: r for r in self.numeric.summary.collect()}
        self.low = [f for f in self.features if summary[f]["n_distinct_base"] <= MAX_CATEGORICAL_DISTINCT]
        label_counts = category_counts(base, cur, {label: normalize_label(label)})
        low_counts = numeric_as_categories(self.numeric.counts.where(F.col("feature").isin(self.low)))
        # Small (one row per category) but read by the profile and both
        # categorical passes: written once to the shared folder.
        self.cat_counts = materialize(low_counts.unionByName(label_counts))
        self._profile = None
        self._table = None

    def profile(self) -> DataFrame:
        if self._profile is None:
            spark = self.cat_counts.sparkSession
            lab = self.cat_counts.where((F.col("column") == self.label) & F.col("value").isNotNull()).agg(
                F.sum("cb").cast("long").alias("n"), F.sum("cc").cast("long").alias("m"),
                F.count_if(F.col("cb") > 0).cast("long").alias("n_distinct"),
            ).first()
            rows = [(f, i, r["n"], r["m"], r["n_distinct_base"]) for i, f in enumerate(self.features)
                    for r in self.numeric.summary.where(F.col("feature") == f).collect()]
            rows.append((self.label, len(self.features), lab["n"] or 0, lab["m"] or 0, lab["n_distinct"] or 0))
            p = spark.createDataFrame(rows, "column string, pos int, n bigint, m bigint, n_distinct bigint")
            numeric = (F.col("column") != F.lit(self.label)) & (F.col("n_distinct") > MAX_CATEGORICAL_DISTINCT)
            kind = F.when(numeric, F.lit("numeric")).otherwise(F.lit("categorical"))
            method = (
                F.when(F.col("n") <= SMALL_TABLE_ROWS,
                       F.when(numeric, F.lit("ks"))
                       .when(F.col("n_distinct") == 2, F.lit("z"))
                       .otherwise(F.lit("chisquare")))
                .otherwise(F.when(numeric, F.lit("wasserstein")).otherwise(F.lit("jensenshannon")))
            )
            # One row per compared column.
            self._profile = local_copy(p.select("column", "pos", "n", "m", "n_distinct", kind.alias("kind"),
                                                method.alias("method")))
        return self._profile

    def column_profile(self) -> DataFrame:
        return self.profile().orderBy("pos").drop("pos")

    def column_drift_table(self) -> DataFrame:
        if self._table is None:
            cols = list(self.low) + [self.label]
            cat = categorical_stats(self.cat_counts, cols).select(
                "column", F.col("status").alias("c_status"), F.col("n_dropped").alias("c_dropped"),
                "chi_p_value", "z_p_value", "js_distance",
            )
            num = self.numeric.table().select(
                F.col("feature").alias("column"), F.col("status").alias("n_status"),
                F.col("n_dropped").alias("n_dropped"), F.col("n").alias("num_n"), F.col("m").alias("num_m"),
                "ks_statistic", "wasserstein", "std_base",
            )
            t = merge_small([self.profile(), cat, num], "column")
            method = F.col("method")
            numeric_method = method.isin("ks", "wasserstein")
            status = F.when(numeric_method, F.col("n_status")).otherwise(F.col("c_status"))
            dropped = F.when(numeric_method, F.col("n_dropped")).otherwise(F.col("c_dropped"))
            ks_p = _ks_p(F.col("ks_statistic"), F.col("num_n"), F.col("num_m"))
            w_normed = F.col("wasserstein") / F.greatest(F.col("std_base"), F.lit(0.001))
            score = (
                F.when(method == "ks", ks_p)
                .when(method == "wasserstein", w_normed)
                .when(method == "z", F.col("z_p_value"))
                .when(method == "chisquare", F.col("chi_p_value"))
                .otherwise(F.col("js_distance"))
            )
            threshold = F.when(method.isin("ks", "z", "chisquare"), F.lit(0.05)).otherwise(F.lit(0.1))
            lower_is_drift = method.isin("ks", "z", "chisquare")
            score = F.when(status == OK, score)
            flag = F.coalesce(
                F.when(lower_is_drift, score < threshold).otherwise(score >= threshold), F.lit(False)
            )
            self._table = local_copy(t.select(
                F.col("column").alias("feature"), "method", score.alias("score"),
                threshold.alias("threshold"), flag.alias("drift_detected"),
                F.coalesce(status, F.lit(INSUFFICIENT)).alias("status"),
                F.coalesce(dropped, F.lit(0)).cast("long").alias("n_dropped"), "pos",
            ))
        return self._table.orderBy("pos").drop("pos")

    def dataset_drift(self, share: float = DATASET_SHARE) -> DataFrame:
        return dataset_drift_from_table(self.column_drift_table(), share)

    def drift_vote(self) -> DataFrame:
        return drift_vote_from(self.numeric.ks(), self.numeric.psi_severity(), self.dataset_drift(),
                               n_features=len(self.features))


def _ks_p(d: Column, n: Column, m: Column) -> Column:
    return F.when((n > 0) & (m > 0), ks_pvalue(d, n, m))


def dataset_drift_from_table(table: DataFrame, share: float = DATASET_SHARE) -> DataFrame:
    agg = table.agg(
        F.count(F.lit(1)).cast("long").alias("n_columns"),
        F.count_if(F.col("drift_detected")).cast("long").alias("n_drifted"),
    )
    ds = F.try_divide(F.col("n_drifted").cast("double"), F.col("n_columns"))
    return agg.select(
        "n_columns", "n_drifted", ds.alias("drift_share"),
        F.coalesce(ds >= F.lit(share), F.lit(False)).alias("dataset_drift_detected"),
    )


def drift_vote_from(ks: DataFrame, psi_sev: DataFrame, dataset: DataFrame, n_features: int = 4,
                    fraction: float = DATASET_SHARE, quorum: int = 2) -> DataFrame:
    """Two-of-three vote of the KS, PSI and dataset layers, with reasons in that order."""
    ks_row = ks.agg(F.count_if(F.col("drift_detected")).alias("a")).select(
        F.lit(0).alias("pos"),
        (F.col("a") / F.lit(float(n_features)) >= F.lit(fraction)).alias("fired"),
        F.format_string(f"KS: %d/{n_features} features drifted", F.col("a")).alias("text"),
    )
    psi_row = psi_sev.agg(F.count_if(F.col("severity") == "critical").alias("a")).select(
        F.lit(1).alias("pos"),
        (F.col("a") / F.lit(float(n_features)) >= F.lit(fraction)).alias("fired"),
        F.format_string(f"PSI: %d/{n_features} features critical", F.col("a")).alias("text"),
    )
    pct = F.bround(F.round(F.col("drift_share"), 4) * F.lit(100.0), 0).cast("long")
    ds_row = dataset.select(
        F.lit(2).alias("pos"),
        F.col("dataset_drift_detected").alias("fired"),
        F.format_string("Dataset: dataset drift detected (%d%% features)", pct).alias("text"),
    )
    layers = ks_row.unionByName(psi_row).unionByName(ds_row)
    texts = F.array_sort(F.collect_list(F.when(F.col("fired"), F.struct("pos", "text"))))
    out = layers.agg(F.count_if(F.col("fired")).cast("long").alias("votes"), texts.alias("t"))
    reason = F.when(F.size("t") == 0, F.lit("No significant drift detected")).otherwise(
        F.array_join(F.transform("t", lambda s: s["text"]), "; ")
    )
    return out.select("votes", (F.col("votes") >= quorum).alias("retrain"), reason.alias("reason"))
