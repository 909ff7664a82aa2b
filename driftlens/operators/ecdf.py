"""Shared value counts and exact empirical CDFs for two-sample tests.

Baseline and current are tagged with a side and unpivoted to
``(feature, side, x)``.  One aggregation reduces them to distinct values with
per-side counts (ties grouped, skew absorbed by the map-side combine), and
every numeric detector works from those counts:

* KS and Wasserstein need running sums in value order.  A window partitioned
  only by feature would push a whole feature through one task, so values are
  first cut into ``ranges`` value ranges per feature (approximate quantiles of
  the distinct values; the cuts only affect balance, never the result).  Range
  totals are small, so their running offsets are computed on a table of
  features x ranges rows and broadcast back; the row-level window then runs
  within ``(feature, range)``.
* PSI needs equal-width bins over the joint range, read off the same counts.

Where only the bins are wanted, ``single_values`` gives every value a count of
one instead: ranges and bins are then two small aggregates of the tables.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftlens.functions.columns import is_finite
from driftlens.sources.scratch import materialize

BASE, CUR = 0, 1


def long_values(base: DataFrame, cur: DataFrame, features) -> DataFrame:
    """``(feature, side, x)`` for every row and feature of both tables."""
    feats = list(features)

    def one(df: DataFrame, side: int) -> DataFrame:
        return df.select(
            F.lit(side).alias("side"), *[F.col(f).cast("double").alias(f) for f in feats]
        ).unpivot(["side"], feats, "feature", "x")

    return one(base, BASE).unionByName(one(cur, CUR))


def feature_list(spark, features) -> DataFrame:
    return spark.createDataFrame([(f,) for f in features], "feature string")


def all_value_counts(base: DataFrame, cur: DataFrame, features) -> DataFrame:
    """``(feature, x, cb, cc)`` over every value, non-finite ones included.

    The only pass over the input tables; partial aggregation collapses ties
    (and any hot value) before the shuffle.  The result is materialised
    because KS, Wasserstein, PSI and the summaries all read it.
    """
    counts = long_values(base, cur, features).groupBy("feature", "x").agg(
        F.count_if(F.col("side") == BASE).alias("cb"),
        F.count_if(F.col("side") == CUR).alias("cc"),
    )
    return materialize(counts)


def single_values(base: DataFrame, cur: DataFrame, features) -> DataFrame:
    """``(feature, x, cb, cc)`` with a row for every value of the tables; nothing is shuffled."""
    return long_values(base, cur, features).select(
        "feature", "x", (F.col("side") == BASE).cast("int").alias("cb"), (F.col("side") == CUR).cast("int").alias("cc"))


def side_ranges(counts: DataFrame, features) -> DataFrame:
    """Per feature: kept counts n and m, n_dropped and the joint lo and hi; a local table."""
    fin = is_finite("x")
    found = counts.groupBy("feature").agg(
        F.sum(F.when(fin, F.col("cb")).otherwise(0)).alias("n"),
        F.sum(F.when(fin, F.col("cc")).otherwise(0)).alias("m"),
        F.sum(F.when(fin, 0).otherwise(F.col("cb") + F.col("cc"))).alias("n_dropped"),
        F.min(F.when(fin, F.col("x"))).alias("lo"),
        F.max(F.when(fin, F.col("x"))).alias("hi"),
    )
    rows = {r["feature"]: r for r in found.collect()}  # one row per feature
    data = [tuple(rows.get(f, (f, 0, 0, 0, None, None))) for f in features]
    return counts.sparkSession.createDataFrame(data, "feature string, n long, m long, n_dropped long, lo double, hi double")


def segment_value_counts(base: DataFrame, cur: DataFrame, segment: str, features) -> DataFrame:
    """Per-value counts keyed by ``<feature's number>|<segment value>`` instead of feature; no ``|`` for a NULL segment.

    Every numeric detector then runs per segment unchanged.  A segment holding
    a large share of the rows is no hot spot: its values are reduced by the
    map-side combine, and its ranges are cut like any other key's.
    """
    feats = list(features)

    def one(df: DataFrame, side: int) -> DataFrame:
        numbered = [F.col(f).cast("double").alias(str(i)) for i, f in enumerate(feats)]
        return (df.select(F.lit(side).alias("side"), F.col(segment).cast("string").alias("_seg"), *numbered)
                .unpivot(["side", "_seg"], [str(i) for i in range(len(feats))], "_feat", "x")
                .select("side", F.concat_ws("|", "_feat", "_seg").alias("feature"), "x"))

    counts = one(base, BASE).unionByName(one(cur, CUR)).groupBy("feature", "x").agg(
        F.count_if(F.col("side") == BASE).alias("cb"),
        F.count_if(F.col("side") == CUR).alias("cc"),
    )
    return materialize(counts)


def kept(counts: DataFrame) -> DataFrame:
    """Distinct finite values with their per-side counts."""
    return counts.where(is_finite("x"))


def side_summary(counts: DataFrame, features) -> DataFrame:
    """Per feature: kept counts n and m, n_dropped, distinct kept values, joint lo/hi,
    side means and the baseline's population standard deviation.

    One aggregation over the distinct-value counts; features absent from the
    input still get a row (with zero counts).
    """
    fin = is_finite("x")
    cb = F.when(fin, F.col("cb")).otherwise(0)
    cc = F.when(fin, F.col("cc")).otherwise(0)
    x = F.when(fin, F.col("x"))
    agg = counts.groupBy("feature").agg(
        F.sum(cb).cast("long").alias("n"),
        F.sum(cc).cast("long").alias("m"),
        F.sum(F.when(~fin, F.col("cb") + F.col("cc")).otherwise(0)).cast("long").alias("n_dropped"),
        F.count_if(fin).cast("long").alias("n_values"),
        F.count_if(fin & (F.col("cb") > 0)).cast("long").alias("n_distinct_base"),
        F.min(x).alias("lo"),
        F.max(x).alias("hi"),
        F.sum(cb * x).alias("_sb"),
        F.sum(cc * x).alias("_sc"),
    )
    mean_b = F.try_divide(F.col("_sb"), F.col("n"))
    out = agg.select(
        "feature", "n", "m", "n_dropped", "n_values", "n_distinct_base", "lo", "hi",
        mean_b.alias("mean_base"),
        F.try_divide(F.col("_sc"), F.col("m")).alias("mean_cur"),
    )
    # Squared distances from the mean, in a second pass: a difference of large squares would lose the spread.
    means = F.broadcast(out.select("feature", "n", "mean_base"))
    spread = counts.join(means, "feature").groupBy("feature").agg(
        F.sqrt(F.try_divide(F.sum(cb * (x - F.col("mean_base")) * (x - F.col("mean_base"))), F.max("n"))).alias("std_base"))
    out = out.join(F.broadcast(spread), "feature", "left")
    rows = {r["feature"]: r for r in out.collect()}  # one row per feature
    empty = (0, 0, 0, 0, 0, None, None, None, None, None)
    data = [(f, *(tuple(rows[f])[1:] if f in rows else empty)) for f in features]
    return counts.sparkSession.createDataFrame(data, out.schema)


def count_at_most(arr: Column, x: Column, steps: int) -> Column:
    """Number of elements <= x in the ascending array ``arr``, by binary search.

    ``steps`` must be at least ceil(log2(size + 1)); each step halves the
    interval, so the cost per row is logarithmic in the number of cuts.
    """
    init = F.struct(F.lit(0).alias("lo"), F.size(arr).alias("hi"))

    def step(acc, _):
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi) / 2).cast("int")
        le = F.element_at(arr, mid + 1) <= x
        go = lo < hi
        return F.struct(
            F.when(go & le, mid + 1).otherwise(lo).alias("lo"),
            F.when(go & ~le, mid).otherwise(hi).alias("hi"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(max(1, steps))), init, step)["lo"]


def range_cuts(vc: DataFrame, n_values: dict[str, int], per_range: int) -> DataFrame | None:
    """Per feature, approximate quantile cuts of its distinct values so that each
    range holds about ``per_range`` values; None when every feature fits one range."""
    ranges = {f: max(1, -(-n // per_range)) for f, n in n_values.items()}
    if all(r == 1 for r in ranges.values()):
        return None
    most = max(ranges.values())
    probs = [i / most for i in range(1, most)]
    cuts = vc.groupBy("feature").agg(F.percentile_approx("x", probs, 10 * most).alias("q"))
    # One row per feature: a bounded table.
    return cuts.select("feature", F.array_sort(F.array_distinct("q")).alias("cuts"))


def cdf_steps(vc: DataFrame, n_values: dict[str, int], per_range: int = 1_000_000) -> DataFrame:
    """Exact ECDFs at every distinct value.

    Returns ``(feature, x, next_x, fb, fc)`` where fb and fc are the shares of
    baseline and current values <= x and next_x is the next distinct value of
    the feature (NULL for the largest).  ``n_values`` gives the number of
    distinct kept values per feature, which sets how many ranges it is cut into.
    """
    cuts = range_cuts(vc, n_values, per_range)
    if cuts is None:
        ranged = vc.withColumn("r", F.lit(0))
    else:
        ranged = vc.join(F.broadcast(cuts), "feature", "left").withColumn(
            "r", F.coalesce(count_at_most(F.col("cuts"), F.col("x"), 13), F.lit(0))
        ).drop("cuts")
    totals = ranged.groupBy("feature", "r").agg(
        F.sum("cb").alias("tb"), F.sum("cc").alias("tc"), F.min("x").alias("rmin")
    )
    w_feat = Window.partitionBy("feature").orderBy("r")
    before = w_feat.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    offsets = totals.select(
        "feature", "r",
        F.coalesce(F.sum("tb").over(before), F.lit(0)).alias("ob"),
        F.coalesce(F.sum("tc").over(before), F.lit(0)).alias("oc"),
        F.sum("tb").over(whole).alias("n"),
        F.sum("tc").over(whole).alias("m"),
        F.lead("rmin").over(w_feat).alias("next_rmin"),
    )
    # offsets holds one row per (feature, non-empty range): bounded by
    # features x 4096, so broadcasting it is safe at any data size.
    w_in = Window.partitionBy("feature", "r").orderBy("x")
    running = w_in.rowsBetween(Window.unboundedPreceding, 0)
    joined = ranged.join(F.broadcast(offsets), ["feature", "r"])
    return joined.select(
        "feature", "x", "cb", "cc",
        F.coalesce(F.lead("x").over(w_in), F.col("next_rmin")).alias("next_x"),
        F.try_divide(F.col("ob") + F.sum("cb").over(running), F.col("n")).alias("fb"),
        F.try_divide(F.col("oc") + F.sum("cc").over(running), F.col("m")).alias("fc"),
    )


def ks_and_wasserstein(vc: DataFrame, n_values: dict[str, int], per_range: int = 1_000_000) -> DataFrame:
    """Per feature: KS statistic D and the first Wasserstein distance."""
    steps = cdf_steps(vc, n_values, per_range)
    gap = F.abs(F.col("fb") - F.col("fc"))
    return steps.groupBy("feature").agg(
        F.max(gap).alias("ks_statistic"),
        F.sum(gap * F.coalesce(F.col("next_x") - F.col("x"), F.lit(0.0))).alias("wasserstein"),
    )


def _bin_of(bins: int) -> Column:
    """Number of interior edges ``i * ((hi - lo) / bins) + lo`` (i = 1..bins-1) that are <= x."""
    return F.size(F.filter(
        F.sequence(F.lit(1), F.lit(bins - 1)),
        lambda i: i.cast("double") * ((F.col("hi") - F.col("lo")) / F.lit(float(bins))) + F.col("lo") <= F.col("x"),
    )).cast("long")


def scores_by_bin(vc: DataFrame, summary: DataFrame, n_values: dict[str, int], bins: int = 10,
                  per_range: int = 1_000_000) -> DataFrame:
    """KS, Wasserstein and histogram parts in one pass over the distinct values.

    Returns ``(feature, bin, gap_max, area, count_base, count_cur)`` with one row
    per non-empty (feature, bin): at most features x bins rows.  The KS
    statistic is the largest ``gap_max`` of a feature, the Wasserstein
    distance the sum of its ``area``, and the counts are the PSI histogram.
    """
    steps = cdf_steps(vc, n_values, per_range)
    edges = summary.where((F.col("n") > 0) & (F.col("m") > 0)).select("feature", "lo", "hi")
    gap = F.abs(F.col("fb") - F.col("fc"))
    binned = steps.join(F.broadcast(edges), "feature").withColumn("bin", _bin_of(bins))
    return binned.groupBy("feature", "bin").agg(
        F.max(gap).alias("gap_max"),
        F.sum(gap * F.coalesce(F.col("next_x") - F.col("x"), F.lit(0.0))).alias("area"),
        F.sum("cb").alias("count_base"),
        F.sum("cc").alias("count_cur"),
    )


def histogram(vc: DataFrame, summary: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width bins over the joint kept range, every bin kept.

    Edge i is ``i * ((hi - lo) / bins) + lo``; a value's bin is the number of
    interior edges <= it, so bins are closed on the left and the last one on
    both sides.  Features with an empty side give no rows.
    """
    step = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    edges = summary.where((F.col("n") > 0) & (F.col("m") > 0)).select("feature", "lo", "hi")
    # edges: one row per feature, so the broadcast is bounded by the feature count.
    binned = vc.join(F.broadcast(edges), "feature").select("feature", "cb", "cc", _bin_of(bins).alias("bin"))
    counts = binned.groupBy("feature", "bin").agg(
        F.sum("cb").alias("count_base"), F.sum("cc").alias("count_cur")
    )
    grid = edges.select(
        "feature", "lo", "hi", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bins - 1).cast("long"))).alias("bin")
    ).select(
        "feature", "bin",
        (F.col("bin").cast("double") * step + F.col("lo")).alias("lower"),
        ((F.col("bin") + 1).cast("double") * step + F.col("lo")).alias("upper"),
    )
    return grid.join(counts, ["feature", "bin"], "left").select(
        "feature", "bin", "lower", "upper",
        F.coalesce("count_base", F.lit(0)).cast("long").alias("count_base"),
        F.coalesce("count_cur", F.lit(0)).cast("long").alias("count_cur"),
    )


def psi_from_histogram(hist: DataFrame, summary: DataFrame) -> DataFrame:
    nm = summary.select("feature", "n", "m")
    p = (F.col("count_base") + F.lit(1e-6)) / F.col("n")
    q = (F.col("count_cur") + F.lit(1e-6)) / F.col("m")
    return hist.join(F.broadcast(nm), "feature").groupBy("feature").agg(
        F.sum((q - p) * F.log(q / p)).alias("psi")
    )
