"""Exact-size, seeded, partition-independent sampling.

Every row gets a uniform key from a hash of the seed and the row's identity
columns, so draws do not depend on partitioning.  Choosing "the k rows with the
smallest keys" needs no global sort:

1. count rows per key bucket (``floor(u * BUCKETS)``) and group: a small table;
2. a running sum over it finds, per group, the bucket holding the k-th key;
3. only that bucket is split again into BUCKETS sub-buckets and counted, and
   only the crossing sub-bucket (about N / BUCKETS^2 rows per group, even for
   a group holding a third of the table) is ranked, giving the exact (u, id)
   of the k-th row;
4. every row is flagged by comparing its (u, id) with its group's cutoff,
   a literal for an ungrouped sample or a small broadcast table per group.

Draws with replacement give every row a position 0..N-1 in key order from the
same bucket and sub-bucket offsets, then join ``k`` uniform draws of positions
to the rows on that position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftlens.functions.random import uniform

BUCKETS = 4096
MAX_BROADCAST_GROUPS = 100_000
MAX_RANKED_ROWS = 1_000_000


def round_half_even(x: Column) -> Column:
    """Python-style ``round`` of a double to an integer (ties to even)."""
    return F.bround(x, 0).cast("long")


def _keyed(df: DataFrame, seed: int, salt: str, id_cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    u = uniform(seed, salt, *[F.col(c) for c in id_cols])
    out = df.withColumn("_u", u).withColumn("_b", F.floor(F.col("_u") * BUCKETS).cast("int")) \
        .withColumn("_b2", (F.floor(F.col("_u") * float(BUCKETS * BUCKETS)) % BUCKETS).cast("int"))
    return out.withColumn("_g", F.struct(*[F.col(c) for c in by]) if by else F.lit(0))


def _join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a per-group table, broadcasting it only when its size is checked small."""
    n = small.count()
    if n <= MAX_BROADCAST_GROUPS:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def _crossing(hist: DataFrame, need: Column, bucket: str) -> DataFrame:
    """Per group, the bucket where the running count reaches ``need`` and how many
    rows that bucket still owes.  ``hist`` is small: groups x BUCKETS rows."""
    wg = Window.partitionBy("_g").orderBy(bucket)
    cum = hist.withColumn("_cum", F.sum("_c").over(wg.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_need0", need)
    return cum.where((F.col("_cum") >= F.col("_need0")) & (F.col("_cum") - F.col("_c") < F.col("_need0"))).select(
        "_g", F.col(bucket).alias("_x" + bucket),
        (F.col("_need0") - (F.col("_cum") - F.col("_c"))).alias("_need" + bucket),
    )


def _cutoffs(keyed: DataFrame, k_of_n, id_cols: Sequence[str]) -> DataFrame:
    """Per group, the (u, ids) of the k-th smallest key, by two levels of key buckets.

    Level one counts BUCKETS buckets per group; level two splits only the
    crossing bucket into BUCKETS sub-buckets; only the rows of the crossing
    sub-bucket (about N / BUCKETS^2 per group) are ranked.  Groups whose k is
    zero get no cutoff.
    """
    hist = keyed.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_c"))
    hist = hist.withColumn("_n", F.sum("_c").over(Window.partitionBy("_g")))
    first = _crossing(hist, k_of_n(F.col("_n")).cast("long"), "_b")
    inner = _join_small(keyed.select("_g", "_b", "_b2", "_u", *id_cols), first, "_g") \
        .where(F.col("_b") == F.col("_x_b"))
    hist2 = inner.groupBy("_g", "_b2", "_need_b").agg(F.count(F.lit(1)).alias("_c"))
    second = _crossing(hist2, F.col("_need_b"), "_b2")
    ranked = _join_small(inner, second, "_g").where(F.col("_b2") == F.col("_x_b2"))
    order = [F.col("_u")] + [F.col(c) for c in id_cols]
    rn = F.row_number().over(Window.partitionBy("_g").orderBy(*order))
    return ranked.withColumn("_rn", rn).where(F.col("_rn") == F.col("_need_b2")).select(
        "_g", F.struct(*order).alias("_cut"),
    )


def _single_cutoff(keyed: DataFrame, k_of_n, id_cols: Sequence[str]):
    """The (u, ids) row of the k-th smallest key of an ungrouped table, or None.

    Bucket counts are a small table brought to the driver; the crossing
    bucket is split a second time only when it holds more than
    MAX_RANKED_ROWS rows, so the final ranking never exceeds that bound.
    """
    counts = {r["_b"]: r["_c"] for r in keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_c")).collect()}
    n = sum(counts.values())
    k = keyed.sparkSession.range(1).select(k_of_n(F.lit(n).cast("long")).cast("long")).first()[0]
    if k <= 0 or n == 0:
        return None
    k = min(k, n)
    rows = keyed.select("_b", "_b2", "_u", *id_cols)
    before = 0
    for b in sorted(counts):
        if before + counts[b] >= k:
            break
        before += counts[b]
    need = k - before
    inside = rows.where(F.col("_b") == b)
    if counts[b] > MAX_RANKED_ROWS:
        sub = {r["_b2"]: r["_c"] for r in inside.groupBy("_b2").agg(F.count(F.lit(1)).alias("_c")).collect()}
        before = 0
        for b2 in sorted(sub):
            if before + sub[b2] >= need:
                break
            before += sub[b2]
        need -= before
        inside = inside.where(F.col("_b2") == b2)
    order = [F.col("_u")] + [F.col(c) for c in id_cols]
    ranked = inside.withColumn("_rn", F.row_number().over(Window.orderBy(*order)))
    return ranked.where(F.col("_rn") == need).select("_u", *id_cols).first()


def flag_smallest(
    df: DataFrame,
    k_of_n,
    seed: int,
    salt: str,
    id_cols: Sequence[str],
    by: Sequence[str] = (),
    flag: str = "_picked",
) -> DataFrame:
    """Flag exactly ``k_of_n(n)`` rows per group (those with the smallest keys).

    ``k_of_n`` maps a Column of the group's row count to the Column of rows to
    pick.  ``id_cols`` must identify rows uniquely (ties of keys are broken by
    them).  Adds the boolean ``flag`` column; other columns are unchanged.
    Keys are pure functions of the row, so the reads below recompute them
    identically and no copy of the table is written.
    """
    keyed = _keyed(df, seed, salt, id_cols, by)
    mine = F.struct(*[F.col("_u")] + [F.col(c) for c in id_cols])
    if not by:
        # One group: its cutoff is a single row, compared as a literal.
        c = _single_cutoff(keyed, k_of_n, id_cols)
        if c is None:
            flagged = keyed.withColumn(flag, F.lit(False))
        else:
            lit = F.struct(F.lit(float(c["_u"])).alias("_u"), *[
                F.lit(c[name]).cast(keyed.schema[name].dataType).alias(name) for name in id_cols
            ])
            flagged = keyed.withColumn(flag, mine <= lit)
    else:
        cut = _cutoffs(keyed, k_of_n, id_cols)
        flagged = _join_small(keyed, cut, "_g", "left").withColumn(
            flag, F.coalesce(mine <= F.col("_cut"), F.lit(False))).drop("_cut")
    return flagged.drop("_u", "_b", "_b2", "_g")


def sample_exact(df: DataFrame, frac: float, seed: int, id_cols: Sequence[str], salt: str = "sample") -> DataFrame:
    """Exactly ``round(frac * N)`` rows (ties to even) without replacement."""
    f = float(frac)
    return flag_smallest(df, lambda n: round_half_even(n.cast("double") * F.lit(f)), seed, salt, id_cols) \
        .where(F.col("_picked")).drop("_picked")


def with_positions(df: DataFrame, seed: int, salt: str, id_cols: Sequence[str], by: Sequence[str] = (),
                   pos: str = "_pos") -> DataFrame:
    """Give every row a distinct position 0..N_g-1 within its group, in a seeded random order.

    A position is the offset of the row's key bucket (a small table of
    groups x BUCKETS rows, broadcast), plus the offset of its sub-bucket
    within that bucket, plus its rank within the sub-bucket.  The row-level
    window therefore spans about N / BUCKETS^2 rows of one group, and it
    shares its shuffle with the sub-bucket offset join.
    """
    keyed = _keyed(df, seed, salt, id_cols, by)
    exclusive = Window.unboundedPreceding, -1
    hist1 = keyed.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_c"))
    off1 = hist1.select("_g", "_b", F.coalesce(F.sum("_c").over(
        Window.partitionBy("_g").orderBy("_b").rowsBetween(*exclusive)), F.lit(0)).alias("_off1"))
    hist2 = keyed.groupBy("_g", "_b", "_b2").agg(F.count(F.lit(1)).alias("_c"))
    off2 = hist2.select("_g", "_b", "_b2", F.coalesce(F.sum("_c").over(
        Window.partitionBy("_g", "_b").orderBy("_b2").rowsBetween(*exclusive)), F.lit(0)).alias("_off2"))
    order = [F.col("_u")] + [F.col(c) for c in id_cols]
    within = F.row_number().over(Window.partitionBy("_g", "_b", "_b2").orderBy(*order)) - 1
    joined = _join_small(keyed.join(off2, ["_g", "_b", "_b2"]), off1, ["_g", "_b"])
    return joined.withColumn(pos, (F.col("_off1") + F.col("_off2") + within).cast("long")) \
        .drop("_u", "_b", "_b2", "_g", "_off1", "_off2")


def sample_with_replacement(
    df: DataFrame, frac: float, seed: int, id_cols: Sequence[str], salt: str = "draw", draw_col: str = "draw_no"
) -> DataFrame:
    """``round(frac * N)`` independent uniform draws of rows, numbered ``draw_no`` 0..k-1."""
    spark = df.sparkSession
    positioned = with_positions(df, seed, salt + "#order", id_cols)
    n = df.count()
    k = int(round(float(frac) * n))
    if k == 0 or n == 0:
        return positioned.where(F.lit(False)).select(F.lit(0).cast("long").alias(draw_col), *df.columns)
    draws = spark.range(k).select(
        F.col("id").alias(draw_col),
        F.least(F.floor(uniform(seed, salt + "#pick", F.col("id")) * F.lit(n)), F.lit(n - 1)).cast("long").alias("_pos"),
    )
    return draws.join(positioned, "_pos").select(draw_col, *df.columns)


def stratified_split(df: DataFrame, label: str, id_cols: Sequence[str], ratio: float = 0.7, seed: int = 42,
                     side: str = "side") -> DataFrame:
    """Per class, the first ``int(N_c * ratio)`` rows of a seeded shuffle are baseline, the rest current."""
    r = float(ratio)
    flagged = flag_smallest(df, lambda n: F.floor(n.cast("double") * F.lit(r)), seed, "split", id_cols, by=[label])
    return flagged.withColumn(side, F.when(F.col("_picked"), F.lit("baseline")).otherwise(F.lit("current"))) \
        .drop("_picked")


def union_all(*dfs: DataFrame) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
