"""Same-class k nearest neighbours by Euclidean distance on raw features.

Neither search compares all pairs of a class:

1. Exact copies of a feature vector are collapsed to one *vector* with its k+1
   smallest names (a two-stage, salted top-k, so a hot vector holding many
   copies never lands whole in one task).
2. Vectors are sorted along a space-filling curve (Z-order), which keeps points
   close that are close in all features.  The vectors next to each one on the
   curve are its candidates.  Points on two sides of a large cell's border lie
   far apart on the curve, so this is repeated on shifted copies of the grid.

The approximate search ranks these candidates.  The exact search takes the
distance ``b`` of the k-th best one as a bound and fetches every vector within
``b`` through a grid: a query uses cells at least twice as wide as its reach,
so it looks into at most two cells per axis, and dense regions get small cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftlens import FEATURES
from driftlens.sources.scratch import materialize

WINDOW = 8
SHIFTS = (0.0, 0.337, 0.719)
"""Offsets of the curve's grid, as shares of the widest feature's extent."""
CURVE_BITS = 48
RANGE_VECTORS = 200_000
"""Vectors that one task sorts, about."""
GRID_AXES = 3
NAME_SALTS = 32


def _distance(a: Column, b: Column, features) -> Column:
    return F.sqrt(sum((a[f] - b[f]) ** 2 for f in features))


def _vectors(points: DataFrame, label: str, name: str, features, keep: int) -> DataFrame:
    """Distinct (label, feature vector) with its ``keep`` smallest names."""
    # Adding zero turns -0.0 into 0.0, which are one value.
    vec = F.struct(*[(F.col(f) + F.lit(0.0)).alias(f) for f in features]).alias("v")
    salted = points.select(label, name, vec, (F.abs(F.xxhash64(name)) % NAME_SALTS).alias("_s"))
    w1 = Window.partitionBy(label, "v", "_s").orderBy(name)
    first = salted.withColumn("_rn", F.row_number().over(w1)).where(F.col("_rn") <= keep)
    return first.groupBy(label, "v").agg(F.slice(F.sort_array(F.collect_list(name)), 1, keep).alias("names"))


def _extents(vecs: DataFrame, features) -> tuple[dict[str, float], dict[str, float], int]:
    """Each feature's minimum and extent, and the number of vectors."""
    row = vecs.agg(F.count(F.lit(1)).alias("n"), *[fn(f"v.{f}").alias(f"{side} {f}") for f in features
                                                   for side, fn in (("lo", F.min), ("hi", F.max))]).first()
    lows = {f: row[f"lo {f}"] or 0.0 for f in features}
    return lows, {f: (row[f"hi {f}"] or 0.0) - lows[f] for f in features}, row["n"]


def _curve_position(features, lows: dict[str, float], extent: float, shift: float) -> Column:
    """Place of ``v`` on the Z-order curve: one number per level of the grid, coarsest first.

    At each level the number tells in which half of the cell the vector lies, one bit per feature.
    """
    cells = F.struct(*[
        (((F.col(f"v.{f}") - lows[f]) / extent + shift) * 2.0 ** (CURVE_BITS - 1)).cast("long").alias(f) for f in features
    ])
    levels = F.sequence(F.lit(CURVE_BITS - 1), F.lit(0), F.lit(-1))
    return F.transform(levels, lambda level: sum(
        F.getbit(cells[f], level).cast("int") * 2 ** i for i, f in enumerate(features)).cast("smallint"))


def _nearest_on_curves(vecs: DataFrame, label: str, features, keep: int, window: int) -> DataFrame:
    """``(label, v, top)``: the ``keep`` nearest of each vector's candidates as (distance d, name n), itself included.

    ``top`` is shorter only in classes of fewer points.
    """
    lows, extents, n = _extents(vecs, features)
    extent = max(extents.values()) or 1.0
    positions = [F.struct(F.lit(i).alias("curve"), _curve_position(features, lows, extent, shift).alias("z"))
                 for i, shift in enumerate(SHIFTS)]
    placed = vecs.select("*", F.inline(F.array(*positions)))
    ranges = len(SHIFTS) * n // RANGE_VECTORS
    if ranges > 1:
        placed = placed.repartitionByRange(ranges, label, "curve", "z").withColumn("part", F.spark_partition_id())
    else:
        placed = placed.withColumn("part", F.lit(0))
    along = Window.partitionBy(label, "curve", "part").orderBy("z", "v")
    near = F.collect_list(F.struct("v", "names")).over(along.rowsBetween(-window, window))
    placed = materialize(placed.select(label, "curve", "part", "v", "names", near.alias("near"),
                                       F.row_number().over(along).alias("place")))
    # A class's part of a range may hold too few vectors: a few of the class serve everywhere.
    some = placed.where((F.col("curve") == 0) & (F.col("place") <= keep)).select(
        label, F.struct("v", "names").alias("one"),
        F.row_number().over(Window.partitionBy(label).orderBy("part", "place")).alias("rank"))
    some = some.where(F.col("rank") <= keep).groupBy(label).agg(F.collect_list("one").alias("some"))
    mine = F.col("v")
    enough = F.when(F.size("near") >= keep, F.col("near")).otherwise(F.array_union("near", "some"))
    ranked = F.sort_array(F.transform(enough, lambda c: F.struct(
        _distance(mine, c["v"], features).alias("d"), c["names"].alias("names"))))
    # One row per class.
    found = placed.join(F.broadcast(some), label).select(label, "v", F.slice(ranked, 1, keep).alias("best"))
    entries = F.flatten(F.transform(F.flatten(F.collect_list("best")), lambda c: F.transform(
        c["names"], lambda name: F.struct(c["d"].alias("d"), name.alias("n")))))
    return found.groupBy(label, "v").agg(F.slice(F.sort_array(F.array_distinct(entries)), 1, keep).alias("top"))


def _within(vecs: DataFrame, bounds: DataFrame, label: str, features, axes) -> DataFrame:
    """``(label, v, d, names)`` of every vector within distance ``b`` of each vector of ``bounds``."""
    size = sum(F.abs(F.col(f"v.{f}")) for f in features)
    # Sums are rounded in proportion to the features, so the reach is a little wider than b.
    reach = F.least(F.col("b") * (1 + 1e-9) + size * 1e-12, F.lit(1e300))
    level = F.ceil(F.log2(F.greatest(2 * reach, F.lit(2.0 ** -40)))).cast("int")
    queries = materialize(bounds.withColumn("reach", reach).withColumn("level", level))
    # At most some 1,000 levels per class, in practice a few dozen.
    levels = queries.groupBy(label).agg(F.collect_set("level").alias("levels"))
    data = vecs.join(F.broadcast(levels), label).select(label, F.col("v").alias("u"), "names",
                                                        F.explode("levels").alias("level"))
    width = F.pow(F.lit(2.0), F.col("level"))
    for i, f in enumerate(axes):
        low, high = [F.floor((F.col(f"v.{f}") + side * F.col("reach")) / width) for side in (-1, 1)]
        queries = queries.withColumn(f"cell{i}", F.explode(F.array_distinct(F.array(low, high))))
        data = data.withColumn(f"cell{i}", F.floor(F.col(f"u.{f}") / width))
    pairs = queries.join(data, [label, "level", *[f"cell{i}" for i in range(len(axes))]])
    d = _distance(F.col("v"), F.col("u"), features)
    return pairs.where(d <= F.col("b")).select(label, "v", d.alias("d"), "names")


def _top_names(pairs: DataFrame, label: str, keep: int) -> DataFrame:
    """``(label, v, top)`` from each vector's neighbours and their names."""
    entries = pairs.select(label, "v", "d", F.explode("names").alias("n"))
    by_distance = Window.partitionBy(label, "v").orderBy("d", "n")
    return entries.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= keep) \
        .groupBy(label, "v").agg(F.sort_array(F.collect_list(F.struct("d", "n"))).alias("top"))


def _per_point(top: DataFrame, points: DataFrame, label: str, name: str, features, k: int) -> DataFrame:
    """Each point's ``k`` nearest others, from the ``k + 1`` nearest points of its vector."""
    vec = F.struct(*[(F.col(f) + F.lit(0.0)).alias(f) for f in features]).alias("v")
    others = F.slice(F.filter("top", lambda e: e["n"] != F.col(name)), 1, k)
    found = points.select(label, name, vec).join(top, [label, "v"])
    return found.select(name, F.posexplode(others).alias("pos", "e")).select(
        F.col(name).alias("image_name"),
        (F.col("pos") + 1).cast("long").alias("neighbor_rank"),
        F.col("e.n").alias("neighbor_name"),
        F.col("e.d").alias("distance"),
    )


def _empty(points: DataFrame) -> DataFrame:
    return points.sparkSession.createDataFrame(
        [], "image_name string, neighbor_rank bigint, neighbor_name string, distance double")


def class_knn(points: DataFrame, k: int, label: str = "label", name: str = "image_name",
              features=FEATURES, window: int = WINDOW) -> DataFrame:
    """Exact k nearest same-class neighbours of every point; ties by name.

    ``points`` holds ``name``, ``label`` and finite ``features``; names are unique.
    Returns ``(image_name, neighbor_rank, neighbor_name, distance)``.
    """
    features = list(features)
    if k < 1:
        return _empty(points)
    vecs = materialize(_vectors(points, label, name, features, k + 1))
    near = _nearest_on_curves(vecs, label, features, k + 1, window)
    bounds = near.select(label, "v", F.element_at("top", -1)["d"].alias("b"))
    extents = _extents(vecs, features)[1]
    axes = sorted(features, key=extents.get, reverse=True)[:GRID_AXES]
    top = _top_names(_within(vecs, bounds, label, features, axes), label, k + 1)
    return _per_point(top, points, label, name, features, k)


def class_knn_approx(points: DataFrame, k: int, label: str = "label", name: str = "image_name",
                     features=FEATURES, window: int = WINDOW) -> DataFrame:
    """Approximate k nearest same-class neighbours: the best of those next to each point on the curves.

    The work is that of sorting the class.  Every returned distance is exact; only recall is traded.
    """
    features = list(features)
    if k < 1:
        return _empty(points)
    vecs = materialize(_vectors(points, label, name, features, k + 1))
    top = _nearest_on_curves(vecs, label, features, k + 1, window)
    return _per_point(top, points, label, name, features, k)
