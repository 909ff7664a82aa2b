"""Remove lines that occur elsewhere, exactly or nearly, and keep one of each group.

A line's MinHash signature holds the smallest hashes of its character shingles.  Two signatures
of similar lines have neighbouring hashes in common, so each run of a few hashes is a band, and
lines that share one are candidates.  A small band is compared in full.  In a larger one every
line is compared with the first, and the band is split by longer runs.  Lines of larger bands are
then also looked up by their rarest shingles, of which similar lines always have one in common,
so that they meet even where very many others share a passage with them.  Only lines that are in
different groups by then are compared.  The exact Jaccard similarity of all five-character
shingles decides.  Union-find over the links gives groups, and of each group the occurrence in
the document with the smallest id stays.

All steps are DataFrame operations.  Equal lines are one line before anything is compared, and
texts are only read again for lines that have a candidate.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftlens.llm.components import components
from driftlens.llm.jaccard_join import rare_shingles
from driftlens.sources.scratch import materialize

SHINGLE = 5
"""Characters of the shingles whose similarity decides."""
SIGNED = 8
"""Characters of the shingles that sign short lines and those without blanks, from every position on."""
SHORT = 100
"""Lines above this length have enough words to be signed by fewer shingles: from each word's start to the next one's end."""
VALUES = 20
"""Hashes of a signature."""
BANDS = ((10, 2), (20, 2), (20, 5))
"""How many hashes make bands, and of how many each consists; the next entry splits bands that many lines share.
If seven of ten shingles are common, two neighbours of the first ten hashes agree in 98 % of cases."""
SMALL = 12
"""Up to so many lines of a band are compared in full."""
UNIT = 1000
"""Lines with a rare shingle in common that a task compares with others at a time."""
SKETCH = 16
"""Words of 64 bits that sketch a line's shingles."""
COMMON = 0.4
"""Share of their signatures that candidates have in common; similar lines have more than twice as much."""
SENT = 1_000_000
"""Up to so many lines to look for are sent to all tasks, so that texts stay where they are; beyond it both sides are shuffled."""
MIN_CHARS = 20
"""Shorter lines, such as headings and brackets, only repeat lines that are equal."""


def _shingles(line: Column, size: int, hashed: Callable[..., Column] = F.xxhash64) -> Column:
    """Hashes of the ``size`` characters from each position on."""
    # Four bytes for each character; the one-element array holds them, so that they are made once for a line.
    wide = F.array(F.encode(F.lower(line), "UTF-32"))
    last = lambda data: F.greatest(F.octet_length(data) - 4 * size + 1, F.lit(1))
    return F.flatten(F.transform(wide, lambda data: F.transform(
        F.sequence(F.lit(1), last(data), F.lit(4)), lambda at: hashed(F.substring(data, at, F.lit(4 * size))))))


def _word_shingles(line: Column) -> Column:
    """Hashes of the characters from each word's start to the next one's end."""
    words = F.array(F.split(F.lower(line), " "))
    return F.flatten(F.transform(words, lambda all: F.transform(all, lambda word, i: F.hash(word, F.get(all, i + 1)))))


def _signature(line: Column) -> Column:
    """The smallest distinct hashes of a line's shingles, ascending; 32 bits each, as only runs of them are looked up."""
    blanks = F.length(line) - F.length(F.replace(line, F.lit(" ")))
    every = (F.length(line) <= SHORT) | (20 * blanks < F.length(line))
    hashes = F.when(every, _shingles(line, SIGNED, F.hash)).otherwise(_word_shingles(line))
    return F.array_distinct(F.slice(F.sort_array(hashes), 1, VALUES))


def _bands(signature: str, values: int, run: int) -> Column:
    """A hash of each run of neighbours among the first ``values`` hashes; a shorter signature is one run."""
    last = F.greatest(F.least(F.size(signature), F.lit(values)) - run + 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(signature, i, F.lit(run))))


def _candidates(signed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs ``(a, b)`` of lines, by key, that share a band and are to be compared, and the keys of lines in large bands."""
    found, all_signed, crowded = [], signed, None
    for values, run in BANDS:
        bands = signed.select("key", F.explode(_bands("signature", values, run)).alias("band"))
        shared = materialize(bands.groupBy("band").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("lines"))
                             .where("lines > 1"))
        members = materialize(bands.join(shared, "band"))
        small, large = members.where(F.col("lines") <= SMALL).select("band", "key"), members.where(F.col("lines") > SMALL)
        found.append(small.toDF("band", "a").join(small.toDF("band", "b"), "band").where("a < b").select("a", "b"))
        found.append(large.where("first < key").select(F.col("first").alias("a"), F.col("key").alias("b")))
        signed = signed.join(large.select("key").distinct(), "key", "left_semi")
        if crowded is None:  # later bands only hold these lines
            crowded = materialize(signed.select("key"))
    pairs = reduce(DataFrame.union, found).distinct()
    common = F.size(F.array_intersect("x", "y")) >= COMMON * F.least(F.size("x"), F.size("y"))
    return pairs.join(all_signed.toDF("a", "x"), "a").join(all_signed.toDF("b", "y"), "b").where(common).select("a", "b"), crowded


def _sketches(shingles: DataFrame) -> DataFrame:
    """``(key, size, sketch)``: how many shingles each line has, and for each bit whether an odd number of them falls on it.

    A shingle that only one of two lines has changes one bit, so sketches never differ in more bits than lines in shingles.
    """
    bit = F.expr("shiftleft(1L, cast(shiftright(shingle, 8) & 63 as int))")
    words = [F.bit_xor(F.when(F.col("shingle").bitwiseAND(F.lit(SKETCH - 1)) == i, bit).otherwise(F.lit(0).cast("bigint")))
             for i in range(SKETCH)]
    return shingles.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.array(*words).alias("sketch"))


def _apart(texts: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(a, b)`` of the lines in ``texts(key, line)`` that may be similar but are in different groups; none is missing."""
    shingles = materialize(texts.select("key", F.explode(F.array_distinct(_shingles(F.col("line"), SHINGLE))).alias("shingle")))
    rare = rare_shingles(shingles, "key", Fraction(threshold).limit_denominator(10_000))
    lists = materialize(rare.join(groups, F.col("key") == F.col("node"), "left")
                        .select("shingle", "key", "size", "place", F.coalesce("component", "key").alias("group")))
    # Most lines of a long list are in one group, and lines of that group need not be compared with each other.
    mixed = (lists.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("lines"))
             .groupBy("shingle").agg(F.max_by("group", F.struct("lines", "group")).alias("main"),
                                     F.ceil(F.sum("lines") / UNIT).alias("parts"), F.count(F.lit(1)).alias("groups"))
             .where("groups > 1").drop("groups"))
    lists = materialize(lists.join(mixed, "shingle"))
    one = lists.where("group <> main").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    other = lists.withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")))
    # All that two lines have in common begins with the first shingle they share, in the order of their places.
    rest = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    enough = rest * (1 + threshold) >= threshold * (F.col("x.size") + F.col("y.size")) - 1e-6
    pairs = (one.alias("x").join(other.alias("y"), ["shingle", "part"])
             .where("x.group <> y.group and (y.group = y.main or x.key < y.key)").where(enough)
             .select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct())
    sketches = materialize(_sketches(shingles))
    differ = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    return (pairs.join(sketches.toDF("a", "size_a", "sketch_a"), "a").join(sketches.toDF("b", "size_b", "sketch_b"), "b")
            .where(differ * (1 + threshold) <= (1 - threshold) * (F.col("size_a") + F.col("size_b")) + 1e-6).select("a", "b"))


def _found(rows: DataFrame, lines: int) -> DataFrame:
    """``rows`` as the side of a join that texts are looked up in; ``lines`` is the number of lines in it."""
    return F.broadcast(rows) if lines <= SENT else rows


def _lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``(doc, row, place, line, key)`` for each line but short blank ones."""
    return (docs.select(F.col(doc_id).alias("doc"), F.xxhash64(F.col(doc_id), F.col(text)).alias("row"),
                        F.posexplode(F.split(F.col(text), "\n", -1)).alias("place", "line"))
            .where((F.length("line") >= MIN_CHARS) | F.col("line").rlike(r"\S")).withColumn("key", F.xxhash64("line")))


def _distinct_lines(lines: DataFrame) -> DataFrame:
    """For each key its signature, its first occurrence, and two that differ if there are several."""
    place = F.struct("row", "place")
    signature = F.when(F.length("line") >= MIN_CHARS, _signature(F.col("line")))
    return materialize(
        lines.select("key", "doc", "row", "place", signature.alias("signature"))
        .groupBy("key").agg(F.max("signature").alias("signature"), F.min(F.struct("doc", "row", "place")).alias("spot"),
                            F.min(place).alias("low"), F.max(place).alias("high")))


def _texts(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(key, line)`` for each key in ``wanted``."""
    return materialize(lines.join(_found(wanted, wanted.count()), "key", "left_semi").groupBy("key").agg(F.min("line").alias("line")))


def _links(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Those of the ``pairs`` that are similar."""
    shingles = lambda line: _shingles(F.col(line), SHINGLE)
    compared = materialize(  # stored before it is filtered, as Spark would make the shingles again for the filter
        pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
        .select("a", "b", shingles("line_a").alias("x"), shingles("line_b").alias("y"))
        .select("a", "b", F.size(F.array_intersect("x", "y")).alias("both"), F.size(F.array_union("x", "y")).alias("all")))
    return compared.where(F.col("both") >= threshold * F.col("all")).select("a", "b")


def similar_lines(lines: DataFrame, signed: DataFrame, threshold: float) -> DataFrame:
    """``(node, component)`` of the lines, by key, that resemble another one."""
    pairs, crowded = _candidates(signed.where("signature is not null").select("key", "signature"))
    pairs = materialize(pairs)
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("key")).union(crowded).distinct())
    texts = _texts(lines, wanted)
    links = _links(pairs, texts, threshold)
    groups = components(links)
    if crowded.isEmpty():
        return groups
    apart = materialize(_apart(texts.join(crowded, "key", "left_semi"), groups, threshold))
    more = _links(apart, texts, threshold)
    return groups if more.isEmpty() else components(links.union(more))


def drop_repeated_lines(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                        threshold: float = 0.8) -> DataFrame:
    """``docs`` without the lines that repeat another one, plus ``n_dropped``, how many each row lost.

    Of a group of similar lines the first in the document with the smallest id stays (a null
    id comes first).  Lines of fewer than ``MIN_CHARS`` characters only go where an equal one
    stays, and blank ones of that length always stay.  A null text stays null; rows that are equal in id and text are one document and all keep the same
    lines.  Columns of ``docs`` are kept, but for one named ``n_dropped``.
    """
    lines = _lines(docs, doc_id, text)
    spots = _distinct_lines(lines)
    groups = similar_lines(lines, spots, threshold)
    kept = materialize(spots.join(groups, F.col("key") == F.col("node"))
                       .groupBy("component").agg(F.min("spot").alias("best")))
    fuzzy = groups.join(kept, "component").select(F.col("node").alias("key"), "best")
    repeated = materialize(spots.join(fuzzy, "key", "left").where("best is not null or low <> high")
                           .select("key", F.coalesce("best", "spot").alias("best")))
    dropped = materialize(lines.select("row", "place", "key").join(_found(repeated, repeated.count()), "key")
                          .where((F.col("row") != F.col("best.row")) | (F.col("place") != F.col("best.place")))
                          .groupBy("row").agg(F.collect_set("place").alias("places")))
    n_dropped = dropped.agg(F.sum(F.size("places"))).first()[0] or 0
    columns = [c for c in docs.columns if c != "n_dropped"]
    row = "_row"
    while row in columns:
        row += "_"
    found = docs.withColumn(row, F.xxhash64(F.col(doc_id), F.col(text))).join(
        _found(dropped, n_dropped).withColumnsRenamed({"row": row, "places": row + "places"}), row, "left")
    places = F.col(row + "places")
    rest = F.array_join(F.filter(F.split(F.col(text), "\n", -1), lambda line, i: ~F.array_contains(places, i)), "\n")
    return found.select(
        *[F.when(places.isNull(), F.col(text)).otherwise(rest).alias(text) if c == text else F.col(f"`{c}`") for c in columns],
        F.when(places.isNull(), 0).otherwise(F.size(places)).cast("bigint").alias("n_dropped"))
