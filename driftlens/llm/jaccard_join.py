"""Groups of documents whose word shingles nearly agree.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold; a group is what links connect.  Comparing all pairs is out of reach, and so is
an inverted list per shingle, because a passage that many documents quote gives lists
whose pairs grow with their square.

*Lists by position.*  The hash range of a set is cut into blocks of six to ten
shingles, and a list holds the sets whose block at one position is the same.  All other
lists are skipped.  Similar sets differ in few shingles, so they agree in many blocks;
sets that only share a passage hardly ever agree in one.

*Answers from a similar set.*  Equal sets are one set from the start.  In a group of
candidates the distances of all sets to one central set are computed first.  By the
triangle inequality a set can only link to sets whose distance to the centre is alike, so
the sets are ordered by it and whole blocks of comparisons are skipped.  What remains is
compared exactly.

*Large groups of candidates* are cut first.  Short texts around a common passage agree in
some blocks and so form groups that grow with the table, though few of them are similar.
Of two similar sets the rarest shingles, about as many as they may differ in, always have
one in common; only sets that are connected in this way stay together.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlens.llm.arrow_columns import with_text_columns
from driftlens.llm.components import components
from driftlens.llm.text_arrays import SPACED_WORDS, Words, find_words, mix, run_hashes, text_slices
from driftlens.sources.scratch import materialize

LISTS = 40
"""Blocks of a set that are looked up.  Smaller sets have no more than that; of longer sets at a similarity of just 0.9, two in ten million pairs agree in fewer
than two of 40 blocks, and are missed unless other links connect them."""
DIVISIONS = 8
"""How often small sets are cut into blocks, each time differently, while all blocks together are
no more than ``LISTS``.  Empty blocks are no evidence and have no list, so one division could miss
a link between small sets."""
CLASS_RATIO = Fraction(3, 2)
"""Sets are blocked alike when their sizes are within this ratio."""
UNIT = 1000
"""Sets of a group of candidates that a task compares with as many others at a time."""


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, ascending, and the bounds of each text's part.

    A text with fewer than ``size`` words has its whole word sequence as one shingle.
    """
    counts = np.diff(words.bounds)
    text = words.text_of_word()
    starts = np.arange(max(0, len(text) - size + 1))
    starts = starts[text[starts] == text[starts + size - 1]]
    hashes, owner = run_hashes(words.hashes, starts, size), text[starts]
    for short in range(1, size):
        few = np.flatnonzero(counts == short)
        hashes = np.append(hashes, run_hashes(words.hashes, words.bounds[few], short) + np.uint64(short))
        owner = np.append(owner, few)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
    return hashes[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def _digests(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 63-bit number for each set; 0 for the empty one."""
    sums = np.append(np.uint64(0), np.cumsum(mix(hashes)))
    sizes = np.diff(bounds).astype(np.uint64)
    digest = (mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes) >> np.uint64(1)).astype(np.int64)
    return np.where(sizes == 0, 0, np.maximum(digest, 1))


class Blocks:
    """How sets of each size class are cut into blocks."""

    def __init__(self, threshold: Fraction):
        self.threshold = threshold
        self.least = [int(1 / (1 - threshold))]  # smaller sets only link when they are equal
        while self.least[-1] < 1 << 40:
            self.least.append(int(self.least[-1] * CLASS_RATIO) + 1)
        top = np.array(self.least[1:], dtype=float)
        self.differ = np.floor(2 * top * float((1 - threshold) / (1 + threshold)) + 1e-9).astype(np.int64)
        self.count = self.differ + 1  # one more than the shingles in which linked sets differ

    def keys(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A key for each looked-up block of each set, and the set it belongs to."""
        sizes, least = np.diff(bounds), np.array(self.least)
        own = np.searchsorted(least, sizes, "right") - 1
        keys, owners = [], []
        for step in (0, 1):  # a set near the upper end of its class may link into the next one
            kind = own + step
            sets = np.flatnonzero((own >= 0) if step == 0 else
                                  (sizes > 0) & (sizes >= np.floor(least[kind] * float(self.threshold))))
            if not len(sets):
                continue
            for division in range(DIVISIONS):
                count = self.count[kind[sets]]
                if division:  # small sets only
                    sets = sets[(division + 1) * count <= LISTS]
                    count = self.count[kind[sets]]
                if not len(sets):
                    break
                used = np.minimum(count, LISTS)
                slot = np.append(0, np.cumsum(used))
                length = sizes[sets]
                at = np.repeat(bounds[sets] - np.append(0, np.cumsum(length))[:-1], length) + np.arange(length.sum())
                owner = np.repeat(np.arange(len(sets)), length)
                spread = mix(hashes[at] + np.uint64(division)) >> np.uint64(32)
                block = (spread % count[owner].astype(np.uint64)).astype(np.int64)
                seen = block < used[owner]
                target = slot[owner[seen]] + block[seen]
                sums = np.zeros(slot[-1], np.uint64)
                np.add.at(sums, target, mix(hashes[at[seen]]))
                filled = np.bincount(target, minlength=slot[-1]) > 0
                which = np.repeat(np.arange(len(sets)), used)
                place = np.arange(slot[-1]) - slot[which] + (kind[sets][which] << 20) + (division << 32)
                keys.append(mix(sums + mix(place.astype(np.uint64))).astype(np.int64)[filled])
                owners.append(sets[which][filled])
        if not keys:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(keys), np.concatenate(owners)


def _describe(texts: pa.Array, size: int, blocks: Blocks) -> list[pa.Array]:
    counts, digests, keys, lists = [], [], [], []
    for first, last, data, offsets in text_slices(texts):
        hashes, bounds = shingle_sets(find_words(data, offsets, SPACED_WORDS), size)
        counts.append(np.diff(bounds))
        digests.append(_digests(hashes, bounds))
        key, owner = blocks.keys(hashes, bounds)
        keys.append(key[np.argsort(owner, kind="stable")])
        lists.append(np.bincount(owner, minlength=last - first))
    bounds = pa.array(np.append(0, np.cumsum(np.concatenate(lists))), pa.int32())
    return [pa.array(np.concatenate(counts), pa.int64()), pa.array(np.concatenate(digests), pa.int64()),
            pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(keys), pa.int64()))]


def _sets(texts: pa.Array, size: int) -> list[pa.Array]:
    digests, sets, counts = [], [], []
    for _, _, data, offsets in text_slices(texts):
        hashes, bounds = shingle_sets(find_words(data, offsets, SPACED_WORDS), size)
        digests.append(_digests(hashes, bounds))
        sets.append(hashes.astype(np.int64))
        counts.append(np.diff(bounds))
    bounds = pa.array(np.append(0, np.cumsum(np.concatenate(counts))), pa.int32())
    return [pa.array(np.concatenate(digests), pa.int64()), pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(sets), pa.int64()))]


def rare_shingles(shingles: DataFrame, owner: str, threshold: Fraction) -> DataFrame:
    """``(owner, size, place, shingle)``: the rarest shingles of each set in ``shingles(owner, shingle)``, if other sets have them.

    They are as many as a similar set may lack and one more, so sets that reach ``threshold`` always have one
    in common.  ``place`` counts from 0 in an order of all shingles that is the same for every set.
    """
    ordered = F.sort_array(F.collect_list(F.struct("sets", "shingle")))
    differ = F.floor(F.size("ordered") * F.lit(threshold.denominator - threshold.numerator) / F.lit(threshold.denominator) + 1e-9)
    return (
        shingles.join(shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1"), "shingle", "left")
        .groupBy(owner).agg(ordered.alias("ordered"))
        .select(owner, F.size("ordered").alias("size"),
                F.posexplode(F.slice("ordered", F.lit(1), differ.cast("int") + 1)).alias("place", "rare"))
        .where("rare.sets is not null").select(owner, "size", "place", "rare.shingle"))


def _connected_by_rare_shingles(texts: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """``(node, component)`` of the sets in ``texts(digest, text)`` that may link to another one; no link is lost."""
    sets = (with_text_columns(texts, "text", "own bigint, shingles array<bigint>", lambda x: _sets(x, size), ["digest"])
            .where("own = digest").dropDuplicates(["digest"]))  # an id may have several texts
    shingles = materialize(sets.select("digest", F.explode("shingles").alias("shingle")))
    rare = materialize(rare_shingles(shingles, "digest", threshold))
    first = rare.groupBy("shingle").agg(F.min("digest").alias("first"))
    return components(rare.join(first, "shingle").where("digest <> first")
                      .select(F.col("digest").alias("a"), F.col("first").alias("b")).distinct())


def _overlaps(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets of one list with all of the other."""
    rows = np.repeat(np.arange(len(one)), [len(x) for x in one])
    columns = np.repeat(np.arange(len(other)), [len(x) for x in other])
    left, right = np.concatenate(one), np.concatenate(other)
    shared = np.intersect1d(left, right)
    total = np.zeros((len(one), len(other)), np.float32)
    if not len(shared):
        return total
    at_left, at_right = np.searchsorted(shared, left), np.searchsorted(shared, right)
    at_left[at_left == len(shared)] = 0
    at_right[at_right == len(shared)] = 0
    in_left, in_right = shared[at_left] == left, shared[at_right] == right
    width = max(1, 8_000_000 // (len(one) + len(other)))
    for begin in range(0, len(shared), width):
        part = min(width, len(shared) - begin)
        a, b = np.zeros((len(one), part), np.float32), np.zeros((len(other), part), np.float32)
        use = in_left & (at_left >= begin) & (at_left < begin + part)
        a[rows[use], at_left[use] - begin] = 1
        use = in_right & (at_right >= begin) & (at_right < begin + part)
        b[columns[use], at_right[use] - begin] = 1
        total += a @ b.T
    return total


def links_within(sets: list[np.ndarray], threshold: Fraction) -> list[tuple[int, int]]:
    """Links that connect the sets just as all links of the given similarity would."""
    group = np.arange(len(sets))
    found: list[tuple[int, int]] = []

    def join(i: int, j: int) -> None:
        if group[i] != group[j]:
            found.append((i, j))
            group[group == group[j]] = group[i]

    sizes = np.array([len(x) for x in sets])
    high, low = threshold.numerator, threshold.denominator
    similar = lambda both, a, b: low * both >= high * (a + b - both)
    centre = int(np.argsort(sizes)[len(sizes) // 2])
    both = _overlaps([sets[centre]], sets)[0].astype(np.int64)
    away = 1 - both / (sizes + sizes[centre] - both)
    for j in np.flatnonzero(similar(both, sizes, sizes[centre])):
        join(centre, int(j))
    order = np.argsort(away, kind="stable")
    reach = float(1 - threshold) + 1e-9
    step = 128
    for begin in range(0, len(order), step):
        rows = order[begin: begin + step]
        end = int(np.searchsorted(away[order], away[rows[-1]] + reach, "right"))
        for at in range(begin, end, step):
            columns = order[at: min(at + step, end)]
            if len(set(group[rows]) | set(group[columns])) == 1:
                continue
            both = _overlaps([sets[i] for i in rows], [sets[j] for j in columns]).astype(np.int64)
            for i, j in np.argwhere(similar(both, sizes[rows][:, None], sizes[columns][None, :])):
                join(int(rows[i]), int(columns[j]))
    return found


def _compare(batches: Iterator[pa.RecordBatch], size: int, threshold: Fraction) -> Iterator[pa.RecordBatch]:
    """Links between the sets of each unit.  The rows of a unit arrive one after another."""
    names, sets, current = [], [], None

    def links() -> pa.RecordBatch:
        distinct = dict(zip(names, sets))
        ids = np.array(list(distinct), np.int64)
        pairs = np.array(links_within(list(distinct.values()), threshold) if len(ids) > 1 else [], np.int64)
        a, b = pairs.reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    for batch in batches:
        units, digests = batch["unit"].to_pylist(), batch["digest"].to_numpy()
        for first, last, data, offsets in text_slices(batch["text"]):
            hashes, bounds = shingle_sets(find_words(data, offsets, SPACED_WORDS), size)
            real = _digests(hashes, bounds)
            for i in range(first, last):
                if units[i] != current:
                    if len(names) > 1:
                        yield links()
                    names, sets, current = [], [], units[i]
                if real[i - first] == digests[i]:
                    names.append(int(digests[i]))
                    sets.append(hashes[bounds[i - first]: bounds[i - first + 1]].copy())
    if len(names) > 1:
        yield links()


def similar_groups(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", size: int = 3,
                   threshold: float = 0.9) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: each document's group of near copies.

    ``n_shingles`` counts the distinct ``size``-word shingles of the whole text; words
    are split at ASCII white space and A-Z is lower-cased.  ``component_id`` is the
    smallest id that links lead to, the document's own if it has none.  Fewer words than
    ``size`` are one shingle; null and wordless texts have none and link to nothing.
    Repeated rows each get a row; rows with a null id take part in links and get the
    group's smallest id, if it has one.  Other columns of ``docs`` are not looked at.
    """
    limit = Fraction(threshold).limit_denominator(10_000)
    blocks = Blocks(limit)
    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    described = materialize(with_text_columns(
        rows, "text", "n_shingles bigint, digest bigint, keys array<bigint>",
        lambda texts: _describe(texts, size, blocks), keep=["doc"]))

    # Sets that share a list with a smaller one at ``needed`` positions are candidates.
    lists = described.select("digest", "n_shingles", F.explode("keys").alias("key"))
    shared = materialize(lists.groupBy("key").agg(F.min("digest").alias("first"), F.max("digest").alias("last"))
                         .where("first < last").select("key", "first"))
    needed = F.when(F.col("n") < 6 * LISTS, 1).otherwise(2)
    near = (lists.join(shared, "key").where("digest <> first")
            .groupBy("digest", "first").agg(F.count_distinct("key").alias("common"), F.max("n_shingles").alias("n"))
            .where(F.col("common") >= needed))
    groups = components(near.select(F.col("digest").alias("a"), F.col("first").alias("b")))

    # One text for each candidate set goes to the tasks that compare its group, block by block.
    holders = materialize(described.where("digest <> 0").groupBy("digest").agg(F.min("doc").alias("doc")))
    with_text = lambda sets: (sets.join(holders, "digest").join(rows.withColumnRenamed("doc", "id"), F.expr("doc <=> id"))
                              .drop("doc", "id"))
    large = materialize(groups.groupBy("component").agg(F.count(F.lit(1)).alias("sets")).where(F.col("sets") > UNIT))
    if not large.isEmpty():
        crowded = groups.join(large, "component", "left_semi").select(F.col("node").alias("digest"))
        groups = materialize(groups.join(large, "component", "left_anti").select("node", "component").unionByName(
            _connected_by_rare_shingles(with_text(crowded), size, limit).select("node", "component")))
    sizes = materialize(groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / UNIT).alias("parts")))
    members = (groups.join(sizes, "component")
               .withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
               .select(F.col("node").alias("digest"),
                       F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("unit")))
    texts = with_text(members).select("unit", "digest", "text").repartition("unit").sortWithinPartitions("unit")
    links = texts.mapInArrow(lambda batches: _compare(batches, size, limit), "a bigint, b bigint")
    linked = components(links)

    least = materialize(linked.join(holders, F.col("node") == F.col("digest"))
                        .groupBy("component").agg(F.min("doc").alias("least")))
    named = linked.join(least, "component").select(F.col("node").alias("digest"), "least")
    label = materialize(holders.join(named, "digest", "left").select("digest", F.coalesce("least", "doc").alias("least")))
    return described.join(label, "digest", "left").select(
        F.col("doc").alias(doc_id), "n_shingles",
        F.when(F.col("digest") == 0, F.col("doc")).otherwise(F.col("least")).alias("component_id"))
