"""Fingerprint documents by what follows their common words.

Common words (articles, pronouns, prepositions) are spread over natural text but rare in
menus and listings.  Each one is an anchor; with the next content words it forms a spot
signature.  The set of a text's signatures is its fingerprint: an edit changes only the
signatures around it.  Two fingerprints are compared by the Jaccard similarity of the sets,
whose sizes bound it from above, so pairs of very different length need no comparison.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlens.llm.arrow_columns import ship_package
from driftlens.llm.text_arrays import ALNUM_WORDS, find_words, mix, text_slices

ANCHORS = (
    "the a an and of to in is was are be this that it for on with as by at from "
    "der die das den dem ein eine und ist war zu mit auf für von im nicht sich auch "
    "le la les un une des du et est dans pour que qui par sur pas au en "
    "el los las una de y es por con para del se al como").split()
CHAIN = 2
"""Content words after an anchor."""
BUCKET_ROWS = 2_000
MAX_BUCKETS = 10_000
"""Ranges of documents; the first document of each is looked up in a table of this size."""


def _anchor_hashes() -> np.ndarray:
    _, _, data, offsets = next(text_slices(pa.array([" ".join(ANCHORS)])))
    return np.unique(find_words(data, offsets, ALNUM_WORDS).hashes)


def signatures(texts: pa.Array) -> list[np.ndarray]:
    """The distinct 32-bit spot signatures of each text, ascending.

    The last chains of a text may be shorter.  A text with words but without an anchor
    that content follows has one signature of all its words; a wordless one has none.
    """
    anchors, out = _anchor_hashes(), []
    for first, last, data, offsets in text_slices(texts):
        words = find_words(data, offsets, ALNUM_WORDS)
        hashes, text = words.hashes, words.text_of_word()
        at = np.minimum(np.searchsorted(anchors, hashes), len(anchors) - 1)
        common = anchors[at] == hashes
        spots, content = np.flatnonzero(common), np.flatnonzero(~common)
        after = np.searchsorted(content, spots)
        value, full = hashes[spots].copy(), np.zeros(len(spots), bool)
        for step in range(CHAIN):
            place = after + step
            exists = place < len(content)
            word = content[np.where(exists, place, 0)] if len(content) else np.zeros(len(spots), np.int64)
            exists &= text[word] == text[spots] if len(text) else exists
            value = mix(value + np.where(exists, hashes[word] if len(hashes) else 0, np.uint64(step + 1)))
            full |= exists
        short, owner = (value[full] >> np.uint64(32)).astype(np.uint32), text[spots[full]]
        bounds = np.searchsorted(owner, np.arange(last - first + 1))
        for i in range(last - first):
            own = np.unique(short[bounds[i]: bounds[i + 1]])
            a, b = words.bounds[i], words.bounds[i + 1]
            if not len(own) and b > a:
                order = mix(np.arange(b - a, dtype=np.uint64) + np.uint64(1))
                own = np.array([mix(np.array([np.sum(hashes[a:b] * (order | np.uint64(1)))]))[0] >> np.uint64(32)], np.uint32)
            out.append(own)
    return out


def likeness(one: np.ndarray, other: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard similarity of two fingerprints, or 0 where it cannot reach ``at_least``.  Two empty ones are alike."""
    small, large = sorted((len(one), len(other)))
    if large == 0:
        return 1.0
    if small < at_least * large:
        return 0.0
    both = len(np.intersect1d(one, other, assume_unique=True))
    found = both / (small + large - both)
    return found if found >= at_least else 0.0


def encode(fingerprint: np.ndarray) -> str:
    """A fingerprint as text: base64 of its little-endian 32-bit signatures."""
    return base64.b64encode(fingerprint.astype("<u4").tobytes()).decode()


def _with_next(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the next one of its bucket.  Rows arrive by bucket, in order."""
    held: tuple | None = None
    kind = None

    def compare(pairs: list[tuple]) -> pa.RecordBatch:
        ids, own, following = zip(*pairs)
        edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(own, following)]
        found = signatures(pa.array([*own, *edited, *following], pa.large_string()))
        n = len(own)
        prints, changed, later = found[:n], found[n: 2 * n], found[2 * n:]
        return pa.RecordBatch.from_arrays([
            pa.array(ids, kind), pa.array([len(t) for t in own], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            pa.array(map(encode, prints), pa.string()), pa.array(map(encode, changed), pa.string()),
            pa.array(map(likeness, prints, changed), pa.float64()),
            pa.array(map(likeness, prints, later), pa.float64())], names)

    for batch in batches:
        kind = batch.schema.field(2).type
        pairs, size = [], 0
        for row in zip(*(c.to_pylist() for c in batch.columns)):  # bucket, guest, id, text
            if held and held[0] == row[0] and not held[1]:
                pairs.append((held[2], held[3], row[3]))
                size += len(held[3])
            held = row
            if size > 2_000_000:
                yield compare(pairs)
                pairs, size = [], 0
        if pairs:
            yield compare(pairs)


def compare_neighbours(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each document, a half-replaced edit of it, and compare it with both that and the next document.

    The next document is the one with the next higher ``doc_id`` (after the last: the
    first), and the edit replaces the last half of the code points by the first as many of
    the next document.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  Null texts are empty.  Rows
    with equal ids follow each other in the order of their texts; rows with a null id come
    first.  Other columns of ``docs`` are not looked at.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.coalesce(F.col(doc_id).cast("double"), F.lit(-1e308)).alias("order"))
    wanted = min(MAX_BUCKETS, rows.count() // BUCKET_ROWS + 1)
    cuts = rows.approxQuantile("order", [i / wanted for i in range(1, wanted)], 0.2 / wanted) if wanted > 1 else []
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) > 2:
        rows = Bucketizer(splits=splits, inputCol="order", outputCol="bucket").transform(rows)
    else:
        rows = rows.withColumn("bucket", F.lit(0.0))
    # The first document of each range is a guest at the end of the range before.
    heads = [(r.bucket, r.head) for r in rows.groupBy("bucket").agg(F.min(F.struct("order", "id", "text")["order"])
                                                                    .alias("head")).orderBy("bucket").collect()]
    visits = [(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)]
    guests = spark.createDataFrame(visits, "order double, host double")
    seats = F.array(F.struct(F.col("bucket"), F.lit(False).alias("guest")),
                    F.struct(F.col("host").alias("bucket"), F.lit(True).alias("guest")))
    placed = (rows.join(F.broadcast(guests), "order", "left")
              .select("id", "text", F.explode(F.filter(seats, lambda s: s["bucket"].isNotNull())).alias("seat"))
              .select("seat.bucket", "seat.guest", "id", "text"))
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = (f"{doc_id} {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    names = [part.split()[0] for part in schema.split(", ")]
    return (placed.repartition("bucket").sortWithinPartitions("bucket", "guest", "id", "text")
            .mapInArrow(lambda batches: _with_next(batches, names), schema))
