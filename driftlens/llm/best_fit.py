"""Pack tokenized documents into as few training windows as best fit finds, without cutting those that fit.

Best fit only looks at lengths, and there are no more lengths than tokens in a window.  So the
plan is made from a histogram: longest first, all pieces of a length go together to the windows
with the least room that still holds them.  Its size depends on the window and not on the table.
The plan gives each length a numbered list of slots, and the pieces take them by joining on
their rank within their length.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftlens.llm.arrow_columns import ship_package
from driftlens.llm.chunk_ids import spaced_coder
from driftlens.llm.text_arrays import text_slices
from driftlens.sources.scratch import materialize

SLOTS = "length bigint, first bigint, slots bigint, per_window bigint, window bigint, place bigint"


def plan_windows(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Slots for ``counts[length]`` pieces of each length, as rows of ``SLOTS``.

    A row covers ``slots`` pieces of one length from rank ``first`` on: ``per_window`` of them in
    each window from ``window`` on, the first of these at offset ``place``.
    """
    rooms: dict[int, list[tuple[tuple, int]]] = {}  # free tokens: contents of such windows, and how many there are
    free: list[int] = []  # the keys of rooms, ascending

    def put(room: int, contents: tuple, windows: int) -> None:
        if windows:
            if room not in rooms:
                rooms[room] = []
                bisect.insort(free, room)
            rooms[room].append((contents, windows))

    for length, left in sorted(counts.items(), reverse=True):
        while left:
            at = bisect.bisect_left(free, length)
            if at < len(free):
                room = free[at]
                contents, windows = rooms[room].pop()
                if not rooms[room]:
                    del rooms[room], free[at]
            else:
                room, contents, windows = capacity, (), -(-left // (capacity // length))
            each = room // length
            full = min(windows, left // each)
            put(room - each * length, (*contents, (length, each)), full)
            left -= full * each
            windows -= full
            if left and windows:
                put(room - left * length, (*contents, (length, left)), 1)
                left, windows = 0, windows - 1
            put(room, contents, windows)
    slots, taken, window = [], dict.fromkeys(counts, 0), 0
    for contents, windows in (x for room in free for x in rooms[room]):
        place = 0
        for length, each in contents:
            slots.append((length, taken[length], each * windows, each, window, place))
            taken[length] += each * windows
            place += each * length
        window += windows
    return slots


def _cut(batches: Iterator[pa.RecordBatch], definition: str, capacity: int, end_id: int,
         names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column(1)):
            ids, bounds = spaced_coder(definition).encode(data, offsets)
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            sizes = np.diff(bounds) + 1
            pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(last - first), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(sizes[doc] - start, capacity)
            ends = np.append(0, np.cumsum(length)).astype(np.int32) * 4
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, last - first).take(pa.array(doc)), pa.array(piece, pa.int32()),
                pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids)])], names)


def cut_documents(docs: DataFrame, tokenizer: str, *, doc_id: str = "doc_id", text: str = "text",
                  capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The token ids of each document and ``end_id``, in pieces of ``capacity`` tokens of which the last may be shorter.

    ``tokenizer`` is the text of a tokenizer's JSON file; it must drop white space.  A piece has
    the columns ``doc_id``; ``piece``, its number from 0; ``start``, the document's ids before it;
    ``length``; and ``ids``, as little-endian unsigned 32-bit integers.  A null or empty text is
    ``end_id`` alone.  Other columns of ``docs`` are not looked at, and repeated rows are
    documents of their own.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kind = docs.schema[doc_id].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids"]
    return docs.select(F.col(f"`{doc_id}`"), F.col(f"`{text}`")).mapInArrow(
        lambda batches: _cut(batches, shared.value, capacity, end_id, names),
        f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def _rank(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Append the task's number and each row's rank among those of its length in the task."""
    task = TaskContext.get().partitionId()
    seen = np.zeros(0, np.int64)
    for batch in batches:
        length = batch.column(batch.schema.get_field_index("length")).to_numpy()
        order = np.argsort(length, kind="stable")
        counts = np.bincount(length, minlength=len(seen))
        seen = np.pad(seen, (0, len(counts) - len(seen)))
        rank = np.empty(len(length), np.int64)
        rank[order] = np.arange(len(length)) - (np.cumsum(counts) - counts - seen)[length[order]]
        seen += counts
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(rank), task), pa.int32()), pa.array(rank)], names)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id``, the window of each, and ``offset``, its place there, without gaps from 0.

    ``length`` must be a whole number from 1 to ``capacity``.  Pieces of equal length are
    interchangeable, so which of them shares a window with which others follows the order in
    which they are read.  Columns that have the names of added ones are replaced.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    kept = pieces.select(*[F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset", "_task", "_rank")],
                         ).withColumn("length", F.col("length").cast("bigint"))
    schema = kept.limit(0).select("*", F.lit(0).alias("_task"), F.lit(0).cast("bigint").alias("_rank")).schema
    ranked = materialize(kept.mapInArrow(lambda batches: _rank(batches, schema.names), schema))
    counts = ranked.groupBy("_task", "length").count()
    lengths = counts.groupBy("length").sum("count").collect()  # at most one row for each length of a window
    if any(not 1 <= n <= capacity for n, _ in lengths):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    slots = spark.createDataFrame(plan_windows(dict(map(tuple, lengths)), capacity), SLOTS)
    # A task's pieces of one length have consecutive ranks in the table, so they mostly lie in one row of the plan.
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    taken = (counts.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).join(slots, "length")
             .where("before < first + slots and first < before + count")
             .select("_task", "length", "per_window", "window", "place", (F.col("first") - F.col("before")).alias("low"), "slots"))
    at = F.col("_rank") - F.col("low")
    return (ranked.join(taken, ["_task", "length"]).where((at >= 0) & (at < F.col("slots")))
            .select(*[ranked[f"`{c}`"] for c in kept.columns],
                    (F.col("window") + F.floor(at / F.col("per_window"))).alias("sequence_id"),
                    (F.col("place") + F.col("length") * (at % F.col("per_window"))).alias("offset")))


def pack_documents(docs: DataFrame, tokenizer: str, *, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """All documents as token ids in windows: the pieces of ``cut_documents`` with the columns of ``pack_pieces``."""
    return pack_pieces(cut_documents(docs, tokenizer, doc_id=doc_id, text=text, capacity=capacity, end_id=end_id), capacity)
