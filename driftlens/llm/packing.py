"""Pack tokenized documents into training windows of equal capacity.

Documents are cut into full windows; what remains of each is distributed by multiway
Karmarkar-Karp differencing.  Each remainder starts as a partial partition: windows of
which one holds it and the others are empty.  Again and again the two partial partitions
with the largest imbalance are merged so that the fullest windows of one meet the emptiest
of the other, until one partition into near-equal windows is left.  If one of its windows
is over capacity, the count of windows rises and the remainders are distributed anew.

Each task packs the documents that it reads, group after group, so memory is bounded and no
document is moved; only the last window or two of a task can be far from full.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlens.llm.arrow_columns import ship_package
from driftlens.llm.token_ids import coder

GROUP_WINDOWS = 32
"""Windows that remainders are distributed over at a time."""
SLACK = 64
"""One in so many ids of these windows stays free, which lets differencing succeed at once."""


def difference(sizes: np.ndarray, windows: int) -> list[list[int]]:
    """Indexes of ``sizes`` in ``windows`` near-equal bins, by multiway differencing."""
    after = np.full(len(sizes), -1)
    heap: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]] = []
    for i, size in enumerate(sizes.tolist()):
        load, head = np.zeros(windows, np.int64), np.full(windows, -1)
        load[-1], head[-1] = size, i
        heap.append((-size, i, load, head, head.copy()))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, rank, load, head, tail = heapq.heappop(heap)
        _, _, other, first, last = heapq.heappop(heap)
        other, first, last = other[::-1], first[::-1], last[::-1]  # loads ascend, so full meets empty
        both = (head >= 0) & (first >= 0)
        after[tail[both]] = first[both]
        head, tail, load = np.where(head >= 0, head, first), np.where(first >= 0, last, tail), load + other
        order = np.argsort(load, kind="stable")
        load = load[order] - load[order[0]]
        heapq.heappush(heap, (-int(load[-1]), rank, load, head[order], tail[order]))
    bins = []
    for i in heap[0][3].tolist() if heap else []:
        bins.append([])
        while i >= 0:
            bins[-1].append(i)
            i = int(after[i])
    return bins


def near_equal_windows(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """As few windows as differencing can fill without exceeding ``capacity``."""
    windows = -(-int(sizes.sum()) // capacity)
    while True:
        bins = difference(sizes, windows)
        if all(sizes[b].sum() <= capacity for b in bins):
            return [b for b in bins if b]
        windows += 1


def _pack(batches: Iterator[pa.RecordBatch], definition: str, capacity: int, end_id: int,
          names: list[str]) -> Iterator[pa.RecordBatch]:
    next_id = TaskContext.get().partitionId() << 40
    waiting: list[tuple] = []  # document, start, ids, tokens of the document
    total = 0

    def batch_of(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        docs, starts, ids, tokens, sequence, offsets = zip(*rows)
        return pa.RecordBatch.from_arrays([
            pa.array(docs, kind), pa.array(starts, pa.int64()), pa.array([len(x) for x in ids], pa.int64()),
            pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(tokens, pa.int64()),
            pa.array(sequence, pa.int64()), pa.array(offsets, pa.int64())], names)

    def distribute() -> list[tuple]:
        nonlocal next_id, waiting, total
        rows = []
        for members in near_equal_windows(np.array([len(x[2]) for x in waiting]), capacity):
            offset = 0
            for i in members:
                rows.append((*waiting[i], next_id, offset))
                offset += len(waiting[i][2])
            next_id += 1
        waiting, total = [], 0
        return rows

    goal = GROUP_WINDOWS * (capacity - -(-capacity // SLACK)) or 1
    kind = None
    for batch in batches:
        kind = batch.schema.field(0).type
        ids, bounds = coder(definition).encode(batch.column(1))
        ids, rows = ids.astype("<u4"), []
        for doc, a, b in zip(batch.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
            own = np.append(ids[a:b], np.array([end_id], "<u4"))
            start = 0
            while len(own) - start >= capacity:
                rows.append((doc, start, own[start: start + capacity], len(own), next_id, 0))
                next_id += 1
                start += capacity
            while start < len(own):  # pieces of up to a quarter leave differencing room to balance
                piece = own[start: start + min(max(1, capacity // 4), goal - total)]
                waiting.append((doc, start, piece, len(own)))
                total += len(piece)
                start += len(piece)
                if total == goal:
                    rows += distribute()
            if len(rows) >= 5000:
                yield batch_of(rows, kind)
                rows = []
        if rows:
            yield batch_of(rows, kind)
    if waiting:
        yield batch_of(distribute(), kind)


def pack_documents(docs: DataFrame, tokenizer: str, *, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of a document in a window of at most ``capacity`` tokens.

    ``tokenizer`` is the text of a tokenizer's JSON file.  A document is its token ids and
    ``end_id``, so a null or empty text is that one id.  A piece has the columns ``doc_id``;
    ``start``, the document's ids before it; ``length``; ``ids``, as little-endian unsigned
    32-bit integers; ``doc_tokens``, the document's ids in all; ``sequence_id``, its window;
    and ``offset``, its place there, without gaps from 0.  Pieces of one document carry its
    id, so documents with equal or null ids cannot be told apart later, but all are packed.
    Other columns of ``docs`` are not looked at.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer)
    kind = docs.schema[doc_id].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(
        lambda batches: _pack(batches, shared.value, capacity, end_id, names),
        f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
