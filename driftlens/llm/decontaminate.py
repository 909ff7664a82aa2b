"""Find benchmark passages in documents by winnowing.

Every run of ``window`` consecutive words of a benchmark item is a passage that no
training document may hold.  Comparing all runs of all documents would be wasteful, so
documents and items are fingerprinted: of the hashes of all ``gram``-word runs, the
smallest of each ``window - gram + 1`` neighbours is kept.  Two texts that share a
passage choose the same fingerprint inside it, so no shared passage is missed.  Where a
document meets a fingerprint of an item, the hit is extended to the passages around it
and these are compared.

The benchmark is a stated query set.  It is read in blocks of bounded size, and all
documents pass each block, so documents are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlens.llm.arrow_columns import with_text_columns
from driftlens.llm.text_arrays import ALNUM_WORDS, Words, find_words, run_hashes, text_slices
from driftlens.sources.scratch import materialize

BLOCK_BYTES = 64_000_000
"""Benchmark text that is held in memory at a time."""


@dataclass
class Passages:
    """Passages of one length: sorted hashes, the items of each, and fingerprints to find them by."""

    size: int
    gram: int
    hashes: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    fingerprints: np.ndarray


def _fingerprint_positions(words: Words, size: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the runs kept by winnowing; of equal smallest ones, the last."""
    hashes, text = words.hashes, words.text_of_word()
    if len(hashes) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = run_hashes(hashes, np.arange(len(hashes) - gram + 1), gram)
    n = len(hashes) - size + 1
    least, place = grams[:n].copy(), np.arange(n)
    for shift in range(1, size - gram + 1):
        other = grams[shift: shift + n]
        smaller = other <= least
        least[smaller] = other[smaller]
        place[smaller] = np.flatnonzero(smaller) + shift
    place = np.unique(place[text[:n] == text[size - 1:]])
    return place, grams[place]


def _member(values: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in ``ordered``, and where."""
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[at] == values, at


def index_passages(texts: pa.Array, item_ranks: np.ndarray, window: int, gram: int) -> list[Passages]:
    """Passages of the given items.  An item with fewer words than ``window`` is one passage."""
    found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
    for first, _, data, offsets in text_slices(texts):
        words = find_words(data, offsets, ALNUM_WORDS)
        lengths, text = np.diff(words.bounds), words.text_of_word()
        for size in np.unique(np.minimum(lengths, window)):
            if size == 0:
                continue
            starts = np.arange(len(words.hashes) - size + 1)
            fits = text[starts] == text[starts + size - 1]
            starts = starts[fits & ((lengths[text[starts]] == size) | (size == window))]
            prints = _fingerprint_positions(words, int(size), gram if size == window else int(size))[1]
            found.setdefault(int(size), []).append(
                (run_hashes(words.hashes, starts, int(size)), item_ranks[first + text[starts]], prints))
    out = []
    for size, parts in found.items():
        hashes, items, prints = (np.concatenate(x) for x in zip(*parts))
        pairs = np.unique(np.rec.fromarrays([hashes, items], names="passage,owner"))
        distinct, begins = np.unique(pairs["passage"], return_index=True)
        out.append(Passages(size, gram if size == window else size, distinct, np.append(begins, len(pairs)),
                            pairs["owner"].copy(), np.unique(prints)))
    return out


def _passages_in(words: Words, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the passages that occur in the texts, and which ones they are."""
    place, prints = _fingerprint_positions(words, passages.size, passages.gram)
    place = place[_member(prints, passages.fingerprints)[0]]
    if not len(place):
        return place, place
    text = words.text_of_word()
    reach = np.arange(passages.size - passages.gram + 1)
    starts = np.unique(place[:, None] - reach)
    starts = starts[(starts >= 0) & (starts + passages.size <= len(text))]
    starts = starts[text[starts] == text[starts + passages.size - 1]]
    hit, at = _member(run_hashes(words.hashes, starts, passages.size), passages.hashes)
    return starts[hit], at[hit]


def _scan(texts: pa.Array, index: list[Passages], names: np.ndarray) -> list[pa.Array]:
    n_words, span_counts, spans, item_counts, items = [], [], [], [], []
    for first, last, data, offsets in text_slices(texts):
        words = find_words(data, offsets, ALNUM_WORDS)
        text, n = words.text_of_word(), last - first
        edges = np.zeros(len(text) + 1, np.int64)
        owners: list[np.ndarray] = []
        for passages in index:
            starts, which = _passages_in(words, passages)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + passages.size, -1)
            counts = passages.item_bounds[which + 1] - passages.item_bounds[which]
            at = np.repeat(passages.item_bounds[which] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            owners.append(np.stack([np.repeat(text[starts], counts), passages.items[at]], 1))
        hit = np.cumsum(edges)[:-1] > 0
        border = np.zeros(len(hit), bool)
        border[words.bounds[:-1][words.bounds[:-1] < len(hit)]] = True
        begins = np.flatnonzero(hit & (border | ~np.append(False, hit[:-1])))
        ends = np.flatnonzero(hit & np.append(border[1:] | ~hit[1:], True)) + 1
        base = words.bounds[text[begins]]
        spans.append(np.stack([begins - base, ends - base], 1))
        span_counts.append(np.bincount(text[begins], minlength=n))
        pairs = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *owners]), axis=0)
        items.append(pairs[:, 1])
        item_counts.append(np.bincount(pairs[:, 0], minlength=n))
        n_words.append(np.diff(words.bounds))
    flat = np.concatenate(spans)
    bounds = lambda counts: pa.array(np.append(0, np.cumsum(np.concatenate(counts))), pa.int32())
    pieces = pa.StructArray.from_arrays([pa.array(flat[:, 0], pa.int64()), pa.array(flat[:, 1], pa.int64())],
                                        ["first_word", "end_word"])
    return [pa.array(np.concatenate(n_words), pa.int64()), pa.ListArray.from_arrays(bounds(span_counts), pieces),
            pa.ListArray.from_arrays(bounds(item_counts), pa.array(names[np.concatenate(items)], pa.string()))]


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id",
                      item_text: str = "text", window: int = 10, gram: int = 5, keep: list[str] | None = None,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the places where they repeat the benchmark.

    Adds ``n_words``; ``hit_spans``, the word ranges (end exclusive) covered by passages
    of the benchmark, ascending and apart; and ``hit_items``, the ids of the items these
    passages belong to, ascending as strings.  Ids that are equal as strings are one
    item, a null id is ``''``.  Null and wordless texts have no words and no hits, on
    either side; repeated rows each get their own result.  ``keep`` names the columns of
    ``docs`` to return (default: all); a column named like an added one is replaced.
    """
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("id"),
                             F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    added = "n_words bigint, hit_spans array<struct<first_word: bigint, end_word: bigint>>, hit_items array<string>"
    result = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        names, ranks = np.unique(np.array(part["id"].to_pylist(), dtype=object).astype(str), return_inverse=True)
        index = index_passages(part["text"].combine_chunks(), ranks, window, gram)
        shared = docs.sparkSession.sparkContext.broadcast((index, names.astype(object)))
        compute = lambda texts, shared=shared: _scan(texts, *shared.value)
        if result is None:
            kept = list(dict.fromkeys([*(docs.columns if keep is None else keep), *([text] if blocks > 1 else [])]))
            result = with_text_columns(docs, text, added, compute, kept)
        else:
            seen = result.withColumnsRenamed({"hit_spans": "_spans", "hit_items": "_items"})
            result = (with_text_columns(seen, text, added, compute)
                      .withColumn("hit_spans", _merged_spans(F.concat("_spans", "hit_spans")))
                      .withColumn("hit_items", F.array_sort(F.array_union("_items", "hit_items")))
                      .drop("_spans", "_items"))
        if blocks > 1:
            result = materialize(result)
    return result if keep is None or text in keep else result.drop(text)


def _merged_spans(spans):
    """Overlapping and touching ranges joined, ascending."""
    step = lambda done, x: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end_word"] >= x["first_word"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["first_word"].alias("first_word"),
            F.greatest(F.element_at(done, -1)["end_word"], x["end_word"]).alias("end_word")))),
    ).otherwise(F.concat(done, F.array(x)))
    empty = F.array().cast("array<struct<first_word: bigint, end_word: bigint>>")
    return F.aggregate(F.array_sort(spans), empty, step)


def hit_words():
    """How many words of a document lie in ``hit_spans``."""
    return F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, x: n + x["end_word"] - x["first_word"])
