"""Align the tokens that two tokenizers give to the same texts.

Tokens of both sides cover the same bytes.  Each token start finds the token of the other side
that covers it, by an as-of merge within the document; both directions together are all pairs of
tokens that overlap.  Where the two tokens of a pair end together, the text is cut into groups,
so that a group holds the fewest tokens of both sides that stand for the same bytes.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlens.llm.arrow_columns import with_text_columns
from driftlens.llm.chunk_ids import PieceCoder, piece_coder
from driftlens.llm.text_arrays import text_slices
from driftlens.llm.token_ids import TokenCoder

PART_BYTES = 250_000
ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, groups string, links array<bigint>"


class _Sides:
    """Both tokenizers and the bytes of their tokens."""

    def __init__(self, tokenizer: str, model: bytes):
        self.a = TokenCoder(tokenizer)
        self.a.tokenizer.encode_special_tokens, self.a.special = True, []  # their strings are ordinary text
        self.b = piece_coder(model)
        n = self.a.tokenizer.get_vocab_size()
        self.a_bytes = pa.array([self.a.merger.decode_single_token_bytes(i) if i < len(self.a.sizes) else b"" for i in range(n)])
        self.b_bytes = pa.array(_piece_bytes(self.b))
        ends = lambda size, last: [f"{i}{mark}" for i in range(size) for mark in (",", last)]
        self.names = pa.array(ends(n, "|") + ends(len(self.b_bytes), ";"))
        self.b_names = 2 * n


def _piece_bytes(coder: PieceCoder) -> list[bytes]:
    model = coder.model
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


@functools.lru_cache(maxsize=1)
def _sides(tokenizer: str, model: bytes) -> _Sides:
    return _Sides(tokenizer, model)


def _same_bytes(ids: np.ndarray, bounds: np.ndarray, table: pa.Array, data: memoryview, offsets: np.ndarray) -> np.ndarray:
    """For each text, whether the bytes of its tokens are those of the text."""
    joined = table.take(pa.array(ids))
    ends = np.frombuffer(joined.buffers()[1], np.int32)[bounds].tolist()
    body = memoryview(joined.buffers()[2] or b"").cast("B")
    texts = offsets.tolist()
    return np.array([body[a:b] == data[c:d] for a, b, c, d in zip(ends, ends[1:], texts, texts[1:])], bool)


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Pairs ``(row_a, row_b)`` of tokens that share bytes, with ``end_a`` and ``end_b``.

    Both frames have ``doc``, ``start``, ``end`` and ``row`` and ascend by ``start``.
    """
    covers = lambda x, y, names: pd.merge_asof(x, y, on="start", by="doc", suffixes=names)
    forward = covers(a, b.assign(begin=b["start"]), ("_a", "_b"))
    backward = covers(b, a.assign(begin=a["start"]), ("_b", "_a"))
    both = [forward, backward[backward["begin"] < backward["start"]]]  # equal starts are in both directions
    return pd.concat(both)[["row_a", "row_b", "end_a", "end_b"]]


def _align(texts: pa.Array, tokenizer: str, model: bytes) -> list[pa.Array]:
    sides = _sides(tokenizer, model)
    usable = pc.fill_null(pc.and_(pc.not_equal(texts, ""), pc.invert(pc.match_substring(texts, "▁"))), False)
    spaced = pc.if_else(usable, pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), ""), "")
    found = [_align_slice(spaced.slice(first, last - first), data, offsets, sides)
             for first, last, data, offsets in text_slices(spaced)]
    return [pa.concat_arrays(column) for column in zip(*found)]


def _align_slice(texts: pa.Array, data: np.ndarray, offsets: np.ndarray, sides: _Sides) -> list[pa.Array]:
    n, raw = len(texts), memoryview(np.ascontiguousarray(data))
    a_ids, a_bounds = sides.a.encode(texts)
    b_ids, b_bounds = sides.b.encode(data, offsets)
    good = (_same_bytes(a_ids, a_bounds, sides.a_bytes, raw, offsets)
            & _same_bytes(b_ids, b_bounds, sides.b_bytes, raw, offsets))

    def tokens(ids: np.ndarray, bounds: np.ndarray, table: pa.Array) -> tuple[np.ndarray, np.ndarray, pd.DataFrame]:
        doc = np.repeat(np.arange(n), np.diff(bounds))
        ids, doc = ids[good[doc]], doc[good[doc]]
        size = pc.binary_length(table).to_numpy()[ids]
        end = np.cumsum(size)
        return ids.astype(np.int64), doc, pd.DataFrame({"doc": doc, "start": end - size, "end": end, "row": np.arange(len(ids))})

    a_ids, a_doc, a = tokens(a_ids, a_bounds, sides.a_bytes)
    b_ids, b_doc, b = tokens(b_ids, b_bounds, sides.b_bytes)
    pairs = overlaps(a, b)
    links = pairs[pairs["end_a"] == pairs["end_b"]].sort_values("end_a")
    link_a, link_b, cuts = (links[c].to_numpy() for c in ("row_a", "row_b", "end_a"))
    n_groups = np.bincount(a_doc[link_a], minlength=n)

    # Write each group's tokens of side a, then those of side b: a token moves behind those of the other side before it.
    a_group, b_group = (np.searchsorted(cuts, x["end"].to_numpy()) for x in (a, b))
    order = np.empty(len(a_ids) + len(b_ids), np.int64)
    a_last, b_last = (np.bincount(rows, minlength=size) for rows, size in ((link_a, len(a_ids)), (link_b, len(b_ids))))
    order[np.arange(len(a_ids)) + np.searchsorted(b_group, a_group)] = 2 * a_ids + a_last
    order[np.arange(len(b_ids)) + np.searchsorted(a_group, b_group, "right")] = sides.b_names + 2 * b_ids + b_last
    n_a, n_b = np.bincount(a_doc, minlength=n), np.bincount(b_doc, minlength=n)
    written = sides.names.take(pa.array(order))
    ends = np.frombuffer(written.buffers()[1], np.int32)[np.append(0, np.cumsum(n_a + n_b))].tolist()
    body = bytes(written.buffers()[2] or b"")
    groups = [body[x: max(x, y - 1)].decode() for x, y in zip(ends, ends[1:])]
    linked = pa.array(a_ids[link_a] << 32 | b_ids[link_b])
    return [*(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups)), pa.array(groups, pa.string()),
            pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_groups)), pa.int32()), linked)]


def align_tokens(docs: DataFrame, tokenizer: str, model: bytes, *, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the tokens of each text by a byte-level tokenizer (a) and a piece tokenizer (b), aligned.

    ``tokenizer`` is the text of the first one's JSON file and ``model`` the second one's file.
    The second one puts a blank before a text, so the first one gets the text with a blank too.
    Strings of special tokens are ordinary text.  ``n_a`` and ``n_b`` count tokens and
    ``n_groups`` groups.  ``groups`` holds their ids, as in ``7,8|9;10|11,12``: groups are
    separated by semicolons, the two sides by a bar.  ``links`` has the two tokens that end each
    group, as the id of side a times 2**32 plus that of side b.

    A text that is null or empty, or whose tokens do not give back its bytes, has no tokens:
    counts of 0, an empty string and no links.  Rows that repeat are aligned each for itself.
    ``keep`` names the columns of ``docs`` to return (default: all); those that have the name
    of an added one are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, model))
    return with_text_columns(docs, text, ALIGNED, lambda texts: _align(texts, *shared.value), keep, PART_BYTES)


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned``, the stored result of ``align_tokens``, with how usual its links are in all texts.

    A pair of ids counts as often as links join it.  ``n_best`` is how many links of a row have a
    pair that no other pair with the same id of side b exceeds, and ``count_sum`` adds up the
    counts of its links.  ``links`` is left out.

    Of two tokens that end together, one's bytes end the other's.  So there are at most as many
    pairs as both vocabularies have characters, whatever the size of the table, and they are
    sent to all tasks.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").count().toPandas().astype(np.int64).sort_values("link")
    best = counts["count"] == counts.groupby(counts["link"] % 2**32)["count"].transform("max")
    shared = aligned.sparkSession.sparkContext.broadcast(
        (counts["link"].to_numpy(), best.to_numpy(np.int64), counts["count"].to_numpy()))

    def rate(batches):
        keys, best, counts = shared.value
        for batch in batches:
            links = batch.column(batch.num_columns - 1)
            at = np.searchsorted(keys, links.flatten().to_numpy())
            bounds = np.append(0, np.cumsum(pc.list_value_length(links).to_numpy()))
            sums = (np.append(0, np.cumsum(x[at]))[bounds] for x in (best, counts))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(np.diff(x), pa.int64()) for x in sums)], names)

    kept = aligned.select(*[F.col(f"`{c}`") for c in aligned.columns if c not in ("links", "n_best", "count_sum")])
    names = [*kept.columns, "n_best", "count_sum"]
    schema = kept.limit(0).withColumns({"n_best": F.lit(0).cast("bigint"), "count_sum": F.lit(0).cast("bigint")}).schema
    return aligned.select(*kept.columns, "links").mapInArrow(rate, schema)
