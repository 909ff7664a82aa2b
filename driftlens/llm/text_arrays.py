"""Words of many texts as NumPy arrays.

Spark hands a task its texts as Arrow batches.  The functions here cut such a batch
into slices of bounded size, find the words of all texts of a slice at once and give
each word a 64-bit hash, so that shingles and windows become array arithmetic.

Words are found on UTF-8 bytes.  The word classes in use only exclude ASCII
characters, and every byte of a longer UTF-8 sequence is above 0x7F, so a byte table
decides exactly as a character class would.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 250_000
"""Texts are processed in slices of about this size, whose arrays take some forty times as much; a longer text is a slice of its own."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _byte_table(excluded: str) -> np.ndarray:
    table = np.ones(256, bool)
    table[[ord(c) for c in excluded]] = False
    return table


ALNUM_WORDS = _byte_table("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
"""ASCII letters and digits and everything beyond ASCII."""
SPACED_WORDS = _byte_table(" \t\n\v\f\r")
"""Everything but ASCII white space."""

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scramble, element by element."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_cache: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_cache.get("up", ())) <= n:
        _cache["up"], _cache["down"] = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
    return _cache["up"], _cache["down"]


def span_hashes(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``units[start:end]`` for each span; equal contents hash alike."""
    up, down = _power_tables(len(units))
    sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(mix(units.astype(np.uint64) + np.uint64(1)) * up[: len(units)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of several texts: ``hashes`` holds all of them in order, and text ``i``
    owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, data, offsets)``: the UTF-8 bytes of texts first to last - 1,
    and where each begins in them.  Null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, last, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """The lower-cased (A-Z) words of each text of a slice."""
    data = _LOWER[data]
    inside = word_bytes[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before[cuts] = False  # a text's first byte continues no word of the text before
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[cuts - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def run_hashes(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` consecutive words from each start."""
    out = np.zeros(len(starts), np.uint64)
    for i in range(size):
        out = out * _BASE + hashes[starts + i]
    return mix(out)
