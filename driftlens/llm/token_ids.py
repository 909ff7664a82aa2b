"""Token ids of many texts, with whole words looked up instead of merged.

A byte-level BPE tokenizer first splits a text into short pieces and then merges the
bytes of each piece.  Many pieces are words that the vocabulary holds whole.  Once it is
proved that such a string, encoded alone, is a single token, its occurrences only need a
lookup.  All other pieces are merged once per task and remembered.

Texts are split as arrays of code points, following the pattern of the tokenizer:
contractions (``'s 't 're 've 'm 'll 'd``), then runs of letters, of numbers or of other
characters, each with the space before it, then white space.
"""

from __future__ import annotations

import functools
import json
import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from driftlens.llm.text_arrays import span_hashes

REMEMBERED = 1_000_000
"""Merged pieces that a task keeps; when there are more, it starts afresh."""
SLICE_CHARS = 1_000_000

_SPACES = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
_LETTER, _NUMBER, _SPACE, _OTHER, _UNKNOWN = range(5)


@functools.cache
def _character_kinds() -> np.ndarray:
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.fromiter((_UNKNOWN if (c := unicodedata.category(chr(i))) == "Cn" else kinds.get(c[0], _OTHER)
                         for i in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    table[[ord(c) for c in _SPACES]] = _SPACE
    return table


def piece_starts(units: np.ndarray, kind: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Where the pieces of the joined texts begin; ``firsts`` marks the first character of each text."""
    start = firsts.copy()
    start[1:] |= kind[1:] != kind[:-1]
    start[:1] = True
    space = kind == _SPACE
    # The last white space before a word stands alone, or belongs to the word if it is a blank.
    after = np.flatnonzero(start[1:] & ~firsts[1:] & space[:-1]) + 1
    start[after - 1] = True
    start[after[units[after - 1] == ord(" ")]] = False
    # Contractions
    padded = np.append(units, np.zeros(2, units.dtype))
    mark = np.flatnonzero(start & (units == ord("'")))
    for letters in ("s", "t", "re", "ve", "m", "ll", "d"):
        here = mark
        for i, letter in enumerate(letters, 1):
            here = here[padded[here + i] == ord(letter)]
            here = here[~firsts[here + i]]
        start[here + 1] = False
        end = here + len(letters) + 1
        start[end[end < len(start)]] = True
    return np.flatnonzero(start)


@dataclass
class PieceTable:
    """Ids of pieces: sorted keys, and where each one's ids begin and how many they are."""

    keys: np.ndarray
    begins: np.ndarray
    sizes: np.ndarray
    ids: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] == keys, at


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in the vocabularies of byte-level tokenizers."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class TokenCoder:
    """Ids that a byte-level BPE tokenizer gives to texts, without special tokens of its own."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        settings = json.loads(definition)
        split, model = settings["pre_tokenizer"] or {}, settings["model"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        merged = [model["vocab"][a + b] for a, b in pairs]
        if (split.get("type"), split.get("add_prefix_space"), settings["normalizer"]) != ("ByteLevel", False, None):
            raise ValueError("only byte-level tokenizers that leave texts as they are can be used")
        if merged != sorted(merged):
            raise ValueError("merges must come in the order of their ids")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        byte_of = {symbol: b for b, symbol in byte_symbols().items()}
        ranks = {bytes(byte_of[c] for c in symbols): i for symbols, i in model["vocab"].items()
                 if symbols not in self.special}
        self.merger = tiktoken.Encoding("pieces", pat_str=r"\n|[^\n]+", mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(b) for b in ranks]
        self.whole = self._whole_tokens(ranks)
        self.table = self.whole

    def _whole_tokens(self, ranks: dict[bytes, int]) -> PieceTable:
        """The vocabulary strings that are text and encode, alone, as one token."""
        texts = []
        for raw in ranks:
            try:
                text = raw.decode("utf-8")
            except UnicodeDecodeError:
                continue
            if len(self.merger.encode_ordinary(text)) == 1:
                texts.append(text)
        ends = np.cumsum([len(t) for t in texts])
        units = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        keys = span_hashes(units, np.append(0, ends[:-1]), ends)
        ids = np.array([ranks[t.encode()] for t in texts], np.uint32)
        order = np.argsort(keys)
        return PieceTable(keys[order], order, np.ones(len(ids), np.int64), ids)

    def _merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, and how many each has.  They are merged in one call, one on a line."""
        ids = np.array(self.merger.encode_ordinary("\n".join(pieces) + "\n"), np.uint32)
        lengths = np.fromiter(map(len, map(str.encode, pieces)), np.int64, len(pieces))
        breaks = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(lengths + 1))
        return np.delete(ids, breaks), np.diff(breaks, prepend=-1) - 1

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        """Add pieces that the table lacks; ``keys`` ascend."""
        broken = [i for i, piece in enumerate(pieces) if "\n" in piece]  # runs of white space
        alone = [self.tokenizer.encode(pieces[i], add_special_tokens=False).ids for i in broken]
        for i in broken:
            pieces[i] = ""
        ids, sizes = self._merge(pieces)
        begins = np.cumsum(sizes) - sizes
        sizes[broken] = [len(x) for x in alone]
        begins[broken] = len(ids) + np.cumsum(sizes[broken]) - sizes[broken]
        ids = np.concatenate([ids, *(np.array(x, np.uint32) for x in alone)])
        old = self.table
        at = np.searchsorted(old.keys, keys)
        self.table = PieceTable(np.insert(old.keys, at, keys), np.insert(old.begins, at, begins + len(old.ids)),
                                np.insert(old.sizes, at, sizes), np.append(old.ids, ids))

    def _slice(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and counts of some texts."""
        joined = "".join(texts)
        if not joined:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        borders = np.append(0, np.cumsum([len(t) for t in texts]))
        units = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = _character_kinds()[units]
        # Special strings split a text, and newer characters may be letters to the tokenizer.
        if any(s in joined for s in self.special) or (kinds == _UNKNOWN).any():
            return self._with_library(texts)
        firsts = np.zeros(len(units), bool)
        firsts[borders[:-1][borders[:-1] < len(units)]] = True
        starts = piece_starts(units, kinds, firsts)
        ends = np.append(starts[1:], len(units))
        distinct, first, inverse = np.unique(span_hashes(units, starts, ends), return_index=True, return_inverse=True)
        if len(self.table.keys) > REMEMBERED:
            self.table = self.whole
        new = np.flatnonzero(~self.table.find(distinct)[0])
        if len(new):
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            self._learn(distinct[new], [joined[a:b] for a, b in spans])
        at = self.table.find(distinct)[1]
        begins, counts = self.table.begins[at][inverse], self.table.sizes[at][inverse]
        total = np.append(0, np.cumsum(counts))
        place = np.repeat(begins - total[:-1], counts) + np.arange(total[-1])
        return self.table.ids[place], np.diff(total[np.searchsorted(starts, borders)])

    def _with_library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(texts) > 1:
            halves = [self._slice(texts[: len(texts) // 2]), self._slice(texts[len(texts) // 2:])]
            return tuple(np.concatenate(x) for x in zip(*halves))
        ids = np.array(self.tokenizer.encode(texts[0], add_special_tokens=False).ids, np.uint32)
        return ids, np.array([len(ids)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the bounds of each text's part.  Null texts have none."""
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        whole = [text or "" for text in texts.to_pylist()]
        first = size = 0
        for last, text in enumerate(whole, 1):
            size += len(text)
            if size >= SLICE_CHARS or last == len(whole):
                found = self._slice(whole[first:last])
                ids.append(found[0])
                counts.append(found[1])
                first, size = last, 0
        return np.concatenate(ids), np.cumsum(np.concatenate(counts))


@functools.lru_cache(maxsize=1)
def coder(definition: str) -> TokenCoder:
    """The coder of a tokenizer file's text, built once per Python worker."""
    return TokenCoder(definition)
