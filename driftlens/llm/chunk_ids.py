"""Token ids of texts whose chunks are encoded independently of each other.

Texts repeat their words, so a task encodes each distinct chunk once and looks it up from
then on.  Where texts may be cut into chunks depends on the tokenizer; the two cases here are
proved from its definition when it is loaded.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable

import numpy as np
import regex
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from driftlens.llm.text_arrays import SPACED_WORDS, span_hashes
from driftlens.llm.token_ids import byte_symbols

REMEMBERED = 1_000_000
"""Chunks that a task keeps; when there are more, it starts afresh."""


class ChunkTable:
    """Ids of chunks by the hash of their bytes; ``encode`` gives the ids of a list of new ones."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.begins, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks ``data[start:end]`` of UTF-8 bytes, one after another, and how many each has."""
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        distinct, first, inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == distinct[inside]
        new = np.flatnonzero(~known)
        if len(new):
            raw = data.tobytes()
            found = self.encode([raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            begins = len(self.ids) + np.cumsum(sizes) - sizes
            self.ids = np.concatenate([self.ids, *(np.array(x, np.uint32) for x in found)])
            self.keys = np.insert(self.keys, at[new], distinct[new])
            self.begins, self.sizes = np.insert(self.begins, at[new], begins), np.insert(self.sizes, at[new], sizes)
            at = np.searchsorted(self.keys, distinct)
        begins, counts = self.begins[at][inverse], self.sizes[at][inverse]
        total = np.cumsum(counts)
        return self.ids[np.repeat(begins - total + counts, counts) + np.arange(total[-1])], counts


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of marked bytes; none crosses from one text into the next."""
    padded = np.concatenate([[False], inside, [False]])
    starts, ends = np.flatnonzero(padded[1:] & ~padded[:-1]), np.flatnonzero(padded[:-1] & ~padded[1:])
    cuts = offsets[(offsets > 0) & (offsets < len(inside))]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts - 1]])
    return np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))


class SpacedCoder:
    """A tokenizer that drops white space, so that the words between it can be encoded alone."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        settings = json.loads(definition)
        added = [t for t in settings["added_tokens"] if t["lstrip"] or t["rstrip"] or t["single_word"]]
        if added or self._alone(" \t\n\v\f\r") or self._alone("a b") != self._alone("a") + self._alone("b"):
            raise ValueError("only tokenizers that drop white space can be used")
        self.merger = WordMerger(settings) if WordMerger.fits(settings) else None
        self.table = ChunkTable(self._encode)

    def _alone(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode(self, words: list[str]) -> list[list[int]]:
        if self.merger is None:
            return [self._alone(word) for word in words]
        plain = [self.merger.takes(word) for word in words]
        merged = iter(self.merger.encode([word for word, p in zip(words, plain) if p]))
        return [next(merged) if p else self._alone(word) for word, p in zip(words, plain)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the bounds of each text's part."""
        starts, ends = runs(SPACED_WORDS[data], offsets)
        ids, counts = self.table.look_up(data, starts, ends)
        return ids, np.append(0, np.cumsum(counts))[np.searchsorted(starts, offsets)]


class WordMerger:
    """Merges the bytes of Latin words for tokenizers that lower-case them and mark their ends.

    The end of a word is written as a zero byte.  It merges with the byte before it first of all,
    as the tokens of single bytes at a word's end have the smallest ids, and then the merges
    follow in the order of their ids.
    """

    LATIN = regex.compile(r"[!-~\u00a1-\u024f]+")
    """Characters that composition leaves as they are and that are lower-cased one by one."""

    @staticmethod
    def fits(settings: dict) -> bool:
        steps = [s["type"] for part in ("normalizer", "pre_tokenizer")
                 for s in ((settings[part] or {}).get("normalizers") or (settings[part] or {}).get("pretokenizers") or [])]
        model = settings["model"]
        if steps != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"] or model["end_of_word_suffix"] != "</w>":
            return False
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        merged = [model["vocab"][a.removesuffix("</w>") + b] for a, b in pairs]
        single = [i for token, i in model["vocab"].items() if len(token.removesuffix("</w>")) == 1]
        return merged == sorted(merged) and max(single) < merged[0]

    def __init__(self, settings: dict):
        special = [regex.escape(t["content"]) for t in settings["added_tokens"]]
        self.special = regex.compile("|".join(special) or r"(?!)")
        self.split = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        byte_of = {c: b for b, c in byte_symbols().items()}
        names = [t["content"] for t in settings["added_tokens"]]
        ranks = {bytes(byte_of[c] for c in token.removesuffix("</w>")) + b"\0" * token.endswith("</w>"): i
                 for token, i in settings["model"]["vocab"].items() if token not in names}
        self.merger = tiktoken.Encoding("words", pat_str="[^\0 ]+\0| ", mergeable_ranks=ranks, special_tokens={})
        self.blank = ranks[b" "]

    def takes(self, word: str) -> bool:
        return self.LATIN.fullmatch(word) is not None and not self.special.search(word)

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids of each word.  All are merged in one call, with a blank between them."""
        if not words:
            return []
        ids = np.array(self.merger.encode_ordinary(self.split.sub("\\g<0>\0", " ".join(words).lower())), np.uint32)
        flat, bounds = ids.tolist(), [-1, *np.flatnonzero(ids == self.blank).tolist(), len(ids)]
        return [flat[a + 1: b] for a, b in zip(bounds, bounds[1:])]


@functools.lru_cache(maxsize=1)
def spaced_coder(definition: str) -> SpacedCoder:
    """The coder of a tokenizer file's text, built once per Python worker."""
    return SpacedCoder(definition)


class PieceCoder:
    """A piece tokenizer in whose pieces a blank only follows blanks and a line break stands alone.

    No merge then crosses the start of a run of blanks or a line break, so texts are cut there.
    A text must not hold the character that stands for a blank in pieces (U+2581).
    """

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in p.lstrip("▁") or "\n" in p for p in pieces) or self.model.encode(" \n a", out_type=str)[:1] == ["▁a"]:
            raise ValueError("only tokenizers without pieces across words can be used")
        self.line_break = self.model.piece_to_id("<0x0A>")
        self.first = self.model.encode("\n")[:-1]  # the blank that the library puts before a text
        self.table = ChunkTable(self._encode)

    def _encode(self, chunks: list[str]) -> list[list[int]]:
        """Each chunk stands on a line of its own, where no blank is added to it."""
        found = []
        for i in range(0, len(chunks), 256):
            some = chunks[i: i + 256]
            ids = np.array(self.model.encode("\n" + "\n".join("" if c == "\n" else c for c in some)), np.uint32)
            parts = np.split(ids, np.flatnonzero(ids == self.line_break))[1:]
            found += [[self.line_break] if c == "\n" else part[1:].tolist() for c, part in zip(some, parts, strict=True)]
        return found

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, which begin with the blank that the library adds, and the bounds of each text's part."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        start = np.zeros(len(data), bool)
        start[offsets[offsets < len(data)]] = True
        blank, line = data == ord(" "), data == ord("\n")
        start[1:] |= (blank[1:] & ~blank[:-1]) | line[1:] | line[:-1]
        starts = np.flatnonzero(start)
        ids, counts = self.table.look_up(data, starts, np.append(starts[1:], len(data)))
        return ids, np.append(0, np.cumsum(counts))[np.searchsorted(starts, offsets)]


@functools.lru_cache(maxsize=1)
def piece_coder(model: bytes) -> PieceCoder:
    """The coder of a model file's bytes, built once per Python worker."""
    return PieceCoder(model)
