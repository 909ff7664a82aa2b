"""Score texts for abuse with a lexicon that tolerates misspellings.

The lexicon is learned from labelled documents: words, and stems that many different
words begin with, which occur far more often in toxic documents.  Its words form a trie.  A
Levenshtein automaton of each text word walks this trie, following only branches that can
still end within one edit, so a misspelled term is found without comparing it with the
whole lexicon.

A found term does not count alike everywhere.  Its context window tells whether it is
quoted, and how often labelled documents with such a find are toxic gives its weight.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlens.llm.arrow_columns import with_text_columns

PART_BYTES = 1_000_000
"""Texts are scored in parts of about this size, so that a task holds few of them at a time."""
SAMPLE = 20_000
"""Labelled documents that the lexicon and the weights are learned from, at most."""
MIN_EVIDENCE = 40.0
"""Likelihood ratio statistic that a term needs; chance gives a million terms about 25 at most."""
MIN_ODDS = 5.0
"""How many times likelier a term must be in a toxic document than in another."""
STEM_LENGTHS = (4, 5, 6, 7, 8)
FUZZY_LENGTH = 5
"""Shorter words are only matched as they are."""
WINDOW = 60
"""Characters before and after a find in which quotation marks and reporting words count."""
REMEMBERED = 300_000

_WORD = re.compile(r"[^\W_]+")
_OPENING, _CLOSING = "\"“„«‹‘", "\"”“»›’"
_REPORTING = {"said", "says", "wrote", "called", "quote", "quoted", "quotes", "quoting", "term", "word", "slur",
              "sagte", "schrieb", "nannte", "zitat", "wort", "dijo", "escribió", "llamó", "cita", "palabra",
              "dit", "écrit", "appelé", "citation", "mot"}


@dataclass
class TermTrie:
    """Lexicon words by letter, and stems."""

    words: list[str]
    stems: list[str]
    root: dict = field(init=False)

    def __post_init__(self) -> None:
        self.root = {}
        for word in self.words:
            node = self.root
            for letter in word:
                node = node.setdefault(letter, {})
            node[""] = word
        self._stems = frozenset(self.stems)
        self._sizes = sorted({len(s) for s in self.stems})

    def find(self, word: str) -> tuple[str, int] | None:
        """The lexicon entry that ``word`` stands for, and its edits: 0, or 1 for longer words."""
        for size in self._sizes:
            if word[:size] in self._stems:
                return word[:size] + "*", 0
        best = None
        limit = 1 if len(word) >= FUZZY_LENGTH else 0
        walk = [(self.root, list(range(len(word) + 1)), "", None)]
        while walk:
            node, row, letter, before = walk.pop()
            if "" in node and row[-1] <= limit and (best is None or (row[-1], node[""]) < (best[1], best[0])):
                best = node[""], row[-1]
            for nxt, child in node.items():
                if nxt == "":
                    continue
                new = [row[0] + 1]
                for i, own in enumerate(word, 1):
                    cost = min(row[i] + 1, new[i - 1] + 1, row[i - 1] + (own != nxt))
                    if before and i > 1 and own == letter and word[i - 2] == nxt:
                        cost = min(cost, before[i - 2] + 1)  # two letters swapped
                    new.append(cost)
                if min(new) <= limit or min(row) < limit:
                    walk.append((child, new, nxt, row))
        if best and best[1] and len(best[0]) < FUZZY_LENGTH:
            return None
        return best


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether the words around ``text[start:end]`` report it instead of using it."""
    before, after = text[max(0, start - WINDOW): start], text[end: end + WINDOW]
    before, after = before.rsplit("\n", 1)[-1], after.split("\n", 1)[0]
    opened = max((before.rfind(c) for c in _OPENING), default=-1)
    closed = min((at for c in _CLOSING if (at := after.find(c)) >= 0), default=-1)
    inside = opened >= 0 and closed >= 0 and not re.search(r"[.!?]\s", before[opened:] + after[:closed])
    return inside or bool(_REPORTING.intersection(_WORD.findall(before.lower())[-3:]))


class Finder:
    """Terms found in texts; remembers the words it has looked up."""

    def __init__(self, trie: TermTrie):
        self.trie = trie
        self.seen: set[str] = set()
        self.hits: dict[str, tuple[str, int]] = {}
        self.stem_sizes = sorted({len(x) for x in trie.stems})
        self.stems = frozenset(trie.stems)
        # One edit leaves the first or the last part of a word as it is, and its length nearly so.
        self.parts: dict[int, dict[int, set[str]]] = {}
        for word in trie.words:
            part = (len(word) - 1) // 2 if len(word) >= FUZZY_LENGTH else len(word)
            for length in range(len(word) - 1, len(word) + 2) if len(word) >= FUZZY_LENGTH else [len(word)]:
                self.parts.setdefault(length, {}).setdefault(part, set()).update(("<" + word[:part], ">" + word[-part:]))

    def _may_match(self, word: str) -> bool:
        for n, parts in self.parts.get(len(word), {}).items():
            if "<" + word[:n] in parts or ">" + word[-n:] in parts:
                return True
        for n in self.stem_sizes:
            if word[:n] in self.stems:
                return True
        return False

    def _learn(self, words: set[str]) -> None:
        if len(self.seen) >= REMEMBERED:
            self.seen, self.hits = set(), {}
        self.seen |= words
        for word in words:
            if self._may_match(word) and (found := self.trie.find(word)):
                self.hits[word] = found

    def finds(self, text: str) -> set[tuple[str, int, bool]]:
        """Distinct ``(entry, edits, quoted)`` of a text."""
        lowered = text.lower()
        words = set(_WORD.findall(lowered))
        self._learn(words if len(self.seen) >= REMEMBERED else words - self.seen)
        hits = self.hits
        if words.isdisjoint(hits):
            return set()
        return {(*hits[m[0]], is_quoted(lowered, *m.span())) for m in _WORD.finditer(lowered) if m[0] in hits}


@dataclass
class ToxicityModel:
    """A lexicon and the probability that a document with a find is toxic."""

    trie: TermTrie
    weights: dict[tuple[str, int, bool], float]
    base: float

    def weight(self, find: tuple[str, int, bool]) -> float:
        return self.weights.get(find, _prior(find[1], find[2]))

    def score(self, finds: set[tuple[str, int, bool]]) -> float:
        """Probability that at least one find is abuse; ``base`` if there is none."""
        clean = 1 - self.base
        for find in sorted(finds):
            clean *= 1 - self.weight(find)
        return 1 - clean


def _prior(edits: int, quoted: bool) -> float:
    """Weight of a find that no labelled document has."""
    return (0.3 if quoted else 0.9) if edits == 0 else (0.15 if quoted else 0.6)


def _with_marks(counts: DataFrame, toxic: int, clean: int) -> DataFrame:
    """Rows of ``counts(bad, good)``, documents with a term by label, whose term marks toxic ones."""
    share = toxic / max(1, toxic + clean)
    both = F.col("bad") + F.col("good")
    part = lambda n, expected: F.when(F.col(n) > 0, F.col(n) * F.ln(F.col(n) / (both * expected))).otherwise(0)
    odds = ((F.col("bad") + 0.5) / (toxic + 1)) / ((F.col("good") + 0.5) / (clean + 1))
    return (counts.withColumn("evidence", 2 * (part("bad", share) + part("good", 1 - share)))
            .where((F.col("evidence") >= MIN_EVIDENCE) & (odds >= MIN_ODDS)))


def _without_copies(sample: DataFrame) -> DataFrame:
    """One text of those that share their smallest long-word hash: copies are no further evidence."""
    sample = sample.dropDuplicates(["text"])
    rare = F.transform(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{9,}"), 0), lambda w: F.xxhash64(w))
    sample = sample.withColumn("rare", rare)
    for mask in (0, 0x5851F42D4C957F2D, 0x14057B7EF767814F, 0x2545F4914F6CDD1D):
        least = F.array_min(F.transform("rare", lambda h: h.bitwiseXOR(F.lit(mask))))
        sample = sample.withColumn("least", F.coalesce(least, F.xxhash64("text"))).dropDuplicates(["least"])
    return sample.drop("rare", "least").persist()


def _lexicon(sample: DataFrame) -> TermTrie:
    """Words and stems that mark the toxic documents of ``sample(text, toxic)``."""
    sample = _without_copies(sample)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0))
    totals = sample.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all")).first()
    toxic, clean = totals["toxic"] or 0, totals["all"] - (totals["toxic"] or 0)
    sums = F.sum("bad").alias("bad"), F.sum("good").alias("good")
    counts = (sample.select(F.col("toxic").alias("bad"), (1 - F.col("toxic")).alias("good"), F.explode(words).alias("term"))
              .where(F.length("term") >= STEM_LENGTHS[0]).groupBy("term").agg(*sums))
    beginnings = F.array("term", *[F.concat(F.left("term", F.lit(n)), F.lit("*")) for n in STEM_LENGTHS])
    sums_by_term = counts.select("bad", "good", F.explode(beginnings).alias("term")).groupBy("term").agg(*sums)
    likely = {row.term for row in _with_marks(sums_by_term, toxic, clean).select("term").collect()}

    def present(texts: pa.Array) -> list[pa.Array]:
        found = []
        for text in texts.to_pylist():
            own = set(_WORD.findall(text.lower()))
            found.append(list({t for w in own for t in (w, *(w[:n] + "*" for n in STEM_LENGTHS)) if t in likely}))
        return [pa.array(found, pa.list_(pa.string()))]

    # A document with several words of one beginning counted more than once so far.
    exact = (with_text_columns(sample, "text", "terms array<string>", present, ["toxic"])
             .select(F.col("toxic").alias("bad"), (1 - F.col("toxic")).alias("good"), F.explode("terms").alias("term"))
             .groupBy("term").agg(*sums))
    marks = _with_marks(exact, toxic, clean).select("term", "evidence").collect()
    sample.unpersist()
    chosen: list[str] = []
    for row in sorted(marks, key=lambda r: (-r.evidence, r.term[-1] == "*", -len(r.term), r.term)):
        stem = row.term.rstrip("*")
        if not any(stem.startswith(c.rstrip("*")) or c.startswith(stem) for c in chosen):
            chosen.append(row.term)
    return TermTrie([t for t in chosen if t[-1] != "*"], [t[:-1] for t in chosen if t[-1] == "*"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                 label: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Learn lexicon and weights from up to ``sample`` labelled documents, chosen by a hash of their id.

    Rows with a null id or label teach nothing; without any toxic document nothing is
    ever found.
    """
    chosen = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
              .select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("_id"), "_id").limit(sample))
    rows = (docs.join(F.broadcast(chosen), F.col(doc_id) == F.col("_id"))
            .select(F.coalesce(F.col(text), F.lit("")).alias("text"), "toxic").persist())
    try:
        trie = _lexicon(rows)

        def finds(texts: pa.Array) -> list[pa.Array]:
            finder = Finder(trie)
            found = [[f"{t}\t{e}\t{int(q)}" for t, e, q in finder.finds(x)] for x in texts.to_pylist()]
            return [pa.array(found, pa.list_(pa.string()))]

        seen = (with_text_columns(rows, "text", "finds array<string>", finds, ["toxic"])
                .select("toxic", F.explode("finds").alias("find"))
                .groupBy("find").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all")).collect())
    finally:
        rows.unpersist()
    weights = {}
    for row in seen:
        term, edits, quoted = row.find.split("\t")
        key = (term, int(edits), quoted == "1")
        weights[key] = min(0.99, (row.bad + 2 * _prior(*key[1:])) / (row["all"] + 2))
    return ToxicityModel(trie, weights, 0.02)


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely the whole text is abusive.

    A null or empty text has the score of a text without finds.  ``keep`` names the columns
    of ``docs`` to return (default: all); one named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    finders: list[Finder] = []

    def score(texts: pa.Array) -> list[pa.Array]:
        model = shared.value
        if not finders:
            finders.append(Finder(model.trie))
        return [pa.array(np.array([model.score(finders[0].finds(x or "")) for x in texts.to_pylist()], float))]

    return with_text_columns(docs, text, "score double", score, keep, PART_BYTES)
