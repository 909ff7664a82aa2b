"""Find personal data by fixed patterns and by contexts learned from what these find.

E-mail addresses, network addresses, card and phone numbers have forms of their own.
Other identifiers do not, but they stand in similar contexts.  The entities found first are
seeds: the words before them are contexts, and contexts and identifiers form a graph.
Confidence flows through it in a few rounds, from identifiers to the contexts that they
stand in and back, and contexts that end with high confidence mark identifiers that no
pattern knows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftlens.sources.scratch import materialize

_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    # The look-behinds skip starts inside a run that has just failed; they do not change what is found.
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
"""What each kind looks like, in the order in which kinds are listed."""
IDENTIFIER = r"(?<![^\s\"'<>()\[\]{},;])(?=[^\s\"'<>()\[\]{},;0-9]*+[0-9])[^\s\"'<>()\[\]{},;]{6,}+"
"""What may be an identifier in a context that tells so: longer words with a digit."""
CONTEXT_REVERSED = r"^[\s:=#\"']{1,5}\p{L}++"
"""The word before an identifier and the marks between them, read backwards from the identifier."""
ROUNDS = 3
MIN_SUPPORT = 5
"""Different identifiers that a context needs before it counts."""
MIN_CONFIDENCE = 0.5
LEARNED = "id"
_FOUND = "array<struct<kind: string, gap: bigint, hit: string, context: string>>"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the weighted digit sum, every second digit from the right doubled, ends in 0."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def _is_valid(kind: Column, hit: Column) -> Column:
    digits = _digits(hit)
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (F.when(kind == "ip", hit.rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(kind == "card", F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True))


def _matches(text: Column, kind: str, pattern: str, needs: Column) -> Column:
    """Each match of a pattern, with the lengths that give its position and its context."""
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    entries = F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("hit")), lambda x: F.struct(
        F.lit(kind).alias("kind"), F.length(x["gap"]).cast("bigint").alias("gap"), x["hit"].alias("hit"),
        F.lower(F.reverse(F.regexp_extract(F.reverse(x["gap"]), CONTEXT_REVERSED, 0))).alias("context")))
    empty = F.array().cast(_FOUND)
    return F.when(needs, F.filter(entries, lambda x: x["hit"].isNotNull())).otherwise(empty)


def _contexts(finds: DataFrame) -> DataFrame:
    """Contexts whose identifiers are personal with high confidence."""
    edges = materialize(finds.where("context <> ''")
                        .groupBy("context", F.xxhash64("hit").alias("instance"))
                        .agg(F.max((F.col("kind") != LEARNED).cast("double")).alias("seed")))
    trust = edges.groupBy("instance").agg(F.max("seed").alias("trust"))
    for _ in range(ROUNDS):
        contexts = (edges.join(trust, "instance").groupBy("context")
                    .agg((F.sum("trust") / (F.count(F.lit(1)) + 1)).alias("confidence"),
                         F.count(F.lit(1)).alias("support"))
                    .where(F.col("support") >= MIN_SUPPORT))
        contexts = materialize(contexts)
        trust = (edges.join(contexts, "context", "left").groupBy("instance")
                 .agg(F.greatest(F.max("seed"), F.coalesce(F.max("confidence"), F.lit(0.0))).alias("trust")))
    return contexts.where(F.col("confidence") >= MIN_CONFIDENCE).select("context")


def find_personal_data(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs`` with ``base`` and ``spans``.

    Both are arrays of ``(start, rank, kind, end)``, ascending: code point positions, end
    exclusive, and the rank of a kind in :data:`PATTERNS`.  ``base`` holds what the
    patterns find, leftmost and without overlaps within a kind; matches that are no valid
    number are dropped.  ``spans`` adds identifiers (kind ``id``) in learned contexts that
    overlap none of these.  Null and empty texts have no spans; equal rows get equal
    results.  Other columns of ``docs`` are not looked at.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    digit = body.rlike("[0-9]")
    needs = {"email": body.contains("@"), "phone": body.contains("+")}
    kinds = {**PATTERNS, LEARNED: IDENTIFIER}
    text_itself = F.array(F.struct(*[F.lit(None)] * 4)).cast(_FOUND)  # so that each text keeps a row, whatever is dropped
    found = F.concat(text_itself, *[_matches(body, kind, pattern, needs.get(kind, digit)) for kind, pattern in kinds.items()])
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc"), found.alias("found"))
    order = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))
    upto = Window.partitionBy("row", "kind").orderBy("place")
    finds = materialize(
        rows.select("row", "doc", F.posexplode("found").alias("place", "find")).select("row", "doc", "place", "find.*")
        .withColumn("end", F.sum(F.col("gap") + F.length("hit")).over(upto))
        .where(F.col("kind").isNull() | _is_valid(F.col("kind"), F.col("hit")))
        .select("row", "doc", "kind", "hit", (F.col("end") - F.length("hit")).alias("start"), "end", order.alias("rank"), "context"))
    known = finds.join(_contexts(finds.where("kind is not null")).withColumn("known", F.lit(True)), "context", "left")
    span = F.struct("start", "rank", "kind", "end")
    base = F.array_sort(F.collect_list(F.when(F.col("kind") != LEARNED, span)))
    learned = F.collect_list(F.when((F.col("kind") == LEARNED) & F.col("known"), span))
    both = known.groupBy("row", "doc").agg(base.alias("base"), learned.alias("learned"))
    free = F.filter("learned", lambda x: ~F.exists("base", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    return both.select(F.col("doc").alias(doc_id), "base", F.array_sort(F.concat("base", free)).alias("spans"))


def span_list(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
