"""Find licence phrases and notices in texts by voting on diagonals.

All pairs of neighbouring words of a text are joined with the word pairs of a few
templates.  A pair that stands at word ``i`` of the text and ``j`` of a template votes for
the diagonal ``i - j``.  A template that occurs word for word gathers all its pairs on one
diagonal.  Where words were added or left out, the votes move to a neighbouring diagonal,
so for longer notices close diagonals are merged.  The span around the strongest of them is
then verified: only pairs that stand there in the order of the template count, each once, and
their share of the template decides.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
"""ASCII lower-case letters and digits and everything beyond ASCII."""
MAX_TEMPLATE_WORDS = 100_000
"""Templates are sent to every executor; more words are refused."""
DRIFT = 3
"""Words that may be added or missing between two parts of a notice."""
NOTICE_SHARE = 0.6
"""Share of a notice's word pairs that must be found."""


@dataclass(frozen=True)
class Template:
    """A licence's label and words.  A phrase must occur exactly, a notice nearly."""

    label: str
    words: str
    exact: bool = True


PHRASES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)
NOTICES = (
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by-nd", "cc by nd"),
    Template("mpl", "mozilla public license"),
    Template("bsd", "bsd license"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of", False),
    Template("apache", "you may not use this file except in compliance with the license", False),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                    "and associated documentation files", False),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met", False),
)


def words_of(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; none for null."""
    # The Kelvin sign is the one character beyond ASCII whose lower case is a lone ASCII letter.
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ſ")))
    return F.regexp_extract_all(lowered, F.lit(WORD), 0)


def _pairs_in_order(diagonals: str, begins: str) -> Column:
    """How many pairs of a template follow each other in the span that begins at ``begins``, give or take some words."""
    near = F.filter(diagonals, lambda x: F.abs(x["diagonal"] - F.col(begins)) <= 2 * DRIFT)
    pairs = F.array_sort(F.flatten(F.transform(near, lambda x: F.transform(
        x["ats"], lambda at: F.struct(at.cast("bigint").alias("at"), (x["diagonal"] + at).alias("place"))))))
    state = lambda at, place, n: F.struct(at.cast("bigint").alias("at"), place.cast("bigint").alias("place"), n.alias("n"))
    start = state(F.lit(-1), F.lit(-1), F.lit(0))
    follows = lambda last, x: (x["at"] > last["at"]) & (x["place"] > last["place"])
    return F.aggregate(pairs, start, lambda last, x: F.when(
        follows(last, x), state(x["at"], x["place"], last["n"] + 1)).otherwise(last), lambda last: last["n"])


def scan_licenses(docs: DataFrame, phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES, *,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the licences its text names.

    ``n_words``; ``n_phrases``, the places where a phrase of ``phrases`` stands, with
    ``first_word`` and ``last_word``, the smallest and largest word position where one
    begins (null without any); ``phrase_labels`` and ``labels``, distinct and ascending,
    the latter with those of ``notices``; and ``score``, the largest share of a template
    that was found.  Null and wordless texts have no labels and score 0; equal rows get
    equal results.  Other columns of ``docs`` are not looked at.
    """
    templates = [(i, t.label, t.exact, i < len(phrases), t.words.split()) for i, t in enumerate([*phrases, *notices])]
    if sum(len(t[-1]) for t in templates) > MAX_TEMPLATE_WORDS or any(len(t[-1]) < 2 for t in templates):
        raise ValueError(f"templates need two words each and may have {MAX_TEMPLATE_WORDS} in all")
    spark = docs.sparkSession
    pairs = spark.createDataFrame(
        [(a, b, i, label, exact, base, len(words) - 1, j)
         for i, label, exact, base, words in templates for j, (a, b) in enumerate(zip(words, words[1:]))]
        + [("", "", -1, "", True, False, 1, 0)],  # meets the one row that stands for each text
        "a string, b string, template int, label string, exact boolean, base boolean, size int, at int")

    words = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc"),
                        words_of(F.col(text)).alias("words"))
    n = F.size("words")
    neighbours = F.arrays_zip(
        F.concat(F.array(F.lit("")), F.slice("words", F.lit(1), F.greatest(n - 1, F.lit(0)))).alias("a"),
        F.concat(F.array(F.lit("")), F.slice("words", F.lit(2), F.greatest(n - 1, F.lit(0)))).alias("b"))
    rolling = (words.select("row", "doc", n.cast("bigint").alias("n_words"), neighbours.alias("pairs"))
               .select("row", "doc", "n_words", F.posexplode("pairs").alias("place", "pair"))
               .select("row", "doc", "n_words", (F.col("place") - 1).cast("bigint").alias("place"), "pair.a", "pair.b"))
    text_key, template_key = ["row", "doc", "n_words"], ["template", "label", "exact", "base", "size"]
    votes = (rolling.join(F.broadcast(pairs), ["a", "b"])
             .groupBy(*text_key, *template_key, (F.col("place") - F.col("at")).alias("diagonal"))
             .agg(F.collect_set("at").alias("ats")).withColumn("votes", F.size("ats")))

    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along), F.lit(DRIFT + 1)) > DRIFT)
    merged = (votes.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(along))
              .groupBy(*text_key, *template_key, "run")
              .agg(F.max_by("diagonal", F.struct("votes", -F.col("diagonal"))).alias("begins"),
                   F.collect_list(F.struct("diagonal", "ats")).alias("diagonals"))
              .withColumn("share", _pairs_in_order("diagonals", "begins") / F.col("size")))
    whole = (F.col("template") >= 0) & F.when(F.col("exact"), F.col("share") == 1).otherwise(F.col("share") >= NOTICE_SHARE)
    phrase = whole & F.col("base")
    labels = lambda found: F.array_sort(F.collect_set(F.when(found, F.col("label"))))
    return merged.groupBy(*text_key).agg(
        F.count(F.when(phrase, 1)).alias("n_phrases"),
        F.min(F.when(phrase, F.col("begins"))).alias("first_word"),
        F.max(F.when(phrase, F.col("begins"))).alias("last_word"),
        labels(phrase).alias("phrase_labels"), labels(whole).alias("labels"),
        F.coalesce(F.max(F.when(whole, F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row").withColumnRenamed("doc", doc_id)
