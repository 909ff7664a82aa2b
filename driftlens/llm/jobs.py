"""Jobs that apply the operators to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlens.llm import (
    best_fit, decontaminate, jaccard_join, license_scan, line_dedup, packing, personal_data, spot_signatures, token_alignment,
    token_counts, toxicity, url_rules,
)
from driftlens.llm.url_rules import UrlRule
from driftlens.sources.scratch import materialize
from driftlens.sources.tables import read_table

SITE_RULES = (
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, judged by its address."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, SITE_RULES).drop("url")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of ten words from the benchmark, and of which items."""
    docs = read_table(spark, data_dir, "documents")
    found = decontaminate.benchmark_overlap(docs, read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", decontaminate.hit_words().alias("n_hit"),
        F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies: three-word shingles, similarity 0.9."""
    return jaccard_join.similar_groups(read_table(spark, data_dir, "documents"), size=3, threshold=0.9)


def tokenizer_text(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a window of 1024 tokens."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    counted = token_counts.count_tokens(docs, tokenizer_text(), keep=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in windows of 1024 tokens."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_text())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def best_fit_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in as few windows of 2048 tokens as best fit finds; only longer ones are cut."""
    pieces = best_fit.cut_documents(read_table(spark, data_dir, "documents"), tokenizer_text(name="word_bpe_49k.json"))
    placed = best_fit.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def piece_model(folder: str | None = None) -> bytes:
    """The piece tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers cover each document, and how usual their links are."""
    docs = read_table(spark, data_dir, "documents")
    aligned = token_alignment.align_tokens(docs, tokenizer_text(), piece_model(), keep=["doc_id"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    rated = token_alignment.rate_links(materialize(
        aligned.select("doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("bigint").alias("n_links"), digest, "links")))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by their id, whose labels are only used to measure a model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Learned from the labels of documents that are not held out."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return toxicity.fit_toxicity(docs, labels.where(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is abusive."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir), keep=["doc_id"])
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    counts = map(count, personal_data.PATTERNS)
    return found.select("doc_id", *counts, F.sha2(personal_data.span_list("base"), 256).alias("base_sha256"),
                        personal_data.span_list("spans").alias("spans"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences each document names."""
    found = license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines that repeat others."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def neighbour_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are."""
    return spot_signatures.compare_neighbours(read_table(spark, data_dir, "documents"))
