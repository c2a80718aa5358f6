"""The corpus operators applied to whole tables of a folder: functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.sources.tables import table_path

from . import (
    decontamination, hard_negatives, html_extraction, katz, lexical_search, licences, mixing, ngram_ratio, personal_data,
    quality_attention, repeated_strings, simhash_index, token_lengths,
)

# Share of the tokens that each language of the corpus should have in training.
LANGUAGE_TARGETS = {"en": 0.55, "fr": 0.15, "de": 0.15, "es": 0.15}


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def fold(parts: int) -> Column:
    """Which of ``parts`` folds a document is in, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by attention over its passages; a third is held out of training."""
    documents = read(spark, folder, "documents")
    model = quality_attention.fit_quality(documents, read(spark, folder, "labels").where(fold(3) != 1))
    scored = quality_attention.with_quality(documents, model, keep=["doc_id"])
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, up to 3 differing bits."""
    prints = simhash_index.with_fingerprint(read(spark, folder, "documents"), shingle=3, keep=["doc_id"])
    groups = simhash_index.near_duplicate_groups(spark, prints, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a backoff model of the six sevenths not held out."""
    documents = read(spark, folder, "documents")
    model = katz.fit_katz(spark, documents.where(fold(7) != 2))
    return katz.score_documents(documents, model).select(
        "doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark passage found in a document, with its place and edits; clean documents have no row."""
    found = decontamination.with_benchmark_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_extraction.extract_pages(spark, read(spark, folder, "pages"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts, log-likelihood ratio and verdict of every document."""
    documents = read(spark, folder, "documents")
    ratio = ngram_ratio.fit_log_ratio(documents, read(spark, folder, "labels"))
    return ngram_ratio.with_quality_rules(documents, ratio, keep=["doc_id"])


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, tokens and truncated tokens for every encoded length of the corpus."""
    counted = token_lengths.with_token_count(read(spark, folder, "documents"), token_lengths.read_ranks(), keep=[])
    return token_lengths.length_histogram(token_lengths.count_lengths(counted))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: certain spans counted and digested, and all spans listed."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(documents, personal_data.fit_spans(documents))
    names = F.array(*map(F.lit, personal_data.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    certain = F.filter("spans", lambda s: s["certain"])
    kinds = F.transform(certain, lambda s: s["kind"])
    counts = [F.size(F.array_remove(F.concat(kinds, F.array(F.lit(-1))), k)) for k in range(len(personal_data.KINDS))]
    counts = [(F.size(kinds) + 1 - n).cast("long").alias(f"n_{name}") for n, name in zip(counts, personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"), listed("spans").alias("spans"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that languages reach their target shares of the tokens."""
    documents = read(spark, folder, "documents")
    model = mixing.fit_domains(documents.select("doc_id", "text", F.col("lang").alias("domain")), sorted(LANGUAGE_TARGETS))
    return mixing.mix_to_targets(spark, documents, model, LANGUAGE_TARGETS, keep=["doc_id"])


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Each stretch of a document that is a known licence or licence notice."""
    return licences.find_licences(read(spark, folder, "documents"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Size and digest of every document without the strings of 100 bytes that start earlier in the corpus."""
    cut = repeated_strings.without_repeats(spark, read(spark, folder, "documents"), length=100)
    spans = F.size("removed").cast("long").alias("n_spans")
    return cut.select("doc_id", "n_bytes", "n_removed", spans, F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = lexical_search.build_index(spark, read(spark, folder, "documents"))
    return lexical_search.search(spark, index, read(spark, folder, "benchmark"), most=10)


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding. A seventh of the labels is shifted by one, as label noise."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives.mine_hard_negatives(spark, rows, F.col("id") % 100 == 0, scale=256)
