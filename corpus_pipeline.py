"""Prepare a document table for language-model training, stage by stage.

Every stage is a function of (spark, docs, folder), where ``folder`` holds the supporting tables
(``labels``, ``benchmark``). Its result is written as Parquet and read again as the next stage's
documents. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm import decontamination, mixing, personal_data, quality_attention, simhash_index
from apportion.llm.queries import LANGUAGE_TARGETS, read
from apportion.session import run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality_attention.fit_quality(docs, read(spark, folder, "labels"))
    return quality_attention.with_quality(docs, model, "quality to check").where("`quality to check` >= 0.5").drop("quality to check")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; null comes last.

    Rows are told apart by all their columns, so different texts with one id, or without one, are documents
    of their own. Rows that are equal in everything count once.
    """
    rows = docs.withColumn("row key", F.xxhash64(*docs.columns))
    prints = simhash_index.with_fingerprint(rows, shingle=3, keep=["row key", "doc_id"])
    prints = prints.withColumnsRenamed({"doc_id": "own id", "row key": "doc_id"})
    groups = simhash_index.near_duplicate_groups(spark, prints, max_bits=3)
    order = F.struct(F.col("own id").isNull(), "own id", F.col("doc_id").alias("row key"))
    first = groups.groupBy("component_id").agg(F.min(order).alias("first")).select("first.row key")
    return rows.join(first, "row key", "left_semi").dropDuplicates(["row key"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a benchmark passage."""
    found = decontamination.with_benchmark_matches(docs, read(spark, folder, "benchmark"), "benchmark passages")
    return found.where(F.size("benchmark passages") == 0).drop("benchmark passages")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars counted again."""
    found = personal_data.with_personal_data(docs, personal_data.fit_spans(docs), column="personal spans")
    found = found.withColumn("text", personal_data.redact(F.col("text"), F.col("personal spans"))).drop("personal spans")
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else found


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with how often to use each, so that languages reach their shares of the tokens."""
    model = mixing.fit_domains(docs.select("doc_id", "text", F.col("lang").alias("domain")), sorted(LANGUAGE_TARGETS))
    return mixing.mix_to_targets(spark, docs, model, LANGUAGE_TARGETS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("mixing", mix_languages),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``; each stage's table is kept in the shared folder."""
    docs, written = read(spark, folder, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
