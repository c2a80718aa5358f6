"""Exact histogram of encoded document lengths and what follows from it for every context limit."""

from __future__ import annotations

import base64
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from apportion.session import run_folder

from .batches import with_text_columns

LENGTHS = T.StructType([T.StructField("length", T.LongType()), T.StructField("documents", T.LongType())])

# The public split pattern that goes with the byte-level rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encoders: dict[int, object] = {}


def _encoder(ranks: bytes):
    """One encoder per Python worker and rank file."""
    key = hash(ranks)
    if key not in _encoders:
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        _encoders[key] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
    return _encoders[key]


def with_token_count(documents: DataFrame, ranks: bytes, column: str = "n_tokens", keep: list[str] | None = None) -> DataFrame:
    """Every row of ``documents`` with the number of tokens of its whole text (null: 0)."""

    def count(texts: list[bytes]) -> list[list]:
        encode = _encoder(ranks).encode_ordinary
        return [[len(encode(t.decode("utf-8", "replace"))) for t in texts]]

    return with_text_columns(documents, [T.StructField(column, T.LongType())], count, keep=keep)


def count_lengths(lengths: DataFrame, column: str = "n_tokens") -> DataFrame:
    """(length, documents), written as a table: the texts are encoded once, whatever is asked afterwards."""
    spark = lengths.sparkSession
    folder = run_folder(spark, "token-lengths")
    counted = lengths.groupBy(F.col(column).cast("long").alias("length")).agg(F.count("*").alias("documents"))
    counted.write.parquet(folder)
    return spark.read.schema(LENGTHS).parquet(folder)


def length_histogram(counted: DataFrame, span: int = 1024) -> DataFrame:
    """One row per length that occurs, ascending, with exact answers for a context limit of that length.

    ``counted`` comes from ``count_lengths``. ``documents`` have this length; ``documents_up_to`` and ``tokens_up_to`` sum
    all documents no longer; ``documents_longer`` are cut at this limit; ``truncated_tokens`` is what is left of the
    corpus when every document is cut there; ``quantile`` is the share of documents no longer. Sums run
    within spans of ``span`` lengths, and the totals of whole spans are added, so no task sorts all lengths.
    An empty corpus has no rows.
    """
    counted = counted.withColumn("part", F.floor(F.col("length") / span))
    tokens = F.col("length") * F.col("documents")
    parts = counted.groupBy("part").agg(F.sum("documents").alias("part_documents"), F.sum(tokens).alias("part_tokens"))
    after = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)  # a row per span
    parts = parts.select(
        "part",
        F.coalesce(F.sum("part_documents").over(after), F.lit(0)).alias("documents_after"),
        F.sum("part_documents").over(Window.partitionBy(F.lit(1))).alias("all_documents"),
        F.sum("part_tokens").over(Window.partitionBy(F.lit(1))).alias("all_tokens"),
        F.coalesce(F.sum("part_tokens").over(after), F.lit(0)).alias("tokens_after"),
    )
    longer = Window.partitionBy("part").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    more = F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("documents_after")
    more_tokens = F.coalesce(F.sum(tokens).over(longer), F.lit(0)) + F.col("tokens_after")
    return (
        counted.join(parts, "part")
        .withColumn("documents_longer", more)
        .withColumn("tokens_up_to", F.col("all_tokens") - more_tokens)
        .select(
            "length", "documents", (F.col("all_documents") - F.col("documents_longer")).alias("documents_up_to"), "documents_longer",
            "tokens_up_to", (F.col("tokens_up_to") + F.col("documents_longer") * F.col("length")).alias("truncated_tokens"),
            (1 - F.col("documents_longer") / F.col("all_documents")).alias("quantile"), "all_tokens",
        )
    )


def totals_at_limits(counted: DataFrame, limits: list[int]) -> DataFrame:
    """(context_limit, documents_longer, truncated_tokens) for any limits, whether or not a document has that length.

    One pass over the lengths of ``count_lengths`` answers all limits; an empty corpus has zeros.
    """
    asked = sorted(set(limits))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    length, documents = F.col("length"), F.col("documents")
    answers = [
        F.struct(F.lit(n).cast("long").alias("context_limit"), total(F.when(length > n, documents)).alias("documents_longer"),
                 total(F.least(length, F.lit(n)) * documents).alias("truncated_tokens"))
        for n in asked
    ]
    return counted.agg(F.array(*answers).alias("answers")).select(F.inline("answers"))


def read_ranks(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    """A rank file (about 1 MB) of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
