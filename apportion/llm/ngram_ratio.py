"""Quality rules: how much likelier a text's n-grams are among trusted texts than in the corpus.

Words and word pairs are hashed into a fixed number of buckets. One multinomial is counted over
trusted target documents, one over the whole corpus; a document's score is its mean
log-likelihood ratio, and a fixed threshold decides. Plain counts of symbols, repeated lines
and repeated windows come along, and two rules on them reject a text before its score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import slices, texts_of, with_text_columns
from .sampling import bounded_sample

BUCKETS = 1 << 16
WINDOW = 8
BLANKS = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes], known: dict[bytes, int]) -> np.ndarray:
    """64-bit hash of each word, kept in ``known`` so that a repeated word costs a look-up."""
    def new(word: bytes) -> int:
        value = known[word] = xxhash.xxh64_intdigest(word)
        return value

    get = known.get
    return np.fromiter((get(w) or new(w) for w in words), np.uint64, len(words))


def ngram_buckets(hashes: np.ndarray) -> np.ndarray:
    """Bucket of every word and of every pair of neighbouring words."""
    pairs = _mixed(hashes[:-1] * np.uint64(3) + hashes[1:])
    return (np.concatenate([hashes, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def repeated_words(hashes: np.ndarray) -> int:
    """Words inside windows of 8 words that occur twice or more, the first occurrence included."""
    if len(hashes) <= WINDOW:
        return 0
    h = _mixed(hashes)
    for step in (1, 2, 4):
        h = _mixed(h[:-step] * np.uint64(5) + h[step:])
    _, group, times = np.unique(h, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[group] > 1)
    covered = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + WINDOW, -1)
    return int((np.cumsum(covered)[:-1] > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(BLANKS)] if b"\n" in text else []
    return len(lines) - len(set(lines))


def bucket_counts(documents: DataFrame) -> np.ndarray:
    """N-grams of all texts per bucket: one vector per task is summed by bucket, not the texts."""
    def count(batches):
        total, known = np.zeros(BUCKETS, np.int64), {}
        for batch in batches:
            texts = texts_of(batch.column(0))
            for start, stop in slices(texts):
                found = [ngram_buckets(word_hashes(text.split(), known)) for text in texts[start:stop]]
                total += np.bincount(np.concatenate(found), minlength=BUCKETS)
                if len(known) > 300_000:
                    known.clear()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = documents.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    result = np.zeros(BUCKETS, np.int64)
    for row in rows.collect():  # at most BUCKETS rows
        result[row.bucket] = row.n
    return result


def fit_log_ratio(documents: DataFrame, labels: DataFrame, targets: int = 20_000, prior: float = BUCKETS) -> np.ndarray:
    """log(target / corpus) probability per bucket.

    The target is a sample of about ``targets`` documents of good quality in ``labels``; the corpus is
    every document. The target is smoothed by ``prior`` n-grams
    spread as in the corpus. Without any target all ratios are 0.
    """
    good = bounded_sample(labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct(), targets)
    target = bucket_counts(documents.join(F.broadcast(good), "doc_id", "left_semi"))  # about `targets` ids at most
    corpus = bucket_counts(documents)
    if not target.sum():
        return np.zeros(BUCKETS)
    usual = (corpus + 1) / (corpus.sum() + BUCKETS)
    return np.log((target + prior * usual) / (target.sum() + prior)) - np.log(usual)


def with_quality_rules(documents: DataFrame, log_ratio: np.ndarray, threshold: float = -0.12, keep: list[str] | None = None) -> DataFrame:
    """Every row of ``documents`` with its text's counts, mean log ratio and verdict ``kept``.

    A text fails the plain rules when it has under 20 words or when windows found twice or more
    hold over 30 % of its words. A null text has no words; its ratio is 0.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fields = [T.StructField(n, T.LongType()) for n in names]
    fields += [T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType()), T.StructField("log_ratio", T.DoubleType())]

    known: dict[bytes, int] = {}  # each task starts with an empty copy

    def measure(texts: list[bytes]) -> list[list]:
        if len(known) > 300_000:
            known.clear()
        rows = []
        for text in texts:
            words = text.split()
            hashes = word_hashes(words, known)
            chars = len(text.translate(None, BLANKS).decode("utf-8", "replace"))
            repeats = repeated_words(hashes)
            failed = len(words) < 20 or 100 * repeats > 30 * len(words)
            ratio = float(log_ratio[ngram_buckets(hashes)].mean()) if words else 0.0
            rows.append((len(words), chars, len(text) - len(text.translate(None, SYMBOLS)), repeated_lines(text), repeats,
                         failed, not failed and ratio >= threshold, ratio))
        return [list(column) for column in zip(*rows)]

    return with_text_columns(documents, fields, measure, keep=keep)
