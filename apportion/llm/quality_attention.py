"""Document quality by attention over passages.

A text is cut into passages, every passage is encoded as a vector, and a gated attention
layer learns from document labels which passages decide: the document's score is read from
the attention-weighted mean of its passages. Training fits in one process because it takes
a bounded number of labelled documents; scoring runs over every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import with_text_columns
from .sampling import bounded_sample

PASSAGE_BYTES = 1024
TRIGRAM_BUCKETS = 256
SHAPES = 9
HIDDEN = 32
ATTENTION = 16


@dataclass(frozen=True)
class AttentionModel:
    """Standardisation of the passage vectors and the weights of the network."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]


def encode_passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Passage vectors of all texts and the number of passages of each text.

    A vector holds the frequencies of hashed byte trigrams and the passage's shape: shares of
    upper-case letters, digits, symbols, blanks and non-ASCII bytes, its length, and how much
    its trigrams and the symbols repeat. An empty text has one all-zero passage.
    """
    lengths = np.array([len(t) for t in texts])
    counts = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts = np.cumsum(lengths) - lengths
    first = np.cumsum(counts) - counts
    passage = np.repeat(first, lengths) + (np.arange(len(data)) - np.repeat(starts, lengths)) // PASSAGE_BYTES
    total = int(counts.sum())
    size = np.maximum(np.bincount(passage, minlength=total), 1)[:, None]
    padded = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.uint32)
    code = (padded[:-2] * 65_599 + padded[1:-1] * 2_654_435 + padded[2:] * 40_503) * np.uint32(2_654_435_769) >> 24
    grams = np.bincount(passage * TRIGRAM_BUCKETS + code, minlength=total * TRIGRAM_BUCKETS)
    grams = np.sqrt(grams.reshape(total, TRIGRAM_BUCKETS) / size)
    upper = (data >= 65) & (data <= 90)
    lower = (data >= 97) & (data <= 122)
    digit = (data >= 48) & (data <= 57)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    wide = data >= 128
    symbol = ~(upper | lower | digit | blank | wide)
    odd = symbol & (data != 44) & (data != 46)
    shares = [np.bincount(passage, weights=x, minlength=total) for x in (upper, digit, symbol, odd, blank, wide)]
    shape = np.stack(shares, axis=1) / size
    repeat = (grams**4).sum(axis=1, keepdims=True)
    used = (grams > 0).mean(axis=1, keepdims=True)
    vectors = np.hstack([grams, shape, np.log1p(50 * repeat), used, np.log(size) / 7])
    return vectors.astype(np.float32), counts


def _forward(x: np.ndarray, counts: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    starts = np.cumsum(counts) - counts
    h = np.tanh(x @ w["encode"] + w["encode_bias"])
    t, s = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-(h @ w["gate"])))
    raw = (t * s) @ w["attend"]
    exp = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), counts))
    a = exp / np.repeat(np.add.reduceat(exp, starts), counts)
    z = np.add.reduceat(a[:, None] * h, starts)
    p = 1 / (1 + np.exp(-np.clip(z @ w["score"] + w["score_bias"], -30, 30)))
    return {"h": h, "t": t, "s": s, "a": a, "z": z, "p": p}


def train(x: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 300, seed: int = 7) -> AttentionModel:
    """Fit the network by Adam on class-balanced log loss. ``x``: passages of all documents in turn."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - mean) / scale
    random = np.random.default_rng(seed)
    shape = {"encode": (x.shape[1], HIDDEN), "encode_bias": (HIDDEN,), "tanh": (HIDDEN, ATTENTION),
             "gate": (HIDDEN, ATTENTION), "attend": (ATTENTION,), "score": (HIDDEN,), "score_bias": (1,)}
    w = {k: random.normal(0, s[0] ** -0.5, s).astype(np.float32) * (not k.endswith("bias")) for k, s in shape.items()}
    m, v = ({k: np.zeros_like(a) for k, a in w.items()} for _ in range(2))
    share = np.clip(labels.mean(), 0.01, 0.99)
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(labels)
    for step in range(1, steps + 1):
        f = _forward(x, counts, w)
        error = ((f["p"] - labels) * weight).astype(np.float32)
        d_z = np.repeat(error[:, None] * w["score"], counts, axis=0)
        d_a = (d_z * f["h"]).sum(axis=1)
        mixed = np.repeat(np.add.reduceat(f["a"] * d_a, np.cumsum(counts) - counts), counts)
        d_raw = f["a"] * (d_a - mixed)
        d_t = d_raw[:, None] * w["attend"] * f["s"] * (1 - f["t"] ** 2)
        d_s = d_raw[:, None] * w["attend"] * f["t"] * f["s"] * (1 - f["s"])
        d_h = f["a"][:, None] * d_z + d_t @ w["tanh"].T + d_s @ w["gate"].T
        d_in = d_h * (1 - f["h"] ** 2)
        slope = {"encode": x.T @ d_in, "encode_bias": d_in.sum(axis=0), "tanh": f["h"].T @ d_t,
                 "gate": f["h"].T @ d_s, "attend": (f["t"] * f["s"]).T @ d_raw,
                 "score": f["z"].T @ error, "score_bias": error.sum(keepdims=True)}
        for k in w:
            g = slope[k] + 1e-4 * w[k]
            m[k] = 0.9 * m[k] + 0.1 * g
            v[k] = 0.999 * v[k] + 0.001 * g * g
            w[k] = w[k] - 0.01 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
    return AttentionModel(mean, scale, w)


def fit_quality(documents: DataFrame, labels: DataFrame, per_class: int = 2000) -> AttentionModel | None:
    """Learn from ``labels`` (doc_id, quality 0/1) joined to the texts of ``documents``.

    Of each class a sample of about ``per_class`` documents is taken, which bounds the training set
    at any corpus size. Rows without an id or a label are left
    out, and so are ids with both labels. None when a class has no document: there is nothing to learn then.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
        .where("label = other").select("doc_id", "label")
    )
    chosen = [bounded_sample(known.where(F.col("label") == c), per_class) for c in (0, 1)]
    bounded = F.broadcast(chosen[0].unionByName(chosen[1]))  # about 2 * per_class ids at most
    texts = documents.select("doc_id", "text").join(bounded, "doc_id")

    def encoded(batch: list[bytes]) -> list[list]:
        vectors, counts = encode_passages(batch)
        ends = np.cumsum(counts)
        return [[vectors[e - c : e].astype(np.float16).tobytes() for e, c in zip(ends, counts)]]

    field = T.StructField("passages", T.BinaryType())
    rows = with_text_columns(texts, [field], encoded, keep=["doc_id", "label"]).collect()
    rows.sort(key=lambda r: (r.doc_id, r.passages))  # the same model however Spark returns the rows
    if len({r.label for r in rows}) < 2:
        return None
    width = TRIGRAM_BUCKETS + SHAPES
    bags = [np.frombuffer(r.passages, np.float16).reshape(-1, width) for r in rows]
    return train(np.concatenate(bags).astype(np.float32), np.array([len(b) for b in bags]), np.array([r.label for r in rows]))


def score_texts(model: AttentionModel | None, texts: list[bytes]) -> np.ndarray:
    if model is None:
        return np.full(len(texts), 0.5)
    vectors, counts = encode_passages(texts)
    return _forward((vectors - model.mean) / model.scale, counts, model.weights)["p"].astype(float)


def with_quality(documents: DataFrame, model: AttentionModel | None, column: str = "score", keep: list[str] | None = None) -> DataFrame:
    """Every row of ``documents`` with the probability of good quality of its whole text.

    Null and empty texts get the score of an empty passage; without a model every score is 0.5.
    """
    field = T.StructField(column, T.DoubleType())
    return with_text_columns(documents, [field], lambda texts: [score_texts(model, texts)], keep=keep)
