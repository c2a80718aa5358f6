"""Rates at which documents enter training so that domains reach target shares of the tokens.

A classifier fitted on a labelled table gives every document a soft membership in each domain.
Projected gradient descent then fits one non-negative rate per document by least squares
between the expected tokens of each domain and the targets. Only sums over all documents, one
number per domain, reach the driver in each step.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.session import run_folder

from .sampling import STEPS, place


def fit_domains(labelled: DataFrame, domains: list[str], documents: int = 4000, buckets: int = 1024):
    """Word-based classifier of ``domains`` from ``labelled`` (doc_id, text, domain).

    It takes a sample of about ``documents`` rows, as many of each domain as far as there are, and weighs them
    back to the domains' shares; rows without a text or with another domain are left out. None when fewer
    than two domains have a row.
    """
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    known = labelled.where(F.col("domain").isin(domains) & F.col("text").isNotNull()).select(
        "doc_id", "text", number.cast("double").alias("label"))
    rows = {r.label: r["count"] for r in known.groupBy("label").count().collect()}  # at most one per domain
    if len(rows) < 2:
        return None
    share = {label: min(1.0, documents / len(rows) / n) for label, n in rows.items()}
    of_label = F.create_map(*(F.lit(x) for pair in share.items() for x in pair))[F.col("label")]
    sample = known.withColumn("weight", 1 / of_label).where(place(known) < of_label * STEPS).persist()
    try:
        if sample.agg(F.count_distinct("label")).first()[0] < 2:
            return None
        stages = [
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\x20\x09-\x0D]+"),
            HashingTF(inputCol="words", outputCol="counts", numFeatures=buckets),
            Normalizer(inputCol="counts", outputCol="features", p=1.0),
            LogisticRegression(maxIter=20, regParam=1e-4, family="multinomial", weightCol="weight", probabilityCol="posterior", predictionCol="best", rawPredictionCol="raw"),
        ]
        return Pipeline(stages=stages).fit(sample)
    finally:
        sample.unpersist()


MADE = ("mix_tokens", "mix_posterior", "mix_rate", "mix_copies")


def mix_to_targets(
    spark: SparkSession, documents: DataFrame, model, targets: dict[str, float], keep: list[str] | None = None,
    steps: int = 20, tolerance: float = 1e-6,
) -> DataFrame:
    """Every row of ``documents`` with ``mix_tokens``, ``mix_posterior``, ``mix_rate`` and ``mix_copies``.

    ``targets`` maps each domain to its share of the tokens. The mixture is as large as it takes to
    use every document of the scarcest-needed domain about once, so that no text has to be left
    out; rates say how often a document is used on average, and ``mix_copies`` rounds them up or down by
    the document's hash. Tokens are words. Null and empty texts have no tokens and rate 1, and so
    has every document when there is no model or no token. Targets of domains that the documents lack are
    divided among the others. Columns of the documents with the names of the new ones are replaced.
    """
    domains = sorted(targets)
    share = np.array([max(targets[d], 0.0) for d in domains])
    kept = [c for c in (documents.columns if keep is None else keep) if c not in MADE]
    text = F.coalesce(F.col("text"), F.lit(""))
    # The classifier's columns get names of their own, whatever the documents' columns are called.
    source = documents.select(F.struct(*(documents[c] for c in kept)).alias("kept"), text.alias("text"))
    if model is None:
        posterior = F.array(*(F.lit(1.0 / len(domains)) for _ in domains))
        scored = source.select("kept", F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")).alias("tokens"), posterior.alias("p"))
    else:
        scored = model.transform(source).select("kept", F.size("words").alias("tokens"), vector_to_array("posterior").alias("p"))
    folder = run_folder(spark, "mixing")
    scored.write.parquet(folder)
    table = spark.read.schema(scored.schema).parquet(folder)

    size = len(domains)
    member = [F.coalesce(F.get("p", F.lit(k)), F.lit(0.0)) for k in range(size)]  # the classifier may lack the last domains
    tokens = F.col("tokens").cast("double")
    rate: Column = F.lit(1.0)
    goal = None
    for _ in range(steps if model is not None and share.sum() > 0 else 0):
        # Expected tokens now, and how they answer to a change along the memberships.
        cells = [F.sum(tokens * F.col("rate") * p) for p in member]
        cells += [F.sum(F.when(F.col("rate") > 0, tokens * member[i] * member[j]).otherwise(0.0)) for i in range(size) for j in range(size)]
        sums = np.array([x or 0.0 for x in table.withColumn("rate", rate).agg(*cells).first()])
        have, answer = sums[:size], sums[size:].reshape(size, size)
        if goal is None:
            there = have > 1e-9 * have.sum()
            share = np.where(there, share, 0.0)
            if not share.sum():
                break
            share = share / share.sum()
            goal = share * max((h / s for h, s in zip(have, share) if s > 0), default=0.0)
        missing = np.where(there, goal - have, 0.0)
        if np.abs(missing).max() <= tolerance * goal.sum():
            break
        step = np.zeros(size)
        step[there] = np.linalg.lstsq((answer + 1e-9 * np.trace(answer) * np.eye(size))[np.ix_(there, there)], missing[there], rcond=None)[0]
        moved = sum((p * float(s) for p, s in zip(member, step)), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate + moved)
    rate = F.when(tokens > 0, rate).otherwise(1.0)
    chance = F.pmod(F.xxhash64("kept"), F.lit(1_000_000)) / 1_000_000
    copies = F.floor(F.round(rate, 3) + chance).cast("long")
    return table.select("kept.*", F.col("tokens").cast("long").alias("mix_tokens"), F.col("p").alias("mix_posterior"),
                        rate.alias("mix_rate"), copies.alias("mix_copies"))
