"""Licences in texts, by the Dice coefficient of their word pairs with known licence texts and notices."""

from __future__ import annotations

import math
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Customary short notices of common licences: (SPDX identifier, text).
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Released under the MIT License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)


THRESHOLD = 0.8


def licence_texts() -> list[tuple[str, str]]:
    """(SPDX identifier, text) of the one-line notices and of every file in ``licence_texts``: whole licences,
    and the headers and opening grants that often stand alone (``<identifier>_<part>.txt``)."""
    folder = files(__package__).joinpath("licence_texts")
    whole = [(file.name.removesuffix(".txt").split("_")[0], file.read_text("utf-8")) for file in folder.iterdir() if file.name.endswith(".txt")]
    return [*NOTICES, *sorted(whole)]


def once(column: Column) -> Column:
    """``column`` as a generated one, which is computed once however often later steps use it."""
    return F.explode(F.array(column))


def word_pairs(text: Column, pair=lambda a, b: F.xxhash64(a, b)) -> Column:
    """Pairs of neighbouring words, in order: letters and digits in lower case, cut at everything else."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    count = lambda w: F.greatest(F.size(w) - 1, F.lit(0))
    pairs = lambda w: F.zip_with(F.slice(w, F.lit(1), count(w)), F.slice(w, F.lit(2), count(w)), pair)
    return F.get(F.transform(F.array(words), pairs), F.lit(0))  # the words are cut once for all uses


def _templates(spark: SparkSession, texts: list[tuple[str, str]], threshold: float) -> list[dict]:
    """What the search needs of each licence text: its pairs, how many of them a match must share, and its keys.

    A stretch with coefficient t shares at least t / (2 - t) of a template's pairs, so of any set of pairs larger
    than the rest it has at least one. The longest pairs are taken as these keys, as ordinary prose has few of them.
    """
    known = spark.createDataFrame(texts, "licence string, text string")
    lengths = word_pairs(F.col("text"), lambda a, b: F.length(a) + F.length(b))
    templates = []
    for row in known.select("licence", word_pairs(F.col("text")).alias("pairs"), lengths.alias("lengths")).collect():
        length = dict(zip(row.pairs, row.lengths))
        if length:
            least = math.ceil(len(length) * threshold / (2 - threshold) - 1e-9)
            keys = sorted(length, key=lambda p: (-length[p], p))[: len(length) - least + 1]
            templates.append({"licence": row.licence, "pairs": list(length), "places": len(row.pairs), "least": least, "keys": keys})
    return templates


def _among(values: list[int]) -> str:
    return f"IN ({', '.join(f'{v}L' if v > -(2**63) else 'BIGINT(-9223372036854775808)' for v in values)})"


def _candidate(template: dict) -> str:
    """SQL: the places in ``pairs`` of a template's pairs, or null where size or keys rule the template out."""
    return f"""CASE WHEN size(pairs) >= {template['least']} AND exists(keys, k -> k {_among(template['keys'])}) THEN named_struct(
        'licence', '{template['licence']}', 'size', {len(template['pairs'])}, 'places', {template['places']}, 'least', {template['least']},
        'at', filter(transform(pairs, (p, i) -> IF(p {_among(template['pairs'])}, i, -1)), i -> i >= 0)) END"""


def _stretches(candidate: Column, threshold: float) -> Column:
    """Stretches of a text (first and last pair) in which a template's pairs outweigh others.

    A shared pair weighs 2 - t and another one -t: a stretch's coefficient is at least t when its weight reaches t times
    the template's size. A stretch ends where it has as many pairs as the template, where its weight is used up, where it
    lost more than a match can spare, or where it is longer than a match can be; it is cut back to where it weighed most.
    """
    spare, longest = 2 * (1 - threshold) * candidate["places"], candidate["places"] * (2 - threshold) / threshold
    # ``after`` places of the template's pairs come before the stretch, ``shared`` are in it.
    stretch = lambda first, last, after, shared: F.struct(first.alias("first"), last.alias("last"), after.alias("after"), shared.alias("shared"))
    none = stretch(F.lit(-1), F.lit(-1), F.lit(0), F.lit(0))
    start = F.struct(F.slice(F.array(none), 1, 0).alias("done"), none.alias("best"), none.alias("now"), F.lit(0.0).alias("weight"), F.lit(0.0).alias("most"))
    closed = lambda s: F.when(s["best"]["shared"] >= candidate["least"], F.concat(s["done"], F.array(s["best"]))).otherwise(s["done"])

    def step(s: Column, at: Column) -> Column:
        now = s["now"]
        left = s["weight"] - threshold * (at - now["last"] - 1)
        complete = now["shared"] >= candidate["places"]
        ends = (now["first"] < 0) | complete | (left <= 0) | (s["most"] - left > spare) | (at - now["first"] >= longest)
        longer = F.when(ends, stretch(at, at, now["after"] + now["shared"], F.lit(1))).otherwise(
            stretch(now["first"], at, now["after"], now["shared"] + 1))
        weight = F.when(ends, 0.0).otherwise(left) + (2 - threshold)
        better = ends | (weight > s["most"] + 1e-9)
        return F.struct(
            F.when(ends, closed(s)).otherwise(s["done"]).alias("done"), F.when(better, longer).otherwise(s["best"]).alias("best"),
            longer.alias("now"), weight.alias("weight"), F.when(better, weight).otherwise(s["most"]).alias("most"))

    return F.aggregate(candidate["at"], start, step, closed)


def _best_apart(found: Column) -> Column:
    """Of stretches in the order of their places, those that no better one overlaps.

    A stretch that loses to its successor returns if that one loses in turn to a stretch further on.
    """
    none = F.get(F.slice(found, 1, 0), F.lit(0))
    start = F.struct(F.slice(found, 1, 0).alias("done"), none.alias("best"), none.alias("lost"))

    def step(s: Column, m: Column) -> Column:
        best, lost = s["best"], s["lost"]
        apart = best.isNull() | (m["first"] > best["last"])
        wins = (m["margin"] > best["margin"]) | ((m["margin"] == best["margin"]) & (m["licence"] < best["licence"]))
        returns = F.coalesce(lost["last"] < m["first"], F.lit(False))
        kept = F.when(apart, best).when(wins & returns, lost)
        return F.struct(
            F.when(kept.isNull(), s["done"]).otherwise(F.concat(s["done"], F.array(kept))).alias("done"),
            F.when(apart | wins, m).otherwise(best).alias("best"),
            F.when(apart | (wins & returns), none).when(wins, best).otherwise(lost).alias("lost"))

    return F.aggregate(found, start, step, lambda s: F.concat(s["done"], F.array(s["best"])))


def find_licences(documents: DataFrame, texts: list[tuple[str, str]] | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, licence, first_word, n_words, dice) for each stretch of a text that is a known licence or notice.

    Texts are compared as words without case, punctuation and line breaks, so wrapped notices, notices within prose and
    whole licences are found alike. Only templates whose size and rarest pairs allow a coefficient of ``threshold``
    are compared. Of overlapping stretches the one that is most above the threshold counts, and of equal
    ones the first identifier. ``first_word`` counts from 1. Documents without a licence, null and empty texts
    and empty tables have no row; repeated documents have a row each. No row is moved or joined, so time and memory
    follow the length of each text. Every stretch with a coefficient of ``threshold`` is found, but for one just at
    it beside further copies of its own pairs. ``texts`` (default: ``licence_texts()``) become part of the plan.
    """
    templates = _templates(documents.sparkSession, licence_texts() if texts is None else texts, threshold)
    keys = sorted({key for template in templates for key in template["keys"]})
    paired = documents.select("doc_id", once(word_pairs(F.col("text"))).alias("pairs"))
    keyed = paired.select("doc_id", "pairs", once(F.expr(f"filter(pairs, p -> p {_among(keys)})")).alias("keys")).where(F.size("keys") > 0)
    candidates = F.expr(f"filter(array({', '.join(map(_candidate, templates))}), c -> size(c.at) >= c.least)")
    compared = keyed.select("doc_id", "pairs", once(candidates).alias("candidates")).where(F.size("candidates") > 0)

    def measured(candidate: Column) -> Column:
        def measure(s: Column) -> Column:
            length = s["last"] - s["first"] + 1
            here = F.slice(candidate["at"], s["after"] + 1, s["shared"])
            shared = F.size(F.array_distinct(F.transform(here, lambda i: F.get("pairs", i))))
            both = F.size(F.array_distinct(F.slice("pairs", s["first"] + 1, length))) + candidate["size"]
            return F.struct(s["first"].alias("first"), s["last"].alias("last"), candidate["licence"].alias("licence"),
                            (2.0 * shared / both).alias("dice"), (2.0 * shared - threshold * both).alias("margin"))

        return F.transform(_stretches(candidate, threshold), measure)

    found = F.array_sort(F.filter(F.flatten(F.transform("candidates", measured)), lambda m: m["dice"] >= threshold))
    measures = compared.select("doc_id", once(found).alias("found")).where(F.size("found") > 0)
    return measures.select("doc_id", F.explode(_best_apart(F.col("found"))).alias("m")).select(
        "doc_id", "m.licence", (F.col("m.first") + 1).alias("first_word"), (F.col("m.last") - F.col("m.first") + 2).alias("n_words"), "m.dice")
