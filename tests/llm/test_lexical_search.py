import math
import random
import re
from collections import Counter

import pytest

from apportion.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(documents, items, most=10):
    counted = [(i, Counter(terms(t))) for i, t in documents]
    n_docs, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(terms(text))
    out = []
    for item, query in queries.items():
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in counted) + 1))) for t in query}
        found = []
        for doc_id, c in counted:
            m = 10 + 90 * c.total() * n_docs // max(total, 1)
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items() if c[t])
            if score > 0:
                found.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item, rank, f[3], -f[0]) for rank, f in enumerate(sorted(found)[:most], 1)]
    return sorted(out, key=repr)


WORDS = ["Ação", "été", "x1", "the", "of", "B2B", "naïve", "zig", "zag", "ß", "1", "rare"] + [f"w{i}" for i in range(60)]


@pytest.mark.parametrize("shard_bytes", [400, 10**7])
def test_equals_scoring_every_document(spark, shard_bytes):
    rng = random.Random(3)
    text = lambda most: " ,".join(rng.choices(WORDS, weights=[200 // (i + 1) + 1 for i in range(len(WORDS))], k=rng.randint(0, most)))
    documents = [(i, text(40)) for i in range(700)] + [(800 + i, "the same zig-zag text, B2B") for i in range(40)]
    documents += [(900, None), (901, ""), (902, " -- !"), (None, "rare RARE été"), (903, "the zag " * 5000), (5, "the rare one"), (904, "x1 " * 70_000)]
    items = [(f"q{i}", text(12)) for i in range(30)] + [("none", None), (None, "rare Zig"), ("q1", "ação"), ("away", "nowhere"), ("same", "zig zag"), ("same", "zig zag")]
    df = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    index = lexical_search.build_index(spark, df, shard_bytes)
    found = lexical_search.search(spark, index, spark.createDataFrame(items, "item_id string, text string"), at_once=12)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == brute(documents, items)


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([("a", "b")], "item_id string, text string")
    index = lexical_search.build_index(spark, documents)
    assert lexical_search.search(spark, index, items).collect() == []
    some = lexical_search.build_index(spark, spark.createDataFrame([(1, "b")], "doc_id long, text string"))
    assert lexical_search.search(spark, some, items.limit(0)).collect() == []
    assert [tuple(r) for r in lexical_search.search(spark, some, items).select("item_id", "rank", "doc_id").collect()] == [("a", 1, 1)]
