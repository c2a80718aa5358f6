import math
import random

import pytest

from apportion.llm import hard_negatives


def brute(rows, positives=5, negatives=10):
    ok = [(i, l, [math.floor(256 * x) for x in v]) for i, l, v in dict.fromkeys((i, l, tuple(v) if v is not None else None) for i, l, v in rows)
          if None not in (i, l, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, label, v in (r for r in ok if r[0] % 10 == 0):
        near = sorted((-sum(a * b for a, b in zip(v, w)), j, k) for j, k, w in ok if j != i)
        for score, j, _ in [n for n in near if n[2] == label][:positives]:
            hard = [n for n in near if n[2] != label and 30 * -score <= 100 * -n[0] <= 90 * -score][:negatives]
            out |= {(i, j, rank, n, -score, -s) for rank, (s, n, _) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("seed", range(3))
def test_equals_all_inner_products(spark, seed):
    rng = random.Random(seed)
    size = [6, 1, 3][seed]
    rows = [(i, rng.choice([0, 0, 0, 1, 2, None]), [rng.choice([rng.gauss(0.2, 1), 0.5]) for _ in range(size)]) for i in range(400)]
    rows += [(400 + i, 1, rows[7][2]) for i in range(60)]  # one vector many times
    rows += rows[:20] + [(None, 1, [1.0] * size), (901, 0, None), (902, 0, [None] * size), (903, 1, [float("nan")] * size), (904, 1, [float("inf")] * size)]
    rows += [(910, 1, []), (920, 2, [0.5])]
    df = spark.createDataFrame(rows, "id long, label int, vector array<float>").repartition(3)
    rows = [(r.id, r.label, r.vector) for r in df.collect()]
    found = hard_negatives.mine_hard_negatives(spark, df, df.id % 10 == 0, scale=256, at_once=30)
    assert {tuple(r) for r in found.collect()} == brute(rows)
    assert found.count() == len(brute(rows))


def test_small_trees_and_large_numbers(spark):
    rng = random.Random(5)
    rows = [(i, i % 3, [rng.gauss(0, 2000.0), rng.gauss(0, 3.0)]) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, label int, vector array<double>")
    tree = hard_negatives.pack_tree(spark, df, 256, per_tree=40, leaf=8)
    assert tree.count() > 4
    found = hard_negatives.mine_hard_negatives(spark, df, df.id % 10 == 0, scale=256)
    assert {tuple(r) for r in found.collect()} == brute(rows)


def test_empty_table(spark):
    df = spark.createDataFrame([], "id long, label int, vector array<float>")
    assert hard_negatives.mine_hard_negatives(spark, df, df.id % 10 == 0).collect() == []
