import random

import pytest

from apportion.llm import repeated_strings
from apportion.llm.suffix_array import earlier_matches, suffix_array


def test_suffix_array_equals_sorting():
    rng = random.Random(1)
    for _ in range(3000):
        symbols = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randint(0, 30))]
        assert suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])

        def shared(i, j):
            k = 0
            while i + k < len(symbols) and symbols[i + k] == symbols[j + k]:
                k += 1
            return k

        assert earlier_matches(symbols) == [max((shared(i, j) for j in range(i)), default=0) for i in range(len(symbols))]


def brute(documents, length=100):
    """What is left of each text; documents come in the order of their ids."""
    seen, out = set(), []
    for text in documents:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - length + 1):
            if (string := data[i : i + length]) in seen:
                gone.update(range(i, i + length))
            seen.add(string)
        runs = sum(i - 1 not in gone for i in gone)
        out.append((len(data), len(gone), runs, bytes(b for i, b in enumerate(data) if i not in gone)))
    return out


def corpus(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 9))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passages, line = [text(rng.randint(12, 60)) for _ in range(12)], text(13)
    documents = []
    for _ in range(150):
        parts = [rng.choice([text(rng.randint(0, 40)), rng.choice(passages), rng.choice(passages)[rng.randint(0, 90) :], line]) for _ in range(rng.randint(0, 6))]
        documents.append(rng.choice([" ", "\n", ""]).join(parts))
    documents += documents[:25] + [d.replace("a", "x", 3) for d in documents[30:60]] + ["a" * 350, "ab" * 180, "a" * 101, "-" * 99, "-" * 100, "-" * 100, "", None]
    documents += [line + text(30) for _ in range(40)]
    return documents


@pytest.mark.parametrize("seed, large_group", [(1, 5000), (2, 5000), (3, 6)])
def test_equals_looking_at_every_string(spark, monkeypatch, seed, large_group):
    texts = corpus(seed)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    find = repeated_strings.repeated_strings
    monkeypatch.setattr(repeated_strings, "repeated_strings", lambda *a: find(*a, large_group=large_group, per_part=9000))
    got = {r.doc_id: (r.n_bytes, r.n_removed, len(r.removed), bytes(r.kept)) for r in repeated_strings.without_repeats(spark, df).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts)


def test_odd_rows(spark):
    text, other = "The quick brown fox jumps over the lazy dog. " * 2 + "And then it rests for a while.", "x" * 90
    rows = [(5, text), (5, text), (None, other), (None, other + text), (7, other + text), (8, None), (5, "short"), (9, text)]
    got = [(r.doc_id, r.n_bytes, r.n_removed) for r in repeated_strings.without_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    n = len(text)
    expected = [(None, 90, 0), (None, n + 90, 0), (5, n, n), (5, n, n), (5, 5, 0), (7, n + 90, n + 90), (8, 0, 0), (9, n, n)]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_strings.without_repeats(spark, empty).collect() == []
