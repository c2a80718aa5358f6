"""Corpus operators against brute-force versions on small rows. All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from apportion.llm import decontamination, html_extraction, katz, licences, mixing, ngram_ratio, personal_data, quality_attention
from apportion.llm import simhash_index, token_lengths

SYLLABLES = "ba ke li mo nu pa re si to vu".split()


def words(n, seed):
    r = random.Random(seed)
    return [("".join(r.choices(SYLLABLES, k=r.randint(1, 3)))) for _ in range(n)]


def prose(n, seed):
    return " ".join(words(n, seed))


ODD_TEXTS = [None, "", " \n\t ", "one", "é" * 3000, "a b " * 9000, "\x00 nul", "LONG" * 40_000]


def documents(spark, texts, **extra):
    """Rows with a null id, repeated rows and columns named like the operators' own."""
    rows = [(i, t, "clash", 0.5) for i, t in enumerate(texts)]
    rows += [(None, "no id here", "clash", 0.5), rows[-1], rows[-1]]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, score double")


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    texts = [prose(40, s) for s in range(20)] + ["One TWO", "x", "", None]
    rows = simhash_index.with_fingerprint(documents(spark, texts), keep=["doc_id", "text"]).collect()
    for row in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert row.fingerprint % 2**64 == bits


def test_groups_are_all_chains_of_close_fingerprints(spark):
    r = random.Random(5)
    centres = [r.getrandbits(64) for _ in range(40)]
    prints = [0, 0, 7]
    for centre in centres:
        value = centre
        for _ in range(r.randint(1, 8)):  # a chain: each link flips up to three bits
            prints.append(value)
            for bit in r.sample(range(64), r.randint(0, 4)):
                value ^= 1 << bit
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    df = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    got = {x.doc_id: x.component_id for x in simhash_index.near_duplicate_groups(spark, df).collect()}
    root = list(range(len(prints)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    assert got == {i: find(i) for i in range(len(prints))}
    assert simhash_index.near_duplicate_groups(spark, df.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model(spark):
    texts = [prose(60, s) for s in range(30)] + [None, ""]
    return texts, katz.fit_katz(spark, spark.createDataFrame([(t,) for t in texts], "text string"), tokens_per_part=200, frequent_pairs=900)


def test_backoff_model_sums_to_one_after_every_history(model):
    texts, m = model
    assert m.parts > 1
    pairs = Counter()
    for text in texts:
        before = katz.START
        for word in [*(text or "").encode().split(), katz.END]:
            pairs[before, m.id_of(word)] += 1
            before = m.id_of(word)
    after = {h for h, _ in pairs}
    for h in after:
        total = 0.0
        for w in np.flatnonzero(m.unigram):
            n = pairs[h, int(w)]
            kept = n * (m.discount[n] if n <= katz.KEPT_COUNT else 1)
            total += kept / m.history[h] if n else m.backoff[h] * m.unigram[w]
        assert total == pytest.approx(1, abs=1e-9)


def test_document_scores_follow_the_counts(spark, model):
    texts, m = model
    asked = [texts[0], "kekeke unseen wordlike", *ODD_TEXTS]
    rows = katz.score_documents(documents(spark, asked), m).collect()
    assert len(rows) == len(asked) + 3
    counts = Counter(w for t in texts for w in [*(t or "").lower().encode().split(), katz.END])
    total = sum(counts.values())
    by_id = {r.doc_id: r for r in rows}
    for i, text in enumerate(asked):
        tokens = [*(text or "").lower().encode().split(), katz.END]
        expected = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert by_id[i].base_score == pytest.approx(expected, rel=1e-9)
        assert (by_id[i].n_tokens, by_id[i].train_tokens) == (len(tokens), total)
        assert by_id[i].n_known == sum(counts[w] > 0 for w in tokens)
        assert math.isfinite(by_id[i].score) and by_id[i].score < 0


def test_scores_do_not_depend_on_where_pairs_are_kept(spark, model):
    texts, m = model
    assert 0 < len(m.frequent) <= 900
    train = spark.createDataFrame([(t,) for t in texts], "text string")
    asked = documents(spark, [*texts, *ODD_TEXTS])
    score = lambda m: sorted((r.doc_id or -1, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in katz.score_documents(asked, m).collect())
    expected = score(m)
    for parts, frequent in ((200, 0), (10**6, 10**6)):
        assert score(katz.fit_katz(spark, train, tokens_per_part=parts, frequent_pairs=frequent)) == expected


def test_edited_passages_are_found_and_others_left_alone(spark):
    passages = [prose(30, 100 + s) for s in range(12)]
    r = random.Random(1)
    texts = []
    for passage in passages:
        edited = list(passage.upper())
        for _ in range(len(passage) // 12):
            at = r.randrange(len(edited))
            edited[at : at + 1] = r.choice([[], ["X"], [edited[at], "Y"]])
        texts.append(prose(50, r.random()) + " \n " + "".join(edited) + " " + prose(50, r.random()))
    clean = [prose(120, 900 + s) for s in range(12)]
    benchmark = spark.createDataFrame([*enumerate(passages), (98, None), (99, "tiny")], "item_id long, text string")
    found = decontamination.with_benchmark_matches(documents(spark, texts + clean + ODD_TEXTS), benchmark, block_characters=1500)
    for row in found.where("doc_id is not null").collect():
        assert [m.item_id for m in row.matches] == ([row.doc_id] if row.doc_id < 12 else [])
        if row.doc_id < 12:
            assert abs(row.matches[0].position - row.text.index(" \n ") - 3) < 25
    assert decontamination.with_benchmark_matches(documents(spark, texts), benchmark.limit(0)).where("size(matches) > 0").count() == 0


def page(article, kind="post-17"):
    return (
        f"<html><head><title>T</title><style>p{{}}</style><script>var a='<p>no';</script></head><body><header>Site</header>"
        f"<nav><a href=x>Menu</a></nav><div class='{kind}'>{article}<div class='comments'><p>{prose(80, 3)}</p></div></div>"
        f"<!-- <p>hidden</p> --><aside>{prose(30, 4)}</aside><footer>&copy; us"
    )


def test_article_text_without_the_page_around_it(spark):
    body = f"<h1>A &amp; B</h1><p>{prose(50, 1)}<p>Two\n  <b>bold<br>words</p>"
    rows = [(1, "http://h.example/a", page(body)), (2, "http://h.example/b", page("<p>short</p>", "post-3")), (3, None, None),
            (4, "odd", "<p"), (5, "http://h.example/c", "<div class=ad>buy</div>"), (5, "http://h.example/c", "plain")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = html_extraction.extract_pages(spark, df).collect()
    text = {r.page_id: r.text for r in got}
    assert len(got) == 6 and all(r.n_chars == len(r.text) for r in got)
    assert text[1] == f"A & B\n\n{prose(50, 1)}\n\nTwo bold words"
    assert text[2] == "short" and text[3] == ""
    assert sorted(r.text for r in got if r.page_id == 5) == ["", "plain"]


def extracted(spark, pages):
    df = spark.createDataFrame([(i, f"http://{i}.example/", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in html_extraction.extract_pages(spark, df).orderBy("page_id").collect()]


def test_articles_with_containers_inside_are_whole(spark):
    long, intro, end = prose(300, 1), prose(8, 2), prose(20, 3)
    inner = f"<h1>Title</h1><p>{intro}</p><div class=content><p>{long}</p></div>"
    sections = f"<section class=a><p>{intro}</p></section><section class=b><p>{long}</p></section><section class=c><p>{end}</p></section>"
    menu = "<nav><a href=x>Menu</a></nav><div class=top>Call us</div>"
    pages = [f"<body>{menu}<article>{inner}</article>", f"<body>{menu}<div class=post>{inner}</div>",
             f"<body>{menu}<article>{sections}</article>", f"<body>{menu}<div class=post>{sections}</div>"]
    assert extracted(spark, pages) == [f"Title\n\n{intro}\n\n{long}"] * 2 + [f"{intro}\n\n{long}\n\n{end}"] * 2


def test_pages_are_not_lost_in_their_head_or_wrappers(spark):
    article, text = f"<h1>Title</h1><p>{prose(60, 1)}</p>", f"Title\n\n{prose(60, 1)}"
    around = "<nav><a href=x>Menu</a></nav>", f"<div class=sidebar><p>{prose(9, 2)}</p></div><footer>{prose(90, 3)}</footer>"
    pages = [f"<html><head><title>T</title><meta charset=utf-8><body>{article}", f"<head><title>T</title>{article}",
             f"<body><form id=page>{around[0]}<div>{article}</div>{around[1]}</form>",
             f"<body><div class='content-sidebar-wrap'>{around[0]}<div>{article}</div>{around[1]}</div>",
             f"<body><form><div class='has-comments comments'><article>{article}</article></div></form>",
             f"<body><div>{article}</div><form><p>{prose(20, 4)}</p></form><div class=comments><article>{prose(900, 5)}</article></div>"]
    assert extracted(spark, pages) == [text] * len(pages)


def test_text_counts_match_a_plain_count(spark):
    repeated = prose(12, 1)
    texts = [prose(100, 2), f"{repeated} x {repeated}\nline a\nline a\n\n", "a # b | c <d>", *ODD_TEXTS]
    rows = ngram_ratio.with_quality_rules(documents(spark, texts), np.zeros(ngram_ratio.BUCKETS)).where("doc_id is not null").collect()
    for row in rows:
        text = row.text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        times = Counter(windows)
        covered = {j for i, x in enumerate(windows) if times[x] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert row.n_words == len(w) and row.word_chars == sum(map(len, w)) and row.n_repeat_words == len(covered)
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text)) and row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w)) and row.kept == (not row.base_failed)


def test_trusted_style_gets_the_higher_ratio(spark):
    good, bad = [prose(60, s) for s in range(30)], [f"{prose(60, 50 + s).upper()}!!" for s in range(30)]
    df = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 15)) for i in range(60)], "doc_id long, quality int")
    rows = ngram_ratio.with_quality_rules(df, ngram_ratio.fit_log_ratio(df, labels)).collect()
    assert min(r.log_ratio for r in rows if r.doc_id < 30) > max(r.log_ratio for r in rows if r.doc_id >= 30)
    assert not ngram_ratio.fit_log_ratio(df, labels.limit(0)).any()


def test_quality_classifier_holds_on_unseen_documents(spark):
    texts = [prose(150, s) for s in range(60)] + [" ".join(f"{w}###" for w in words(150, 99 + s)) for s in range(60)]
    df = documents(spark, texts + ODD_TEXTS)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(None, 1), (1, None)], "doc_id long, quality int")
    fitted = quality_attention.fit_quality(df, labels)
    scored = quality_attention.with_quality(df, fitted, "quality").collect()
    assert len(scored) == df.count() and all(0 <= r.quality <= 1 for r in scored)
    assert all((r.quality >= 0.5) == (r.doc_id < 60) for r in scored if r.doc_id is not None and r.doc_id < 120)
    assert quality_attention.fit_quality(df, labels.where("quality = 1")) is None
    assert {r.quality for r in quality_attention.with_quality(df, None, "quality").collect()} == {0.5}


def luhn(number):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(number))) % 10 == 0


PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x.lstrip("0")[:4] or 0) < 256 for x in s.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(re.sub(r"\D", "", s)) <= 19 and luhn(re.sub(r"\D", "", s))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(re.sub(r"\D", "", s)) <= 15),
]


def test_certain_personal_data_equals_the_plain_patterns(spark):
    # Invented addresses and numbers; none belongs to anyone.
    parts = ["a.b@mail.example.com", "x@y", "u@v.w@z.example", "10.0.0.255", "1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+1 (202) 555-0100", "+12", "(202) 555-0100", "é😀", "0" * 300, "+1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7", "00010.1.1.1"]
    r = random.Random(3)
    texts = [r.choice([" ", ", ", "", "x"]).join(r.choices(parts, k=6)) for _ in range(80)] + ODD_TEXTS
    found = personal_data.with_personal_data(documents(spark, texts), personal_data.SpanModel(), column="found").where("doc_id is not null")
    for row in found.withColumn("redacted", personal_data.redact(F.col("text"), F.col("found"))).collect():
        text = row.text or ""
        expected = [(k, m.start(), m.end()) for k, (_, p, ok) in enumerate(PATTERNS) for m in re.finditer(p, text) if ok(m[0])]
        assert [(s.kind, s.start, s.end) for s in row.found] == expected
        at, pieces = 0, []
        for start, end, kind in sorted((s, e, k) for k, s, e in expected):
            if start >= at:
                pieces += [text[at:start], f"[{PATTERNS[kind][0].upper()}]"]
            at = max(at, end)
        assert (row.redacted or "") == "".join(pieces) + text[at:]


def test_trees_add_numbers_that_look_like_certain_ones(spark):
    # Invented numbers in the range kept for fiction.
    texts = [f"{prose(5, s)} +1 (202) 555-01{s:02d} {prose(5, s)}, 1234567890{s:04d} id" for s in range(90)]
    texts.append("call me on (202) 555-0199 or so")
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = personal_data.with_personal_data(df, personal_data.fit_spans(df)).where("doc_id = 90").first().spans
    assert [texts[90][s.start : s.end] for s in spans] == ["(202) 555-0199"] and not spans[0].certain
    assert personal_data.fit_spans(df.limit(0)) == personal_data.SpanModel()


def test_candidates_of_all_documents_are_learnt_from(spark):
    # Invented numbers and addresses. Texts without candidates must not crowd out those with some.
    texts = [f"{prose(3, i)} +1 202 555 {i:04d}, a{i}@mail.example, 10.0.{i}.{i * 9}, 4111 1111 1111 1{i:03d}" for i in range(120)]
    few = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    many = few.union(spark.range(1000, 251_000).select("id", F.lit("no numbers")))
    model = personal_data.fit_spans(few)
    assert set(model.thresholds) == {0, 1, 2, 3} and personal_data.fit_spans(many) == model


def test_personal_data_trees_do_not_carry_the_plan_of_the_search(spark, monkeypatch, capsys):
    # Each of their many passes would plan it again and keep it in the driver's memory.
    plans, fit = [], personal_data.GBTClassifier.fit

    def noted(trees, counts):
        capsys.readouterr()
        counts.explain(extended=True)
        plans.append(capsys.readouterr().out)
        return fit(trees, counts)

    monkeypatch.setattr(personal_data.GBTClassifier, "fit", noted)
    personal_data.fit_spans(spark.createDataFrame([(1, "call +1 202 555 0143")], "doc_id long, text string"))  # made up for the test
    assert len(plans) == 1 and "features" in plans[0] and "regexp_extract_all" not in plans[0]


def test_other_layouts_of_personal_data_are_found(spark):
    # Invented numbers and addresses; the corpus around them has none in an exact form.
    hits = ["06 12 34 56 78", "030 1234567", "06-98-11-22-33", "612 345 679", "jo.doe (at) mail.example", "jo [at] mail [dot] example",
            "4111.1111.1111.1111", "(202) 555-0199", "2001:db8::7:17"]
    others = ["on 01.02.2023 10:30", "1234.5678.9012.3456", "version 1.2.3", "from 12 345 678 to", "01.02.2023 - 03.04.2024"]
    texts = [f"{prose(4, i)} {x} {prose(4, i)}" for i, x in enumerate(hits + others)]
    plus = [f"{prose(4, i)} +1 202 555 01{i:02d}, a{i}@mail.example, 10.0.{i}.{i * 9}, 4111 1111 1111 11{i:02d} {prose(4, i)}" for i in range(99)]
    for around in ([], plus):
        df = spark.createDataFrame(list(enumerate(texts + around)), "doc_id long, text string")
        found = personal_data.with_personal_data(df, personal_data.fit_spans(df)).where(F.col("doc_id") < len(texts)).orderBy("doc_id").collect()
        assert [sorted({r.text[s.start : s.end] for s in r.spans}) for r in found] == [[x] for x in hits] + [[]] * len(others)


def test_rates_bring_domains_to_their_targets(spark):
    accents = {"one": "ö", "two": "ñ"}
    rows = [(i, " ".join(w + accents[d] for w in words(60, i)), d) for i, d in enumerate(["one"] * 60 + ["two"] * 20)]
    df = spark.createDataFrame(rows + [(None, None, None), (80, "", "one")], "doc_id long, text string, words string")
    fitted = mixing.fit_domains(df.withColumnRenamed("words", "domain"), ["one", "two"])
    mixed = mixing.mix_to_targets(spark, df, fitted, {"one": 0.5, "two": 0.5}).collect()
    total = [sum(r.mix_rate * r.mix_tokens * r.mix_posterior[k] for r in mixed) for k in (0, 1)]
    assert len(mixed) == 82 and total[0] == pytest.approx(total[1], rel=1e-3)
    assert all(r.mix_rate >= 0 for r in mixed) and {r.mix_rate for r in mixed if not r.text} == {1.0}
    assert {r.mix_rate for r in mixing.mix_to_targets(spark, df, None, {"one": 0.5, "two": 0.5}).collect()} == {1.0}


def pairs_of(text):
    found = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(found, found[1:]))


def dice(a, b):
    return 2 * len(set(a) & set(b)) / (len(set(a)) + len(set(b)))


def licence_rows(spark, contents, templates=None):
    rows = licences.find_licences(documents(spark, contents), templates).where("doc_id is not null").distinct().collect()
    return {i: sorted((r for r in rows if r.doc_id == i), key=lambda r: r.first_word) for i in range(len(contents))}


def test_a_licence_is_found_where_any_stretch_is_close_enough(spark):
    templates = [("A", "ba ke li mo nu pa"), ("B", "re si to vu ba ke li mo re to"), ("C", "to to")]
    r = random.Random(4)
    texts = []
    for i in range(300):  # a template with some words changed, left out or added, between other words
        part = r.choice(templates)[1].split()
        for _ in range(r.randint(0, 3)):
            at = r.randrange(len(part))
            part[at:at + r.randint(0, 1)] = r.choices(["xa", "xe", "xi"], k=r.randint(0, 2))
            part = part or ["xa"]
        texts.append(" ".join([*r.choices(["za", "ze", "zi"], k=r.randint(0, 6)), *part, *r.choices(["za", "ze"], k=r.randint(0, 6))]))
    got = licence_rows(spark, texts, templates)
    for i, text in enumerate(texts):
        pairs = pairs_of(text)
        stretches = [pairs[a:b] for a in range(len(pairs)) for b in range(a + 1, len(pairs) + 1)]
        assert bool(got[i]) == any(dice(s, pairs_of(t)) >= 0.8 for s in stretches for _, t in templates), text
        for row in got[i]:
            stretch = pairs[row.first_word - 1 : row.first_word + row.n_words - 2]
            assert row.dice == pytest.approx(max(dice(stretch, pairs_of(t)) for n, t in templates if n == row.licence)) and row.dice >= 0.8


def test_whole_licences_wrapped_notices_and_notices_in_prose(spark):
    whole = {name: text for name, text in licences.licence_texts() if len(text) > 900}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"} <= set(whole)
    grant = whole["MIT"].split("\n\n")[0]
    mixed = f"{prose(40, 1)} released\nunder the MIT\n  License {prose(400, 2)}\n{whole['BSD-3-Clause']}{prose(200, 3)} {whole['MIT']}{whole['MIT']}"
    texts = [*whole.values(), grant, mixed, prose(3000, 4), "Released under the MIT License.\n" * 3000, *ODD_TEXTS]
    got = licence_rows(spark, texts)
    names = [[row.licence for row in got[i]] for i in range(len(texts))]
    assert names[: len(whole)] == [[name] for name in whole]
    assert names[len(whole) :][:4] == [["MIT"], ["MIT", "BSD-3-Clause", "MIT", "MIT"], [], ["MIT"] * 3000]
    assert not any(names[len(whole) + 4 :])
    assert got[len(whole) + 1][0].first_word == 41 and got[len(whole) + 1][0].n_words == 5
    assert licences.find_licences(documents(spark, ["x"]).limit(0)).count() == 0


def test_length_histogram_answers_every_limit(spark):
    r = random.Random(2)
    lengths = [r.choice([0, 3, 5, 40, 41, 99, r.randint(0, 200)]) for _ in range(500)]
    counted = token_lengths.count_lengths(spark.createDataFrame([(n,) for n in lengths], "n_tokens long"))
    rows = token_lengths.length_histogram(counted, span=16).collect()
    assert {x.length for x in rows} == set(lengths)
    for x in rows:
        assert x.documents == lengths.count(x.length) and x.documents_longer == sum(n > x.length for n in lengths)
        assert x.truncated_tokens == sum(min(n, x.length) for n in lengths)
        assert x.tokens_up_to == sum(n for n in lengths if n <= x.length) and x.all_tokens == sum(lengths)
        assert x.quantile == pytest.approx(sum(n <= x.length for n in lengths) / len(lengths))


def test_benchmark_blocks_are_searched_one_after_another(spark):
    passages = [prose(30, 1000 + i) for i in range(12)]
    benchmark = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    texts = [f"{prose(50, i)} {passages[i]} {prose(20, i + 50)} {passages[-1 - i]}" for i in range(6)]
    found = {}
    for size in (100, 5_000_000):  # many blocks, and one
        with_matches = decontamination.with_benchmark_matches(documents(spark, [*texts, *ODD_TEXTS]), benchmark, block_characters=size)
        assert with_matches._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
        found[size] = {(r.doc_id, m.item_id, m.position, m.edits) for r in with_matches.collect() for m in r.matches}
    assert found[100] == found[5_000_000]
    assert {(i, item) for i, item, _, edits in found[100] if edits == 0} >= {(i, k) for i in range(6) for k in (i, 11 - i)}


def test_totals_at_limits_that_no_document_has(spark):
    lengths = [0, 3, 3, 40, 100, 5000]
    table = spark.createDataFrame([(n,) for n in lengths], "n_tokens long")
    limits = [0, 1, 3, 41, 4096, 10**9]
    rows = token_lengths.totals_at_limits(token_lengths.count_lengths(table), limits).collect()
    assert [tuple(r) for r in rows] == [(k, sum(n > k for n in lengths), sum(min(n, k) for n in lengths)) for k in limits]
    none = token_lengths.count_lengths(table.limit(0))
    assert [tuple(r) for r in token_lengths.totals_at_limits(none, [7]).collect()] == [(7, 0, 0)]
    assert token_lengths.length_histogram(none).count() == 0


def test_token_counts_of_odd_texts(spark):
    ranks = token_lengths.read_ranks()
    rows = token_lengths.with_token_count(documents(spark, [*ODD_TEXTS, "hello world"]), ranks, "tokens").where("doc_id is not null").collect()
    encode = token_lengths._encoder(ranks).encode_ordinary
    assert all(r.tokens == len(encode(r.text or "")) for r in rows)
    assert hashlib.sha256(ranks).hexdigest() == hashlib.sha256(token_lengths.read_ranks()).hexdigest()
