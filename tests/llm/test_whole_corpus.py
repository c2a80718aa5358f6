"""The corpus queries against plain versions of what they return, and the pipeline on odd tables."""

import hashlib
import random
import re
import zlib

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from apportion.llm import html_extraction, mixing, personal_data, queries

from ..helpers import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
lower = lambda text: "".join(c.lower() if c.isascii() else c for c in text)


@pytest.fixture(scope="module")
def documents(spark):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").collect()}


def plain_fingerprint(text):
    words = WORD.findall(lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates(spark, documents):
    prints = {i: plain_fingerprint(t) for i, t in documents.items()}
    group = {i: i for i in prints}
    for _ in range(len(prints)):
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if new == group:
            break
        group = new
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicates(spark, data_dir("sf0.001")).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def plain_spans(text):
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = [
        (email, lambda s: True), (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9](?:[\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))), (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    ]
    return [[m.span() for m in re.finditer(pattern, text) if fits(m[0])] for pattern, fits in kinds]


def digest(spans):
    return hashlib.sha256(",".join(f"{kind}:{a}:{b}" for kind, found in zip(personal_data.KINDS, spans) for a, b in found).encode()).hexdigest()


def test_personal_data_spans(spark, documents):
    for r in queries.personal_data_spans(spark, data_dir("sf0.001")).collect():
        spans = plain_spans(documents[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [len(s) for s in spans] and r.base_sha256 == digest(spans)


def test_exact_spans_in_any_layout_and_number(spark):
    rng = random.Random(4)
    texts = ["+1 - 2 - 3 - 4 - 5 - 6 - 7 - 8", "1.2.3.4", "4 1 1 1-1 1 1 1 1 1 1 1 1 1 1 1", "4111 1111 1111 1111 1", ", ".join(f"{rng.randrange(100):02d}" for _ in range(300_000))]
    texts += ["".join(rng.choices("0123456789 -.+()@a", weights=[4] * 10 + [3, 2, 3, 1, 1, 1, 1, 1], k=60)) for _ in range(2000)]
    texts.append(" and ".join(["+49 30 1234567", "10.0.0.1"] * 700))  # made up
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.with_personal_data(df, personal_data.SpanModel())
    for r in found.collect():
        assert [[(s.start, s.end) for s in r.spans if s.kind == k] for k in range(4)] == plain_spans(texts[r.doc_id])


def test_held_out_folds(spark, documents):
    folder = data_dir("sf0.001")
    assert {r.doc_id: r.held_out for r in queries.quality_scores(spark, folder).collect()} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in documents}


def test_pages_cut_off_in_a_tag_and_furniture_in_paragraphs():
    page = "<html><body><article><h1>Title</h1><p>Some text that is long enough to stay here.</p>"
    cut = page + "<a " + " ".join(f'data-{i}="{i}"' for i in range(20_000))
    text = lambda html: [b.text for b in html_extraction.blocks_of(html)]
    assert text(cut) == text(page) == ["Title", "Some text that is long enough to stay here."]
    extra = '<p class="advert">Buy now!</p><p class="cookie-notice">We use cookies.<p>More text.</p><ul><li class="promo"><p>Offer</p><li>Item</ul><h2 class="title">End</h2>'
    assert text(page + extra) == text(page) + ["More text.", "Item", "End"]


def test_mixing_without_some_domains(spark):
    rng = random.Random(2)
    words = {"en": "the of and to in is you that it he".split(), "de": "der die und in den von zu das mit sich".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=rng.randint(20, 60))), lang, 0.5) for i in range(400) for lang in [("de" if i % 40 == 0 else "en")]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, mix_rate double")
    targets = {"en": 0.4, "de": 0.2, "fr": 0.2, "zz": 0.2}
    model = mixing.fit_domains(docs.select("doc_id", "text", F.col("lang").alias("domain")), sorted(targets), documents=100)
    mixed = mixing.mix_to_targets(spark, docs, model, targets)
    assert mixed.columns == ["doc_id", "text", "lang", "mix_tokens", "mix_posterior", "mix_rate", "mix_copies"]
    rows = mixed.collect()
    tokens = {lang: sum(r.mix_tokens * r.mix_rate for r in rows if r.lang == lang) for lang in words}
    assert tokens["de"] / sum(tokens.values()) == pytest.approx(1 / 3, abs=0.02)


def test_pipeline_keeps_texts_that_share_an_id_and_takes_its_own_output(spark, tmp_path):
    base = data_dir("sf0.001")
    kept = corpus_pipeline.run(spark, base)
    assert kept.count() and (again := corpus_pipeline.mix_languages(spark, kept, base)).columns == kept.columns
    assert again.count() == kept.count()
    text = lambda seed: " ".join(random.Random(seed).choices("abcdefghij", k=80))
    rows = [(1, text(1)), (1, text(2)), (1, text(2)), (None, text(3)), (None, text(3)), (None, text(4)), (2, text(1)), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, base).collect()
    assert sorted(map(str, left)) == sorted(map(str, spark.createDataFrame([(1, text(1)), (1, text(2)), (None, text(3)), (None, text(4)), (3, None)], docs.schema).collect()))
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.limit(0).withColumn("lang", F.lit("en")), base).count() == 0, name
