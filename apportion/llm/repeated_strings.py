"""Removal of every string of a given length that occurs earlier in the corpus, to the byte.

Each string of ``length`` bytes is looked up under its anchor, the ``ANCHOR`` bytes in it with the
smallest hash. Equal strings have equal anchors, so only strings with one anchor need comparing.
Neighbouring strings share their anchor; such a run is one record of its anchor, its content and its
place. Later runs of equal content are repeats as a whole. Different runs of one anchor are compared by
a suffix array of the group, which gives every string's longest earlier occurrence. An anchor with very
many different runs is split: there every string is a record of its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apportion.session import run_folder

from .batches import slices, texts_of, with_text_columns
from .suffix_array import earlier_matches

ANCHOR = 32  # bytes, a power of two
RUN_BITS = 7  # of a place: strings in the run
TEXT_BITS = 24  # of a place: the text's hash, which tells rows with one doc_id apart
SLICE = 2_000_000
BYTES_PER_PART = 32_000_000
RUNS_PER_PART = 20_000
LARGE_GROUP = 5_000
NO_ID = -(1 << 63)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a * np.uint64(0xD6E8FEB86659FD93) + b) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(32)


def _hashes(data: np.ndarray) -> dict[int, np.ndarray]:
    """Hash of the bytes from each position on, for lengths ANCHOR and 64."""
    values, width, kept = _mixed(data.astype(np.uint64), np.uint64(1)), 1, {}
    while width < 64:
        values = _mixed(values[:-width], values[width:])
        width *= 2
        if width in (ANCHOR, 64):
            kept[width] = values
    return kept


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    done = 1
    while done * 2 <= width:
        values, done = np.minimum(values[:-done], values[done:]), done * 2
    return np.minimum(values[: len(values) - width + done], values[width - done :]) if done < width else values


def _runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """(anchor, content, text, start, strings) of every run; strings do not cross texts."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    hashes = _hashes(data)
    gram = hashes[ANCHOR]
    anchor = _least(gram, length - ANCHOR + 1)
    # A run ends where a smaller anchor comes in, where its anchor is left behind and where the text ends.
    change = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (gram[: len(anchor) - 1] == anchor[:-1])])
    full = sizes >= length
    first, stop = (ends - sizes)[full], (ends - length + 1)[full]
    change[first] = True
    change[stop[stop < len(change)]] = True
    starts = np.flatnonzero(change)
    text = np.searchsorted(ends, starts, "right")
    strings = np.diff(np.append(starts, len(anchor)))
    inside = starts <= ends[text] - length
    starts, text, strings = starts[inside], text[inside], strings[inside]
    end = starts + strings + length - 1 - 64
    content = _mixed(hashes[64][starts], hashes[64][end])
    content = _mixed(content, hashes[64][np.minimum(starts + 64, end)] + strings.astype(np.uint64))
    return anchor[starts], content, text, starts - (ends - sizes)[text], strings


def _split(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First run of each anchor and content, and later ones. Runs are rows (anchor, content, document, place)."""
    signed = runs.view(np.int64)
    runs = runs[np.lexsort((signed[:, 3], signed[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])
    # Rows that repeat a whole document are in the same place, not in a later one.
    first = runs[new][np.cumsum(new) - 1]
    return runs[new], runs[~new & (runs != first).any(axis=1)]


PACKED = "part int, runs binary, later binary"


def _packed(runs: np.ndarray, parts: int, turn: int) -> Iterator[pa.RecordBatch]:
    """Runs by the part that compares them; those known to be later ones go to any part."""
    if not len(runs):
        return
    firsts, later = _split(runs)
    part = (firsts[:, 0] >> np.uint64(20)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    used, starts = np.unique(part[order], return_index=True)
    rows = [(int(p), firsts[at].tobytes(), b"") for p, at in zip(used, np.split(order, starts[1:]))]
    rows.append((turn % parts, b"", later.tobytes()))
    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], names=["part", "runs", "later"])


FOUND = "anchor long, document long, place long"


def _compared(packed: DataFrame) -> DataFrame:
    """Later runs (anchor null), and first runs whose anchor has other content elsewhere."""

    def compare(table: pa.Table) -> pa.Table:
        rows = [np.frombuffer(b"".join(table[name].to_pylist()), np.uint64).reshape(-1, 4) for name in ("runs", "later")]
        later, open_ = [rows[1]], np.zeros((0, 4), np.uint64)
        if len(rows[0]):
            firsts, more = _split(rows[0])
            same = firsts[1:, 0] == firsts[:-1, 0]
            open_ = firsts[np.append(same, False) | np.insert(same, 0, False)]
            later.append(more)
        repeats = np.concatenate(later)
        both = np.concatenate([repeats, open_]).view(np.int64)
        return pa.table({"anchor": pa.array(both[:, 0], mask=np.arange(len(both)) < len(repeats)), "document": both[:, 2], "place": both[:, 3]})

    return packed.groupBy("part").applyInArrow(compare, FOUND)


def _cuts(texts: list[bytes]) -> set[int]:
    """Where any two of these texts start to differ."""
    texts, cuts = sorted(texts), set()
    for a, b in zip(texts, texts[1:]):
        if a != b:
            cuts.add(len(os.path.commonprefix([a, b])))
    return cuts


def group_repeats(texts: list[bytes], anchors: list[int], length: int) -> list[tuple[int, int, int]]:
    """(text, first, last) for the strings of each text that an earlier text has too.

    All texts hold the same anchor, at ``anchors``, and every string of them holds it. The texts are cut where
    any two of them differ, seen from the anchor, so that pieces either are equal or differ from their inner
    end on. The suffix array is built over the pieces, and matches are measured in bytes.
    """
    left = sorted(_cuts([t[:a][::-1] for t, a in zip(texts, anchors)]), reverse=True)
    right = sorted(_cuts([t[a:] for t, a in zip(texts, anchors)]))
    pieces: dict[tuple[int, bytes], int] = {}
    symbols, at, text_of = [], [], []
    for number, (text, anchor) in enumerate(zip(texts, anchors)):
        places = [0, *(anchor - c for c in left if 0 < c < anchor), *([anchor] if anchor else []), *(anchor + c for c in right if 0 < c < len(text) - anchor), len(text)]
        for start, stop in zip(places, places[1:]):
            # A piece is known by its inner end, which equal strings have at the same distance from the anchor.
            end = stop - anchor if start < anchor else start - anchor
            symbols.append(pieces.setdefault((end, start < anchor, text[start:stop]), len(pieces) + len(texts)))
            at.append(start)
            text_of.append(number)
        symbols.append(number)
        at.append(len(text))
        text_of.append(number)
    found = []
    for i, shared in enumerate(earlier_matches(symbols)):
        number, start = text_of[i], at[i]
        if shared and start <= anchors[number] and (end := at[i + shared]) - start >= length:
            last = min(end - length, at[i + 1] - 1 if start < anchors[number] else start)
            if found and found[-1][0] == number and found[-1][2] == start - 1:
                found[-1] = number, found[-1][1], last
            else:
                found.append((number, start, last))
    return found


def _parts_of(place: Column) -> tuple[Column, Column]:
    """First byte of a run, and its number of strings."""
    return F.shiftright(place, RUN_BITS).bitwiseAND(F.lit((1 << 32) - 1)), place.bitwiseAND(F.lit((1 << RUN_BITS) - 1))


def repeated_strings(spark: SparkSession, documents: DataFrame, length: int = 100, large_group: int = LARGE_GROUP, per_part: int = BYTES_PER_PART) -> DataFrame:
    """(document, text_key, repeats): for each document the runs of strings that start earlier elsewhere.

    ``documents`` has the columns of ``keyed``. A repeat has the first byte and the number of strings.
    """
    if not 64 <= length <= 96 + ANCHOR // 2:  # three hashes of 64 bytes cover the longest run
        raise ValueError(f"strings of 64 to {96 + ANCHOR // 2} bytes can be found, not {length}")
    folder = run_folder(spark, "repeated-strings")
    parts = 1 + (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // per_part

    def read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for batch in batches:
            texts = texts_of(batch.column("text"))
            ids, keys = (batch.column(name).to_numpy().astype(np.int64) for name in ("document", "text_key"))
            for start, stop in slices(texts, SLICE):
                anchor, content, text, first, strings = _runs(texts[start:stop], length)
                text += start
                place = keys[text] << (32 + RUN_BITS) | first << RUN_BITS | strings
                yield from _packed(np.column_stack([anchor, content, ids[text].view(np.uint64), place.view(np.uint64)]), parts, turn := turn + 1)

    found = _compared(documents.select("document", "text_key", "text").mapInArrow(read_runs, PACKED))
    found.write.parquet(f"{folder}/runs")
    found = spark.read.schema(FOUND).parquet(f"{folder}/runs")

    # The texts of runs that share their anchor with other content.
    start, strings = _parts_of(F.col("run.place"))
    text_key = F.shiftright("place", 32 + RUN_BITS)
    asked = found.where("anchor is not null").groupBy("document", text_key.alias("text_key")).agg(F.collect_list(F.struct("anchor", "place")).alias("runs"))
    first_rows = documents.select("document", "text_key", F.col("text").cast("binary").alias("bytes"))
    texts = (
        first_rows.join(asked, ["document", "text_key"]).select("document", "bytes", F.explode("runs").alias("run"))
        .select("run.anchor", "document", "run.place", F.substring("bytes", start.cast("int") + 1, strings.cast("int") + length - 1).alias("bytes"))
    )
    schema = f"{FOUND}, bytes binary"
    texts.write.parquet(f"{folder}/texts")
    texts = spark.read.schema(schema).parquet(f"{folder}/texts")
    large = texts.groupBy("anchor").count().where(F.col("count") > large_group).select("anchor")

    def compare_group(table: pa.Table) -> pa.Table:
        columns = [table[name].to_numpy() for name in ("anchor", "document", "place")]
        order = np.lexsort(columns[::-1])
        anchor, document, place = (column[order] for column in columns)
        bytes_ = table["bytes"].to_pylist()
        bytes_ = [bytes_[i] for i in order]
        new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1])]))
        result = []
        for begin, end in zip(new.tolist(), [*new[1:].tolist(), len(order)]):
            # Copies of a document brought the same run several times.
            rows = [i for i in range(begin, end) if i == begin or place[i] != place[i - 1] or document[i] != document[i - 1]]
            held = [bytes_[i] for i in rows]
            for text, first, last in group_repeats(held, _anchors(held, length), length):
                row = rows[text]
                result.append((document[row], int(place[row]) + (first << RUN_BITS) - (int(place[row]) & (1 << RUN_BITS) - 1) + last - first + 1))
        documents_, places = zip(*result) if result else ((), ())
        return pa.table({"document": pa.array(documents_, pa.int64()), "place": pa.array(places, pa.int64())})

    groups = 1 + texts.count() // RUNS_PER_PART
    small = texts.join(large, "anchor", "left_anti").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("part"))
    small.applyInArrow(compare_group, "document long, place long").write.parquet(f"{folder}/compared")

    def single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for batch in batches:
            texts = texts_of(batch.column("bytes"))
            document, place = (batch.column(name).to_numpy().astype(np.int64) for name in ("document", "place"))
            for start, stop in slices(texts, SLICE // 8):
                hashes = _hashes(np.frombuffer(b"".join(texts[start:stop]), np.uint8))
                sizes = np.array([len(t) for t in texts[start:stop]])
                strings = sizes - length + 1
                within = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
                at = np.repeat(np.cumsum(sizes) - sizes, strings) + within
                one, two = _mixed(hashes[64][at], hashes[64][at + length - 64]), _mixed(hashes[64][at + length - 64], hashes[64][at])
                row = np.repeat(np.arange(start, stop), strings)
                places = (place[row] >> RUN_BITS) + within << RUN_BITS | 1
                yield from _packed(np.column_stack([one, two, document[row].view(np.uint64), places.view(np.uint64)]), parts, turn := turn + 1)

    alone = _compared(texts.join(large, "anchor", "left_semi").select("document", "place", "bytes").mapInArrow(single_strings, PACKED))
    repeats = found.where("anchor is null").drop("anchor").union(spark.read.schema("document long, place long").parquet(f"{folder}/compared"))
    repeats = repeats.union(alone.where("anchor is null").drop("anchor"))
    start, strings = _parts_of(F.col("place"))
    return repeats.groupBy("document", text_key.alias("text_key")).agg(F.collect_list(F.struct(start.alias("start"), strings.alias("strings"))).alias("repeats"))


def _anchors(texts: list[bytes], length: int) -> list[int]:
    """Where each text's first string has its anchor."""
    sizes = np.array([len(t) for t in texts])
    gram = _hashes(np.frombuffer(b"".join(texts), np.uint8))[ANCHOR]
    return gram[(np.cumsum(sizes) - sizes)[:, None] + np.arange(length - ANCHOR + 1)].argmin(axis=1).tolist()


def keyed(documents: DataFrame) -> DataFrame:
    """``documents`` with the order of their texts: ``document`` is the doc_id (null: before all others), and
    ``text_key`` tells different texts with one doc_id apart."""
    return documents.withColumns({
        "document": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)),
        "text_key": F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit((1 << TEXT_BITS) - 1)),
    })


def without_repeats(spark: SparkSession, documents: DataFrame, length: int = 100) -> DataFrame:
    """Every row of ``documents`` (doc_id, text) with its id, ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``removed``.

    A byte goes when it is in a string of ``length`` bytes that also starts earlier: in a document with a smaller
    doc_id, or before in the same text. Strings are judged on the texts as they came. ``removed`` has the start and
    end of every longest run of removed bytes. A null text is empty. Rows equal in doc_id and text have the same
    place and get the same result; different texts with one doc_id, or without one, follow in the order of a hash.
    """
    rows = keyed(documents.select("doc_id", "text"))
    joined = rows.join(repeated_strings(spark, rows, length), ["document", "text_key"], "left").select("doc_id", "text", "repeats")
    fields = [
        T.StructField("kept", T.BinaryType()), T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
        T.StructField("removed", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    ]
    schema = T.StructType([documents.schema["doc_id"], *fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for text, repeats in zip(texts_of(batch.column("text")), batch.column("repeats")):
                made.append(_cut(text, repeats, length))
            arrays = [pa.array(column, kind) for column, kind in zip(zip(*made), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names=schema.names)

    kinds = [pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
    return joined.mapInArrow(cut, schema)


def _cut(text: bytes, repeats: pa.ListScalar, length: int) -> tuple[bytes, int, int, list[dict]]:
    """The text without its repeats, its length, the bytes removed and their runs."""
    if not repeats.is_valid:
        return text, len(text), 0, []
    starts, strings = (repeats.values.field(k).to_numpy() for k in (0, 1))
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate((starts + strings + length - 1)[order])
    new = np.concatenate([[True], starts[1:] > ends[:-1]])
    starts, ends = starts[new].tolist(), ends[np.append(new[1:], True)].tolist()
    kept = b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
    return kept, len(text), len(text) - len(kept), [{"start": a, "end": b} for a, b in zip(starts, ends)]
