"""Run a function over the texts of a DataFrame in Arrow batches, leaving its other columns as they are."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Bytes of text that one call of the function gets at most, unless a single text is longer.
SLICE_BYTES = 4_000_000


def slices(texts: Sequence[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with at most ``limit`` bytes each, or one longer text."""
    start = total = 0
    for i, text in enumerate(texts):
        if i > start and total + len(text) > limit:
            yield start, i
            start, total = i, 0
        total += len(text)
    if texts:
        yield start, len(texts)


def texts_of(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; a null is an empty text."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def with_text_columns(
    df: DataFrame,
    fields: list[T.StructField],
    function: Callable[[list[bytes]], list[list]],
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """``df`` (or its columns ``keep``) with one new column per field.

    ``function`` gets a list of texts as bytes and returns one list of values per field.
    Rows are neither moved nor joined, so null or repeated ids need no care.
    """
    kept = df.columns if keep is None else keep
    source = df.select(*(df[name] for name in kept), df[text].alias("text to read"))
    schema = T.StructType([df.schema[name] for name in kept] + fields)
    types = [to_arrow_type(field.dataType) for field in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(len(kept)))
            for start, stop in slices(texts):
                columns = [column.slice(start, stop - start) for column in batch.columns[: len(kept)]]
                made = [pa.array(values, kind) for values, kind in zip(function(texts[start:stop]), types)]
                yield pa.RecordBatch.from_arrays(columns + made, names=schema.names)

    return source.mapInArrow(run, schema)
