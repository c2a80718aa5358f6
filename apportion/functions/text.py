"""Free-text folding for matching memos and labels.

Spark SQL has no Unicode compatibility decomposition (NFKD), so the fold runs
as an Arrow-batched pandas UDF: one vectorised call per batch, no per-row
serialisation. Apply it to distinct values where possible.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_DROP = str.maketrans("", "", ",.")


def fold_text(text: str | None) -> str:
    """NULL -> '', lower-case, strip white space at both ends, NFKD, drop combining marks,
    remove ',' and '.'. Inner white space is kept."""
    if text is None:
        return ""
    s = text.lower().strip()
    s = unicodedata.normalize("NFKD", s)
    s = "".join(ch for ch in s if unicodedata.combining(ch) == 0)
    return s.translate(_DROP)


@pandas_udf(StringType())
def _fold_batch(texts: pd.Series) -> pd.Series:
    return pd.Series([fold_text(None if t is None or t is pd.NA else t) for t in texts], dtype=object)


def normalize_text(text: Column) -> Column:
    """Column form of :func:`fold_text`."""
    return _fold_batch(text)

