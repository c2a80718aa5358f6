"""Scalar expressions checked row by row against plain Python statements of the same rules."""

import datetime as dt
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from apportion.functions.codes import code_suffix, flag_is, parent_code, path_prefix, strip_blank, trimmed_length
from apportion.functions.dates import month_abbreviation, parse_entry_date, snapshot_matches
from apportion.functions.numeric import display_number, safe_ratio
from apportion.functions.text import fold_text, normalize_text


def _one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


DATES = {
    "2025-03-10": dt.date(2025, 3, 10),
    " 2025-03-10": dt.date(2025, 3, 10),
    "2025-03-10 ": dt.date(2025, 3, 10),
    "2024-6-5": dt.date(2024, 6, 5),
    "2025-12-24 21:46:27": dt.date(2025, 12, 24),
    "2025-02-30": None,
    "2025-13-01": None,
    "0000-01-01": None,
    "31/12/2025": None,
    "n/d": None,
    "": None,
    "2025-03-10T10:00:00": None,
    "2025-03-10  10:00:00": None,
    "20250310": None,
    None: None,
}


def test_parse_entry_date(spark):
    assert _one_col(spark, list(DATES), parse_entry_date) == list(DATES.values())


def test_month_abbreviation(spark):
    got = _one_col(spark, [1, 2, 6, 12, 0, 13, None], month_abbreviation, "int")
    assert got == ["Jan", "Fev", "Jun", "Dez", None, None, None]


@pytest.mark.parametrize(
    "caption,month,expected",
    [("01/Jan", 1, True), ("15/Jan", 1, True), ("01/JUN", 6, True), ("01/jun", 6, True),
     ("01/Jun", 7, False), ("Proposta Inicial", 1, False), (None, 1, False), ("Jan", 1, False),
     ("01/Jan", 0, False), ("01/Jan", 13, False)],
)
def test_snapshot_matches(spark, caption, month, expected):
    assert _one_col(spark, [caption], lambda c: snapshot_matches(c, month)) == [expected]


def test_codes(spark):
    codes = ["00101", "00101.000005", "00101.000005.010", "00101.000005.010.9", "", None]
    assert _one_col(spark, codes, lambda c: path_prefix(c, 1)) == ["00101", "00101", "00101", "00101", "", None]
    assert _one_col(spark, codes, lambda c: path_prefix(c, 2)) == [
        "00101", "00101.000005", "00101.000005", "00101.000005", "", None]
    assert _one_col(spark, codes, parent_code) == [None, "00101", "00101.000005", "00101.000005.010", None, None]
    mgmt = ["9.00101.000005.010", "12.00101.000005.010", "00101.000005", None]
    assert _one_col(spark, mgmt, lambda c: code_suffix(c, 16)) == [
        "00101.000005.010", "00101.000005.010", "00101.000005", None]
    assert _one_col(spark, ["ab  ", "  ab", None], trimmed_length) == [2, 4, None]
    assert _one_col(spark, ["T", "t", "T ", "F", None, "x"], lambda c: flag_is(c, "t")) == [
        True, True, True, False, False, False]
    assert _one_col(spark, [" a b\t", None], strip_blank) == ["a b", None]


def _fold_statement(text):
    # Statement of the fold, written the long way.
    if text is None:
        return ""
    s = text.lower().strip()
    out = []
    for ch in unicodedata.normalize("NFKD", s):
        if unicodedata.combining(ch):
            continue
        if ch in ",.":
            continue
        out.append(ch)
    return "".join(out)


def test_normalize_text_matches_statement(spark):
    # Made-up memo texts with accents, ligatures, full-width letters and odd spacing.
    texts = ["Órgão, Açaí.", "  ﬁnanceiro  Ａ ", "ÇÃO\tá", "", None, "a.b,c d", "İstanbul", "x" * 5000 + "É"]
    got = _one_col(spark, texts, normalize_text)
    assert got == [_fold_statement(t) for t in texts]
    assert all(fold_text(g) == g for g in got)


def test_safe_ratio(spark):
    df = spark.createDataFrame(
        [(Decimal("10.00"), Decimal("4.00")), (Decimal("1.00"), Decimal("0.00")), (None, Decimal("1.00")),
         (Decimal("1.00"), None)],
        "a decimal(18,2), b decimal(18,2)",
    )
    assert [r[0] for r in df.select(safe_ratio(F.col("a"), F.col("b"))).collect()] == [2.5, None, None, None]


def test_display_number(spark):
    got = _one_col(spark, [1234567.891, -1234.5, 0.005, 1.005, 0.0, None], display_number, "double")
    assert got == ["1,234,567.89", "-1,234.50", "0.01", "1.01", "0.00", None]
    pct = _one_col(spark, [0.1234, None], lambda c: display_number(c, percent=True), "double")
    assert pct == ["12.34%", None]
