"""The ledger date parser against a plain-Python statement of the rule, on generated text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from apportion.functions.dates import parse_entry_date

SHAPE = re.compile(r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})( \d{2}:\d{2}:\d{2})?\s*$", re.ASCII)


def statement(text):
    if text is None:
        return None
    m = SHAPE.match(text)
    if not m:
        return None
    y, mo, d = (int(g) for g in m.groups()[:3])
    try:
        return dt.date(y, mo, d) if y > 0 else None
    except ValueError:
        return None


digits = st.text(alphabet="0123456789", min_size=1, max_size=5)
blank = st.sampled_from(["", " ", "  ", "\t"])
time_part = st.one_of(st.just(""), st.builds(lambda h, m, s: f" {h}:{m}:{s}", digits, digits, digits))
shaped = st.builds(lambda a, y, mo, d, t, b: f"{a}{y}-{mo}-{d}{t}{b}", blank, digits, digits, digits, time_part, blank)
noise = st.text(alphabet="0123456789-/: nd", max_size=12)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(shaped, noise, st.none()), min_size=1, max_size=60))
def test_parser_matches_statement(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_entry_date(F.col("t"))).collect()]
    assert got == [statement(t) for t in texts]
