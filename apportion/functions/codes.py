"""Expressions over dotted cost-centre codes and ledger management codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path_prefix(code: Column, level: int) -> Column:
    """Text before the ``level``-th '.', or the whole code when it has fewer dots.

    ``substring_index`` already returns the whole string when the delimiter occurs
    fewer than ``level`` times.
    """
    return F.substring_index(code, ".", level)


def parent_code(code: Column) -> Column:
    """Text before the last '.', NULL when the code has no dot."""
    return F.when(code.contains("."), F.regexp_extract(code, r"^(.*)\.[^.]*$", 1))


def code_suffix(code: Column, length: int = 16) -> Column:
    """Last ``length`` characters, the whole code when shorter, NULL when NULL."""
    return F.right(code, F.lit(length))


def trimmed_length(text: Column) -> Column:
    """Number of characters without trailing blanks."""
    return F.length(F.rtrim(text))


def dot_count(code: Column) -> Column:
    return F.length(code) - F.length(F.regexp_replace(code, r"\.", ""))


def flag_is(flag: Column, value: str) -> Column:
    """A 'T'/'F'-style flag equals ``value`` once trimmed and ignoring case; NULL is False."""
    return F.coalesce(F.lower(F.trim(flag)) == value.lower(), F.lit(False))


def strip_blank(text: Column) -> Column:
    """Remove white space (blanks, tabs, line breaks) at both ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
