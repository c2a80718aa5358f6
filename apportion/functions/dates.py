"""Date and period expressions: lenient ledger-date parsing and month captions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from apportion.config import MONTH_ABBREVIATIONS

# yyyy-m-d with 1-2 digit month and day, optionally a space and hh:mm:ss, blanks around.
_ENTRY_DATE_PATTERN = r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})( \d{2}:\d{2}:\d{2})?\s*$"


# White space removed around the date text before parsing.
_BLANKS = " \t\n\r\f\u000b"


def parse_entry_date(text: Column) -> Column:
    """Exported ledger date text -> DATE, or NULL for anything that is not a real date.

    One regular-expression match checks the shape (4-digit year, 1-2 digit month and day,
    optional ' hh:mm:ss', blanks around); the calendar check (30 February, month 13,
    year 0) is left to the strict date parser behind ``try_to_date``.
    """
    day_part = F.substring_index(F.trim(text, F.lit(_BLANKS)), " ", 1)
    shaped = text.rlike(_ENTRY_DATE_PATTERN) & ~day_part.startswith("0000")
    return F.when(shaped, F.try_to_date(day_part, "yyyy-M-d"))


def month_abbreviation(month: Column) -> Column:
    """Month number 1-12 -> Portuguese caption (Jan .. Dez); NULL for anything else."""
    captions = F.array(*[F.lit(a) for a in MONTH_ABBREVIATIONS])
    return F.when(month.between(1, 12), F.element_at(captions, month.cast("int")))


def snapshot_matches(snapshot: Column, month: int) -> Column:
    """True when a plan-snapshot caption holds '/' plus the month's caption, ignoring case.

    A month outside 1-12 matches nothing; a NULL caption never matches.
    """
    if not 1 <= month <= 12:
        return F.lit(False)
    needle = "/" + MONTH_ABBREVIATIONS[month - 1].lower()
    return F.coalesce(F.lower(snapshot).contains(needle), F.lit(False))


def snapshot_months(snapshot: Column, months: list[int]) -> Column:
    """Array of the requested months whose caption the snapshot holds (empty for NULL)."""
    return F.array_compact(
        F.array(*[F.when(snapshot_matches(snapshot, m), F.lit(m)) for m in months])
    )


def snapshot_matches_any(snapshot: Column, months: list[int]) -> Column:
    cond = F.lit(False)
    for m in months:
        cond = cond | snapshot_matches(snapshot, m)
    return cond


def year_bounds(year: int) -> tuple[str, str]:
    """Inclusive first day and exclusive next-year day, as ISO text, for range filters."""
    return f"{year:04d}-01-01", f"{year + 1:04d}-01-01"
