"""Validation of raw ledger extract rows into typed ledger rows or quarantine reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apportion.config import JobConfig
from apportion.functions.codes import code_suffix
from apportion.functions.dates import parse_entry_date

LEDGER_COLUMNS = [
    "entry_id", "company_id", "entry_date", "posted_at", "batch_id", "mgmt_code", "cc", "kind",
    "amount", "document_no", "memo",
]
REJECT_COLUMNS = ["entry_id", "batch_id", "reason"]


def _kind(config: JobConfig) -> Column:
    return F.lower(F.trim(F.col("kind")))


def with_checks(raw: DataFrame, config: JobConfig) -> DataFrame:
    """Add the parsed date and ``reason``: the first failed check, NULL for a valid row."""
    kind = _kind(config)
    parsed = raw.withColumn("_day", parse_entry_date(F.col("entry_date")))
    reason = (
        F.when(F.col("_day").isNull(), F.lit("bad_date"))
        .when(F.col("mgmt_code").isNull(), F.lit("no_code"))
        .when(kind.isNull() | ~kind.isin(config.expense_kind, config.revenue_kind), F.lit("bad_kind"))
        .when(F.col("amount").isNull(), F.lit("no_amount"))
    )
    return parsed.withColumn("reason", reason)


def valid_rows(checked: DataFrame, config: JobConfig) -> DataFrame:
    """Typed ledger rows: parsed date, cost-centre key and upper-case trimmed kind; other
    columns unchanged. Adds ``entry_month`` (yyyyMM) for partitioning."""
    return checked.where(F.col("reason").isNull()).select(
        "entry_id",
        "company_id",
        F.col("_day").alias("entry_date"),
        "posted_at",
        "batch_id",
        "mgmt_code",
        code_suffix(F.col("mgmt_code"), config.cc_key_length).alias("cc"),
        F.upper(F.trim(F.col("kind"))).alias("kind"),
        "amount",
        "document_no",
        "memo",
        (F.year("_day") * 100 + F.month("_day")).cast("int").alias("entry_month"),
    )


def rejected_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
