"""Column expressions that render the reconciliation report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The report layout, line for line; %s slots are filled in this order:
# window start, window end, created time, total count, total amount,
# valid count, valid amount, validation rate, fraud count, fraud amount,
# fraud rate, valid amount, fraud amount, total amount.
REPORT_TEMPLATE = """
=====================================
   RECONCILIATION REPORT
   Window : %s -> %s
   Created: %s UTC
=====================================

INGRESS SUMMARY
  Total Transactions : %s
  Total Ingress Amt  : $%s

VALIDATED (NON-FRAUD)
  Transaction Count  : %s
  Validated Amount   : $%s  (%s%%)

FRAUD BLOCKED
  Transaction Count  : %s
  Fraud Amount       : $%s  (%s%%)

RECONCILIATION CHECK
  Validated          : $%s
+ Fraud Blocked      : $%s
                       ---------------------
= Total Ingress      : $%s  (Balanced)
=====================================
"""


def count_text(c: Column) -> Column:
    """Integer with comma thousands separators."""
    return F.format_number(c, 0)


def money_text(c: Column) -> Column:
    """Amount with comma thousands separators and two decimals."""
    return F.format_number(c, 2)


def rate_text(c: Column) -> Column:
    """Percentage with one decimal (half-even on the double, like Python's format)."""
    return F.regexp_replace(F.format_number(c, 1), ",", "")


def iso_text(ts: Column) -> Column:
    """ISO-8601 text of a UTC timestamp, the fraction shown only when non-zero."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.when(frac == 0, base).otherwise(F.concat(base, F.date_format(ts, ".SSSSSS")))


def seconds_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def report_name(end: Column) -> Column:
    """File name of a period's report: the period end to the second."""
    return F.concat(F.lit("reconciliation_"), F.date_format(end, "yyyy-MM-dd_HH-mm-ss"), F.lit(".txt"))


def report_text(start: Column, end: Column, generated_at: Column) -> Column:
    """Render one report from the reconciliation columns of the same row."""
    return F.format_string(
        REPORT_TEMPLATE,
        iso_text(start),
        iso_text(end),
        seconds_text(generated_at),
        count_text(F.col("total_count")),
        money_text(F.col("total_amount")),
        count_text(F.col("valid_count")),
        money_text(F.col("valid_amount")),
        rate_text(F.col("validation_rate")),
        count_text(F.col("fraud_count")),
        money_text(F.col("fraud_amount")),
        rate_text(F.col("fraud_rate")),
        money_text(F.col("valid_amount")),
        money_text(F.col("fraud_amount")),
        money_text(F.col("total_amount")),
    )
