"""Ledger reporting: range scans, period totals, reconciliation and analyses.

Periods are on ``created_at`` (ingest time), never on ``event_time``.
Amounts are summed as exact decimals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions.payload import decode_json_object, period_start, to_cents

PERIOD_HOURS = 6


def _zero():
    return F.lit(0).cast("decimal(22,2)")


def _ts(value) -> F.Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def in_range(df: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= created_at < end`` (pushed down to the Parquet scan)."""
    c = F.col("created_at")
    return df.filter((c >= _ts(start)) & (c < _ts(end)))


def in_period(df: DataFrame, end, hours: int = PERIOD_HOURS) -> DataFrame:
    """Rows of the half-open period ``[end - hours, end)`` on ``created_at``."""
    end_ts = end if not isinstance(end, str) else dt.datetime.fromisoformat(end)
    return in_range(df, end_ts - dt.timedelta(hours=hours), end_ts)


def totals(rows: DataFrame, prefix: str) -> DataFrame:
    """Exactly one row: count (null amounts included) and exact amount, 0.00 if none."""
    return rows.agg(
        F.count(F.lit(1)).cast("bigint").alias(f"{prefix}_count"),
        F.coalesce(F.sum("amount"), _zero()).cast("decimal(22,2)").alias(f"{prefix}_amount"),
    )


def _rate(part, total):
    return F.when(total > 0, (part / total * 100).cast("double")).otherwise(F.lit(0.0))


def tagged_union(valid: DataFrame, fraud: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Both ledgers in one frame with a ``ledger`` tag (one scan of each)."""
    cols = ["amount", "created_at", *extra]
    return valid.select(F.lit("valid").alias("ledger"), *cols).unionByName(
        fraud.select(F.lit("fraud").alias("ledger"), *cols)
    )


def _side_aggs():
    is_valid = F.col("ledger") == "valid"
    is_fraud = F.col("ledger") == "fraud"
    return [
        F.count_if(is_valid).cast("bigint").alias("valid_count"),
        F.coalesce(F.sum(F.when(is_valid, F.col("amount"))), _zero()).cast("decimal(22,2)").alias("valid_amount"),
        F.count_if(is_fraud).cast("bigint").alias("fraud_count"),
        F.coalesce(F.sum(F.when(is_fraud, F.col("amount"))), _zero()).cast("decimal(22,2)").alias("fraud_amount"),
    ]


def with_rates(df: DataFrame) -> DataFrame:
    """Add totals and the validated and fraud shares of the total amount."""
    total = (F.col("valid_amount") + F.col("fraud_amount")).cast("decimal(22,2)")
    return df.withColumns(
        {
            "total_count": (F.col("valid_count") + F.col("fraud_count")).cast("bigint"),
            "total_amount": total,
        }
    ).withColumns(
        {
            "validation_rate": _rate(F.col("valid_amount"), F.col("total_amount")),
            "fraud_rate": _rate(F.col("fraud_amount"), F.col("total_amount")),
        }
    )


def period_figures(valid: DataFrame, fraud: DataFrame, end, hours: int = PERIOD_HOURS) -> DataFrame:
    """One row of reconciliation figures for the period ending at ``end``."""
    rows = in_period(tagged_union(valid, fraud), end, hours)
    end_ts = end if not isinstance(end, str) else dt.datetime.fromisoformat(end)
    out = rows.agg(*_side_aggs()).select(
        _ts(end_ts - dt.timedelta(hours=hours)).alias("window_start"),
        _ts(end_ts).alias("window_end"),
        "valid_count", "valid_amount", "fraud_count", "fraud_amount",
    )
    return with_rates(out)


def period_reconciliation(valid: DataFrame, fraud: DataFrame, hours: int = PERIOD_HOURS) -> DataFrame:
    """Figures for every aligned period from the first to the last ingest, empty ones included.

    Totals are aggregated per period (partial aggregation, one row per
    period), and the list of periods is generated from the min and max
    ``created_at`` with ``sequence``; a left join of the two small tables
    keeps empty periods with zeros.
    """
    rows = tagged_union(valid, fraud).withColumn("period_start", period_start(F.col("created_at"), hours))
    per_period = rows.groupBy("period_start").agg(*_side_aggs())
    step = F.expr(f"INTERVAL {hours} HOURS")
    bounds = per_period.agg(F.min("period_start").alias("lo"), F.max("period_start").alias("hi"))
    periods = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", step)).alias("period_start")
    )
    out = periods.join(per_period, "period_start", "left").select(
        "period_start",
        (F.col("period_start") + step).alias("period_end"),
        F.coalesce("valid_count", F.lit(0)).cast("bigint").alias("valid_count"),
        F.coalesce("valid_amount", _zero()).cast("decimal(22,2)").alias("valid_amount"),
        F.coalesce("fraud_count", F.lit(0)).cast("bigint").alias("fraud_count"),
        F.coalesce("fraud_amount", _zero()).cast("decimal(22,2)").alias("fraud_amount"),
    )
    return with_rates(out)


def figures_of(periods: DataFrame, valid: DataFrame, fraud: DataFrame, hours: int = PERIOD_HOURS) -> DataFrame:
    """The figures of :func:`period_reconciliation` for the periods listed by ``period_start`` only."""
    start = period_start(F.col("created_at"), hours).alias("period_start")
    rows = tagged_union(valid, fraud).select("*", start).join(periods, "period_start", "left_semi")
    found = periods.join(rows.groupBy("period_start").agg(*_side_aggs()), "period_start", "left")
    sides = [F.coalesce(c, F.lit(0)).cast("bigint" if c.endswith("count") else "decimal(22,2)").alias(c)
             for c in ("valid_count", "valid_amount", "fraud_count", "fraud_amount")]
    end = (F.col("period_start") + F.expr(f"INTERVAL {hours} HOURS")).alias("period_end")
    return with_rates(found.select("period_start", end, *sides))


def _merchant_aggs(rows: DataFrame, keys: list) -> DataFrame:
    agg = rows.groupBy(*keys).agg(*_side_aggs())
    share = _rate(F.col("fraud_amount"), F.col("valid_amount") + F.col("fraud_amount"))
    return agg.select(
        *keys, "valid_count", "valid_amount", "fraud_count", "fraud_amount", share.alias("fraud_share")
    )


def fraud_by_merchant(valid: DataFrame, fraud: DataFrame) -> DataFrame:
    """Validated and blocked counts and amounts per merchant category, with the fraud share."""
    return _merchant_aggs(tagged_union(valid, fraud, ["merchant_category"]), ["merchant_category"])


def fraud_by_merchant_trend(valid: DataFrame, fraud: DataFrame, hours: int = PERIOD_HOURS) -> DataFrame:
    """As :func:`fraud_by_merchant`, per aligned six-hour period."""
    rows = tagged_union(valid, fraud, ["merchant_category"]).withColumn(
        "period_start", period_start(F.col("created_at"), hours)
    )
    return _merchant_aggs(rows, ["period_start", "merchant_category"])


def alert_trend_by_type(fraud: DataFrame, hours: int = PERIOD_HOURS) -> DataFrame:
    """Per aligned period and fraud type: alerts, exact amount and distinct cardholders."""
    rows = fraud.withColumn("period_start", period_start(F.col("created_at"), hours))
    return rows.groupBy("period_start", "fraud_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("alerts"),
        F.coalesce(F.sum("amount"), _zero()).cast("decimal(22,2)").alias("amount"),
        F.count_distinct("user_id").cast("bigint").alias("users"),
    )


def double_counted(valid: DataFrame, fraud: DataFrame) -> DataFrame:
    """Transactions stored in both ledgers (the reconciliation counts them twice)."""
    v = valid.select(
        "transaction_id",
        F.col("amount").alias("valid_amount"),
        F.col("created_at").alias("valid_created_at"),
    )
    f = fraud.select(
        "transaction_id",
        F.col("amount").alias("fraud_amount"),
        "fraud_type",
        F.col("created_at").alias("fraud_created_at"),
    )
    return v.join(f, "transaction_id", "inner").select(
        "transaction_id", "valid_amount", "fraud_amount", "fraud_type", "valid_created_at", "fraud_created_at"
    )


def spend_after_alert(valid: DataFrame, fraud: DataFrame) -> DataFrame:
    """Per cardholder with stored fraud: what was blocked, and what the card still spent after its first alert.

    Later spending is every valid row whose event time lies after the
    cardholder's first alert and whose transaction is not in the fraud ledger
    too; reversals count with their sign. The valid rows meet one summary row
    per cardholder, so a busy card's rows are never gathered in one group.
    """
    blocked = fraud.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("blocked_count"),
        F.coalesce(F.sum("amount"), _zero()).cast("decimal(22,2)").alias("blocked_amount"),
        F.min("created_at").alias("first_alert"),
    )
    later = (
        valid.join(blocked.select("user_id", "first_alert"), "user_id")
        .filter(F.col("event_time") > F.col("first_alert"))
        .join(fraud.select("transaction_id"), "transaction_id", "left_anti")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("later_count"), F.sum("amount").alias("later_amount"))
    )
    return blocked.join(later, "user_id", "left").select(
        *blocked.columns,
        F.coalesce("later_count", F.lit(0)).cast("bigint").alias("later_count"),
        F.coalesce("later_amount", _zero()).cast("decimal(22,2)").alias("later_amount"),
    )


def audit_trail_check(ledger: DataFrame, kind: str) -> DataFrame:
    """Ledger rows whose columns disagree with their stored ``raw_json`` copy.

    ``mismatched`` lists the disagreeing columns in a fixed order; strings
    compare exactly, an absent field equals null, the amount compares to the
    JSON number rounded to cents. A ``raw_json`` that is not a JSON object
    gives ``['raw_json']``.
    """
    names = ["transaction_id", "user_id", "merchant_category", "location"]
    if kind == "fraud":
        names_all = names + ["amount", "fraud_type"]
    else:
        names_all = names + ["amount"]
    fields = [(n, T.StringType()) for n in names] + [("amount", T.DoubleType())]
    if kind == "fraud":
        fields.append(("fraud_type", T.StringType()))
    j = decode_json_object(F.col("raw_json"), fields)
    checks = []
    for n in names_all:
        other = to_cents(j["amount"]) if n == "amount" else j[n]
        checks.append(F.when(~F.col(n).eqNullSafe(other), F.lit(n)))
    listed = F.filter(F.array(*checks), lambda x: x.isNotNull())
    mismatched = F.when(~j["is_object"], F.array(F.lit("raw_json"))).otherwise(listed)
    return (
        ledger.select("transaction_id", mismatched.alias("mismatched"))
        .filter(F.size("mismatched") > 0)
        .select(F.lit(kind).alias("ledger"), "transaction_id", "mismatched")
    )
