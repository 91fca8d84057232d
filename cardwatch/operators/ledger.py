"""Ledger loading: map topic messages to ledger rows, split constraint rejects,
and insert-if-absent with first arrival winning.

The ledgers are insert-only tables unique on ``transaction_id``. Loading is
idempotent: an id already stored is never written again, so replaying the
same messages inserts nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.payload import decode_json_object, parse_instant, payload_text, to_cents
from cardwatch.operators.encode import json_message
from cardwatch.operators.rules import HIGH_VALUE
from cardwatch.sources.schemas import ALERT_FIELDS, TX_COLUMNS, VALID_FIELDS

# Column limits of the ledger tables (characters).
MAX_TEXT = 255
MAX_FRAUD_TYPE = 100

_TEXT_COLUMNS = ["transaction_id", "user_id", "merchant_category", "location"]


def _fields(kind: str):
    return ALERT_FIELDS if kind == "fraud" else VALID_FIELDS


def _decoded(raw: DataFrame, kind: str) -> DataFrame:
    d = decode_json_object(F.col("payload"), _fields(kind))
    return raw.select(
        "msg_partition", "msg_offset", "broker_time", F.col("payload"), d.alias("_d")
    )


def ledger_rows(raw: DataFrame, kind: str) -> DataFrame:
    """Each decodable message as a ledger row (before constraints and dedup).

    Strings are copied exactly; ``event_time`` is re-parsed from the
    ``timestamp`` text (null when missing or unparseable, row kept);
    ``amount`` is rounded to cents (null when absent or too large);
    ``raw_json`` is the message itself. Topic position and broker time stay
    for ordering.
    """
    d = _decoded(raw, kind).filter(F.col("_d.is_object"))
    cols = [
        "msg_partition",
        "msg_offset",
        "broker_time",
        F.col("_d.transaction_id").alias("transaction_id"),
        F.col("_d.user_id").alias("user_id"),
        parse_instant(F.col("_d.timestamp")).alias("event_time"),
        F.col("_d.merchant_category").alias("merchant_category"),
        to_cents(F.col("_d.amount")).alias("amount"),
        F.col("_d.location").alias("location"),
    ]
    if kind == "fraud":
        cols += [F.col("_d.fraud_type").alias("fraud_type"), F.col("_d.fraud_reason").alias("fraud_reason")]
    cols += [F.col("payload").cast("string").alias("raw_json"), F.col("_d.amount").alias("_amount")]
    return d.select(*cols)


def constraint_violation(kind: str, row):
    """The first ledger constraint a row breaks, else null.

    ``row(name)`` returns the column of a field. Reasons in order: null id,
    a text over its column limit, an amount whose cent rounding does not fit
    (or is NaN or infinite). An empty string is an id.
    """
    too_long = None
    for c in _TEXT_COLUMNS:
        cond = F.length(row(c)) > MAX_TEXT
        too_long = cond if too_long is None else too_long | cond
    if kind == "fraud":
        too_long = too_long | (F.length(row("fraud_type")) > MAX_FRAUD_TYPE)
    amount = row("amount")
    overflow = amount.isNotNull() & to_cents(amount).isNull()
    return (
        F.when(row("transaction_id").isNull(), F.lit("null_id"))
        .when(F.coalesce(too_long, F.lit(False)), F.lit("too_long"))
        .when(overflow, F.lit("amount_overflow"))
    )


def reject_reason(kind: str):
    """Reject reason of a decoded message (``_d`` struct): malformed first."""
    d = F.col("_d")
    return F.when(~d["is_object"], F.lit("malformed")).otherwise(
        constraint_violation(kind, lambda c: d[c])
    )


def with_reject_reason(raw: DataFrame, kind: str) -> DataFrame:
    return _decoded(raw, kind).withColumn("reject_reason", reject_reason(kind))


def ledger_rejects(raw: DataFrame, kind: str) -> DataFrame:
    """Messages the ledger's constraints refuse, with the first reason."""
    r = with_reject_reason(raw, kind).filter(F.col("reject_reason").isNotNull())
    return r.select(
        F.lit(kind).alias("ledger"),
        "msg_partition",
        "msg_offset",
        F.col("_d.transaction_id").alias("transaction_id"),
        "reject_reason",
        payload_text(F.col("payload")).alias("payload_text"),
    )


def accepted_rows(raw: DataFrame, kind: str) -> DataFrame:
    """Ledger rows of the decodable messages that pass every constraint."""
    rows = ledger_rows(raw, kind)
    bad = constraint_violation(kind, lambda c: F.col("_amount") if c == "amount" else F.col(c))
    return rows.filter(bad.isNull()).drop("_amount")


def rows_from_screening(df: DataFrame, kind: str) -> DataFrame:
    """Ledger rows straight from screened rows (alerts or valid transactions).

    The same mapping the loaders apply to a topic message, without the JSON
    round trip: ``raw_json`` is the message the screening job publishes,
    ``event_time`` is parsed from the ``timestamp`` text, ``amount`` rounded
    to cents. Adds ``reject_reason`` for the ledger's constraints.
    """
    msg_cols = TX_COLUMNS + ["event_time"] + (["fraud_type", "fraud_reason"] if kind == "fraud" else [])
    encoded = df.select("*", json_message(msg_cols).alias("raw_json"))
    cols = [
        F.col("transaction_id"),
        F.col("user_id"),
        parse_instant(F.col("timestamp")).alias("event_time"),
        F.col("merchant_category"),
        to_cents(F.col("amount")).alias("amount"),
        F.col("location"),
    ]
    if kind == "fraud":
        cols += [F.col("fraud_type"), F.col("fraud_reason")]
    keep = [c for c in ("broker_time", "msg_partition", "msg_offset") if c in df.columns]
    return encoded.select(
        *keep,
        *cols,
        "raw_json",
        constraint_violation(kind, F.col).alias("reject_reason"),
    )


def arrival_order(kind: str) -> list:
    """First-arrival order: broker time, HIGH_VALUE before travel, then position."""
    order = [F.col("broker_time")]
    if kind == "fraud":
        order.append(F.when(F.col("fraud_type") == HIGH_VALUE, F.lit(0)).otherwise(F.lit(1)))
    return order + [F.col("msg_partition"), F.col("msg_offset")]


def first_per_id(rows: DataFrame, order: list) -> DataFrame:
    """The first row per ``transaction_id`` under ``order``.

    ``min_by`` over a struct is a partial aggregate, so ids resent many
    times are combined on the map side before the shuffle.
    """
    payload_cols = [c for c in rows.columns if c != "transaction_id"]
    picked = rows.groupBy("transaction_id").agg(
        F.min_by(F.struct(*payload_cols), F.struct(*order)).alias("_r")
    )
    return picked.select("transaction_id", "_r.*")


def new_rows(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Candidates whose id is not yet in the ledger.

    The ledger side is first reduced to the ids that occur among the
    candidates (a semi join; with a small batch the candidate ids are
    broadcast and the ledger's id column is filtered where it is read), then
    the candidates are anti-joined against that small set.
    """
    ids = candidates.select("transaction_id")
    stored = ledger.select("transaction_id").join(ids, "transaction_id", "left_semi")
    return candidates.join(stored, "transaction_id", "left_anti")


def load_time(when: dt.datetime | None = None):
    """Literal load time for ``created_at``: one instant for the whole load."""
    when = when or dt.datetime.now(dt.timezone.utc)
    return F.lit(when).cast("timestamp")


def insert_if_absent(
    ledger: DataFrame,
    raw: DataFrame,
    kind: str,
    loaded_at: dt.datetime | None = None,
    last: int | None = None,
) -> DataFrame:
    """New ledger rows for topic messages whose id is not stored yet.

    Constraint rejects are skipped (see :func:`ledger_rejects`), the first
    arrival per id wins, and ``created_at`` is the load time.
    """
    return insert_rows(ledger, accepted_rows(raw, kind), arrival_order(kind), loaded_at, last)


def insert_rows(
    ledger: DataFrame, rows: DataFrame, order: list, loaded_at: dt.datetime | None = None, last: int | None = None
) -> DataFrame:
    """New ledger rows: first of ``rows`` per id under ``order``, ids not in ``ledger``.

    ``last`` is the latest ``created_at`` of the ledger in microseconds; without
    it the whole ledger is read for it.
    """
    first = first_per_id(rows, order)
    fresh = new_rows(first, ledger)
    cols = [c for c in ledger.columns if c != "created_at"]
    # A clock that runs behind never dates a row before those already stored.
    if last is None:
        last = ledger.agg(F.unix_micros(F.max("created_at").cast("timestamp"))).first()[0]
    created = load_time(loaded_at)
    if last is not None:
        created = F.greatest(created, F.timestamp_micros(F.lit(last + 1)))
    return fresh.select(*cols, created.alias("created_at"))
