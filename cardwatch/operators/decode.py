"""Decode topic records into transactions, and keep what cannot be screened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.payload import decode_json_object, parse_instant, payload_text, with_json_object
from cardwatch.sources.schemas import ALERT_FIELDS, TX_COLUMNS, TX_FIELDS, VALID_FIELDS

_TOPIC_COLUMNS = ["msg_partition", "msg_offset", "broker_time"]


def raw_tap(raw: DataFrame) -> DataFrame:
    """Every record's payload as text, with invalid UTF-8 replaced, nothing dropped."""
    return raw.select("msg_partition", "msg_offset", payload_text(F.col("payload")).alias("json"))


def decode_messages(raw: DataFrame, fields=TX_FIELDS) -> DataFrame:
    """One row per record with the decoded fields and ``is_object``.

    Topic position and broker time are kept; the payload is dropped, so the
    Parquet scan of later steps reads it once.
    """
    keep = [c for c in _TOPIC_COLUMNS if c in raw.columns]
    return with_json_object(raw.select(*keep, "payload"), "payload", fields)


def with_event_time(decoded: DataFrame) -> DataFrame:
    """Keep rows whose ``timestamp`` parses and add ``event_time``.

    These rows are the transactions every rule uses; rows with a missing or
    malformed timestamp (and undecodable messages, whose fields are all null)
    are dropped without raising.
    """
    tx = decoded.withColumn("event_time", parse_instant(F.col("timestamp")))
    return tx.filter(F.col("event_time").isNotNull())


def transactions(raw: DataFrame) -> DataFrame:
    """Topic records to screened transactions: decode, then parse event time."""
    return with_event_time(decode_messages(raw)).drop("is_object")


def quarantine(raw: DataFrame) -> DataFrame:
    """Records that cannot be screened, with the reason and the payload text.

    ``malformed`` when the payload is not one JSON object, else
    ``bad_timestamp``. Together with :func:`transactions` it holds every
    record exactly once.
    """
    d = decode_json_object(F.col("payload"), [("timestamp", TX_FIELDS[2][1])])
    rows = raw.select(
        "msg_partition",
        "msg_offset",
        "broker_time",
        d["is_object"].alias("_obj"),
        parse_instant(d["timestamp"]).alias("_t"),
        payload_text(F.col("payload")).alias("payload_text"),
    )
    return rows.filter(~F.col("_obj") | F.col("_t").isNull()).select(
        "msg_partition",
        "msg_offset",
        "broker_time",
        F.when(F.col("_obj"), F.lit("bad_timestamp")).otherwise(F.lit("malformed")).alias("reason"),
        "payload_text",
    )


def decode_alert_topic(raw: DataFrame) -> DataFrame:
    """Alert-topic records as typed alert rows (event time parsed from its text)."""
    d = decode_messages(raw, ALERT_FIELDS)
    return d.withColumn("event_time", parse_instant(F.col("event_time"))).drop("is_object")


def decode_valid_topic(raw: DataFrame) -> DataFrame:
    """Valid-topic records as typed transaction rows."""
    d = decode_messages(raw, VALID_FIELDS)
    return d.withColumn("event_time", parse_instant(F.col("event_time"))).drop("is_object")


__all__ = [
    "TX_COLUMNS",
    "decode_alert_topic",
    "decode_messages",
    "decode_valid_topic",
    "quarantine",
    "raw_tap",
    "transactions",
    "with_event_time",
]
