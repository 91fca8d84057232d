"""Schemas of the topics, decoded messages and ledgers."""

from __future__ import annotations

from pyspark.sql import types as T

# A topic record as a message broker delivers it (no key).
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

# The six fields of a transaction message, all nullable.
TX_FIELDS = [
    ("transaction_id", T.StringType()),
    ("user_id", T.StringType()),
    ("timestamp", T.StringType()),
    ("merchant_category", T.StringType()),
    ("amount", T.DoubleType()),
    ("location", T.StringType()),
]
TX_COLUMNS = [name for name, _ in TX_FIELDS]

# Alert messages carry the transaction, its encoded event time and the label.
ALERT_FIELDS = TX_FIELDS + [
    ("event_time", T.StringType()),
    ("fraud_type", T.StringType()),
    ("fraud_reason", T.StringType()),
]
VALID_FIELDS = TX_FIELDS + [("event_time", T.StringType())]

POSITION = ["msg_partition", "msg_offset"]

# Alert row as the rules emit it (positions kept by the batch operators).
ALERT_COLUMNS = TX_COLUMNS + ["event_time", "fraud_type", "fraud_reason"]

FRAUD_LEDGER_COLUMNS = [
    "transaction_id",
    "user_id",
    "event_time",
    "merchant_category",
    "amount",
    "location",
    "fraud_type",
    "fraud_reason",
    "raw_json",
    "created_at",
]
VALID_LEDGER_COLUMNS = [c for c in FRAUD_LEDGER_COLUMNS if not c.startswith("fraud_")]

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("location", T.StringType()),
        T.StructField("fraud_type", T.StringType()),
        T.StructField("fraud_reason", T.StringType()),
        T.StructField("raw_json", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)


def struct_of(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


def ledger_schema(kind: str) -> T.StructType:
    """Column types of the ``fraud`` or ``valid`` ledger."""
    if kind == "fraud":
        return LEDGER_SCHEMA
    return T.StructType([f for f in LEDGER_SCHEMA.fields if not f.name.startswith("fraud_")])
