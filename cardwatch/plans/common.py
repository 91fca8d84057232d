"""Shared loading steps of the jobs: read the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators.decode import transactions
from cardwatch.session import ensure_utc
from cardwatch.sources.tables import read_ledger, read_topic, table_path

TX_TOPIC = "tx_messages"
ALERT_TOPIC = "alert_messages"
VALID_TOPIC = "valid_messages"
BURST_TOPIC = "burst_messages"
FRAUD_LEDGER = "fraud_transactions"
VALID_LEDGER = "valid_transactions"

TX_OUT = [
    "msg_partition",
    "msg_offset",
    "transaction_id",
    "user_id",
    "timestamp",
    "merchant_category",
    "amount",
    "location",
    "event_time",
]
ALERT_OUT = TX_OUT + ["fraud_type", "fraud_reason"]
DEDUP_OUT = ALERT_OUT[2:]


def topic(spark: SparkSession, folder: str, name: str = TX_TOPIC) -> DataFrame:
    ensure_utc(spark)
    return read_topic(spark, table_path(folder, name))


def ledger(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    ensure_utc(spark)
    name = FRAUD_LEDGER if kind == "fraud" else VALID_LEDGER
    return read_ledger(spark, table_path(folder, name), kind)


def tx(spark: SparkSession, folder: str) -> DataFrame:
    """The screened transactions of a folder's transaction topic."""
    return transactions(topic(spark, folder))
