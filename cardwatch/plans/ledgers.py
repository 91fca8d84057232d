"""Ledger jobs: decode the output topics, load the ledgers, and the end-to-end
screen-and-store run.

Loads never modify the given ledger tables: the ledgers are kept in a
:class:`~cardwatch.sources.ledger_store.LedgerStore` whose base is the given
table and whose loads are written below the job's work folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import decode, ledger, rules
from cardwatch.operators.restatement import restate
from cardwatch.plans.common import (
    ALERT_TOPIC,
    FRAUD_LEDGER,
    VALID_LEDGER,
    VALID_TOPIC,
    topic,
    tx,
)
from cardwatch.plans.common import ledger as stored_ledger
from cardwatch.plans.screening import deduplicated_alerts
from cardwatch.session import work_dir
from cardwatch.sources.ledger_store import LedgerStore
from cardwatch.sources.schemas import FRAUD_LEDGER_COLUMNS, VALID_LEDGER_COLUMNS
from cardwatch.sources.tables import table_path

_TOPIC_OUT = ["msg_partition", "msg_offset", "broker_time"]


def decode_alert_topic(spark: SparkSession, folder: str) -> DataFrame:
    d = decode.decode_alert_topic(topic(spark, folder, ALERT_TOPIC))
    return d.select(*_TOPIC_OUT, "transaction_id", "user_id", "timestamp", "merchant_category",
                    "amount", "location", "event_time", "fraud_type", "fraud_reason")


def decode_valid_topic(spark: SparkSession, folder: str) -> DataFrame:
    d = decode.decode_valid_topic(topic(spark, folder, VALID_TOPIC))
    return d.select(*_TOPIC_OUT, "transaction_id", "user_id", "timestamp", "merchant_category",
                    "amount", "location", "event_time")


def fraud_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = ledger.ledger_rows(topic(spark, folder, ALERT_TOPIC), "fraud")
    return rows.select("msg_partition", "msg_offset", *[c for c in FRAUD_LEDGER_COLUMNS if c != "created_at"])


def valid_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = ledger.ledger_rows(topic(spark, folder, VALID_TOPIC), "valid")
    return rows.select("msg_partition", "msg_offset", *[c for c in VALID_LEDGER_COLUMNS if c != "created_at"])


def ledger_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.ledger_rejects(topic(spark, folder, ALERT_TOPIC), "fraud").unionByName(
        ledger.ledger_rejects(topic(spark, folder, VALID_TOPIC), "valid")
    )


def load_topic(
    spark: SparkSession,
    raw: DataFrame,
    kind: str,
    store: LedgerStore,
    quarantine_path: str,
    load_id: str,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Load one batch of topic messages into a ledger store; return the new rows.

    Rejected messages go to the quarantine folder of this load; the new rows
    are added to the store as one load, which a retry finds stored.
    """
    ledger.ledger_rejects(raw, kind).write.mode("overwrite").parquet(
        f"{quarantine_path.rstrip('/')}/load_id={load_id}"
    )
    fresh = ledger.insert_if_absent(store.read(), raw, kind, loaded_at, store.last_created())
    store.write_load(fresh, load_id)
    return store.read_load(load_id)


def _insert_job(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    name, tname = (FRAUD_LEDGER, ALERT_TOPIC) if kind == "fraud" else (VALID_LEDGER, VALID_TOPIC)
    root = work_dir(spark, f"{kind}_ledger_insert")
    store = LedgerStore(spark, kind, table_path(folder, name), f"{root}/ledger")
    load_topic(spark, topic(spark, folder, tname), kind, store, f"{root}/quarantine", "0")
    cols = FRAUD_LEDGER_COLUMNS if kind == "fraud" else VALID_LEDGER_COLUMNS
    return store.read().select(*cols)


def fraud_ledger_insert(spark: SparkSession, folder: str) -> DataFrame:
    """The fraud ledger after loading the alert topic (insert-if-absent)."""
    return _insert_job(spark, folder, "fraud")


def valid_ledger_insert(spark: SparkSession, folder: str) -> DataFrame:
    """The valid ledger after loading the valid topic (insert-if-absent)."""
    return _insert_job(spark, folder, "valid")


SCREEN_STORE_OUT = [
    "ledger", "transaction_id", "user_id", "event_time", "merchant_category", "amount",
    "location", "fraud_type", "fraud_reason", "created_at",
]


def screen_and_store_run(
    spark: SparkSession,
    folder: str,
    root: str,
    strict: bool = False,
    load_id: str | None = None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Screen the transaction topic and insert alerts and valid rows into the ledgers.

    Writes both ledger stores and the quarantine of refused rows below
    ``root``. Returns the newly inserted rows of both ledgers. Running it
    again over the same ``root`` inserts nothing new.
    """
    load_id = load_id or uuid.uuid4().hex
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    # Screen once and cut the lineage: every output below reads this table
    # instead of decoding the topic again.
    screened = f"{root}/screened/load_id={load_id}"
    tx(spark, folder).write.mode("overwrite").parquet(screened)
    t = spark.read.parquet(screened)
    alerts = deduplicated_alerts(t)
    fraud_store = LedgerStore(spark, "fraud", table_path(folder, FRAUD_LEDGER), f"{root}/fraud_ledger")
    valid_store = LedgerStore(spark, "valid", table_path(folder, VALID_LEDGER), f"{root}/valid_ledger")

    fraud_rows = ledger.rows_from_screening(alerts, "fraud")
    valid_src = rules.valid_strict(t) if strict else rules.valid_route(t)
    valid_rows = ledger.rows_from_screening(valid_src, "valid")

    rejects = fraud_rows.filter(F.col("reject_reason").isNotNull()).select(
        F.lit("fraud").alias("ledger"), "transaction_id", "reject_reason", "raw_json"
    ).unionByName(
        valid_rows.filter(F.col("reject_reason").isNotNull()).select(
            F.lit("valid").alias("ledger"), "transaction_id", "reject_reason", "raw_json"
        )
    )
    rejects.write.mode("overwrite").parquet(f"{root}/quarantine/load_id={load_id}")

    hv_first = [
        F.when(F.col("fraud_type") == rules.HIGH_VALUE, F.lit(0)).otherwise(F.lit(1)),
        F.col("raw_json"),
    ]
    fraud_ok = fraud_rows.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    fraud_new = ledger.insert_rows(fraud_store.read(), fraud_ok, hv_first, loaded_at, fraud_store.last_created())

    valid_ok = valid_rows.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    if strict:
        alert_ids = alerts.select("transaction_id")
        stored_fraud = fraud_store.read().select("transaction_id")
        valid_ok = valid_ok.join(alert_ids.unionByName(stored_fraud), "transaction_id", "left_anti")
    order = [F.col("broker_time"), F.col("msg_partition"), F.col("msg_offset")]
    valid_new = ledger.insert_rows(valid_store.read(), valid_ok, order, loaded_at, valid_store.last_created())

    fraud_store.write_load(fraud_new.select(*FRAUD_LEDGER_COLUMNS), load_id)
    valid_store.write_load(valid_new.select(*VALID_LEDGER_COLUMNS), load_id)
    return fraud_store.read_load(load_id).select(F.lit("fraud").alias("ledger"), "*").unionByName(
        valid_store.read_load(load_id).select(F.lit("valid").alias("ledger"), "*"),
        allowMissingColumns=True,
    ).select(*SCREEN_STORE_OUT)


def screen_and_store(spark: SparkSession, folder: str) -> DataFrame:
    """End to end (compat): the new rows of both ledgers."""
    return screen_and_store_run(spark, folder, work_dir(spark, "screen_and_store"))


def screen_and_store_strict(spark: SparkSession, folder: str) -> DataFrame:
    """End to end (strict): no transaction reaches both ledgers."""
    return screen_and_store_run(spark, folder, work_dir(spark, "screen_and_store_strict"), strict=True)



def ledger_restatement(spark: SparkSession, folder: str, generated_at: dt.datetime | None = None) -> DataFrame:
    """The six-hour periods restated after blocked transactions left the valid ledger.

    The given ledger table is copied into a ledger store of this run and corrected there.
    """
    root = work_dir(spark, "ledger_restatement")
    valid = LedgerStore(spark, "valid", None, f"{root}/valid_ledger")
    valid.write_load(stored_ledger(spark, folder, "valid"), "opening")
    corrections = LedgerStore(spark, "valid", None, f"{root}/corrections")
    generated_at = generated_at or dt.datetime.now(dt.timezone.utc)
    return restate(valid, stored_ledger(spark, folder, "fraud"), corrections, root, generated_at)


def compact_ledgers(stores: list[LedgerStore]) -> DataFrame:
    """Lay each ledger out by ingest date; return all rows as stored afterwards, with their ledger and date."""
    after = []
    for store in stores:
        store.compact()
        after.append(store.read().select(F.lit(store.kind).alias("ledger"), F.to_date("created_at").alias("ingest_date"), "*"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), after)
