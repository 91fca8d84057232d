"""The six-hourly reconciliation over ledgers that hold no transaction twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.payload import period_start
from cardwatch.operators import ledger, reconcile, rules, warehouse
from cardwatch.plans.common import tx
from cardwatch.session import work_dir
from cardwatch.sources.ledger_store import LedgerStore

_POSITION = ["broker_time", "msg_partition", "msg_offset"]


def _refused(rows: DataFrame, kind: str) -> DataFrame:
    bad = rows.where("reject_reason is not null")
    return bad.select(F.lit(kind).alias("ledger"), *_POSITION, "transaction_id", "reject_reason", "raw_json")


def period_close_strict_run(spark: SparkSession, folder: str, root: str, generated_at: dt.datetime) -> DataFrame:
    """Fill two empty ledgers from the transaction topic and close all their periods below ``root``.

    A transaction with any alert is left out of the valid ledger; rows are dated
    by their arrival at the broker. Each period's valid rows go to a folder of
    their own and its report to a text file. ``compat_count`` and
    ``compat_amount`` are the totals that the period would show if transactions
    with an alert had stayed in the valid ledger as well.
    """
    tx(spark, folder).write.parquet(f"{root}/screened")
    screened = spark.read.parquet(f"{root}/screened")
    alerts = rules.screen(screened)
    blocked = ledger.rows_from_screening(alerts, "fraud")
    passed = ledger.rows_from_screening(rules.valid_route(screened), "valid")
    _refused(blocked, "fraud").unionByName(_refused(passed, "valid")).write.parquet(f"{root}/quarantine")

    dated = lambda rows: rows.withColumn("created_at", F.col("broker_time"))
    high_value_first = (F.col("fraud_type") != rules.HIGH_VALUE).alias("later")
    fraud_store = LedgerStore(spark, "fraud", None, f"{root}/fraud_ledger")
    accepted = blocked.where("reject_reason is null")
    fraud_store.write_load(dated(ledger.first_per_id(accepted, [high_value_first, *map(F.col, _POSITION)])), "close")

    # Without its alerted transactions, the ledger that keeps them is the strict one: one more column tells both.
    first = dated(ledger.first_per_id(passed.where("reject_reason is null"), list(map(F.col, _POSITION))))
    alerted = alerts.select("transaction_id").distinct().withColumn("alerted", F.lit(True))
    first.join(alerted, "transaction_id", "left").write.parquet(f"{root}/passed")
    kept = spark.read.parquet(f"{root}/passed")
    valid_store = LedgerStore(spark, "valid", None, f"{root}/valid_ledger")
    valid_store.write_load(kept.where("alerted is null"), "close")

    valid, fraud = valid_store.read(), fraud_store.read()
    warehouse.export_backfill(valid, root, other=fraud)
    periods = reconcile.period_reconciliation(valid, fraud)
    warehouse.write_reports(warehouse.render_reports(periods, generated_at), f"{root}/reports")
    doubled = kept.where("alerted").groupBy(period_start(F.col("created_at")).alias("period_start")).agg(
        F.count(F.lit(1)).alias("_count"), F.sum("amount").alias("_amount")
    )
    more = lambda total, extra, kind: (F.col(total) + F.coalesce(extra, F.lit(0))).cast(kind)
    return periods.join(doubled, "period_start", "left").select(
        periods["*"],
        more("total_count", "_count", "bigint").alias("compat_count"),
        more("total_amount", "_amount", "decimal(22,2)").alias("compat_amount"),
    )


def period_close_strict(spark: SparkSession, folder: str, generated_at: dt.datetime | None = None) -> DataFrame:
    """Every period's reconciliation in strict mode, beside the totals with transactions counted twice."""
    generated_at = generated_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return period_close_strict_run(spark, folder, work_dir(spark, "period_close_strict"), generated_at)
