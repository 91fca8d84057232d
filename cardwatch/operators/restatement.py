"""Correct a valid ledger that also holds blocked transactions, and restate the periods they inflated."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.payload import period_start
from cardwatch.operators import reconcile, warehouse
from cardwatch.operators.ledger import new_rows
from cardwatch.sources.ledger_store import NO_DATE, LedgerStore


def restate(valid: LedgerStore, fraud: DataFrame, corrections: LedgerStore, root: str, generated_at: dt.datetime) -> DataFrame:
    """Take the transactions of ``fraud`` out of the ledger ``valid``; return one row per restated period.

    The rows taken out are kept in the ledger ``corrections``. Below ``root``,
    the warehouse folders and report files of the affected periods are written
    anew; of the ledger only the ingest dates with a correction are. The ledger
    switches to its corrected files last: a run that breaks off before has
    changed nothing in it, and the next one does the same work over. After a
    whole run another finds nothing to correct and returns no row. A correction
    without ``created_at`` leaves the ledger but belongs to no period.
    """
    spark = fraud.sparkSession
    run = f"{root}/restatements/{uuid.uuid4().hex}"
    blocked = fraud.select("transaction_id")
    valid.read().join(blocked, "transaction_id", "left_semi").write.parquet(f"{run}/found")
    found = spark.read.parquet(f"{run}/found")
    day = F.coalesce(F.to_date("created_at").cast("string"), F.lit(NO_DATE))
    old = valid.on_dates({row[0] for row in found.select(day).distinct().collect()})

    before = valid.open(old)
    corrected = valid.draft(before.join(found, "transaction_id", "left_anti"))
    after = valid.open(corrected)

    with_period = found.withColumn("period_start", period_start(F.col("created_at"))).where("period_start is not null")
    corrected_rows = with_period.groupBy("period_start").agg(
        F.count(F.lit(1)).alias("corrected_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("corrected_amount"),
    )
    periods = corrected_rows.select("period_start")
    restated = reconcile.figures_of(periods, after, fraud)
    columns = lambda kind: [F.col("period_start"), *[
        F.col(old).alias(f"{kind}_{new}")
        for old, new in (("total_count", "count"), ("total_amount", "amount"), ("fraud_rate", "fraud_rate"))
    ]]
    result = (
        corrected_rows.join(reconcile.figures_of(periods, before, fraud).select(columns("reported")), "period_start")
        .join(restated.select("period_end", *columns("restated")), "period_start")
        .select("period_start", "period_end", "corrected_count", "corrected_amount", "reported_count", "reported_amount",
                "reported_fraud_rate", "restated_count", "restated_amount", "restated_fraud_rate")
    )
    result.write.parquet(f"{run}/periods")

    if old:
        warehouse.rewrite_periods(after, periods, f"{root}/warehouse")
        warehouse.write_reports(warehouse.render_reports(restated, generated_at), f"{root}/reports")
        corrections.write_load(new_rows(found, corrections.read()), uuid.uuid4().hex)
        valid.replace(old, corrected)
    return spark.read.parquet(f"{run}/periods")
