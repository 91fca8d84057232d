"""Reporting jobs over the ledgers: range scans, period totals, reconciliation,
warehouse export and report files, and the fraud analyses.

Defaults for the period parameters are the ones the jobs run with when no
parameter is given; every job also accepts its own period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import audit, reconcile, spending, warehouse
from cardwatch.plans.common import ledger, topic
from cardwatch.plans.ledgers import screen_and_store_run
from cardwatch.session import work_dir
from cardwatch.sources.ledger_store import LedgerStore
from cardwatch.sources.schemas import FRAUD_LEDGER_COLUMNS
from cardwatch.sources.tables import table_path

UTC = dt.timezone.utc
DEFAULT_RANGE = (dt.datetime(2026, 3, 8, 0, 0, tzinfo=UTC), dt.datetime(2026, 3, 8, 6, 0, tzinfo=UTC))
DEFAULT_PERIOD_END = dt.datetime(2026, 3, 9, 0, 0, tzinfo=UTC)
DEFAULT_GENERATED_AT = dt.datetime(2026, 3, 16, 0, 0, tzinfo=UTC)


def ledger_range_scan(
    spark: SparkSession, folder: str, kind: str = "valid", start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]
) -> DataFrame:
    """Ledger rows inserted in ``[start, end)`` on ``created_at``, all columns."""
    rows = reconcile.in_range(ledger(spark, folder, kind), start, end)
    return rows.select(
        *[F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in FRAUD_LEDGER_COLUMNS]
    )


def ordered_extract(spark: SparkSession, folder: str, end=DEFAULT_PERIOD_END) -> DataFrame:
    return warehouse.ordered_extract(ledger(spark, folder, "valid"), end)


def valid_period_totals(spark: SparkSession, folder: str, end=DEFAULT_PERIOD_END) -> DataFrame:
    return reconcile.totals(reconcile.in_period(ledger(spark, folder, "valid"), end), "valid")


def fraud_period_totals(spark: SparkSession, folder: str, end=DEFAULT_PERIOD_END) -> DataFrame:
    return reconcile.totals(reconcile.in_period(ledger(spark, folder, "fraud"), end), "fraud")


def period_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.period_reconciliation(ledger(spark, folder, "valid"), ledger(spark, folder, "fraud"))


def warehouse_export_run(spark: SparkSession, folder: str, root: str, end=DEFAULT_PERIOD_END) -> DataFrame:
    """Export one period under ``root`` and return the exported rows as read back."""
    path = warehouse.export_period(ledger(spark, folder, "valid"), root, end)
    end = warehouse._as_datetime(end)
    rows = spark.read.schema(warehouse.EXPORT_SCHEMA).parquet(path).select(*warehouse.EXPORT_COLUMNS)
    return rows.select("*", *warehouse.partition_values(F.lit(end).cast("timestamp")))


def warehouse_export(spark: SparkSession, folder: str, end=DEFAULT_PERIOD_END) -> DataFrame:
    return warehouse_export_run(spark, folder, work_dir(spark, "warehouse_export"), end)


def export_backfill_run(spark: SparkSession, folder: str, root: str) -> DataFrame:
    warehouse.export_backfill(ledger(spark, folder, "valid"), root, other=ledger(spark, folder, "fraud"))
    return warehouse.read_export(spark, root)


def export_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return export_backfill_run(spark, folder, work_dir(spark, "export_backfill"))


def render_reports_run(spark: SparkSession, folder: str, reports_dir: str, generated_at=DEFAULT_GENERATED_AT) -> DataFrame:
    recon = reconcile.period_reconciliation(ledger(spark, folder, "valid"), ledger(spark, folder, "fraud"))
    reports = warehouse.render_reports(recon, generated_at).select("period_start", "report_name", "report_text")
    warehouse.write_reports(reports, reports_dir)
    return reports


def render_reports(spark: SparkSession, folder: str, generated_at=DEFAULT_GENERATED_AT) -> DataFrame:
    return render_reports_run(spark, folder, f"{work_dir(spark, 'render_reports')}/reports", generated_at)


PERIOD_CLOSE_OUT = [
    "window_start", "window_end", "valid_count", "valid_amount", "fraud_count", "fraud_amount",
    "total_count", "total_amount", "validation_rate", "fraud_rate", "report_name", "report_text",
]


def period_close_run(
    spark: SparkSession, folder: str, root: str, end=DEFAULT_PERIOD_END, run_time: dt.datetime | None = None
) -> DataFrame:
    """The six-hourly run: export the period and write its reconciliation report.

    Both outputs sit below ``root`` (``valid_transactions/...`` and
    ``reports/``); a rerun for the same end replaces both.
    """
    valid, fraud = ledger(spark, folder, "valid"), ledger(spark, folder, "fraud")
    warehouse.export_period(valid, root, end)
    run_time = run_time or dt.datetime.now(UTC).replace(microsecond=0)
    figures = reconcile.period_figures(valid, fraud, warehouse._as_datetime(end))
    report = warehouse.render_reports(figures, run_time).select(*PERIOD_CLOSE_OUT)
    warehouse.write_reports(report, f"{root}/reports")
    return report


def period_close(spark: SparkSession, folder: str, end=DEFAULT_PERIOD_END) -> DataFrame:
    return period_close_run(spark, folder, work_dir(spark, "period_close"), end)


def fraud_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.fraud_by_merchant(ledger(spark, folder, "valid"), ledger(spark, folder, "fraud"))


def fraud_by_merchant_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.fraud_by_merchant_trend(ledger(spark, folder, "valid"), ledger(spark, folder, "fraud"))


def alert_trend_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.alert_trend_by_type(ledger(spark, folder, "fraud"))


def double_counted_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.double_counted(ledger(spark, folder, "valid"), ledger(spark, folder, "fraud"))


def spend_after_alert(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.spend_after_alert(ledger(spark, folder, "valid"), ledger(spark, folder, "fraud"))


def unusual_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Stored valid payments far above the cardholder's own earlier ones."""
    return spending.unusual_spend(ledger(spark, folder, "valid"))


def compromise_points(spark: SparkSession, folder: str) -> DataFrame:
    """Store types and countries whose customers had payments blocked afterwards."""
    return spending.compromise_points(ledger(spark, folder, "valid"), ledger(spark, folder, "fraud"))


def ledger_audit_trail_check(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.audit_trail_check(ledger(spark, folder, "valid"), "valid").unionByName(
        reconcile.audit_trail_check(ledger(spark, folder, "fraud"), "fraud")
    )


def ingress_audit_run(spark: SparkSession, folder: str, root: str, strict: bool = False) -> DataFrame:
    """Screen and store the topic below ``root``, then account for every message.

    The audit runs against the ledgers as they stand after the load (the
    given ledgers plus the rows this load inserted), so it shows whether the
    load accounted for everything that arrived.
    """
    screen_and_store_run(spark, folder, root, strict=strict).count()
    valid = LedgerStore(spark, "valid", table_path(folder, "valid_transactions"), f"{root}/valid_ledger").read()
    fraud = LedgerStore(spark, "fraud", table_path(folder, "fraud_transactions"), f"{root}/fraud_ledger").read()
    return audit.ingress_audit(topic(spark, folder), valid, fraud)


def ingress_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction message accounted for after a screen-and-store load, with a real balanced flag."""
    return ingress_audit_run(spark, folder, work_dir(spark, "ingress_audit"))
