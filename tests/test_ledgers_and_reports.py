"""Ledger loading laws and the report layout."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardwatch.operators import warehouse
from cardwatch.plans import ledgers, reports
from cardwatch.session import work_dir

# The one recorded report: its figures and the text it printed.
RECORDED_REPORT = """
=====================================
   RECONCILIATION REPORT
   Window : 2026-05-07T10:55:01.880967 -> 2026-05-07T16:55:01.880967
   Created: 2026-05-07 16:55:04 UTC
=====================================

INGRESS SUMMARY
  Total Transactions : 310
  Total Ingress Amt  : $77,957.40

VALIDATED (NON-FRAUD)
  Transaction Count  : 310
  Validated Amount   : $77,957.40  (100.0%)

FRAUD BLOCKED
  Transaction Count  : 0
  Fraud Amount       : $0.00  (0.0%)

RECONCILIATION CHECK
  Validated          : $77,957.40
+ Fraud Blocked      : $0.00
                       ---------------------
= Total Ingress      : $77,957.40  (Balanced)
=====================================
"""


def test_report_text_matches_recorded_layout(spark):
    row = [(dt.datetime(2026, 5, 7, 10, 55, 1, 880967), dt.datetime(2026, 5, 7, 16, 55, 1, 880967),
            310, Decimal("77957.40"), 0, Decimal("0.00"), 310, Decimal("77957.40"), 100.0, 0.0)]
    schema = ("window_start timestamp, window_end timestamp, valid_count bigint, valid_amount decimal(22,2), "
              "fraud_count bigint, fraud_amount decimal(22,2), total_count bigint, total_amount decimal(22,2), "
              "validation_rate double, fraud_rate double")
    figures = spark.createDataFrame(row, schema)
    out = warehouse.render_reports(figures, dt.datetime(2026, 5, 7, 16, 55, 4)).first()
    assert out.report_text == RECORDED_REPORT
    assert out.report_name == "reconciliation_2026-05-07_16-55-01.txt"


def test_rates_round_like_the_report(spark):
    df = spark.createDataFrame([(12.25,), (28.45,), (71.55,), (1234.5,)], "r double")
    from cardwatch.functions.reporting import rate_text

    got = [r[0] for r in df.select(rate_text(F.col("r"))).collect()]
    assert got == [f"{v:.1f}" for v in (12.25, 28.45, 71.55, 1234.5)]


def test_render_reports_writes_named_files(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    out = reports.render_reports_run(spark, folder, str(tmp_path / "reports")).collect()
    recon = {r.period_start: r for r in reports.period_reconciliation(spark, folder).collect()}
    assert len(out) == len(recon)
    for r in out:
        assert (tmp_path / "reports" / r.report_name).read_text() == r.report_text
        assert f"Total Transactions : {recon[r.period_start].total_count:,}" in r.report_text


def test_insert_is_idempotent(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    root = work_dir(spark, "test_insert")
    first = ledgers.screen_and_store_run(spark, folder, root, load_id="a").collect()
    assert first
    again = ledgers.screen_and_store_run(spark, folder, root, load_id="b").collect()
    assert again == []
    retry = ledgers.screen_and_store_run(spark, folder, root, load_id="a").collect()
    assert sorted((r.ledger, r.transaction_id) for r in retry) == sorted((r.ledger, r.transaction_id) for r in first)


def test_strict_ledgers_are_disjoint(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = ledgers.screen_and_store_run(spark, folder, work_dir(spark, "test_strict"), strict=True)
    fraud_ids = {r.transaction_id for r in rows.filter("ledger = 'fraud'").collect()}
    valid_ids = {r.transaction_id for r in rows.filter("ledger = 'valid'").collect()}
    stored_fraud = {r.transaction_id for r in spark.read.parquet(f"{folder}/fraud_transactions.parquet").collect()}
    assert not fraud_ids & valid_ids
    assert not valid_ids & stored_fraud


def test_ledger_insert_keeps_existing_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    before = spark.read.parquet(f"{folder}/fraud_transactions.parquet")
    after = ledgers.fraud_ledger_insert(spark, folder)
    assert after.select("transaction_id").distinct().count() == after.count()
    kept = after.join(before.select("transaction_id", F.col("raw_json").alias("old")), "transaction_id")
    assert kept.count() == before.count()
    assert kept.filter(F.col("raw_json") != F.col("old")).count() == 0


def test_export_reads_back_with_text_partitions(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    end = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
    rows = reports.warehouse_export_run(spark, folder, str(tmp_path), end).collect()
    assert {(r.year, r.month, r.day, r.hour) for r in rows} <= {("2026", "03", "09", "00")}
    assert (tmp_path / "valid_transactions" / "year=2026" / "month=03" / "day=09" / "hour=00").is_dir()
    empty_end = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    path = warehouse.export_period(reports.ledger(spark, folder, "valid"), str(tmp_path), empty_end)
    assert spark.read.parquet(path).count() == 0


def test_ingress_audit_accounts_for_every_message(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = {r.audit_class: r for r in reports.ingress_audit_run(spark, folder, work_dir(spark, "test_audit")).collect()}
    total = spark.read.parquet(f"{folder}/tx_messages.parquet").count()
    assert sum(r.messages for r in rows.values()) == total
    assert rows["missing"].messages == 0 and rows["missing"].balanced
    strict = {r.audit_class: r for r in reports.ingress_audit_run(
        spark, folder, work_dir(spark, "test_audit_strict"), strict=True).collect()}
    assert strict["both"].messages <= rows["both"].messages
