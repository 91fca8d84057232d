"""Ledger stores: versions by ingest date, merged loads, writes that break off, and corrections."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import reconcile
from cardwatch.operators.restatement import restate
from cardwatch.plans.common import ledger
from cardwatch.sources import ledger_store
from cardwatch.sources.ledger_store import NO_DATE, LedgerStore
from cardwatch.sources.schemas import ledger_schema

DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _rows(spark, kind, *rows):
    """Made-up ledger rows from (id, hours after the first day or None, amount)."""
    made = [{"transaction_id": i, "created_at": None if h is None else DAY + dt.timedelta(hours=h), "amount": a} for i, h, a in rows]
    cents = spark.createDataFrame(made, "transaction_id string, created_at timestamp, amount double")
    return cents.select([(F.col(f.name) if f.name in cents.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in ledger_schema(kind)])


def _ids(frame):
    return sorted(row["transaction_id"] for row in frame.collect())


@pytest.fixture
def store(spark, tmp_path):
    found = LedgerStore(spark, "valid", None, f"{tmp_path}/store")
    found.write_load(_rows(spark, "valid", ("a", 1, 1.0), ("b", 30, 2.0)), "0")
    found.write_load(_rows(spark, "valid", ("c", 2, 3.0), ("d", None, 4.0)), "stream-000000000001")
    return found


def test_number_and_text_load_ids_live_in_one_store(store):
    assert _ids(store.read()) == ["a", "b", "c", "d"]
    assert _ids(store.read_load("0")) == ["a", "b"]
    assert store.last_created() == int((DAY + dt.timedelta(hours=30)).timestamp() * 1_000_000)


def test_retried_load_is_stored_once(spark, store):
    store.write_load(_rows(spark, "valid", ("a", 1, 1.0)), "0")
    assert _ids(store.read()) == ["a", "b", "c", "d"]


def test_range_read_opens_the_files_of_its_dates_only(store):
    for _ in range(2):
        found = store.read(DAY, DAY + dt.timedelta(hours=24))
        assert _ids(found) == ["a", "c"]
        assert found.inputFiles() and all("ingest_date=2026-03-02" in f for f in found.inputFiles())
        store.compact()


def test_compaction_merges_scattered_dates_once(store):
    whole = _ids(store.read())
    assert store.compact() == ["2026-03-02"]
    assert len(store.on_dates({"2026-03-02"})) == 1 and len(store.on_dates({NO_DATE})) == 1
    assert _ids(store.read()) == whole
    assert store.compact() == []


def test_interrupted_compaction_changes_nothing(spark, store, monkeypatch):
    def break_off(*_):
        raise RuntimeError("stopped for the test")

    before = store.folders()
    with monkeypatch.context() as patch:
        patch.setattr(ledger_store, "put_new_file", break_off)
        with pytest.raises(RuntimeError):
            store.compact()
    assert store.folders() == before and _ids(store.read()) == ["a", "b", "c", "d"]
    store.compact()
    assert _ids(store.read()) == ["a", "b", "c", "d"]


def test_restatement_takes_blocked_rows_out_once(spark, store, tmp_path, monkeypatch):
    fraud = _rows(spark, "fraud", ("b", 29, 2.0), ("d", 5, 4.0), ("x", 32, 6.0))
    corrections = LedgerStore(spark, "valid", None, f"{tmp_path}/corrections")
    root = str(tmp_path / "out")
    untouched = store.on_dates({"2026-03-02"})
    with monkeypatch.context() as patch:
        patch.setattr(LedgerStore, "replace", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped for the test")))
        with pytest.raises(RuntimeError):
            restate(store, fraud, corrections, root, DAY)
    assert _ids(store.read()) == ["a", "b", "c", "d"]
    [row] = restate(store, fraud, corrections, root, DAY).collect()
    assert row["period_start"] == dt.datetime(2026, 3, 3, 6) and row["corrected_count"] == 1
    assert (row["reported_count"], row["restated_count"]) == (2, 1)
    assert float(row["reported_amount"] - row["restated_amount"]) == 2.0 == float(row["corrected_amount"])
    assert _ids(store.read()) == ["a", "c"] and _ids(corrections.read()) == ["b", "d"]
    assert store.on_dates({"2026-03-02"}) == untouched
    assert spark.read.parquet(f"{root}/warehouse/valid_transactions/year=2026/month=03/day=03/hour=12").count() == 0
    assert "reconciliation_2026-03-03_12-00-00.txt" in {p.name for p in (tmp_path / "out" / "reports").iterdir()}
    assert restate(store, fraud, corrections, root, DAY).count() == 0
    assert _ids(corrections.read()) == ["b", "d"]


def test_figures_of_chosen_periods_equal_the_whole_reconciliation(spark, data_dir):
    valid, fraud = (ledger(spark, f"{data_dir}/sf0.001", kind) for kind in ("valid", "fraud"))
    whole = reconcile.period_reconciliation(valid, fraud)
    chosen = reconcile.figures_of(whole.select("period_start"), valid, fraud).select(whole.columns)
    assert sorted(map(str, chosen.collect())) == sorted(map(str, whole.collect()))
