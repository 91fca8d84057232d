"""Strict decoding, and ledger writers that start again."""

import datetime as dt
import json

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cardwatch.functions.payload import decode_json_object, parse_instant
from cardwatch.operators import ledger, rules, warehouse
from cardwatch.operators.decode import transactions
from cardwatch.session import disk_state
from cardwatch.sources.ledger_store import LedgerStore
from cardwatch.sources.schemas import TOPIC_SCHEMA, ledger_schema
from cardwatch.sources.tables import stream_topic
from cardwatch.streaming.ledger_writer import start_ledger_writer


def test_only_one_whole_json_object_is_decoded(spark):
    # Made-up payloads, most of them damaged on purpose: (text, is one object, amount).
    cases = [
        ('{"amount": 1.5}', True, 1.5),
        ('{"amount": 1.5}  ', True, 1.5),
        ('{"device": {"os": "x"}, "amount": 2}', True, 2.0),
        ('{"amount": "NaN"}', True, None),
        ('{"amount": "Infinity"}', True, None),
        ('{"amount": "7"}', True, None),
        ('{"amount": NaN}', False, None),
        ("{'amount': 1}", False, None),
        ('{"amount": 1} junk', False, None),
        ('{"amount": 1}{"amount": 2}', False, None),
        ('{"amount": 1}] junk', False, None),
        ('{"amount": 1}],[{"b": 1}', False, None),
        ('{"amount": 1}, 2] junk', False, None),
        ('{"amount": 1', False, None),
        ("null", False, None),
        ("[1]", False, None),
        ("", False, None),
    ]
    rows = spark.createDataFrame([(i, text.encode()) for i, (text, _, _) in enumerate(cases)], "n int, payload binary")
    decoded = rows.select("n", decode_json_object(F.col("payload"), [("amount", DoubleType())]).alias("d"))
    found = {r["n"]: (r["is_object"], r["amount"]) for r in decoded.select("n", "d.*").collect()}
    assert found == {i: (whole, amount) for i, (_, whole, amount) in enumerate(cases)}


def test_instant_with_line_break_is_refused(spark):
    rows = spark.createDataFrame([("2026-03-02T10:00:00Z",), ("2026-03-02T10:00:00Z\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_instant(F.col("t"))).collect()] == [False, True]


def test_instants_with_and_without_a_zone(spark):
    texts = ["2026-03-02T10:00:00", "2026-03-02 10:00:00.5", "2026-03-02T10:00:00.123456", "2026-03-02T10:00:00Z",
             "2026-03-02T12:00:00+02:00", "2026-03-02T08:30:00.25-01:30", "2026-03-02", "10:00+02:00", "Z", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_micros(parse_instant(F.col("t"))))
    ten = 1_772_445_600_000_000
    assert [r[0] for r in found.collect()] == [
        ten, ten + 500_000, ten + 123_456, ten, ten, ten + 250_000, None, None, None, None, None]


def test_one_pass_screening_equals_both_rules(spark):
    at = dt.datetime(2026, 3, 2, 10, 1)
    rows = [("a", "U1", at, 9000.0, "Peru"), ("b", "U1", at, 5.0, "Chile"), ("c", None, at, 6000.0, "Peru"), ("d", "U2", at, None, None)]
    tx = spark.createDataFrame(rows, "transaction_id string, user_id string, event_time timestamp, amount double, location string")
    both = rules.combine_alerts(rules.high_value(tx), rules.impossible_travel(tx))
    screened = rules.screen(tx).select(both.columns)
    assert sorted(map(str, screened.collect())) == sorted(map(str, both.collect()))
    assert screened.count() == 4


def _message(name: str, offset: int) -> tuple:
    body = {"transaction_id": name, "user_id": "U1", "timestamp": "2026-03-02T10:00:00Z", "amount": 1.0}
    return (offset, 0, dt.datetime(2026, 3, 2, 10, offset), bytearray(json.dumps(body).encode()))


def test_new_checkpoint_keeps_rows_of_earlier_runs(spark, tmp_path):
    columns = ["msg_offset", "msg_partition", "broker_time", "payload"]
    for run, names in enumerate((["a", "b"], ["b", "c"])):
        rows = spark.createDataFrame([_message(n, i) for i, n in enumerate(names)], columns)
        typed = rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in TOPIC_SCHEMA.fields])
        typed.write.parquet(f"{tmp_path}/in{run}")
        store = LedgerStore(spark, "valid", None, f"{tmp_path}/store")
        for _ in range(2):  # the second start finds nothing new
            start_ledger_writer(stream_topic(spark, f"{tmp_path}/in{run}"), "valid", store, f"{tmp_path}/bad",
                                f"{tmp_path}/checkpoint{run}", {"availableNow": True}).awaitTermination()
    assert sorted(r[0] for r in store.read().select("transaction_id").collect()) == ["a", "b", "c"]


def test_rows_are_dated_after_all_stored_ones(spark):
    late = dt.datetime(2031, 1, 1)
    schema = ledger_schema("valid")
    stored = spark.createDataFrame([{"transaction_id": "x", "created_at": late}], schema)
    raw = spark.createDataFrame([_message("a", 0)], TOPIC_SCHEMA)
    new = ledger.insert_if_absent(stored, raw, "valid", dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc))
    assert new.first()["created_at"] > late


def test_backfill_covers_periods_of_both_ledgers(spark, tmp_path):
    day = dt.datetime(2026, 3, 2)
    rows = lambda kind, times: spark.createDataFrame(
        [{"transaction_id": str(i), "created_at": t} for i, t in enumerate(times)], ledger_schema(kind))
    valid = rows("valid", [day + dt.timedelta(hours=7), None])
    fraud = rows("fraud", [day + dt.timedelta(hours=1), day + dt.timedelta(hours=13)])
    missing = warehouse.export_backfill(valid, str(tmp_path), other=fraud)
    assert missing and len(missing) == 2
    assert warehouse.read_export(spark, str(tmp_path)).count() == 1


def test_streams_start_with_about_one_state_partition_per_core(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "200")
    try:
        with disk_state(spark):
            assert int(spark.conf.get(key)) == max(8, spark.sparkContext.defaultParallelism)
        assert spark.conf.get(key) == "200"
    finally:
        spark.conf.set(key, before)


def test_filters_do_not_repeat_the_json_parse(spark, tmp_path):
    spark.createDataFrame([], TOPIC_SCHEMA).write.parquet(str(tmp_path / "topic"))
    raw = spark.read.schema(TOPIC_SCHEMA).parquet(str(tmp_path / "topic"))
    plan = rules.high_value(transactions(raw))._jdf.queryExecution().optimizedPlan().toString()
    # One parse of every message, and one of those that it flags.
    assert plan.count("from_json") == 2
