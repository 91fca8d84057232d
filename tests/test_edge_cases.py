"""Boundaries, nulls, redeliveries and bad input on a small hand-made topic.

All messages below are made up for the test.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import decode, ledger, rules
from cardwatch.sources.schemas import TOPIC_SCHEMA, ledger_schema

EDGE_ROWS = [
    # id, user, timestamp, amount, location
    ("t01", "U1", "2024-01-01T10:00:00+00:00", 100.00, "India"),
    ("t02", "U1", "2024-01-01T10:09:59.999999+00:00", 200.00, "UK"),
    ("t03", "U1", "2024-01-01T10:10:00+00:00", 50.00, "UK"),
    ("t04", "U2", "2024-01-01T10:09:30+00:00", 10.00, "India"),
    ("t05", "U2", "2024-01-01T10:10:30+00:00", 20.00, "USA"),
    ("t06", "U3", "2024-01-01T10:01:00Z", 5000.00, "UAE"),
    ("t07", "U4", "2024-01-01T10:01:00+00:00", 5000.01, "UAE"),
    ("t07", "U4", "2024-01-01T10:01:00+00:00", 5000.01, "UAE"),
    ("t08", "U5", "2024-01-01T10:02:00+00:00", 9000.00, "India"),
    ("t09", "U5", "2024-01-01T10:03:00+00:00", 30.00, "Germany"),
    ("t10", "U6", "2024-01-01T10:04:00+00:00", None, "India"),
    ("t11", "U7", "2024-01-01T10:04:00+00:00", 40.00, None),
    ("t12", "U7", "2024-01-01T10:05:00+00:00", 60.00, "India"),
    ("t13", None, "2024-01-01T10:06:00+00:00", 70.00, "India"),
    ("t14", None, "2024-01-01T10:07:00+00:00", 80.00, "UK"),
    ("t15", "U8", "not-a-time", 90.00, "India"),
    ("t16", "U9", "2024-01-01T15:35:00+05:30", 25.00, "India"),
    (None, "U10", "2024-01-01T10:08:00+00:00", 15.00, "India"),
]


def _payload(row):
    tid, user, ts, amount, loc = row
    msg = {"transaction_id": tid, "user_id": user, "timestamp": ts, "merchant_category": "Fuel",
           "amount": amount, "location": loc}
    return json.dumps({k: v for k, v in msg.items() if v is not None}).encode()


@pytest.fixture(scope="module")
def raw(spark):
    base = dt.datetime(2024, 1, 1, 10, 30, tzinfo=dt.timezone.utc)
    payloads = [_payload(r) for r in EDGE_ROWS] + [b"{oops"]
    rows = [(i, 0, base + dt.timedelta(seconds=i), bytearray(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def ids(df):
    return sorted(r.transaction_id for r in df.select("transaction_id").collect())


def test_parse_keeps_seventeen_rows(raw):
    tx = decode.transactions(raw)
    assert tx.count() == 17
    t16 = tx.filter(F.col("transaction_id") == "t16").first()
    assert t16.event_time == dt.datetime(2024, 1, 1, 10, 5)


def test_quarantine_holds_the_rest(raw):
    q = {r.msg_offset: r.reason for r in decode.quarantine(raw).collect()}
    assert q == {15: "bad_timestamp", 18: "malformed"}


def test_high_value_is_strict(raw):
    tx = decode.transactions(raw)
    assert ids(rules.high_value(tx)) == ["t07", "t07", "t08"]
    assert ids(rules.high_value(tx, inclusive=True)) == ["t06", "t07", "t07", "t08"]


def test_tumbling_and_rolling_travel(raw):
    tx = decode.transactions(raw)
    assert ids(rules.impossible_travel(tx)) == ["t01", "t02", "t08", "t09"]
    assert ids(rules.rolling_travel(tx)) == ["t01", "t02", "t03", "t04", "t05", "t08", "t09"]


def test_valid_routes(raw):
    tx = decode.transactions(raw)
    compat = rules.valid_route(tx)
    assert compat.count() == 13
    strict = rules.valid_strict(tx)
    assert strict.filter(F.col("transaction_id").isin("t01", "t02", "t09")).count() == 0
    assert strict.count() == 10


def test_dedup_keeps_one_alert_per_type(raw):
    tx = decode.transactions(raw)
    alerts = rules.dedup_alerts(rules.combine_alerts(rules.high_value(tx), rules.impossible_travel(tx)))
    keys = sorted((r.transaction_id, r.fraud_type) for r in alerts.collect())
    assert keys == [
        ("t01", "IMPOSSIBLE_TRAVEL"), ("t02", "IMPOSSIBLE_TRAVEL"), ("t07", "HIGH_VALUE"),
        ("t08", "HIGH_VALUE"), ("t08", "IMPOSSIBLE_TRAVEL"), ("t09", "IMPOSSIBLE_TRAVEL"),
    ]


def test_fraud_ledger_stores_high_value_first(spark, raw):
    tx = decode.transactions(raw)
    alerts = rules.dedup_alerts(rules.combine_alerts(rules.high_value(tx), rules.impossible_travel(tx)))
    rows = ledger.rows_from_screening(alerts, "fraud").filter(F.col("reject_reason").isNull())
    order = [F.when(F.col("fraud_type") == "HIGH_VALUE", 0).otherwise(1)]
    empty = spark.createDataFrame([], ledger_schema("fraud"))
    new = ledger.insert_rows(empty, rows.drop("reject_reason"), order).collect()
    assert sorted(r.transaction_id for r in new) == ["t01", "t02", "t07", "t08", "t09"]
    assert {r.transaction_id: r.fraud_type for r in new}["t08"] == "HIGH_VALUE"
    assert sum(r.amount for r in new) == Decimal("14330.01")
