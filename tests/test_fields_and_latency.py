"""Field profiles and alert latencies against plain-Python versions."""

import datetime as dt
import json
import math
from collections import defaultdict

from pyspark.sql import functions as F

from cardwatch.functions.payload import parse_instant
from cardwatch.operators.decode import decode_messages
from cardwatch.operators.latency import detection_latency
from cardwatch.operators.profile import field_profile
from cardwatch.plans.common import ALERT_TOPIC, topic
from cardwatch.sources.schemas import ALERT_FIELDS, TOPIC_SCHEMA

_KINDS = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}


def _whole_object(payload):
    try:
        found = json.loads(payload.decode("utf-8"), parse_constant=lambda _: 1 / 0)
    except (ValueError, ZeroDivisionError, AttributeError):
        return None
    return found if isinstance(found, dict) else None


def _profile(rows):
    seen = defaultdict(list)
    for row in rows:
        for name, value in (_whole_object(row["payload"]) or {}).items():
            seen[name, _KINDS[type(value)]].append(row["broker_time"])
    return {key: (len(times), min(times), max(times)) for key, times in seen.items()}


def test_field_profile_equals_plain_python(spark, data_dir):
    for folder in ("odd", "sf0.001"):
        raw = topic(spark, f"{data_dir}/{folder}")
        found = {(r["field"], r["json_type"]): (r["messages"], r["first_seen"], r["last_seen"]) for r in field_profile(raw).collect()}
        assert found == _profile(raw.collect())


def test_escaped_and_repeated_names_are_found(spark):
    # Made-up payloads: an escaped name, names that differ in case or space, a repeated one, and no object.
    texts = ['{"a\\u006dount": 1, "Amount": "x", " amount": null}', '{"b": 1, "b": "2", "c": {"d": 1, "d": 2}}', "[1]", ""]
    at = dt.datetime(2026, 3, 2)
    raw = spark.createDataFrame([(i, 0, at, bytearray(t.encode())) for i, t in enumerate(texts)], TOPIC_SCHEMA)
    found = {(r["field"], r["json_type"]): (r["messages"], r["expected"]) for r in field_profile(raw).collect()}
    assert found.pop(("b", "string"), None) or found.pop(("b", "number"), None)
    assert found == {("amount", "number"): (1, True), ("Amount", "string"): (1, False), (" amount", "null"): (1, False),
                     ("c", "object"): (1, False)}


def _latencies(rows):
    first = {}
    for row in sorted(rows, key=lambda r: (r["broker_time"], r["msg_partition"], r["msg_offset"])):
        no_id = (row["msg_partition"], row["msg_offset"]) if row["transaction_id"] is None else None
        first.setdefault((row["transaction_id"], row["fraud_type"], no_id), row)
    groups = defaultdict(list)
    for row in first.values():
        start = row["broker_time"].replace(hour=row["broker_time"].hour // 6 * 6, minute=0, second=0, microsecond=0)
        groups[start, row["fraud_type"]].append((row["broker_time"] - row["event"]) // dt.timedelta(microseconds=1))
    rank = lambda found, percent: found[math.ceil(len(found) * percent / 100) - 1] / 1e6
    return {
        key: (len(found), sum(f < 1_000_000 for f in found), rank(found, 50), rank(found, 95), found[-1] / 1e6)
        for key, found in ((key, sorted(found)) for key, found in groups.items())
    }


def test_latency_ranks_equal_plain_python(spark, data_dir):
    for folder in ("odd", "sf0.001", "sf0.01"):
        raw = topic(spark, f"{data_dir}/{folder}", ALERT_TOPIC)
        read = decode_messages(raw, ALERT_FIELDS).withColumn("event", parse_instant(F.col("timestamp")))
        plain = _latencies(read.where("event is not null").collect())
        assert {(r[0], r[1]): tuple(r)[2:] for r in detection_latency(raw).collect()} == plain


def test_no_alerts_give_no_latencies(spark):
    assert detection_latency(spark.createDataFrame([], TOPIC_SCHEMA)).count() == 0
