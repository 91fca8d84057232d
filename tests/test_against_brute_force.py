"""The rules and quality views against plain-Python versions over whole tables."""

import bisect
import collections
import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardwatch.plans import quality, screening

FIELDS = ["transaction_id", "user_id", "timestamp", "merchant_category", "amount", "location"]
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


def _decode(payload):
    if payload is None:
        return None
    try:
        obj = json.loads(payload.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def _instant(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return (t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)).astimezone(dt.timezone.utc)


def _text(v):
    return v if isinstance(v, str) else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}" if request.param != "odd" else f"{data_dir}/odd"


@pytest.fixture(scope="module")
def expected(folder):
    rows = pq.read_table(f"{folder}/tx_messages.parquet").to_pylist()
    tx = []
    for r in rows:
        obj = _decode(r["payload"])
        if obj is None:
            continue
        t = _instant(obj.get("timestamp"))
        if t is None:
            continue
        amount = obj.get("amount")
        amount = float(amount) if isinstance(amount, (int, float)) and not isinstance(amount, bool) else None
        tx.append({"key": (r["msg_partition"], r["msg_offset"]), "bt": r["broker_time"],
                   "user": _text(obj.get("user_id")), "loc": _text(obj.get("location")),
                   "amount": amount, "t": t})
    hv = {x["key"] for x in tx if x["amount"] is not None and x["amount"] > 5000}
    locations = collections.defaultdict(set)
    for x in tx:
        if x["user"] is not None and x["loc"] is not None:
            locations[(x["user"], int(x["t"].timestamp()) // 600)].add(x["loc"])
    tumbling = {x["key"] for x in tx
                if x["user"] is not None and len(locations[(x["user"], int(x["t"].timestamp()) // 600)]) >= 2}
    by_user = collections.defaultdict(list)
    for x in tx:
        if x["user"] is not None and x["loc"] is not None:
            by_user[x["user"]].append(x)
    rolling = set()
    reach = dt.timedelta(minutes=10)
    for xs in by_user.values():
        xs.sort(key=lambda x: x["t"])
        times = [x["t"] for x in xs]
        for x in xs:
            lo, hi = bisect.bisect_left(times, x["t"] - reach), bisect.bisect_right(times, x["t"] + reach)
            if any(xs[k]["loc"] != x["loc"] for k in range(lo, hi)):
                rolling.add(x["key"])
    late, seen = {}, None
    for x in sorted(tx, key=lambda x: (x["bt"], x["key"])):
        if seen is not None and x["t"] < seen - dt.timedelta(minutes=30):
            late[x["key"]] = (seen - x["t"]).total_seconds()
        seen = x["t"] if seen is None else max(seen, x["t"])
    payloads = [r["payload"] for r in rows]
    return {"hv": hv, "tumbling": tumbling, "rolling": rolling, "late": late, "tx": len(tx),
            "messages": len(rows), "repeated": len(rows) - len(set(payloads))}


def _keys(df):
    return {(r.msg_partition, r.msg_offset) for r in df.select("msg_partition", "msg_offset").collect()}


def test_transactions(spark, folder, expected):
    assert screening.parse_event_time(spark, folder).count() == expected["tx"]


def test_high_value(spark, folder, expected):
    assert _keys(screening.high_value_alerts(spark, folder)) == expected["hv"]


def test_tumbling_travel(spark, folder, expected):
    assert _keys(screening.impossible_travel_alerts(spark, folder)) == expected["tumbling"]


def test_rolling_travel(spark, folder, expected):
    assert _keys(screening.rolling_travel_alerts(spark, folder)) == expected["rolling"]


def test_rule_diff_law(spark, folder, expected):
    rows = screening.travel_rule_diff(spark, folder).collect()
    assert {(r.msg_partition, r.msg_offset) for r in rows if r.tumbling} == expected["tumbling"]
    assert {(r.msg_partition, r.msg_offset) for r in rows if r.rolling} == expected["rolling"]
    assert not [r for r in rows if r.tumbling and not r.rolling and r.location is not None]


def test_late_arrivals(spark, folder, expected):
    got = {(r.msg_partition, r.msg_offset): r.lateness_seconds for r in quality.late_arrivals(spark, folder).collect()}
    assert set(got) == set(expected["late"])
    assert all(abs(got[k] - v) < 1e-6 for k, v in expected["late"].items())


@pytest.fixture(scope="module")
def messages(folder):
    """Every topic record with its fields, None where the payload is not one JSON object."""
    rows = []
    for r in pq.read_table(f"{folder}/tx_messages.parquet").to_pylist():
        obj = _decode(r["payload"])
        if obj is not None:
            amount = obj.get("amount")
            obj = {name: _text(obj.get(name)) for name in FIELDS}
            obj["amount"] = float(amount) if type(amount) in (int, float) else None
        rows.append((r, obj))
    return rows


def _bag(df, *names):
    return collections.Counter(tuple(r) for r in df.select(*names).collect())


def test_raw_tap_shows_every_message(spark, folder, messages):
    want = collections.Counter(
        (r["msg_partition"], r["msg_offset"], None if r["payload"] is None else r["payload"].decode("utf-8", "replace"))
        for r, _ in messages)
    assert _bag(screening.raw_topic_tap(spark, folder), "msg_partition", "msg_offset", "json") == want


def test_decoded_fields(spark, folder, messages):
    want = collections.Counter(
        (r["msg_partition"], r["msg_offset"], *[obj and obj[name] for name in FIELDS]) for r, obj in messages)
    decoded = screening.decode_messages(spark, folder)
    assert _bag(decoded, "msg_partition", "msg_offset", *FIELDS) == want


def test_suspicious_windows(spark, folder, messages):
    locations = collections.defaultdict(set)
    for _, obj in messages:
        t = _instant(obj["timestamp"]) if obj else None
        if t is not None and obj["user_id"] is not None and obj["location"] is not None:
            locations[obj["user_id"], int(t.timestamp() // 600) * 600].add(obj["location"])
    got = screening.suspicious_windows(spark, folder).select(
        "user_id", F.unix_seconds("window_start"), F.unix_seconds("window_end"), "distinct_locations").collect()
    assert sorted(map(tuple, got)) == sorted(
        (user, start, start + 600, len(found)) for (user, start), found in locations.items() if len(found) > 1)


def test_rule_backtest(spark, folder, messages):
    tx = [(obj, _instant(obj["timestamp"]).timestamp()) for _, obj in messages if obj and _instant(obj["timestamp"])]
    want = {}
    for minutes in (5, 10, 30):
        locations = collections.defaultdict(set)
        for obj, t in tx:
            if obj["location"] is not None:
                locations[obj["user_id"], t // (60 * minutes)].add(obj["location"])
        travel = [obj["user_id"] is not None and len(locations[obj["user_id"], t // (60 * minutes)]) > 1 for obj, t in tx]
        for threshold in (2500, 5000, 10000):
            high = [obj["amount"] is not None and obj["amount"] > threshold for obj, _ in tx]
            flagged = [obj["user_id"] for (obj, _), a, b in zip(tx, high, travel) if a or b]
            want[threshold, minutes] = (sum(high), sum(travel), len(flagged), len(set(flagged) - {None}),
                                        pytest.approx(100 * len(flagged) / len(tx)))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in screening.rule_backtest(spark, folder).collect()} == want


def test_redelivered_messages(spark, folder, messages):
    copies = collections.defaultdict(list)
    for r, obj in messages:
        copies[r["payload"]].append((r["broker_time"].timestamp(), obj and obj["transaction_id"]))
    got = quality.redelivered_messages(spark, folder).select(
        "payload", "transaction_id", "copies", F.unix_micros("first_broker_time") / 1e6,
        F.unix_micros("last_broker_time") / 1e6).collect()
    assert {r[0] and bytes(r[0]): tuple(r)[1:] for r in got} == {
        payload: (seen[0][1], len(seen), min(t for t, _ in seen), max(t for t, _ in seen))
        for payload, seen in copies.items() if len(seen) > 1}


def test_conflicting_resends(spark, folder, messages):
    versions = collections.defaultdict(list)
    for _, obj in messages:
        if obj and obj["transaction_id"] is not None:
            versions[obj["transaction_id"]].append(tuple(obj[name] for name in FIELDS[1:]))
    want = {}
    for key, seen in versions.items():
        amounts = [v[FIELDS.index("amount") - 1] for v in seen if v[FIELDS.index("amount") - 1] is not None]
        if len(set(seen)) > 1:
            want[key] = (len(set(seen)), len(seen), min(amounts, default=None), max(amounts, default=None))
    assert {r[0]: tuple(r)[1:] for r in quality.conflicting_resends(spark, folder).collect()} == want


def test_quality_summary_counts(spark, folder, expected, messages):
    objects = [obj for _, obj in messages if obj]
    payloads = collections.defaultdict(set)
    for r, obj in messages:
        if obj and obj["transaction_id"] is not None:
            payloads[obj["transaction_id"]].add(r["payload"])
    with_id = sum(obj["transaction_id"] is not None for obj in objects)
    want = {f"missing_{name}": sum(obj[name] is None for obj in objects) for name in FIELDS if name != "timestamp"}
    want |= {
        "messages": expected["messages"],
        "malformed": sum(obj is None for _, obj in messages),
        "bad_timestamp": sum(_instant(obj["timestamp"]) is None for obj in objects),
        "repeated_messages": expected["repeated"],
        "repeated_ids": with_id - len(payloads),
        "conflicting_ids": sum(len(found) > 1 for found in payloads.values()),
    }
    assert quality.quality_summary(spark, folder).first().asDict() == want


def test_approx_counts_within_bounds(spark, folder):
    exact = screening.location_counts_exact(spark, folder)
    approx = screening.location_counts_approx(spark, folder).select(
        F.col("user_id").alias("u"), F.col("window_start").alias("w"), F.col("distinct_locations").alias("est")
    )
    cond = F.col("user_id").eqNullSafe(F.col("u")) & (F.col("window_start") == F.col("w"))
    for r in exact.join(approx, cond, "full").collect():
        assert r.est is not None and r.distinct_locations is not None
        assert abs(r.est - r.distinct_locations) <= max(1, 0.1 * r.distinct_locations)
        assert (r.est == 0) == (r.distinct_locations == 0)
        assert r.distinct_locations < 2 or r.est >= 2
