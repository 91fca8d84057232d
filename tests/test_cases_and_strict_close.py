"""Investigation cases, the strict close, caught-up alerts and late arrivals against plain Python."""

import collections
import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import quality, rules
from cardwatch.operators.decode import transactions
from cardwatch.plans import screening, strict_close
from cardwatch.sources.schemas import TOPIC_SCHEMA
from cardwatch.streaming import cases

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _topic(spark, messages):
    """Made-up messages as topic rows: (broker time, partition, offset, fields)."""
    rows = [(offset, part, at, bytearray(json.dumps(body).encode())) for at, part, offset, body in messages]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def _plain_cases(messages):
    first = {}
    for at, part, offset, m in sorted(messages, key=lambda r: (r[0], r[3]["fraud_type"] != "HIGH_VALUE", r[1], r[2])):
        if m.get("user_id") is not None and m.get("transaction_id") is not None:
            first.setdefault(m["transaction_id"], m)
    by_user = collections.defaultdict(list)
    for m in first.values():
        by_user[m["user_id"]].append((dt.datetime.fromisoformat(m["timestamp"]), m.get("amount"), m.get("location")))
    found = set()
    for user, rows in by_user.items():
        rows.sort(key=lambda r: r[0])
        runs = [[rows[0]]]
        for row in rows[1:]:
            if row[0] - runs[-1][-1][0] <= dt.timedelta(hours=24):
                runs[-1].append(row)
            else:
                runs.append([row])
        for run in runs:
            places = tuple(sorted({r[2] for r in run if r[2] is not None}))
            found.add((user, run[0][0], run[-1][0], len(run), sum(r[1] or 0 for r in run), places))
    return found


def test_cases_do_not_depend_on_the_batches(spark, tmp_path):
    rng = random.Random(3)
    messages = []
    for i in range(300):
        # Some ids are resent under another cardholder; some gaps are exactly one day.
        at = START + dt.timedelta(hours=12 * rng.randrange(60))
        body = {"transaction_id": f"t{rng.randrange(220)}", "user_id": rng.choice(["a", "b", "c", "d", None]),
                "timestamp": at.isoformat(), "amount": rng.choice([None, 10, 25]), "merchant_category": "Fuel",
                "location": rng.choice(["Peru", "Chile", None]), "fraud_type": rng.choice(["HIGH_VALUE", "IMPOSSIBLE_TRAVEL"])}
        messages.append((START + dt.timedelta(minutes=rng.randrange(100)), 0, i, body))
    update = cases.update_cases(str(tmp_path))
    for epoch, step in enumerate((slice(0, 90), slice(90, 200), slice(200, 200), slice(200, 300))):
        batch = _topic(spark, messages[step])
        update(batch, epoch)
    update(batch, epoch)  # a micro-batch that runs again changes nothing
    got = cases.current_cases(spark, str(tmp_path)).select(
        "user_id", F.unix_seconds("case_start"), F.unix_seconds("case_end"), "transactions", "amount", "locations").collect()
    moment = lambda seconds: dt.datetime.fromtimestamp(seconds, dt.timezone.utc)
    found = [(r[0], moment(r[1]), moment(r[2]), r[3], int(r[4]), tuple(r[5])) for r in got]
    assert len(found) == len(set(found)) and set(found) == _plain_cases(messages)


def test_late_arrivals_with_bulk_uploads(spark):
    rng = random.Random(5)
    messages = []
    for i in range(1500):
        # Half of the messages reach the broker at one instant.
        at = START if i % 2 else START + dt.timedelta(milliseconds=rng.randrange(-200_000, 200_000))
        time = START + dt.timedelta(minutes=rng.randrange(90))
        messages.append((at, i % 3, i * 50, {"transaction_id": str(i), "timestamp": time.isoformat()}))
    expected, seen = {}, None
    for at, part, offset, m in sorted(messages, key=lambda r: r[:3]):
        time = dt.datetime.fromisoformat(m["timestamp"])
        if seen and time < seen - dt.timedelta(minutes=30):
            expected[(part, offset)] = (seen - time).total_seconds()
        seen = max(seen or time, time)
    late = quality.late_arrivals(transactions(_topic(spark, messages))).collect()
    assert len(late) == len(expected)
    assert {(r["msg_partition"], r["msg_offset"]): r["lateness_seconds"] for r in late} == expected


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_strict_close_counts_no_transaction_twice(spark, data_dir, tmp_path, tables):
    folder, root = f"{data_dir}/{tables}", str(tmp_path / "close")
    periods = strict_close.period_close_strict_run(spark, folder, root, START).collect()
    rows = lambda frame: [r.asDict() for r in frame.collect()]
    tx = rules.valid_route(screening.tx(spark, folder))
    alerts = rows(rules.screen(screening.tx(spark, folder)))
    position = lambda r: (r["broker_time"], r["msg_partition"], r["msg_offset"])

    def fits(r):
        texts = [r[c] for c in ("transaction_id", "user_id", "merchant_category", "location")]
        small = r["amount"] is None or abs(round(r["amount"], 2)) < 1e10
        return texts[0] is not None and all(t is None or len(t) <= 255 for t in texts) and small

    def first(found, order):
        kept = {}
        for r in sorted(filter(fits, found), key=order):
            kept.setdefault(r["transaction_id"], r)
        return kept

    blocked = first(alerts, lambda r: (r["fraud_type"] != "HIGH_VALUE", *position(r)))
    compat = first(rows(tx), position)
    strict = {k: r for k, r in compat.items() if k not in {a["transaction_id"] for a in alerts}}
    period = lambda r: r["broker_time"].replace(hour=r["broker_time"].hour // 6 * 6, minute=0, second=0, microsecond=0)
    counts = {name: collections.Counter(map(period, side.values()))
              for name, side in {"fraud": blocked, "valid": strict, "compat": compat}.items()}
    assert sum(p["valid_count"] for p in periods) == len(strict)
    assert sum(p["fraud_count"] for p in periods) == len(blocked)
    for p in periods:
        start = p["period_start"]
        assert (p["valid_count"], p["fraud_count"]) == (counts["valid"][start], counts["fraud"][start])
        assert p["compat_count"] == counts["compat"][start] + counts["fraud"][start]
        assert p["total_count"] <= p["compat_count"] and p["total_amount"] <= p["compat_amount"]
    assert len(spark.read.text(f"{root}/reports", wholetext=True).collect()) == len(periods)
