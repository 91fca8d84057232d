"""Values of decoded topics, ledger rows, refusals and published messages against plain Python."""

import collections
import datetime as dt
import decimal
import json

import pyarrow.parquet as pq
import pytest

from cardwatch.plans import ledgers, screening

TEXTS = ["transaction_id", "user_id", "merchant_category", "location"]
TOPICS = {"fraud": "alert_messages", "valid": "valid_messages"}
CENT = decimal.Decimal("0.01")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _object(payload):
    try:
        found = json.loads(payload.decode("utf-8"))
    except (AttributeError, ValueError):
        return None
    return found if isinstance(found, dict) else None


def _number(value):
    return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None


def _messages(folder, kind):
    return [(r, _object(r["payload"])) for r in pq.read_table(f"{folder}/{TOPICS[kind]}.parquet").to_pylist()]


def _cents(amount):
    return None if amount is None else decimal.Decimal(repr(amount)).quantize(CENT, decimal.ROUND_HALF_UP)


def _refusal(body, kind):
    if body is None:
        return "malformed"
    if body.get("transaction_id") is None:
        return "null_id"
    too_long = any(len(body.get(c) or "") > 255 for c in TEXTS) or len(body.get("fraud_type") or "") > 100
    if too_long:
        return "too_long"
    amount = _cents(_number(body.get("amount")))
    return "amount_overflow" if amount is not None and abs(amount) >= 10**10 else None


@pytest.mark.parametrize("kind", ["fraud", "valid"])
def test_decoded_topic_holds_the_sent_fields(spark, folder, kind):
    decode = ledgers.decode_alert_topic if kind == "fraud" else ledgers.decode_valid_topic
    names = ["timestamp", *TEXTS] + (["fraud_type", "fraud_reason"] if kind == "fraud" else [])
    expected = collections.Counter(
        (r["msg_partition"], r["msg_offset"], _number((body or {}).get("amount")), *[(body or {}).get(c) for c in names])
        for r, body in _messages(folder, kind)
    )
    rows = decode(spark, folder).select("msg_partition", "msg_offset", "amount", *names).collect()
    assert collections.Counter(map(tuple, rows)) == expected


@pytest.mark.parametrize("kind", ["fraud", "valid"])
def test_ledger_rows_keep_texts_and_round_amounts(spark, folder, kind):
    make = ledgers.fraud_ledger_rows if kind == "fraud" else ledgers.valid_ledger_rows
    expected = collections.Counter()
    for r, body in _messages(folder, kind):
        if body is not None:
            amount = _cents(_number(body.get("amount")))
            amount = None if amount is not None and abs(amount) >= 10**10 else amount
            expected[(r["msg_offset"], amount, r["payload"].decode(), *[body.get(c) for c in TEXTS])] += 1
    rows = make(spark, folder).select("msg_offset", "amount", "raw_json", *TEXTS).collect()
    assert collections.Counter(map(tuple, rows)) == expected


def test_refused_messages_carry_their_first_reason(spark, folder):
    expected = collections.Counter(
        (kind, r["msg_partition"], r["msg_offset"], reason)
        for kind in TOPICS for r, body in _messages(folder, kind) if (reason := _refusal(body, kind))
    )
    rows = ledgers.ledger_rejects(spark, folder).select("ledger", "msg_partition", "msg_offset", "reject_reason")
    assert collections.Counter(map(tuple, rows.collect())) == expected


def test_valid_ledger_gains_the_first_arrival_of_each_new_id(spark, folder):
    stored = [r["transaction_id"] for r in pq.read_table(f"{folder}/valid_transactions.parquet").to_pylist()]
    first = {}
    for r, body in sorted(_messages(folder, "valid"), key=lambda m: (m[0]["broker_time"], m[0]["msg_partition"], m[0]["msg_offset"])):
        if _refusal(body, "valid") is None:
            first.setdefault(body["transaction_id"], r["payload"].decode())
    new = {name: text for name, text in first.items() if name not in set(stored)}
    rows = ledgers.valid_ledger_insert(spark, folder).select("transaction_id", "raw_json").collect()
    assert collections.Counter(r[0] for r in rows) == collections.Counter([*stored, *new])
    assert {r[0]: r[1] for r in rows if r[0] in new} == new


def _published(row, columns):
    """A row as its message: null fields left out, the event time in UTC milliseconds."""
    body = {c: row[c] for c in columns if row[c] is not None}
    at = row["event_time"].astimezone(dt.timezone.utc) if row["event_time"].tzinfo else row["event_time"]
    return body | {"event_time": at.strftime("%Y-%m-%dT%H:%M:%S.") + f"{at.microsecond // 1000:03d}Z"}


def _same(messages, rows, columns):
    text = lambda body: json.dumps(body, sort_keys=True)
    sent = collections.Counter(text(json.loads(m["value"])) for m in messages.collect())
    return sent == collections.Counter(text(_published(r, columns)) for r in rows.collect())


def test_published_messages_say_what_the_rows_say(spark, folder):
    columns = ["timestamp", "amount", *TEXTS]
    labels = ["fraud_type", "fraud_reason"]
    alerts = screening.dedup_alerts(spark, folder)
    assert _same(screening.encode_valid(spark, folder), screening.valid_transactions_compat(spark, folder), columns)
    assert _same(screening.encode_alerts(spark, folder), alerts, columns + labels)
    shown = screening.alert_console(spark, folder)
    assert collections.Counter(shown.collect()) == collections.Counter(alerts.select(shown.columns).collect())
    assert collections.Counter(screening.rescreen_history(spark, folder).collect()) == collections.Counter(alerts.collect())
