"""Spending reports on small ledgers made up for the tests."""

import datetime as dt
from decimal import Decimal

from cardwatch.operators import spending

SCHEMA = "transaction_id string, user_id string, event_time timestamp, merchant_category string, amount decimal(12,2), location string"
START = dt.datetime(2026, 3, 8)


def _ledger(spark, rows):
    """Rows of (id, user, minutes after START or None, store type, amount, country)."""
    at = lambda minutes: None if minutes is None else START + dt.timedelta(minutes=minutes)
    made = [(i, user, at(m), kind, None if a is None else Decimal(a), place) for i, user, m, kind, a, place in rows]
    return spark.createDataFrame(made, SCHEMA)


def test_only_strictly_earlier_payments_are_history(spark):
    small = [(f"s{i}", "a", i * 45, "food", "10.00", "US") for i in range(5)]
    odd = [("same", "a", 180, "food", "100.00", "US"), ("none", None, 1, "food", "9.00", "US"), ("zero", "a", 1, "food", "0.00", "US"),
           ("untimed", "a", None, "food", "9.00", "US"), ("empty", "a", 2, "food", None, "US")]
    late = [("limit", "a", 400, "food", "250.00", "US"), ("over", "a", 400, None, "250.01", None), ("other", "b", 900, "food", "999.00", "US")]
    # Before minute 400 the card made five payments of 10 and one of 100: ten times their mean is 250.
    found = spending.unusual_spend(_ledger(spark, small + odd + late)).collect()
    assert [(r["transaction_id"], r["earlier_count"], r["earlier_amount"]) for r in found] == [("over", 6, Decimal("150.00"))]
    assert spending.unusual_spend(_ledger(spark, [])).count() == 0


def test_a_card_counts_once_at_each_point(spark):
    valid = _ledger(spark, [
        ("1", "a", 0, "food", "1.00", "US"), ("2", "a", 5, "food", "1.00", "US"), ("3", "b", 0, "food", "1.00", "US"),
        ("4", "a", 20, "fuel", "1.00", None), ("5", "c", 0, None, "1.00", None), ("blocked", "c", 0, "food", "1.00", "US")])
    fraud = _ledger(spark, [("f", "a", 10, "food", "9.00", "US"), ("blocked", "c", 0, "food", "1.00", "US"), ("g", None, 1, "x", "1.00", "US")])
    found = {(r["merchant_category"], r["location"]): tuple(r)[2:] for r in spending.compromise_points(valid, fraud).collect()}
    third = 1 / 3 * 100
    assert found == {("food", "US"): (2, 1, 50.0, 50 / third), ("fuel", None): (1, 0, 0.0, 0.0), (None, None): (1, 0, 0.0, 0.0)}
    calm = spending.compromise_points(valid, _ledger(spark, [])).collect()
    assert {r["lift"] for r in calm} == {0.0}
    assert spending.compromise_points(_ledger(spark, []), fraud).count() == 0
