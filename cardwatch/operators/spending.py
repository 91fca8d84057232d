"""Cardholders' spending over the stored ledgers: payments out of character, and where card data may have leaked.

One cardholder may make a large share of all payments, so none is sorted or
gathered whole: running totals are taken over hours first and within an hour
second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MONEY = "decimal(22,2)"


def earlier_spending(payments: DataFrame) -> DataFrame:
    """``earlier_count`` and ``earlier_amount`` for every (``user_id``, ``event_time``) of ``payments``.

    They cover the same cardholder's payments at any strictly earlier instant;
    those of the same instant do not count for each other.
    """
    hour = F.floor(F.unix_seconds("event_time") / 3600).alias("hour")
    instants = payments.groupBy("user_id", hour, "event_time").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast(_MONEY).alias("spent"))
    hours = instants.groupBy("user_id", "hour").agg(F.sum("n").alias("n"), F.sum("spent").cast(_MONEY).alias("spent"))
    before = lambda name, *keys: F.coalesce(
        F.sum(name).over(Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    earlier_hours = hours.select(
        "user_id", "hour", before("n", "user_id", "hour").alias("n_hours"), before("spent", "user_id", "hour").alias("spent_hours"))
    within = instants.select(
        "user_id", "hour", "event_time", before("n", "user_id", "hour", "event_time").alias("n_within"),
        before("spent", "user_id", "hour", "event_time").alias("spent_within"))
    return within.join(earlier_hours, ["user_id", "hour"]).select(
        "user_id", "event_time", (F.col("n_hours") + F.col("n_within")).alias("earlier_count"),
        (F.col("spent_hours") + F.col("spent_within")).cast(_MONEY).alias("earlier_amount"))


def unusual_spend(valid: DataFrame, factor: int = 10, least_history: int = 5) -> DataFrame:
    """Valid payments over ``factor`` times the mean of the cardholder's earlier ones.

    A payment is judged once ``least_history`` earlier ones exist. Rows without a
    cardholder, event time or positive amount are neither judged nor history.
    Later payments never change the verdict on earlier ones.
    """
    payments = valid.where("user_id is not null and event_time is not null and amount > 0")
    judged = earlier_spending(payments).where(F.col("earlier_count") >= least_history)
    # Compared as products: no mean is rounded.
    far_above = F.col("amount") * F.col("earlier_count") > factor * F.col("earlier_amount")
    return payments.join(judged, ["user_id", "event_time"]).where(far_above).select(
        "transaction_id", "user_id", "event_time", "merchant_category", "amount", "location", "earlier_count", "earlier_amount")


def compromise_points(valid: DataFrame, fraud: DataFrame) -> DataFrame:
    """For each store type and country: how many of its cards had their first blocked payment after buying there.

    ``lift`` compares that ``share`` with the one over all purchases; it is well
    above 1 where card data may have been stolen. A card counts once for each
    point. Purchases whose transaction was blocked do not count.
    """
    first_fraud = fraud.where("user_id is not null and event_time is not null").groupBy("user_id").agg(
        F.min("event_time").alias("first_fraud"))
    purchases = valid.where("user_id is not null and event_time is not null").join(
        fraud.select("transaction_id"), "transaction_id", "left_anti")
    # One row for each card and point, however often the card is used there.
    visits = purchases.groupBy("user_id", "merchant_category", "location").agg(F.min("event_time").alias("first_visit"))
    share = (F.col("later_defrauded") / F.col("cards") * 100).alias("share")
    counts = [F.count(F.lit(1)).alias("cards"), F.count_if(F.col("first_visit") < F.col("first_fraud")).alias("later_defrauded")]
    followed = visits.join(first_fraud, "user_id", "left")
    points = followed.groupBy("merchant_category", "location").agg(*counts)
    cards = followed.groupBy("user_id").agg(F.min("first_visit").alias("first_visit"), F.first("first_fraud").alias("first_fraud"))
    overall = cards.agg(*counts).select(share).scalar()
    return points.select("*", share).withColumn("lift", F.when(overall > 0, F.col("share") / overall).otherwise(0.0))
