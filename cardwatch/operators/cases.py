"""Investigation cases: a cardholder's blocked transactions until a quiet day ends the case."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.ledger import accepted_rows

QUIET_HOURS = 24


def case_alerts(raw: DataFrame) -> DataFrame:
    """The alert messages that can belong to a case: accepted by the ledger, with a cardholder and a time."""
    known = accepted_rows(raw, "fraud").where("user_id is not null and event_time is not null")
    order = ["broker_time", "fraud_type", "msg_partition", "msg_offset"]
    return known.select("transaction_id", "user_id", "event_time", "amount", "location", *order)


def fraud_cases(rows: DataFrame, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """One row per case of ``rows``, which hold each blocked transaction once.

    A case goes on while each transaction comes at most ``quiet_hours`` after
    the one before. Transactions within one aligned span of that length always
    share a case, so each span is summed up first and only the spans of a
    cardholder are put in order, however many transactions one has.
    """
    quiet = quiet_hours * 3_600_000_000
    time = F.unix_micros("event_time")
    spans = rows.groupBy("user_id", F.floor(time / quiet).alias("span")).agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("amount"),
        F.collect_set("location").alias("places"),
    )
    by_time = Window.partitionBy("user_id").orderBy("span")
    pause = F.unix_micros("first") - F.lag(F.unix_micros("last")).over(by_time)
    opened = spans.withColumn("opens", F.coalesce(pause > quiet, F.lit(True)).cast("int"))
    numbered = opened.withColumn("case", F.sum("opens").over(by_time))
    return numbered.groupBy("user_id", "case").agg(
        F.min("first").alias("case_start"),
        F.max("last").alias("case_end"),
        F.sum("n").alias("transactions"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("amount"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("locations"),
    ).drop("case")
