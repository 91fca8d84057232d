"""How soon after its transaction an alert is published.

Medians and other ranks are exact and need no sorted group: equal latencies are
counted first, a running sum over whole seconds finds the second that holds the
rank, and a running sum inside that second finds the value. A running sum goes
over as many rows as there are seconds between the fastest and the slowest
alert, or microseconds in a second, however many alerts a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.payload import parse_instant, period_start
from cardwatch.operators.decode import decode_messages
from cardwatch.sources.schemas import ALERT_FIELDS

_SECOND = 1_000_000


def first_publications(raw: DataFrame) -> DataFrame:
    """One row per published alert: ``fraud_type``, ``broker_time`` and ``micros`` since its transaction.

    Repeats of a transaction id and fraud type are left out but for the first;
    alerts without an id all count, and alerts without a readable transaction
    time do not.
    """
    rows = decode_messages(raw, ALERT_FIELDS).withColumn("event_time", parse_instant(F.col("timestamp")))
    place = F.struct("broker_time", "msg_partition", "msg_offset")
    own_key = F.when(F.col("transaction_id").isNull(), F.struct("msg_partition", "msg_offset"))
    first = (
        rows.where("is_object and event_time is not null")
        .groupBy("transaction_id", "fraud_type", own_key)
        .agg(F.min_by(F.struct("broker_time", "event_time"), place).alias("first"))
    )
    waited = F.unix_micros("first.broker_time") - F.unix_micros("first.event_time")
    return first.select("fraud_type", "first.broker_time", waited.alias("micros"))


def value_at_rank(counted: DataFrame, keys: list[str], shares: dict[str, int]) -> DataFrame:
    """Per group: ``n`` values, ``within_second``, ``largest``, and the value at each share of the group.

    ``counted`` holds ``keys``, a ``micros`` value and how many rows (``n``) have
    it. ``shares`` maps a column name to a percentage: the column is the smallest
    value that at least so many percent of the group's rows do not exceed.
    """
    second = F.floor(F.col("micros") / _SECOND)
    group = Window.partitionBy(*keys)
    running = group.orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    by_second = (
        counted.groupBy(*keys, second.alias("second"))
        .agg(F.sum("n").alias("n"), F.max("micros").alias("largest"))
        .select(
            *keys, "second", "n",
            F.sum("n").over(running).alias("upto"),
            F.sum("n").over(group).alias("total"),
            F.sum(F.when(F.col("second") <= 0, F.col("n")).otherwise(0)).over(group).alias("within_second"),
            F.max("largest").over(group).alias("largest"),
        )
    )
    ranks = [F.struct(F.lit(name).alias("share"), F.expr(f"(total * {percent} + 99) div 100").alias("rank"))
             for name, percent in shares.items()]
    holding = (
        by_second.select("*", F.inline(F.array(*ranks)))
        .where("rank > upto - n and rank <= upto")
        .withColumn("rank", F.expr("rank - (upto - n)"))
        .drop("n", "upto")
    )
    same = [F.col(f"c.{key}").eqNullSafe(F.col(f"h.{key}")) for key in keys]
    inside = counted.withColumn("second", second).alias("c").join(
        holding.alias("h"), [*same, F.col("c.second") == F.col("h.second")]
    )
    order = Window.partitionBy(*[f"h.{key}" for key in keys], "share").orderBy("micros")
    ranked = inside.select("h.*", "micros", "n", F.sum("n").over(order).alias("upto")).where("rank > upto - n and rank <= upto")
    return ranked.groupBy(*keys).agg(
        F.max("total").alias("n"),
        F.max("within_second").alias("within_second"),
        F.max("largest").alias("largest"),
        *[F.max(F.when(F.col("share") == name, F.col("micros"))).alias(name) for name in shares],
    )


def detection_latency(raw: DataFrame, hours: int = 6) -> DataFrame:
    """Per period of publication and fraud type: alerts, those under one second, median, 95th percentile and largest."""
    published = first_publications(raw).withColumn("period_start", period_start(F.col("broker_time"), hours))
    keys = ["period_start", "fraud_type"]
    counted = published.groupBy(*keys, "micros").agg(F.count(F.lit(1)).alias("n"))
    found = value_at_rank(counted, keys, {"median": 50, "p95": 95})
    seconds = lambda name: F.col(name) / float(_SECOND)
    return found.select(
        *keys,
        F.col("n").alias("alerts"),
        F.col("within_second").alias("within_1s"),
        seconds("median").alias("median_seconds"),
        seconds("p95").alias("p95_seconds"),
        seconds("largest").alias("max_seconds"),
    )
