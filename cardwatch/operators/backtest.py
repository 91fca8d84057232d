"""Replay the screening rules over past transactions at other settings."""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.payload import window_start

THRESHOLDS = (2500.0, 5000.0, 10000.0)
WINDOWS = (5, 10, 30)


def rule_backtest(
    tx: DataFrame, thresholds: tuple[float, ...] = THRESHOLDS, windows: tuple[int, ...] = WINDOWS
) -> DataFrame:
    """How many transactions and cardholders each pair of amount threshold and travel window flags.

    All windows (in minutes) are made of cells of their greatest common
    divisor. Transactions are decoded once and summed up per cardholder and
    cell; every setting is worked out from those sums. Without transactions
    each setting has a row of zeros.
    """
    over = F.array(*[F.count_if(F.col("amount") > t) for t in thresholds])
    cells = tx.groupBy("user_id", window_start(F.col("event_time"), gcd(*windows)).alias("cell")).agg(
        F.min("location").alias("lo"), F.max("location").alias("hi"), F.count(F.lit(1)).alias("rows"), over.alias("over")
    )
    starts = [F.struct(F.lit(m).alias("window_minutes"), window_start(F.col("cell"), m).alias("start")) for m in windows]
    per_window = (
        cells.select("user_id", "lo", "hi", "rows", "over", F.inline(F.array(*starts)))
        .groupBy("user_id", "window_minutes", "start")
        .agg(
            (F.col("user_id").isNotNull() & F.coalesce(F.min("lo") != F.max("hi"), F.lit(False))).alias("apart"),
            F.sum("rows").alias("rows"),
            F.array(*[F.sum(F.col("over")[i]) for i in range(len(thresholds))]).alias("over"),
        )
    )
    settings = [F.struct(F.lit(t).alias("threshold"), F.col("over")[i].alias("high")) for i, t in enumerate(thresholds)]
    per_user = (
        per_window.select("user_id", "window_minutes", "apart", "rows", F.inline(F.array(*settings)))
        .groupBy("threshold", "window_minutes", "user_id")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("high").alias("high_value"),
            F.sum(F.when(F.col("apart"), F.col("rows")).otherwise(0)).alias("travel"),
            F.sum(F.when(F.col("apart"), F.col("rows")).otherwise(F.col("high"))).alias("flagged"),
        )
    )
    sums = per_user.groupBy("threshold", "window_minutes").agg(
        *[F.sum(c).alias(c) for c in ("rows", "high_value", "travel", "flagged")],
        F.count_if(F.col("user_id").isNotNull() & (F.col("flagged") > 0)).alias("flagged_users"),
    )
    pairs = [(t, m) for t in thresholds for m in windows]
    grid = tx.sparkSession.createDataFrame(pairs, "threshold double, window_minutes int")
    counts = ["high_value", "travel", "flagged", "flagged_users"]
    return grid.join(sums, ["threshold", "window_minutes"], "left").select(
        "threshold",
        "window_minutes",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.coalesce(F.col("flagged") / F.col("rows") * 100, F.lit(0.0)).alias("flagged_share"),
    )
