"""The screening rules over transactions (batch form).

A transaction row has the six message fields plus ``event_time``; any other
columns (topic position, broker time) pass through untouched.

Travel rules are skew-safe: a cardholder may make a large share of all
transactions, so no rule groups by ``user_id`` alone. Work is keyed by
``(user_id, 10-minute window)``, pre-aggregated before the shuffle, and the
per-window summaries are joined back to the transactions with an equi-join
that adaptive execution can split when one window is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.payload import window_start

HIGH_VALUE = "HIGH_VALUE"
IMPOSSIBLE_TRAVEL = "IMPOSSIBLE_TRAVEL"
TRAVEL_REASON = "2 countries within 10 minutes"
WINDOW_MINUTES = 10


def label(df: DataFrame, fraud_type: str, reason: str) -> DataFrame:
    """Add the constant alert label columns."""
    return df.withColumns({"fraud_type": F.lit(fraud_type), "fraud_reason": F.lit(reason)})


def high_value(tx: DataFrame, threshold: float = 5000.0, inclusive: bool = False) -> DataFrame:
    """HIGH_VALUE alerts: ``amount > threshold`` (``>=`` when ``inclusive``).

    The comparison is on the double before any rounding, so 5000.004 is
    flagged; null amounts never are.
    """
    amount = F.col("amount")
    cond = amount >= threshold if inclusive else amount > threshold
    reason = f"amount {'>=' if inclusive else '>'} {threshold:g}"
    return label(tx.filter(cond), HIGH_VALUE, reason)


def valid_route(tx: DataFrame, threshold: float = 5000.0, inclusive: bool = False) -> DataFrame:
    """Transactions routed to the valid output: the complement of high_value.

    Null amounts go to neither side. Travel alerts are not removed here.
    """
    amount = F.col("amount")
    return tx.filter(amount < threshold if inclusive else amount <= threshold)


def with_window(tx: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    return tx.withColumn("window_start", window_start(F.col("event_time"), minutes))


def location_counts(tx: DataFrame, exact: bool = True, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Distinct non-null locations per ``(user_id, window)``; null users form one group.

    The exact count is a two-phase distinct aggregate (partial aggregation on
    the map side). The approximate count is a HyperLogLog++ sketch guarded by
    an exact min/max test, so it is never below 2 when two locations exist
    and never 0 when one does.
    """
    w = with_window(tx, minutes)
    loc = F.col("location")
    if exact:
        agg = w.groupBy("user_id", "window_start").agg(
            F.count_distinct(loc).alias("distinct_locations")
        )
    else:
        est = F.approx_count_distinct(loc, 0.05)
        lo, hi = F.min(loc), F.max(loc)
        agg = w.groupBy("user_id", "window_start").agg(
            F.when(lo.isNull(), F.lit(0))
            .when(lo == hi, F.lit(1))
            .otherwise(F.greatest(est, F.lit(2)))
            .cast("bigint")
            .alias("distinct_locations")
        )
    return agg.select(
        "user_id",
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_end"),
        "distinct_locations",
    )


def suspicious_windows(tx: DataFrame, min_locations: int = 2) -> DataFrame:
    """User windows with at least ``min_locations`` distinct locations."""
    counts = location_counts(tx.filter(F.col("user_id").isNotNull()))
    return counts.filter(F.col("distinct_locations") >= min_locations)


def _window_span(tx: DataFrame, minutes: int) -> DataFrame:
    """Per (user, window): smallest and largest non-null location (partial agg)."""
    return (
        with_window(tx.filter(F.col("user_id").isNotNull()), minutes)
        .groupBy("user_id", "window_start")
        .agg(F.min("location").alias("_lo"), F.max("location").alias("_hi"))
    )


def impossible_travel(tx: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """IMPOSSIBLE_TRAVEL alerts: every transaction of a user window with 2+ locations.

    The window's verdict is ``min(location) != max(location)``, exact and
    cheaper than counting. Suspicious windows (one small row each) are
    semi-joined back, so the first transaction of the window and those with
    a null location are flagged too. Null users are never flagged; pairs that
    straddle a window boundary are not either.
    """
    bad = _window_span(tx, minutes).filter(F.col("_lo") != F.col("_hi")).select(
        "user_id", "window_start"
    )
    flagged = with_window(tx, minutes).join(bad, ["user_id", "window_start"], "left_semi")
    return label(flagged.drop("window_start"), IMPOSSIBLE_TRAVEL, TRAVEL_REASON)


def _neighbour_summary(tx: DataFrame, minutes: int) -> DataFrame:
    """Per (user, window): what a row needs to know about its own and adjacent windows.

    From the rows of each (user, window, location) only the earliest and
    latest time are kept. For a window we keep its smallest and largest
    location, and, among its locations, the two latest "last seen" times and
    the two earliest "first seen" times with the location of the extreme one.
    Each summary is then re-keyed as the "previous" summary of the next window
    and the "next" summary of the previous window, so one equi-join gives a
    row everything within its +-window reach.
    """
    per_loc = (
        with_window(
            tx.filter(F.col("user_id").isNotNull() & F.col("location").isNotNull()), minutes
        )
        .groupBy("user_id", "window_start", "location")
        .agg(F.min("event_time").alias("first_t"), F.max("event_time").alias("last_t"))
    )
    key = Window.partitionBy("user_id", "window_start")
    ranked = per_loc.withColumns(
        {
            "_rl": F.row_number().over(key.orderBy(F.col("last_t").desc())),
            "_rf": F.row_number().over(key.orderBy(F.col("first_t").asc())),
        }
    )
    per_window = ranked.groupBy("user_id", "window_start").agg(
        F.min("location").alias("lo"),
        F.max("location").alias("hi"),
        F.max(F.when(F.col("_rl") == 1, F.col("location"))).alias("last1_loc"),
        F.max(F.when(F.col("_rl") == 1, F.col("last_t"))).alias("last1_t"),
        F.max(F.when(F.col("_rl") == 2, F.col("last_t"))).alias("last2_t"),
        F.max(F.when(F.col("_rf") == 1, F.col("location"))).alias("first1_loc"),
        F.min(F.when(F.col("_rf") == 1, F.col("first_t"))).alias("first1_t"),
        F.min(F.when(F.col("_rf") == 2, F.col("first_t"))).alias("first2_t"),
    )
    step = F.expr(f"INTERVAL {minutes} MINUTES")
    fields = ["lo", "hi", "p_loc", "p1", "p2", "n_loc", "n1", "n2"]

    def keyed(start, **known):
        """One re-keyed summary: the fields it knows, the others null."""
        kind = lambda name: "timestamp" if name[1:] in "12" else "string"
        values = [known.get(name, F.lit(None).cast(kind(name))).alias(name) for name in fields]
        return F.struct(start.alias("window_start"), *values)

    start = F.col("window_start")
    views = F.array(
        keyed(start, lo=F.col("lo"), hi=F.col("hi")),
        keyed(start + step, p_loc=F.col("last1_loc"), p1=F.col("last1_t"), p2=F.col("last2_t")),
        keyed(start - step, n_loc=F.col("first1_loc"), n1=F.col("first1_t"), n2=F.col("first2_t")),
    )
    return (
        per_window.select("user_id", F.inline(views))
        .groupBy("user_id", "window_start")
        .agg(*[F.max(c).alias(c) for c in fields])
        .filter(F.col("lo").isNotNull())
    )


def rolling_flag(minutes: int = WINDOW_MINUTES):
    """Boolean column: another location within ``minutes`` before or after (inclusive)."""
    loc, t = F.col("location"), F.col("event_time")
    reach = F.expr(f"INTERVAL {minutes} MINUTES")
    same_window = (F.col("lo") != loc) | (F.col("hi") != loc)
    prev_other = F.when(F.col("p_loc") != loc, F.col("p1")).otherwise(F.col("p2"))
    next_other = F.when(F.col("n_loc") != loc, F.col("n1")).otherwise(F.col("n2"))
    return F.coalesce(
        same_window | (prev_other >= t - reach) | (next_other <= t + reach), F.lit(False)
    )


def rolling_travel(tx: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """IMPOSSIBLE_TRAVEL alerts under the rolling rule.

    A row with a user and a location is flagged when the same user has a
    different non-null location at most ``minutes`` before or after it. A
    partner can only sit in the row's own window or the two adjacent ones, so
    the rule needs only :func:`_neighbour_summary` (constant size per user
    window) joined on ``(user_id, window_start)`` - no pairs are formed.
    """
    rows = with_window(
        tx.filter(F.col("user_id").isNotNull() & F.col("location").isNotNull()), minutes
    )
    joined = rows.join(_neighbour_summary(tx, minutes), ["user_id", "window_start"], "inner")
    flagged = joined.filter(rolling_flag(minutes))
    return label(flagged.select(*tx.columns), IMPOSSIBLE_TRAVEL, TRAVEL_REASON)


def travel_flags(tx: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Both travel verdicts per transaction: ``tumbling`` and ``rolling`` booleans.

    One join against the neighbour summary: its own-window min/max location
    is the tumbling verdict, the neighbour fields give the rolling one.
    """
    rows = with_window(tx.filter(F.col("user_id").isNotNull()), minutes)
    joined = rows.join(_neighbour_summary(tx, minutes), ["user_id", "window_start"], "left")
    loc = F.col("location")
    return joined.select(
        *tx.columns,
        F.coalesce(F.col("lo") != F.col("hi"), F.lit(False)).alias("tumbling"),
        (loc.isNotNull() & rolling_flag(minutes)).alias("rolling"),
    )


def screen(tx: DataFrame, threshold: float = 5000.0, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """The alerts of :func:`high_value` and :func:`impossible_travel` together, in one pass over the rows.

    A transaction that both rules flag gives two alerts.
    """
    bad = _window_span(tx, minutes).filter(F.col("_lo") != F.col("_hi"))
    bad = bad.select("user_id", "window_start", F.lit(True).alias("_travel"))
    joined = with_window(tx, minutes).join(bad, ["user_id", "window_start"], "left")
    alert = lambda kind, reason: F.struct(F.lit(kind).alias("fraud_type"), F.lit(reason).alias("fraud_reason"))
    flags = F.array(
        F.when(F.col("amount") > threshold, alert(HIGH_VALUE, f"amount > {threshold:g}")),
        F.when(F.col("_travel"), alert(IMPOSSIBLE_TRAVEL, TRAVEL_REASON)),
    )
    return joined.select(*tx.columns, F.inline(F.array_compact(flags)))


def combine_alerts(*alerts: DataFrame) -> DataFrame:
    """Bag union of alert outputs by column name."""
    out = alerts[0]
    for df in alerts[1:]:
        out = out.unionByName(df)
    return out


def dedup_alerts(alerts: DataFrame, order_by=("broker_time", "msg_partition", "msg_offset")) -> DataFrame:
    """One alert per ``(transaction_id, fraud_type)``; a null id is one key.

    The kept row is the whole content of the earliest message in stream order
    (``min_by`` on a struct: partial aggregation, so a hot key is combined on
    the map side before the shuffle).
    """
    keys = ["transaction_id", "fraud_type"]
    order = [c for c in order_by if c in alerts.columns]
    rest = [c for c in alerts.columns if c not in keys and c not in order]
    if not order:
        return alerts.dropDuplicates(keys)
    picked = alerts.groupBy(*keys).agg(
        F.min_by(F.struct(*rest), F.struct(*order)).alias("_row")
    )
    return picked.select(*keys, "_row.*").select(*[c for c in alerts.columns if c not in order])


def valid_strict(tx: DataFrame, threshold: float = 5000.0, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Valid transactions that carry no alert (strict mode).

    Rows of :func:`valid_route` minus those in a suspicious window, decided in
    the same pass as the tumbling rule (anti-join on the window summary).
    """
    valid = with_window(valid_route(tx, threshold), minutes)
    bad = _window_span(tx, minutes).filter(F.col("_lo") != F.col("_hi")).select(
        "user_id", "window_start"
    )
    return valid.join(bad, ["user_id", "window_start"], "left_anti").drop("window_start")
