"""Data-quality views over the transaction topic."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.payload import decode_json_object, parse_instant
from cardwatch.operators.decode import decode_messages
from cardwatch.sources.schemas import TX_FIELDS

_MISSING = ["transaction_id", "user_id", "amount", "location", "merchant_category"]

QUALITY_COLUMNS = [
    "messages",
    "malformed",
    "bad_timestamp",
    "missing_transaction_id",
    "missing_user_id",
    "missing_amount",
    "missing_location",
    "missing_merchant_category",
    "repeated_messages",
    "repeated_ids",
    "conflicting_ids",
]


def payload_copies(raw: DataFrame) -> DataFrame:
    """Distinct payloads with their number of copies and broker-time span.

    Byte-for-byte grouping; a null payload is one value. The aggregate is
    combined on the map side, so a payload resent many times costs one row
    per task before the shuffle.
    """
    return raw.groupBy("payload").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("broker_time").alias("first_broker_time"),
        F.max("broker_time").alias("last_broker_time"),
    )


def quality_counts(copies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per distinct payload: its decoded flags weighted by its copies.

    Identical payloads decode identically, so each distinct payload is
    parsed once however often it was delivered.
    """
    d = decode_json_object(F.col("payload"), TX_FIELDS)
    ok = d["is_object"]
    n = F.col("copies")

    def weighted(cond):
        return F.when(cond, n).otherwise(F.lit(0)).alias

    return copies.select(
        *keep,
        d["transaction_id"].alias("transaction_id"),
        n.alias("rows"),
        weighted(~ok)("malformed"),
        weighted(ok & parse_instant(d["timestamp"]).isNull())("bad_timestamp"),
        *[weighted(ok & d[c].isNull())(f"missing_{c}") for c in _MISSING],
    )


def quality_summary(raw: DataFrame) -> DataFrame:
    """One row of data-quality counts over the whole topic.

    Two aggregation levels: by payload (copies), then by transaction id
    (versions), then one global sum. ``repeated_messages`` is rows minus
    distinct payloads, ``repeated_ids`` rows with an id minus distinct ids,
    ``conflicting_ids`` ids carried by two or more different payloads.
    """
    per_payload = quality_counts(payload_copies(raw))
    flag_cols = ["malformed", "bad_timestamp"] + [f"missing_{c}" for c in _MISSING]
    per_id = per_payload.groupBy("transaction_id").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("payloads"),
        *[F.sum(c).alias(c) for c in flag_cols],
    )
    has_id = F.col("transaction_id").isNotNull()
    return per_id.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("messages"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in flag_cols],
        F.coalesce(F.sum(F.col("rows") - F.col("payloads")), F.lit(0))
        .cast("bigint")
        .alias("repeated_messages"),
        F.coalesce(F.sum(F.when(has_id, F.col("rows") - 1)), F.lit(0))
        .cast("bigint")
        .alias("repeated_ids"),
        F.count_if(has_id & (F.col("payloads") >= 2)).cast("bigint").alias("conflicting_ids"),
    ).select(*QUALITY_COLUMNS)


def redelivered_messages(raw: DataFrame) -> DataFrame:
    """Payloads delivered two or more times, with copies and broker-time span."""
    repeated = payload_copies(raw).filter(F.col("copies") >= 2)
    d = decode_json_object(F.col("payload"), TX_FIELDS[:1])
    return repeated.select(
        "payload",
        d["transaction_id"].alias("transaction_id"),
        F.col("copies").cast("bigint").alias("copies"),
        "first_broker_time",
        "last_broker_time",
    )


def conflicting_resends(raw: DataFrame) -> DataFrame:
    """Transaction ids sent with two or more different contents.

    A version is a distinct (user_id, timestamp, merchant_category, amount,
    location), nulls equal. Grouping by id and version first keeps the
    shuffle small when one id is resent often.
    """
    fields = ["user_id", "timestamp", "merchant_category", "amount", "location"]
    d = decode_messages(raw).filter(F.col("transaction_id").isNotNull())
    versions = d.groupBy("transaction_id", *fields).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("n").alias("messages"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .filter(F.col("versions") >= 2)
        .select(
            "transaction_id",
            F.col("versions").cast("bigint"),
            F.col("messages").cast("bigint"),
            "min_amount",
            "max_amount",
        )
    )


def _highest_before(rows: DataFrame, value: str, levels: list[list[str]]) -> DataFrame:
    """The largest ``value`` of all earlier groups, as ``_before``, for each group of ``rows``.

    ``levels`` names the columns that order the groups, the coarsest level
    first. Groups are put in order only within their group of the level above,
    and what came before that one is carried down.
    """
    outer, keys = sum(levels[:-1], []), sum(levels, [])
    groups = rows.groupBy(*keys).agg(F.max(value).alias("_highest"))
    earlier = Window.partitionBy(*outer).orderBy(*levels[-1]).rowsBetween(Window.unboundedPreceding, -1)
    inside = groups.withColumn("_before", F.max("_highest").over(earlier))
    if not outer:
        return inside.drop("_highest")
    above = _highest_before(groups, "_highest", levels[:-1])
    above = above.select(*[F.col(c).alias(f"{c}_above") for c in outer], F.col("_before").alias("_carried"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"{c}_above")) for c in outer])
    return inside.join(above, same, "left").select(*keys, F.greatest("_before", "_carried").alias("_before"))


def late_arrivals(tx: DataFrame, allowance_minutes: int = 30) -> DataFrame:
    """Screened transactions that arrive more than the allowance behind the event time already seen.

    Stream order is (broker_time, msg_partition, msg_offset). ``seen_max``,
    the largest event time of all strictly earlier transactions, is a prefix
    maximum over the whole topic, taken in levels: minutes, hundredths of a
    second within a minute, then runs of at most 4,096 offsets that one
    partition received at one instant. Only the rows of such a run are sorted
    together, so neither a busy minute nor a bulk upload lands in one task.
    ``tx`` is read once for each level and should be a stored table.
    """
    micros = F.unix_micros("broker_time")
    tx = tx.withColumns({
        "_minute": F.floor(micros / 60_000_000),
        "_slot": F.floor(micros / 10_000),
        "_run": F.shiftright("msg_offset", 12),
    })
    run = ["broker_time", "msg_partition", "_run"]
    levels = [["_minute"], ["_slot"], run]
    keys = sum(levels, [])
    before = _highest_before(tx, "event_time", levels)
    before = before.select(*[F.col(c).alias(f"{c}_of") for c in keys], "_before")
    order = Window.partitionBy(*keys).orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    within = tx.withColumn("_in_run", F.max("event_time").over(order))
    joined = within.join(before, reduce(and_, [F.col(c).eqNullSafe(F.col(f"{c}_of")) for c in keys]), "left")
    allowance = F.expr(f"INTERVAL {allowance_minutes} MINUTES")
    late = joined.withColumn("seen_max", F.greatest("_before", "_in_run")).where(
        F.col("event_time") < F.col("seen_max") - allowance
    )
    behind = F.unix_micros("seen_max") - F.unix_micros("event_time")
    return late.select(
        "msg_partition", "msg_offset", "broker_time", "transaction_id", "user_id", "event_time", "seen_max",
        (behind / F.lit(1e6)).alias("lateness_seconds"),
    )
