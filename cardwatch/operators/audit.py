"""Ingress audit: account for every transaction message against the ledgers.

The period report adds the two ledgers and calls the sum "balanced" without
comparing it with what arrived. This audit classes every message of the
transaction topic:

* ``rejected``  - cannot be screened (not one JSON object, bad timestamp), or
  the ledgers' constraints refuse it (null id, text too long, amount that
  does not fit), or it has no amount and no travel alert, so neither route
  takes it;
* ``duplicate`` - a later message of an id already seen in stream order;
* ``valid``, ``fraud``, ``both`` - the first message of an id, by the
  ledger(s) holding that id;
* ``missing``   - the first message of an id that no ledger holds.

``balanced`` is true when nothing is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.payload import parse_instant, to_cents
from cardwatch.operators import rules
from cardwatch.operators.decode import decode_messages
from cardwatch.operators.ledger import constraint_violation

CLASSES = ["valid", "fraud", "both", "duplicate", "rejected", "missing"]


def classify_messages(raw: DataFrame, valid: DataFrame, fraud: DataFrame) -> DataFrame:
    """One row per topic message with its ``audit_class``."""
    d = decode_messages(raw).withColumn("event_time", parse_instant(F.col("timestamp")))
    screened = d.filter(F.col("event_time").isNotNull())
    flagged = rules.impossible_travel(screened).select(
        "msg_partition", "msg_offset", F.lit(True).alias("_travel")
    )
    d = d.join(flagged, ["msg_partition", "msg_offset"], "left")
    refused = constraint_violation("valid", F.col).isNotNull()
    rejected = (
        ~F.col("is_object")
        | F.col("event_time").isNull()
        | refused
        | (F.col("amount").isNull() & F.col("_travel").isNull())
    )
    d = d.withColumn("_rejected", F.coalesce(rejected, F.lit(True)))
    # First accepted message per id in stream order (partial aggregate per id).
    firsts = (
        d.filter(~F.col("_rejected"))
        .groupBy("transaction_id")
        .agg(F.min(F.struct("broker_time", "msg_partition", "msg_offset")).alias("_first"))
        .select(
            "transaction_id",
            F.col("_first.msg_partition").alias("_fp"),
            F.col("_first.msg_offset").alias("_fo"),
        )
    )
    in_valid = valid.select("transaction_id", F.lit(True).alias("_in_valid")).dropDuplicates(["transaction_id"])
    in_fraud = fraud.select("transaction_id", F.lit(True).alias("_in_fraud")).dropDuplicates(["transaction_id"])
    firsts = firsts.join(in_valid, "transaction_id", "left").join(in_fraud, "transaction_id", "left")
    j = d.join(firsts, "transaction_id", "left")
    is_first = (F.col("msg_partition") == F.col("_fp")) & (F.col("msg_offset") == F.col("_fo"))
    v = F.coalesce(F.col("_in_valid"), F.lit(False))
    f = F.coalesce(F.col("_in_fraud"), F.lit(False))
    audit_class = (
        F.when(F.col("_rejected"), F.lit("rejected"))
        .when(~F.coalesce(is_first, F.lit(False)), F.lit("duplicate"))
        .when(v & f, F.lit("both"))
        .when(v, F.lit("valid"))
        .when(f, F.lit("fraud"))
        .otherwise(F.lit("missing"))
    )
    return j.select(
        "msg_partition", "msg_offset", "transaction_id", to_cents(F.col("amount")).alias("amount"),
        audit_class.alias("audit_class"),
    )


def ingress_audit(raw: DataFrame, valid: DataFrame, fraud: DataFrame) -> DataFrame:
    """Messages and amount per audit class, every class listed, with the balanced flag."""
    per_class = classify_messages(raw, valid, fraud).groupBy("audit_class").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("amount"),
    )
    spark = raw.sparkSession
    classes = spark.createDataFrame([(c, i) for i, c in enumerate(CLASSES)], "audit_class string, _order int")
    out = classes.join(per_class, "audit_class", "left").select(
        "audit_class",
        "_order",
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("amount", F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("amount"),
    )
    # Six rows, one per class: a window over all of them gives the missing count.
    missing = F.sum(F.when(F.col("audit_class") == "missing", F.col("messages"))).over(
        Window.partitionBy(F.lit(1))
    )
    return out.withColumn("balanced", missing == 0).orderBy("_order").drop("_order")
