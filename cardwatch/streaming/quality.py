"""Running data-quality counts over the transaction topic stream.

Repeats and conflicting resends look back over *all* earlier messages, which
no event-time watermark can bound, so the counts are maintained
incrementally with ``foreachBatch`` over two small tables below ``root``:

* ``seen/`` - one row per distinct payload ever seen: its SHA-256 digest and
  decoded transaction id (the only unbounded state, one row per distinct
  message);
* ``deltas/`` - one row per micro-batch with that batch's contribution to
  every count.

A batch's new payloads are found by anti-joining its distinct digests with
``seen``; ids that
appear for the first time, or reach a second distinct payload, are counted
from the same join. The summary at any time is the sum of the deltas.
Batches are keyed by the checkpoint's query id and epoch, and written with overwrite, so a retried batch
replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.operators.quality import QUALITY_COLUMNS, quality_counts
from cardwatch.sources.tables import read_if_written, stream_id

_FLAGS = [
    "malformed",
    "bad_timestamp",
    "missing_transaction_id",
    "missing_user_id",
    "missing_amount",
    "missing_location",
    "missing_merchant_category",
]


def _digest(payload):
    return F.coalesce(F.sha2(payload, 256), F.lit("null"))


def _read_or_none(spark: SparkSession, path: str, exclude_batch: str) -> DataFrame | None:
    df = read_if_written(spark, path)
    return None if df is None else df.filter(F.col("batch") != F.lit(exclude_batch))


def update_batch(root: str, checkpoint: str):
    """The ``foreachBatch`` function adding one micro-batch to the running counts."""

    def update(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        tag = f"{stream_id(spark, checkpoint)}-{epoch_id:012d}"
        # Payloads stay where they are read: only digests, ids and counts are shuffled, once for all steps below.
        messages = batch.select("payload", _digest(F.col("payload")).alias("digest"), F.lit(1).alias("copies"))
        flagged = quality_counts(messages, keep=("digest",))
        sums = [F.sum(c).alias(c) for c in ["rows", *_FLAGS]]
        counted = flagged.groupBy("digest").agg(F.max("transaction_id").alias("transaction_id"), *sums).persist()
        try:
            seen = _read_or_none(spark, f"{root}/seen", tag)
            batch_keys = counted.select("digest", "transaction_id")
            if seen is None:
                new_payloads = batch_keys
                prior = spark.createDataFrame([], "transaction_id string, prior long")
            else:
                new_payloads = batch_keys.join(seen.select("digest"), "digest", "left_anti")
                prior = (
                    seen.join(new_payloads.select("transaction_id").distinct(), "transaction_id", "left_semi")
                    .groupBy("transaction_id")
                    .agg(F.count(F.lit(1)).alias("prior"))
                )
            new_payloads.write.mode("overwrite").parquet(f"{root}/seen/batch={tag}")
            per_id = (
                spark.read.parquet(f"{root}/seen/batch={tag}")
                .filter(F.col("transaction_id").isNotNull())
                .groupBy("transaction_id")
                .agg(F.count(F.lit(1)).alias("added"))
                .join(prior, "transaction_id", "left")
                .select(
                    "transaction_id",
                    F.coalesce("prior", F.lit(0)).alias("prior"),
                    "added",
                )
            )
            # Three one-row aggregates of this batch, combined into its delta row.
            ids = per_id.agg(
                F.count_if(F.col("prior") == 0).alias("new_ids"),
                F.count_if((F.col("prior") < 2) & (F.col("prior") + F.col("added") >= 2)).alias("new_conflicts"),
            ).first()
            totals = counted.agg(
                F.coalesce(F.sum("rows"), F.lit(0)).alias("messages"),
                *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _FLAGS],
                F.coalesce(F.sum(F.when(F.col("transaction_id").isNotNull(), F.col("rows"))), F.lit(0)).alias(
                    "rows_with_id"
                ),
            ).first()
            new_count = spark.read.parquet(f"{root}/seen/batch={tag}").count()
            values = {**totals.asDict(), **ids.asDict(), "new_payloads": new_count}
            names = list(values)
            delta = spark.createDataFrame([tuple(int(values[n]) for n in names)], ", ".join(f"{n} long" for n in names))
            delta.write.mode("overwrite").parquet(f"{root}/deltas/batch={tag}")
        finally:
            counted.unpersist()

    return update


def start_quality_summary(
    raw_stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    trigger = trigger or {"processingTime": "0 seconds"}
    return (
        raw_stream.writeStream.foreachBatch(update_batch(root, checkpoint))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def current_summary(spark: SparkSession, root: str) -> DataFrame:
    """The running counts as of the last completed micro-batch (one row)."""
    deltas = spark.read.parquet(f"{root}/deltas")
    s = deltas.agg(
        *[F.sum(c).alias(c) for c in ["messages", *_FLAGS, "rows_with_id", "new_payloads", "new_ids", "new_conflicts"]]
    )
    return s.select(
        F.col("messages").cast("bigint").alias("messages"),
        *[F.col(c).cast("bigint").alias(c) for c in _FLAGS],
        (F.col("messages") - F.col("new_payloads")).cast("bigint").alias("repeated_messages"),
        (F.col("rows_with_id") - F.col("new_ids")).cast("bigint").alias("repeated_ids"),
        F.col("new_conflicts").cast("bigint").alias("conflicting_ids"),
    ).select(*QUALITY_COLUMNS)
