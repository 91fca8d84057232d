"""Investigation cases kept up to date while alerts arrive.

Every micro-batch adds its alerts to a log and writes the cases of the
cardholders concerned anew, under the number of the micro-batch. A reader takes
each cardholder's newest cases. A late alert may thus extend a case or join two,
and a micro-batch that runs again replaces what it wrote before. A case folder
belongs to one checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.operators.cases import case_alerts, fraud_cases
from cardwatch.operators.ledger import arrival_order, first_per_id

CASE_COLUMNS = ["user_id", "case_start", "case_end", "transactions", "amount", "locations"]
_LOG = (
    "transaction_id string, user_id string, event_time timestamp, amount decimal(12,2), location string, "
    "broker_time timestamp, fraud_type string, msg_partition int, msg_offset long, epoch long"
)
_CASES = (
    "user_id string, case_start timestamp, case_end timestamp, transactions long, amount decimal(22,2), "
    "locations array<string>, epoch long"
)


def update_cases(folder: str):
    """The ``foreachBatch`` function that brings the cases in ``folder`` up to date with a micro-batch."""

    def update(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        case_alerts(batch).write.mode("overwrite").parquet(f"{folder}/alerts/epoch={epoch_id}")
        log = spark.read.schema(_LOG).parquet(f"{folder}/alerts").where(F.col("epoch") <= epoch_id)
        arrived = log.where(F.col("epoch") == epoch_id).select("transaction_id")
        # A resent transaction may turn out to be another cardholder's, who then loses it.
        users = log.join(arrived, "transaction_id", "left_semi").select("user_id").distinct().persist()
        try:
            theirs = log.join(users, "user_id", "left_semi").select("transaction_id")
            first = first_per_id(log.join(theirs, "transaction_id", "left_semi"), arrival_order("fraud"))
            cases = fraud_cases(first.join(users, "user_id", "left_semi"))
            # A cardholder without any case left gets a row without one.
            users.join(cases, "user_id", "left").write.mode("overwrite").parquet(f"{folder}/cases/epoch={epoch_id}")
        finally:
            users.unpersist()

    return update


def current_cases(spark: SparkSession, folder: str) -> DataFrame:
    """The cases as of the newest micro-batch, one row each."""
    written = spark.read.schema(_CASES).parquet(f"{folder}/cases")
    newest = written.groupBy("user_id").agg(F.max("epoch").alias("epoch"))
    return written.join(newest, ["user_id", "epoch"], "left_semi").where("case_start is not null").select(CASE_COLUMNS)


def start_cases(raw_stream: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping cases in ``folder`` from the alert topic's stream."""
    writer = raw_stream.writeStream.foreachBatch(update_cases(folder.rstrip("/")))
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger or {"processingTime": "0 seconds"}).start()
