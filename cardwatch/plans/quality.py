"""Data-quality jobs over the transaction topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import latency, profile, quality
from cardwatch.plans.common import ALERT_TOPIC, topic, tx
from cardwatch.session import work_dir


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_summary(topic(spark, folder))


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    return quality.redelivered_messages(topic(spark, folder))


def conflicting_resends(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting_resends(topic(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions more than half an hour behind; the topic is decoded once, into a table of this run."""
    path = f"{work_dir(spark, 'late_arrivals')}/screened"
    columns = ["msg_partition", "msg_offset", "broker_time", "transaction_id", "user_id", "event_time"]
    tx(spark, folder).select(columns).write.parquet(path)
    return quality.late_arrivals(spark.read.parquet(path))


def message_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every field name and value type that the transaction topic's producers send."""
    return profile.field_profile(topic(spark, folder))


def detection_latency(spark: SparkSession, folder: str) -> DataFrame:
    """How soon after its transaction each alert was published, per six-hour period and fraud type."""
    return latency.detection_latency(topic(spark, folder, ALERT_TOPIC))
