"""Batch screening jobs over a folder of topic tables.

Each job takes ``(spark, folder)`` and returns a DataFrame; nothing is
collected. The transaction topic is decoded once per job and every rule runs
on the screened transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import backtest, decode, encode, rules
from cardwatch.plans.common import ALERT_OUT, DEDUP_OUT, TX_OUT, topic, tx
from cardwatch.session import work_dir

LOCATION_COUNT_OUT = ["user_id", "window_start", "window_end", "distinct_locations"]


def raw_topic_tap(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction-topic record as text."""
    return decode.raw_tap(topic(spark, folder))


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's six decoded fields, with its topic position."""
    d = decode.decode_messages(topic(spark, folder))
    return d.select(*TX_OUT[:-1])


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """The transactions: decodable records whose timestamp parses."""
    return tx(spark, folder).select(*TX_OUT)


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the records that cannot be screened, with the reason, to a quarantine table and return it."""
    path = f"{work_dir(spark, 'quarantine_bad_messages')}/quarantine"
    bad = decode.quarantine(topic(spark, folder))
    bad.write.parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def high_value_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return rules.high_value(tx(spark, folder)).select(*ALERT_OUT)


def high_value_inclusive(spark: SparkSession, folder: str) -> DataFrame:
    return rules.high_value(tx(spark, folder), inclusive=True).select(*ALERT_OUT)


def valid_transactions_compat(spark: SparkSession, folder: str) -> DataFrame:
    return rules.valid_route(tx(spark, folder)).select(*TX_OUT)


def valid_transactions_strict(spark: SparkSession, folder: str) -> DataFrame:
    return rules.valid_strict(tx(spark, folder)).select(*TX_OUT)


def location_counts_exact(spark: SparkSession, folder: str) -> DataFrame:
    return rules.location_counts(tx(spark, folder), exact=True).select(*LOCATION_COUNT_OUT)


def location_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    return rules.location_counts(tx(spark, folder), exact=False).select(*LOCATION_COUNT_OUT)


def suspicious_windows(spark: SparkSession, folder: str) -> DataFrame:
    return rules.suspicious_windows(tx(spark, folder)).select(*LOCATION_COUNT_OUT)


def impossible_travel_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return rules.impossible_travel(tx(spark, folder)).select(*ALERT_OUT)


def rolling_travel_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return rules.rolling_travel(tx(spark, folder)).select(*ALERT_OUT)


def travel_rule_diff(spark: SparkSession, folder: str) -> DataFrame:
    flags = rules.travel_flags(tx(spark, folder))
    return flags.filter(F.col("tumbling") | F.col("rolling")).select(
        "msg_partition", "msg_offset", "transaction_id", "user_id", "event_time", "location",
        "tumbling", "rolling",
    )


def all_alerts(t: DataFrame) -> DataFrame:
    """Both rules' alerts over screened transactions, bag union."""
    return rules.screen(t)


def combined_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return all_alerts(tx(spark, folder)).select(*ALERT_OUT)


def deduplicated_alerts(t: DataFrame) -> DataFrame:
    return rules.dedup_alerts(all_alerts(t))


def dedup_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return deduplicated_alerts(tx(spark, folder)).select(*DEDUP_OUT)


def encode_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return encode.encode_alerts(deduplicated_alerts(tx(spark, folder)))


def encode_valid(spark: SparkSession, folder: str) -> DataFrame:
    return encode.encode_valid(rules.valid_route(tx(spark, folder)))


def alert_console(spark: SparkSession, folder: str) -> DataFrame:
    """The operator's alert view: eight columns, event time left out."""
    return deduplicated_alerts(tx(spark, folder)).select(
        "transaction_id", "user_id", "timestamp", "merchant_category", "amount", "location",
        "fraud_type", "fraud_reason",
    )


def rescreen_history_run(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Replay the screening over the whole retained topic and rewrite both outputs.

    The alert folder and the valid folder (JSON messages, one per line) are
    replaced as a whole, so a rerun gives the same content. The screened
    transactions are written once below ``root`` and both outputs read them,
    so the topic is decoded a single time. Returns the deduplicated alerts.
    """
    screened = f"{root.rstrip('/')}/screened"
    tx(spark, folder).write.mode("overwrite").parquet(screened)
    t = spark.read.parquet(screened)
    alerts = deduplicated_alerts(t)
    encode.encode_alerts(alerts).write.mode("overwrite").text(f"{root}/alerts")
    encode.encode_valid(rules.valid_route(t)).write.mode("overwrite").text(f"{root}/valid")
    return alerts.select(*DEDUP_OUT)


def rescreen_history(spark: SparkSession, folder: str) -> DataFrame:
    return rescreen_history_run(spark, folder, work_dir(spark, "rescreen_history"))


def rule_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What the rules would have flagged at other thresholds and travel windows."""
    return backtest.rule_backtest(tx(spark, folder))
