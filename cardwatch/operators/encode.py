"""Serialise rows as JSON messages for the alert and valid topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.sources.schemas import ALERT_COLUMNS, TX_COLUMNS

VALID_MESSAGE_COLUMNS = TX_COLUMNS + ["event_time"]


def json_message(columns: list[str]) -> Column:
    """The JSON object of ``columns`` as one text value.

    Null columns are left out; ``event_time`` is written as ISO-8601 UTC text
    in milliseconds.
    """
    fields = [
        F.date_format(F.col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").alias(c)
        if c == "event_time"
        else F.col(c)
        for c in columns
    ]
    return F.to_json(F.struct(*fields))


def encode_json(df: DataFrame, columns: list[str]) -> DataFrame:
    """One ``value`` column holding each row as a JSON message."""
    return df.select(json_message(columns).alias("value"))


def encode_alerts(alerts: DataFrame) -> DataFrame:
    return encode_json(alerts, ALERT_COLUMNS)


def encode_valid(valid: DataFrame) -> DataFrame:
    return encode_json(valid, VALID_MESSAGE_COLUMNS)
