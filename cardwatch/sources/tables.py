"""Readers for topic tables, topic streams and ledger tables.

Topic tables are captured broker records (``msg_partition``, ``msg_offset``,
``broker_time``, ``payload``). In production the same columns come from
``readStream.format("kafka")`` (``partition``, ``offset``, ``timestamp``,
``value``); :func:`from_kafka_records` renames them so every operator runs on
either.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.sources.schemas import TOPIC_SCHEMA, ledger_schema


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_topic(spark: SparkSession, path: str, spread: int | None = None) -> DataFrame:
    """A topic table in Parquet, cast to the topic schema.

    A topic is decoded in as many tasks as its files and row groups allow.
    ``spread`` deals the messages out to so many partitions first, which pays
    only for a topic captured in very few, very large row groups.
    """
    df = spark.read.parquet(path)
    df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in TOPIC_SCHEMA.fields])
    return df.repartition(spread) if spread else df


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None while nothing has been written there.

    Any other fault, such as a folder that cannot be read, is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a streaming checkpoint gives its query: unique to it and kept over restarts."""
    rows = spark.read.text(f"{checkpoint.rstrip('/')}/metadata")
    return rows.select(F.get_json_object("value", "$.id")).first()[0]


def stream_topic(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of topic Parquet files read as a stream (files in arrival order)."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = False,
) -> DataFrame:
    """Subscribe to a Kafka topic (needs the Kafka connector on the classpath)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
        .load()
    )
    return from_kafka_records(raw)


def from_kafka_records(raw: DataFrame) -> DataFrame:
    """Rename Kafka source columns to the topic-table names."""
    return raw.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").alias("payload"),
    )


def read_ledger(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """A ledger table with its columns cast to the ledger types.

    Ledger times are UTC wall times; with the session clock in UTC the cast
    from ``timestamp_ntz`` keeps their value.
    """
    df = spark.read.parquet(path)
    return conform_ledger(df, kind)


def conform_ledger(df: DataFrame, kind: str) -> DataFrame:
    schema = ledger_schema(kind)
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
