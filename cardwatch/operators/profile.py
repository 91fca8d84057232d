"""Which fields and value types a topic's messages really hold, without a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions.payload import decode_json_object
from cardwatch.sources.schemas import TX_FIELDS

# JSON type of each value type that a parsed message can hold; every other one is a number.
_JSON_TYPES = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array"}


def _json_type(value) -> F.Column:
    kind = F.regexp_extract(F.schema_of_variant(value), r"^\w+", 0)
    names = F.create_map(*[F.lit(text) for pair in _JSON_TYPES.items() for text in pair])
    return F.coalesce(F.element_at(names, kind), F.lit("number"))


def field_profile(raw: DataFrame, fields=TX_FIELDS) -> DataFrame:
    """One row per top-level field name and JSON type, with the messages that hold it and when.

    ``expected`` is true for the fields and types that the screening schema
    (``fields``) reads. Names are compared after JSON unescaping, case and white
    space included. Messages that are not one JSON object are left out. Where an
    object repeats a name, its last value counts. Counting is a partial
    aggregate, so a field in every message costs one row per task in the shuffle.
    """
    spark = raw.sparkSession
    # Messages with a repeated name would otherwise not parse at all.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col("payload").cast("string")
    whole = decode_json_object(F.col("payload"), fields[:1])["is_object"]
    parsed = raw.where(whole).select("broker_time", F.try_parse_json(text).alias("message"))
    found = parsed.lateralJoin(spark.tvf.variant_explode(F.col("message").outer()))
    expected = F.lit(False)
    for name, kind in fields:
        json_type = "number" if isinstance(kind, T.DoubleType) else "string"
        expected = expected | ((F.col("field") == name) & (F.col("json_type") == json_type))
    return (
        found.groupBy(F.col("key").alias("field"), _json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        .withColumn("expected", expected)
    )
