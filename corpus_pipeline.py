"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which ``run``
writes as Parquet and hands to the next stage, so that a failure costs one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.llm import jobs
from cardwatch.llm.tables import stored

STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("near_duplicates", jobs.drop_near_duplicates),
    ("secrets", jobs.mask_secrets),
    ("mixing", jobs.apply_mixture),
    ("packing", jobs.pack_mixture),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
