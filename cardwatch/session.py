"""Session helpers: UTC clock, adaptive execution and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on. The session time zone must be UTC because the
# ledgers store UTC wall times and reports render instants as UTC text.
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def get_session(
    app_name: str = "cardwatch",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the library's defaults.

    On a cluster leave ``master`` unset so spark-submit decides; pass extra
    settings such as ``spark.sql.shuffle.partitions`` in ``conf``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; all event and ingest times are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Start streaming queries in this block to keep their state in RocksDB, not on the heap.

    Rows that wait for their window's verdict then need disk, not executor
    memory, and a stream-stream join keeps one store per partition instead of
    four. Every micro-batch opens and commits each partition's stores, however
    little they hold, so there are about as many partitions as cores. A restart
    reads what the state holds, not every change since the first start. A query
    takes its settings when it starts; the session has its own back afterwards.
    A query that restarts from a checkpoint keeps the store and the partitions
    it began with.
    """
    store = "spark.sql.streaming.stateStore"
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(8, spark.sparkContext.defaultParallelism))
    settings = {
        f"{store}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Whole snapshots: from change logs, each restart would replay all rows that ever waited.
        f"{store}.rocksdb.changelogCheckpointing.enabled": "false",
        # Counting rows would read each key before it is written.
        f"{store}.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.streaming.join.stateFormatVersion": "3",
        "spark.sql.shuffle.partitions": str(partitions),
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write tables, stream checkpoints or lineage cuts put them below
    this folder, which must be visible to every executor (HDFS, S3, a shared
    mount). It is never replaced by a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for job outputs"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/cardwatch/{job}/{run_id or uuid.uuid4().hex}"
