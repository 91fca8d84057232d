"""Ledger writers: consume an output topic as a stream and upsert each
micro-batch into its ledger.

Each micro-batch is one load of the :class:`LedgerStore` with load id
``<query id>-<epoch>``. The query id belongs to the checkpoint, so a writer that
starts afresh with a new checkpoint adds to the ledger and replaces nothing. A
failed batch raises, the query stops, and the restart runs the same epoch again:
its rows were stored wholly or not at all, and ids that the ledger holds are
never written again. Refused messages are written to the quarantine table of the
same batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardwatch.operators import ledger
from cardwatch.sources.ledger_store import LedgerStore
from cardwatch.sources.tables import stream_id


def upsert_batch(store: LedgerStore, kind: str, quarantine_path: str, checkpoint: str):
    """The ``foreachBatch`` function loading one micro-batch into ``store``."""

    def load(batch: DataFrame, epoch_id: int) -> None:
        load_id = f"{stream_id(store.spark, checkpoint)}-{epoch_id:012d}"
        batch = batch.persist()
        try:
            ledger.ledger_rejects(batch, kind).write.mode("overwrite").parquet(
                f"{quarantine_path.rstrip('/')}/load_id={load_id}"
            )
            now = dt.datetime.now(dt.timezone.utc)
            fresh = ledger.insert_if_absent(store.read(), batch, kind, now, store.last_created())
            store.write_load(fresh, load_id)
        finally:
            batch.unpersist()

    return load


def start_ledger_writer(
    raw_stream: DataFrame,
    kind: str,
    store: LedgerStore,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the writer of the ``fraud`` or ``valid`` ledger from its topic stream."""
    trigger = trigger or {"processingTime": "0 seconds"}
    return (
        raw_stream.writeStream.foreachBatch(upsert_batch(store, kind, quarantine_path, checkpoint))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
