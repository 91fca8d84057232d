"""Shared helpers: intermediate tables on the shared folder and bounded slices of text."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import work_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` below the shared work folder and read it back.

    Cuts the lineage: a lost executor costs a re-read of the files, never the
    work that made them. The files stay until the work folder is cleared.
    """
    spark = frame.sparkSession
    path = f"{work_dir(spark, name)}/{name}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def numbered(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` with a number of its own for each row in the column ``name``.

    The number tells the row's file and its place there, so it is the same each
    time the rows are read. A frame that is not a plain read of files is stored first.
    """
    plain = frame._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    frame = frame if plain and frame.inputFiles() else stored(frame, "rows")
    paths = sorted(row[0] for row in frame.select("_metadata.file_path").distinct().collect())
    files = frame.sparkSession.createDataFrame(list(enumerate(paths)), "__number long, __path string")
    placed = frame.select("*", F.col("_metadata.file_path").alias("__path"), F.col("_metadata.row_index").alias("__index"))
    number = F.shiftleft("__number", 36) + F.col("__index")
    return placed.join(F.broadcast(files), "__path").select(*frame.columns, number.alias(name))


def slices(texts: list[str], most_chars: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges [start, end) of ``texts`` with at most ``most_chars`` characters, or one text each."""
    start = chars = 0
    for at, text in enumerate(texts):
        if at > start and chars + len(text) > most_chars:
            yield start, at
            start, chars = at, 0
        chars += len(text)
    if start < len(texts):
        yield start, len(texts)


def tidy(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on Arrow batches; behind each result its Python worker gives back the memory it no longer uses.

    Workers stay for later tasks. Without this, an idle one keeps as much memory as its largest task took.
    """

    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in work(batches):
            yield result
            del result
            _give_back()
        _give_back()

    return tidied


def _give_back() -> None:
    """Return freed memory to the system: Arrow's, and where the C library can do so (on Linux) all other."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
