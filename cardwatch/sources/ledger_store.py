"""An insert-only ledger kept as Parquet, laid out by ingest date and read by version.

Every write puts its rows into a folder of its own, in one subfolder for each
ingest date, and then adds those subfolders to the ledger's list of live
folders. The list is one small text file per version; a new version appears by
one rename. So a write that breaks off leaves only files that no version lists,
a reader sees a write wholly or not at all, and a read of a time range opens the
folders of its dates only. One writer per ledger at a time.

A store may have a base: a ledger table as it stood before the store, which is
read and never written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cardwatch.operators.reconcile import in_range
from cardwatch.sources.files import child_folders, last_file, put_new_file
from cardwatch.sources.schemas import ledger_schema
from cardwatch.sources.tables import conform_ledger, read_ledger

NO_DATE = "__HIVE_DEFAULT_PARTITION__"
_MERGED = "merged"


class LedgerStore:
    def __init__(self, spark: SparkSession, kind: str, base_path: str | None, store_path: str):
        self.spark = spark
        self.kind = kind
        self.base_path = base_path
        self.store_path = store_path.rstrip("/")
        self._base_end: int | None = None

    def _version(self) -> tuple[int, list[str]]:
        """The newest version's number and the folders that it lists (``write=./load_id=./ingest_date=.``)."""
        name = last_file(self.spark, f"{self.store_path}/versions")
        if name is None:
            return 0, []
        text = self.spark.read.text(f"{self.store_path}/versions/{name}", wholetext=True).first()[0]
        return int(name), text.split()

    def folders(self) -> list[str]:
        """The live folders of the newest version."""
        return self._version()[1]

    def _switch(self, live: list[str]) -> None:
        number = self._version()[0] + 1
        put_new_file(self.spark, f"{self.store_path}/versions/{number:012d}", "\n".join(sorted(live)))

    def _write(self, rows: DataFrame, load: Column) -> list[str]:
        """Write ``rows`` by load and ingest date into a new folder; return the subfolders made."""
        write = f"write={uuid.uuid4().hex}"
        day = F.to_date("created_at").alias("ingest_date")
        # Few, evenly filled files for each date, whatever share of the rows it has.
        dealt = conform_ledger(rows, self.kind).select("*", load.alias("load_id"), day).hint("rebalance", "load_id", "ingest_date")
        dealt.write.partitionBy("load_id", "ingest_date").parquet(f"{self.store_path}/data/{write}")
        return [f"{write}/{path}" for path in child_folders(self.spark, f"{self.store_path}/data/{write}", 2)]

    def open(self, folders: list[str]) -> DataFrame:
        """The rows in some of the ledger's folders."""
        schema = ledger_schema(self.kind)
        if not folders:
            return self.spark.createDataFrame([], schema)
        # Load ids are text, also where all of them look like numbers.
        typed = self.spark.read.schema(StructType([*schema, StructField("load_id", StringType())])).option("basePath", f"{self.store_path}/data")
        return typed.parquet(*[f"{self.store_path}/data/{folder}" for folder in folders]).select(schema.names)

    def read(self, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
        """The whole ledger, or its rows with ``start <= created_at < end`` (both or neither, in UTC)."""
        live = self.folders()
        if start is not None:
            first, last = _day(start), _day(end - dt.timedelta(microseconds=1))
            live = [f for f in live if first <= _date(f) <= last]
        rows = self.open(live)
        if self.base_path:
            rows = read_ledger(self.spark, self.base_path, self.kind).unionByName(rows)
        return rows if start is None else in_range(rows, start, end)

    def last_created(self) -> int | None:
        """The latest ``created_at`` in microseconds, read from the newest date's folders and, once, the base."""
        if self._base_end is None and self.base_path:
            self._base_end = _end(read_ledger(self.spark, self.base_path, self.kind))
        live = [f for f in self.folders() if _date(f) != NO_DATE]
        newest = [f for f in live if _date(f) == max(map(_date, live))]
        ends = [self._base_end, _end(self.open(newest)) if newest else None]
        return max((end for end in ends if end is not None), default=None)

    def write_load(self, rows: DataFrame, load_id: str) -> None:
        """Add the rows of one load. A load that the ledger already lists is left as it is."""
        if not self._load(load_id):
            self.write_loads(rows, F.lit(load_id))

    def write_loads(self, rows: DataFrame, load: Column) -> None:
        """Add the rows of several loads at once, told apart by the column ``load``."""
        made = self._write(rows, load)
        if made:
            self._switch(self.folders() + made)

    def _load(self, load_id: str) -> list[str]:
        return [f for f in self.folders() if f.split("/")[1] == f"load_id={load_id}"]

    def read_load(self, load_id: str) -> DataFrame:
        """The rows that one load added; none once the load has been merged."""
        return self.open(self._load(load_id))

    def compact(self) -> list[str]:
        """Merge the folders of every ingest date that has more than one; return those dates.

        Dates that are merged already are neither read nor written, so a daily
        run costs the new loads only. Old folders stay for readers that still
        have them open; files that the newest version does not list may be
        deleted once no reader needs them.
        """
        live = self.folders()
        dates = [_date(f) for f in live]
        scattered = sorted({d for d in dates if dates.count(d) > 1})
        if scattered:
            old = self.on_dates(set(scattered))
            self.replace(old, self.draft(self.open(old)))
        return scattered

    def draft(self, rows: DataFrame) -> list[str]:
        """Write ``rows`` to folders that no version lists yet, and name them."""
        return self._write(rows, F.lit(_MERGED))

    def replace(self, old: list[str], new: list[str]) -> None:
        """List the folders ``new`` in the place of ``old``, in one step for every reader."""
        self._switch([f for f in self.folders() if f not in set(old)] + new)

    def on_dates(self, dates: set[str]) -> list[str]:
        """The live folders of these ingest dates (``yyyy-mm-dd``, or ``NO_DATE`` for rows without one)."""
        return [f for f in self.folders() if _date(f) in dates]


def _date(folder: str) -> str:
    return folder.rsplit("ingest_date=", 1)[1]


def _day(instant: dt.datetime) -> str:
    return (instant.astimezone(dt.timezone.utc) if instant.tzinfo else instant).date().isoformat()


def _end(rows: DataFrame) -> int | None:
    return rows.agg(F.unix_micros(F.max("created_at"))).first()[0]
