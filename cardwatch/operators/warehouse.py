"""Warehouse export of valid ledger rows and reconciliation report files.

Exports are Parquet under ``valid_transactions/year=YYYY/month=MM/day=DD/hour=HH``
named by the **end** of the period (not by the rows' own times). Partition
values are read back as text with an explicit schema, so ``month=03`` stays
``'03'``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions.payload import period_start
from cardwatch.functions.reporting import report_name, report_text
from cardwatch.operators.reconcile import PERIOD_HOURS, in_period
from cardwatch.sources.files import put_file

EXPORT_COLUMNS = [
    "transaction_id",
    "user_id",
    "event_time",
    "merchant_category",
    "amount",
    "location",
    "created_at",
]
PARTITION_COLUMNS = ["year", "month", "day", "hour"]
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("location", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in PARTITION_COLUMNS]
)


def _as_datetime(end) -> dt.datetime:
    return dt.datetime.fromisoformat(end) if isinstance(end, str) else end


def ordered_extract(valid: DataFrame, end, hours: int = PERIOD_HOURS) -> DataFrame:
    """The period's valid rows in ascending event time, null event times last."""
    rows = in_period(valid, _as_datetime(end), hours).select(*EXPORT_COLUMNS)
    return rows.orderBy(F.asc_nulls_last("event_time"))


def partition_values(end: Column) -> list:
    """Zero-padded year, month, day and hour text of ``end``."""
    return [
        F.date_format(end, "yyyy").alias("year"),
        F.date_format(end, "MM").alias("month"),
        F.date_format(end, "dd").alias("day"),
        F.date_format(end, "HH").alias("hour"),
    ]


def partition_path(root: str, end: dt.datetime) -> str:
    return (
        f"{root.rstrip('/')}/valid_transactions/year={end:%Y}/month={end:%m}"
        f"/day={end:%d}/hour={end:%H}"
    )


def export_period(valid: DataFrame, root: str, end, hours: int = PERIOD_HOURS) -> str:
    """Write the period's rows under the folder of the period end; return that folder.

    The folder is replaced as a whole, so a rerun for the same end gives the
    same content; other periods' folders are not touched. Rows are range-
    partitioned on event time, so part files are in event-time order and a
    large period is still written by many tasks. An empty period still gets a
    schema-only file.
    """
    end = _as_datetime(end)
    path = partition_path(root, end)
    ordered_extract(valid, end, hours).write.mode("overwrite").parquet(path)
    return path


def read_export(spark: SparkSession, root: str) -> DataFrame:
    """Read the export back with partition values as zero-padded text."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(f"{root.rstrip('/')}/valid_transactions")


def export_backfill(
    valid: DataFrame, root: str, hours: int = PERIOD_HOURS, other: DataFrame | None = None
) -> list[dt.datetime]:
    """Export every aligned period in one job, one folder per period end.

    All periods are written by a single dynamic-overwrite job partitioned by
    the period end, so only those folders are replaced. Rows are range-
    partitioned on (period end, event time): a large period is split over
    many tasks and its part files follow event-time order. Periods without rows
    between the first and the last get a schema-only file of their own; ``other``
    is a further ledger whose periods count for the first and the last. Rows
    without ``created_at`` belong to no period and are left out.
    Returns the period ends.
    """
    step = F.expr(f"INTERVAL {hours} HOURS")
    rows = _with_period_end(valid, hours)
    write_periods(rows, root)
    reach = rows.select("_end")
    if other is not None:
        reach = reach.union(other.select(period_start(F.col("created_at"), hours) + step))
    ends = (
        reach.agg(F.min("_end").alias("lo"), F.max("_end").alias("hi"))
        .select(F.explode(F.sequence("lo", "hi", step)).alias("end"))
        .join(rows.select(F.col("_end").alias("end")).distinct(), "end", "left_anti")
    )
    return write_empty_periods(ends, root)


def _with_period_end(valid: DataFrame, hours: int) -> DataFrame:
    end = period_start(F.col("created_at"), hours) + F.expr(f"INTERVAL {hours} HOURS")
    return valid.select(*EXPORT_COLUMNS, end.alias("_end")).filter(F.col("_end").isNotNull())


def write_periods(rows: DataFrame, root: str) -> None:
    """Write rows with their period end ``_end`` to that end's folder, replacing the folders that get rows."""
    out = rows.select(*EXPORT_COLUMNS, *partition_values(F.col("_end")))
    (
        out.repartitionByRange(*PARTITION_COLUMNS, F.asc_nulls_last("event_time"))
        .sortWithinPartitions(*PARTITION_COLUMNS, F.asc_nulls_last("event_time"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(f"{root.rstrip('/')}/valid_transactions")
    )


def write_empty_periods(ends: DataFrame, root: str) -> list[dt.datetime]:
    """Put a schema-only file in the folder of each period end in the column ``end``; return the ends."""
    empty = ends.sparkSession.createDataFrame([], EXPORT_SCHEMA).select(*EXPORT_COLUMNS)
    missing = [r["end"] for r in ends.collect()]
    for end in missing:
        empty.write.mode("overwrite").parquet(partition_path(root, end))
    return missing


def rewrite_periods(valid: DataFrame, starts: DataFrame, root: str, hours: int = PERIOD_HOURS) -> None:
    """Export the periods whose ``period_start`` is in ``starts`` again; all other folders stay as they are."""
    ends = starts.select((F.col("period_start") + F.expr(f"INTERVAL {hours} HOURS")).alias("_end"))
    rows = _with_period_end(valid, hours).join(ends, "_end", "left_semi")
    write_periods(rows, root)
    write_empty_periods(ends.join(rows, "_end", "left_anti").select(F.col("_end").alias("end")), root)


def render_reports(recon: DataFrame, generated_at) -> DataFrame:
    """One report per reconciliation row: ``report_name`` and ``report_text``."""
    gen = F.lit(_as_datetime(generated_at)).cast("timestamp")
    start = "period_start" if "period_start" in recon.columns else "window_start"
    end = "period_end" if "period_end" in recon.columns else "window_end"
    return recon.withColumns(
        {
            "report_name": report_name(F.col(end)),
            "report_text": report_text(F.col(start), F.col(end), gen),
        }
    )


def write_reports(reports: DataFrame, folder: str) -> list[str]:
    """Write each report as its own text file named ``report_name``.

    Reports are one small text per period (not per transaction), so they are
    gathered and written as named files; a rerun for the same period replaces
    its file.
    """
    written = []
    rows = reports.select("report_name", "report_text").collect()
    spark = reports.sparkSession
    for row in rows:
        target = f"{folder.rstrip('/')}/{row['report_name']}"
        put_file(spark, target, row["report_text"])
        written.append(target)
    return written
