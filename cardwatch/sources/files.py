"""Small files and folder names on the cluster's file system, reached as Spark reaches its tables."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _place(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path on it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def put_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, in place of an earlier one."""
    fs, target = _place(spark, path)
    out = fs.create(target, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def put_new_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole or not at all; an error where ``path`` exists."""
    fs, target = _place(spark, path)
    draft = target.getParent().suffix(f"/.{target.getName()}.draft")
    put_file(spark, draft.toString(), text)
    if fs.exists(target) or not fs.rename(draft, target):
        raise FileExistsError(f"{path} was written by someone else meanwhile")


def last_file(spark: SparkSession, folder: str) -> str | None:
    """The last visible file name in ``folder`` by code point, or None."""
    fs, target = _place(spark, folder)
    if not fs.exists(target):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(target)]
    return max((name for name in names if not name.startswith(".")), default=None)


def child_folders(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """Paths, relative to ``folder``, of the folders ``depth`` levels below it."""
    fs, target = _place(spark, folder)
    found = fs.globStatus(target.suffix("/*=*" * depth)) or []
    parts = [status.getPath().toString().split("/")[-depth:] for status in found if status.isDirectory()]
    return ["/".join(part) for part in parts]
