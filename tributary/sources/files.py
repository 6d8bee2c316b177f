"""Questions to the file system that Spark reads from, whichever it is."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    found, store = _at(spark, path)
    return store.exists(found)


def is_written(spark: SparkSession, folder: str) -> bool:
    """Whether Spark has finished writing a table to ``folder``."""
    return exists(spark, f"{folder}/_SUCCESS")


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if there is no such folder."""
    found, store = _at(spark, folder)
    return sorted(entry.getPath().getName() for entry in store.listStatus(found)) if store.exists(found) else []


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file in one step."""
    found, store = _at(spark, path)
    store.create(found, True).close()
