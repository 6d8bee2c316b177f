"""Tables written to the shared folder: stable row ids and short lineage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import fresh_dir

ROW = "row_id"
_watchers: list[list[str]] = []


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared folder and read it back.

    The files survive lost executors, are computed once however often the result is
    used, and fix any ids that the plan made up.
    """
    path = fresh_dir(df.sparkSession, label)
    for made in _watchers:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def watched_tables() -> Iterator[list[str]]:
    """Lists the folders that ``staged`` makes meanwhile."""
    made: list[str] = []
    _watchers.append(made)
    try:
        yield made
    finally:
        _watchers.pop()


def remove_tables(spark: SparkSession, made: list[str]) -> None:
    """Delete folders listed by ``watched_tables``; nothing may read them any more."""
    for folder in made:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def staged_rows(df: DataFrame, label: str) -> DataFrame:
    """As ``staged``, with a unique ``row_id``, so that repeated or null keys do no harm."""
    return staged(df.withColumn(ROW, F.monotonically_increasing_id()), label)


def packed(df: DataFrame, keep: list[str] | None, **computed: Column) -> DataFrame:
    """The input columns (``keep``: only these) as one struct ``doc``, beside computed columns.

    The struct keeps columns of the input from clashing with working columns.
    """
    doc = F.struct(*[df[f"`{c}`"] for c in keep or df.columns]).alias("doc")
    return df.select(doc, *[column.alias(name) for name, column in computed.items()])
