"""Sinks: headered CSV folders, the reject log, the gold export and JDBC publishing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: CSV options shared by every writer: a header row, values never trimmed,
#: quotes doubled inside quoted fields, NULL as an empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "nullValue": "",
}

#: CSV options for reading feed files: every column as text, quoted fields may
#: span lines, values are not trimmed.
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "mode": "PERMISSIVE",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with a headered CSV folder (a header-only file when empty).

    Times are written as their text in SQL, without trailing zeros of a second.
    """
    df = df.select(*[F.col(c).cast("string").alias(c) if kind.startswith("timestamp") else F.col(c) for c, kind in df.dtypes])
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def raw_row_json(columns: Sequence[str]):
    """The raw row as a JSON object, NULL written as JSON null (no field dropped)."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def jdbc_write(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Publish a table to a relational database, replacing its previous contents."""
    df.write.mode("overwrite").jdbc(url, table, properties=properties or {})


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a published table back (timestamps without zone stay without zone)."""
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("preferTimestampNTZ", "true").options(**(properties or {})).load())
