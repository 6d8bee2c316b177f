"""Feed files as they arrive: folders of headered CSV files, each with a header of its own.

Files of one feed may order their columns differently, pad the names in their header, or lack
columns. Cells are first read by position and written down once, which also fixes each row's
place in its file; then every file's header says where each column lies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import strip_unicode
from tributary.session import fresh_dir, small_table
from tributary.sources.files import names_in
from tributary.sources.sinks import CSV_READ_OPTIONS


def scan_csv(spark: SparkSession, path: str, columns: Sequence[str], max_columns: int = 100) -> DataFrame:
    """Every row of the CSV files at ``path`` (patterns allowed) with the given columns as text.

    Columns bind by header name without its padding. A cell that is blank is '', never NULL; a column
    that a file lacks is NULL in its rows; further columns are left out. A line break within a
    value reads as one line feed. Without any file the result is empty. A file with more than ``max_columns`` columns
    fails the scan. ``source_path`` is the file's folder and name, ``file_row`` the row's position from 1.
    """
    schema = ", ".join(f"c{i} string" for i in range(max_columns + 1))
    try:
        cells = spark.read.schema(schema).options(**CSV_READ_OPTIONS | {"header": "false"}).csv(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return small_table(spark, [], ", ".join(["source_path string", "file_row bigint", *[f"{c} string" for c in columns]]))
    # A file with line breaks in values is never split, so the ids of its rows follow one another.
    row = cells.select(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias("file"), F.monotonically_increasing_id().alias("id"),
                       F.array(*cells.columns).alias("cells"))
    place = fresh_dir(spark, "csv-cells")
    row.write.parquet(place)
    rows = spark.read.schema(row.schema).parquet(place)
    too_wide = F.raise_error(F.concat(F.lit(f"more than {max_columns} columns in "), F.col("file")))
    header = rows.join(rows.groupBy("file").agg(F.min("id").alias("id")), ["file", "id"], "left_semi").select(
        "file", F.col("id").alias("first"),
        F.when(F.get("cells", F.lit(max_columns)).isNotNull(), too_wide).otherwise(
            F.transform("cells", lambda c: strip_unicode(F.replace(c, F.lit("\ufeff"), F.lit(""))))).alias("names"))
    rows = rows.join(header, "file").where("id > first")

    def cell(name: str) -> Column:
        at = F.coalesce(F.array_position("names", name), F.lit(0))
        text = F.regexp_replace(F.coalesce(F.get("cells", (at - 1).cast("int")), F.lit("")), "\\r\\n?", "\n")
        return F.when(at > 0, text).alias(name)

    return rows.select(F.regexp_extract("file", "([^/]+/[^/]+)\\z", 1).alias("source_path"), (F.col("id") - F.col("first")).alias("file_row"),
                       *[cell(c) for c in columns])


class CsvFeeds:
    """Feeds that arrive as one folder of CSV files for each batch, named after their feed: ``videos-000.csv``."""

    def __init__(self, spark: SparkSession, folders: dict[str, str]):
        self.spark = spark
        self.folders = folders

    def rows(self, feed: str, table: str, columns: Sequence[str], batch_id: str) -> DataFrame:
        """One batch of a feed: raw columns, ``source_file`` and ``file_row``; a missing file or folder gives no rows."""
        if not self.files(feed, batch_id):
            return small_table(self.spark, [], ", ".join([*[f"{c} string" for c in columns], "source_file string", "file_row bigint"]))
        folder = self.folders[batch_id].rstrip("/")
        return scan_csv(self.spark, f"{folder}/{feed}*.csv", columns).withColumnRenamed("source_path", "source_file")

    def files(self, feed: str, batch_id: str) -> list[str]:
        """Names of the files that one batch of a feed came in."""
        return [name for name in names_in(self.spark, self.folders[batch_id]) if name.startswith(feed) and name.endswith(".csv")]
