"""Reading the landed feed tables and the batch calendar."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import small_table

#: Raw column names of each feed, in file order.
CHANNEL_COLUMNS = ("Id", "Name", "Keywords", "Description", "Tags", "UserId")
VIDEO_COLUMNS = ("Id", "Title", "Description", "Length", "ViewsCount", "Keywords", "LikesCount",
                 "CategoryId", "DislikesCount", "UserId", "IsLiveContent", "ChannelId", "GrabDate")
COMMENT_COLUMNS = ("Id", "Text", "AuthorName", "AuthorChannelId", "PublishedTime", "LikeCount",
                   "VideoId", "GrabDate")

#: Lineage columns every landed feed row carries.
FEED_LINEAGE = ("batch_id", "source_file", "file_row")

#: Column holding a per-physical-row identity, used to tell exact copies apart.
ROW_ID = "_row_id"

#: A calendar longer than this is not broadcast to every task.
MAX_BROADCAST_BATCHES = 100_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, folder: str, table: str, batch_id: str | None = None) -> DataFrame:
    """Read a feed table, or one batch of it, and tag each physical row with a unique ``_row_id``.

    The id is taken directly on the scan, whose splits are deterministic, so
    every branch of a plan that reads the feed sees the same ids. The batch is chosen
    before that, so the scan skips what other batches hold.
    """
    rows = read_table(spark, folder, table)
    rows = rows if batch_id is None else rows.where(F.col("batch_id") == batch_id)
    return rows.withColumn(ROW_ID, F.monotonically_increasing_id())


class TableFeeds:
    """Feeds that lie in Parquet tables, all batches of a feed in one table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def rows(self, feed: str, table: str, columns: Sequence[str], batch_id: str) -> DataFrame:
        """One batch of a feed: raw columns, ``source_file`` and ``file_row``."""
        rows = read_table(self.spark, self.folder, table).where(F.col("batch_id") == batch_id)
        return rows.select(*[F.col(c).cast("string") for c in columns], "source_file", F.col("file_row").cast("bigint"))


@dataclass(frozen=True)
class Batch:
    """One landed batch: its id, kind, processing time and position in the calendar."""

    batch_id: str
    batch_type: str
    processed_at: datetime
    seq: int


def batch_calendar(spark: SparkSession, folder: str) -> list[Batch]:
    """The batches in processing order (``processed_at``, then ``batch_id``).

    The calendar is control metadata with one row per batch, so it is brought to
    the driver to sequence the per-batch runs.
    """
    rows = read_table(spark, folder, "feed_batches").select("batch_id", "batch_type", "processed_at").collect()
    ordered = sorted(rows, key=lambda r: (r["processed_at"], r["batch_id"]))
    return [Batch(r["batch_id"], r["batch_type"], r["processed_at"], i + 1) for i, r in enumerate(ordered)]


def calendar_frame(spark: SparkSession, batches: list[Batch]) -> DataFrame:
    """The calendar as a small DataFrame (batch_id, batch_type, processed_at, batch_seq)."""
    frame = small_table(
        spark, [(b.batch_id, b.batch_type, b.processed_at, b.seq) for b in batches],
        "batch_id string, batch_type string, processed_at timestamp_ntz, batch_seq int")
    return F.broadcast(frame) if len(batches) <= MAX_BROADCAST_BATCHES else frame


def with_calendar(df: DataFrame, calendar: DataFrame, on: str = "batch_id") -> DataFrame:
    """Attach processed_at and batch_seq to rows by batch id.

    The calendar holds one row per batch; unless it is very long it comes marked for
    broadcast, and the feed is not shuffled for this join.
    """
    cal = calendar.select(F.col("batch_id").alias(on), "processed_at", "batch_seq")
    return df.join(cal, on, "left")
