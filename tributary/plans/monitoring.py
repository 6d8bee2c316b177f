"""Reports that show feeds degrading before their rows reach the marts.

Both functions take a SparkSession and the folder holding the feed tables, and cover every
batch of the calendar, also those in which a feed brought no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import strip_unicode
from tributary.operators.quality import REASON_COLUMN
from tributary.operators.select import append_rows
from tributary.plans.entities import ENTITIES
from tributary.plans.feed_queries import flagged_feed
from tributary.sources.feeds import batch_calendar, calendar_frame, read_table


def reject_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, entity and rule message: the reject rate and the message's share of rejected rows.

    A row that breaks several rules counts under each message, so shares may add up to more than 1.
    """
    batches = calendar_frame(spark, batch_calendar(spark, folder)).select("batch_id", "processed_at")
    parts = []
    for e in ENTITIES:
        counts = flagged_feed(spark, folder, e).groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("raw_count"),
            F.count_if(F.col(REASON_COLUMN) != "").alias("rejected_count"),
            F.array(*[F.struct(F.lit(r.message).alias("message"), F.count_if(F.col(r.flag)).alias("message_rows"))
                      for r in e.rules]).alias("messages"))
        none = F.array(*[F.struct(F.lit(r.message).alias("message"), F.lit(0).cast("bigint").alias("message_rows"))
                         for r in e.rules])
        parts.append(batches.join(counts, "batch_id", "left").select(
            "batch_id", "processed_at", F.lit(e.name).alias("entity"),
            F.coalesce("raw_count", F.lit(0)).alias("raw_count"),
            F.coalesce("rejected_count", F.lit(0)).alias("rejected_count"),
            F.inline(F.coalesce("messages", none))))
    return append_rows(parts).select(
        "batch_id", "processed_at", "entity", "message", "raw_count", "rejected_count",
        F.when(F.col("raw_count") > 0, F.col("rejected_count") / F.col("raw_count")).alias("reject_rate"),
        "message_rows",
        F.when(F.col("rejected_count") > 0, F.col("message_rows") / F.col("rejected_count")).alias("message_share"))


def feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, feed and raw column: rows, NULLs, blanks, distinct values and the greatest length.

    Values are told apart by their SHA-256, so long texts are never shuffled, and equal values
    are combined before the shuffle.
    """
    batches = calendar_frame(spark, batch_calendar(spark, folder)).select("batch_id")
    parts = []
    for e in ENTITIES:
        cells = read_table(spark, folder, e.feed_table).select("batch_id", F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.sha2(F.col(c), 256).alias("digest"),
                     F.coalesce(strip_unicode(F.col(c)) == "", F.lit(False)).alias("blank"),
                     F.length(c).alias("length")) for c in e.raw_columns])))
        values = cells.groupBy("batch_id", "column_name", "digest").agg(
            F.count(F.lit(1)).alias("n"), F.count_if("blank").alias("blanks"), F.max("length").alias("length"))
        found = values.groupBy("batch_id", "column_name").agg(
            F.sum("n").alias("row_count"), F.sum(F.when(F.col("digest").isNull(), F.col("n"))).alias("null_count"),
            F.sum("blanks").alias("blank_count"), F.count("digest").alias("distinct_count"),
            F.max("length").alias("max_length"))
        grid = batches.select("batch_id", F.explode(F.array(*map(F.lit, e.raw_columns))).alias("column_name"))
        parts.append(grid.join(found, ["batch_id", "column_name"], "left").select(
            "batch_id", F.lit(e.name).alias("feed"), "column_name",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
              for c in ("row_count", "null_count", "blank_count", "distinct_count")], "max_length"))
    return append_rows(parts)
