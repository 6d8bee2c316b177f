"""Gold-layer plans: snapshot facts, the latest-snapshot view and the three marts."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.money import (
    DEFAULT_REVENUE_PER_VIEW,
    RATE_TYPE,
    engagement_rate,
    mean_of_sum,
    ratio_of_sums,
    virtual_revenue,
)
from tributary.operators.joins import attach_child_counts, child_counts, point_in_time_lookup, shuffled
from tributary.operators.keys import batch_keys
from tributary.operators.merge import UNKNOWN_ID
from tributary.operators.select import latest_per_key, null_last_desc_order, top_per_group

FACT_COLUMNS = ("fact_key", "video_sk", "channel_sk", "video_id", "channel_id", "bound_channel_id", "channel_version",
                "views_count", "likes_count", "dislikes_count", "comments_count", "engagement_rate",
                "virtual_revenue", "grab_date", "_batch_id")

FACT_SCHEMA = ("fact_key bigint, video_sk bigint, channel_sk bigint, video_id string, channel_id string, "
               "bound_channel_id string, "
               "channel_version int, views_count bigint, likes_count bigint, dislikes_count bigint, "
               "comments_count bigint, engagement_rate decimal(10,4), virtual_revenue decimal(15,2), "
               "grab_date timestamp_ntz")

#: What the marts need of a fact, to find the latest of each video and to add them up.
COUNTED_COLUMNS = ("video_id", "channel_sk", "views_count", "likes_count", "dislikes_count", "comments_count", "engagement_rate",
                   "virtual_revenue", "grab_date", "fact_key")

MART_SCHEMAS = {
    "mart_channel_performance": "channel_id string, channel_name string, total_videos int, total_views bigint, total_likes bigint, "
                                "total_dislikes bigint, total_comments bigint, estimated_revenue decimal(15,2), "
                                "average_engagement_rate decimal(10,4), updated_at timestamp_ntz",
    "mart_category_insights": "category_id string, total_videos int, total_views bigint, total_likes bigint, average_length decimal(12,2), "
                              "top_video_title string, updated_at timestamp_ntz",
    "mart_kpi_summary": "kpi_id int, total_channels bigint, total_videos bigint, total_views bigint, total_likes bigint, "
                        "total_comments bigint, total_virtual_revenue decimal(15,2), overall_engagement_rate decimal(10,4), "
                        "updated_at timestamp_ntz",
}

#: The sums behind the marts, kept after each batch: per channel version, and per category with its most viewed video.
CHANNEL_TOTALS_SCHEMA = ("channel_sk bigint, videos bigint, views bigint, likes bigint, dislikes bigint, comments bigint, "
                         "priced bigint, revenue decimal(25,2), rated bigint, rates decimal(20,4)")
CATEGORY_TOTALS_SCHEMA = ("category_id string, videos bigint, views bigint, likes bigint, lengths decimal(22,2), "
                          "top struct<neg_views:bigint,video_id:string,title:string>")


def comment_counts(comment_state: DataFrame) -> DataFrame:
    """Current comments per video id, orphans and the NULL id included."""
    return child_counts(comment_state, "video_id", "comment_count")


def fact_rows(batch_videos: DataFrame, dim_videos: DataFrame, dim_channels: DataFrame,
              counts: DataFrame, batch_id: str, batch_no: int,
              revenue_rate: Decimal = DEFAULT_REVENUE_PER_VIEW) -> DataFrame:
    """One snapshot fact per accepted video of a batch.

    Each video's counters come from its accepted row. The comment count is the
    number of current comments pointing at it (``comments_count`` of ``counts``), the
    video key comes from the Type 1 dimension and the channel version is the one
    valid at the grab time (none for a NULL time or an unseen channel: key -1).
    """
    rows = batch_videos.select("video_id", "channel_id", "views_count", "likes_count", "dislikes_count",
                               "grab_date")
    rows = rows.join(shuffled(dim_videos.select("video_id", "video_sk")), "video_id", "left")
    rows = point_in_time_lookup(
        rows, dim_channels, "channel_id", "grab_date", "effective_start", "effective_end",
        [F.col("channel_sk"), F.col("channel_id").alias("bound_channel_id"),
         F.col("version").alias("channel_version")])
    rows = attach_child_counts(rows, counts, "video_id", "comments_count")
    rows = rows.select(
        F.coalesce("video_sk", F.lit(-1).cast("bigint")).alias("video_sk"),
        F.coalesce("channel_sk", F.lit(-1).cast("bigint")).alias("channel_sk"),
        "video_id", "channel_id", "bound_channel_id",
        F.col("channel_version").cast("int").alias("channel_version"),
        "views_count", "likes_count", "dislikes_count", "comments_count",
        engagement_rate(F.col("likes_count"), F.col("dislikes_count"), F.col("comments_count"),
                        F.col("views_count")).alias("engagement_rate"),
        virtual_revenue(F.col("views_count"), revenue_rate).alias("virtual_revenue"),
        "grab_date", F.lit(batch_id).alias("_batch_id"))
    return batch_keys(rows, "video_id", batch_no, "fact_key").select(*FACT_COLUMNS)


def latest_snapshots(facts: DataFrame) -> DataFrame:
    """Each video's latest fact: greatest grab_date, NULL counting as latest, later load winning ties."""
    return latest_per_key(facts, ["video_id"], null_last_desc_order("grab_date", "fact_key"))


def added_up(parts: DataFrame, key: str) -> DataFrame:
    """Totals per ``key`` of contributions and earlier totals; groups that no video is left in are dropped."""
    sums = [F.sum(c).cast(kind).alias(c) for c, kind in parts.dtypes if c != key]
    return parts.groupBy(key).agg(*sums).where("videos > 0")


def channel_parts(snapshots: DataFrame) -> DataFrame:
    """What each snapshot adds to the totals of its channel version, or takes away where ``_sign`` is -1."""
    sign = F.col("_sign")
    counters = [(sign * F.col(f"{c}_count")).cast("bigint").alias(c) for c in ("views", "likes", "dislikes", "comments")]
    known = lambda c: F.when(F.col(c).isNotNull(), sign).otherwise(0).cast("bigint")
    amount = lambda c, kind: F.coalesce(sign * F.col(c), F.lit(0)).cast(kind)
    return snapshots.select("channel_sk", sign.cast("bigint").alias("videos"), *counters,
                            known("virtual_revenue").alias("priced"), amount("virtual_revenue", "decimal(25,2)").alias("revenue"),
                            known("engagement_rate").alias("rated"), amount("engagement_rate", "decimal(20,4)").alias("rates"))


def category_parts(snapshots: DataFrame) -> DataFrame:
    """What each snapshot, with its video's category and length, adds to its category or takes away."""
    sign = F.col("_sign")
    return snapshots.select("category_id", sign.cast("bigint").alias("videos"), (sign * F.col("views_count")).cast("bigint").alias("views"),
                            (sign * F.col("likes_count")).cast("bigint").alias("likes"),
                            (sign * F.coalesce(F.col("length"), F.lit(0))).cast("decimal(22,2)").alias("lengths"))


def best_videos(snapshots: DataFrame) -> DataFrame:
    """The most viewed video of each category as ``top`` (fewer views sort later; ties to the smallest video id)."""
    return snapshots.groupBy("category_id").agg(F.min(F.struct(
        (-F.col("views_count")).alias("neg_views"), "video_id", "title")).alias("top"))


def channel_performance(totals: DataFrame, dim_channels: DataFrame, updated_at: datetime) -> DataFrame:
    """Per channel of the bound versions: totals over its videos' latest snapshots."""
    versions = dim_channels.select("channel_sk", "channel_id", F.col("name").alias("_name"))
    return totals.join(shuffled(versions), "channel_sk", "inner").groupBy("channel_id").agg(
        F.max("_name").alias("channel_name"),
        F.sum("videos").cast("int").alias("total_videos"),
        *[F.sum(c).cast("bigint").alias(f"total_{c}") for c in ("views", "likes", "dislikes", "comments")],
        F.when(F.sum("priced") > 0, F.sum("revenue")).cast("decimal(15,2)").alias("estimated_revenue"),
        mean_of_sum(F.sum("rates"), F.sum("rated"), RATE_TYPE).alias("average_engagement_rate"),
    ).withColumn("updated_at", F.lit(updated_at).cast("timestamp_ntz"))


def category_rows(latest: DataFrame, videos_now: DataFrame) -> DataFrame:
    joined = latest.join(shuffled(videos_now), "video_id", "inner")
    return joined.withColumn("category_id", F.coalesce(F.col("category_id"), F.lit(UNKNOWN_ID)))


def top_videos(latest: DataFrame, videos_now: DataFrame) -> DataFrame:
    """Most viewed latest video per current category; ties to the smallest video id."""
    rows = category_rows(latest, videos_now)
    top = top_per_group(rows, "category_id", "views_count", "video_id", ["title"])
    return top.withColumn("title", F.coalesce(F.col("title"), F.lit("N/A")))


def category_insights(totals: DataFrame, updated_at: datetime) -> DataFrame:
    """Per current category: totals over latest snapshots, mean length and the top title."""
    return totals.select("category_id", F.col("videos").cast("int").alias("total_videos"), F.col("views").alias("total_views"),
                         F.col("likes").alias("total_likes"), mean_of_sum(F.col("lengths"), F.col("videos"), "decimal(12,2)").alias("average_length"),
                         F.coalesce(F.col("top.title"), F.lit("N/A")).alias("top_video_title"),
                         F.lit(updated_at).cast("timestamp_ntz").alias("updated_at"))


def kpi_summary(totals: DataFrame, versions: DataFrame, video_keys: DataFrame, updated_at: datetime) -> DataFrame:
    """The one-row KPI summary: members counted by their first versions and keys, totals over latest snapshots.

    ``totals`` are those of the channel versions, as every snapshot counts for one of them.
    """
    channels = versions.agg(F.count_if((F.col("version") == 1) & (F.col("channel_id") != UNKNOWN_ID)).alias("total_channels"))
    videos = video_keys.agg(F.count_if(F.col("video_id") != UNKNOWN_ID).alias("total_videos"))
    sums = totals.agg(*[F.sum(c).alias(f"_{c}") for c in ("views", "likes", "dislikes", "comments", "priced", "revenue")])
    one = F.lit(1)
    joined = (channels.withColumn("kpi_id", one)
              .join(videos.withColumn("kpi_id", one), "kpi_id")
              .join(sums.withColumn("kpi_id", one), "kpi_id"))
    interactions = F.col("_likes") + F.col("_dislikes") + F.col("_comments")
    return joined.select(
        F.col("kpi_id").cast("int").alias("kpi_id"),
        F.col("total_channels").cast("bigint").alias("total_channels"),
        F.col("total_videos").cast("bigint").alias("total_videos"),
        F.col("_views").cast("bigint").alias("total_views"),
        F.col("_likes").cast("bigint").alias("total_likes"),
        F.col("_comments").cast("bigint").alias("total_comments"),
        F.when(F.col("_priced") > 0, F.col("_revenue")).cast("decimal(15,2)").alias("total_virtual_revenue"),
        ratio_of_sums(interactions, F.col("_views")).alias("overall_engagement_rate"),
        F.lit(updated_at).cast("timestamp_ntz").alias("updated_at"))
