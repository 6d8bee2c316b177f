"""Merges on reading: each batch appends its own rows, and readers work out what they add up to.

No batch rewrites what earlier ones wrote. A current-state table is the latest row of each key
over all batches. A Type 2 dimension is a log of opened versions: a version ends where the next
one of its key begins.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.operators.joins import null_safe_differs, shuffled
from tributary.operators.select import latest_per_key
from tributary.session import small_table

#: Validity bounds of a version that was never closed, and of first versions.
VALID_FROM_START = datetime(1900, 1, 1, 0, 0, 0)
VALID_TO_END = datetime(9999, 12, 31, 23, 59, 59)

UNKNOWN_ID = "UNKNOWN"

#: The log of opened channel versions, and the log of new videos.
VERSION_SCHEMA = ("channel_sk bigint, channel_id string, name string, keywords string, tags string, "
                  "effective_start timestamp_ntz, version int, _created_at timestamp_ntz")
VIDEO_KEY_SCHEMA = "video_sk bigint, video_id string, _created_at timestamp_ntz"

CHANNEL_DIM_COLUMNS = ("channel_sk", "channel_id", "name", "keywords", "tags", "effective_start", "effective_end", "is_current",
                       "version", "_created_at", "_updated_at")
VIDEO_ATTRIBUTES = ("title", "description", "category_id", "is_live_content", "channel_id")


def current_rows(log: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The state that a log of upserts adds up to: each key's row with the greatest ``order``.

    A later row replaces all columns of an earlier one, NULLs included, and no key is ever lost. Select only the columns that are needed
    beforehand: all others stay out of the shuffle.
    """
    return latest_per_key(log, [key], F.struct(*order))


def unknown_channel(spark: SparkSession, stamped_at: datetime) -> DataFrame:
    """The unknown channel's first version: key -1, valid from the start."""
    return small_table(spark, [(-1, UNKNOWN_ID, "Unknown Channel", UNKNOWN_ID, UNKNOWN_ID, VALID_FROM_START, 1, stamped_at)], VERSION_SCHEMA)


def unknown_video(spark: SparkSession, stamped_at: datetime) -> DataFrame:
    """The unknown video member: key -1, not live."""
    return small_table(spark, [(-1, UNKNOWN_ID, stamped_at, "Unknown Video", UNKNOWN_ID, UNKNOWN_ID, False, UNKNOWN_ID)],
        VIDEO_KEY_SCHEMA + ", title string, description string, category_id string, is_live_content boolean, channel_id string")


def opened_versions(versions: DataFrame, batch: DataFrame, at: datetime, key: str = "channel_id",
                    tracked: Sequence[str] = ("name", "keywords", "tags")) -> DataFrame:
    """Versions that a batch opens at time ``at``, without surrogate keys.

    An unseen key opens version 1, valid from the start. A key whose tracked attributes differ
    (NULL equals NULL) from its last version opens the next one, valid from ``at``. All others open none.
    ``batch`` must hold one row per key, and ``at`` must be later than any earlier version's start.
    """
    rows = batch.select(key, *tracked)
    last = latest_per_key(versions.join(shuffled(rows.select(key)), key, "left_semi").select(key, "version", *tracked), [key], F.col("version"))
    known = last.select(key, F.col("version").alias("_old_version"), *[F.col(c).alias("_old_" + c) for c in tracked])
    seen = F.col("_old_version").isNotNull()
    ts, start = F.lit(at).cast("timestamp_ntz"), F.lit(VALID_FROM_START).cast("timestamp_ntz")
    changed = rows.join(shuffled(known), key, "left").where(~seen | null_safe_differs(tracked))
    return changed.select(key, *tracked, F.when(seen, ts).otherwise(start).alias("effective_start"),
                          (F.coalesce("_old_version", F.lit(0)) + 1).cast("int").alias("version"), ts.alias("_created_at"))


def with_validity(versions: DataFrame, key: str = "channel_id") -> DataFrame:
    """A log of opened versions as a Type 2 dimension.

    A version is valid until the next one of its key opens; only the last is current. Closing one updates it.
    """
    closed = F.lead("effective_start").over(Window.partitionBy(key).orderBy("version"))
    return versions.withColumn("_closed", closed).select(
        *[c for c in versions.columns if not c.startswith("_")], F.coalesce("_closed", F.lit(VALID_TO_END).cast("timestamp_ntz")).alias("effective_end"),
        F.col("_closed").isNull().alias("is_current"), "_created_at", F.coalesce("_closed", "_created_at").alias("_updated_at"))


def video_members(keys: DataFrame, unknown: DataFrame, latest: DataFrame) -> DataFrame:
    """The Type 1 video dimension: stable keys with the attributes of each video's latest row.

    The unknown member keeps its own attributes unless a real video bears its id.
    """
    members = keys.select("video_sk", "video_id", "_created_at").withColumns({"_default_" + a: F.lit(None).cast(unknown.schema[a].dataType) for a in VIDEO_ATTRIBUTES})
    members = members.unionByName(unknown.select("video_sk", "video_id", "_created_at", *[F.col(a).alias("_default_" + a) for a in VIDEO_ATTRIBUTES]))
    seen = F.col("_cleansed_at").isNotNull()
    found = members.join(shuffled(latest.select("video_id", "_cleansed_at", *VIDEO_ATTRIBUTES)), "video_id", "left")
    return found.select("video_sk", "video_id", *[F.when(seen, F.col(a)).otherwise(F.col("_default_" + a)).alias(a) for a in VIDEO_ATTRIBUTES],
                        "_created_at", F.coalesce("_cleansed_at", "_created_at").alias("_updated_at"))
