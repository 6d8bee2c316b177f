"""Queries over the landed feed tables: parsing, rules, audits, ordering and subsets.

Every function takes a SparkSession and the folder holding the feed tables and
returns a lazy DataFrame. None of them needs the warehouse: each one is a single
Spark plan over the feeds, partitioned by batch where rules are judged per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import (
    clean_string,
    coerce_boolean,
    coerce_numeric,
    coerce_timestamp,
    normalize_metric,
    strip_trailing_cr,
    truncate,
    value_present,
)
from tributary.operators import ledger
from tributary.operators.quality import REASON_COLUMN, split_messages
from tributary.operators.select import (
    append_rows,
    distinct_values,
    ordered_head,
    ordered_split,
    semi_join,
)
from tributary.plans.entities import CHANNELS, COMMENTS, ENTITIES, VIDEOS, Entity, conform, flag_rows, flag_values
from tributary.session import fresh_dir
from tributary.sources.feeds import (
    ROW_ID,
    Batch,
    batch_calendar,
    calendar_frame,
    read_feed,
    read_table,
    with_calendar,
)

ORDER_IN_BATCH = ["source_file", "file_row"]
LANDING_ORDER = ["batch_seq", "source_file", "file_row"]


def flagged_feed(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Every row of a feed with its rule outcomes and reject reason (all batches at once)."""
    raw = read_feed(spark, folder, entity.feed_table)
    return flag_rows(raw, entity, "batch_id", ORDER_IN_BATCH, ROW_ID)


def batch_entity_grid(spark: SparkSession, batches: list[Batch], entities: list[str]) -> DataFrame:
    """One row per batch and entity name (the calendar is small and bounded)."""
    return spark.createDataFrame([(b.batch_id, b.seq, e) for b in batches for e in entities],
                                 "batch_id string, batch_seq int, entity string")


# ------------------------------------------------------------------ per-row
def parsed_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Counters of the video feed parsed into whole numbers."""
    v = read_table(spark, folder, "video_feed")
    return v.select("source_file", "file_row",
                    normalize_metric(F.col("ViewsCount")).alias("views_count"),
                    normalize_metric(F.col("LikesCount")).alias("likes_count"),
                    normalize_metric(F.col("DislikesCount")).alias("dislikes_count"))


def cleaned_channel_text(spark: SparkSession, folder: str) -> DataFrame:
    """Channel feed text fields stripped of Unicode white space, '' and 'nan' as NULL."""
    c = read_table(spark, folder, "channel_feed")
    return c.select("source_file", "file_row",
                    *[clean_string(F.col(src)).alias(dst) for src, dst in
                      (("Name", "name"), ("Keywords", "keywords"), ("Description", "description"),
                       ("Tags", "tags"), ("UserId", "user_id"))])


def truncated_video_text(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed video ids, titles, categories and channel ids cut to 255 code points."""
    v = read_table(spark, folder, "video_feed")
    return v.select("source_file", "file_row",
                    *[truncate(clean_string(F.col(src))).alias(dst) for src, dst in
                      (("Id", "video_id"), ("Title", "title"), ("CategoryId", "category_id"),
                       ("ChannelId", "channel_id"))])


def parsed_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Video lengths as decimal(12,2) seconds, with a flag for values that do not parse."""
    v = read_table(spark, folder, "video_feed")
    parsed = coerce_numeric(F.col("Length"))
    return v.select("source_file", "file_row", parsed.alias("length"),
                    (value_present(F.col("Length")) & parsed.isNull()).alias("length_bad"))


def parsed_grab_times(spark: SparkSession, folder: str) -> DataFrame:
    """Grab times as timestamps without zone, with a flag for values that do not parse."""
    v = read_table(spark, folder, "video_feed")
    parsed = coerce_timestamp(F.col("GrabDate"))
    return v.select("source_file", "file_row", parsed.alias("grab_date"),
                    (value_present(F.col("GrabDate")) & parsed.isNull()).alias("grab_bad"))


def parsed_live_flags(spark: SparkSession, folder: str) -> DataFrame:
    """IsLiveContent as a boolean that is true only for the word 'true'."""
    v = read_table(spark, folder, "video_feed")
    return v.select("source_file", "file_row", coerce_boolean(F.col("IsLiveContent")).alias("is_live_content"))


def normalized_channel_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw channel values with trailing carriage returns removed."""
    c = read_table(spark, folder, "channel_feed")
    return c.select("source_file", "file_row", *[strip_trailing_cr(F.col(x)).alias(x) for x in CHANNELS.raw_columns])


def stamped_comment_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Lineage of each raw comment row: load time, file name, batch and position."""
    c = read_table(spark, folder, "comment_feed")
    cal = calendar_frame(spark, batch_calendar(spark, folder))
    c = with_calendar(c, cal)
    return c.select("source_file", "file_row", F.col("processed_at").alias("_loaded_at"),
                    F.regexp_extract(F.col("source_file"), "([^/]*)\\z", 1).alias("_source_file"),
                    F.col("batch_id").alias("_batch_id"), F.col("file_row").alias("_row_seq"))


def referenced_channel_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw channel ids named by the video feed, NULL dropped."""
    return distinct_values(read_table(spark, folder, "video_feed"), "ChannelId", "channel_id")


def second_batch_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Raw video rows of the batch processed second (partition-pruned by batch id)."""
    batches = batch_calendar(spark, folder)
    wanted = batches[1].batch_id if len(batches) > 1 else None
    return scan_batch(spark, folder, "video_feed", wanted).select("source_file", "file_row", "Id", "GrabDate")


def scan_batch(spark: SparkSession, folder: str, table: str, batch_id: str | None) -> DataFrame:
    """Rows of one batch only; an unknown batch id gives no rows."""
    return read_table(spark, folder, table).where(F.col("batch_id") == F.lit(batch_id).cast("string"))


def feeds_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """The three feeds in one frame, matched by column name, with the feed's name."""
    frames = [read_table(spark, folder, e.feed_table).withColumn("feed", F.lit(e.name)) for e in ENTITIES]
    cols = ["feed", "Id", "Name", "Title", "Text", "Description", "UserId", "GrabDate", "batch_id",
            "source_file", "file_row"]
    merged = append_rows(frames)
    return merged.select(*[F.col(c) if c in merged.columns else F.lit(None).cast("string").alias(c) for c in cols])


# ------------------------------------------------------------------ rules
def video_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    f = flagged_feed(spark, folder, VIDEOS)
    return f.select("source_file", "file_row", "batch_id", F.col(REASON_COLUMN).alias("reject_reason"))


def video_missing_ids(spark: SparkSession, folder: str) -> DataFrame:
    f = flag_values(read_table(spark, folder, VIDEOS.feed_table), VIDEOS)
    return f.select("source_file", "file_row", F.col("_f_null_id").alias("id_missing"),
                    F.col("_f_null_channel").alias("channel_missing"))


def repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the three feeds whose key already occurred earlier in the same batch."""
    out = [flagged_feed(spark, folder, e).select(F.lit(e.name).alias("feed"), "source_file", "file_row",
                                                 F.col("_is_duplicate").alias("is_duplicate"))
           for e in ENTITIES]
    return append_rows(out)


def video_unparsable_values(spark: SparkSession, folder: str) -> DataFrame:
    f = flag_values(read_table(spark, folder, VIDEOS.feed_table), VIDEOS)
    return f.select("source_file", "file_row", F.col("_f_bad_views").alias("views_bad"),
                    F.col("_f_bad_likes").alias("likes_bad"), F.col("_f_bad_dislikes").alias("dislikes_bad"),
                    F.col("_f_bad_length").alias("length_bad"), F.col("_f_bad_grab").alias("grab_bad"),
                    F.col("_f_bad_type").alias("any_bad"))


def video_negative_values(spark: SparkSession, folder: str) -> DataFrame:
    f = flag_values(read_table(spark, folder, VIDEOS.feed_table), VIDEOS)
    return f.select("source_file", "file_row", F.col("_f_neg_views").alias("views_negative"),
                    F.col("_f_neg_likes").alias("likes_negative"),
                    F.col("_f_neg_dislikes").alias("dislikes_negative"),
                    F.col("_f_neg_length").alias("length_negative"))


def quarantined_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected video rows: untouched raw values, lineage and the reason."""
    f = flagged_feed(spark, folder, VIDEOS).where(F.col(REASON_COLUMN) != "")
    return f.select(*VIDEOS.raw_columns, "batch_id", "source_file", "file_row", REASON_COLUMN)


def conformed_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted channel rows renamed to snake case with raw values, stamped with batch and time."""
    f = flagged_feed(spark, folder, CHANNELS).where(F.col(REASON_COLUMN) == "")
    f = with_calendar(f, calendar_frame(spark, batch_calendar(spark, folder)))
    return f.select("source_file", "file_row",
                    *[F.col(src).alias(dst) for src, dst in
                      (("Id", "channel_id"), ("Name", "name"), ("Keywords", "keywords"),
                       ("Description", "description"), ("Tags", "tags"), ("UserId", "user_id"))],
                    F.col("processed_at").alias("_cleansed_at"), F.col("batch_id").alias("_batch_id"))


def split_feed(spark: SparkSession, folder: str, entity: Entity, target: str) -> DataFrame:
    """Judge a feed once and write it to ``target``: accepted rows apart from quarantined ones.

    Returns what was written: raw values, lineage, rule outcomes, the reject reason and
    ``verdict``, 'accepted' or 'rejected', which is also the partition that a row lies in.
    """
    flagged = flagged_feed(spark, folder, entity)
    judged = flagged.withColumn("verdict", F.when(F.col(REASON_COLUMN) == "", "accepted").otherwise("rejected"))
    judged.write.partitionBy("verdict").parquet(target)
    return spark.read.schema(judged.schema).parquet(target)


def staged_rows(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Accepted rows of a feed, cleansed and typed; the rejected ones stay in quarantine with their reasons."""
    judged = split_feed(spark, folder, entity, fresh_dir(spark, f"judged-{entity.name}"))
    accepted = with_calendar(judged.where("verdict = 'accepted'"), calendar_frame(spark, batch_calendar(spark, folder)))
    return conform(accepted, entity, F.col("processed_at"), F.col("batch_id"))


def staged_channels(spark: SparkSession, folder: str) -> DataFrame:
    return staged_rows(spark, folder, CHANNELS)


def staged_videos(spark: SparkSession, folder: str) -> DataFrame:
    return staged_rows(spark, folder, VIDEOS)


def staged_comments(spark: SparkSession, folder: str) -> DataFrame:
    return staged_rows(spark, folder, COMMENTS)


def reconciled_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, valid and rejected rows per batch and feed, plus an 'all' total per batch."""
    batches = batch_calendar(spark, folder)
    per = append_rows([
        flagged_feed(spark, folder, e).groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("raw_count"),
            F.count_if(F.col(REASON_COLUMN) == "").alias("valid_count"),
            F.count_if(F.col(REASON_COLUMN) != "").alias("rejected_count")).withColumn("entity", F.lit(e.name))
        for e in ENTITIES])
    grid = batch_entity_grid(spark, batches, [e.name for e in ENTITIES])
    filled = grid.join(per, ["batch_id", "entity"], "left").select(
        "batch_id", "entity", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                for c in ("raw_count", "valid_count", "rejected_count")])
    total = filled.groupBy("batch_id").agg(*[F.sum(c).cast("bigint").alias(c)
                                            for c in ("raw_count", "valid_count", "rejected_count")])
    return filled.unionByName(total.withColumn("entity", F.lit("all")))


def rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, one row per audited check with its failure count and status."""
    batches = batch_calendar(spark, folder)
    counts = append_rows([
        flagged_feed(spark, folder, e).groupBy("batch_id").agg(
            *[F.count_if(F.col(a.flag)).alias(f"{a.column_name}|{a.rule_type}") for a in e.audits])
        .selectExpr("batch_id", f"stack({len(e.audits)}, " + ", ".join(
            f"'{a.table_name}', '{a.column_name}', '{a.rule_type}', `{a.column_name}|{a.rule_type}`"
            for a in e.audits) + ") as (table_name, column_name, rule_type, failed_records_count)")
        for e in ENTITIES])
    grid = spark.createDataFrame(
        [(b.batch_id, a.table_name, a.column_name, a.rule_type) for b in batches for e in ENTITIES
         for a in e.audits], "batch_id string, table_name string, column_name string, rule_type string")
    keys = ["batch_id", "table_name", "column_name", "rule_type"]
    out = grid.join(counts, keys, "left").withColumn(
        "failed_records_count", F.coalesce(F.col("failed_records_count"), F.lit(0)).cast("bigint"))
    return out.select(*keys, F.when(F.col("failed_records_count") > 0, "failed").otherwise("passed").alias("status"),
                      "failed_records_count")


def rule_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per audited check across batches: failing batches, total failures, worst batch."""
    audit = with_calendar(rule_audit(spark, folder), calendar_frame(spark, batch_calendar(spark, folder)))
    worst = F.max_by(F.col("batch_id"), F.struct(F.col("failed_records_count"), -F.col("batch_seq")))
    return audit.groupBy("table_name", "column_name", "rule_type").agg(
        F.count_if(F.col("status") == "failed").cast("bigint").alias("batches_failed"),
        F.sum("failed_records_count").cast("bigint").alias("total_failed"),
        F.when(F.max("failed_records_count") > 0, worst).alias("worst_batch_id"))


def reject_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per batch, entity and single message (combined reasons are split)."""
    parts = []
    for e in ENTITIES:
        rej = flagged_feed(spark, folder, e).where(F.col(REASON_COLUMN) != "")
        parts.append(rej.select("batch_id", F.lit(e.name).alias("entity"),
                                F.explode(F.array_distinct(split_messages(F.col(REASON_COLUMN)))).alias("message")))
    return append_rows(parts).groupBy("batch_id", "entity", "message").agg(
        F.count(F.lit(1)).alias("rejected_rows"))


# ------------------------------------------------------------------ ledger
def run_ledger_from_events(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.run_ledger(read_table(spark, folder, "run_events"))


def errors_from_events(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.error_log(read_table(spark, folder, "run_events"))


# ------------------------------------------------------------------ ordering
def landing_ordered(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return with_calendar(read_table(spark, folder, table), calendar_frame(spark, batch_calendar(spark, folder)))


def first_videos(spark: SparkSession, folder: str, n: int = 5000) -> DataFrame:
    """The first n video feed rows in landing order, with their position."""
    rows = landing_ordered(spark, folder, "video_feed").select(*LANDING_ORDER, "Id")
    return ordered_head(rows, LANDING_ORDER, n).select("position", "source_file", "file_row", "Id")


def initial_incremental_split(spark: SparkSession, folder: str, fraction: float = 0.7) -> DataFrame:
    """Each feed split by landing order into its first 70 percent and the rest."""
    parts = []
    for e in ENTITIES:
        rows = landing_ordered(spark, folder, e.feed_table).select(*LANDING_ORDER)
        split = ordered_split(rows, LANDING_ORDER, fraction, "initial", "incremental")
        parts.append(split.select(F.lit(e.name).alias("feed"), "source_file", "file_row", "split"))
    return append_rows(parts)


def consistent_subset(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """The first n channel rows, every video row of those channels, every comment of those videos."""
    channels = ordered_head(landing_ordered(spark, folder, "channel_feed").select(*LANDING_ORDER, "Id"),
                            LANDING_ORDER, n)
    videos = semi_join(read_table(spark, folder, "video_feed"), channels, "ChannelId", "Id")
    comments = semi_join(read_table(spark, folder, "comment_feed"), videos, "VideoId", "Id")
    return append_rows([
        channels.select(F.lit("channels").alias("feed"), "source_file", "file_row"),
        videos.select(F.lit("videos").alias("feed"), "source_file", "file_row"),
        comments.select(F.lit("comments").alias("feed"), "source_file", "file_row")])
