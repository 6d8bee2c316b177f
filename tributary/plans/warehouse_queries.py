"""Queries over the warehouse the pipeline builds from the feed tables.

``warehouse_for`` runs the pipeline over every batch of the calendar into a root
below the session's shared folder and reuses that root for later queries of the
same session and input: the pipeline is resumable, so a complete root costs one
ledger read. Each query then reads the tables it needs, time-travelling through
the per-batch snapshots where a contract asks for the state after each batch.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tributary.operators import ledger
from tributary.operators.joins import attach_child_counts, shuffled
from tributary.operators.merge import UNKNOWN_ID, VALID_FROM_START, VALID_TO_END, VERSION_SCHEMA, VIDEO_KEY_SCHEMA
from tributary.plans import gold
from tributary.plans.entities import CHANNELS, COMMENTS, ENTITIES, VIDEOS, flag_rows, silver_schema
from tributary.plans.feed_queries import batch_entity_grid
from tributary.plans.warehouse import STEPS, Warehouse
from tributary.session import fresh_dir
from tributary.sources.feeds import batch_calendar, calendar_frame, read_table, with_calendar
from tributary.sources.sinks import write_csv

_BUILT: dict[tuple[str, str], str] = {}


def warehouse_for(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse built from ``folder``'s feeds over all batches (built once per session)."""
    key = (os.path.abspath(folder) if "://" not in folder else folder, spark.sparkContext.applicationId)
    root = _BUILT.get(key) or fresh_dir(spark, "warehouse")
    wh = Warehouse(spark, root, folder)
    wh.resume()
    _BUILT[key] = root
    return wh


def _calendar(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return calendar_frame(spark, wh.batches)


# --------------------------------------------------------------- silver state
def video_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state video table after all batches."""
    return warehouse_for(spark, folder).silver(VIDEOS)


def comment_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state comment table after all batches."""
    return warehouse_for(spark, folder).silver(COMMENTS)


def comments_per_video(spark: SparkSession, folder: str) -> DataFrame:
    """Current comments per video id (orphans and the NULL id included)."""
    return gold.comment_counts(comment_state(spark, folder))


def videos_with_comment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each current video with its number of current comments (0 when none)."""
    counts = comments_per_video(spark, folder).withColumnRenamed("comment_count", "comments_count")
    return attach_child_counts(video_state(spark, folder).select("video_id"), counts, "video_id", "comments_count")


def comment_video_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each current comment's video key in the video dimension (-1 when unknown)."""
    wh = warehouse_for(spark, folder)
    rows = wh.silver(COMMENTS).select("comment_id", "video_id")
    out = rows.join(shuffled(wh.dim_videos().select("video_id", "video_sk")), "video_id", "left")
    sk = F.coalesce(F.col("video_sk"), F.lit(-1).cast("bigint"))
    return out.select("comment_id", sk.alias("video_sk"), (sk != -1).alias("matched"))


def orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Current comments without a current video and current videos without a current channel."""
    wh = warehouse_for(spark, folder)
    comments, videos, channels = wh.silver(COMMENTS), wh.silver(VIDEOS), wh.silver(CHANNELS)
    lost_comments = (comments.join(shuffled(videos.select("video_id")), "video_id", "left_anti")
                     .select(F.lit("comment_without_video").alias("kind"), F.col("comment_id").alias("child_id"),
                             F.col("video_id").alias("parent_id")))
    lost_videos = (videos.join(shuffled(channels.select("channel_id")), "channel_id", "left_anti")
                   .select(F.lit("video_without_channel").alias("kind"), F.col("video_id").alias("child_id"),
                           F.col("channel_id").alias("parent_id")))
    return lost_comments.unionByName(lost_videos)


# ---------------------------------------------------------------- dimensions
def channel_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The Type 2 channel dimension after all batches."""
    return warehouse_for(spark, folder).dim_channels()


def video_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The Type 1 video dimension after all batches."""
    return warehouse_for(spark, folder).dim_videos()


def channel_version_keys(spark: SparkSession, folder: str) -> DataFrame:
    return channel_dimension(spark, folder).select("channel_id", "version", "channel_sk")


def channel_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, channels whose tracked attributes differed from their current version.

    Every version after the first was opened by such a change.
    """
    opened = warehouse_for(spark, folder).log(VERSION_SCHEMA, "gold", "channel_versions").where(F.col("version") >= 2)
    return opened.select(F.col("_batch_id").alias("batch_id"), "channel_id", (F.col("version") - 1).cast("int").alias("old_version"),
                         F.col("version").alias("new_version"))


def channel_first_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's first accepted appearance, as it entered the dimension."""
    opened = warehouse_for(spark, folder).log(VERSION_SCHEMA, "gold", "channel_versions").where(F.col("version") == 1)
    return opened.select("channel_id", F.col("_batch_id").alias("batch_id"), "name", "keywords", "tags")


def channel_history_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: version count, current versions, and whether versions tile time."""
    dim = channel_dimension(spark, folder)
    w = Window.partitionBy("channel_id").orderBy("version")
    nxt = dim.withColumn("_next_start", F.lead("effective_start").over(w)).withColumn(
        "_pos", F.row_number().over(w))
    tiles = (F.col("version") == F.col("_pos")) & F.when(
        F.col("_pos") == 1, F.col("effective_start") == F.lit(VALID_FROM_START)).otherwise(F.lit(True)) & F.when(
        F.col("_next_start").isNull(), F.col("effective_end") == F.lit(VALID_TO_END)).otherwise(
        F.col("effective_end") == F.col("_next_start"))
    per = nxt.groupBy("channel_id").agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.count_if(F.col("is_current")).cast("int").alias("current_versions"),
        F.bool_and(tiles).alias("contiguous"),
        F.max_by(F.col("is_current"), F.col("version")).alias("_last_current"))
    return per.select("channel_id", "versions", "current_versions", "contiguous",
                      ((F.col("current_versions") == 1) & F.col("contiguous") & F.col("_last_current")).alias("ok"))


def channels_as_of(spark: SparkSession, folder: str, at: datetime = datetime(2024, 2, 15)) -> DataFrame:
    """Every channel as it was at ``at``, using the version valid then."""
    ts = F.lit(at).cast("timestamp_ntz")
    dim = channel_dimension(spark, folder)
    return (dim.where((F.col("effective_start") <= ts) & (ts < F.col("effective_end")))
            .select("channel_id", F.col("version").cast("int").alias("version"), "name", "keywords", "tags"))


def channel_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Channels with several versions: their names in version order and the change times."""
    dim = channel_dimension(spark, folder)
    per = dim.groupBy("channel_id").agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.sort_array(F.collect_list(F.struct("version", "name", "effective_start"))).alias("_v"))
    per = per.where(F.col("versions") >= 2)
    return per.select("channel_id", "versions", F.transform("_v", lambda x: x["name"]).alias("names"),
                      F.transform(F.filter("_v", lambda x: x["version"] >= 2),
                                  lambda x: x["effective_start"]).alias("changed_at"))


# --------------------------------------------------------------------- facts
def _facts_with_batch(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return wh.facts().withColumnRenamed("_batch_id", "batch_id")


def snapshot_facts(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse_for(spark, folder)
    return _facts_with_batch(spark, wh).select(
        "batch_id", "video_id", "bound_channel_id", "channel_version", "views_count", "likes_count",
        "dislikes_count", "comments_count", "engagement_rate", "virtual_revenue", "grab_date")


def fact_engagement(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_facts(spark, folder).select("batch_id", "video_id", "engagement_rate")


def fact_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_facts(spark, folder).select("batch_id", "video_id", "virtual_revenue")


def fact_channel_binding(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_facts(spark, folder).select("batch_id", "video_id", "bound_channel_id", "channel_version")


def latest_video_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse_for(spark, folder)
    latest = wh.snapshots()
    return latest.select("video_id", F.col("_batch_id").alias("batch_id"), "grab_date", "views_count")


def top_video_per_category(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse_for(spark, folder)
    latest = wh.snapshots()
    top = gold.top_videos(latest, wh.current_videos())
    return top.select("category_id", "video_id", "views_count", "title")


def widened_latest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Latest snapshots with current video attributes, bound channel version and current length."""
    wh = warehouse_for(spark, folder)
    latest = wh.snapshots()
    versions = wh.dim_channels().select("channel_sk", F.col("channel_id").alias("_cid"),
                                        F.col("name").alias("channel_name"))
    videos_now = wh.current_videos()
    out = latest.join(shuffled(videos_now), "video_id", "inner").join(shuffled(versions), "channel_sk", "inner")
    return out.select("video_id", "title", "category_id", F.col("_cid").alias("channel_id"), "channel_name",
                      "views_count", "length")


def stuck_on_unknown_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Facts left on the unknown channel although their channel arrived in the dimension."""
    wh = warehouse_for(spark, folder)
    facts = _facts_with_batch(spark, wh).where(F.col("bound_channel_id").isNull() & F.col("channel_id").isNotNull())
    first = wh.accepted(CHANNELS).groupBy("channel_id").agg(
        F.min_by("_batch_id", F.struct("_cleansed_at", "_batch_id")).alias("channel_batch_id"))
    return facts.join(shuffled(first), "channel_id", "inner").select("batch_id", "video_id", "channel_id", "channel_batch_id")


def view_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Views gained by each snapshot since the video's previous one (grab time order, NULL last)."""
    wh = warehouse_for(spark, folder)
    facts = with_calendar(_facts_with_batch(spark, wh), _calendar(spark, wh))
    w = Window.partitionBy("video_id").orderBy(F.col("grab_date").asc_nulls_last(), F.col("batch_seq"))
    prev = F.lag("views_count").over(w)
    return facts.select("batch_id", "video_id", "views_count", prev.alias("prev_views"),
                        (F.col("views_count") - prev).alias("views_delta"))


def snapshot_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Videos with several facts sharing one grab time; the later load wins."""
    wh = warehouse_for(spark, folder)
    facts = with_calendar(_facts_with_batch(spark, wh), _calendar(spark, wh)).where(F.col("grab_date").isNotNull())
    per = facts.groupBy("video_id", "grab_date").agg(
        F.count(F.lit(1)).alias("facts"), F.min_by("batch_id", "batch_seq").alias("first_batch_id"),
        F.max_by("batch_id", "batch_seq").alias("last_batch_id"),
        F.max_by("views_count", "batch_seq").alias("winner_views"))
    return per.where(F.col("facts") >= 2)


# --------------------------------------------------------------------- marts
def channel_mart(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_for(spark, folder).mart("mart_channel_performance")


def category_mart(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_for(spark, folder).mart("mart_category_insights")


def kpi_mart(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_for(spark, folder).mart("mart_kpi_summary")


def recomputed_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the three marts after the last batch and compare their view totals."""
    wh = warehouse_for(spark, folder)
    wh.refresh_marts(wh.last())
    parts = [wh.mart(m).agg(F.count(F.lit(1)).alias("row_count"), F.sum("total_views").cast("bigint")
                            .alias("total_views")).withColumn("mart_name", F.lit(m))
             for m in ("mart_channel_performance", "mart_category_insights", "mart_kpi_summary")]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("mart_name", "row_count", "total_views")


def channel_mart_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The channel mart as it stood after each batch (all snapshots in one scan)."""
    wh = warehouse_for(spark, folder)
    return wh.mart_history("mart_channel_performance").select(F.col("_batch_id").alias("batch_id"), "channel_id", "total_videos",
                        "total_views", "estimated_revenue")


def gold_counts(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse_for(spark, folder)
    parts = [wh.dim_channels().agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit("dim_channels")),
             wh.dim_videos().agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit("dim_videos")),
             wh.facts().agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit("fact_video_stats"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select("table_name", "row_count")


def approx_commenters(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct commenting authors per video (combined map-side)."""
    state = comment_state(spark, folder).where(F.col("video_id").isNotNull())
    return state.groupBy("video_id").agg(
        F.approx_count_distinct("author_channel_id", rsd).cast("double").alias("authors_estimate"))


def approx_member_counts(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimates of the KPI's distinct channel and video counts."""
    wh = warehouse_for(spark, folder)
    ch = (wh.dim_channels().where(F.col("channel_id") != UNKNOWN_ID)
          .agg(F.approx_count_distinct("channel_id", rsd).cast("double").alias("channels_estimate")))
    vi = (wh.dim_videos().where(F.col("video_id") != UNKNOWN_ID)
          .agg(F.approx_count_distinct("video_id", rsd).cast("double").alias("videos_estimate")))
    one = F.lit(1)
    return ch.withColumn("_k", one).join(vi.withColumn("_k", one), "_k").drop("_k")


# ------------------------------------------------------------------ pipeline
def landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows landed per batch and feed, zeros included."""
    wh = warehouse_for(spark, folder)
    parts = [wh.bronze(e).groupBy("_batch_id").agg(F.count(F.lit(1)).alias("n"))
             .select(F.col("_batch_id").alias("batch_id"), F.lit(e.name).alias("entity"), "n") for e in ENTITIES]
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    grid = batch_entity_grid(spark, wh.batches, [e.name for e in ENTITIES])
    out = grid.join(counts, ["batch_id", "entity"], "left")
    return out.select("batch_id", F.col("entity").alias("feed"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rows_landed"))


def silver_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, valid and rejected rows per batch and entity after all batches."""
    return judged_counts(warehouse_for(spark, folder))


def judged_counts(wh: Warehouse) -> DataFrame:
    """Raw, valid and rejected rows per batch and entity, judged from the landed raw log."""
    parts = []
    for e in ENTITIES:
        flagged = flag_rows(wh.bronze(e), e, "_batch_id", ["_source_path", "_row_seq"], "_row_id")
        parts.append(flagged.groupBy(F.col("_batch_id").alias("batch_id")).agg(
            F.count(F.lit(1)).alias("raw_count"),
            F.count_if(F.col("_reject_reason") == "").alias("valid_count"),
            F.count_if(F.col("_reject_reason") != "").alias("rejected_count")).withColumn("entity", F.lit(e.name)))
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    grid = batch_entity_grid(wh.spark, wh.batches, [e.name for e in ENTITIES])
    out = grid.join(counts, ["batch_id", "entity"], "left")
    return out.select("batch_id", "entity", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                              for c in ("raw_count", "valid_count", "rejected_count")])


def gold_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, gold table sizes after that batch's gold run: what all batches so far have added.

    Each channel has one current version, so current channels grow with first versions only.
    """
    wh = warehouse_for(spark, folder)

    def added(schema: str, name: str, **counts: Column) -> DataFrame:
        return wh.log(schema, "gold", name).groupBy(F.col("_batch_id").alias("batch_id")).agg(*[c.alias(n) for n, c in counts.items()])

    every = F.count(F.lit(1))
    out = _calendar(spark, wh).join(added(VERSION_SCHEMA, "channel_versions", versions=every, channels=F.count_if(F.col("version") == 1)), "batch_id", "left")
    out = out.join(added(VIDEO_KEY_SCHEMA, "video_keys", videos=every), "batch_id", "left")
    out = out.join(added(gold.FACT_SCHEMA, "fact_video_stats", facts=every), "batch_id", "left")

    def running(name: str, unknown: int) -> Column:
        so_far = Window.orderBy("batch_seq").rowsBetween(Window.unboundedPreceding, 0)
        return F.coalesce(F.sum(name).over(so_far), F.lit(0)) + unknown

    # One row per batch.
    return out.select("batch_id", running("versions", 1).alias("dim_channel_rows"), running("channels", 1).alias("current_channels"),
                      running("videos", 1).alias("dim_video_rows"), running("facts", 0).alias("fact_rows"),
                      F.coalesce("facts", F.lit(0)).alias("batch_fact_rows"))


def final_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI summary after the initial load and every incremental batch."""
    return kpi_mart(spark, folder)


def initial_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Reset a warehouse, load only the initial batches and report its KPI summary."""
    batches = batch_calendar(spark, folder)
    initial = [b for b in batches if b.batch_type == "initial"]
    if not initial:
        raise ValueError("the batch calendar has no initial batch")
    wh = Warehouse(spark, fresh_dir(spark, "warehouse-initial"), folder, batches=initial)
    wh.run(reset=True)
    return wh.mart("mart_kpi_summary")


def reloaded_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Load every batch's facts a second time; each reload replaces only that batch's partition."""
    wh = warehouse_for(spark, folder)
    for b in wh.batches:
        wh.load_facts(b)
    per = wh.facts().groupBy(F.col("_batch_id").alias("batch_id")).agg(F.count(F.lit(1)).alias("n"))
    return _calendar(spark, wh).join(per, "batch_id", "left").select(
        "batch_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("fact_rows"))


def table_fingerprint(df: DataFrame, skip: tuple[str, ...] = ()) -> tuple[int, int, int]:
    """(rows, sum of a 64-bit row hash, sum of a second row hash): equal for equal multisets."""
    cols = [F.col(c) for c in sorted(df.columns) if c not in skip]
    h1 = F.xxhash64(*cols).cast("decimal(38,0)")
    h2 = F.hash(*cols).cast("decimal(38,0)")
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h1).alias("a"), F.sum(h2).alias("b")).collect()[0]
    return int(r["n"]), int(r["a"] or 0), int(r["b"] or 0)


def replay_last_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Re-run the latest batch end to end and show that no warehouse table changes."""
    wh = warehouse_for(spark, folder)
    last = wh.last()

    def fingerprints():
        # Row ids are positions assigned while landing; they are lineage, not content.
        return {name: table_fingerprint(df, ("_row_id",)) for name, df in wh.tables().items()}

    before = fingerprints()
    wh.run([last])
    after = fingerprints()
    rows = [(n, before[n][0], after[n][0], before[n] == after[n]) for n in before]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, same boolean")


def resumed_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Steps the run log shows unfinished (and everything after them), redone in order."""
    wh = warehouse_for(spark, folder)
    events = read_table(spark, folder, "run_events")
    done = {(r["batch_id"], r["step"]) for r in ledger.done_steps(events).collect()}
    todo = wh.pending(done)
    wh.run_steps(todo)
    return spark.createDataFrame([(i + 1, b.batch_id, step) for i, (b, step) in enumerate(todo)],
                                 "run_order int, batch_id string, step string")


def exported_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Export the six gold tables as headered CSV folders; rows written per table."""
    wh = warehouse_for(spark, folder)
    target = wh.path("export")
    tables = {"dim_channels": wh.dim_channels(), "dim_videos": wh.dim_videos(), "fact_video_stats": wh.facts(),
              "mart_channel_performance": wh.mart("mart_channel_performance"),
              "mart_category_insights": wh.mart("mart_category_insights"),
              "mart_kpi_summary": wh.mart("mart_kpi_summary")}
    rows = []
    from tributary.sources.sinks import CSV_READ_OPTIONS
    for name, df in tables.items():
        write_csv(df, f"{target}/{name}", single_file=name == "mart_kpi_summary")
        rows.append((name, spark.read.options(**CSV_READ_OPTIONS).csv(f"{target}/{name}").count()))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def silver_csv_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written per batch to the accepted-video CSV folders (0 for header-only folders)."""
    wh = warehouse_for(spark, folder)
    rows = wh.csv_folders("silver_batch", "videos").groupBy(F.col("_batch_id").cast("string").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("n"))
    return _calendar(spark, wh).join(rows, "batch_id", "left").select(
        "batch_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rows_written"))


def reject_csv_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written per batch and entity to the reject CSV folders."""
    wh = warehouse_for(spark, folder)
    parts = [wh.csv_folders("rejected", e.name).groupBy(F.col("_batch_id").cast("string").alias("batch_id"))
             .agg(F.count(F.lit(1)).alias("rows_written")).withColumn("entity", F.lit(e.name)) for e in ENTITIES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select("batch_id", "entity", "rows_written")


def reject_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse_for(spark, folder)
    return wh.reject_log().select("source_table", "source_file", "file_row", "raw_row_data", "failure_reason",
                                  "created_at", F.col("_batch_id").alias("batch_id"))


def rule_audit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The audit rows that the pipeline added for each batch."""
    return warehouse_for(spark, folder).audit_log().select(
        F.col("_batch_id").alias("batch_id"), "table_name", "column_name", "rule_type", "status", "failed_records_count")


def landed_video_log(spark: SparkSession, folder: str) -> DataFrame:
    """Land every batch of raw video rows, then land the second batch again; the raw log."""
    wh = Warehouse(spark, fresh_dir(spark, "bronze-videos"), folder)
    for b in wh.batches:
        wh.land_entity(VIDEOS, b)
    if len(wh.batches) > 1:
        wh.land_entity(VIDEOS, wh.batches[1])
    return wh.bronze(VIDEOS).select(*VIDEOS.raw_columns, "_loaded_at", "_source_file", "_batch_id", "_row_seq")


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per commenting author channel: current comments and distinct videos commented on.

    Distinct videos are counted in two aggregation levels (author and video, then
    author), both combined map-side, so a prolific author never gathers in one task.
    """
    state = comment_state(spark, folder).where(F.col("author_channel_id").isNotNull())
    per_video = state.groupBy("author_channel_id", "video_id").agg(F.count(F.lit(1)).alias("n"))
    return per_video.groupBy("author_channel_id").agg(
        F.sum("n").cast("bigint").alias("comments"), F.count(F.lit(1)).cast("bigint").alias("videos"))
