"""What each batch changed in the gold tables, for databases that follow the warehouse.

The states of a table are its rows as batches left them. A dimension is a log, so only rows that a batch wrote can have
changed. A mart is written whole after each batch, so a row that is missing from the next one was deleted.
Every table's changes of all batches come from one pass over its states.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.operators.merge import CHANNEL_DIM_COLUMNS, VALID_TO_END, VERSION_SCHEMA, VIDEO_ATTRIBUTES, unknown_channel, unknown_video
from tributary.plans.entities import VIDEOS
from tributary.plans.warehouse import MARTS, Warehouse
from tributary.plans.warehouse_queries import warehouse_for
from tributary.session import fresh_dir
from tributary.sources.feeds import calendar_frame

#: Keys without a meaning of their own and times of writing: a row that differs in nothing else has not changed.
NOT_COMPARED = {"channel_sk", "video_sk", "fact_key", "_created_at", "_updated_at", "updated_at"}
CHANGE_COLUMNS = ("_batch_id", "row_key", "change", "changed_columns")


def row_changes(states: DataFrame, calendar: DataFrame, key: Sequence[str], whole: bool) -> DataFrame:
    """Inserts, updates and deletes between the states of a table, with each row's new values.

    ``states`` holds ``_batch_id`` and at most one row for each ``key`` and batch; ``whole`` says that a batch's state holds all rows. The
    row key joins the key's values with '|'. NULL equals NULL. A deleted row keeps the values it had.
    """
    columns = [c for c in states.columns if c != "_batch_id"]
    compared = sorted(set(columns) - NOT_COMPARED - set(key))
    order = calendar.select(F.col("batch_id").alias("_batch_id"), "batch_seq")
    of_row = Window.partitionBy(*key).orderBy("batch_seq")
    rows = states.join(order, "_batch_id").withColumns({
        "_old": F.lag(F.struct("batch_seq", *compared)).over(of_row), "_next": F.lead("batch_seq").over(of_row)})
    known = F.col("_old").isNotNull() & ((F.col("_old.batch_seq") == F.col("batch_seq") - 1) if whole else F.lit(True))
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in compared]))
    none = F.array().cast("array<string>")
    row_key = F.concat_ws("|", *[F.col(c).cast("string") for c in key])
    written = rows.select("_batch_id", row_key.alias("row_key"), F.when(known, "update").otherwise("insert").alias("change"),
                          F.when(known, differing).otherwise(none).alias("changed_columns"), *columns)
    changes = written.where("change = 'insert' or size(changed_columns) > 0")
    if whole:
        gone = rows.where(F.coalesce(F.col("_next") > F.col("batch_seq") + 1, F.lit(True))).withColumn("batch_seq", F.col("batch_seq") + 1)
        gone = gone.drop("_batch_id").join(order, "batch_seq")
        changes = changes.unionByName(gone.select("_batch_id", row_key.alias("row_key"), F.lit("delete").alias("change"), none.alias("changed_columns"), *columns))
    return changes


def channel_states(wh: Warehouse) -> DataFrame:
    """Channel versions as the batch that opened them left them, and as the one that closed them did."""
    first = wh.batches[0]
    opened = wh.log(VERSION_SCHEMA, "gold", "channel_versions").unionByName(
        unknown_channel(wh.spark, first.processed_at).withColumn("_batch_id", F.lit(first.batch_id)))
    following = Window.partitionBy("channel_id").orderBy("version")
    rows = opened.withColumns({"_end": F.lead("effective_start").over(following), "_closed_in": F.lead("_batch_id").over(following)})
    # A version that the same batch opened and closed was never seen open.
    fresh = rows.where("_closed_in is null or _closed_in <> _batch_id").withColumns({
        "effective_end": F.lit(VALID_TO_END).cast("timestamp_ntz"), "is_current": F.lit(True), "_updated_at": F.col("_created_at")})
    closed = rows.where("_closed_in is not null").withColumns({
        "_batch_id": F.col("_closed_in"), "effective_end": F.col("_end"), "is_current": F.lit(False), "_updated_at": F.col("_end")})
    return fresh.unionByName(closed).select("_batch_id", *CHANNEL_DIM_COLUMNS)


def video_states(wh: Warehouse) -> DataFrame:
    """Members of the video dimension as each batch that brought them left them."""
    first = wh.batches[0]
    rows = wh.accepted(VIDEOS).select("_batch_id", "video_id", *VIDEO_ATTRIBUTES, F.col("_cleansed_at").alias("_updated_at"))
    unknown = unknown_video(wh.spark, first.processed_at)
    # A real video of that id takes the unknown member's place at once if it comes with the first batch.
    taken = rows.where(F.col("_batch_id") == first.batch_id).select("video_id")
    default = unknown.select(F.lit(first.batch_id).alias("_batch_id"), "video_id", *VIDEO_ATTRIBUTES, F.col("_created_at").alias("_updated_at"))
    rows = rows.unionByName(default.join(taken, "video_id", "left_anti"))
    return rows.join(wh.video_keys().select("video_id", "video_sk", "_created_at"), "video_id")


def gold_changes(wh: Warehouse) -> dict[str, DataFrame]:
    """For each gold table its changes by batch: ``CHANGE_COLUMNS`` and the table's own columns with their new values.

    Applied in batch order to empty tables, they give the tables after the last batch.
    """
    calendar = calendar_frame(wh.spark, wh.batches)
    facts = wh.facts()
    added = facts.select("_batch_id", F.col("video_id").alias("row_key"), F.lit("insert").alias("change"),
                         F.array().cast("array<string>").alias("changed_columns"), *[c for c in facts.columns if c != "_batch_id"])
    return {"dim_channels": row_changes(channel_states(wh), calendar, ["channel_id", "version"], whole=False),
            "dim_videos": row_changes(video_states(wh), calendar, ["video_id"], whole=False), "fact_video_stats": added,
            **{name: row_changes(wh.mart_history(name), calendar, wh.mart_history(name).columns[:1], whole=True) for name in MARTS}}


def write_changes(wh: Warehouse, target: str) -> DataFrame:
    """Write each table's changes to ``target/<table>``, one partition a batch; returns which rows changed, without their values."""
    parts = []
    for name, changes in gold_changes(wh).items():
        changes.write.partitionBy("_batch_id").parquet(f"{target}/{name}")
        rows = wh.spark.read.schema(changes.schema).parquet(f"{target}/{name}").select(*CHANGE_COLUMNS)
        parts.append(rows.withColumn("table_name", F.lit(name)))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.select(F.col("_batch_id").alias("batch_id"), "table_name", "row_key", "change", "changed_columns")


def changed_gold_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, the rows of the gold tables that it added, changed or removed."""
    return write_changes(warehouse_for(spark, folder), fresh_dir(spark, "gold-changes"))
