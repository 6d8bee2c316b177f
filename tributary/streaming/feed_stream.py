"""The feeds as a stream: rows arrive as files, batch after batch, and each is processed exactly once.

A file stream reads the rows of every batch that has arrived since it last ran, and a
``foreachBatch`` sink works on them. Progress lives in the stream's checkpoint. The work on a batch overwrites
only that batch's partitions, so a stream stopped at any point and started again ends with the
same tables: no batch is skipped or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.merge import current_rows
from tributary.operators.quality import REASON_COLUMN
from tributary.operators.select import append_rows
from tributary.plans.entities import COMMENTS, ENTITIES, VIDEOS, Entity, conform, flag_rows, silver_schema
from tributary.plans.feed_queries import ORDER_IN_BATCH
from tributary.plans.gold import comment_counts
from tributary.plans.warehouse import Warehouse
from tributary.plans.warehouse_queries import judged_counts
from tributary.session import fresh_dir
from tributary.sources.feeds import ROW_ID, Batch, TableFeeds, batch_calendar, calendar_frame, read_table

Handler = Callable[[Batch, DataFrame], None]


class ArrivedFeeds(TableFeeds):
    """Feeds whose rows have just arrived in one table, told apart by column ``feed``."""

    def __init__(self, arrived: DataFrame):
        super().__init__(arrived.sparkSession, "")
        self.arrived = arrived

    def rows(self, feed: str, table: str, columns: Sequence[str], batch_id: str) -> DataFrame:
        return self.arrived.where((F.col("feed") == feed) & (F.col("batch_id") == batch_id)).select(*columns, "source_file", "file_row")


def arrivals(spark: SparkSession, folder: str, entities: Sequence[Entity], batches: Sequence[Batch], place: str) -> Iterator[Batch]:
    """Let the feed rows of one batch after another arrive as files in ``place``."""
    rows = append_rows([read_table(spark, folder, e.feed_table).withColumn("feed", F.lit(e.name)) for e in entities])
    for b in batches:
        rows.where(F.col("batch_id") == b.batch_id).write.mode("overwrite").parquet(f"{place}/arrival={b.seq:08d}")
        yield b


def process_arrived(spark: SparkSession, place: str, checkpoint: str, calendar: Sequence[Batch], handle: Handler) -> None:
    """Run the stream until it has seen every row that has arrived; batches are handled in calendar order."""
    by_id = {b.batch_id: b for b in calendar}
    schema = spark.read.parquet(place).schema

    def on_rows(rows: DataFrame, _epoch: int) -> None:
        found = [r["batch_id"] for r in rows.select("batch_id").distinct().collect()]
        for b in sorted((by_id[i] for i in found if i in by_id), key=lambda x: x.seq):
            handle(b, rows.where(F.col("batch_id") == b.batch_id))

    stream = spark.readStream.schema(schema).parquet(place)
    stream.writeStream.foreachBatch(on_rows).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def follow(spark: SparkSession, folder: str, entities: Sequence[Entity], batches: Sequence[Batch], handle: Handler) -> None:
    """Start the stream anew for each batch that arrives, as a scheduled job does; it goes on where it stopped."""
    base = fresh_dir(spark, "stream")
    for _ in arrivals(spark, folder, entities, batches, f"{base}/rows"):
        process_arrived(spark, f"{base}/rows", f"{base}/checkpoint", batches, handle)


def flagged_arrivals(rows: DataFrame, entity: Entity) -> DataFrame:
    return flag_rows(rows.withColumn(ROW_ID, F.monotonically_increasing_id()), entity, "batch_id", ORDER_IN_BATCH, ROW_ID)


def streamed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze and silver per arriving batch; final raw, valid and rejected counts per batch and entity."""
    batches = batch_calendar(spark, folder)
    root = fresh_dir(spark, "stream-warehouse")

    def handle(b: Batch, rows: DataFrame) -> None:
        wh = Warehouse(spark, root, ArrivedFeeds(rows), batches)
        for step in ("bronze", "silver"):
            wh.run_step(b, step)

    follow(spark, folder, ENTITIES, batches, handle)
    return judged_counts(Warehouse(spark, root, folder, batches))


def streamed_comment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current comments per video, from the accepted comments of every arriving batch."""
    accepted = fresh_dir(spark, "stream-comments")

    def handle(b: Batch, rows: DataFrame) -> None:
        valid = flagged_arrivals(rows, COMMENTS).where(F.col(REASON_COLUMN) == "")
        conform(valid, COMMENTS, F.lit(b.processed_at), F.lit(b.batch_id)).write.mode("overwrite").parquet(f"{accepted}/arrival={b.seq:08d}")

    follow(spark, folder, [COMMENTS], batch_calendar(spark, folder), handle)
    log = spark.read.schema(silver_schema(COMMENTS)).parquet(accepted).select("comment_id", "video_id", "_cleansed_at", "_batch_id")
    return comment_counts(current_rows(log, "comment_id", ["_cleansed_at", "_batch_id"]))


def streamed_reject_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, rejected rows and reject rate of each arriving video batch."""
    monitor, batches = fresh_dir(spark, "stream-rejects"), batch_calendar(spark, folder)

    def handle(b: Batch, rows: DataFrame) -> None:
        stats = flagged_arrivals(rows, VIDEOS).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(REASON_COLUMN) != "").alias("rejected"))
        stats.select(F.lit(b.batch_id).alias("batch_id"), "rows", "rejected").write.mode("overwrite").parquet(f"{monitor}/arrival={b.seq:08d}")

    follow(spark, folder, [VIDEOS], batches, handle)
    found = spark.read.schema("batch_id string, rows bigint, rejected bigint").parquet(monitor)
    found = calendar_frame(spark, batches).select("batch_id").join(found, "batch_id", "left").na.fill(0)
    return found.select("batch_id", "rows", "rejected", F.try_divide("rejected", "rows").cast("double").alias("reject_rate"))
