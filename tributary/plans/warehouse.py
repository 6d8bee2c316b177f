"""The batch pipeline: land (bronze), validate and merge (silver), publish (gold).

Every table is a log of partitions, one for each batch, and a batch writes only its own. Readers
work out what the log adds up to. Below a warehouse root and its current generation lie:

* ``bronze/<entity>``: the raw log, every value as text, with lineage;
  ``landing_copy/<entity>``: a CSV copy of each landed batch.
* ``silver/<entity>``: the accepted rows of each batch. The current state is the latest row of each key;
  ``silver_base/<entity>`` holds the whole state after every ``compact_every``-th batch, so that
  readers start there and not at the first batch.
  ``silver_replaced/comments``: author and video of the current comments that each batch replaced, so that comments per
  video are counted without looking for the latest row of each.
  ``silver_batch/<entity>/batch=<B>`` and ``rejected/<entity>/batch=<B>``: accepted and quarantined rows as CSV.
* ``metadata/rejected_records``, ``metadata/dq_rules_run``: the shared reject log
  and rule audit; ``metadata/pipeline_events``: the run ledger, appended one event at a time.
* ``gold/channel_versions``: the versions that each batch opens, which add up to the channel dimension;
  ``gold/video_keys``: the keys of new videos, which with the latest video rows make the video dimension;
  ``gold/fact_video_stats``: snapshot facts, with each video's latest one in ``gold/snapshot_base`` after
  every ``compact_every``-th batch; ``gold/mart_*``: the marts as they stood after each batch, brought up to date from
  ``gold/channel_totals`` and ``gold/category_totals``, the sums behind those of the batch before.

A step of a batch reads what earlier batches wrote and overwrites only the batch's own
partitions, so a failed step can simply be run again, and replaying a batch reproduces exactly the
same tables. Batches are applied in calendar order.

A reset begins a new, empty generation. Readers follow the newest one that ``generations`` names, so
they never see half a reset; files of older generations are left to whoever keeps the store.
"""

from __future__ import annotations

import threading
import traceback
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tributary.functions import strip_trailing_cr
from tributary.functions.text import MAX_TEXT_LENGTH
from tributary.operators import ledger
from tributary.operators.joins import shuffled
from tributary.operators.keys import batch_keys
from tributary.operators.merge import (
    CHANNEL_DIM_COLUMNS,
    VERSION_SCHEMA,
    VIDEO_KEY_SCHEMA,
    current_rows,
    opened_versions,
    unknown_channel,
    unknown_video,
    video_members,
    with_validity,
)
from tributary.operators.quality import REASON_COLUMN
from tributary.plans import gold
from tributary.plans.entities import CHANNELS, COMMENTS, ENTITIES, VIDEOS, Entity, conform, flag_rows, silver_schema
from tributary.session import column_names, small_table, written
from tributary.sources import files
from tributary.sources.csv_feeds import CsvFeeds
from tributary.sources.feeds import Batch, TableFeeds, batch_calendar
from tributary.sources.sinks import CSV_READ_OPTIONS, raw_row_json, write_csv

STEPS = ("bronze", "silver", "gold")
STEPS_AT_ONCE = 9  # of up to three batches
MARTS = tuple(gold.MART_SCHEMAS)

BRONZE_LINEAGE = "_loaded_at timestamp_ntz, _source_file string, _source_path string, _row_seq bigint, _row_id bigint"

EVENT_SCHEMA = ("event_id bigint, run_id string, batch_id string, step string, status string, "
                "event_time timestamp_ntz, records_processed bigint, records_inserted bigint, "
                "records_updated bigint, records_rejected bigint, error_message string, stack_trace string")

REPLACED_SCHEMA = "author_channel_id string, video_id string"

REJECT_LOG_SCHEMA = ("run_id string, source_table string, source_file string, file_row bigint, "
                     "raw_row_data string, failure_reason string, created_at timestamp_ntz")

AUDIT_SCHEMA = ("run_id string, table_name string, column_name string, rule_type string, status string, "
                "failed_records_count bigint")


@dataclass
class StepCounts:
    processed: int = 0
    inserted: int = 0
    updated: int = 0
    rejected: int = 0


def bronze_schema(entity: Entity) -> str:
    return ", ".join([f"{c} string" for c in entity.raw_columns] + [BRONZE_LINEAGE])


def accepted_schema(entity: Entity) -> str:
    """The log behind a current-state table. A row marked deleted stands for a key that was erased."""
    return silver_schema(entity).removesuffix(", _batch_id string") + ", _deleted boolean"


class Warehouse:
    """A warehouse root and the feeds it loads: a folder of feed tables, or ``CsvFeeds`` with a calendar."""

    def __init__(self, spark: SparkSession, root: str, feeds: str | TableFeeds | CsvFeeds, batches: list[Batch] | None = None,
                 clock: Callable[[], datetime] = datetime.now, compact_every: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.feeds = TableFeeds(spark, feeds) if isinstance(feeds, str) else feeds
        self.batches = batches if batches is not None else batch_calendar(spark, self.feeds.folder)
        self.clock = clock
        self.compact_every = compact_every
        self._ledger = threading.Lock()  # appends to one folder must not overlap
        self._turns: dict[str, tuple[Future, list[Future]]] = {}
        self.generation = max(map(int, files.names_in(spark, f"{self.root}/generations")), default=0)

    # ----------------------------------------------------------------- layout
    def path(self, *parts: str) -> str:
        return "/".join([self.root, f"generation={self.generation}", *parts])

    def batch_dir(self, batch_id: str, *parts: str) -> str:
        return self.path(*parts, f"_batch_id={batch_id}")

    def upto(self, b: Batch | None) -> list[Batch]:
        return [x for x in self.batches if b is None or x.seq <= b.seq]

    def before(self, b: Batch) -> list[Batch]:
        return [x for x in self.batches if x.seq < b.seq]

    def last(self) -> Batch:
        return self.batches[-1]

    def reset(self) -> None:
        """Empty all tables at once: begin a new generation and let readers follow it."""
        files.create_empty(self.spark, f"{self.root}/generations/{self.generation + 1:08d}")
        self.generation += 1

    # ------------------------------------------------------------ table reads
    def log(self, schema: str, *parts: str, batches: Iterable[Batch] | None = None) -> DataFrame:
        """The partitions of a table (of ``batches``: only these are read); empty before its first rows."""
        schema += ", _batch_id string"
        if not files.exists(self.spark, self.path(*parts)):
            return small_table(self.spark, [], schema)
        rows = self.spark.read.schema(schema).parquet(self.path(*parts)).select(column_names(schema))
        return rows if batches is None else rows.where(F.col("_batch_id").isin([b.batch_id for b in batches]))

    def bronze(self, entity: Entity, batches: Iterable[Batch] | None = None) -> DataFrame:
        """The raw log of an entity."""
        return self.log(bronze_schema(entity), "bronze", entity.name, batches=batches)

    def accepted(self, entity: Entity, batches: Iterable[Batch] | None = None) -> DataFrame:
        """Accepted, cleansed rows of an entity as each batch brought them."""
        rows = self.log(accepted_schema(entity), "silver", entity.name, batches=batches)
        return rows.where(~F.coalesce("_deleted", F.lit(False))).drop("_deleted")

    def silver(self, entity: Entity, b: Batch | None = None, columns: Sequence[str] | None = None) -> DataFrame:
        """The current-state table after batch ``b`` (default: the last batch); give ``columns`` to read only these."""
        wanted = list(columns) if columns else column_names(silver_schema(entity))
        return self._resolved(entity, self.upto(b), wanted).where(~F.coalesce("_deleted", F.lit(False))).select(wanted)

    def _newest_base(self, batches: list[Batch], *parts: str) -> Batch | None:
        """The last of ``batches`` after which a table was written whole."""
        compacted = [b for b in batches if b.seq % self.compact_every == 0]
        return next((b for b in reversed(compacted) if files.is_written(self.spark, self.batch_dir(b.batch_id, *parts))), None)

    def _resolved(self, entity: Entity, batches: list[Batch], columns: Sequence[str]) -> DataFrame:
        """The latest row of each key over ``batches``, deleted ones included."""
        order = ["_cleansed_at", "_batch_id"]
        needed = list(dict.fromkeys([entity.key, *columns, *order, "_deleted"]))
        base = self._newest_base(batches, "silver_base", entity.name)
        rows = self.log(accepted_schema(entity), "silver", entity.name, batches=[b for b in batches if base is None or b.seq > base.seq]).select(needed)
        if base is not None:
            whole = self.log(accepted_schema(entity) + ", _row_batch string", "silver_base", entity.name, batches=[base])
            rows = rows.unionByName(whole.drop("_batch_id").withColumnRenamed("_row_batch", "_batch_id").select(needed))
        return current_rows(rows, entity.key, order)

    def compact(self, entity: Entity, b: Batch) -> None:
        """Write the whole state after ``b``, for readers to start from."""
        columns = column_names(silver_schema(entity))
        # The batch's own base must not be read while it is replaced.
        earlier = [x for x in self.upto(b) if x.seq < b.seq]
        new = self.log(accepted_schema(entity), "silver", entity.name, batches=[b])
        rows = new if not earlier else self._resolved(entity, earlier, columns).join(shuffled(new.select(entity.key)), entity.key, "left_anti").unionByName(new)
        rows.withColumnRenamed("_batch_id", "_row_batch").write.mode("overwrite").parquet(self.batch_dir(b.batch_id, "silver_base", entity.name))

    def note_replaced(self, b: Batch) -> int:
        """Write down which current comments batch ``b`` replaced; their number."""
        key, columns = COMMENTS.key, column_names(REPLACED_SCHEMA)
        batch = self.log(accepted_schema(COMMENTS), "silver", COMMENTS.name, batches=[b])
        # Ids that differ only behind the cut are one comment, of which a single row counts.
        cut = batch.where((F.length(key) >= MAX_TEXT_LENGTH) & ~F.coalesce("_deleted", F.lit(False))).select(key, *columns)
        rows = cut.select(columns).exceptAll(current_rows(cut, key, columns).select(columns))
        if self.before(b):
            # The semi join passes below the aggregate, which then works on the batch's comments only.
            old = self._resolved(COMMENTS, self.before(b), columns).join(shuffled(batch.select(key)), key, "left_semi")
            rows = old.where(~F.coalesce("_deleted", F.lit(False))).select(columns).unionByName(rows)
        rows.write.mode("overwrite").parquet(self.batch_dir(b.batch_id, "silver_replaced", COMMENTS.name))
        return self.log(REPLACED_SCHEMA, "silver_replaced", COMMENTS.name, batches=[b]).count()

    def comment_counts(self, b: Batch) -> DataFrame:
        """Current comments per video id after batch ``b``: all accepted ones less those that were replaced."""
        for x in self.upto(b):
            if not files.is_written(self.spark, self.batch_dir(x.batch_id, "silver_replaced", COMMENTS.name)):
                self.note_replaced(x)
        added = self.accepted(COMMENTS, self.upto(b)).select("video_id", F.lit(1).alias("n"))
        replaced = self.log(REPLACED_SCHEMA, "silver_replaced", COMMENTS.name, batches=self.upto(b)).select("video_id", F.lit(-1).alias("n"))
        return added.unionByName(replaced).groupBy("video_id").agg(F.sum("n").alias("comments_count"))

    def channel_versions(self, batches: Iterable[Batch] | None = None) -> DataFrame:
        """Opened channel versions, the unknown channel's first one included."""
        opened = self.log(VERSION_SCHEMA, "gold", "channel_versions", batches=batches)
        return opened.drop("_batch_id").unionByName(unknown_channel(self.spark, self.batches[0].processed_at))

    def dim_channels(self, b: Batch | None = None) -> DataFrame:
        """The Type 2 channel dimension after batch ``b`` (default: the last batch)."""
        return with_validity(self.channel_versions(self.upto(b))).select(*CHANNEL_DIM_COLUMNS)

    def video_keys(self, batches: Iterable[Batch] | None = None) -> DataFrame:
        """Surrogate keys of all videos, the unknown one included."""
        keys = self.log(VIDEO_KEY_SCHEMA, "gold", "video_keys", batches=batches).drop("_batch_id")
        return keys.unionByName(unknown_video(self.spark, self.batches[0].processed_at).select(keys.columns))

    def dim_videos(self, b: Batch | None = None) -> DataFrame:
        """The Type 1 video dimension after batch ``b`` (default: the last batch)."""
        keys = self.log(VIDEO_KEY_SCHEMA, "gold", "video_keys", batches=self.upto(b))
        latest = self.silver(VIDEOS, b, ["video_id", "title", "description", "category_id", "is_live_content", "channel_id", "_cleansed_at"])
        return video_members(keys, unknown_video(self.spark, self.batches[0].processed_at), latest)

    def facts(self, upto: Batch | None = None) -> DataFrame:
        """Snapshot facts of all batches up to and including ``upto``."""
        return self.log(gold.FACT_SCHEMA, "gold", "fact_video_stats", batches=self.upto(upto))

    def snapshots(self, b: Batch | None = None) -> DataFrame:
        """Each video's latest snapshot fact after batch ``b`` (default: the last batch)."""
        return gold.latest_snapshots(self._snapshot_candidates(self.upto(b)))

    def _snapshot_candidates(self, batches: list[Batch]) -> DataFrame:
        """Facts among which the latest of every video are: those of the newest base and of the batches after it."""
        base = self._newest_base(batches, "gold", "snapshot_base")
        rows = self.log(gold.FACT_SCHEMA, "gold", "fact_video_stats", batches=[b for b in batches if base is None or b.seq > base.seq])
        if base is None:
            return rows
        whole = self.log(gold.FACT_SCHEMA + ", _row_batch string", "gold", "snapshot_base", batches=[base])
        return rows.unionByName(whole.drop("_batch_id").withColumnRenamed("_row_batch", "_batch_id"))

    def compact_snapshots(self, b: Batch) -> None:
        """Write the latest facts after ``b``, if a base is due then; the bases before it must be right."""
        if b.seq % self.compact_every == 0:
            # The batch's own base must not be read while it is replaced.
            new = self.log(gold.FACT_SCHEMA, "gold", "fact_video_stats", batches=[b])
            latest = gold.latest_snapshots(self._snapshot_candidates(self.before(b)).unionByName(new))
            latest.withColumnRenamed("_batch_id", "_row_batch").write.mode("overwrite").parquet(self.batch_dir(b.batch_id, "gold", "snapshot_base"))

    def mart_history(self, name: str) -> DataFrame:
        """A mart as it stood after each batch, named in ``_batch_id``."""
        return self.log(gold.MART_SCHEMAS[name], "gold", name)

    def mart(self, name: str, b: Batch | None = None) -> DataFrame:
        return self.log(gold.MART_SCHEMAS[name], "gold", name, batches=[b or self.last()]).drop("_batch_id")

    def tables(self) -> dict[str, DataFrame]:
        """Each table as users see it: the raw logs and facts whole, state after the last batch."""
        return {
            **{f"bronze.{e.name}": self.bronze(e) for e in ENTITIES},
            **{f"silver.{e.name}": self.silver(e) for e in ENTITIES},
            "gold.dim_channels": self.dim_channels(), "gold.dim_videos": self.dim_videos(),
            "gold.fact_video_stats": self.facts(), **{f"gold.{m}": self.mart(m) for m in MARTS},
        }

    def metadata_tables(self) -> dict[str, DataFrame]:
        """The tables on the pipeline's own runs."""
        return {"metadata.pipeline_runs": ledger.run_ledger(self.events()), "metadata.dq_rules_run": self.audit_log(),
                "metadata.rejected_records": self.reject_log(), "metadata.error_logs": ledger.error_log(self.events())}

    def csv_folders(self, kind: str, entity: str) -> DataFrame:
        """Every per-batch CSV folder of a kind, read back as text; empty if there is none."""
        e = next(e for e in ENTITIES if e.name == entity)
        if kind == "rejected":
            names = [*e.raw_columns, "_loaded_at", "_source_file", "_batch_id", REASON_COLUMN]
        else:
            names = column_names(silver_schema(e))
        schema = ", ".join(f"`{c}` string" for c in [*names, "batch"])
        if not files.exists(self.spark, self.path(kind, entity)):
            return small_table(self.spark, [], schema).drop("batch")
        return self.spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(self.path(kind, entity)).drop("batch")

    def reject_log(self) -> DataFrame:
        return self.log(REJECT_LOG_SCHEMA + ", entity string", "metadata", "rejected_records")

    def audit_log(self) -> DataFrame:
        return self.log(AUDIT_SCHEMA, "metadata", "dq_rules_run")

    def events(self) -> DataFrame:
        """The run ledger's events (empty before the first run)."""
        place = self.path("metadata", "pipeline_events")
        known = files.exists(self.spark, place)
        return self.spark.read.schema(EVENT_SCHEMA).parquet(place) if known else small_table(self.spark, [], EVENT_SCHEMA)

    # ----------------------------------------------------------------- ledger
    def _log(self, run_id: str, b: Batch, step: str, status: str, counts: StepCounts | None = None,
             error: str | None = None, trace: str | None = None) -> None:
        c = counts
        row = (uuid.uuid4().int >> 65, run_id, b.batch_id, step, status, self.clock(),
               c.processed if c else None, c.inserted if c else None, c.updated if c else None,
               c.rejected if c else None, error, trace)
        with self._ledger:
            (small_table(self.spark, [row], EVENT_SCHEMA).coalesce(1)
             .write.mode("append").parquet(self.path("metadata", "pipeline_events")))

    def done_steps(self) -> set[tuple[str, str]]:
        """(batch_id, step) pairs the ledger records as finished successfully."""
        rows = (self.events().where(F.col("status") == "success")
                .select("batch_id", "step").distinct().collect())
        return {(r["batch_id"], r["step"]) for r in rows}

    def pending(self, done: set[tuple[str, str]] | None = None) -> list[tuple[Batch, str]]:
        """Steps still to run, in order: the first unfinished step and everything after it."""
        done = self.done_steps() if done is None else done
        out: list[tuple[Batch, str]] = []
        for b in self.batches:
            for step in STEPS:
                if out or (b.batch_id, step) not in done:
                    out.append((b, step))
        return out

    # ------------------------------------------------------------------ steps
    def run_step(self, b: Batch, step: str) -> StepCounts:
        """Run one step of one batch under a new run id, recording it in the ledger."""
        run_id = f"{step}-{b.batch_id}-{uuid.uuid4().hex[:10]}"
        self._log(run_id, b, step, "running")
        try:
            counts = {"bronze": self.land_batch, "silver": self.validate_batch,
                      "gold": self.publish_batch}[step](b, run_id)
        except Exception as exc:
            self._log(run_id, b, step, "failed", error=str(exc), trace=traceback.format_exc())
            raise
        self._log(run_id, b, step, "success", counts)
        return counts

    def run_steps(self, steps: Iterable[tuple[Batch, str]]) -> None:
        """Run steps given in order; later batches are landed and validated while earlier ones are published.

        A step waits for its batch's step before it and for the same step of the batch before; facts are loaded while the marts
        of the batch before are still updated. It reads no partition of a later batch, so the tables come out as if one
        step ran at a time. What needs a failed step does not begin, or fails too.
        """
        ended: list[Future] = []
        latest: dict[str, Future] = {}

        def when_ready(needed: list[Future], same: list[Future], loaded: Future, b: Batch, step: str) -> None:
            try:
                for earlier in needed:
                    earlier.result()
                if step == "gold":
                    self._turns[b.batch_id] = loaded, same
                self.run_step(b, step)
            except BaseException as error:
                self._turns.pop(b.batch_id, None)
                if not loaded.done():
                    loaded.set_exception(error)
                raise
            if not loaded.done():
                loaded.set_result(None)

        with ThreadPoolExecutor(STEPS_AT_ONCE) as pool:
            for b, step in steps:
                before, same, batch = f"before {step}", f"step {step}", f"batch {b.batch_id}"
                loaded: Future = Future()  # done once the same step of the next batch may begin
                ended.append(pool.submit(when_ready, [latest[k] for k in (before, batch) if k in latest],
                                         [latest[same]] if same in latest else [], loaded, b, step))
                latest.update({before: loaded, same: ended[-1], batch: ended[-1]})
        for step in ended:
            step.result()

    def run(self, batches: Iterable[Batch] | None = None, steps: Iterable[str] = STEPS, reset: bool = False) -> None:
        """Run the given steps for the given batches in order, regardless of the ledger.

        ``reset`` empties the warehouse first, unless the first of the batches is an incremental one.
        """
        chosen = list(batches) if batches is not None else self.batches
        if reset and chosen and chosen[0].batch_type == "initial":
            self.reset()
        steps = list(steps)
        self.run_steps((b, step) for b in chosen for step in steps)

    def resume(self) -> list[tuple[Batch, str]]:
        """Run every pending step in order; finished batches are left untouched."""
        todo = self.pending()
        self.run_steps(todo)
        return todo

    # ----------------------------------------------------------------- bronze
    def land_batch(self, b: Batch, run_id: str) -> StepCounts:
        """Land each feed's rows of batch ``b`` into the raw log, replacing an earlier landing."""
        total = sum(self._parallel([lambda e=e: self.land_entity(e, b) for e in ENTITIES]))
        return StepCounts(processed=total, inserted=total)

    def _parallel(self, tasks: list[Callable[[], object]]) -> list:
        """Run independent units of work as concurrent Spark jobs; results in task order.

        Each entity's work is a chain of small jobs; submitting the entities from
        separate threads lets the scheduler overlap them instead of idling cores.
        """
        if len(tasks) <= 1:
            return [t() for t in tasks]
        with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
            futures = [pool.submit(t) for t in tasks]
            return [f.result() for f in futures]

    def land_entity(self, e: Entity, b: Batch) -> int:
        """Land one feed's rows of batch ``b`` (raw text plus lineage) and keep a CSV copy."""
        # A batch often lies in one piece of a feed file, which is read by one task. Dealt out here, it is written,
        # validated and copied by all.
        feed = self.feeds.rows(e.name, e.feed_table, e.raw_columns, b.batch_id).repartition("source_file", "file_row")
        landed = feed.select(
            *[F.col(c) if isinstance(self.feeds, TableFeeds) else strip_trailing_cr(F.col(c)).alias(c) for c in e.raw_columns],
            F.lit(b.processed_at).cast("timestamp_ntz").alias("_loaded_at"),
            F.substring_index("source_file", "/", -1).alias("_source_file"),
            F.col("source_file").alias("_source_path"),
            F.col("file_row").alias("_row_seq"),
            F.monotonically_increasing_id().alias("_row_id"))
        target = self.batch_dir(b.batch_id, "bronze", e.name)
        seen = Observation(f"landed_{e.name}_{uuid.uuid4().hex[:8]}")
        landed.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(target)
        self.copy_landed(e, b)
        return int(seen.get["n"])

    def copy_landed(self, e: Entity, b: Batch) -> None:
        landed = self.bronze(e, [b]).drop("_batch_id", "_row_id", "_source_path")
        write_csv(landed, self.batch_dir(b.batch_id, "landing_copy", e.name))

    # ----------------------------------------------------------------- silver
    def validate_batch(self, b: Batch, run_id: str) -> StepCounts:
        """Validate, quarantine and cleanse each entity's rows of batch ``b``, and add them to the state."""
        results = self._parallel([lambda e=e: self._validate_entity(e, b, run_id) for e in ENTITIES])
        totals = StepCounts()
        audit_rows = []
        for counts, rows in results:
            totals.processed += counts.processed
            totals.inserted += counts.inserted
            totals.updated += counts.updated
            totals.rejected += counts.rejected
            audit_rows.extend(rows)
        (small_table(self.spark, audit_rows, AUDIT_SCHEMA).coalesce(1).write.mode("overwrite")
         .parquet(self.batch_dir(b.batch_id, "metadata", "dq_rules_run")))
        return totals

    def _validate_entity(self, e: Entity, b: Batch, run_id: str) -> tuple[StepCounts, list]:
        raw = self.bronze(e, [b])
        flagged = flag_rows(raw, e, "_batch_id", ["_source_path", "_row_seq"], "_row_id")
        # Helper columns stay out of what is kept.
        flagged = flagged.select(*raw.columns, *e.parsed(), *{a.flag: None for a in e.audits}, REASON_COLUMN).persist(StorageLevel.MEMORY_AND_DISK)
        stats = flagged.agg(
            F.count(F.lit(1)).alias("raw"),
            F.count_if(F.col(REASON_COLUMN) == "").alias("valid"),
            *[F.count_if(F.col(a.flag)).alias(f"_a{i}") for i, a in enumerate(e.audits)]).collect()[0]
        n_raw, n_valid = int(stats["raw"]), int(stats["valid"])
        n_rejected = n_raw - n_valid
        audit_rows = []
        for i, a in enumerate(e.audits):
            n = int(stats[f"_a{i}"])
            audit_rows.append((run_id, a.table_name, a.column_name, a.rule_type, "failed" if n > 0 else "passed", n))
        csv_folder = self.path("rejected", e.name, f"batch={b.batch_id}")
        # A corrected batch that has no rejects any more replaces those of its earlier load.
        if n_rejected or files.exists(self.spark, csv_folder):
            rejected = flagged.where(F.col(REASON_COLUMN) != "")
            log_cols = [*e.raw_columns, "_loaded_at", "_source_file", "_batch_id"]
            write_csv(rejected.select(*log_cols, REASON_COLUMN), csv_folder)
            (rejected.select(
                F.lit(run_id).alias("run_id"), F.lit(e.silver_table).alias("source_table"),
                F.col("_source_path").alias("source_file"), F.col("_row_seq").alias("file_row"),
                raw_row_json(log_cols).alias("raw_row_data"),
                F.col(REASON_COLUMN).alias("failure_reason"),
                F.col("_loaded_at").alias("created_at"))
             .write.mode("overwrite").parquet(f"{self.batch_dir(b.batch_id, 'metadata', 'rejected_records')}/entity={e.name}"))
        rows = conform(flagged.where(F.col(REASON_COLUMN) == ""), e, F.lit(b.processed_at), F.lit(b.batch_id))
        (rows.drop("_batch_id").withColumn("_deleted", F.lit(False)).write.mode("overwrite")
         .parquet(self.batch_dir(b.batch_id, "silver", e.name)))
        flagged.unpersist()
        self.copy_accepted(e, b)
        if e is COMMENTS:
            updated = self.note_replaced(b)
        else:
            known = self.accepted(e, self.before(b)).select(e.key)
            updated = self.accepted(e, [b]).select(e.key).join(shuffled(known), e.key, "left_semi").count() if b.seq > 1 else 0
        if b.seq % self.compact_every == 0:
            self.compact(e, b)
        return StepCounts(processed=n_raw, inserted=n_valid - updated, updated=updated, rejected=n_rejected), audit_rows

    def copy_accepted(self, e: Entity, b: Batch) -> None:
        write_csv(self.accepted(e, [b]), self.path("silver_batch", e.name, f"batch={b.batch_id}"))

    # ------------------------------------------------------------------- gold
    def publish_batch(self, b: Batch, run_id: str) -> StepCounts:
        """Version channels, give new videos their keys, load B's facts and update the marts."""

        def version_channels() -> None:
            opened = opened_versions(self.channel_versions(self.before(b)), self.accepted(CHANNELS, [b]), b.processed_at)
            keyed = batch_keys(opened, "channel_id", b.seq, "channel_sk")
            keyed.write.mode("overwrite").parquet(self.batch_dir(b.batch_id, "gold", "channel_versions"))

        def add_videos() -> None:
            new = self.accepted(VIDEOS, [b]).select("video_id").join(shuffled(self.video_keys(self.before(b)).select("video_id")), "video_id", "left_anti")
            keyed = batch_keys(new, "video_id", b.seq, "video_sk").withColumn("_created_at", F.lit(b.processed_at).cast("timestamp_ntz"))
            keyed.write.mode("overwrite").parquet(self.batch_dir(b.batch_id, "gold", "video_keys"))

        self._parallel([version_channels, add_videos])
        n_facts = self.load_facts(b)
        loaded, earlier = self._turns.pop(b.batch_id, (Future(), []))
        loaded.set_result(None)
        for step in earlier:
            step.result()
        self.update_marts(b)
        return StepCounts(processed=n_facts, inserted=n_facts)

    def load_facts(self, b: Batch) -> int:
        """Compute batch ``b``'s snapshot facts and replace that batch's fact partition."""
        facts = gold.fact_rows(self.accepted(VIDEOS, [b]), self.video_keys(self.upto(b)), self.dim_channels(b),
                               self.comment_counts(b), b.batch_id, b.seq)
        seen = Observation(f"facts_{uuid.uuid4().hex[:8]}")
        facts.drop("_batch_id").observe(seen, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(
            self.batch_dir(b.batch_id, "gold", "fact_video_stats"))
        self.compact_snapshots(b)
        return int(seen.get["n"])

    def current_videos(self, b: Batch | None = None) -> DataFrame:
        """Current title, category and length of every video."""
        return self.silver(VIDEOS, b, ["video_id", "title", "category_id", "length"])

    def refresh_marts(self, b: Batch) -> None:
        """Discard and recompute the three marts, and the totals behind them, over the latest snapshots after ``b``."""
        latest = self.snapshots(b).select(*gold.COUNTED_COLUMNS)
        rows = written(gold.category_rows(latest, self.current_videos(b)).withColumn("_sign", F.lit(1)), "counted-snapshots")
        self._write_marts(b, gold.added_up(gold.channel_parts(rows), "channel_sk"),
                          gold.added_up(gold.category_parts(rows), "category_id").join(gold.best_videos(rows), "category_id"))

    def changed_snapshots(self, b: Batch) -> DataFrame:
        """What batch ``b`` changes among the latest snapshots and the attributes that the marts take from videos.

        Each of its videos has the row that counted before, with ``_sign`` -1, and the one that counts now, with 1.
        """
        earlier = self.before(b)
        facts = self.log(gold.FACT_SCHEMA, "gold", "fact_video_stats", batches=[b]).select(*gold.COUNTED_COLUMNS)
        # A semi join on the key passes below the aggregates, so that these work on rows of the batch's videos only.
        touched = shuffled(facts.select("video_id"))
        candidates = self._snapshot_candidates(earlier).select(*gold.COUNTED_COLUMNS)
        old = written(gold.latest_snapshots(candidates.join(touched, "video_id", "left_semi")), "earlier-snapshots")
        # No title is ever taken from the rows that counted before.
        known = self.silver(VIDEOS, earlier[-1], ["video_id", "category_id", "length"]).join(touched, "video_id", "left_semi")
        before = gold.category_rows(old, known).withColumns({"title": F.lit(None).cast("string"), "_sign": F.lit(-1)})
        now = gold.category_rows(gold.latest_snapshots(old.unionByName(facts)), self.accepted(VIDEOS, [b]).select("video_id", "title", "category_id", "length"))
        return written(before.unionByName(now.withColumn("_sign", F.lit(1))), "changed-snapshots")

    def update_marts(self, b: Batch) -> None:
        """Bring the marts up to date with batch ``b`` from the totals before it; the result equals ``refresh_marts``."""
        earlier = self.before(b)[-1:]
        totals = self.log(gold.CHANNEL_TOTALS_SCHEMA, "gold", "channel_totals", batches=earlier).drop("_batch_id")
        if not earlier or totals.isEmpty():
            return self.refresh_marts(b)
        categories = self.log(gold.CATEGORY_TOTALS_SCHEMA, "gold", "category_totals", batches=earlier).drop("_batch_id")
        changed = self.changed_snapshots(b)
        self._write_marts(b, gold.added_up(totals.unionByName(gold.channel_parts(changed)), "channel_sk"),
                          gold.added_up(categories.drop("top").unionByName(gold.category_parts(changed)), "category_id")
                          .join(self._top_videos(b, categories, changed), "category_id"))

    def _top_videos(self, b: Batch, categories: DataFrame, changed: DataFrame) -> DataFrame:
        """The most viewed video of each category after ``b``.

        A category's videos are searched again only if its top video changed and none of the batch's is as good as that was.
        """
        moved = changed.where("_sign = -1").select(F.col("video_id").alias("_moved"))
        old = categories.select("category_id", F.col("top").alias("_old")).join(moved, F.col("_old.video_id") == F.col("_moved"), "left")
        new = gold.best_videos(changed.where("_sign = 1"))
        rank = lambda c: F.struct(F.col(f"{c}.neg_views"), F.col(f"{c}.video_id"))
        better = F.col("top").isNotNull() & (F.col("_old").isNull() | (rank("top") <= rank("_old")))
        found = old.join(new, "category_id", "full").select(
            "category_id", F.when(better, F.col("top")).otherwise(F.col("_old")).alias("top"),
            (F.col("_moved").isNotNull() & ~better).alias("_lost"))
        found = written(found, "top-videos")
        lost = found.where("_lost").select("category_id")
        if lost.isEmpty():
            return found.drop("_lost")
        rows = gold.category_rows(self.snapshots(b), self.silver(VIDEOS, b, ["video_id", "title", "category_id"])).join(lost, "category_id", "left_semi")
        return found.where("not _lost").drop("_lost").unionByName(gold.best_videos(rows))

    def _write_marts(self, b: Batch, by_version: DataFrame, by_category: DataFrame) -> None:
        """Write the totals after ``b`` and the marts that follow from them."""

        def write(name: str, rows: DataFrame) -> None:
            rows.write.mode("overwrite").parquet(self.batch_dir(b.batch_id, "gold", name))

        self._parallel([lambda: write("channel_totals", by_version), lambda: write("category_totals", by_category)])
        totals = self.log(gold.CHANNEL_TOTALS_SCHEMA, "gold", "channel_totals", batches=[b])
        categories = self.log(gold.CATEGORY_TOTALS_SCHEMA, "gold", "category_totals", batches=[b])
        versions = self.channel_versions(self.upto(b))
        marts = {
            "mart_channel_performance": gold.channel_performance(totals, versions, b.processed_at),
            "mart_category_insights": gold.category_insights(categories, b.processed_at),
            "mart_kpi_summary": gold.kpi_summary(totals, versions, self.video_keys(self.upto(b)), b.processed_at),
        }
        self._parallel([lambda n=n, df=df: write(n, df) for n, df in marts.items()])

    def forget_totals(self, b: Batch) -> None:
        """Empty the totals after ``b``, once facts behind them have changed: the next batch then works its own out in full."""
        small_table(self.spark, [], gold.CHANNEL_TOTALS_SCHEMA).write.mode("overwrite").parquet(self.batch_dir(b.batch_id, "gold", "channel_totals"))

    # ------------------------------------------------------------ maintenance
    def replace(self, rows: DataFrame, target: str) -> None:
        """Replace a partition by rows that may come from itself."""
        written(rows, "replacement").write.mode("overwrite").parquet(target)
