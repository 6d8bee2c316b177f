"""The run ledger: per-run status from logged run events, errors, and unfinished steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEP_ORDER = ("bronze", "silver", "gold")


def distinct_events(events: DataFrame) -> DataFrame:
    """Events logged twice (same event_id) count once."""
    return events.dropDuplicates(["event_id"])


def run_ledger(events: DataFrame) -> DataFrame:
    """One row per run: step, final status, start and end, duration and reported counts.

    The start is the latest 'running' event (a restart resets the run); the end is
    the first 'success' or 'failed' event at or after that start. Each run's
    events are few, and everything is a grouped aggregate, so row order does not
    matter.
    """
    ev = distinct_events(events)
    starts = (ev.where(F.col("status") == "running")
              .groupBy("run_id").agg(F.max("event_time").alias("start_time")))
    runs = ev.groupBy("run_id").agg(F.first("batch_id", ignorenulls=True).alias("batch_id"),
                                    F.first("step", ignorenulls=True).alias("step"))
    ends = (ev.where(F.col("status").isin("success", "failed")).join(starts, "run_id", "left")
            .where(F.col("start_time").isNull() | (F.col("event_time") >= F.col("start_time")))
            .groupBy("run_id")
            .agg(F.min_by(F.struct("event_time", "status", "records_processed", "records_inserted",
                                   "records_updated", "records_rejected"),
                          F.struct("event_time", "event_id")).alias("_end")))
    out = runs.join(starts, "run_id", "left").join(ends, "run_id", "left")
    status = F.coalesce(F.col("_end.status"), F.lit("running"))
    success = F.col("_end.status") == "success"
    end_time = F.col("_end.event_time")
    seconds = (F.unix_micros(end_time.cast("timestamp")) - F.unix_micros(F.col("start_time").cast("timestamp")))
    duration = (seconds.cast("decimal(20,0)") / F.lit(1_000_000)).try_cast("decimal(10,2)")
    return out.select(
        "run_id", "batch_id", "step", status.alias("status"), "start_time", end_time.alias("end_time"),
        F.when(end_time.isNotNull() & F.col("start_time").isNotNull(), duration).alias("duration_seconds"),
        *[F.when(success, F.col(f"_end.{c}")).cast("bigint").alias(c)
          for c in ("records_processed", "records_inserted", "records_updated", "records_rejected")])


def error_log(events: DataFrame) -> DataFrame:
    """One row per distinct failed event: the run, its message, trace and time."""
    return (distinct_events(events).where(F.col("status") == "failed")
            .select("event_id", "run_id", "batch_id", "step", "error_message", "stack_trace",
                    F.col("event_time").alias("created_at")))


def done_steps(events: DataFrame) -> DataFrame:
    """(batch_id, step) pairs with a 'success' event under any run id."""
    return events.where(F.col("status") == "success").select("batch_id", "step").distinct()
