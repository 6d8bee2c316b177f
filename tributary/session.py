"""Session settings and the shared working folder."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Settings every job of this library relies on. Timestamps carry no zone, so the
#: session zone is pinned to UTC; AQE re-plans joins and coalesces small shuffles;
#: skew-join splitting guards the hot keys the feeds are known to carry.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}


def build_session(master: str = "local[*]", app_name: str = "tributary", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the library's runtime settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every file this library writes on its own account (warehouse roots built for a
    query, stand-in CSV files, lineage cuts) lives below it, so that any executor
    can read it back after a failure.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder."""
    return f"{shared_dir(spark)}/tributary/{label}-{uuid.uuid4().hex[:12]}"


def written(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to a new folder below the shared folder and read them back: computed once, of known size."""
    place = fresh_dir(rows.sparkSession, label)
    rows.write.parquet(place)
    return rows.sparkSession.read.schema(rows.schema).parquet(place)


def small_table(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """A table of a few known rows, built as a constant of the plan.

    It needs no job and no Python worker, and the optimizer drops unions and joins with an empty one.
    """
    fields = [field.strip().split(" ", 1) for field in schema.split(", ")]
    if not rows:
        return spark.sql("select " + ", ".join(f"cast(null as {kind}) as `{name}`" for name, kind in fields) + " where false")
    values = [F.struct(*[F.lit(v).cast(kind).alias(name) for v, (name, kind) in zip(row, fields)]) for row in rows]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*values)))


def column_names(schema: str) -> list[str]:
    """The names in a schema written as 'name type, name type'."""
    return [field.split()[0] for field in schema.split(", ")]
