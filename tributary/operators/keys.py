"""Surrogate keys: dense, positive, stable integers assigned in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import fresh_dir

KEY_BUCKETS, BATCH_SHIFT = 1024, 40  # room for a billion new rows in a batch and eight million batches
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def assign_dense_keys(df: DataFrame, order_cols: Sequence[str], start_after: int, name: str) -> DataFrame:
    """Number rows 1..n in ``order_cols`` order and add ``start_after``, without a global sort task.

    Rows are range-partitioned and sorted on ``order_cols`` (which must be unique)
    and written to the shared folder together with their position inside their
    partition, so later reads always see the same partitions. The rows before each
    partition are then added. The result equals
    ``start_after + row_number() OVER (ORDER BY order_cols)``.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "numbered")
    ranged = (df.repartitionByRange(*order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged.write.parquet(path)
    ranged = (spark.read.schema(ranged.schema).parquet(path)
              .withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)))
    # One row per partition.
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select("_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    numbered = ranged.join(before, "_pid")
    key = F.lit(start_after + 1).cast("bigint") + F.col("_before") + local
    return numbered.withColumn(name, key).drop("_pid", "_mid", "_before")


def batch_keys(df: DataFrame, key: str, batch_no: int, name: str) -> DataFrame:
    """Give the new rows of a batch surrogate keys that no other batch gives.

    A key holds the batch's number, the row's place in its bucket (of ``KEY_BUCKETS``, chosen by the hash
    of ``key``, which must be unique) and the bucket. So keys are positive, grow from batch to
    batch and come out the same when a batch is loaded again, and no earlier key has to be looked up.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(key)).cast("bigint")
    number = F.lit(batch_no).cast("bigint") * (1 << BATCH_SHIFT) + place * KEY_BUCKETS + F.col("_bucket")
    return df.withColumn("_bucket", bucket).withColumn(name, number).drop("_bucket")
