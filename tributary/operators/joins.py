"""Joins: dimension lookups, point-in-time lookups and child counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shuffled(rows: DataFrame) -> DataFrame:
    """The right side of a join whose sides both grow with the feeds.

    It is matched by shuffling, so that nothing passes through the driver. A broadcast looks cheap by
    the size of compressed files, but every batch would bring several.
    """
    return rows.hint("merge")


def point_in_time_lookup(rows: DataFrame, dim: DataFrame, key: str, ts: str, start: str, end: str,
                         carry: Sequence[str]) -> DataFrame:
    """Left interval join: equal ``key`` and ``start <= ts < end``.

    The equality drives a hash or sort-merge join; the interval is a residual
    condition, so each row meets only its key's versions. A miss or NULL ``ts``
    leaves the carried dimension columns NULL.
    """
    d = dim.select(F.col(key).alias("_pit_key"), F.col(start).alias("_pit_start"),
                   F.col(end).alias("_pit_end"), *carry)
    cond = ((F.col(key) == F.col("_pit_key")) & (F.col("_pit_start") <= F.col(ts))
            & (F.col(ts) < F.col("_pit_end")))
    return rows.join(shuffled(d), cond, "left").drop("_pit_key", "_pit_start", "_pit_end")


def child_counts(children: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per child key, aggregated before any join (partial aggregation absorbs hot keys)."""
    return children.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def attach_child_counts(parents: DataFrame, counts: DataFrame, key: str, name: str) -> DataFrame:
    """Left join of per-key child counts; parents without children get 0."""
    return (parents.join(shuffled(counts), key, "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("bigint"))))


def null_safe_differs(cols: Sequence[str], left_prefix: str = "", right_prefix: str = "_old_") -> Column:
    """True when any pair of columns differs, NULL comparing equal to NULL."""
    out = F.lit(False)
    for c in cols:
        out = out | ~F.col(left_prefix + c).eqNullSafe(F.col(right_prefix + c))
    return out
