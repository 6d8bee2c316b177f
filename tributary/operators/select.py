"""Row selection: latest per key, top per group, ordered heads and splits, subsets, unions."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.keys import assign_dense_keys


def latest_per_key(df: DataFrame, key: Sequence[str], order: Column) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (a struct for tie-breaks).

    Implemented as ``max_by`` over a struct of all columns, an aggregate that is
    combined map-side, so a hot key costs one partial row per task instead of a
    sort of all its rows in one task.
    """
    cols = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(F.max_by(F.struct(*cols), order).alias("_row"))
    return picked.select(*key, *[F.col("_row." + c).alias(c) for c in cols])


def null_last_desc_order(ts: str, *tiebreak: str) -> Column:
    """An ordering struct under which NULL ``ts`` ranks above every date ("latest")."""
    return F.struct(F.col(ts).isNull(), F.col(ts), *[F.col(c) for c in tiebreak])


def top_per_group(df: DataFrame, group: str, metric: str, tiebreak: str, carry: Sequence[str]) -> DataFrame:
    """The row with the greatest ``metric`` per group; ties go to the smallest ``tiebreak``.

    ``metric`` must be a non-NULL integer. The winner is found with a single
    aggregate over a (negated metric, tiebreak, ...) struct, combined map-side.
    """
    best = F.min(F.struct((-F.col(metric)).alias("_neg"), F.col(tiebreak).alias("_tb"),
                          *[F.col(c).alias(c) for c in carry]))
    picked = df.groupBy(group).agg(best.alias("_best"))
    return picked.select(group, F.col("_best._tb").alias(tiebreak), (-F.col("_best._neg")).alias(metric),
                         *[F.col("_best." + c).alias(c) for c in carry])


def ordered_positions(df: DataFrame, order_cols: Sequence[str], name: str = "position") -> DataFrame:
    """Number rows 1..n in ``order_cols`` order (unique), in parallel."""
    return assign_dense_keys(df, order_cols, 0, name)


def ordered_head(df: DataFrame, order_cols: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows in ``order_cols`` order with their position 1..n."""
    head = df.orderBy(*order_cols).limit(n)
    return ordered_positions(head, order_cols)


def ordered_split(df: DataFrame, order_cols: Sequence[str], fraction: float, first: str, rest: str,
                  name: str = "split") -> DataFrame:
    """Label the first floor(n * fraction) rows ``first`` and the others ``rest``."""
    positioned = ordered_positions(df, order_cols, "_pos")
    total = positioned.count()
    # The fraction as written: 90 * 0.7 is 63, while binary floats give 62.99.
    cut = int(total * Fraction(str(fraction)))
    return positioned.withColumn(name, F.when(F.col("_pos") <= cut, first).otherwise(rest)).drop("_pos")


def distinct_values(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Distinct non-NULL values of a column."""
    return df.select(F.col(column).alias(alias or column)).where(F.col(alias or column).isNotNull()).distinct()


def append_rows(frames: Sequence[DataFrame]) -> DataFrame:
    """Union all frames by column name; a column a frame lacks is NULL for its rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def semi_join(child: DataFrame, parent_keys: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child rows whose ``child_col`` equals some ``parent_col`` (exact, NULL never matches)."""
    keys = parent_keys.select(F.col(parent_col).alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    return child.join(keys, F.col(child_col) == F.col("_parent"), "left_semi")
