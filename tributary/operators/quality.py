"""Declarative data-quality rules: flags, reasons, quarantine split and audit counts.

A rule is a boolean Column over raw rows plus the message it contributes to the
row's reject reason. Rules never short-circuit: every rule is evaluated on every
row, and the reason concatenates the messages of all failing rules in order,
each followed by '; '. A row is valid when its reason is ''.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.session import written

REASON_SEPARATOR = "; "
REASON_COLUMN = "_reject_reason"


@dataclass(frozen=True)
class Rule:
    """A rejecting rule: a flag column name and the message it adds to the reason."""

    flag: str
    message: str


@dataclass(frozen=True)
class AuditedCheck:
    """One audit row per run: how many rows raise ``flag`` for a target column."""

    table_name: str
    column_name: str
    rule_type: str
    flag: str


def flag_repeats(df: DataFrame, partition_cols: Sequence[str], key: str, order_cols: Sequence[str],
                 row_id: str, name: str = "_is_duplicate") -> DataFrame:
    """Flag every row whose non-NULL ``key`` already occurred earlier in its partition.

    "Earlier" follows ``order_cols``; exact copies are told apart by ``row_id``, a
    column unique per physical row. A first pass over keys and positions alone finds the keys
    that occur more than once, combined map-side so that a hot key costs one row per task, and
    writes them to the shared folder. The planner then knows their size: as long as they are few, they are
    broadcast and the wide rows stay where they are. NULL keys are never repeats.
    """
    position = F.struct(*[F.col(c) for c in order_cols], F.col(row_id))
    firsts = (df.where(F.col(key).isNotNull())
              .groupBy(*partition_cols, key)
              .agg(F.min(position).alias("_first_position"), F.count(F.lit(1)).alias("_times"))
              .where("_times > 1").drop("_times"))
    joined = df.join(written(firsts, "repeated-keys"), [*partition_cols, key], "left")
    repeat = F.coalesce(position != F.col("_first_position"), F.lit(False))
    return joined.withColumn(name, repeat).drop("_first_position")


def reject_reason(rules: Sequence[Rule]) -> Column:
    """Concatenate the messages of all failing rules in order, each ending in '; '."""
    parts = [F.when(F.col(r.flag), F.lit(r.message + REASON_SEPARATOR)).otherwise(F.lit(""))
             for r in rules]
    return F.concat(*parts) if parts else F.lit("")


def split_messages(reason: Column) -> Column:
    """The individual messages of a reason, without separators, as an array."""
    trimmed = F.regexp_replace(reason, "; \\z", "")
    return F.split(trimmed, REASON_SEPARATOR)
