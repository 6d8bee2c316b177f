"""Keys, references and checks that the warehouse declares but its files don't enforce."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.select import append_rows


@dataclass(frozen=True)
class Constraint:
    """What must hold for a column: 'primary_key', 'unique', 'foreign_key' (into ``parent``) or 'check' (``holds``)."""

    table: str
    column: str
    kind: str
    parent: str = ""
    holds: str = ""


CONSTRAINTS = (
    Constraint("silver.channels", "channel_id", "primary_key"),
    Constraint("silver.videos", "video_id", "primary_key"),
    Constraint("silver.comments", "comment_id", "primary_key"),
    Constraint("gold.dim_channels", "channel_sk", "primary_key"),
    Constraint("gold.dim_videos", "video_sk", "primary_key"),
    Constraint("gold.dim_videos", "video_id", "unique"),
    Constraint("gold.fact_video_stats", "video_sk", "foreign_key", parent="gold.dim_videos"),
    Constraint("gold.fact_video_stats", "channel_sk", "foreign_key", parent="gold.dim_channels"),
    Constraint("gold.mart_channel_performance", "channel_id", "primary_key"),
    Constraint("gold.mart_category_insights", "category_id", "primary_key"),
    Constraint("gold.mart_kpi_summary", "kpi_id", "primary_key"),
    Constraint("gold.mart_kpi_summary", "kpi_id", "check", holds="kpi_id = 1"),
)


def violations(tables: dict[str, DataFrame], rule: Constraint) -> DataFrame:
    """One row: the constraint, the rows checked and the rows that break it.

    Keys count NULLs and every row beyond the first of a value. References count values that
    the parent lacks, NULL excepted. Rows are first combined by value, so a frequent value
    is neither sent nor joined row by row.
    """
    values = tables[rule.table].groupBy(F.col(rule.column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    broken: Column
    if rule.kind == "foreign_key":
        known = tables[rule.parent].select(F.col(rule.column).alias("value"), F.lit(True).alias("known")).distinct()
        values = values.join(known, "value", "left")
        broken = F.when(F.col("known").isNull() & F.col("value").isNotNull(), F.col("n"))
    elif rule.kind == "check":
        values = values.withColumnRenamed("value", rule.column)
        broken = F.when(~F.expr(rule.holds), F.col("n"))
    else:
        broken = F.when(F.col("value").isNull(), F.col("n")).otherwise(F.col("n") - 1)
    return values.agg(F.sum("n").alias("checked"), F.sum(broken).alias("broken")).select(
        F.lit(rule.table).alias("table_name"), F.lit(rule.column).alias("column_name"),
        F.lit(rule.kind).alias("constraint_type"), F.coalesce("checked", F.lit(0)).cast("bigint").alias("rows_checked"),
        F.coalesce("broken", F.lit(0)).cast("bigint").alias("violations"))


def audit(tables: dict[str, DataFrame]) -> DataFrame:
    """All constraints of the warehouse, checked on its tables by name (see ``Warehouse.tables``)."""
    return append_rows([violations(tables, rule) for rule in CONSTRAINTS])
