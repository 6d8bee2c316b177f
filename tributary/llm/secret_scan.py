"""Scan every version of every text for secrets, each distinct text once per rule version.

The ledger is a folder with two tables. ``scanned`` lists the texts, by SHA-256 of their
content, that were scanned under each rule version; ``findings`` holds what was found. A scan
first reduces the given rows to distinct contents, drops those the ledger knows under the
current rule version, scans the rest and appends to the ledger. Findings are then joined back
to every row that holds the content. All of it is DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.storage import packed, staged

SCANNED = "blob string, rules string"
MATCHES = "array<struct<kind:string,gap:bigint,size:bigint,counts:boolean>>"
FINDINGS = "blob string, rules string, kind string, start bigint, stop bigint"


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret; matches are found from left to right without overlap.

    Matches with fewer than ``least`` characters (in group ``group``) are dropped afterwards,
    so they still use up their text.
    """

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


#: In the order in which spans with the same start are listed. A run of key or hex characters
#: that is too short holds no longer match, so the least length can stand in the pattern.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
#: To be changed with every change of the rules: texts are then scanned anew.
RULE_VERSION = "1"


def blob_id(text: Column) -> Column:
    """Address of a content; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def match_table(text: Column, rule: Rule) -> Column:
    """For each match: the characters before it since the last match, its length, and whether it counts.

    Splitting the text by the pattern gives what lies between the matches.
    """
    pattern = F.lit(rule.pattern)
    found = F.zip_with(
        F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.group)),
        lambda match, part: F.struct(F.length(match).cast("long").alias("size"), (F.length(part) >= rule.least).alias("counts")))
    table = F.zip_with(F.split(text, rule.pattern, -1), found, lambda gap, match: F.struct(
        F.lit(rule.kind).alias("kind"), F.length(gap).cast("long").alias("gap"), match["size"].alias("size"), match["counts"].alias("counts")))
    return F.coalesce(F.when(text.rlike(rule.pattern), table), F.array().cast(MATCHES))


def scan(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in distinct texts (blob, text): (blob, kind, start, stop), in code points, stop exclusive."""
    tables = F.concat(*[match_table(F.col("text"), rule) for rule in rules])
    each = blobs.select("blob", F.posexplode(tables).alias("at", "m")).select("blob", "at", "m.*").where("size is not null")
    so_far = Window.partitionBy("blob", "kind").orderBy("at")
    stop = F.sum(F.col("gap") + F.col("size")).over(so_far)
    return each.withColumn("stop", stop).where("counts").select("blob", "kind", (F.col("stop") - F.col("size")).alias("start"), "stop")


class Ledger:
    """What was scanned and found so far, in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str, version: str = RULE_VERSION, rules: tuple[Rule, ...] = RULES):
        self.spark, self.folder, self.version, self.rules = spark, folder.rstrip("/"), version, rules
        for name, schema in (("scanned", SCANNED), ("findings", FINDINGS)):
            spark.createDataFrame([], schema).write.mode("append").parquet(f"{self.folder}/{name}")

    def read(self, name: str) -> DataFrame:
        schema = SCANNED if name == "scanned" else FINDINGS
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}").where(F.col("rules") == self.version).drop("rules")

    def update(self, texts: DataFrame) -> int:
        """Scan the contents of (blob, text) that are new under this rule version; returns how many.

        Findings are written first: after a failure in between, the contents are scanned
        again, and ``findings`` drops what is then there twice.
        """
        new = texts.join(self.read("scanned"), "blob", "left_anti").groupBy("blob").agg(F.first("text").alias("text"))
        new = staged(new, "new-blobs")
        version = F.lit(self.version).alias("rules")
        scan(new, self.rules).select("blob", version, "kind", "start", "stop").write.mode("append").parquet(f"{self.folder}/findings")
        new.select("blob", version).write.mode("append").parquet(f"{self.folder}/scanned")
        return new.count()

    def findings(self) -> DataFrame:
        """Per content, its spans by start and then kind: (blob, spans)."""
        order = F.array_position(F.array(*[F.lit(r.kind) for r in self.rules]), F.col("kind"))
        spans = F.array_sort(F.collect_set(F.struct("start", order.alias("order"), "stop", "kind")))
        return self.read("findings").groupBy("blob").agg(spans.alias("spans"))


def scanned_versions(versions: DataFrame, ledger: Ledger, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every row with the secrets of its text.

    Returns struct ``doc`` (the input row, or its columns ``keep``), ``blob`` and ``spans``
    (array of start, order, stop, kind), empty where nothing was found. A null text counts as
    empty; rows with equal texts share what was found.
    """
    value = F.coalesce(versions[f"`{text}`"], F.lit(""))
    ledger.update(versions.select(blob_id(value).alias("blob"), value.alias("text")))
    nothing = F.array().cast("array<struct<start:bigint,order:bigint,stop:bigint,kind:string>>")
    rows = packed(versions, keep, blob=blob_id(value))
    return rows.join(ledger.findings(), "blob", "left").select("doc", "blob", F.coalesce("spans", nothing).alias("spans"))
