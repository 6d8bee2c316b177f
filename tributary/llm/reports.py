"""Queries over a folder of corpus tables: each runs one operator over a whole table.

Every function takes a SparkSession and the folder holding ``documents``, ``benchmark``,
``labels`` and ``pages`` as Parquet tables, and returns one row per row of its main table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import class_lm, decontaminate, filter_audit, language_id, line_dedup, mixing, quality_rules, secret_scan, simhash, toxicity, url_filter
from tributary.llm.folds import in_fold
from tributary.session import fresh_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicate_groups(table(spark, folder, "documents"), shingle=4, max_bits=4, keep=["doc_id"])
    return found.select("doc.doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items and the number of their words found in every document."""
    docs, items = table(spark, folder, "documents"), table(spark, folder, "benchmark")
    found = decontaminate.find_contamination(docs, items, window=10, keep=["doc_id"])
    return found.select(
        "doc.doc_id", "n_words", decontaminate.words_hit(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a fifth of them is held out from training."""
    docs, held_out = table(spark, folder, "documents"), in_fold(F.col("doc_id"), 5, 1)
    model, counts = class_lm.train(docs.where(~held_out).select("text"))
    found = class_lm.scored(docs, model, counts, keep=["doc_id"])
    return found.select(
        "doc.doc_id", in_fold(F.col("doc.doc_id"), 5, 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), F.col("unigram_score").alias("base_score"), "score", "perplexity",
    )


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    docs, held_out = table(spark, folder, "documents"), in_fold(F.col("doc_id"), 4, 2)
    model = language_id.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.predicted(F.col("text"), model, spark).alias("guess"))
    return found.select("doc_id", "held_out", F.col("guess.language").alias("lang_pred"), "guess.score")


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    docs = table(spark, folder, "documents")
    rows, sources, pieces = mixing.mixed(docs, weights=(3, 1, 2), share=1.5, most=2.0, keep=["doc_id"])
    taken = pieces.groupBy("row_id").agg(F.sum("words").alias("taken"))
    return rows.join(sources, "source_no").join(taken, "row_id", "left").select(
        "doc.doc_id", "size", F.col("words").alias("source_size"), "target", F.coalesce("taken", F.lit(0)).alias("taken"),
    )


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    found = line_dedup.deduplicated_lines(table(spark, folder, "documents"))
    return found.select("doc.doc_id", "doc.text", "n_lines_cut")


#: Entries and verdicts that always decide, and sites that are blocked where none of these fits.
URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
BLOCKED_SITES = tuple(f"{name}.example.{top}/" for name in ("spam-farm", "cheap-pills", "casino-win", "free-bets") for top in ("com", "net", "org"))


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    listed = [(entry, verdict, 1) for entry, verdict in URL_RULES] + [(entry, "block", 0) for entry in BLOCKED_SITES]
    entries = spark.createDataFrame(listed, "entry string, verdict string, rank int")
    found = url_filter.judged(table(spark, folder, "pages"), entries, keep=["page_id"])
    return found.select("doc.page_id", "host", "path", F.when(F.col("rank") == 1, F.col("entry")).alias("rule"), "verdict")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: numbers by kind, and all spans."""
    ledger = secret_scan.Ledger(spark, fresh_dir(spark, "secret-ledger"))
    found = secret_scan.scanned_versions(table(spark, folder, "documents"), ledger, keep=["doc_id"])
    counted = ("assign", "access", "hex")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc.doc_id", *[count(kind) for kind in counted],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*counted))), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document: too short or repetitive, or unlike any language."""
    found = quality_rules.judged(table(spark, folder, "documents"), keep=["doc_id"])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & F.col("typical")).alias("kept"), "character_distance", "word_distance",
    )


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of them is held out from training."""
    docs, held_out = table(spark, folder, "documents"), in_fold(F.col("doc_id"), 3, 1)
    model = toxicity.train(docs.where(~held_out), table(spark, folder, "labels"))
    found = toxicity.scored(docs, model, keep=["doc_id"])
    return found.select("doc.doc_id", in_fold(F.col("doc.doc_id"), 3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


#: When a document fails: too short, repetitive, in capitals, or with symbols of markup. E is for copies.
FILTERS = {"A": "words < 200", "B": "100 * distinct_words < 50 * words", "C": "100 * capitals > 3 * chars", "D": "symbols > 0"}


def filter_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes, in every order of them, for each language."""
    filters = {name: F.expr(fails) for name, fails in FILTERS.items()}
    found = filter_audit.failed_combinations(table(spark, folder, "documents"), filters, copies="E", symbols="#$%&*|",
                                             outcomes=table(spark, folder, "labels"), marks=["quality", "toxic"])
    return filter_audit.interactions(found, "ABCDE", ["quality", "toxic"]).withColumnRenamed("quality_lost", "good_lost")
