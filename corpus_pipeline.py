"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before it kept, whole, and its result is written
as Parquet before the next begins. All but the last return the columns of ``documents``; the
last returns the mix: passages of documents with the slot that each fills.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import decontaminate, language_id, line_dedup, mixing, simhash
from tributary.llm.storage import remove_tables, staged, watched_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
BATCH_BYTES = "4m"  # of text that a Python worker gets at once; several workers share an executor's memory
_finished: list[str] = []  # working tables behind the last stage's result


def stage(function: Stage) -> Stage:
    """A stage that first deletes the working tables of the stage before, whose result is written by now."""

    @functools.wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        remove_tables(spark, _finished)
        _finished.clear()
        with watched_tables() as made:
            result = function(spark, docs, sf_dir)
        _finished.extend(made)
        return result

    return run_stage


@stage
def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    return language_id.accepted(docs, language_id.train(docs))


@stage
def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages that an earlier document holds are cut; documents that held nothing else go."""
    return line_dedup.without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))


@stage
def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs, shingle=4, max_bits=4)


@stage
def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten-word passage with the benchmark."""
    return decontaminate.decontaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=10)


@stage
def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One and a half times the words of the corpus, mixed from its sources by weight."""
    mix = mixing.mixed_texts(docs, weights=(3, 1, 2), share=1.5, most=2.0)
    return mix.withColumn("n_chars", F.length("text").cast("bigint"))


STAGES = [
    ("language ID", known_languages),
    ("line dedup", without_repeated_passages),
    ("near-duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("source mixing", training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = staged(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
