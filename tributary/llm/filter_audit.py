"""How the filters of a cleaning chain work together, whatever their order.

Each text goes once through a byte transducer. A table maps every byte to what it adds:
a code point, a capital, a symbol, and whether the machine is inside a word afterwards. A word
that ends goes into a hash table, where it is compared byte by byte with the word already
there, so distinct words are counted exactly. Filters then turn the counts into pass or fail.

What a filter removes depends only on the combination of filters that a document fails.
Documents are therefore counted by combination, and every order of the filters is worked out
from these few counts: the documents are read once, not once for each order.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tributary.llm.words import SPACED, Block, blocks, mixed

CODE_POINT, CAPITAL, SYMBOL = 1, 2, 4
PARTIAL = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)  # masks for the first n bytes
MEASURES = "struct<words bigint, distinct_words bigint, capitals bigint, chars bigint, symbols bigint>"


def byte_table(symbols: str) -> np.ndarray:
    """What each byte of a UTF-8 text adds to the counts."""
    table = np.zeros(256, np.uint8)
    table[:128] = CODE_POINT
    table[192:] = CODE_POINT  # the bytes between continue a character
    table[ord("A") : ord("Z") + 1] |= CAPITAL
    table[[ord(s) for s in symbols]] |= SYMBOL
    return table


def same_words(block: Block, words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words a and b have the same bytes, compared eight at a time."""
    length = block.ends[a] - block.starts[a]
    same = length == block.ends[b] - block.starts[b]
    left, at = np.flatnonzero(same), 0
    while len(left):
        size = np.minimum(length[left] - at, 8)
        differs = (words[block.starts[a[left]] + at] ^ words[block.starts[b[left]] + at]) & PARTIAL[size]
        same[left[differs != 0]] = False
        at += 8
        left = left[(differs == 0) & (length[left] > at)]
    return same


def distinct_counts(block: Block) -> np.ndarray:
    """Number of distinct words (case matters) in each text of a block."""
    n = len(block.starts)
    texts = np.repeat(np.arange(len(block.counts)), block.counts)
    padded = np.concatenate([block.raw, np.zeros(8, np.uint8)])
    words = np.ndarray((len(block.raw) + 1,), "<u8", padded, strides=(1,))  # the eight bytes from each byte on
    size = 1 << max(2 * n, 2).bit_length()
    table = np.full(size, -1, np.int64)
    place = (mixed(block.hashes() + texts.astype(np.uint64)) & np.uint64(size - 1)).astype(np.int64)
    open_, found = np.arange(n), np.zeros(len(block.counts), np.int64)
    while len(open_):
        free = open_[table[place[open_]] < 0]
        table[place[free]] = free  # of several words at one free place, the last stays
        holder = table[place[open_]]
        found += np.bincount(texts[open_[holder == open_]], minlength=len(found))
        known = holder == open_
        rest = np.flatnonzero(~known & (texts[holder] == texts[open_]))
        known[rest] = same_words(block, words, holder[rest], open_[rest])
        open_ = open_[~known]
        place[open_] = (place[open_] + 1) & (size - 1)
    return found


def measures(text: Column, symbols: str) -> Column:
    """Words, distinct words, capitals (A-Z), code points and ``symbols`` (ASCII) of each text.

    Words are runs of anything but ASCII white space, and case matters. Null counts as empty.
    """
    table = byte_table(symbols)

    @arrow_udf(MEASURES)
    def run(texts: pa.Array) -> pa.Array:
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(5)]
        for block in blocks(texts, SPACED):
            steps = np.append(table[block.raw], 0)
            begins = np.minimum(block.bounds[:-1], len(block.raw))
            sums = [np.add.reduceat(steps & kind > 0, begins, dtype=np.int64) for kind in (CAPITAL, CODE_POINT, SYMBOL)]
            sums[1] -= np.arange(len(begins)) < len(begins) - 1  # the line feed between two texts
            for column, values in zip(found, (block.counts, distinct_counts(block), *sums)):
                column.append(values)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in found], ["words", "distinct_words", "capitals", "chars", "symbols"])

    return run(text)


def failed_combinations(docs: DataFrame, filters: dict[str, Column], copies: str, text: str = "text", key: str = "doc_id",
                        part: str = "lang", symbols: str = "", outcomes: DataFrame | None = None, marks: Sequence[str] = ()) -> DataFrame:
    """Documents counted by part and by the combination of filters that they fail.

    ``filters`` maps a one-letter name to the condition under which a document fails, written
    with the columns of ``measures``. ``copies`` names one more filter, which fails each document whose text a
    smaller key has, anywhere in the table. ``outcomes`` holds marks of documents by key; the result has,
    for each mark, the number of documents where it is 1.

    Null texts count as empty, and a null part as ''. Null keys come last. Where rows repeat a text
    and its smallest key, one of them passes. A key that repeats in ``outcomes`` has a mark if any of its
    rows has it. Returns ``part``, ``failed`` (the names, sorted), ``documents`` and the marks.
    """
    body = F.coalesce(docs[f"`{text}`"].cast("string"), F.lit(""))
    rows = docs.select(docs[f"`{key}`"].alias("key"), F.coalesce(docs[f"`{part}`"].cast("string"), F.lit("")).alias("part"),
                       F.sha2(body, 256).alias("digest"), measures(body, symbols).alias("m"))
    tested = rows.select("key", "part", "digest", "m.*")
    letters = F.concat(*[F.when(fails, F.lit(name)).otherwise(F.lit("")) for name, fails in filters.items()])
    tested = tested.select("key", "part", "digest", letters.alias("failed"))
    if outcomes is not None and marks:
        known = outcomes.groupBy(outcomes[f"`{key}`"].alias("key")).agg(*[F.max((outcomes[f"`{m}`"] == 1).cast("int")).alias(m) for m in marks])
        tested = tested.join(known, "key", "left")
    else:
        tested = tested.withColumns({m: F.lit(0) for m in marks})
    values = [F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in marks]
    kind = F.struct("part", "failed", *values)
    order = F.struct(F.col("key").isNull().alias("last"), "key", kind.alias("kind"))
    # Few rows are left of each text, so the first one is found among them, not among all its copies.
    per_text = tested.groupBy("digest", kind.alias("kind")).agg(F.count("*").alias("n"), F.min(order).alias("first"))
    one = (F.col("first") == F.min("first").over(Window.partitionBy("digest"))).cast("bigint")
    both = F.array(F.struct(F.lit("").alias("copy"), one.alias("n")), F.struct(F.lit(copies).alias("copy"), (F.col("n") - one).alias("n")))
    counted = per_text.select("kind", both.alias("both")).select("kind.*", F.explode("both").alias("some")).where("some.n > 0")
    names = F.array_join(F.array_sort(F.split(F.concat("failed", "some.copy"), "")), "")
    return counted.groupBy("part", names.alias("failed")).agg(
        F.sum("some.n").alias("documents"), *[F.sum(F.col(m) * F.col("some.n")).alias(m) for m in marks])


def interactions(combinations: DataFrame, names: str, marks: Sequence[str] = ()) -> DataFrame:
    """Every order of the filters, step by step, for each part of ``failed_combinations``.

    Returns ``part``, ``filter_order``, ``step`` (from 1) and, in documents: ``kept`` after this step,
    ``removed`` by it, ``redundant`` (fail its filter, but went earlier), ``unique_fails`` (fail no other
    filter), for each mark ``<mark>_lost`` (removed here), and ``shapley``: what its filter removes, summed over all orders.
    """
    steps = [("".join(order), i + 1) for order in permutations(names) for i in range(len(order))]
    cases = F.explode(F.array(*[F.struct(F.lit(o).alias("filter_order"), F.lit(s).alias("step")) for o, s in steps])).alias("case")
    rows = combinations.select("*", cases).select("part", "failed", "documents", *marks, "case.*")
    fails = F.col("failed").contains(F.expr("substr(filter_order, step, 1)"))
    gone = F.expr("translate(failed, substr(filter_order, 1, step - 1), '') <> failed")
    n, size = F.col("documents"), F.length("failed")
    alone = F.expr(f"documents * {factorial(len(names))} div greatest(length(failed), 1)")

    def total(condition: Column, value: Column = n) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("bigint")

    return rows.groupBy("part", "filter_order", "step").agg(
        total(~gone & ~fails).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(fails & (size == 1)).alias("unique_fails"), *[total(fails & ~gone, F.col(m)).alias(f"{m}_lost") for m in marks],
        # Among the filters that a document fails, each comes first in the same number of orders.
        total(fails, alone).alias("shapley"),
    )
