"""Mix the sources of a corpus to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, as a stream of words that repeats
when it runs out. The mix is a row of slots of about ``block_words`` words. Golden-ratio
points, mapped through the cumulative shares of the sources, say which source fills each
slot, so any stretch of the mix holds the sources in nearly their target shares. The slots of
a source are numbered in order, and slot i takes the i-th of the equal blocks into which the
wanted part of the source's stream is cut.

No source is ever gathered in one task: positions in a stream come from sums over buckets of
documents, and numbers of slots from counts over ranges of slots.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tributary.llm.storage import ROW, packed, staged, staged_rows
from tributary.llm.words import SPACED, blocks

GOLDEN = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio
BUCKET_ROWS = 20_000
RANGE_SLOTS = 1 << 16


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space); 0 for null."""

    @arrow_udf("bigint")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, np.int64), *[b.counts for b in blocks(texts, SPACED)]]))

    return run(text)


def capped_shares(sizes: Sequence[float], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, with no share above ``most`` times its size.

    What goes beyond a limit is shared again among the others, until no share is above.
    """
    shares, open_ = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0]
    left = total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        if not full:
            for i in open_:
                shares[i] = unit * weights[i]
            break
        for i in full:
            shares[i] = float(most * sizes[i])
            left -= shares[i]
        open_ = [i for i in open_ if i not in full]
    return shares


def slot_sources(slot: Column, shares: Sequence[float]) -> Column:
    """The source that fills a slot: its golden-ratio point among the cumulative shares."""
    bounds = np.cumsum(shares) / max(sum(shares), 1e-300)

    @arrow_udf("int")
    def run(slots: pa.Array) -> pa.Array:
        point = (slots.to_numpy().astype(np.uint64) + np.uint64(1)) * GOLDEN
        at = np.searchsorted(bounds, (point >> np.uint64(11)) / 2.0**53, side="right")
        return pa.array(np.minimum(at, len(bounds) - 1).astype(np.int32))

    return run(slot)


def running(df: DataFrame, group: str, part: Column, order: list, amount: Column) -> DataFrame:
    """Adds ``before``: the sum of ``amount`` over the earlier rows of the group.

    ``part`` cuts a group into pieces, which are summed first, so a task holds one piece.
    """
    df = df.withColumn("part", part).withColumn("amount", amount)
    parts = df.groupBy(group, "part").agg(F.sum("amount").alias("whole"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "part", F.coalesce(F.sum("whole").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("inner", F.coalesce(F.sum("amount").over(inside), F.lit(0)))
    return df.join(parts, [group, "part"]).withColumn("before", F.col("start") + F.col("inner")).drop("part", "amount", "start", "inner")


def mixed(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most: float = 2.0, block_words: int = 2048, seed: int = 0,
          text: str = "text", source: str = "source", key: str = "doc_id", keep: list[str] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Choose what the mix takes.

    ``weights`` go to the sources in the order of their names' code points, null last, and
    repeat; the mix has ``share`` times the words of the corpus, and at most ``most`` (up to
    2) times the words of any source. Returns three tables:

    * documents: ``row_id``, struct ``doc`` (the input row, or its columns ``keep``), ``size``
      in words, ``source_no``;
    * sources (one row each): ``source_no``, ``source``, ``words``, ``target``;
    * pieces: ``slot``, ``row_id``, ``first_word``, ``words``, the parts of documents that
      fill each slot. Documents without words are never part of the mix.

    Reruns give the same mix. Repeated rows are documents of their own.
    """
    if not 0 < most <= 2:
        raise ValueError("most must be above 0 and at most 2")
    spark = docs.sparkSession
    place = F.xxhash64(F.lit(seed), docs[f"`{key}`"], docs[f"`{text}`"])
    rows = staged_rows(packed(docs, keep, name=docs[f"`{source}`"], size=word_count(docs[f"`{text}`"]), place=place), "mix-documents")
    sums = {r.name: r for r in rows.groupBy("name").agg(F.sum("size").alias("words"), F.count("*").alias("rows")).collect()}
    names = sorted((n for n in sums if n is not None)) + [None] * (None in sums)
    sizes = [sums[n].words for n in names]
    targets = capped_shares(sizes, [weights[i % len(weights)] for i in range(len(names))], share * sum(sizes), most)
    slots = schedule(spark, targets, block_words)
    filled = {r.source_no: r["count"] for r in slots.groupBy("source_no").count().collect()}
    kinds = "source_no int, source string, words bigint, target double, wanted bigint, slots bigint"
    sources = spark.createDataFrame([(i, n, s, t, round(t), filled.get(i, 0)) for i, (n, s, t) in enumerate(zip(names, sizes, targets))], kinds)
    rows = rows.join(sources.select("source_no", "source"), F.col("name").eqNullSafe(F.col("source"))).drop("name", "source")
    buckets = F.lit(1 + sum(r.rows for r in sums.values()) // BUCKET_ROWS)
    placed = running(rows.select(ROW, "source_no", "size", "place"), "source_no", F.pmod("place", buckets), ["place", "size", ROW], F.col("size"))
    placed = placed.join(sources, "source_no").where("size > 0 and wanted > 0")
    # The stream runs twice at most; each run of a document spans one or more blocks.
    spans = placed.withColumn("start", F.explode(F.array(F.col("before"), F.col("before") + F.col("words")))).where("start < wanted")
    spans = spans.withColumn("stop", F.expr("least(start + size, wanted)"))
    number = F.explode(F.expr("sequence(greatest(start * slots div wanted - 1, 0), least((stop - 1) * slots div wanted + 1, slots - 1))"))
    cut = spans.withColumn("number", number).withColumn("from", F.expr("greatest(start, number * wanted div slots)"))
    cut = cut.withColumn("to", F.expr("least(stop, (number + 1) * wanted div slots)")).where("to > from")
    pieces = cut.join(slots, ["source_no", "number"]).select("slot", ROW, F.expr("from - start").alias("first_word"), F.expr("to - from").alias("words"))
    return rows.drop("place"), sources.select("source_no", "source", "words", "target"), pieces


def schedule(spark, targets: Sequence[float], block_words: int) -> DataFrame:
    """The slots of the mix: ``slot``, ``source_no`` and the slot's ``number`` within its source."""
    count = int(-(-sum(targets) // block_words))
    slots = spark.range(count).select(F.col("id").alias("slot"))
    slots = staged(slots.withColumn("source_no", slot_sources(F.col("slot"), targets or [1.0])), "mix-slots")
    seen = {r.source_no for r in slots.select("source_no").distinct().collect()}
    # A source too small for a point of its own gets one slot at the end.
    late = [(count + i, i) for i, t in enumerate(targets) if t > 0 and i not in seen]
    slots = slots.unionByName(spark.createDataFrame(late, "slot bigint, source_no int"))
    return running(slots, "source_no", F.floor(F.col("slot") / RANGE_SLOTS), ["slot"], F.lit(1)).withColumnRenamed("before", "number")


def mixed_texts(docs: DataFrame, weights: Sequence[float], text: str = "text", **options) -> DataFrame:
    """The mix itself: the input's columns with ``text`` cut to each piece, and its ``slot``.

    Reading the rows by ``slot`` gives the mix in order. An input column named ``slot`` is
    replaced.
    """
    rows, _, pieces = mixed(docs, weights, text=text, **options)
    # A document meets all its pieces at once, so that a long text is sent and split only once.
    pieces = pieces.groupBy(ROW).agg(F.collect_list(F.struct("slot", "first_word", "words")).alias("pieces"))

    @arrow_udf("array<string>")
    def passages(texts: pa.Array, firsts: pa.Array, counts: pa.Array) -> pa.Array:
        found = []
        for block in blocks(texts, SPACED):
            there = slice(block.first_text, block.first_text + len(block.counts))
            first, count = (pc.list_flatten(lists[there]).to_numpy() for lists in (firsts, counts))
            of = np.repeat(np.arange(len(block.counts)), pc.list_value_length(firsts[there]).to_numpy())
            # A text's first piece begins with the text, its last one ends with it. A line feed parts the texts of a block.
            text_ends = np.append(block.bounds[1:-1] - 1, block.bounds[-1])
            word, starts = block.first[of] + first, np.append(block.starts, 0)
            begins = np.where(first > 0, starts[word], block.bounds[of])
            ends = np.where(word + count < block.first[of + 1], starts[word + count], text_ends[of])
            raw = block.raw.tobytes()
            found += [raw[a:b] for a, b in zip(begins.tolist(), ends.tolist())]
        sizes = np.append(0, np.cumsum(pc.list_value_length(firsts).to_numpy()))
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(found, pa.binary()).cast(pa.string()))

    others = F.struct(*[F.col(f"doc.`{c}`") for c in docs.columns if c not in (text, "slot")])
    cut = passages(F.col(f"doc.`{text}`"), F.col("pieces.first_word"), F.col("pieces.words"))
    found = pieces.join(rows, ROW).select(others.alias("others"), F.arrays_zip(F.col("pieces.slot").alias("slot"), cut.alias("text")).alias("passages"))
    # Every document here has pieces. A plain explode would first filter by their number, and cut all texts once more for that.
    found = found.select("others", F.explode_outer("passages").alias("passage"))
    columns = [F.col("passage.text").alias(c) if c == text else F.col(f"others.`{c}`") for c in docs.columns if c != "slot"]
    return found.select("passage.slot", *columns)
