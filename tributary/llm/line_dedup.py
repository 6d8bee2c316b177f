"""Remove passages that a document shares, line by line, with an earlier document.

A passage is a run of adjacent lines of at least ``min_words`` words. Documents that share one are
found through the hashes of their shortest such runs (a long line is one by itself): the first
document that holds a run is paired with every later holder, so a run in n documents gives n - 1
pairs and even the most frequent passage needs no limit. Short lines on their own pair nothing.

Each pair is aligned with patience diff: lines that are unique in both documents and come in the
same order tie the two together, and the stretches between them are aligned the same way. Common
blocks of at least ``min_words`` words are deleted from the later document. Passages that the
alignment can't tie, as they moved or their lines occur more than once, are looked up run by run. The first
holder of a run never loses it for that run's sake, so every passage stays somewhere.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tributary.llm.storage import ROW, packed, staged, staged_rows
from tributary.llm.words import SPACED, blocks, mixed, powers


def longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of pairs (sorted by the first number) that also rises in the second."""
    tops, ends, before = [], [], {}
    for pair in pairs:
        at = bisect_left(tops, pair[1])
        before[pair] = ends[at - 1] if at else None
        tops[at : at + 1], ends[at : at + 1] = [pair[1]], [pair]
    found, pair = [], ends[-1] if ends else None
    while pair:
        found.append(pair)
        pair = before[pair]
    return found[::-1]


def matches(a: list, b: list) -> list[tuple[int, int]]:
    """Aligned lines (index in a, index in b) of two lists, by patience diff."""
    found, stack = [], [(0, len(a), 0, len(b))]
    while stack:
        a0, a1, b0, b1 = stack.pop()
        if a0 >= a1 or b0 >= b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {line: i for i, line in enumerate(a[a0:a1], a0) if in_a[line] == 1 == in_b[line]}
        if not place:  # only repeated lines are common: tie equal repeats, counted from the top
            seen_a, seen_b = Counter(), Counter()
            for i in range(a0, a1):
                place[a[i], seen_a[a[i]]] = i
                seen_a[a[i]] += 1
            ties = []
            for j in range(b0, b1):
                if (i := place.get((b[j], seen_b[b[j]]))) is not None:
                    ties.append((j, i))
                seen_b[b[j]] += 1
            found += [(i, j) for j, i in longest_rising(ties)]
            continue
        ties = longest_rising([(j, place[b[j]]) for j in range(b0, b1) if b[j] in place])
        found += [(i, j) for j, i in ties]
        edges = [(b0 - 1, a0 - 1), *ties, (b1, a1)]
        stack += [(i + 1, k, j + 1, m) for (j, i), (m, k) in zip(edges, edges[1:])]
    return sorted(found, key=lambda pair: pair[1])


def shortest_runs(words: list[int], min_words: int) -> Iterator[tuple[int, int]]:
    """The shortest runs (first line, end) that reach ``min_words``, from each line on and up to each line.

    Every line of a block of that size lies in such a run within the block.
    """
    total = list(accumulate(words, initial=0))
    for i in range(len(words)):
        if (end := bisect_left(total, total[i] + min_words)) < len(total):
            yield i, end
        if (first := bisect_right(total, total[i + 1] - min_words) - 1) >= 0:
            yield first, i + 1


def repeated_lines(a: list[int], b: list[int], words: list[int], min_words: int) -> list[int]:
    """Indexes of the lines of ``b`` in common blocks of at least ``min_words`` words."""
    cut, block, size, last = set(), [], 0, None
    for i, j in [*matches(a, b), (None, None)]:
        if last is None or (i, j) != (last[0] + 1, last[1] + 1):
            if size >= min_words:
                cut.update(block)
            block, size = [], 0
        if j is not None:
            block.append(j)
            size += words[j]
            last = (i, j)
    known = set(a)
    if any(line in known and j not in cut for j, line in enumerate(b)):
        sizes = dict(zip(b, words))
        runs = {tuple(a[i:end]) for i, end in shortest_runs([sizes.get(line, 0) for line in a], min_words)}
        for j, end in shortest_runs(words, min_words):
            if tuple(b[j:end]) in runs:
                cut.update(range(j, end))
    return sorted(cut)


def lines_of(text: Column) -> Column:
    """Place in the text, hash and number of words of each line that has a word."""
    kind = pa.struct([("at", pa.int32()), ("hash", pa.int64()), ("words", pa.int32())])

    @arrow_udf("array<struct<at:int,hash:bigint,words:int>>")
    def run(texts: pa.Array) -> pa.Array:
        parts, counts = [], [np.zeros(1, np.int64)]
        for block in blocks(texts, SPACED):
            words = replace(block, data=block.raw).hashes()  # case counts
            up, down = powers(len(words))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)])])
            breaks = np.flatnonzero(block.raw == 10)
            line = np.searchsorted(breaks, block.starts)
            first = np.flatnonzero(np.diff(line, prepend=-1))
            last = np.append(first[1:], len(words))[: len(first)]
            holder = block.text_of(first)
            at = line[first] - np.searchsorted(breaks, block.bounds)[holder]
            parts.append((at, mixed((sums[last] - sums[first]) * down[first]).view(np.int64), last - first))
            counts.append(np.bincount(holder, minlength=len(block.counts)))
        columns = [pa.array(np.concatenate([np.zeros(0, np.int64), *x]), t.type) for x, t in zip(list(zip(*parts)) or [[]] * 3, kind)]
        offsets = pa.array(np.cumsum(np.concatenate(counts)), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, fields=list(kind)))

    return run(text)


def runs_of(hashes: Column, words: Column, min_words: int) -> Column:
    """Hashes of the ``shortest_runs`` of each document."""

    @arrow_udf("array<bigint>")
    def run(hashes: pa.Array, words: pa.Array) -> pa.Array:
        sizes = np.diff(hashes.offsets.to_numpy())
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        line, n = hashes.flatten().to_numpy().view(np.uint64), bounds[-1]
        holder, at = np.repeat(np.arange(len(sizes)), sizes), np.arange(n)
        total = np.concatenate([[0], np.cumsum(words.flatten().to_numpy().astype(np.int64))])
        up, down = powers(n)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(line * up[:n])])
        first = np.concatenate([at, np.searchsorted(total, total[1:] - min_words, side="right") - 1])
        end = np.concatenate([np.searchsorted(total, total[:-1] + min_words), at + 1])
        holder = np.concatenate([holder, holder])
        found = np.flatnonzero((first >= bounds[holder]) & (end <= bounds[holder + 1]))
        found = found[np.argsort(holder[found], kind="stable")]
        first, end = first[found], end[found]
        offsets = np.concatenate([[0], np.cumsum(np.bincount(holder[found], minlength=len(sizes)))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(mixed((sums[end] - sums[first]) * down[first]).view(np.int64)))

    return run(hashes, words)


def lines_to_cut(lines: DataFrame, min_words: int) -> DataFrame:
    """For documents (row_id, place, lines), the lines to delete: (row_id, cut)."""
    runs = runs_of(F.col("lines.hash"), F.col("lines.words"), min_words)
    each = lines.select("place", F.explode(F.array_distinct(runs)).alias("hash"))
    first = each.groupBy("hash").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").select("hash", "first")
    pairs = each.join(first, "hash").where("place > first").select("place", "first").distinct()
    earlier = lines.select(F.col("place").alias("first"), F.col("lines.hash").alias("a"))
    later = lines.select("place", "lines")

    @arrow_udf("array<int>")
    def common(a: pa.Array, b: pa.Array, words: pa.Array) -> pa.Array:
        return pa.array([repeated_lines(*x, min_words) for x in zip(a.to_pylist(), b.to_pylist(), words.to_pylist())], pa.list_(pa.int32()))

    found = pairs.join(earlier, "first").join(later, "place")
    found = found.select("place", F.col("lines.at").alias("at"), common("a", "lines.hash", "lines.words").alias("cut"))
    cut = found.select("place", F.explode(F.transform("cut", lambda i: F.get("at", i))).alias("line"))
    return cut.groupBy("place").agg(F.collect_set("line").alias("cut")).select(F.col("place.row_id").alias(ROW), "cut")


def deduplicated_lines(docs: DataFrame, min_words: int = 20, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every document with the passages removed that an earlier one holds.

    Earlier means a smaller key; null keys come last, and equal keys in the order of the rows.
    Returns struct ``doc`` (the input row, its text shortened), ``n_lines_cut`` and
    ``has_words`` (of what is left). Null texts stay null.
    """
    rows = staged_rows(packed(docs, None), "line-documents")
    place = F.struct(F.col(f"doc.`{key}`").isNull().alias("last"), F.col(f"doc.`{key}`").alias("key"), F.col(ROW).alias("row_id"))
    lines = staged(rows.select(place.alias("place"), lines_of(F.col(f"doc.`{text}`")).alias("lines")), "lines")
    lines = lines.where(F.size("lines") > 0)  # on what is written: a filter on the plan would hash the lines twice
    cuts = staged(lines_to_cut(lines, min_words), "line-cuts")

    @arrow_udf("string")
    def without(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        kept = []
        for value, cut in zip(texts.to_pylist(), cuts.to_pylist()):
            gone = set(cut or ())
            kept.append("\n".join(line for i, line in enumerate(value.split("\n")) if i not in gone) if gone else value)
        return pa.array(kept, pa.string())

    found = rows.join(cuts.hint("merge"), ROW, "left").withColumn("short", without(F.when(F.col("cut").isNotNull(), F.col(f"doc.`{text}`")), F.col("cut")))
    value = F.when(F.col("cut").isNotNull(), F.col("short")).otherwise(F.col(f"doc.`{text}`"))
    doc = F.struct(*[value.alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns])
    return found.select(doc.alias("doc"), F.coalesce(F.size("cut"), F.lit(0)).alias("n_lines_cut"), value.rlike(r"\S").alias("has_words"))


def without_repeated_lines(docs: DataFrame, min_words: int = 20, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The shortened documents; those that lost all their words are dropped."""
    found = deduplicated_lines(docs, min_words, text, key)
    return found.where((F.col("n_lines_cut") == 0) | F.col("has_words")).select("doc.*")
