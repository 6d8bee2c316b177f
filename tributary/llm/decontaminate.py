"""Find benchmark passages in training documents and take them out.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A
window is ``window`` consecutive words of a benchmark item; an item with fewer words is one
window. The hashes of all windows form a set that every task gets as a broadcast bit table
(at most ``MAX_BITS`` bits, whatever the size of the benchmark). Each document's windows are
looked up there; what hits is verified by a join on the window's words, so a false hit costs
time but never changes a result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tributary.llm.storage import ROW, packed, staged, staged_rows
from tributary.llm.words import ALPHANUMERIC, MULTIPLIER, Block, blocks, mixed

MAX_BITS = 1 << 26  # 8 MB
BITS_PER_WINDOW = 1 << 12
HITS = "array<struct<word:int,length:int,passage:string>>"


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words, from the hashes of the words."""
    n = len(words) - length + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    found = np.zeros(n, np.uint64)
    for i in range(length):
        found *= np.uint64(MULTIPLIER)
        found += words[i : i + n]
    return mixed(found + np.uint64(length))


def item_windows(text: Column, window: int) -> Column:
    """All windows of a benchmark item: words, length and hash of each."""

    @arrow_udf("array<struct<passage:string,length:int,hash:bigint>>")
    def run(texts: pa.Array) -> pa.Array:
        found = []
        for block in blocks(texts, ALPHANUMERIC):
            words = block.hashes()
            for first, n in zip(block.first.tolist(), block.counts.tolist()):
                length = min(window, n)
                hashes = window_hashes(words[first : first + n], length).view(np.int64).tolist() if n else []
                found.append([{"passage": block.passage(first + i, length), "length": length, "hash": h} for i, h in enumerate(hashes)])
        return pa.array(found, pa.list_(pa.struct([("passage", pa.string()), ("length", pa.int32()), ("hash", pa.int64())])))

    return run(text)


def hash_set(windows: DataFrame) -> tuple[np.ndarray, list[int]]:
    """The windows' hashes as a bit table of bounded size, and the lengths of the windows."""
    n, lengths = windows.agg(F.count("*"), F.collect_set("length")).first()
    size = min(MAX_BITS, max(1 << 16, 1 << int(n * BITS_PER_WINDOW).bit_length()))
    table = np.zeros(size // 8, np.uint8)
    byte, bit = F.shiftrightunsigned("slot", 3), F.expr("shiftleft(1, cast(slot & 7 as int))")
    slots = windows.select(F.col("hash").bitwiseAND(size - 1).alias("slot"))
    for row in slots.groupBy(byte.alias("byte")).agg(F.bit_or(bit).alias("bits")).toLocalIterator():
        table[row.byte] = row.bits
    return table, sorted(lengths)


def window_hits(block: Block, table: np.ndarray, lengths: list[int]) -> list[list[dict]]:
    """For each text of a block, its windows whose hash is in the table."""
    words, found = block.hashes(), [[] for _ in block.counts]
    mask = np.uint64(len(table) * 8 - 1)
    for length in lengths:
        slot = window_hashes(words, length) & mask
        at = np.flatnonzero(table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
        texts = block.text_of(at)
        inside = at + length <= block.first[texts + 1]
        for word, text in zip(at[inside].tolist(), texts[inside].tolist()):
            found[text].append({"word": word - int(block.first[text]), "length": length, "passage": block.passage(word, length)})
    return found


def scanned(text: Column, table: np.ndarray, lengths: list[int], spark) -> Column:
    """Number of words and possible hits of each document."""
    shared = spark.sparkContext.broadcast(table)

    @arrow_udf(f"struct<n_words:bigint,hits:{HITS}>")
    def run(texts: pa.Array) -> pa.Array:
        counts, hits = [np.zeros(0, np.int64)], []
        for block in blocks(texts, ALPHANUMERIC):
            counts.append(block.counts)
            hits += window_hits(block, shared.value, lengths)
        kind = pa.list_(pa.struct([("word", pa.int32()), ("length", pa.int32()), ("passage", pa.string())]))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.array(hits, kind)], names=["n_words", "hits"])

    return run(text)


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text", item_key: str = "item_id", keep: list[str] | None = None) -> DataFrame:
    """Every document with the benchmark items and words that it shares.

    Returns struct ``doc`` (the input row, or its columns ``keep``), ``n_words``, ``spans`` (array of first word and
    length of each occurring window, by position) and ``items`` (distinct keys of the items
    with occurring windows, sorted as strings). Null texts have no words; repeated rows are
    judged one by one; items with a null key take out passages but are not listed.
    """
    spark = docs.sparkSession
    windows = items.select(F.col(f"`{item_key}`").cast("string").alias("item"), F.explode(item_windows(F.col(f"`{text}`"), window)).alias("w"))
    windows = staged(windows.select("item", "w.*").distinct(), "benchmark-windows")
    table, lengths = hash_set(windows)
    rows = staged_rows(packed(docs, keep, scan=scanned(docs[f"`{text}`"], table, lengths, spark)), "scanned")
    hits = rows.select(ROW, F.explode("scan.hits").alias("hit")).select(ROW, "hit.*")
    known = windows.groupBy("passage", "length").agg(F.collect_set("item").alias("items"))
    true = hits.join(known, ["passage", "length"])
    found = true.groupBy(ROW).agg(
        F.array_sort(F.collect_set(F.struct("word", "length"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    empty_spans, empty_items = F.expr("cast(array() as array<struct<word:int,length:int>>)"), F.expr("cast(array() as array<string>)")
    return rows.join(found.hint("merge"), ROW, "left").select(
        "doc", F.col("scan.n_words").alias("n_words"),
        F.coalesce("spans", empty_spans).alias("spans"), F.coalesce("items", empty_items).alias("items"),
    )


def words_hit(spans: Column) -> Column:
    """Number of words inside any of the spans, which come sorted by position."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(state: Column, span: Column) -> Column:
        end = F.greatest(state["end"], span["word"] + span["length"])
        return F.struct(end.alias("end"), (state["n"] + end - F.greatest(state["end"], span["word"])).alias("n"))

    return F.aggregate(spans, start, add, lambda state: state["n"])


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the words of the spans and the characters between those words."""

    @arrow_udf("string")
    def run(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        kept = []
        for value, spans in zip(texts, cuts):
            spans = spans.as_py()
            if spans:
                block = next(blocks(pa.array([value.as_py()]), ALPHANUMERIC))
                raw, keep = value.as_py().encode(), np.ones(len(block.data), bool)
                for span in spans:
                    keep[block.starts[span["word"]] : block.ends[span["word"] + span["length"] - 1]] = False
                kept.append(np.frombuffer(raw, np.uint8)[keep[: len(raw)]].tobytes().decode("utf-8", "replace"))
            else:
                kept.append(value.as_py())
        return pa.array(kept, pa.string())

    return run(text, spans)


def decontaminated(docs: DataFrame, items: DataFrame, window: int = 10, action: str = "documents", text: str = "text", item_key: str = "item_id") -> DataFrame:
    """The documents without benchmark passages.

    ``action``: "documents" drops every document that shares a window, "spans" cuts the
    shared words out and keeps the rest.
    """
    if action not in ("documents", "spans"):
        raise ValueError("action must be 'documents' or 'spans'")
    found = find_contamination(docs, items, window, text, item_key)
    if action == "documents":
        return found.where(F.size("spans") == 0).select("doc.*")
    cut = without_spans(F.col(f"doc.`{text}`"), F.col("spans"))
    return found.select(*[cut.alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns])
