"""SimHash near-duplicates, found through the anchor points of a covering code.

Every text gets a 64-bit fingerprint: the bit-wise majority over the hashes of its word
shingles. Two texts are linked when their fingerprints differ in at most ``max_bits`` bits.

Search. The 64 bits are cut into three blocks. Of any two linked fingerprints, the two
blocks that differ least differ in at most two thirds of ``max_bits`` together, so the
search runs once for each pair of blocks with that smaller threshold T. The anchors of a
pair are the code words of the perfect binary Golay code (length 23, covering radius 3) in
either block: 2^24 anchors. Every fingerprint goes to all anchors within the covering radius
plus half of T. That suffices: the point halfway between two linked fingerprints has its own
anchor within the covering radius, and both lie half of T from that point. Fingerprints that
meet at an anchor are compared in full.

Scale. Only distinct fingerprints are searched, so exact copies cost nothing. An anchor with
more fingerprints than ``CHUNK`` is split into chunks, and each pair of chunks is compared as
a group of its own: tasks hold at most two chunks and no link is lost. A group hands on a
spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tributary.llm.components import smallest_reachable
from tributary.llm.storage import ROW, packed, staged, staged_rows
from tributary.llm.words import SPACED, Block, blocks

CHUNK = 4096
CODE_BITS, RADIUS, GENERATOR = 23, 3, 0b101011100011  # the binary Golay code
BLOCKS = ((0, 22), (22, 21), (43, 21))  # first bit and number of bits
LANES = np.uint64(0x0101010101010101)


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """SimHash of a text as a signed 64-bit number.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Shingles are
    hashed with XXH64 (seed 42), repeats included; a text with fewer words is one shingle.
    A bit is set when over half the hashes have it. Null and wordless texts give 0.
    """

    @arrow_udf("bigint")
    def run(texts: pa.Array) -> pa.Array:
        found = np.zeros(len(texts), np.uint64)
        for block in blocks(texts, SPACED):
            found[block.first_text : block.first_text + len(block.counts)] = block_fingerprints(block, shingle)
        return pa.array(found.view(np.int64))

    return run(text)


def block_fingerprints(block: Block, shingle: int) -> np.ndarray:
    """Fingerprints of the texts of one block."""
    after = np.concatenate([[False], block.in_word[:-1]])
    kept = block.in_word | after  # each word and one byte after it
    data = np.where(block.in_word[kept], block.data[kept], 32).astype(np.uint8).tobytes()
    at = np.concatenate([[0], np.cumsum(block.ends - block.starts + 1)])
    counts, words = block.counts, np.arange(len(block.starts))
    limit = np.repeat(block.first[1:], counts)
    short = np.repeat((counts < shingle) & (counts > 0), counts) & (words == np.repeat(block.first[:-1], counts))
    begins = words[(words + shingle <= limit) | short]
    stops = np.minimum(begins + shingle, limit[begins])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], 42) for a, b in zip(at[begins].tolist(), (at[stops] - 1).tolist())), np.uint64, len(begins))
    return majority(hashes, np.where(counts >= shingle, counts - shingle + 1, np.minimum(counts, 1)))


def majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, the bits set in over half of them."""
    result = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(counts)
    if not len(some):
        return result
    n = counts[some]
    # Byte-wide counters hold up to 255, so long runs are summed in pieces.
    pieces = -(-n // 255)
    first_piece = np.cumsum(pieces) - pieces
    inner = np.arange(pieces.sum()) - np.repeat(first_piece, pieces)
    cuts = np.repeat(np.cumsum(n) - n, pieces) + 255 * inner
    for lane in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(lane)) & LANES, cuts)
        ones = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8), first_piece, axis=0, dtype=np.int64)
        for byte in range(8):
            result[some] |= (2 * ones[:, byte] > n).astype(np.uint64) << np.uint64(8 * byte + lane)
    return result


def syndrome(values: np.ndarray) -> np.ndarray:
    """Remainders modulo the code's generator; equal for values that differ by a code word."""
    found = np.zeros(len(values), np.int64)
    for bit in range(CODE_BITS):
        rest = 1 << bit
        for high in range(CODE_BITS - 1, 10, -1):
            if rest >> high & 1:
                rest ^= GENERATOR << (high - 11)
        found ^= np.where(values >> bit & 1, rest, 0)
    return found


@functools.cache
def anchor_steps(excess: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Steps from a value to its anchors up to ``RADIUS + excess`` bits away.

    Returns all steps sorted by syndrome and their excess over the radius, and where each
    syndrome begins.
    """
    steps = [(sum(1 << b for b in bits), max(0, weight - RADIUS)) for weight in range(RADIUS + excess + 1) for bits in combinations(range(CODE_BITS), weight)]
    step, over = np.array(steps, np.int64).T
    kind = syndrome(step)
    order = np.argsort(kind, kind="stable")
    return step[order], over[order], np.searchsorted(kind[order], np.arange(2**11 + 1))


def anchors(values: np.ndarray, excess: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All anchors of each value: index of the value, anchor, excess distance."""
    step, over, begin = anchor_steps(excess)
    kind = syndrome(values)
    n = begin[kind + 1] - begin[kind]
    index = np.repeat(np.arange(len(values)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begin[kind], n)
    return index, values[index] ^ step[at], over[at]


def anchor_keys(max_bits: int):
    """Arrow UDF: the anchors that a fingerprint is replicated to, each as one number."""
    reach = -(-(2 * max_bits // 3) // 2)

    @arrow_udf("array<bigint>")
    def run(prints: pa.Array) -> pa.Array:
        values = prints.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        parts = [((values >> np.uint64(at)) & np.uint64((1 << bits) - 1)).astype(np.int64) for at, bits in BLOCKS]
        rows, keys = [], []
        for number, (a, b) in enumerate(combinations(range(len(BLOCKS)), 2)):
            row, anchor, used = anchors(parts[a], reach)
            inner, other, more = anchors(parts[b][row], reach)
            near = used[inner] + more <= reach
            rows.append(row[inner][near])
            keys.append((number << 2 * CODE_BITS) | (anchor[inner][near] << CODE_BITS) | other[near])
        row, key = np.concatenate(rows), np.concatenate(keys)
        order = np.argsort(row, kind="stable")
        offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(values)))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(key[order]))

    return run


def group_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A spanning forest of the links within one group of distinct fingerprints."""
    rest = prints
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            here = queue.pop()
            near = np.bitwise_count(rest ^ here) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                queue.extend(found)
                yield np.full(len(found), here), found


def links_at_anchors(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of each group; the rows come sorted by group."""
    names = ["anchor", "part", "print"]

    def compare(columns: list[np.ndarray]) -> pa.RecordBatch:
        *group, prints = columns
        prints = prints.view(np.uint64)
        new = np.ones(len(prints), bool)
        new[1:] = (group[0][1:] != group[0][:-1]) | (group[1][1:] != group[1][:-1])
        begin = np.flatnonzero(new)
        sizes = np.diff(np.append(begin, len(prints)))
        a, b = [], []
        for size in range(2, 9):  # small groups are by far the most: all of a size at once
            at = begin[sizes == size]
            for i, j in combinations(range(size), 2):
                x, y = prints[at + i], prints[at + j]
                near = np.bitwise_count(x ^ y) <= max_bits
                a.append(x[near])
                b.append(y[near])
        for at, size in zip(begin[sizes > 8], sizes[sizes > 8]):
            for x, y in group_links(prints[at : at + size], max_bits):
                a.append(x)
                b.append(y)
        a, b = (np.concatenate([np.zeros(0, np.uint64), *x]).view(np.int64) for x in (a, b))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    held = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        columns = [np.concatenate([h, batch.column(n).to_numpy()]) for h, n in zip(held, names)]
        if not len(columns[0]):
            continue
        open_group = (columns[0] == columns[0][-1]) & (columns[1] == columns[1][-1])
        cut = int(np.argmax(open_group))  # the last group may go on in the next batch
        held = [c[cut:] for c in columns]
        if cut:
            yield compare([c[:cut] for c in columns])
    if len(held[0]):
        yield compare(held)


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints of column ``print`` at most ``max_bits`` apart."""
    if not 0 <= max_bits <= 6:
        raise ValueError("max_bits must lie between 0 and 6")
    at = staged(prints.select("print", F.explode(anchor_keys(max_bits)("print")).alias("anchor")), "anchors")
    sizes = at.groupBy("anchor").count()
    crowded = sizes.where(F.col("count") > CHUNK).select("anchor", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("print"), "chunks").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    split = at.join(crowded, "anchor").select("anchor", "print", own.alias("own"), "chunks", other.alias("other"))
    pairs = split.select("anchor", (F.least("own", "other") * F.col("chunks") + F.greatest("own", "other") + 1).cast("long").alias("part"), "print")
    whole = at.join(crowded, "anchor", "left_anti").select("anchor", F.lit(0).cast("long").alias("part"), "print")
    grouped = whole.unionByName(pairs).repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    return grouped.mapInArrow(lambda batches: links_at_anchors(batches, max_bits), "a bigint, b bigint").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4, text: str = "text", key: str = "doc_id", keep: list[str] | None = None) -> DataFrame:
    """Every document with its ``fingerprint`` and the smallest key of its group of near-duplicates.

    Returns struct ``doc`` (the input row, or its columns ``keep``), ``row_id``, ``print``, ``root`` (one fingerprint of the group)
    and ``component_id``, one row per input row, also for repeated rows. Null and wordless
    texts share fingerprint 0 and so one group. A group whose keys are all null has a null
    ``component_id``.
    """
    rows = staged_rows(packed(docs, keep, print=fingerprint(docs[f"`{text}`"], shingle)), "fingerprints")
    smallest = rows.groupBy("print").agg(F.min(f"doc.`{key}`").alias("component_id"))
    links = fingerprint_links(smallest.select("print"), max_bits)
    groups = smallest.join(smallest_reachable(links).withColumnRenamed("node", "print"), "print", "left")
    groups = groups.withColumn("root", F.coalesce("root", "print"))
    keys = groups.groupBy("root").agg(F.min("component_id").alias("component_id"))
    return rows.join(groups.select("print", "root").join(keys, "root"), "print")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One document of each group stays: the one with the smallest key, or one of them if that repeats."""
    numbered = near_duplicate_groups(docs, shingle, max_bits, text, key)
    order = F.struct(F.col(f"doc.`{key}`").isNull(), F.col(f"doc.`{key}`").alias("key"), F.col(ROW).alias("row_id"))
    first = numbered.groupBy("root").agg(F.min(order).alias("first"))
    kept = first.select(F.col("first.row_id").alias("row_id"))
    return numbered.select(ROW, "doc").join(kept.hint("merge"), ROW, "left_semi").select("doc.*")
