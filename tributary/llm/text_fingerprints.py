"""I-Match fingerprints: texts that share nearly all their telling terms get like fingerprints.

Very common terms say nothing about a text, and very rare ones are often slips, so only terms
within a band of inverse document frequency count. The distinct terms of a text are sorted,
and those that fall into a randomised subset of the lexicon are hashed to one signature; a
small edit changes the signatures of only those subsets that hold a changed term. There are
``SUBSETS`` subsets, each at rates of one half, a quarter, an eighth and so on of the lexicon.
A text uses the two rates that leave it about one term for each subset, so that short and long
texts stand the same share of edits.

Scale. Documents are counted for 2^22 buckets of term hashes instead of for each term, so the
counts and the band keep their size however large the vocabulary grows. Terms of one bucket
share their fate. A bucket collects, beside its own term, a 2^-22 part of all pairs of
document and term: for documents of a few hundred distinct terms, far less than the band's
lower limit at any number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tributary.llm.words import MULTIPLIER, SPACED, Block, blocks, mixed

BUCKET_BITS, RANGE_BITS = 22, 12
SUBSETS, GROUP = 32, 8  # subsets, and how many of them together give one vote of a comparison
SIGNATURE_DIGITS = 4


@dataclass(frozen=True)
class Band:
    """The buckets of terms that count, as packed bits."""

    bits: bytes

    def holds(self, terms: np.ndarray) -> np.ndarray:
        at = (terms >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        return (np.frombuffer(self.bits, np.uint8)[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)


def distinct_terms(block: Block, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each distinct term (of the ``chosen`` words), sorted by both."""
    terms = block.hashes()
    texts = np.repeat(np.arange(len(block.counts)), block.counts)
    if chosen is not None:
        terms, texts = terms[chosen], texts[chosen]
    order = np.lexsort((terms, texts))
    terms, texts = terms[order], texts[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (texts[1:] != texts[:-1])
    return texts[new], terms[new]


def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents for each bucket of terms, cut into ranges of buckets that hold any."""
    found = np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        for block in blocks(batch.column(0), SPACED):
            texts, terms = distinct_terms(block)
            pairs = np.unique(texts << BUCKET_BITS | (terms >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
            at, n = np.unique(pairs & (1 << BUCKET_BITS) - 1, return_counts=True)
            found[at] += n
    ranges = found.reshape(-1, 1 << RANGE_BITS)
    some = np.flatnonzero(ranges.any(axis=1))
    for part in np.array_split(some, max(1, len(some) // 128)):
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array([ranges[i].tobytes() for i in part], pa.binary())], names=["range", "counts"])


def buckets_in_band(least: float, most: float):
    """For ``mapInArrow``: adds the counts of each range, which come one after another, and packs which buckets lie in the band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed_band() -> pa.RecordBatch:
            bits = np.packbits((total >= least) & (total <= most)).tobytes()
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([bits], pa.binary())], names=["range", "bits"])

        current, total = None, None
        for batch in batches:
            for number, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                if number != current:
                    if current is not None:
                        yield packed_band()
                    current, total = number, np.zeros(1 << RANGE_BITS, np.int64)
                total += np.frombuffer(counts.as_buffer(), np.int64)
        if current is not None:
            yield packed_band()

    return run


def term_band(docs: DataFrame, text: str = "text", lowest: float = 5.0, highest: float = 11.0) -> Band:
    """The terms whose inverse document frequency, in bits, lies between ``lowest`` and ``highest``.

    All documents are counted, null and empty ones included. Without documents the band is empty.
    """
    n = docs.count()
    counts = docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(count_buckets, "range int, counts binary")
    ordered = counts.repartition(F.col("range")).sortWithinPartitions("range")
    found = ordered.mapInArrow(buckets_in_band(n * 2.0**-highest, max(1.0, n * 2.0**-lowest)), "range int, bits binary").collect()
    bits = np.zeros((1 << BUCKET_BITS - RANGE_BITS, 1 << RANGE_BITS - 3), np.uint8)
    for row in found:
        bits[row["range"]] = np.frombuffer(row["bits"], np.uint8)
    return Band(bits.tobytes())


def signatures(texts: np.ndarray, terms: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Level of each text, and its signatures under all subsets at the two rates of that level (0: no term)."""
    counts = np.bincount(texts, minlength=n_texts)
    level = np.frexp(np.maximum(counts, 1))[1] - 1  # the terms' number, as a power of two
    result = np.zeros((n_texts, 2, SUBSETS), np.uint64)
    some = np.flatnonzero(counts)
    if len(some):
        begins = np.cumsum(counts)[some] - counts[some]
        limit = np.uint64(2**63) >> level[texts].astype(np.uint64)
        for subset in range(SUBSETS):
            drawn = mixed(terms ^ np.uint64((subset + 1) * MULTIPLIER % 2**64))
            value = mixed(drawn)
            for rate in (0, 1):
                inside = drawn >> np.uint64(1 - rate) < limit
                total = np.add.reduceat(np.where(inside, value, np.uint64(0)), begins)
                held = np.logical_or.reduceat(inside, begins)
                result[some, rate, subset] = np.where(held, mixed(total) % np.uint64(16**SIGNATURE_DIGITS - 1) + np.uint64(1), np.uint64(0))
    return np.where(counts > 0, level + 1, 0), result


def fingerprints(texts: pa.Array, band: Band) -> pa.Array:
    """The fingerprint of each text: two digits for its level, then ``SIGNATURE_DIGITS`` for each signature.

    A text without any term in the band is described by all its terms. Null, empty and
    white-space texts have zeros only. Equal texts have equal fingerprints.
    """
    found: list[str] = []
    for block in blocks(texts, SPACED):
        n = len(block.counts)
        inside = band.holds(block.hashes())
        sums = np.concatenate([[0], np.cumsum(inside)])
        bare = sums[block.first[1:]] == sums[block.first[:-1]]
        level, signs = signatures(*distinct_terms(block, inside | np.repeat(bare, block.counts)), n)
        digits = signs.astype(">u2").reshape(n, -1).tobytes().hex()
        width = 2 * SUBSETS * SIGNATURE_DIGITS
        found += [f"{v:02x}{digits[i * width:(i + 1) * width]}" for i, v in enumerate(level.tolist())]
    return pa.array(found, pa.string())


def likenesses(a: pa.Array, b: pa.Array) -> pa.Array:
    """How alike two fingerprints are, from 0 to 1 (equal ones: 1; null if one is null).

    Subsets vote in groups of ``GROUP``: a group agrees if any of its signatures does. Texts
    whose numbers of terms differ by more than a factor of four have no rate in common: 0.
    """
    found = []
    for x, y in zip(a.to_pylist(), b.to_pylist()):
        if x is None or y is None or x == y:
            found.append(None if x is None or y is None else 1.0)
            continue
        levels = int(x[:2], 16), int(y[:2], 16)
        if not min(levels) or abs(levels[0] - levels[1]) > 1:
            found.append(0.0)
            continue
        signs = [np.frombuffer(bytes.fromhex(s[2:]), ">u2").reshape(2, SUBSETS) for s in (x, y)]
        first, second = (s[max(levels) - v:][: 2 - abs(levels[0] - levels[1])] for s, v in zip(signs, levels))
        agree = ((first == second) & (first > 0)).reshape(-1, GROUP)
        found.append(float(agree.any(axis=1).mean()))
    return pa.array(found, pa.float64())


def fingerprint(text: Column, band: Band) -> Column:
    """As ``fingerprints``, for a column."""
    return arrow_udf(lambda texts: fingerprints(texts, band), "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """As ``likenesses``, for two columns of fingerprints."""
    return arrow_udf(likenesses, "double")(a, b)


def document_fingerprints(docs: DataFrame, text: str = "text", lowest: float = 5.0, highest: float = 11.0, name: str = "fingerprint") -> DataFrame:
    """The input rows with their fingerprint in a new (or replaced) column ``name``."""
    return docs.withColumn(name, fingerprint(F.col(f"`{text}`").cast("string"), term_band(docs, text, lowest, highest)))
