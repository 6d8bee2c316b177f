"""Judge URLs by a list of sites, through a blocked Bloom filter and an exact join.

An entry of the list is a host with a path, such as ``example.com/en/``. It fits a URL whose
host is the entry's or a subdomain of it and whose path starts with the entry's path. Paths of
entries end with ``/``, or name a whole path.

Each distinct URL is taken apart into the entries that could fit it: every parent domain with
every leading part of its path. These candidates meet the Bloom filter of the list, which
most cannot pass, and what passes is joined with the list itself, so false hits do no harm.
The filter is a table of blocks of 256 bits; a candidate looks at one block only. It has at
most ``MAX_BLOCKS`` blocks, whatever the length of the list, so it may be broadcast.
All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.storage import packed

MAX_BLOCKS = 1 << 18  # 8 MB of bits
ENTRIES_PER_BLOCK = 16
WORDS = 4  # 64-bit words of a block; an entry sets one bit in each


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def bloom_place(entry: Column, blocks: int) -> list[Column]:
    """The entry's block and its bit in each word of the block."""
    block = F.pmod(F.xxhash64(entry), F.lit(blocks)).alias("block")
    marks = F.xxhash64(entry, F.lit("bits"))
    bits = [F.shiftright(marks, 6 * i).bitwiseAND(63).cast("int") for i in range(WORDS)]
    return [block, *[F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias(f"bit{i}") for i, bit in enumerate(bits)]]


def bloom_filter(entries: DataFrame) -> tuple[DataFrame, int]:
    """Blocks of the filter for column ``entry``, and how many there are."""
    blocks = min(MAX_BLOCKS, 1 + entries.count() // ENTRIES_PER_BLOCK)
    placed = entries.select(*bloom_place(F.col("entry"), blocks))
    return placed.groupBy("block").agg(*[F.bit_or(f"bit{i}").alias(f"word{i}") for i in range(WORDS)]), blocks


def candidates(host: Column, path: Column) -> Column:
    """All entries that could fit: parent domains with leading parts of the path."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = F.split(path, "/")
    leading = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.concat(F.array_join(F.slice(parts, F.lit(1), i), "/"), F.when(i < F.size(parts), "/").otherwise("")))
    return F.array_distinct(F.flatten(F.transform(domains, lambda d: F.transform(leading, lambda p: F.concat(d, p)))))


def judged(pages: DataFrame, entries: DataFrame, default: str = "allow", url: str = "url", keep: list[str] | None = None) -> DataFrame:
    """Every URL with the entry that decides on it.

    ``entries``: ``entry``, ``verdict`` and ``rank``; of the entries that fit a URL, the one
    with the highest rank wins, then the longest, then the one that sorts last. Returns struct
    ``doc`` (the input row, or its columns ``keep``), ``host``, ``path``, ``entry`` (null if
    none fits), ``rank`` and ``verdict`` (``default`` if none fits). URLs that are null or have
    no ``://`` have an empty host and path, and no entry fits them.
    """
    entries = entries.where(F.col("entry").isNotNull()).groupBy("entry").agg(F.max(F.struct("rank", "verdict")).alias("best")).select("entry", "best.*")
    bloom, blocks = bloom_filter(entries)
    rows = packed(pages, keep, host=host_of(pages[f"`{url}`"]), path=path_of(pages[f"`{url}`"]))
    # A URL that repeats, however often, is judged once.
    sites = rows.select("host", "path").where("host <> ''").distinct()
    tried = sites.select("host", "path", F.explode(candidates(F.col("host"), F.col("path"))).alias("entry"))
    tried = tried.select("host", "path", "entry", *bloom_place(F.col("entry"), blocks)).join(F.broadcast(bloom), "block")
    possible = tried.where(" and ".join(f"(word{i} & bit{i}) = bit{i}" for i in range(WORDS))).select("host", "path", "entry")
    best = F.max(F.struct("rank", F.length("entry").alias("length"), "entry", "verdict")).alias("best")
    found = possible.join(entries, "entry").groupBy("host", "path").agg(best).select("host", "path", "best.entry", "best.rank", "best.verdict")
    return rows.join(found, ["host", "path"], "left").select("doc", "host", "path", "entry", "rank", F.coalesce("verdict", F.lit(default)).alias("verdict"))
