"""Fixed folds of a table, chosen by the checksum of a key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether CRC-32 of the key's text, modulo ``folds``, is ``fold``; false for null keys."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def sampled(key: Column, rows: Column, limit: int) -> Column:
    """True for about ``limit`` of ``rows`` rows, the same ones on every run."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < F.lit(1_000_000.0 * limit) / rows
