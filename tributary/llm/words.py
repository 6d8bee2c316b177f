"""Split many texts into words at once, on their UTF-8 bytes, inside Arrow UDFs.

Bytes from 0x80 up belong to non-ASCII characters and count as word characters in both
word kinds, so no decoding is needed. A-Z is lower-cased. Work goes through the texts in
blocks of about 256 KB, as the working arrays of a block take some 50 times its size; only a
single longer text makes a longer block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
MULTIPLIER = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _word_bytes(separators: list[tuple[int, int]]) -> np.ndarray:
    table = np.ones(256, bool)
    for first, last in separators:
        table[first : last + 1] = False
    return table


#: Words of any characters but ASCII white space.
SPACED = _word_bytes([(0x20, 0x20), (0x09, 0x0D)])
#: Words of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = _word_bytes([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Block:
    """Words of the texts ``first_text`` to ``first_text + len(counts)``."""

    first_text: int
    raw: np.ndarray  # the texts' bytes, a line feed between texts
    bounds: np.ndarray  # where each text begins, then the end
    data: np.ndarray  # the same bytes, lower-cased
    in_word: np.ndarray  # for each byte, whether it belongs to a word
    starts: np.ndarray  # of each word
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word, then the number of words
    _sums: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """Index (within the block) of the text that holds each given word."""
        return np.searchsorted(self.first, words, side="right") - 1

    def hashes(self, prefix: int = 0) -> np.ndarray:
        """A 64-bit hash of each word's bytes, or of its first ``prefix`` bytes."""
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((self.data.astype(np.uint64) + 1) * powers(len(self.data))[0][: len(self.data)], out=self._sums[1:])
        ends = np.minimum(self.ends, self.starts + prefix) if prefix else self.ends
        return mixed((self._sums[ends] - self._sums[self.starts]) * powers(len(self.data))[1][self.starts])

    def passage(self, word: int, length: int) -> str:
        """``length`` words from ``word`` on, one space between them."""
        spans = zip(self.starts[word : word + length], self.ends[word : word + length])
        return b" ".join(self.data[a:b].tobytes() for a, b in spans).decode("utf-8", "replace")


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    if len(_powers["up"]) <= length:
        for key, base in (("up", MULTIPLIER), ("down", pow(MULTIPLIER, -1, 1 << 64))):
            table = np.full(max(length, BLOCK_BYTES + 4096), base, np.uint64)
            table[0] = 1
            _powers[key] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the differences of hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) ^ h


def blocks(texts: pa.Array, word_bytes: np.ndarray) -> Iterator[Block]:
    """The words of all texts, block by block and in order; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    total = np.concatenate([[0], np.cumsum(sizes)])
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(total, total[at] + BLOCK_BYTES, side="right")) - 1)
        part = texts.slice(at, to - at)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, to - at], pa.int32()), part), "\n")
        raw = np.frombuffer(joined[0].as_buffer(), np.uint8)
        in_word = word_bytes[raw]
        edge = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        starts, ends = edge[::2], edge[1::2]
        bounds = np.minimum(total[at : to + 1] - total[at], len(raw))
        yield Block(at, raw, bounds, _LOWER[raw], in_word, starts, ends, np.searchsorted(starts, bounds))
        at = to
