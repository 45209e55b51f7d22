"""Words and their hashes, as Spark expressions and as numpy code for whole batches of texts.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
GAP = r"[\x20\x09-\x0D]+"

#: Bytes of text that are hashed at once; bounds the memory of a task whatever a text's length.
BLOCK_BYTES = 1 << 20


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def unused(rows: DataFrame, name: str) -> str:
    """A name like this one that no column has."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def mix_bits(x: np.ndarray) -> np.ndarray:
    """Finaliser of splitmix64: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE = mix_bits(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_IN_WORD = ~np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_powers: dict[str, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next block."""
    key = str(base)
    if len(_powers.get(key, ())) < n:
        steps = np.full(max(n, BLOCK_BYTES + 4096), base, dtype=np.uint64)
        steps[0] = 1
        _powers[key] = np.multiply.accumulate(steps)
    return _powers[key][:n]


class Spans:
    """Hashes of byte ranges of one block, each in constant time from running sums."""

    def __init__(self, block: np.ndarray):
        n = len(block)
        self.total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE[block] * _power(_BASE, n), out=self.total[1:])
        self.shift = _power(pow(_BASE, -1, 1 << 64), n + 1)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix_bits((self.total[end] - self.total[start]) * self.shift[start])


def word_bounds(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word."""
    inside = np.zeros(len(block) + 2, dtype=bool)
    inside[1:-1] = _IN_WORD[block]
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    return edge[::2], edge[1::2]


def blocks(data: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Offset and bytes of consecutive pieces that end at a gap between words."""
    whole, at = np.frombuffer(data, dtype=np.uint8), 0
    while at < len(whole):
        end = at + BLOCK_BYTES
        while end < len(whole) and _IN_WORD[whole[end]]:
            ahead = np.flatnonzero(~_IN_WORD[whole[end : end + 4096]])
            end += int(ahead[0]) if len(ahead) else 4096
        yield at, whole[at:end]
        at = end


def hashed_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 64-bit hash of every word of the texts, A-Z in lower case."""
    data = b"\n".join(t or b"" for t in texts).lower()
    first = np.cumsum([0] + [len(t or b"") + 1 for t in texts[:-1]])
    number, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for at, block in blocks(data):
        start, end = word_bounds(block)
        number.append(np.searchsorted(first, start + at, side="right") - 1)
        hashes.append(Spans(block).hash(start, end))
    return np.concatenate(number), np.concatenate(hashes)


def run_hashes(found: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each word on, from two overlapping halves."""
    size, out = 1, found
    while 2 * size <= n:
        out, size = mix_bits(out[:-size] * np.uint64(0x9E3779B97F4A7C15) + out[size:]), 2 * size
    return mix_bits(out[: max(len(found) - n + 1, 0)] * np.uint64(0xD6E8FEB86659FD93) + out[n - size :])


def hash_bound(wanted: int, rows: int) -> int:
    """About ``wanted`` of the rows, and hardly ever fewer, have a 64-bit hash up to this one."""
    share = min(1.0, (wanted + 6 * wanted**0.5 + 10) / max(rows, 1))
    return min(int(2**64 * share) - 2**63, 2**63 - 1)


def portions(sizes: list[int], most: int = 4 * BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with at most ``most`` bytes together; a longer text stands alone."""
    start = total = 0
    for i, n in enumerate(sizes):
        if total and total + n > most:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(sizes):
        yield start, len(sizes)


def read_portions(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes | None]]]:
    """First row and texts of each portion; only one portion at a time is copied out of the batch."""
    data = texts.cast(pa.binary())
    for a, b in portions(pc.fill_null(pc.binary_length(data), 0).to_pylist(), most):
        yield a, data.slice(a, b - a).to_pylist()
