"""Whole-column text scanning with NumPy, for functions run by ``mapInArrow``.

Texts are read straight from Arrow's buffers as UTF-8 bytes. Words are runs of bytes other
than space and 0x09-0x0D; since UTF-8 uses those bytes for these characters alone, cutting
bytes equals cutting characters. A-Z count as a-z. A word's hash is a polynomial of its bytes
modulo 2**64, mixed afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21
"""Bytes of text worked on at once; a longer text makes a chunk of its own."""

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one-to-one)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_CODES[SPACE] = 0
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, ``n`` of each at least."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, CHUNK_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into chunks of about ``size`` bytes: (first row, bytes, row offsets into the bytes).

    Nulls read as empty texts. ``offsets`` has one entry more than the chunk has rows.
    """
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        end = min(end, len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


class Words:
    """The words of one chunk: byte ``starts`` and ``ends``, and ``firsts``: each row's first word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        inner = ~SPACE[data]
        full = offsets[:-1][offsets[:-1] < offsets[1:]]
        first = inner.copy()
        first[1:] &= ~inner[:-1]
        first[full] = inner[full]
        last = inner.copy()
        last[:-1] &= ~inner[1:]
        closing = offsets[1:][offsets[:-1] < offsets[1:]] - 1
        last[closing] = inner[closing]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.firsts = np.searchsorted(self.starts, offsets)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash for each word, case folded for A-Z."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        up, down = _power_tables(len(self.data))
        sums = np.add.reduceat(_CODES[self.data] * up[:len(self.data)], self.starts)
        return mix(sums * down[self.starts])


def run_hashes(words: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within a row, and each row's first run.

    A row with fewer words, but one at least, has a single run: its whole sequence.
    """
    counts = np.diff(firsts)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(runs)])
    row = np.repeat(np.arange(len(counts)), runs)
    at = firsts[:-1][row] + np.arange(starts[-1]) - starts[:-1][row]
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        part = padded[at + k]
        part[at + k >= firsts[1:][row]] = 0
        total = mix(total * np.uint64(0xD6E8FEB86659FD93) + part + np.uint64(k + 1))
    return total, starts


_BYTES = mix(np.arange(257, 513, dtype=np.uint64)) | np.uint64(1)


class Strings:
    """Hashes of any byte strings within one chunk."""

    def __init__(self, data: np.ndarray):
        self.up, self.down = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * self.up[:len(data)], out=self.sums[1:])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every ``width`` bytes in a row, by start."""
        count = max(len(self.sums) - width, 0)
        return mix((self.sums[width:] - self.sums[:count]) * self.down[:count] + np.uint64(width))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each string; equal to that of an equal window."""
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))
