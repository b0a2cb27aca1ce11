"""Words of whole Arrow text columns, hashed with numpy.

A word is a longest run of bytes that are not separators; by default the
separators are the six ASCII white-space characters.  All functions work on
the UTF-8 bytes of a column, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Everything but ASCII letters, digits and the bytes of non-ASCII characters.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Scripts written without spaces, by code point: Thai to Burmese, Khmer, Chinese and Japanese.
UNSPACED = ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x9FFF), (0xF900, 0xFAFF), (0xFF00, 0xFFEF), (0x20000, 0x3FFFF))

# Text hashed at a time; bounds the working memory, not the length of a text.
BLOCK_BYTES = 1 << 20
# Rows of a batch are taken in slices of about this much text.
SLICE_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C55)  # odd, so it has an inverse modulo 2**64
_STEP = np.uint64(0xD1342543DE82EF95)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of about ``SLICE_BYTES`` of text, one row at least."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1][1:]
        at = 0
        while at < batch.num_rows:
            before = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each row starts (one more at the end); null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    text = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    return text, at - at[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each; kept for the next call."""
    global _powers
    if len(_powers[0]) < n:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        tables = []
        for base in (_BASE, inverse):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tuple(tables)
    return _powers


def _unspaced(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the characters of ``UNSPACED`` scripts start and end in UTF-8 bytes; all of them take three or four."""
    start = np.flatnonzero(text >= 0xE0)
    size = np.where(text[start] >= 0xF0, 4, 3)
    code = text[start].astype(np.int64) & np.where(size == 4, 7, 15)
    for k in range(1, 4):
        code = np.where(k < size, code << 6 | text[np.minimum(start + k, len(text) - 1)] & 63, code)
    here = np.zeros(len(start), bool)
    for low, high in UNSPACED:
        here |= (code >= low) & (code <= high)
    return start[here], (start + size)[here]


class Words:
    """The words of a text column: byte spans, hashes, and the first word of each row.

    With ``characters``, each character of a script written without spaces is a word.
    """

    def __init__(self, column: pa.Array, lower: bool = False, separators: np.ndarray = WHITE_SPACE,
                 characters: bool = False) -> None:
        self.bytes, self.row_at = text_bytes(column)
        if lower:
            self.bytes = LOWER[self.bytes]
        inside = np.zeros(len(self.bytes) + 1, bool)
        np.logical_not(separators[self.bytes], out=inside[:-1])
        starts = inside[:-1].copy()
        starts[1:] &= ~inside[:-2]
        ends = inside[:-1] & ~inside[1:]
        cuts = self.row_at[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(self.bytes))]
        starts[cuts] = inside[cuts]  # a word never runs on into the next row
        ends[cuts - 1] = inside[cuts - 1]
        if characters:
            for cuts in _unspaced(self.bytes):
                cuts = cuts[(cuts > 0) & (cuts < len(self.bytes))]
                starts[cuts] = inside[cuts]
                ends[cuts - 1] = inside[cuts - 1]
        self.start = np.flatnonzero(starts)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.row_at)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        """Words in each row."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, the same in every process."""
        out = np.empty(len(self), np.uint64)
        at = 0
        while at < len(self):
            low = int(self.start[at])
            to = max(at + 1, int(np.searchsorted(self.end, low + BLOCK_BYTES, "right")))
            high = int(self.end[to - 1])
            up, down = _power_tables(max(high - low, BLOCK_BYTES) + 1)
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum((self.bytes[low:high] + np.uint64(1)) * up[:high - low], out=sums[1:])
            start, end = self.start[at:to] - low, self.end[at:to] - low
            out[at:to] = (sums[end] - sums[start]) * down[start]
            at = to
        return mix(out)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each row's runs start (one more at the end).

    A row with fewer words has one run, its whole sequence; a row without words has none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    word = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], runs)
    longest = np.repeat(np.minimum(counts, size), runs)
    out = hashes[word]
    for k in range(1, size):
        if len(counts) and counts.min() >= size:
            out = out * _STEP + hashes[word + k]
        else:
            here = longest > k
            out[here] = out[here] * _STEP + hashes[word[here] + k]
    return mix(out), at
