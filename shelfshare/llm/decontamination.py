"""Documents that hold test items of a benchmark, found by greedy string tiling.

Runs of ``MIN_MATCH`` words that an item and a document share are the seeds of
matches.  Between one item and one document the longest match is marked first,
then the longest one among the words that are still unmarked, and so on; the
share of the item's words that end up marked is its coverage.  A passage whose
sentences were put in another order is covered by several tiles and is found
like one that was copied whole.  An item of fewer words is one seed and has to
be there whole.

The benchmark is the small side: its items are sent to all tasks in blocks of
at most ``BLOCK_WORDS`` words, and each block meets every document.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfshare.llm.words import PUNCTUATION, Words, shingles, slices

MIN_MATCH = 5
MIN_COVERAGE = 0.6
BLOCK_WORDS = 2_000_000


def tiles(item_at: np.ndarray, text_at: np.ndarray, length: np.ndarray, size: int, item_words: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling from all longest matches: ``length[i]`` words equal at ``item_at[i]`` and ``text_at[i]``.

    Returns (place in the item, place in the text, words) of each tile of ``size`` words or more, the longest first,
    ties by place in the text.  No word of either side is in two tiles.  ``item_words`` is the item's length.
    """
    matches = list(zip((-length).tolist(), text_at.tolist(), item_at.tolist()))
    heapq.heapify(matches)
    in_item: set[int] = set()
    in_text: set[int] = set()
    found = []
    while matches and item_words - len(in_item) >= size:
        n, text, item = heapq.heappop(matches)
        free = [k for k in range(-n) if item + k not in in_item and text + k not in in_text]
        if len(free) == -n:
            in_item.update(range(item, item - n))
            in_text.update(range(text, text - n))
            found.append((item, text, -n))
            continue
        start = 0
        for k in range(1, len(free) + 1):  # what is left of the match, in pieces
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= size:
                    heapq.heappush(matches, (start - k, text + free[start], item + free[start]))
                start = k
    return found


def _words(column: pa.Array) -> Words:
    return Words(column, lower=True, separators=PUNCTUATION, characters=True)


def _neighbours(words: Words, hashes: np.ndarray, row: np.ndarray, place: np.ndarray, step: int, edge: int) -> np.ndarray:
    """The hash of the word ``step`` words from ``place`` in each row; ``edge`` where the row has none."""
    at = words.first[row] + place + step
    inside = (at >= words.first[row]) & (at < words.first[row + 1])
    return np.where(inside, hashes[np.where(inside, at, 0)], np.uint64(edge))


class _Seeds:
    """Runs of ``size`` words of the items, and a bitmap that most other hashes miss.

    Those of fewer than ``MIN_MATCH`` words are whole items.
    """

    def __init__(self, words: Words, hashes: np.ndarray, size: int) -> None:
        runs, at = shingles(hashes, words.first, size)
        item = np.repeat(np.arange(len(at) - 1), np.diff(at))
        place = np.arange(len(runs)) - at[item]
        whole = words.counts[item] >= size if size == MIN_MATCH else words.counts[item] == size
        self.size, self.item, self.place = size, item[whole], place[whole]
        self.seeds, self.run = np.unique(runs[whole], return_inverse=True)
        self.bits = np.zeros(1 << 22, bool)
        self.bits[self.seeds >> np.uint64(42)] = True
        # Seeds in order of their run and the word before it, and in order of their run and the word behind it.
        self.sides = [self._side(_neighbours(words, hashes, self.item, self.place, step, 0)) for step in (-1, size)]

    def _side(self, neighbour: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        known, which = np.unique(neighbour, return_inverse=True)
        key = self.run * (len(known) + 1) + which
        order = np.argsort(key, kind="stable")
        return known, key[order], order

    def _unlike(self, side: int, run: np.ndarray, neighbour: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (text place, seed) of equal runs whose neighbouring words on this side differ."""
        known, keys, order = self.sides[side]
        which = np.searchsorted(known, neighbour)
        which[(which == len(known)) | (known[np.minimum(which, len(known) - 1)] != neighbour)] = len(known)
        first = run * (len(known) + 1)
        low, same, other, high = (np.searchsorted(keys, k) for k in (first, first + which, first + which + 1, first + len(known) + 1))
        low, high = np.concatenate([low, np.minimum(other, high)]), np.concatenate([same, high])
        spot, times = np.tile(np.arange(len(run)), 2), high - low
        seed = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - low, times)
        return np.repeat(spot, times), order[seed]

    def find(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Row, item, place in the row, place in the item and words of each longest match.

        A match starts where the words before differ and ends where those behind differ.  Only these places are listed,
        so that words repeated all over a text and an item do not fill the memory.
        """
        runs, at = shingles(hashes, words.first, self.size)
        near = np.flatnonzero(self.bits[runs >> np.uint64(42)])
        run = np.minimum(np.searchsorted(self.seeds, runs[near]), len(self.seeds) - 1)
        equal = self.seeds[run] == runs[near]
        near, run = near[equal], run[equal]
        row = np.searchsorted(at, near, "right") - 1
        place = near - at[row]
        ends = []
        for side, step in enumerate((-1, self.size)):
            spot, seed = self._unlike(side, run, _neighbours(words, hashes, row, place, step, 1))
            found = row[spot], self.item[seed], place[spot] - self.place[seed], place[spot]
            order = np.lexsort(found[::-1])
            ends.append([x[order] for x in found])
        (row, item, shift, start), (*_, last) = ends
        return row, item, start, start - shift, last - start + self.size


class _Items:
    """One block of benchmark items and their seeds."""

    def __init__(self, ids: list, texts: list[str]) -> None:
        words = _words(pa.array(texts, pa.large_string()))
        hashes = words.hashes()
        self.ids, self.sizes = ids, words.counts
        self.seeds = [_Seeds(words, hashes, n) for n in np.unique(np.minimum(words.counts, MIN_MATCH)).tolist() if n]

    def overlaps(self, column: pa.Array, min_coverage: float) -> Iterator[tuple[int, int, float, int]]:
        """(row, item, coverage, tiles) of each row and item with enough coverage."""
        words = _words(column)
        hashes = words.hashes()
        for seeds in self.seeds:
            row, item, text_at, item_at, length = seeds.find(words, hashes)
            if seeds.size < MIN_MATCH:
                yield from ((k, i, 1.0, 1) for k, i in np.unique(np.stack([row, item], 1), axis=0).tolist())
                continue
            ends = np.flatnonzero((np.diff(row) != 0) | (np.diff(item) != 0)) + 1
            for start, end in zip([0, *ends], [*ends, len(row)] if len(row) else []):
                size, own = int(self.sizes[item[start]]), slice(start, end)
                if length[own].sum() < min_coverage * size:
                    continue  # even apart from one another, these matches cover too little
                found = tiles(item_at[own], text_at[own], length[own], MIN_MATCH, size)
                coverage = sum(n for *_, n in found) / size
                if coverage >= min_coverage:
                    yield int(row[start]), int(item[start]), coverage, len(found)


def _blocks(items: DataFrame) -> Iterator[_Items]:
    ids, texts, held = [], [], 0
    for item_id, text in items.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        held += len(text) // (2 if text.isascii() else 1) + 1  # at least as many as it has words
        if held >= BLOCK_WORDS:
            yield _Items(ids, texts)
            ids, texts, held = [], [], 0
    if ids:
        yield _Items(ids, texts)


def benchmark_overlaps(docs: DataFrame, items: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id``, ``item_id``, ``coverage`` and ``n_tiles`` wherever a document covers enough of an item.

    Words are runs of letters and digits, compared with A-Z lower-cased; in
    scripts written without spaces, each character is one.  An item of fewer than
    ``MIN_MATCH`` words matches where it stands whole.  Null texts match nothing.
    Repeated rows of either table give repeated results; an item or document
    without an id is reported with a null.
    """
    spark = docs.sparkSession
    schema = f"doc_id long, item_id {items.schema['item_id'].dataType.simpleString()}, coverage double, n_tiles int"
    out = spark.createDataFrame([], schema)
    for block in _blocks(items):
        sent = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            items = sent.value
            for batch in slices(batches):
                found = list(items.overlaps(batch.column("text"), min_coverage))
                if found:
                    rows, item, coverage, n = zip(*found)
                    yield pa.record_batch(
                        [batch.column("doc_id").take(pa.array(rows)), pa.array([items.ids[i] for i in item]),
                         pa.array(coverage), pa.array(n, pa.int32())], ["doc_id", "item_id", "coverage", "n_tiles"])

        out = out.unionByName(docs.select("doc_id", "text").mapInArrow(run, schema))
    return out


def without_benchmark(docs: DataFrame, items: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text covers no item of the benchmark enough."""
    for block in _blocks(items):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, *_ in sent.value.overlaps(batch.column("text"), min_coverage)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
