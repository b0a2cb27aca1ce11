"""Documents packed into sequences of one length with as little padding as possible.

All that packing needs to know of the corpus is how many pieces there are of
each length, at most ``capacity`` numbers.  Patterns of a few lengths that
fill a sequence are listed, and non-negative least squares fits how often each
is repeated to those numbers.  The repeats are rounded down, and what is left
over is packed by best fit, longest pieces first.  The outcome is a short plan
("the next 120 pieces of 700 ids go to sequences 5000 to 5119 at 1348"), which
every task applies to its own pieces.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfshare.llm.tables import saved
from shelfshare.llm.tokens import encoder
from shelfshare.llm.words import slices

# Ways to share out what a long piece leaves free, per number of further pieces.
SPLITS = 12
FIT_STEPS = 200
# Pieces of one length are numbered in groups of about this many.
NUMBERED_TOGETHER = 2000

Plan = list[tuple[tuple[tuple[int, int], ...], int]]  # ((length, pieces), ...) of a sequence, and its repeats


def document_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """The token ids of each document with ``end_id`` behind them, cut every ``capacity`` ids.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` (over little-endian
    unsigned 32-bit ids).  A null text is one piece that holds the end id alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        for batch in slices(batches):
            ids, at = encode.encode(batch.column("text"), end_id)
            sizes = np.diff(at)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, sizes[row] - start)
            low = at[:-1][row] + start
            crc = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(low.tolist(), (low + length).tolist())]
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                 pa.array(crc, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def patterns(capacity: int) -> np.ndarray:
    """Rows of one to four lengths (0: none) that fill ``capacity`` exactly, the longest first."""
    found = {(capacity, 0, 0, 0)}
    for a in range(1, capacity):
        free = capacity - a
        if free <= a:
            found.add((a, free, 0, 0))
        for k in range(1, SPLITS + 1):
            b = free * k // (SPLITS + 1)
            c = free - b
            if 0 < b <= c <= a:
                found.add((a, c, b, 0))
            d = c // 2
            if b and d and c - d <= a and b <= a:
                found.add(tuple(sorted((a, b, d, c - d), reverse=True)))
    return np.array(sorted(found, reverse=True))


def fit_repeats(parts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative repeats of each pattern whose lengths add up to ``counts`` in the least-squares sense.

    Projected gradient steps, scaled by how many patterns use a length and how many pieces a pattern has.
    """
    used = parts > 0
    size = used.sum(axis=1)
    per_length = np.maximum(np.bincount(parts[used], minlength=len(counts)), 1)
    x = np.zeros(len(parts))
    for _ in range(FIT_STEPS):
        have = np.bincount(parts.ravel(), weights=np.repeat(x, parts.shape[1]), minlength=len(counts))
        short = (counts - have) / per_length
        short[0] = 0
        x = np.maximum(0, x + short[parts].sum(axis=1) / size)
    return x


def best_fit(counts: np.ndarray, capacity: int) -> Plan:
    """Best-fit decreasing on numbers of equal pieces: each goes where it leaves the least room."""
    groups: dict[int, list] = {}  # room left: [(pattern, sequences), ...]
    rooms: list[int] = []

    def put(room: int, pattern: tuple, n: int) -> None:
        if room not in groups:
            groups[room] = []
            insort(rooms, room)
        groups[room].append((pattern, n))

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            pattern, n = groups[room].pop() if at < len(rooms) else ((), left)
            if at < len(rooms) and not groups[room]:
                del groups[room], rooms[at]
            each = min(room // length, left)
            fits = min(n, left // each)
            put(room - each * length, (*pattern, (length, each)), fits)
            if n > fits and pattern:
                put(room, pattern, n - fits)
            left -= fits * each
    return [group for own in groups.values() for group in own]


def packing_plan(counts: np.ndarray, capacity: int) -> Plan:
    """How many sequences of which lengths hold ``counts[n]`` pieces of each length n."""
    left = counts.copy()
    parts = patterns(capacity)
    parts = parts[((counts[parts] > 0) | (parts == 0)).all(axis=1)]
    plan: Plan = []
    repeats = fit_repeats(parts, counts.astype(float)) if len(parts) else np.zeros(0)
    for k in range(len(parts)):  # longest pieces first: they have the fewest partners
        lengths, times = np.unique(parts[k][parts[k] > 0], return_counts=True)
        n = int(min(math.floor(repeats[k]), (left[lengths] // times).min()))
        if n:
            left[lengths] -= n * times
            plan.append((tuple(zip(lengths.tolist()[::-1], times.tolist()[::-1])), n))
    return plan + best_fit(left, capacity)


def _slots(plan: Plan, capacity: int) -> tuple[np.ndarray, ...]:
    """For runs of equal pieces: (first piece's number, sequence of the first, offset), in order of the number.

    The number of a piece is its length times 2**40 plus its rank among the pieces of that length.
    """
    taken = np.zeros(capacity + 1, np.int64)
    number, sequence, offset = [], [], []
    base = 0
    for pattern, n in plan:
        at = 0
        for length, times in pattern:
            for _ in range(times):
                number.append((length << 40) + int(taken[length]))
                sequence.append(base)
                offset.append(at)
                taken[length] += n
                at += length
        base += n
    order = np.argsort(np.array(number, np.int64))
    return tuple(np.array(x, np.int64)[order] for x in (number, sequence, offset))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` where each one goes.

    The pieces of a sequence lie one behind the other from offset 0 and take at
    most ``capacity`` ids.  Equal rows are pieces of their own.  No rows give no rows.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[length] = n
    slots = pieces.sparkSession.sparkContext.broadcast(_slots(packing_plan(counts, capacity), capacity))

    # Ranks within a length: within small groups first, then on from the groups before.
    groups = math.ceil(int(counts.max()) / NUMBERED_TOGETHER) or 1
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    ahead = grouped.groupBy("length", "group").count().select(
        "length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"))
    own = Window.partitionBy("length", "group").orderBy(*pieces.columns)
    ranked = grouped.withColumn("rank", F.row_number().over(own) - 1).join(ahead, ["length", "group"])
    ranked = ranked.select(*pieces.columns, (F.col("rank") + F.col("ahead")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, sequence, offset = slots.value
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            number = (length << 40) + rank
            at = np.searchsorted(first, number, "right") - 1
            yield pa.record_batch(
                [*batch.columns[:-1], pa.array(sequence[at] + number - first[at]), pa.array(offset[at])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Encode, cut and pack every document of ``docs``; see :func:`document_pieces` and :func:`pack`."""
    return pack(saved(document_pieces(docs, tokenizer_path, end_id, capacity), "pieces"), capacity)
