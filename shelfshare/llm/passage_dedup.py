"""Passages of many words that occurred before, removed from every later place.

Documents are dealt into groups by doc_id.  Groups find the windows of words
they share in two steps, so that most windows never leave their group.  First
each window names an anchor, the run of a few words within it whose hash is
smallest; neighbouring windows mostly name the same one, and equal windows
always do.  Then only the windows whose anchor other groups have too are
compared by their own hash, with the smallest doc_id that has them.  A group
sends a hash once however often it occurs there, so a passage that a third of
all documents share weighs no more than one row per group, and the rows grow
in proportion to the text.
"""

from __future__ import annotations

import math
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfshare.llm.words import Words, mix

WINDOW_WORDS = 20
# Text of one group of documents.
GROUP_BYTES = 8 << 20
_STEP = np.uint64(0xD1342543DE82EF95)


def _runs(single: np.ndarray, size: int) -> np.ndarray:
    """A hash of ``size`` words from each word on; the last ones are cut short."""
    runs = single.copy()
    for k in range(1, size):
        runs[:-k] = runs[:-k] * _STEP + single[k:]
    return mix(runs)


def _starts(words: Words, size: int) -> np.ndarray:
    """The first word of every run of ``size`` words within one row."""
    ends = np.repeat(words.first[1:], words.counts)
    return np.flatnonzero(np.arange(len(words)) + size <= ends)


def _anchors(single: np.ndarray, size: int) -> np.ndarray:
    """The smallest hash among the short runs within ``size`` words from each word on."""
    short = max(1, size * 2 // 5)
    runs = _runs(single, short)
    smallest = runs.copy()
    for k in range(1, size - short + 1):
        np.minimum(smallest[:-k], runs[k:], out=smallest[:-k])
    return smallest


def _among(hashes: np.ndarray, table: pa.Table, name: str) -> np.ndarray:
    return np.isin(hashes, table.column(name).to_numpy().view(np.uint64))


def _in_order(table: pa.Table) -> pa.Table:
    return table.sort_by([("place", "ascending"), ("text", "ascending")])


def _group(table: pa.Table, rows: int) -> np.ndarray:
    return np.full(rows, table.column("group")[0].as_py(), np.int32)


def _text(table: pa.Table) -> pa.Array:
    return pa.concat_arrays(table.column("text").cast(pa.large_string()).chunks or [pa.array([], pa.large_string())])


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words that are left joined by one space.

    Words are separated by ASCII white space and compared as they are.  A run of
    ``window`` words is a repeat if the same run starts earlier: in a document
    with a smaller doc_id, or in the same one before it, overlapping or not.  A
    word goes if any repeat covers it; repeats are judged on the texts as given.

    Null, empty and short texts lose nothing.  Rows that share a doc_id follow
    one another in the order of their texts; rows without one come first.  Other
    columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("place"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = math.ceil(size / group_bytes) or 1
    grouped = docs.withColumn("group", F.pmod(F.xxhash64("place"), F.lit(groups)).cast("int")).groupBy("group")

    def list_anchors(texts: pa.Table) -> pa.Table:
        words = Words(_text(texts))
        anchors = np.unique(_anchors(words.hashes(), window)[_starts(words, window)])
        return pa.table({"group": _group(texts, len(anchors)), "anchor": anchors.view(np.int64)})

    def list_windows(texts: pa.Table, shared: pa.Table) -> pa.Table:
        texts = _in_order(texts)
        words = Words(_text(texts))
        single, start = words.hashes(), _starts(words, window)
        start = start[_among(_anchors(single, window)[start], shared, "anchor")]
        runs, first = np.unique(_runs(single, window)[start], return_index=True)
        place = np.repeat(texts.column("place").to_numpy(), words.counts)[start[first]]
        return pa.table({"group": _group(texts, len(runs)), "run": runs.view(np.int64), "place": place})

    shared = (
        grouped.applyInArrow(list_anchors, "group int, anchor long")
        .withColumn("groups", F.count("*").over(Window.partitionBy("anchor")))
        .filter("groups > 1").select("group", "anchor")
    )
    earlier = (
        grouped.cogroup(shared.groupBy("group")).applyInArrow(list_windows, "group int, run long, place long")
        .withColumn("first", F.min("place").over(Window.partitionBy("run")))
        .filter("place > first").select("group", "run")
    )

    def remove(texts: pa.Table, earlier: pa.Table) -> pa.Table:
        texts = _in_order(texts)
        words = Words(_text(texts))
        start = _starts(words, window)
        runs = _runs(words.hashes(), window)[start]
        repeat = np.ones(len(runs), bool)
        repeat[np.unique(runs, return_index=True)[1]] = False
        start = start[repeat | _among(runs, earlier, "run")]
        cover = np.zeros(len(words) + window + 1, np.int32)
        cover[start] += 1
        cover[start + window] -= 1
        kept = np.cumsum(cover)[:len(words)] == 0
        before = np.concatenate([[0], np.cumsum(~kept)])
        removed = before[words.first[1:]] - before[words.first[:-1]]
        left = []
        for text, gone, low, high in zip(_text(texts).to_pylist(), removed, words.first, words.first[1:]):
            own = (text or "").encode().split()
            left.append(b" ".join(compress(own, kept[low:high].tolist()) if gone else own).decode())
        return pa.table([texts.column("doc_id"), pa.array(words.counts), pa.array(removed.astype(np.int64)), pa.array(left, pa.string())],
                        ["doc_id", "n_words", "n_removed", "text"])

    return grouped.cogroup(earlier.groupBy("group")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, text string")
