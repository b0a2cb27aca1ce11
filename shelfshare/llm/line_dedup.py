"""Lines that several documents share, kept only in the first of them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshare.llm.words import slices

# Shorter lines (headings, brackets, single words) repeat by nature and stay.
MIN_KEY_CHARS = 10
_BLANK = b" \t\n\x0b\f\r"


def _keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """A digest of each line's normalised form; None for lines that always stay."""
    forms = [line.strip(_BLANK) for line in (text or "").encode().lower().split(b"\n")]
    # A character has four bytes at most, so only short lines need to be counted in characters.
    return [hashlib.blake2b(x, digest_size=16).digest()
            if len(x) >= 4 * min_chars or len(x.decode()) >= min_chars else None for x in forms]


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS, min_docs: int = 2) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and ``text`` without the lines that other documents hold first.

    Lines end at a newline only.  Two lines are the same if they are equal once
    white space at both ends is gone and A-Z is lower-cased.  A line of at least
    ``min_chars`` characters found in at least ``min_docs`` documents stays only
    in the one with the smallest doc_id, there as often as it occurs.  The
    others keep their order.

    A null text counts as one empty line and comes back empty.  Rows that share
    a doc_id are one document.  Rows without a doc_id come back whole and make
    no line shared.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, keys = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                own = set(_keys(text, min_chars)) - {None}
                ids += [doc_id] * len(own)
                keys += own
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "line_key"])

    lines = docs.where("doc_id IS NOT NULL").mapInArrow(explode, "doc_id long, line_key binary")
    if min_docs == 2:  # two different ids tell as much as a count of them, and combine before the shuffle
        shared = lines.groupBy("line_key").agg(
            F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc != last_doc")
    else:
        shared = lines.distinct().groupBy("line_key").agg(
            F.min("doc_id").alias("first_doc"), F.count("doc_id").alias("n_docs")).where(F.col("n_docs") >= min_docs)
    dropped = (
        lines.join(shared.select("line_key", "first_doc"), "line_key").where("doc_id != first_doc")
        .groupBy("doc_id").agg(F.collect_set("line_key").alias("dropped"))
    )

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, totals, gone = [], [], []
            for text, dropped in zip(batch.column("text").to_pylist(), batch.column("dropped").to_pylist()):
                lines = (text or "").split("\n")
                out = set(dropped or ())
                kept = [x for x, key in zip(lines, _keys(text, min_chars)) if key not in out] if out else lines
                texts.append("\n".join(kept))
                totals.append(len(lines))
                gone.append(len(lines) - len(kept))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_lines", "n_dropped", "text"])

    return docs.join(dropped, "doc_id", "left").mapInArrow(
        reassemble, "doc_id long, n_lines long, n_dropped long, text string")
