"""Draws the documents that read most like a target text collection.

The features of a text are its runs of one to three words, hashed into
buckets.  A bucket's gain is how much more often it occurs in the target than in the documents; a
document's weight is the sum of its features' gains.  A random part, fixed by
the document's id, is added to every weight before the highest scores are
drawn; this draws documents without replacement with chances that follow
their weights.  No table of features is written: the texts are read once to count
buckets and once to add up gains.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshare.llm.radix_rank import radix_ranked
from shelfshare.llm.tables import saved
from shelfshare.llm.words import PUNCTUATION, Words, slices

BUCKETS = 10_000
LONGEST_RUN = 3
# Words up to this many bytes are hashed side by side, longer ones one by one.
SHORT_WORD = 64


def _after_zeros(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """Each CRC-32 moved on by the zero bytes that ``tables`` stand for."""
    out = tables[0][crc & 255]
    for k in range(1, 4):
        out ^= tables[k][(crc >> np.uint32(8 * k)) & 255]
    return out


def _zero_tables() -> list[np.ndarray]:
    """For 1, 2, 4 ... zero bytes: what each of the four bytes of a CRC-32 becomes behind them."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (byte >> np.uint32(1))
    low = np.arange(256, dtype=np.uint32)
    tables = [np.stack([byte, *(low << np.uint32(8 * k) for k in range(3))])]
    while len(tables) < 32:
        tables.append(_after_zeros(tables[-1], tables[-1]))
    return tables


ZEROS = _zero_tables()
_SPACE = np.uint32(zlib.crc32(b" "))


def word_crcs(words: Words) -> np.ndarray:
    """The CRC-32 of each word's bytes."""
    size = words.end - words.start
    order = np.argsort(-np.minimum(size, SHORT_WORD + 1), kind="stable")
    start = words.start[order]
    longer = len(size) - np.cumsum(np.bincount(np.minimum(size, SHORT_WORD), minlength=SHORT_WORD + 1))
    crc = np.full(len(size), 0xFFFFFFFF, np.uint32)
    for k, n in enumerate(longer[:SHORT_WORD]):
        crc[:n] = ZEROS[0][0][(crc[:n] ^ words.bytes[start[:n] + k]) & 255] ^ (crc[:n] >> np.uint32(8))
    out = np.empty_like(crc)
    out[order] = ~crc
    for word in np.flatnonzero(size > SHORT_WORD):
        out[word] = zlib.crc32(words.bytes[words.start[word]:words.end[word]])
    return out


def feature_buckets(words: Words, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of one, two and more words: their first words, and the buckets of the runs joined by single spaces.

    A run's CRC-32 comes from its words' by moving the front part on by the length of what follows.
    """
    crc, size = word_crcs(words), words.end - words.start
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(words))  # words from here to the text's end
    at, run = np.arange(len(words)), crc
    yield at, run % np.uint32(buckets)
    for longer in range(1, LONGEST_RUN):
        more = left[at] > longer
        at, run = at[more], run[more]
        added = at + longer
        run = _after_zeros(ZEROS[0], run) ^ _SPACE
        for bit in range(int(size[added].max(initial=0)).bit_length()):
            some = np.flatnonzero(size[added] >> bit & 1)
            run[some] = _after_zeros(ZEROS[bit], run[some])
        run = run ^ crc[added]
        yield at, run % np.uint32(buckets)


def _feature_words(column: pa.Array) -> Words:
    return Words(column, lower=True, separators=PUNCTUATION)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in slices(batches):
            for _, found in feature_buckets(_feature_words(part.column("text")), buckets):
                total += np.bincount(found, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "features"])

    counts = np.zeros(buckets, np.int64)
    counted = texts.select("text").mapInArrow(count, "bucket bigint, features bigint")
    for bucket, features in counted.groupBy("bucket").agg(F.sum("features")).collect():
        counts[bucket] = features
    return counts


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, one count added to each."""
    all_counts, all_target = int(counts.sum()) + len(counts), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_counts / ((s + 1) * all_target)))
                     for s, t in zip(counts.tolist(), target.tolist())])


def document_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of its features' gains, of every document."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = _feature_words(part.column("text"))
            gained = np.zeros(len(words) + 1, np.int64)
            for at, found in feature_buckets(words, len(gains)):
                gained[at + 1] += gains[found]
            upto = np.cumsum(gained)[words.first]
            features = sum(np.maximum(words.counts - k, 0) for k in range(LONGEST_RUN))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words.counts), pa.array(features), pa.array(np.diff(upto))],
                ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")


def random_part(doc_id: str, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that ``seed`` and the id decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def importance_sample(docs: DataFrame, target: DataFrame, percent: int, min_words: int, seed: int) -> DataFrame:
    """``percent`` of the documents with ``min_words`` or more, drawn by how much they read like ``target``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased.  Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank`` (1 for the highest score, the smaller doc_id first among equals;
    null if not drawn) for every row of ``docs``.  A null or empty text has no
    features and weight 0.  Repeated rows count each time and have ranks of
    their own.  A row without a ``doc_id`` has no score and is never drawn.
    Other columns are ignored.  The counts and gains of ``BUCKETS`` buckets are
    all that passes through the driver.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = saved(document_weights(docs, gains).withColumn("score", F.col("weight") + random_part("doc_id", seed)), "scores")
    long_enough = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    ranked = radix_ranked(scored.where(long_enough).withColumn("_falling", -F.col("score")), ["_falling", "doc_id"])
    drawn = scored.where(long_enough).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionByName(
        scored.where(~long_enough).select(*columns, F.lit(None).cast("bigint").alias("rank")))
