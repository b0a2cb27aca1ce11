"""How likely each document is under a word n-gram model of the whole corpus, with stupid backoff.

The count table is spread over buckets by n-gram hash, like the documents'
own n-grams: each group of documents sends its distinct n-grams, with how
often it has them, to their buckets; there the counts are added up and go
back to the groups that asked.  A group then scores its documents word by
word.  Frequent n-grams are counted within a group before they move, so they
weigh no more than rare ones.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfshare.llm.tables import saved
from shelfshare.llm.words import Words, shingles

BACKOFF = 0.4
# Pairs and triples found less often in the corpus are not in the table, as usual for this method.
MIN_COUNT = 2
# Text of one group of documents; a longer document is a group with others by chance only.
GROUP_BYTES = 8 << 20
# A bucket holds the n-grams of about so many groups.
GROUPS_A_BUCKET = 2
# Upper bits kept of an n-gram's hash.  Of 10**13 different n-grams, one in 7,000 then shares its hash with another.
HASH_BITS = 56


def _grams(column: pa.Array) -> tuple[Words, list[np.ndarray]]:
    """The words of a column, and the hashes of each word alone, with the one before and with the two before.

    A hash is 0 where the row has too few words before.
    """
    words = Words(column, lower=True)
    grams = [words.hashes()]
    for n in (2, 3):
        runs = np.zeros(len(words), np.uint64)
        if len(words) >= n:
            runs[n - 1:] = shingles(grams[0], np.array([0, len(words)]), n)[0]
        for k in range(n - 1):
            runs[words.first[:-1][words.counts > k] + k] = 0
        grams.append(runs)
    lower = np.uint64((1 << (64 - HASH_BITS)) - 1)
    return words, [g & ~lower for g in grams]


def _packed(numbers: np.ndarray) -> bytes:
    """The numbers' lowest bytes, then their second lowest and so on; small numbers compress well so."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table.column(name).combine_chunks()
    return column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)


def ngram_scores(docs: DataFrame, min_count: int = MIN_COUNT, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` (natural, summed over the words) and ``mean_log_score``.

    A word after two others scores count(triple) / count(first pair) if the corpus
    has the triple at least ``min_count`` times, else ``BACKOFF`` times its score
    after one word.  That is count(pair) / count(first) if the corpus has the pair
    at least ``min_count`` times, else ``BACKOFF`` times the word's share of all
    words.  A text's first word scores its share, its second the score after one.
    Words are separated by ASCII white space and A-Z lower-cased.

    A text without words has 0 words, a sum of 0 and no mean.  Repeated rows
    count and score each; rows without a doc_id do too.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = math.ceil(size / group_bytes) or 1
    grouped = docs.withColumn("group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int"))

    buckets = math.ceil(groups / GROUPS_A_BUCKET)

    def asked(texts: pa.Table, orders: dict[int, np.ndarray]) -> pa.Table:
        """A row for each bucket that holds some of these n-grams; 0 is none."""
        rows = []
        for order, grams in orders.items():
            distinct, n = np.unique(grams[grams != 0], return_counts=True)
            bucket = ((distinct >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            cuts = np.searchsorted(bucket, np.arange(buckets + 1))
            rows += [(texts.column("group")[0].as_py(), order, b, _packed(np.diff(distinct[low:high], prepend=np.uint64(0))),
                      _packed(n[low:high].astype(np.uint32)))
                     for b, (low, high) in enumerate(zip(cuts, cuts[1:])) if high > low]
        types = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)],
                        ["group", "order", "bucket", "grams", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        grams = [np.cumsum(_unpacked(x.as_buffer(), np.uint64)) for x in table.column("grams")]
        counts = [_unpacked(x.as_buffer(), np.uint32) for x in table.column("counts")]
        _, which = np.unique(np.concatenate(grams), return_inverse=True)
        total = np.bincount(which, weights=np.concatenate(counts))[which].astype(np.uint32)
        cuts = np.cumsum([0, *map(len, grams)])
        answers = pa.array([_packed(total[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())
        return table.select(["group", "order", "bucket"]).append_column("counts", answers)

    def found(grams: np.ndarray, counts: pa.Table, order: int) -> np.ndarray:
        """How often the corpus has each of ``grams``, from the buckets' answers to ``asked``; 0 for none."""
        own = sorted((b, n) for o, b, n in zip(*(counts.column(c).to_pylist() for c in ("order", "bucket", "counts"))) if o == order)
        total = np.zeros(len(grams))
        if own:
            _, which = np.unique(grams[grams != 0], return_inverse=True)
            total[grams != 0] = np.concatenate([_unpacked(n, np.uint32) for _, n in own])[which]
        return total

    def likely_triples(every: list[np.ndarray], counts: pa.Table) -> np.ndarray:
        """The triples whose pairs are both in the table; no other triple can be."""
        known = found(every[1], counts, 2) >= min_count
        return np.where(known & np.concatenate([[False], known[:-1]])[:len(known)], every[2], np.uint64(0))

    def ask(texts: pa.Table) -> pa.Table:
        _, every = _grams(_column(texts, "text"))
        return asked(texts, {1: every[0], 2: every[1]})

    def ask_triples(texts: pa.Table, counts: pa.Table) -> pa.Table:
        _, every = _grams(_column(texts, "text"))
        return asked(texts, {3: likely_triples(every, counts)})

    by_group = grouped.groupBy("group")
    question, answer = "group int, order int, bucket int, grams binary, counts binary", "group int, order int, bucket int, counts binary"
    shorter = by_group.applyInArrow(ask, question).groupBy("order", "bucket").applyInArrow(add_up, answer)
    triples = by_group.cogroup(shorter.groupBy("group")).applyInArrow(ask_triples, question)
    counted = shorter.unionByName(triples.groupBy("order", "bucket").applyInArrow(add_up, answer))

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        words, every = _grams(_column(texts, "text"))
        alone, two = found(every[0], counts, 1), found(every[1], counts, 2)
        three = found(likely_triples(every, counts), counts, 3)
        word_before, pair_before = (np.maximum(np.concatenate([[1.0], x[:-1]])[:len(x)], 1) for x in (alone, two))
        after_one = np.where(every[1] != 0, BACKOFF, 1.0) * alone
        seen = two >= min_count
        after_one = np.where(seen, two / word_before, after_one)
        triple = three >= min_count
        log = np.log(np.where(triple, three / pair_before, np.where(every[2] != 0, BACKOFF, 1.0) * after_one))
        seen |= triple
        sums, backed = (np.concatenate([[0], np.cumsum(x)]) for x in (log, ~seen))
        low, high = words.first[:-1], words.first[1:]
        return pa.table([_column(texts, "doc_id"), pa.array(words.counts), pa.array(sums[high] - sums[low]),
                         pa.array((backed[high] - backed[low]).astype(np.int64))], ["doc_id", "n_words", "log_sum", "n_single"])

    scored = saved(by_group.cogroup(counted.groupBy("group")).applyInArrow(
        score, "doc_id long, n_words long, log_sum double, n_single long"), "scores")
    # Words scored alone are still to be divided by the number of all words.
    every = scored.agg(F.sum("n_words")).first()[0] or 1
    log_score = F.col("log_sum") - F.col("n_single") * F.lit(math.log(max(every, 1)))
    return scored.select("doc_id", "n_words", log_score.alias("log_score"),
                         F.when(F.col("n_words") > 0, log_score / F.col("n_words")).alias("mean_log_score"))
