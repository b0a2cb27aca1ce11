"""Near-duplicate documents: MinHash candidates, odd-sketch estimates, exact word-shingle similarity.

One pass over the text gives each document ``SAMPLES`` MinHash values of its
set of word shingles.  Groups of them are the keys of bands, in which similar
documents meet.  All of them are folded into an odd sketch: each value flips
one bit of a bitmap, so the bits that differ between two documents' bitmaps
come from the samples that differ, and their number estimates a high
similarity closely.  Pairs whose bitmaps differ too much for the threshold are
dropped; the others are compared on their full shingle sets.

Documents with equal sets are joined first and compared as one.  Within a band
no list of all pairs is made: every member is compared with the most
central one.  What is then still outside that one's component is compared further, but
only with members that share one of its rarest shingles, or whose sizes allow
a match without any.  Both finds every similar pair, and neither makes pairs of
documents that have only a large group's common text between them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfshare.llm.components import components
from shelfshare.llm.tables import saved
from shelfshare.llm.words import Words, mix, shingles, slices

SAMPLES = 192
SKETCH_WORDS = 8  # of 64 bits each
PARITY_WORDS = 16  # of 64 bits each
# Chance that a pair just at the threshold shares no band, or that its sketches differ too much.
MISS = 1e-6
# A shingle is rare if so many of the compared documents have it at most.
RARE_NODES = 64
# For rounding in bounds, always to the side of one more comparison.
SLACK = 1e-9

_seeds = mix(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, SAMPLES, 1)
_FLIP, _FACTOR = _seeds[0], _seeds[1] | np.uint32(1)


def band_shape(similarity: float) -> tuple[int, int]:
    """How many bands, and samples in each, let a pair at ``similarity`` share a band but for a chance of ``MISS``.

    Of the shapes that ``SAMPLES`` suffice for, this is the one with the longest bands: fewest unrelated texts share those.
    """
    best = None
    for rows in range(1, SAMPLES + 1):
        bands = math.ceil(math.log(MISS) / math.log1p(-similarity**rows)) if similarity < 1 else 1
        if bands * rows > SAMPLES:
            break
        best = bands, rows
    if best is None:
        raise ValueError(f"similarity {similarity} needs more than {SAMPLES} samples")
    return best


def sketch_limit(similarity: float) -> int:
    """Most bits by which the sketches of a pair at ``similarity`` differ but for a chance of ``MISS``.

    Each sample that differs flips a bit in both sketches, so at most two bits differ for it.
    """
    apart, above = SAMPLES, 0.0
    while apart:
        above += math.comb(SAMPLES, apart) * (1 - similarity) ** apart * similarity ** (SAMPLES - apart)
        if above > MISS:
            break
        apart -= 1
    return 2 * apart


def min_hashes(values: np.ndarray) -> np.ndarray:
    """For each of ``SAMPLES`` orders of the 32-bit numbers, the first of ``values``."""
    low = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 2048):
        np.minimum(low, ((values[at:at + 2048] ^ _FLIP) * _FACTOR).min(axis=1), out=low)
    return low


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """The parity bitmap of (position, value) samples, as ``SKETCH_WORDS`` 64-bit numbers."""
    return parities(mix(samples.astype(np.uint64) << np.uint64(8) | np.arange(SAMPLES, dtype=np.uint64)), SKETCH_WORDS)


def parities(values: np.ndarray, words: int) -> np.ndarray:
    """A bitmap of ``words`` 64-bit numbers in which each of ``values`` flips one bit.

    The bitmaps of two sets differ in no more bits than the sets differ in values.
    """
    bits = words * 64
    spot = (values % np.uint64(bits)).astype(np.int64)
    return np.packbits((np.bincount(spot, minlength=bits) & 1).astype(np.uint8)).view(np.int64)


def bits_apart(a: str, b: str, words: int) -> Column:
    """By how many bits two bitmap columns differ."""
    return sum(F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(words))


def _sketches(shingle_size: int, bands: int, band_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"), lower=True)
            runs, at = shingles(words.hashes(), words.first, shingle_size)
            sizes = np.zeros(batch.num_rows, np.int64)
            sets = np.zeros((batch.num_rows, 2), np.int64)
            sketches = np.zeros((batch.num_rows, SKETCH_WORDS), np.int64)
            parity = np.zeros((batch.num_rows, PARITY_WORDS), np.int64)
            keys = np.zeros((batch.num_rows, bands), np.int64)
            for row in np.flatnonzero(np.diff(at)):
                own = np.sort(runs[at[row]:at[row + 1]])
                own = own[np.concatenate([[True], own[1:] != own[:-1]])]
                sizes[row] = len(own)
                sets[row] = own.sum().view(np.int64), mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum().view(np.int64)
                parity[row] = parities(own, PARITY_WORDS)
                samples = min_hashes((own >> np.uint64(32)).astype(np.uint32))
                sketches[row] = odd_sketch(samples)
                grouped = samples[:bands * band_rows].astype(np.uint64).reshape(bands, band_rows)
                key = np.arange(bands, dtype=np.uint64)
                for k in range(band_rows):
                    key = mix(key ^ grouped[:, k]) + np.uint64(k + 1)
                keys[row] = key.view(np.int64)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.int64()))
                     for x in (sets, sketches, parity, keys)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes), *lists],
                                  ["doc_id", "n_shingles", "set_key", "sketch", "parity", "bands"])
    return run


def _similar(shingle_size: int, similarity: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "text_a"), "text_b"):
            sides = []
            for side in ("text_a", "text_b"):
                words = Words(batch.column(side), lower=True)
                sides.append(shingles(words.hashes(), words.first, shingle_size))
            (a, at_a), (b, at_b) = sides
            linked = np.zeros(batch.num_rows, bool)
            for row in range(batch.num_rows):
                one, two = np.unique(a[at_a[row]:at_a[row + 1]]), np.unique(b[at_b[row]:at_b[row + 1]])
                both = len(np.intersect1d(one, two, assume_unique=True))
                union = len(one) + len(two) - both
                linked[row] = union > 0 and both * similarity.denominator >= union * similarity.numerator
            yield batch.select(["a", "b"]).filter(pa.array(linked))
    return run


def _one_text_a_set(texts: DataFrame, shingle_size: int) -> DataFrame:
    """``texts`` with one row for each doc_id and shingle set, so that a repeated row counts its shingles once."""
    def add_set(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"), lower=True)
            runs, at = shingles(words.hashes(), words.first, shingle_size)
            sets = [np.unique(runs[a:b]) for a, b in zip(at, at[1:])]
            yield pa.record_batch([*batch.columns, pa.array([len(x) for x in sets], pa.int64()),
                                   pa.array(np.array([x.sum() for x in sets], np.uint64).view(np.int64))],
                                  ["doc_id", "text", "n_shingles", "set"])

    return texts.mapInArrow(add_set, "doc_id long, text string, n_shingles long, set long").dropDuplicates(
        ["doc_id", "n_shingles", "set"]).select("doc_id", "text")


def _rare_shingles(texts: DataFrame, nodes: DataFrame, shingle_size: int) -> DataFrame:
    """The shingles of ``nodes`` that at most ``RARE_NODES`` of them have.

    Returns (node, n_shingles, set, shingle, n_nodes); ``set`` tells apart different texts given under one doc_id.
    """
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"), lower=True)
            runs, at = shingles(words.hashes(), words.first, shingle_size)
            sets = [np.unique(runs[a:b]) for a, b in zip(at, at[1:])]
            sizes = np.array([len(x) for x in sets])
            keys = np.array([x.sum() for x in sets], np.uint64).view(np.int64)
            row = np.repeat(np.arange(len(sets)), sizes)
            yield pa.record_batch([batch.column("doc_id").take(pa.array(row)), pa.array(sizes[row]), pa.array(keys[row]),
                                   pa.array(np.concatenate(sets).view(np.int64))], ["node", "n_shingles", "set", "shingle"])

    spread = texts.join(nodes, F.col("doc_id") == F.col("node"), "left_semi").mapInArrow(
        explode, "node long, n_shingles long, set long, shingle long")
    rare = spread.groupBy("shingle").agg(F.count(F.lit(1)).alias("n_nodes")).where(F.col("n_nodes") <= RARE_NODES)
    return spread.join(rare, "shingle").select("node", "n_shingles", "set", "shingle", "n_nodes")


def _pairs_by_rare_shingle(rare: DataFrame, placed: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of different components that share enough of the rarest shingles of a member outside.

    A partner has at least ``similarity`` of a document's shingles, so it has one of any larger rest.  The shingles
    of that rest which it lacks, and the rare ones of its own, bound what the two can share in all.
    """
    text = Window.partitionBy("node", "n_shingles", "set")
    rare = rare.withColumn("n_rare", F.count(F.lit(1)).over(text))
    outside = placed.where("outside").select("node", F.col("component").alias("one_component"))
    ones = (
        rare.join(outside, "node").withColumn("turn", F.row_number().over(text.orderBy("n_nodes", "shingle")))
        .withColumn("looked_up", F.least("n_rare", F.floor(F.col("n_shingles") * (1 - similarity) + 1 + SLACK)))
        .where((F.col("turn") <= F.col("looked_up")) & (F.col("n_nodes") > 1))
        .select(F.col("node").alias("one"), F.col("set").alias("one_set"), F.col("n_shingles").alias("one_size"),
                F.col("n_rare").alias("one_rare"), "looked_up", "one_component", "shingle")
    )
    others = rare.where("n_nodes > 1").join(placed.select("node", "component"), "node")
    met = ones.join(others, "shingle").where(
        (F.col("component") != F.col("one_component"))
        & (F.least("n_shingles", "one_size") + SLACK >= F.greatest("n_shingles", "one_size") * similarity))
    met = met.groupBy("one", "one_set", "one_size", "one_rare", "looked_up", "node", "set", "n_shingles", "n_rare").agg(
        F.count(F.lit(1)).alias("found"))
    most = F.col("found") - F.col("looked_up") + F.least(
        F.col("one_size"), F.col("one_rare") + F.col("n_shingles") - F.col("n_rare"))
    return met.where(most * (1 + similarity) + SLACK >= (F.col("one_size") + F.col("n_shingles")) * similarity).select(
        F.least("node", "one").alias("a"), F.greatest("node", "one").alias("b")).distinct()


def _possible_pairs(own: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of one band, of different components, that their set sizes allow to be similar.

    This is about pairs that share no rare shingle, so two sets share at most the smaller ``common`` (shingles that
    are not rare).  For a member outside, that leaves a range of sizes its partner can have, often none; partners
    are looked up by size class, so a large band of documents that differ by edits of their own forms no pairs.
    Edits that many documents share are not rare; there the parity bitmaps of the full sets show which pairs differ by
    too much.  They never reject a similar pair, and reject few pairs of more than about 2,000 shingles.
    """
    def size_class(size):
        return F.floor(F.log(size) / math.log(1.05))

    least = F.col("n_shingles") * similarity
    most = F.col("common") * (1 + 1 / similarity) - F.col("n_shingles")
    open_ones = own.where("outside").where(most + SLACK >= F.greatest(least, F.lit(1.0))).select(
        "band", F.col("node").alias("one"), F.col("n_shingles").alias("one_size"), F.col("common").alias("one_common"),
        F.col("component").alias("one_component"), F.col("parity").alias("one_parity"),
        F.explode(F.sequence(size_class(F.greatest(least, F.lit(1.0))), size_class(most + SLACK))).alias("size_class"))
    others = own.withColumn("size_class", size_class(F.col("n_shingles")))
    shared = F.least("common", "one_common")
    sizes = F.col("n_shingles") + F.col("one_size")
    return (
        open_ones.join(others, ["band", "size_class"])
        .where((F.col("component") != F.col("one_component"))
               & (shared * (1 + similarity) + SLACK >= sizes * similarity)
               & (bits_apart("parity", "one_parity", PARITY_WORDS) * (1 + similarity) <= sizes * (1 - similarity) + SLACK))
        .select(F.least("node", "one").alias("a"), F.greatest("node", "one").alias("b")).distinct()
    )


def _leads(members: DataFrame) -> DataFrame:
    """For each band the member that shares the most bands with others: (band, lead).

    In a group of copies with edits of their own, that is the one closest to the text they come from, so most of the
    group is similar to it.
    """
    weight = members.groupBy("node").agg(F.sum("crowd").alias("weight"))
    return members.join(weight, "node").groupBy("band").agg(
        F.max_by("node", F.struct("weight", -F.col("node"))).alias("lead"))


def near_duplicates(docs: DataFrame, shingle_size: int = 5, similarity: float = 0.8) -> DataFrame:
    """Each document's component under "shares at least ``similarity`` of the word shingles".

    Words are separated by ASCII white space and compared with A-Z lower-cased.
    A text with fewer words than ``shingle_size`` has one shingle, all of it.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest doc_id that can be reached over links) and
    ``kept`` (the document is that one).  Null, empty and blank texts have no
    shingles and link with nothing.  Rows that share a doc_id are one document.
    Rows without a doc_id link with nothing, have no component and are kept.
    Other columns are ignored; an empty table gives an empty result.
    """
    exact = Fraction(str(similarity))
    docs = docs.select("doc_id", "text")
    sketched = saved(docs.mapInArrow(
        _sketches(shingle_size, *band_shape(similarity)),
        "doc_id long, n_shingles long, set_key array<long>, sketch array<long>, parity array<long>, bands array<long>"), "sketches")

    # Equal sets are one node, named by its smallest doc_id.
    full = sketched.where("doc_id IS NOT NULL AND n_shingles > 0")
    nodes = full.groupBy("set_key", "n_shingles").agg(
        F.min("doc_id").alias("node"), F.first("sketch").alias("sketch"), F.first("parity").alias("parity"),
        F.first("bands").alias("bands"))
    nodes = saved(nodes, "nodes")
    spread = nodes.select("node", "n_shingles", F.explode("bands").alias("band"))
    shared = spread.groupBy("band").agg(
        F.min("node").alias("least"), F.max("node").alias("last"), F.count(F.lit(1)).alias("crowd")).where("least != last")
    members = saved(spread.join(shared.select("band", "crowd"), "band").distinct(), "band-members")
    members = saved(members.join(_leads(members), "band").drop("crowd"), "members")
    alike = members.select("node").distinct()
    sketches = saved(nodes.select("node", "n_shingles", "sketch", "parity").join(alike, "node", "left_semi"), "member-sketches")
    texts = docs.join(alike, F.col("doc_id") == F.col("node"), "left_semi")
    texts = saved(_one_text_a_set(texts, shingle_size), "member-texts")

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) that are similar enough."""
        close = (
            pairs.join(sketches.select(F.col("node").alias("a"), F.col("sketch").alias("sketch_a")), "a")
            .join(sketches.select(F.col("node").alias("b"), F.col("sketch").alias("sketch_b")), "b")
            .where(bits_apart("sketch_a", "sketch_b", SKETCH_WORDS) <= sketch_limit(similarity)).select("a", "b")
        )
        return (
            close.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .mapInArrow(_similar(shingle_size, exact), "a long, b long")
        )

    # Documents given under one doc_id are one node already; this joins their other sets.
    same = full.join(nodes.select("set_key", "n_shingles", "node"), ["set_key", "n_shingles"])
    same = saved(same.select("doc_id", "node"), "doc-nodes")
    repeated = same.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a != last")
    repeated = repeated.join(same, "doc_id").select("a", F.col("node").alias("b")).where("a != b")

    tried = saved(members.where("node != lead").select(F.col("lead").alias("a"), F.col("node").alias("b")).distinct(),
                  "pairs")
    links = saved(linked(tried).unionByName(repeated), "similar")
    found = components(links)

    # A member outside its central one's component may still be similar to others of its band.
    own = members.join(found, "node", "left").select(
        "band", "node", "n_shingles", "lead", F.coalesce("component", "node").alias("component"))
    lead = found.select(F.col("node").alias("lead"), F.col("component").alias("lead_component"))
    own = saved(own.join(lead, "lead", "left").withColumn(
        "outside", F.col("component") != F.coalesce("lead_component", "lead")), "placed-members")
    open_bands = own.where("outside").select("band").distinct()
    own = own.join(open_bands, "band", "left_semi")
    placed = saved(own.groupBy("node", "component").agg(F.max("outside").alias("outside")), "placed-nodes")
    rare = saved(_rare_shingles(texts, placed.select("node"), shingle_size), "rare-shingles")
    n_rare = rare.groupBy("node", "n_shingles", "set").agg(F.count(F.lit(1)).alias("n_rare"))
    n_rare = n_rare.groupBy("node", "n_shingles").agg(F.min("n_rare").alias("n_rare"))
    own = own.join(n_rare, ["node", "n_shingles"], "left").withColumn(
        "common", F.col("n_shingles") - F.coalesce("n_rare", F.lit(0)))
    own = own.join(sketches.select("node", "n_shingles", "parity"), ["node", "n_shingles"])
    pairs = _possible_pairs(own, float(exact)).unionByName(_pairs_by_rare_shingle(rare, placed, float(exact)))
    pairs = pairs.distinct().join(tried, ["a", "b"], "left_anti")
    more = saved(linked(saved(pairs, "pairs")), "similar")
    if not more.isEmpty():
        found = components(links.unionByName(more))

    placed = same.join(found, "node", "left").select(
        "doc_id", F.coalesce("component", "node").alias("component_id")).distinct()
    return (
        sketched.select("doc_id", "n_shingles").join(placed, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
