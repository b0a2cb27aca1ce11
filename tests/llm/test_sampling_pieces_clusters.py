"""Importance sampling, SentencePiece coding and clustering against plain versions of themselves."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfshare.llm.centroid_clusters import centroid_clusters
from shelfshare.llm.importance_sampling import _feature_words, feature_buckets, importance_sample
from shelfshare.llm.pieces import PieceDecoder, decode_pieces, encode_pieces
from shelfshare.llm.radix_rank import radix_ranked

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, weight string, rank string, ids string"


def sentence(seed, n, low=0, high=400):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(low, high, n))


def texts():
    """Made-up texts: empty, null, repeated, very long, and with letters and spaces of many kinds."""
    return [None, "", "  ", "one", "One TWO", "é É_x-1", "x" * 5000, "的" * 3000, "a  b\n c▁d ", "▁▁ x", "\x00a\tb",
            "<s>x</s>", sentence(1, 20000), *[sentence(i, 10 + i, i * 5) for i in range(60)], sentence(7, 17, 35)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 - 5, t, "w", "r", "i") for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[40], (None, sentence(9, 30), "w", "r", "i")], SCHEMA).repartition(3)


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_feature_buckets_are_checksums_of_whole_runs():
    column = pa.array(texts() + ["é" * 40 + " ab " + "y" * 200])
    got = Counter(b for _, found in feature_buckets(_feature_words(column), 10000) for b in found.tolist())
    assert got == Counter(zlib.crc32(f.encode()) % 10000 for t in column.to_pylist() for f in features(t)[1])


def test_sampling_draws_what_scores_highest(spark, docs):
    target = spark.createDataFrame([(sentence(5, 300, 100, 200),), (None,)], "text string")
    rows = [(r.doc_id, *features(r.text)) for r in docs.collect()]

    def counted(lists):
        return Counter(zlib.crc32(f.encode()) % 10000 for found in lists for f in found)

    s, t = counted(r[2] for r in rows), counted(features(r.text)[1] for r in target.collect())
    sums = sum(s.values()) + 10000, sum(t.values()) + 10000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * sums[0] / ((s[b] + 1) * sums[1]))) for b in s}
    expected, long_enough = [], []
    for doc_id, n_words, found in rows:
        weight = sum(gain[zlib.crc32(f.encode()) % 10000] for f in found)
        if doc_id is None:
            expected.append((None, len(found), weight, None, None))
            continue
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        (long_enough if n_words >= 20 else expected).append((doc_id, len(found), weight, score, None))
    long_enough.sort(key=lambda r: (-r[3], r[0]))
    drawn = 30 * len(long_enough) // 100
    expected += [(*r[:4], i + 1 if i < drawn else None) for i, r in enumerate(long_enough)]
    got = [tuple(r) for r in importance_sample(docs, target, percent=30, min_words=20, seed=42).collect()]
    assert drawn > 5 and sorted(got, key=str) == sorted(expected, key=str)
    assert importance_sample(docs.limit(0), target, percent=5, min_words=20, seed=42).collect() == []


@pytest.mark.parametrize("low, high", [(0, 3), (-5, 1 << 40), (-(1 << 63), (1 << 63) - 1)])
def test_radix_ranks_follow_the_keys_across_blocks(spark, monkeypatch, low, high):
    monkeypatch.setattr("shelfshare.llm.radix_rank.BLOCK_ROWS", 70)
    rng = np.random.default_rng(3)
    rows = [(int(a), int(b), i) for i, (a, b) in enumerate(zip(rng.integers(-2, 3, 500), rng.integers(low, high, 500, endpoint=True)))]
    ranked = radix_ranked(spark.createDataFrame(rows, "a long, b long, i long"), ["a", "b"]).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 501))
    assert [(r.a, r.b) for r in ranked] == [r[:2] for r in sorted(rows)]
    assert sorted(r.i for r in ranked) == list(range(500))


def test_pieces_equal_those_of_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=MODEL)
    coded = decode_pieces(encode_pieces(docs, MODEL), MODEL).collect()
    text_of = Counter((r.doc_id, r.text or "") for r in docs.collect())
    expected = Counter()
    for (doc_id, text), n in text_of.items():
        ids = model.encode(text, add_bos=True, add_eos=True)
        expected[doc_id, tuple(ids), model.decode(ids)] += n
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), r.text) for r in coded) == expected
    assert encode_pieces(docs.limit(0), MODEL).collect() == []


def test_any_ids_decode_as_in_the_library():
    from sentencepiece import SentencePieceProcessor

    model, rng = SentencePieceProcessor(model_file=MODEL), np.random.default_rng(2)
    # Made-up id sequences, outer ids and single bytes in odd places.
    rows = [np.where(rng.random(n) < 0.4, rng.integers(0, 260, n), rng.integers(0, 32000, n)) for n in rng.integers(0, 9, 3000)]
    got = PieceDecoder(MODEL).decode(pa.array([r.astype("<u4").tobytes() for r in rows] + [None], pa.binary())).to_pylist()
    assert got == [model.decode(r.tolist()) for r in rows] + [None]


def plain_clusters(rows, clusters, rounds):
    rows = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    first = sorted(rows, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in rows:
            members.setdefault(nearest(v)[1], []).append(v)
        for k, held in members.items():
            centroids[k] = [sum(x) // len(held) for x in zip(*held)]
    found = [(i, *nearest(v)) for i, v in rows]
    inertia = Counter()
    for _, far, k in found:
        inertia[k] += far
    return [(i, k, far, inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
            for i, far, k in found]


@pytest.mark.parametrize("clusters", [4, 500])
def test_clusters_equal_plain_k_means(spark, clusters):
    rng = np.random.default_rng(4)
    centers = rng.normal(0, 0.5, (5, 6))
    good = [(i, (centers[i % 5] + rng.normal(0, 0.2, 6)).astype(np.float32).tolist()) for i in range(300)]
    good += [(7000 + i, [0.5] * 6) for i in range(40)] + [good[3], (None, [100.0, -9.0, 0.0, 0.0, 0.0, 0.25])]
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0] * 7), (904, [1.0, None, 0.0, 0.0, 0.0, 0.0]),
           (905, [float("nan")] + [0.0] * 5), (906, [float("-inf")] + [0.0] * 5)]
    schema = "vec_id long, embedding array<float>, cluster string, vector string"
    vectors = spark.createDataFrame([(*r, "c", "v") for r in good + odd], schema).repartition(3)
    got = centroid_clusters(vectors, clusters=clusters, rounds=3, dims=6, scale=64, seed=1).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_clusters(good, clusters, 3), key=str)
    assert centroid_clusters(vectors.where("vec_id >= 900 AND vec_id < 910"), clusters=4, rounds=3, dims=6, scale=64, seed=1).collect() == []
