"""Feed checks against brute-force computations over the same rows."""

import collections
import datetime
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfshare import jobs

CONTENT = ("week", "category", "brand", "model", "ec", "region", "volume", "amount")


def _dirs():
    base = os.environ["TEST_DATA_DIR"]
    return [os.path.join(base, "sf0.001"), os.path.join(os.path.dirname(base.rstrip("/")), "odd")
            if not os.path.isdir(os.path.join(base, "odd")) else os.path.join(base, "odd")]


def _brute_redeliveries(tables):
    """Group batches by their exact row multiset; report every member but the earliest."""
    out = set()
    for source, rows in tables.items():
        content = collections.defaultdict(collections.Counter)
        size = collections.Counter()
        first = {}
        for r in rows:
            b = r["batch_id"]
            if b is None:
                continue
            content[b][tuple(r.get(c) for c in CONTENT)] += 1
            size[b] += 1
            t = r["loaded_at"]
            if b not in first or (t is not None and (first[b] is None or t < first[b])):
                first[b] = t
        sets = collections.defaultdict(list)
        for b, c in content.items():
            sets[frozenset(c.items())].append(b)
        for members in sets.values():
            if len(members) < 2:
                continue
            original = min(members, key=lambda b: (first[b] is None, first[b] or datetime.datetime.min, b))
            out |= {(source, b, original, size[b]) for b in members if b != original}
    return out


@pytest.mark.parametrize("data_dir", _dirs(), ids=os.path.basename)
def test_redelivered_files_match_brute_force(spark, data_dir):
    got = {tuple(r) for r in jobs.redelivered_files(spark, data_dir).collect()}
    tables = {src: pq.read_table(f"{data_dir}/{src}_weekly.parquet").to_pylist()
              for src in ("online", "offline")}
    assert got == _brute_redeliveries(tables)


@pytest.mark.parametrize("data_dir", _dirs(), ids=os.path.basename)
def test_approx_models_within_five_percent(spark, data_dir):
    sales = jobs.load_weekly_sources(spark, data_dir)
    exact = (sales.where(F.col("category").isNotNull() & F.col("brand").isNotNull())
             .groupBy("source", "category", "brand").agg(F.count_distinct("model").alias("exact")))
    approx = jobs.approx_models_per_brand(spark, data_dir)
    joined = approx.join(exact, ["source", "category", "brand"], "full_outer").collect()
    assert joined
    for r in joined:
        assert r["models"] is not None and r["exact"] is not None
        assert abs(r["models"] - r["exact"]) <= 0.05 * r["exact"]
