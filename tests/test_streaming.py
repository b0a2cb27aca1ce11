"""Streaming totals and shares: several micro-batches, a restart, late rows for old weeks."""

import datetime
import os
import tempfile
from decimal import Decimal

import pytest
from shelfshare.operators import shares as share_ops
from shelfshare.operators.weeks import Periods, resolve_reporting_week
from shelfshare.sources.feeds import conform_online, load_weekly_sources
from shelfshare.sources.schemas import OFFLINE_SCHEMA, ONLINE_SCHEMA
from shelfshare.streaming import totals
from tests.golden import SPEC
from tests.reference import normalized

# Deliveries of invented rows: week, category, brand, model, ec, volume, amount.
DELIVERIES = [
    [("27W20", "AC", "A", "a1", "P1", 10, "100.00"), ("27W20", "AC", "X", "x1", "P2", 30, "90.00"),
     ("26W20", "AC", "A", "a1", "P1", 5, "50.00"), ("26W20", "AC", "X", "x1", None, 15, None)],
    [("27W20", "AC", None, "n", "P1", 10, "10.00"), ("27W20", "AC", "B", "b1", "", 20, "40.00"),
     ("27W20", "AC", "B", "b1", "", 20, "40.00")],
    # Late rows for old weeks, months after those weeks ended.
    [("26W20", "AC", "B", "b1", "P2", 5, "10.00"), ("25W03", "TV", "A", "t", "P1", -1, "-9.00"),
     (None, "AC", "A", "a1", "P1", 3, "3.00")],
]


def _frame(spark, rows, i, with_ec=True):
    loaded = datetime.datetime(2027, 5, 20) + datetime.timedelta(days=40 * i)
    data = [(1000 + i, w, c, b, m, e, "R1", v, None if a is None else Decimal(a), loaded)
            for w, c, b, m, e, v, a in rows]
    df = spark.createDataFrame(data, ONLINE_SCHEMA)
    return df if with_ec else df.drop("ec").select(*OFFLINE_SCHEMA.fieldNames())


def _land(spark, folder, i, with_ec=True):
    _frame(spark, DELIVERIES[i], i, with_ec).coalesce(1).write.mode("append").parquet(folder)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _all(spark, with_ec=True):
    out = _frame(spark, DELIVERIES[0], 0, with_ec)
    for i in range(1, len(DELIVERIES)):
        out = out.unionByName(_frame(spark, DELIVERIES[i], i, with_ec))
    return out


def test_streamed_online_share_equals_the_batch_report(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    on_dir, out, ckpt = os.path.join(root, "on"), os.path.join(root, "out"), os.path.join(root, "ckpt")
    _land(spark, on_dir, 0)
    _run(totals.start_online_units_stream(spark, on_dir, out, ckpt))
    _land(spark, on_dir, 1)
    _land(spark, on_dir, 2)
    _run(totals.start_online_units_stream(spark, on_dir, out, ckpt))

    got = totals.online_share_from_units(spark, totals.online_units(spark, out), [SPEC])
    online = conform_online(_all(spark))
    week = resolve_reporting_week(online)
    expected = share_ops.online_share(spark, online, [SPEC], Periods.single(spark, week))
    assert normalized(got.collect()) == normalized(expected.collect())
    shares = {r["brand"]: r for r in got.collect()}
    # A: 10 of 90 units now, 5 of 25 a year earlier (the late B row counts).
    assert abs(shares["A"]["share"] - 10 / 90) < 1e-12
    assert abs(shares["A"]["share_yoy"] - (10 / 90 - 0.2)) < 1e-12


def test_model_launches_are_the_first_sales_whatever_arrives_when(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    on_dir, off_dir, out, ckpt = (os.path.join(root, name) for name in ("on", "off", "out", "ckpt"))
    assert totals.model_launches(spark, out, [SPEC]).collect() == []
    for i in (2, 0):
        _land(spark, on_dir, i)
        _land(spark, off_dir, min(i, 1), with_ec=False)
        _run(totals.start_model_launches_stream(spark, on_dir, off_dir, [SPEC], out, ckpt, merge_after=1))
    first, second, third = (datetime.datetime(2027, 5, 20) + datetime.timedelta(days=40 * i) for i in range(3))
    got = {(r.brand, r.model): (r.tracked, r.online_since, r.store_since) for r in totals.model_launches(spark, out, [SPEC]).collect()}
    assert got == {("A", "a1"): (True, first, first), ("X", "x1"): (False, first, first), ("B", "b1"): (True, third, second)}
