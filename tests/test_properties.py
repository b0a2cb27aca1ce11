"""Properties of the share and model reports on generated sales, and checks of their plans."""

import os
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfshare import jobs
from shelfshare.operators import models, shares
from shelfshare.operators.weeks import Periods
from shelfshare.spec import ReportSpec
from tests.golden import feeds

BRANDS = ("A", "B", "C")
PLATFORMS = ("P1", "P2", "P3")
SPEC = ReportSpec(category="AC", brands=BRANDS, platforms=("P1", "P2"), top_n=2, write_time=0)
TOL = 1e-9

# Generated rows for one week: (source, brand, model, ec, volume); every brand sells on every
# platform and in stores, so each brand has every channel.
_row = st.tuples(st.sampled_from(BRANDS), st.sampled_from(("m1", "m2", "m3", None)),
                 st.sampled_from(PLATFORMS), st.integers(min_value=1, max_value=50))
_week = st.lists(_row, min_size=0, max_size=12)


def _rows(week_rows, week, scale):
    out = []
    for b in BRANDS:
        for p in PLATFORMS:
            out.append(("online", week, "AC", b, "m1", p, scale, scale))
        out.append(("offline", week, "AC", b, "m1", None, 2 * scale, scale))
    for b, m, p, v in week_rows:
        out.append(("online", week, "AC", b, m, p, v, v * 3))
        out.append(("offline", week, "AC", b, m, None, v + 1, v))
    return out


def _report(spark, rows):
    online, offline = feeds(spark, rows)
    periods = Periods.single(spark, "27W20")
    return online, offline, periods, shares.channel_report(spark, online, offline, [SPEC], periods)


settings.register_profile("spark", max_examples=6, deadline=None,
                          suppress_health_check=[HealthCheck.function_scoped_fixture])
settings.load_profile("spark")


@given(now=_week, before=_week)
def test_shares_of_all_brands_sum_to_one(spark, now, before):
    rows = _rows(now, "27W20", 3) + _rows(before, "26W20", 5)
    report = _report(spark, rows)[3].collect()
    sums = {}
    for r in report:
        sums[r["channel"]] = sums.get(r["channel"], 0.0) + r["share"]
    for channel in ("P1", "P2", "up", "off"):
        assert sums[channel] == pytest.approx(1.0, abs=TOL)
    combined = {(r["brand"], r["channel"]): r["share"] for r in report}
    for b in BRANDS:
        low, high = sorted((combined[(b, "up")], combined[(b, "off")]))
        assert low - TOL <= combined[(b, "all")] <= high + TOL


@given(now=_week, seed=st.integers(min_value=0, max_value=10**6))
def test_splitting_and_reordering_rows_changes_nothing(spark, now, seed):
    rows = _rows(now, "27W20", 3) + _rows(now[::-1], "26W20", 4)
    rng = random.Random(seed)
    split = []
    for r in rows:
        v = r[6]
        if v > 1 and rng.random() < 0.5:
            k = rng.randint(1, v - 1)
            split += [(*r[:6], k, r[7]), (*r[:6], v - k, 0)]
        else:
            split.append(r)
    rng.shuffle(split)
    a = sorted(map(tuple, _report(spark, rows)[3].collect()))
    b = sorted(map(tuple, _report(spark, split)[3].collect()))
    assert [x[:4] for x in a] == [x[:4] for x in b]
    for x, y in zip(a, b):
        assert x[4] == pytest.approx(y[4], abs=TOL) and x[5] == pytest.approx(y[5], abs=TOL)


@given(now=_week)
def test_ranks_run_from_one_without_gaps(spark, now):
    rows = _rows(now, "27W20", 3)
    online, _ = feeds(spark, rows)
    periods = Periods.single(spark, "27W20")
    ranked = models.top_models(spark, online, [SPEC], periods).collect()
    per_brand = {}
    for r in ranked:
        per_brand.setdefault(r["brand"], []).append(r["brand_rank"])
    for ranks in per_brand.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))
        assert len(ranks) <= SPEC.top_n


def test_channel_report_is_the_union_of_the_single_channel_reports(spark):
    rows = _rows([("A", "m2", "P3", 7), ("B", None, "P1", 4)], "27W20", 3) + _rows([], "26W20", 5)
    online, offline, periods, report = _report(spark, rows)
    parts = (shares.platform_share(spark, online, [SPEC], periods)
             .unionByName(shares.other_platform_share(spark, online, [SPEC], periods))
             .unionByName(shares.online_share(spark, online, [SPEC], periods))
             .unionByName(shares.offline_share(spark, offline, [SPEC], periods))
             .unionByName(shares.combined_share(spark, online, offline, [SPEC], periods)))
    got = sorted(map(tuple, report.select(*shares.REPORT_COLUMNS).collect()))
    assert got == sorted(map(tuple, parts.collect()))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["channel_report", "online_model_report", "offline_model_report",
                                 "share_history", "model_report_history"])
def test_report_plans_scan_each_feed_once_without_python_or_products(spark, job):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(getattr(jobs, job)(spark, data_dir))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan
    for feed in ("online_weekly", "offline_weekly"):
        assert plan.count(f"{feed}.parquet") <= (1 if "history" not in job else 3)


def test_windows_are_partitioned(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    df = jobs.online_model_report(spark, data_dir)
    plan = df._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "Window [" in text
    for line in text.splitlines():
        if "Window [" in line:
            assert ", [" in line.split("Window [", 1)[1], line
