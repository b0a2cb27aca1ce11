import pytest

from shelfshare.operators import models, shares
from shelfshare.operators.weeks import Periods, resolve_reporting_week
from shelfshare.plans.publish import mart_rows
from tests.golden import ROWS, SPEC, feeds

TOL = 1e-12


@pytest.fixture(scope="module")
def golden(spark):
    online, offline = feeds(spark)
    return online, offline, Periods.single(spark, resolve_reporting_week(online))


def _by_key(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_reporting_week_ignores_offline_and_earlier_years(golden):
    online, _, periods = golden
    assert resolve_reporting_week(online) == "16W18"
    assert periods.labels == ("16W18", "15W18")


def test_channel_report_rows(spark, golden):
    online, offline, periods = golden
    got = _by_key(shares.channel_report(spark, online, offline, [SPEC], periods).collect(), "brand", "channel")
    expected = {
        ("A", "P1"): (0.40, 0.20), ("B", "P1"): (0.15, -0.25), ("A", "up_other"): (0.05, -0.15),
        ("A", "up"): (0.30, 0.00), ("B", "up"): (0.10, -0.10), ("A", "off"): (0.20, -0.10),
        ("A", "all"): (0.24, -0.06), ("B", "all"): (0.10, -0.05),
    }
    assert set(got) == set(expected)
    for key, (share, yoy) in expected.items():
        assert got[key]["share"] == pytest.approx(share, abs=TOL)
        assert got[key]["share_yoy"] == pytest.approx(yoy, abs=TOL)


def test_other_platform_current_total_switch(spark, golden):
    online, _, periods = golden
    row = shares.other_platform_share(spark, online, [SPEC], periods, other_prior_total="current").collect()
    assert len(row) == 1 and row[0]["share_yoy"] == pytest.approx(-0.05, abs=TOL)


def test_combined_market_total_switch(spark, golden):
    online, offline, periods = golden
    got = _by_key(shares.combined_share(spark, online, offline, [SPEC], periods, "market").collect(), "brand")
    assert got[("B",)]["share"] == pytest.approx(0.04, abs=TOL)
    assert got[("B",)]["share_yoy"] == pytest.approx(-0.11, abs=TOL)


def test_online_model_report(spark, golden):
    online, _, periods = golden
    got = _by_key(models.online_model_report(spark, online, [SPEC], periods).collect(), "brand", "brand_rank")
    expected = {
        ("A", 1): ("a1", 0.200, 110.0, 3), ("A", 2): ("a2", 0.050, 200.0, 4),
        ("B", 1): ("m", 0.075, 300.0, 2), ("B", 2): (None, 0.025, None, None),
        ("C", 1): ("c1", 0.000, None, 7),
    }
    assert set(got) == set(expected)
    for key, (model, share, price, rank) in expected.items():
        r = got[key]
        assert r["model"] == model and r["overall_rank"] == rank
        assert r["model_share"] == pytest.approx(share, abs=TOL)
        assert (r["avg_price"] is None) if price is None else r["avg_price"] == pytest.approx(price, abs=TOL)


def test_pinned_rank_week(spark, golden):
    online, _, periods = golden
    report = models.online_model_report(spark, online, [SPEC], periods, Periods.single(spark, "16W17"))
    got = {(r["brand"], r["brand_rank"]): r["overall_rank"] for r in report.collect()}
    assert got == {("A", 1): None, ("A", 2): 1, ("B", 1): 2, ("B", 2): None, ("C", 1): None}


def test_overall_rank_and_plain_price(spark, golden):
    online, _, periods = golden
    ranks = models.overall_model_rank(online, periods, ["AC"]).orderBy("overall_rank").collect()
    assert [r["model"] for r in ranks] == ["x1", "m", "a1", "a2", "a3", None, "c1"]
    prices = {r["model"]: r["avg_price"] for r in models.model_avg_price(spark, online, [SPEC], periods)
              .where("brand = 'B'").collect()}
    assert prices[None] == pytest.approx(50.0)


def test_offline_model_report_and_mart(spark, golden):
    online, offline, periods = golden
    off = models.offline_model_report(spark, offline, [SPEC], periods).collect()
    assert [(r["brand_rank"], r["brand"], r["model"]) for r in off] == [(1, "A", "a1")]
    assert off[0]["model_share"] == pytest.approx(0.2) and off[0]["avg_price"] == pytest.approx(120.0)
    mart = mart_rows(spark, online, offline, [SPEC], periods).collect()
    assert len(mart) == 14
    assert {r["writeTime"] for r in mart} == {"2014-07-08 10:50:01"}
    assert {r["date"] for r in mart} == {"16W18"}


def test_repeated_rows_change_nothing(spark):
    online, offline = feeds(spark, ROWS + ROWS)
    periods = Periods.single(spark, "16W18")
    once_online, once_offline = feeds(spark)
    twice = sorted(shares.channel_report(spark, online, offline, [SPEC], periods).collect())
    once = sorted(shares.channel_report(spark, once_online, once_offline, [SPEC], periods).collect())
    assert len(twice) == len(once)
    for a, b in zip(twice, once):
        assert a["brand"] == b["brand"] and a["channel"] == b["channel"]
        assert a["share"] == pytest.approx(b["share"], abs=TOL)
