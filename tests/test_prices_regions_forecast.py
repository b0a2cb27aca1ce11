"""Prices, regions, repaired feeds and forecasts on small made-up feeds, with every expected row written out."""

import os

import pytest
from pyspark.sql import functions as F

from shelfshare import jobs
from shelfshare.functions.weeks import is_canonical, repaired_week
from shelfshare.operators.corrections import clean_sales_history
from shelfshare.operators.forecast import sales_forecast
from shelfshare.operators.prices import channel_price_gap, promotion_prices
from shelfshare.operators.regions import region_gaps
from shelfshare.operators.weeks import Periods
from tests.test_corrections_and_trends import SPEC, feed, rows_of


def test_promotions_are_told_from_the_median_of_recent_weeks(spark):
    online = [{"week": w, "model": m, "volume": v, "amount": a} for w, m, v, a in (
        ("27W20", "m", 2, 200), ("27W20", "m", 10, 890), ("27W20", "m", 1, 90), ("27W18", "m", 1, 100), ("27w18", "m", 1, 120),
        ("27W17", "m", 1, 1), ("27W16", "m", 1, 1), ("27W20", None, 1, 1), ("27W20", "m", 0, 5), ("27W20", "m", None, 5),
        ("27W20", "m", 1, 0), ("27W18", "earlier", 1, 10), ("27W20", "even", 1, 10), ("27W18", "even", 3, 60))]
    # 27W18 is the second week before 27W20 that occurs: 27W19 has rows of other categories only.
    online += [{"week": "27W19", "category": "TV"}]
    offline = [{"week": "27W20", "volume": 1, "amount": 50}, {"week": "27W8", "volume": 1, "amount": 900}]
    got = promotion_prices(spark, feed(spark, online), feed(spark, offline, False), [SPEC], "27W20", 0.1, 2)
    assert rows_of(got) == sorted([
        ("online", "AC", "A", "m", 100.0, 13, 10, round(290 / 3, 6), 89.0),
        ("online", "AC", "A", "even", 15.0, 1, 1, None, 10.0),
        ("offline", "AC", "A", "m", 50.0, 1, 0, 50.0, None)], key=str)


def test_platforms_are_compared_with_all_stores(spark):
    online = [{"ec": e, "model": m, "volume": v, "amount": a} for e, m, v, a in (
        ("P1", "m", 2, 160), ("P1", "m", None, 20), ("P2", "m", 1, 120), (None, "m", 1, 100), ("", "m", 1, 50), ("P3", "m", 1, 0),
        ("P1", "online only", 1, 9), ("P1", None, 1, 9))]
    online += [{"week": "27W19", "amount": 1}, {"brand": "X", "amount": 1}]
    offline = [{"amount": 90}, {"amount": 110}, {"model": None, "amount": 5}, {"brand": "X", "amount": 1}]
    got = channel_price_gap(spark, feed(spark, online), feed(spark, offline, False), [SPEC], Periods.single(spark, "27W20"))
    assert rows_of(got) == sorted([("AC", "A", "m", p, n, price, 2, 100.0, price / 100) for p, n, price in (
        ("P1", 2, 90.0), ("P2", 1, 120.0), (None, 1, 100.0), ("", 1, 50.0))], key=str)


def test_regions_without_sales_of_a_brand_are_listed(spark):
    online = [{"brand": b, "region": r, "volume": v} for b, r, v in (
        ("A", "east", 6), ("A", None, 2), ("X", "east", 2), (None, "west", 10), ("B", "west", None), ("X", None, 0))]
    got = region_gaps(spark, feed(spark, online), feed(spark, [{"week": "27W19"}], False), [SPEC], Periods.single(spark, "27W20"))
    assert rows_of(got) == sorted([
        ("online", "AC", "A", "east", 6, 8, 3.2), ("online", "AC", "A", "west", 0, 10, 4.0), ("online", "AC", "A", None, 2, 2, 0.8),
        ("online", "AC", "B", "east", 0, 8, 0.0), ("online", "AC", "B", "west", 0, 10, 0.0), ("online", "AC", "B", None, 0, 2, 0.0)],
        key=str)


def test_labels_are_repaired_only_where_their_week_is_certain(spark):
    cases = {" 2027w9": "27W09", "27-53": "27W53", "２７Ｗ２０\u3000": "27W20", "20W05": "20W05", "2020W05": "20W05", "27W20": "27W20",
             "27W00": None, "27W54": None, "27W020": None, "1927W20": None, "27 W20": None, "W20": None, "27W20\n": None, "": None, None: None}
    labels = spark.createDataFrame([(k,) for k in cases], "week string")
    assert dict(labels.select("week", repaired_week("week")).collect()) == cases


def test_canonical_labels_pass_the_repair_as_they_are(spark):
    canonical = [f"{year:02d}W{week:02d}" for year in (0, 2, 20, 27, 99) for week in range(1, 54)]
    repaired = spark.createDataFrame([(label,) for label in canonical], "week string").select("week", repaired_week("week").alias("repaired"))
    assert repaired.where("week = repaired").count() == len(canonical)
    assert "THEN week#" in repaired._jdf.queryExecution().optimizedPlan().toString()


def test_each_brand_takes_its_most_frequent_spelling(spark, scratch):
    # Misspelt brand names are made up for the test.
    online = [{"brand": b, "week": w} for b, w in (
        ("Norvane", "27w9"), ("NORVANE", "27W09"), ("NORVANE", "bad"), ("norvane ", None), ("b", "27W09"), ("B", "27W09"), (None, "27W09"))]
    offline = [{"brand": "NORVANE", "week": "bad"}, {"brand": "Norvane", "week": "2027-10"}, {"brand": "Norvane", "week": "27W10"}]
    feeds = feed(spark, online), feed(spark, offline, False)
    clean_sales_history(*feeds, f"{scratch}/clean")
    tables = {t: spark.read.parquet(f"{scratch}/clean/{t}") for t in ("online_weekly", "offline_weekly", "set_aside")}
    assert [tables[t].columns for t in ("online_weekly", "offline_weekly")] == [f.columns for f in feeds]
    # Three rows each: the smaller text wins.
    assert rows_of(tables["online_weekly"].select("week", "brand")) == sorted(
        [("27W09", "NORVANE")] * 2 + [("27W09", "B")] * 2 + [("27W09", None)], key=str)
    assert rows_of(tables["offline_weekly"].select("week", "brand")) == [("27W10", "NORVANE")] * 2
    assert rows_of(tables["set_aside"].select("source", "week", "brand")) == sorted(
        [("online", "bad", "NORVANE"), ("online", None, "norvane "), ("offline", "bad", "NORVANE")], key=str)


def labels(n):
    return [f"{25 + k // 52}W{k % 52 + 1:02d}" for k in range(n)]


def test_a_forecast_is_the_mean_around_the_same_week_last_year(spark):
    online = [{"week": w, "volume": k} for k, w in enumerate(labels(60))]
    online += [{"week": labels(60)[0], "brand": "B", "volume": -5}, {"week": "bad", "volume": 999}]
    got = {(r.brand, r.ahead): (r.units, r.forecast) for r in
           sales_forecast(spark, feed(spark, online), feed(spark, [], False), [SPEC], 4).collect()}
    assert sorted(got) == [(b, a) for b in "AB" for a in range(-3, 5)]
    # The latest week is number 59, so the one to come in 4 weeks is 63: weeks 9 to 13 of last year.
    assert got["A", 4] == (None, 11.0) and got["A", 0] == (59, 7.0) and got["A", -3] == (56, 4.0)
    assert got["B", 0] == (0, 0.0) and got["B", 1] == (None, 0.0)


def test_a_short_history_is_forecast_by_its_mean(spark):
    online = [{"week": w, "volume": v} for w, v in zip(labels(4), (2, 4, 6, 12))]
    got = sales_forecast(spark, feed(spark, online), feed(spark, [], False), [SPEC], 2).collect()
    assert sorted((r.ahead, r.units, r.forecast) for r in got if r.ahead <= 0) == [(-1, 6, 3.0), (0, 12, 3.0)]
    assert sorted((r.ahead, r.units, r.forecast) for r in got if r.ahead > 0) == [(1, None, 6.0), (2, None, 6.0)]
    with pytest.raises(ValueError):
        sales_forecast(spark, feed(spark, online), feed(spark, [], False), [SPEC], 51)


def test_the_forecast_beats_last_years_week_and_never_sees_the_test_weeks(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.01")
    online, offline, specs = (f(spark, folder) for f in (jobs.online_feed, jobs.offline_feed, jobs.specs_of))
    keys = ("source", "category", "brand")
    rows = {(*(r[k] for k in keys), r.ahead): r for r in sales_forecast(spark, online, offline, specs, 26).collect()}
    assert all(r.forecast >= 0 for r in rows.values())

    recent = F.col("week") > "26W47"  # within the 26 test weeks
    changed = online.withColumn("volume", F.when(recent, F.col("volume") * 100).otherwise(F.col("volume")))
    again = {(*(r[k] for k in keys), r.ahead): r for r in sales_forecast(spark, changed, offline, specs, 26).collect()}
    tests = [k for k in rows if k[3] <= 0]
    assert [again[k].forecast for k in tests] == [rows[k].forecast for k in tests]
    assert any(again[k].forecast != rows[k].forecast for k in rows if k[3] > 0)

    weekly = {(r.source, r.category, r.brand, r.week): r.units for r in jobs.brand_weekly_summary(spark, folder).collect()}
    order = sorted(r.week for r in online.select("week").distinct().where(is_canonical("week")).collect())
    error = naive = 0.0
    for k in tests:
        week = order[k[3] - 1]
        last_year = weekly.get((*k[:3], f"{int(week[:2]) - 1}{week[2:]}")) or 0
        error += (rows[k].forecast - rows[k].units) ** 2
        naive += (last_year - rows[k].units) ** 2
    assert error < 0.8 * naive
