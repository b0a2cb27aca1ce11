"""Delivery corrections, trends and revenue reports on small made-up feeds, with every expected row written out."""

from datetime import datetime
from decimal import Decimal

import pytest

from shelfshare.functions.weeks import prior_year_label, starts_with_year
from shelfshare.operators.corrections import missed_brand_spellings, retract_redelivered_files, share_restatements
from shelfshare.operators.revenue import price_band_share, revenue_change_breakdown
from shelfshare.operators.trends import share_history_rolling, share_year_to_date
from shelfshare.operators.weeks import Periods
from shelfshare.sources.schemas import OFFLINE_SCHEMA, ONLINE_SCHEMA
from shelfshare.spec import ReportSpec

SPEC = ReportSpec("AC", ("A", "B"), ("P1",))


def feed(spark, rows, online=True):
    """Rows given as dicts; what they leave out is a sale of one unit of brand A in 27W20."""
    usual = {"batch_id": 1, "week": "27W20", "category": "AC", "brand": "A", "model": "m", "ec": "P1", "region": "r",
             "volume": 1, "amount": 0, "loaded_at": datetime(2027, 5, 20)}
    schema = ONLINE_SCHEMA if online else OFFLINE_SCHEMA
    filled = [{**usual, **r} for r in rows]
    return spark.createDataFrame([tuple(Decimal(r[c]) if c == "amount" and r[c] is not None else r[c]
                                        for c in schema.names) for r in filled], schema)


def rows_of(df, digits=6):
    return sorted((tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_a_spelling_close_to_two_brands_counts_for_both(spark):
    # Misspelt brand names are made up for the test.
    online = [{"brand": b, "volume": v} for b, v in (
        ("Norvane", 10), ("NORVANE", 5), ("Ｎｏｒｖａｎｅ　", 2), (" norvane", None), ("Nor vane", 9), (None, 9), ("Other", 9))]
    spec = ReportSpec("AC", ("Norvane", "norvane ", "Nothing"))
    got = missed_brand_spellings(spark, feed(spark, online), feed(spark, [{"brand": "NORVANE"}], False), [spec])
    spellings = [("NORVANE", 1, 5, 0.5), ("Ｎｏｒｖａｎｅ　", 1, 2, 0.2), (" norvane", 1, None, None)]
    expected = [("online", "AC", "Norvane", *s) for s in spellings] + [("offline", "AC", "Norvane", "NORVANE", 1, 1, None)]
    expected += [("online", "AC", "norvane ", *s[:3], None) for s in spellings] + [("offline", "AC", "norvane ", "NORVANE", 1, 1, None)]
    assert rows_of(got) == sorted(expected, key=str)


def test_a_brand_with_late_rows_only_has_no_first_share(spark):
    on_time, edge, late = datetime(2027, 5, 20), datetime(2027, 5, 27), datetime(2027, 6, 1)
    online = [{"volume": 6, "loaded_at": edge}, {"brand": None, "volume": 4, "loaded_at": on_time},
              {"brand": None, "volume": 0, "loaded_at": None},
              {"brand": "B", "volume": 10, "loaded_at": late}, {"category": "TV", "week": "27W19", "loaded_at": on_time},
              {"week": "27W19", "loaded_at": late}, {"week": "27W18", "loaded_at": late}, {"week": None, "loaded_at": late}]
    got = share_restatements(spark, feed(spark, online), feed(spark, [], False), [SPEC], "7 days")
    assert rows_of(got) == [
        ("online", "AC", "27W19", "A", 1, None, 1.0, None),
        ("online", "AC", "27W20", "A", 0, 0.6, 0.3, -0.3),
        ("online", "AC", "27W20", "B", 10, None, 0.5, None)]


def test_copied_files_are_taken_out_and_nothing_else(spark, scratch):
    first, later = datetime(2027, 5, 20), datetime(2027, 5, 21)
    content = [{"volume": 2}, {"volume": 2}, {"brand": "B", "volume": None, "model": None}, {"brand": "X", "volume": 4}]
    online = [{**r, "batch_id": b, "loaded_at": t} for b, t in ((7, first), (3, later), (9, None)) for r in content]
    online += [{**content[0], "batch_id": 4}, {**content[3], "batch_id": 4}]  # same sums as no other file
    online += [{**r, "batch_id": None} for r in content]
    near = [{"batch_id": 11, "volume": 1}, {"batch_id": 11, "volume": 3}, {"batch_id": 12, "volume": 2}, {"batch_id": 12, "volume": 2}]
    feeds = feed(spark, online + near), feed(spark, [{"batch_id": 3}], False)
    got = retract_redelivered_files(spark, *feeds, [SPEC], f"{scratch}/clean")
    # A: 3 * 4 + 2 + 4 + 8 = 26 of 46 units; without two copies 18 of 30.
    assert rows_of(got) == [("online", "AC", "27W20", "A", 8, round(26 / 46, 6), 0.6), ("online", "AC", "27W20", "B", 0, None, None)]
    clean = spark.read.parquet(f"{scratch}/clean/online_weekly")
    assert clean.columns == feeds[0].columns
    kept = [r for r in feeds[0].collect() if r.batch_id not in (3, 9)]
    assert sorted(clean.collect(), key=str) == sorted(kept, key=str)
    retracted = spark.read.parquet(f"{scratch}/clean/retracted").collect()
    assert sorted((r.source, r.batch_id) for r in retracted) == [("online", 3)] * 4 + [("online", 9)] * 4
    assert spark.read.parquet(f"{scratch}/clean/offline_weekly").count() == 1


def test_a_missing_week_takes_no_place_in_the_window(spark):
    online = [{"week": w, "brand": b, "volume": v} for w, b, v in (
        ("26W52", "A", 1), ("27W01", "X", 2), ("27W05", "X", 3), ("27W7", "A", 4), ("27w07", "X", 6), ("27W08", "B", 10), ("bad", "A", 99))]
    got = share_history_rolling(spark, feed(spark, online), [SPEC], 4)
    assert rows_of(got) == sorted([
        ("AC", "26W52", "A", 1, 1, 1.0), ("AC", "27W01", "A", 2, 1, round(1 / 3, 6)), ("AC", "27W05", "A", 3, 1, round(1 / 6, 6)),
        ("AC", "27W7", "A", 4, 5, 0.3125), ("AC", "27w07", "A", 4, 5, 0.3125),
        ("AC", "27W08", "A", 4, 4, 0.16), ("AC", "27W08", "B", 4, 10, 0.4)], key=str)


def test_the_year_so_far_compares_weeks_by_number(spark):
    online = [{"week": w, "brand": b, "volume": v} for w, b, v in (
        ("00W9", "A", 3), ("00W01", "A", 1), ("00W09", None, 4), ("00W00", "A", 90), ("00-02", "B", 2),
        ("99W09", "A", 5), ("99W1", "X", 5), ("99W10", "A", 90), ("98W01", "A", 90))]
    offline = [{"week": "00W10"}, {"week": "99W09"}, {"week": "00W02"}]
    got = share_year_to_date(spark, feed(spark, online), feed(spark, offline, False), [SPEC], "00W9")
    assert rows_of(got) == [("offline", "AC", "A", 1, 1.0, 0.0), ("online", "AC", "A", 4, 0.4, -0.1)]


def test_years_are_found_by_prefix(spark):
    labels = spark.createDataFrame([("07W01",), (" 7W01",), ("7 W01",), ("+7W01",), ("27W01",), ("70W01",), (None,)], "week string")
    assert labels.where(starts_with_year("week", 7)).count() == 4
    assert prior_year_label(" 7W20") == "06W20"
    with pytest.raises(ValueError):
        prior_year_label("xxW20")


def test_the_parts_of_a_revenue_change_add_up(spark):
    online = [{"week": w, "model": m, "volume": v, "amount": a} for w, m, v, a in (
        ("27W20", "both", 6, 720), ("27W20", "both", 4, 480), ("26W20", "both", 5, 500),   # 100 each became 120
        ("27W20", "new", 2, 50), ("26W20", "gone", 1, 30), ("27W20", None, -1, -9), ("26W20", None, 2, 40),
        ("27W20", "free", None, None), ("27W19", "both", 9, 999))]
    online += [{"brand": "B", "week": "27W20"}]
    got = revenue_change_breakdown(spark, feed(spark, online), feed(spark, [], False), [SPEC], Periods.single(spark, "27W20"))
    (row,) = got.collect()
    assert row.asDict() == {
        "source": "online", "category": "AC", "brand": "A", "revenue": Decimal("1241.00"), "prior_revenue": Decimal("570.00"),
        "new_models": Decimal("50.00"), "departed_models": Decimal("-30.00"), "volume_effect": 500.0, "price_effect": 200.0,
        "other_change": Decimal("-49.00")}
    assert float(row.revenue - row.prior_revenue) == 50 - 30 + 500 + 200 - 49


def test_the_bands_of_a_brand_hold_all_its_units(spark):
    online = [{"brand": b, "model": m, "volume": v, "amount": a} for b, m, v, a in (
        ("A", "edge", 3, 3000), ("A", "below", 3, "2999.99"), ("A", "refund", 1, -5), ("A", "return", -2, -2500),
        ("A", None, 4, 100), ("A", "nothing", 0, 50), ("A", "unpriced", 5, None), ("X", "x", 1, 1999), (None, "y", 2, 2000), ("B", "z", 1, 0))]
    got = price_band_share(spark, feed(spark, online), feed(spark, [{"week": "27W19"}], False), [SPEC],
                           Periods.single(spark, "27W20"), 1000)
    assert rows_of(got) == sorted([
        ("online", "AC", 1000, "A", 1, 0.25), ("online", "AC", 0, "A", 3, 0.75), ("online", "AC", 0, "B", 1, 0.25),
        ("online", "AC", -1000, "A", 1, 1.0), ("online", "AC", None, "A", 9, 1.0)], key=str)
    assert sum(r.units for r in got.collect() if r.brand == "A") == 3 + 3 + 1 - 2 + 4 + 0 + 5
