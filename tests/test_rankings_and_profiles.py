"""Brand and model comparisons and feed profiles, with every expected row worked out by hand."""

from datetime import datetime
from decimal import Decimal

import pytest

from shelfshare.operators import brands, models
from shelfshare.operators.weeks import Periods
from shelfshare.sources.feeds import load_weekly_sources
from tests.golden import SPEC, feeds
from tests.test_corrections_and_trends import feed, rows_of


@pytest.fixture
def golden(spark):
    return *feeds(spark), Periods.single(spark, "16W18")


def test_brands_ranked_in_each_source(golden):
    online, offline, periods = golden
    assert rows_of(brands.brand_rank(online, offline, [SPEC], periods).drop("report_week")) == [
        ("AC", "offline", "A", 60, 0.2, 2), ("AC", "offline", "X", 240, 0.8, 1),
        ("AC", "online", "A", 60, 0.3, 2), ("AC", "online", "B", 20, 0.1, 3), ("AC", "online", "C", 0, 0.0, 4),
        ("AC", "online", "X", 120, 0.6, 1)]


def test_brands_that_sold_in_one_of_the_weeks_only(spark, golden):
    got = brands.new_and_departed_brands(spark, *golden[:2], [SPEC], golden[2]).drop("report_week")
    assert rows_of(got) == [("AC", "offline", "B", "departed"), ("AC", "online", "C", "new"), ("AC", "online", "D", "departed")]


def test_brand_prices_against_the_market(spark, golden):
    got = brands.brand_price_index(spark, *golden[:2], [SPEC], golden[2]).drop("report_week")
    # Online, 28150 for 200 units now and 14600 for 100 a year before; in stores 31200 for 300 and 13800 for 100.
    expected = [
        ("AC", "offline", "A", 60, 120.0, 104.0, 120 / 104, 120 / 104 - 130 / 138),
        ("AC", "online", "A", 60, 115.0, 140.75, 115 / 140.75, 115 / 140.75 - 5300 / 30 / 146),
        ("AC", "online", "B", 20, 237.5, 140.75, 237.5 / 140.75, 237.5 / 140.75 - 310 / 146),
        ("AC", "online", "C", 0, None, 140.75, None, None)]
    assert rows_of(got) == [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in expected]


def test_best_models_of_untracked_brands_too(golden):
    got = models.top_models_all_brands(golden[0], [SPEC], golden[2]).drop("report_week")
    assert rows_of(got) == [
        ("AC", "A", 1, "a1", 40, 0.2), ("AC", "A", 2, "a2", 10, 0.05), ("AC", "B", 1, "m", 15, 0.075), ("AC", "B", 2, None, 5, 0.025),
        ("AC", "C", 1, "c1", 0, 0.0), ("AC", "X", 1, "x1", 75, 0.375), ("AC", "X", 2, "m", 45, 0.225)]


def test_model_ranks_and_shares_against_last_year(spark, golden):
    online, _, periods = golden
    assert rows_of(models.model_rank_yoy(online, [SPEC], periods).drop("report_week")) == [
        ("AC", "a1", 3, 5, 2), ("AC", "a2", 4, 2, -2), ("AC", "m", 2, 3, 1), ("AC", "x1", 1, 4, 3)]
    assert rows_of(models.model_share_yoy(spark, online, [SPEC], periods).drop("report_week")) == [
        ("AC", "A", 1, "a1", 0.2, 0.1, 0.1), ("AC", "A", 2, "a2", 0.05, 0.2, -0.15), ("AC", "B", 1, "m", 0.075, 0.2, -0.125),
        ("AC", "B", 2, None, 0.025, None, None), ("AC", "C", 1, "c1", 0.0, None, None)]
