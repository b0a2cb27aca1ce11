"""Small cases with every expected row written out."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelfshare.functions.weeks import is_canonical
from shelfshare.operators.weeks import Periods
from shelfshare.plans.publish import weeks_to_republish
from shelfshare.spec import ReportSpec, tracked_brands

FEED = "batch_id long, week string, category string, brand string, model string, region string, volume long, " \
       "amount decimal(18,2), loaded_at timestamp"


def feed(spark, rows, online):
    df = spark.createDataFrame([(b, w, "c", "b", m, "r", v, None, t) for b, w, m, v, t in rows], FEED)
    return df.withColumn("ec", F.lit("e")) if online else df


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_the_cutoff_is_utc_in_every_session(spark, zone):
    loaded = spark.sql("SELECT timestamp'2027-05-01 01:00:00+00:00' AS t, timestamp'2027-04-30 23:00:00+00:00' AS u").first()
    rows = [(1, "27W01", "m", 5, loaded.t), (1, "27W02", "m", 5, loaded.u)]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = weeks_to_republish(feed(spark, rows, True), feed(spark, rows[:0], False), "2027-05-01 00:00:00").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [(r.source, r.week, r.rows_after, r.units_after) for r in got] == [("online", "27W01", 1, 5)]


def test_a_label_with_a_line_end_is_not_canonical(spark):
    df = spark.createDataFrame([("27W20",), ("27W20\n",)], "week string")
    assert [r[0] for r in df.select(is_canonical("week")).collect()] == [True, False]


def test_a_week_can_be_another_ones_prior_week(spark):
    assert Periods.of_weeks(spark, ["27W20", "26W20"]).priors().labels == ("26W20", "25W20")


def test_a_spec_may_track_thousands_of_brands(spark):
    spec = ReportSpec("c", tuple(f"b{i}" for i in range(12000)))
    assert tracked_brands(spark, [spec]).count() == 12000
