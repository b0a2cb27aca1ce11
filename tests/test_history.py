"""Every-week jobs equal the single-week reference statement run once per week."""

import os

import pytest
from pyspark.sql import functions as F

from shelfshare import jobs
from shelfshare.functions.weeks import prior_year_label
from shelfshare.operators import mart_sql, models_sql, shares_sql
from tests.reference import duck_rows, normalized, pinned, readable_weeks


def _prior(week):
    try:
        return prior_year_label(week)
    except ValueError:
        return None


def _small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _per_week(data_dir, sql, tag_week=True):
    out = []
    for w in readable_weeks(data_dir):
        cols, rows = duck_rows(data_dir, pinned(sql, w))
        out += [(*r, w) if tag_week else tuple(r) for r in rows]
    return cols, out


@pytest.fixture(scope="module")
def data_dir():
    return _small_dir()


def test_share_history_is_the_channel_report_of_every_week(spark, data_dir):
    got = jobs.share_history(spark, data_dir)
    cols, expected = _per_week(data_dir, shares_sql.CHANNEL_REPORT_SQL)
    assert got.columns == [*cols, "week"]
    assert normalized(got.collect()) == normalized(expected)


def test_model_report_history_is_the_top_models_of_every_week(spark, data_dir):
    got = jobs.model_report_history(spark, data_dir)
    cols, expected = _per_week(data_dir, models_sql.TOP_MODEL_MEASURES_SQL, tag_week=False)
    assert got.columns == cols
    assert normalized(got.collect()) == normalized(expected)


def test_backfill_appends_the_weekly_publish_of_every_week(spark, data_dir):
    got = jobs.publish_history_backfill(spark, data_dir)
    _, expected = _per_week(data_dir, mart_sql.PUBLISH_WEEK_SQL, tag_week=False)
    assert normalized(got.collect()) == normalized(expected)


def test_restatement_replaces_exactly_the_stale_weeks(spark, data_dir):
    cutoff = jobs.RESTATEMENT_CUTOFF
    got = jobs.republish_stale_weeks(spark, data_dir, cutoff)
    late = {r[0] for r in duck_rows(data_dir, f"""
        SELECT DISTINCT week FROM (SELECT week, loaded_at FROM online_weekly
                                   UNION ALL SELECT week, loaded_at FROM offline_weekly)
        WHERE loaded_at > TIMESTAMP '{cutoff}'""")[1]}
    stale = [w for w in readable_weeks(data_dir) if w in late or _prior(w) in late]
    expected = []
    for w in stale:
        expected += duck_rows(data_dir, pinned(mart_sql.PUBLISH_WEEK_SQL, w))[1]
    assert normalized(got.collect()) == normalized(expected)
    assert {r["date"] for r in got.select("date").distinct().collect()} <= set(stale)
    assert got.where(F.col("date").isNull()).count() == 0
