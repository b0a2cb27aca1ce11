"""Every job with a reference statement returns exactly the statement's rows."""

import os

import pytest

from shelfshare import jobs
from shelfshare.operators import (
    brands_sql,
    corrections_sql,
    mart_sql,
    models_sql,
    prices_sql,
    quality_sql,
    regions_sql,
    revenue_sql,
    shares_sql,
    trends_sql,
    weeks_sql,
)
from tests.reference import duck_rows, normalized

CASES = {
    "latest_week": weeks_sql.LATEST_WEEK_SQL,
    "latest_week_sales": weeks_sql.LATEST_WEEK_SALES_SQL,
    "prior_year_week": weeks_sql.PRIOR_YEAR_WEEK_SQL,
    "load_weekly_sources": weeks_sql.LOAD_WEEKLY_SOURCES_SQL,
    "quarantine_unreadable_weeks": weeks_sql.QUARANTINE_UNREADABLE_WEEKS_SQL,
    "week_label_audit": weeks_sql.WEEK_LABEL_AUDIT_SQL,
    "channel_report": shares_sql.CHANNEL_REPORT_SQL,
    "share_history": shares_sql.SHARE_HISTORY_SQL,
    "platform_share": shares_sql.PLATFORM_SHARE_SQL,
    "other_platform_share": shares_sql.OTHER_PLATFORM_SHARE_SQL,
    "other_platform_share_current_total": shares_sql.OTHER_PLATFORM_SHARE_CURRENT_TOTAL_SQL,
    "online_share": shares_sql.ONLINE_SHARE_SQL,
    "offline_share": shares_sql.OFFLINE_SHARE_SQL,
    "combined_share": shares_sql.COMBINED_SHARE_SQL,
    "combined_share_market_total": shares_sql.COMBINED_SHARE_MARKET_TOTAL_SQL,
    "yoy_change": shares_sql.YOY_CHANGE_SQL,
    "brand_rank": brands_sql.BRAND_RANK_SQL,
    "brand_price_index": brands_sql.BRAND_PRICE_INDEX_SQL,
    "model_share_yoy": models_sql.MODEL_SHARE_YOY_SQL,
    "new_and_departed_brands": brands_sql.NEW_AND_DEPARTED_BRANDS_SQL,
    "top_models": models_sql.TOP_MODELS_SQL,
    "top_models_offline": models_sql.TOP_MODELS_OFFLINE_SQL,
    "model_share": models_sql.MODEL_SHARE_SQL,
    "model_share_offline": models_sql.MODEL_SHARE_OFFLINE_SQL,
    "model_avg_price": models_sql.MODEL_AVG_PRICE_SQL,
    "model_avg_price_offline": models_sql.MODEL_AVG_PRICE_OFFLINE_SQL,
    "overall_model_rank": models_sql.OVERALL_MODEL_RANK_SQL,
    "online_model_report": models_sql.ONLINE_MODEL_REPORT_SQL,
    "online_model_report_pinned_rank": models_sql.ONLINE_MODEL_REPORT_PINNED_RANK_SQL,
    "offline_model_report": models_sql.OFFLINE_MODEL_REPORT_SQL,
    "top_models_all_brands": models_sql.TOP_MODELS_ALL_BRANDS_SQL,
    "model_report_history": models_sql.MODEL_REPORT_HISTORY_SQL,
    "model_rank_yoy": models_sql.MODEL_RANK_YOY_SQL,
    "weekly_market_totals": quality_sql.WEEKLY_MARKET_TOTALS_SQL,
    "platform_weekly_totals": quality_sql.PLATFORM_WEEKLY_TOTALS_SQL,
    "brand_weekly_summary": quality_sql.BRAND_WEEKLY_SUMMARY_SQL,
    "repeated_row_report": quality_sql.REPEATED_ROW_REPORT_SQL,
    "batch_reconciliation": quality_sql.BATCH_RECONCILIATION_SQL,
    "week_load_timeline": quality_sql.WEEK_LOAD_TIMELINE_SQL,
    "redelivered_files": quality_sql.REDELIVERED_FILES_SQL,
    "weeks_to_republish": quality_sql.WEEKS_TO_REPUBLISH_SQL,
    "input_profile": quality_sql.INPUT_PROFILE_SQL,
    "share_mart": mart_sql.SHARE_MART_SQL,
    "model_mart": mart_sql.MODEL_MART_SQL,
    "publish_week": mart_sql.PUBLISH_WEEK_SQL,
    "publish_week_rerun": mart_sql.PUBLISH_WEEK_RERUN_SQL,
    "publish_week_replace": mart_sql.PUBLISH_WEEK_SQL,
    "publish_history_backfill": mart_sql.PUBLISH_HISTORY_SQL,
    "republish_stale_weeks": mart_sql.REPUBLISH_STALE_WEEKS_SQL,
    "retract_redelivered_files": corrections_sql.RETRACT_REDELIVERED_FILES_SQL,
    "missed_brand_spellings": corrections_sql.MISSED_BRAND_SPELLINGS_SQL,
    "share_restatements": corrections_sql.SHARE_RESTATEMENTS_SQL,
    "revenue_change_breakdown": revenue_sql.REVENUE_CHANGE_BREAKDOWN_SQL,
    "share_history_rolling": trends_sql.SHARE_HISTORY_ROLLING_SQL,
    "price_band_share": revenue_sql.PRICE_BAND_SHARE_SQL,
    "share_year_to_date": trends_sql.SHARE_YEAR_TO_DATE_SQL,
    "clean_sales_history": corrections_sql.CLEAN_SALES_HISTORY_SQL,
    "promotion_prices": prices_sql.PROMOTION_PRICES_SQL,
    "channel_price_gap": prices_sql.CHANNEL_PRICE_GAP_SQL,
    "region_gaps": regions_sql.REGION_GAPS_SQL,
}


def _dirs():
    base = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(base, "sf0.01")]
    odd = os.path.join(os.path.dirname(base.rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(base, "odd")) else os.path.join(base, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("data_dir", _dirs(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, name, data_dir):
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = duck_rows(data_dir, CASES[name])
    assert df.columns == cols
    assert normalized(df.collect()) == normalized(expected)
