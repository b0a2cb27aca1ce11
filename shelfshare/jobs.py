"""Ready-to-run jobs over a folder of Parquet tables.

Each function takes a ``SparkSession`` and a folder holding
``online_weekly``, ``offline_weekly``, ``load_batches`` and ``report_specs``
as ``<name>.parquet``, and returns a DataFrame.  They are thin: read and type
the tables, resolve the reporting week once, and call the operators.  Jobs
that write (publishing, quarantine) write to fresh tables under the
session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshare.operators import brands as brand_ops
from shelfshare.operators import corrections
from shelfshare.operators import models as model_ops
from shelfshare.operators import forecast, prices, quality, regions, revenue
from shelfshare.operators import shares as share_ops
from shelfshare.operators import trends
from shelfshare.operators import weeks as week_ops
from shelfshare.operators.weeks import Periods
from shelfshare.plans import publish as publish_ops
from shelfshare.session import fresh_path
from shelfshare.sources import feeds
from shelfshare.sources.sink import ParquetReportingTable
from shelfshare.spec import read_specs

# Default week the pinned-rank report takes its market-wide rank from; rank_week picks another.
PINNED_RANK_WEEK = "27W19"
# The last successful publish, for the restatement jobs.
RESTATEMENT_CUTOFF = "2027-05-01 00:00:00"
# How long after a week's first load a row counts as late.
LATENESS = "7 days"
# Weeks in the window of the rolling share history.
ROLLING_WEEKS = 4
# Width of a price band, in the currency of the feeds.
PRICE_BAND_WIDTH = 1000
# A promotion is priced by more than this part below the median of the reporting week and so many weeks before it.
PROMOTION_DISCOUNT = 0.1
USUAL_PRICE_WEEKS = 12
# Weeks to forecast, and to hold back for testing the forecast.
FORECAST_WEEKS = 26


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def online_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_online(spark, _path(data_dir, "online_weekly"))


def offline_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_offline(spark, _path(data_dir, "offline_weekly"))


def specs_of(spark: SparkSession, data_dir: str):
    return read_specs(spark, _path(data_dir, "report_specs"))


def _weekly(spark: SparkSession, data_dir: str):
    online = online_feed(spark, data_dir)
    week = week_ops.resolve_reporting_week(online)
    return online, specs_of(spark, data_dir), Periods.single(spark, week)


def _drop_week(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(*cols)


# --- reporting week -------------------------------------------------------------------------

def latest_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reporting week: the online label with the greatest numeric (year, week)."""
    return week_ops.latest_week_or_fail(online_feed(spark, data_dir))


def latest_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every online row of the reporting week, repeats kept."""
    online = online_feed(spark, data_dir)
    return week_ops.reporting_week_sales(online, week_ops.resolve_reporting_week(online))


def prior_year_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every online row with the label of the same week one year earlier."""
    return week_ops.with_prior_year_week(online_feed(spark, data_dir))


# --- loading and validation -----------------------------------------------------------------

def load_weekly_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds, typed and stacked with a source tag."""
    return feeds.load_weekly_sources(online_feed(spark, data_dir), offline_feed(spark, data_dir))


def quarantine_unreadable_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rows whose week label can never be reported to one table, the others to another; return the first."""
    path, readable = fresh_path(spark, "quarantine"), fresh_path(spark, "readable")
    feeds.quarantine_unreadable_weeks(load_weekly_sources(spark, data_dir), path, readable)
    return spark.read.parquet(path)


# --- share reports --------------------------------------------------------------------------

def platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    return share_ops.platform_share(spark, online, specs, periods)


def other_platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    return share_ops.other_platform_share(spark, online, specs, periods)


def other_platform_share_current_total(spark: SparkSession, data_dir: str) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    return share_ops.other_platform_share(spark, online, specs, periods, other_prior_total="current")


def online_share(spark: SparkSession, data_dir: str) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    return share_ops.online_share(spark, online, specs, periods)


def offline_share(spark: SparkSession, data_dir: str) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    return share_ops.offline_share(spark, offline_feed(spark, data_dir), specs, periods)


def combined_share(spark: SparkSession, data_dir: str) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    return share_ops.combined_share(spark, online, offline_feed(spark, data_dir), specs, periods)


def combined_share_market_total(spark: SparkSession, data_dir: str) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    return share_ops.combined_share(spark, online, offline_feed(spark, data_dir), specs, periods,
                                    combined_total="market")


def yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    online, _, periods = _weekly(spark, data_dir)
    return _drop_week(share_ops.yoy_change(online, periods), "category", "brand", "share", "share_yoy")


def channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    report = share_ops.channel_report(spark, online, offline_feed(spark, data_dir), specs, periods)
    return report.select(*share_ops.REPORT_COLUMNS)


def share_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel report with every readable online week as the reporting week."""
    online = online_feed(spark, data_dir)
    report = share_ops.channel_report(spark, online, offline_feed(spark, data_dir),
                                      specs_of(spark, data_dir), Periods.every_readable_week(online))
    return report.select(*share_ops.REPORT_COLUMNS, F.col("report_week").alias("week"))


def new_and_departed_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    out = brand_ops.new_and_departed_brands(spark, online, offline_feed(spark, data_dir), specs, periods)
    return out.select("category", "source", "brand", "status")


def brand_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked brands' weighted price against their category's, online and in stores."""
    online, specs, periods = _weekly(spark, data_dir)
    out = brand_ops.brand_price_index(spark, online, offline_feed(spark, data_dir), specs, periods)
    return out.drop("report_week")


def brand_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    out = brand_ops.brand_rank(online, offline_feed(spark, data_dir), specs, periods)
    return out.select("category", "source", "brand", "units", "share", "brand_rank")


def share_history_rolling(spark: SparkSession, data_dir: str, weeks: int = ROLLING_WEEKS) -> DataFrame:
    """Each tracked brand's online share over every week and those just before it."""
    return trends.share_history_rolling(spark, online_feed(spark, data_dir), specs_of(spark, data_dir), weeks)


def share_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    return trends.share_year_to_date(spark, online, offline_feed(spark, data_dir), specs, periods.current_labels[0])


def revenue_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tracked brand's change in revenue on last year, split by its causes."""
    online, specs, periods = _weekly(spark, data_dir)
    return revenue.revenue_change_breakdown(spark, online, offline_feed(spark, data_dir), specs, periods)


def price_band_share(spark: SparkSession, data_dir: str, width: int = PRICE_BAND_WIDTH) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    return revenue.price_band_share(spark, online, offline_feed(spark, data_dir), specs, periods, width)


def promotion_prices(spark: SparkSession, data_dir: str, discount: float = PROMOTION_DISCOUNT,
                     weeks: int = USUAL_PRICE_WEEKS) -> DataFrame:
    """Units and prices of tracked brands' models on promotion and at their regular price."""
    online = online_feed(spark, data_dir)
    return prices.promotion_prices(spark, online, offline_feed(spark, data_dir), specs_of(spark, data_dir),
                                   week_ops.resolve_reporting_week(online), discount, weeks)


def channel_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform prices of tracked brands' models against their prices in stores."""
    online, specs, periods = _weekly(spark, data_dir)
    return prices.channel_price_gap(spark, online, offline_feed(spark, data_dir), specs, periods)


def region_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked brands' units per region against those their overall share would give."""
    online, specs, periods = _weekly(spark, data_dir)
    return regions.region_gaps(spark, online, offline_feed(spark, data_dir), specs, periods)


def sales_forecast(spark: SparkSession, data_dir: str, horizon: int = FORECAST_WEEKS) -> DataFrame:
    """Tracked brands' weekly units to come, and a test of the forecast on as many past weeks."""
    return forecast.sales_forecast(spark, online_feed(spark, data_dir), offline_feed(spark, data_dir),
                                   specs_of(spark, data_dir), horizon)


# --- effects of wrong and late deliveries ---------------------------------------------------

def missed_brand_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales under other spellings of tracked brands, which the reports leave out."""
    return corrections.missed_brand_spellings(
        spark, online_feed(spark, data_dir), offline_feed(spark, data_dir), specs_of(spark, data_dir))


def share_restatements(spark: SparkSession, data_dir: str, lateness: str = LATENESS) -> DataFrame:
    """How far late deliveries moved each tracked brand's share of a week."""
    return corrections.share_restatements(
        spark, online_feed(spark, data_dir), offline_feed(spark, data_dir), specs_of(spark, data_dir), lateness)


def retract_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both feeds without files delivered twice to new tables; return how shares change."""
    return corrections.retract_redelivered_files(
        spark, online_feed(spark, data_dir), offline_feed(spark, data_dir), specs_of(spark, data_dir),
        fresh_path(spark, "clean-feeds"))


def clean_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both feeds with repaired week labels and brand names to new tables; return their rows."""
    folder = fresh_path(spark, "clean-history")
    corrections.clean_sales_history(online_feed(spark, data_dir), offline_feed(spark, data_dir), folder)
    return quality.full_rows(spark.read.parquet(f"{folder}/online_weekly"), feeds.ONLINE).unionByName(
        quality.full_rows(spark.read.parquet(f"{folder}/offline_weekly"), feeds.OFFLINE)).select(
        "source", "batch_id", "week", "category", "brand", "model", "ec", "region", "volume", "amount", "loaded_at")


# --- model reports --------------------------------------------------------------------------

_TOP = ("category", "brand", "brand_rank", "model", "units")


def top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    return model_ops.top_models(spark, online, specs, periods).select(*_TOP)


def top_models_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    return model_ops.top_models(spark, offline_feed(spark, data_dir), specs, periods).select(*_TOP)


def model_share(spark: SparkSession, data_dir: str) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    return model_ops.model_share(spark, online, specs, periods).drop("report_week")


def model_share_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    return model_ops.model_share(spark, offline_feed(spark, data_dir), specs, periods).drop("report_week")


def model_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    return model_ops.model_avg_price(spark, online, specs, periods).drop("report_week")


def model_avg_price_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    return model_ops.model_avg_price(spark, offline_feed(spark, data_dir), specs, periods).drop("report_week")


def overall_model_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    ranks = model_ops.overall_model_rank(online, periods, [s.category for s in specs])
    return ranks.select("category", "model", "units", "overall_rank")


_ONLINE_REPORT = ("brand_rank", "category", "brand", "model", "model_share", "avg_price", "overall_rank")


def online_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    return model_ops.online_model_report(spark, online, specs, periods).select(*_ONLINE_REPORT)


def online_model_report_pinned_rank(spark: SparkSession, data_dir: str,
                                    rank_week: str = PINNED_RANK_WEEK) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    report = model_ops.online_model_report(spark, online, specs, periods,
                                           rank_periods=Periods.single(spark, rank_week))
    return report.select(*_ONLINE_REPORT)


def offline_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    return model_ops.offline_model_report(spark, offline_feed(spark, data_dir), specs, periods).drop("report_week")


def top_models_all_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    return model_ops.top_models_all_brands(online, specs, periods).drop("report_week")


def model_share_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked brands' top-n online models with their share now and a year earlier."""
    online, specs, periods = _weekly(spark, data_dir)
    return model_ops.model_share_yoy(spark, online, specs, periods).drop("report_week")


def model_rank_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    return model_ops.model_rank_yoy(online, specs, periods).drop("report_week")


def model_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tracked brand's top-n online models for every readable week."""
    online = online_feed(spark, data_dir)
    specs = specs_of(spark, data_dir)
    periods = Periods.every_readable_week(online)
    rows = model_ops.rank_within_brand(
        model_ops.tracked_model_measures(spark, online, specs, periods),
        max(s.top_n for s in specs))
    return rows.select(
        F.col("report_week").alias("week"), "category", "brand", "brand_rank", "model", "units",
        "model_share", F.when(F.col("model").isNotNull(), F.col("avg_price")).alias("avg_price"))


# --- mart -----------------------------------------------------------------------------------

def share_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    return publish_ops.share_rows(spark, online, offline_feed(spark, data_dir), specs, periods)


def model_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    online, specs, periods = _weekly(spark, data_dir)
    return (publish_ops.online_model_rows(spark, online, specs, periods)
            .unionByName(publish_ops.offline_model_rows(spark, offline_feed(spark, data_dir), specs, periods)))


def _fresh_table(spark: SparkSession) -> ParquetReportingTable:
    return ParquetReportingTable(fresh_path(spark, "reporting"))


def publish_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append this week's mart rows to a new reporting table; return the table's rows."""
    table = _fresh_table(spark)
    publish_ops.publish_week(spark, online_feed(spark, data_dir), offline_feed(spark, data_dir),
                             specs_of(spark, data_dir), table)
    return table.read(spark)


def publish_share_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _fresh_table(spark)
    publish_ops.publish_share_mart(spark, online_feed(spark, data_dir), offline_feed(spark, data_dir),
                                   specs_of(spark, data_dir), table)
    return table.read(spark)


def publish_online_model_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _fresh_table(spark)
    publish_ops.publish_online_model_mart(spark, online_feed(spark, data_dir), specs_of(spark, data_dir), table)
    return table.read(spark)


def publish_offline_model_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _fresh_table(spark)
    publish_ops.publish_offline_model_mart(spark, online_feed(spark, data_dir), offline_feed(spark, data_dir),
                                           specs_of(spark, data_dir), table)
    return table.read(spark)


def publish_week_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish twice on unchanged inputs into one append-only table: every row twice."""
    table = _fresh_table(spark)
    online, offline, specs = online_feed(spark, data_dir), offline_feed(spark, data_dir), specs_of(spark, data_dir)
    publish_ops.publish_week(spark, online, offline, specs, table)
    publish_ops.publish_week(spark, online, offline, specs, table)
    return table.read(spark)


def publish_week_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace-publish twice on unchanged inputs: one copy of the week's rows remains."""
    table = _fresh_table(spark)
    online, offline, specs = online_feed(spark, data_dir), offline_feed(spark, data_dir), specs_of(spark, data_dir)
    publish_ops.publish_week_replace(spark, online, offline, specs, table)
    return publish_ops.publish_week_replace(spark, online, offline, specs, table)


def publish_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _fresh_table(spark)
    publish_ops.publish_history_backfill(spark, online_feed(spark, data_dir), offline_feed(spark, data_dir),
                                         specs_of(spark, data_dir), table)
    return table.read(spark)


def weeks_to_republish(spark: SparkSession, data_dir: str, cutoff: str = RESTATEMENT_CUTOFF) -> DataFrame:
    return publish_ops.weeks_to_republish(online_feed(spark, data_dir), offline_feed(spark, data_dir), cutoff)


def republish_stale_weeks(spark: SparkSession, data_dir: str, cutoff: str = RESTATEMENT_CUTOFF) -> DataFrame:
    table = _fresh_table(spark)
    publish_ops.republish_stale_weeks(spark, online_feed(spark, data_dir), offline_feed(spark, data_dir),
                                      specs_of(spark, data_dir), table, cutoff)
    return table.read(spark)


# --- totals and data quality ----------------------------------------------------------------

def weekly_market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.weekly_market_totals(load_weekly_sources(spark, data_dir))


def platform_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.platform_weekly_totals(online_feed(spark, data_dir))


def brand_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.brand_weekly_summary(load_weekly_sources(spark, data_dir))


def week_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.week_label_audit(load_weekly_sources(spark, data_dir)).select(
        "source", "week", "rows", "units", "readable")


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.input_profile({
        feeds.ONLINE: spark.read.parquet(_path(data_dir, "online_weekly")),
        feeds.OFFLINE: spark.read.parquet(_path(data_dir, "offline_weekly")),
    })


def repeated_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_row_report(online_feed(spark, data_dir), offline_feed(spark, data_dir))


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.batch_reconciliation(online_feed(spark, data_dir), offline_feed(spark, data_dir),
                                        feeds.read_load_batches(spark, _path(data_dir, "load_batches")))


def week_load_timeline(spark: SparkSession, data_dir: str, lateness: str = LATENESS) -> DataFrame:
    return quality.week_load_timeline(load_weekly_sources(spark, data_dir), lateness)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.redelivered_files(online_feed(spark, data_dir), offline_feed(spark, data_dir))


def approx_models_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_models_per_brand(load_weekly_sources(spark, data_dir))
