"""The weekly refresh and its restatement variants.

``publish_week`` is the job a scheduler runs: resolve the reporting week once
from the online feed, build the channel report and both model reports for
every spec, shape them as mart rows and append them to the reporting table.
The other entry points publish one side only, replace instead of append,
backfill every week, or restate the weeks whose inputs changed after a
cutoff.

The mart rows are checkpointed to the shared checkpoint folder before they
are written, so the write, the returned rows and any retry after a lost
executor all see one computed result instead of re-running the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshare.operators.mart import OFFLINE_MODEL_LINE, ONLINE_MODEL_LINE, model_mart, share_mart
from shelfshare.operators.models import offline_model_report, online_model_report
from shelfshare.operators.shares import channel_report
from shelfshare.operators.weeks import Periods, resolve_reporting_week
from shelfshare.session import work_dir
from shelfshare.sources.feeds import OFFLINE, ONLINE, offline_table, online_table
from shelfshare.spec import categories

ONLINE_MODEL_VIEW = "online_model_report"


def share_rows(spark, online, offline, specs, periods, write_time=None) -> DataFrame:
    return share_mart(spark, channel_report(spark, online, offline, specs, periods), specs, write_time)


def online_model_rows(spark, online, specs, periods, write_time=None, view_name: str | None = None) -> DataFrame:
    report = online_model_report(spark, online, specs, periods)
    if view_name:
        report.createOrReplaceTempView(view_name)
    return model_mart(spark, report, ONLINE_MODEL_LINE, specs, write_time)


def offline_model_rows(spark, offline, specs, periods, write_time=None) -> DataFrame:
    report = offline_model_report(spark, offline, specs, periods)
    return model_mart(spark, report, OFFLINE_MODEL_LINE, specs, write_time)


def weekly_grain(sales: DataFrame, specs, periods: Periods) -> DataFrame:
    """One feed summed to (week, category, brand, model[, ec]) over the labels the reports read.

    Every mart report only sums volume and amount over coarser keys, and sums
    of sums equal sums over rows, so the reports give the same results on
    this grain as on the raw feed.  The grain is bounded by the label, brand,
    model and platform vocabularies, not by the number of sales rows.
    """
    keys = ["week", "category", "brand", "model"] + (["ec"] if "ec" in sales.columns else [])
    rows = periods.filter_labels(sales).where(F.col("category").isin(categories(specs)))
    return rows.groupBy(*keys).agg(F.sum("volume").alias("volume"), F.sum("amount").alias("amount"))


def mart_rows(spark: SparkSession, online: DataFrame, offline: DataFrame, specs, periods: Periods,
              write_time: int | None = None, view_name: str | None = None) -> DataFrame:
    """Share rows plus online and store model rows for every spec and period.

    Each feed is read once: its weekly grain is checkpointed to the shared
    folder and all three reports run on that small table.
    """
    work_dir(spark)
    online = weekly_grain(online, specs, periods).checkpoint(eager=True)
    offline = weekly_grain(offline, specs, periods).checkpoint(eager=True)
    return (
        share_rows(spark, online, offline, specs, periods, write_time)
        .unionByName(online_model_rows(spark, online, specs, periods, write_time, view_name))
        .unionByName(offline_model_rows(spark, offline, specs, periods, write_time))
    )


def _materialize(spark: SparkSession, rows: DataFrame) -> DataFrame:
    work_dir(spark)  # makes sure a checkpoint folder is configured
    return rows.checkpoint(eager=True)


def _publish(spark, rows: DataFrame, sink, replace: bool = False) -> DataFrame:
    rows = _materialize(spark, rows)
    if replace:
        sink.replace(rows)
    else:
        sink.append(rows)
    return rows


def publish_week(spark: SparkSession, online: DataFrame, offline: DataFrame, specs, sink,
                 week: str | None = None, write_time: int | None = None, view_name: str | None = None) -> DataFrame:
    """Append this week's share and model rows for every spec; return the appended rows.

    With ``view_name``, SQL can query the online model report of all specs by that name afterwards.

    The sink only appends, so running this twice on the same data stores
    every row twice; use :func:`publish_week_replace` for an idempotent
    refresh.  Errors from any step, the write included, reach the caller.
    """
    week = week or resolve_reporting_week(online)
    rows = mart_rows(spark, online, offline, specs, Periods.single(spark, week), write_time, view_name)
    return _publish(spark, rows, sink)


def publish_week_from_catalog(spark: SparkSession, online_name: str, offline_name: str, specs, sink,
                              write_time: int | None = None, view_name: str = ONLINE_MODEL_VIEW) -> DataFrame:
    """:func:`publish_week` with both feeds read from catalog tables, named with or without their database.

    Tables may have more columns, in any order.  A missing table or column fails with its name.
    """
    online, offline = online_table(spark, online_name), offline_table(spark, offline_name)
    return publish_week(spark, online, offline, specs, sink, write_time=write_time, view_name=view_name)


def publish_share_mart(spark, online, offline, specs, sink, week=None, write_time=None) -> DataFrame:
    """Append only the channel-report rows of every spec."""
    week = week or resolve_reporting_week(online)
    return _publish(spark, share_rows(spark, online, offline, specs, Periods.single(spark, week),
                                      write_time), sink)


def publish_online_model_mart(spark, online, specs, sink, week=None, write_time=None,
                              view_name: str = ONLINE_MODEL_VIEW) -> DataFrame:
    """Append only the online model rows; the report is also named as a temp view."""
    week = week or resolve_reporting_week(online)
    rows = online_model_rows(spark, online, specs, Periods.single(spark, week), write_time, view_name)
    return _publish(spark, rows, sink)


def publish_offline_model_mart(spark, online, offline, specs, sink, week=None, write_time=None) -> DataFrame:
    """Append only the store model rows; the online feed only decides the week."""
    week = week or resolve_reporting_week(online)
    return _publish(spark, offline_model_rows(spark, offline, specs, Periods.single(spark, week),
                                              write_time), sink)


def publish_week_replace(spark, online, offline, specs, table, week=None, write_time=None) -> DataFrame:
    """Replace the week's rows of each published (category, line).

    Returns the stored rows of the week for the spec categories afterwards.
    """
    week = week or resolve_reporting_week(online)
    rows = mart_rows(spark, online, offline, specs, Periods.single(spark, week), write_time)
    _publish(spark, rows, table, replace=True)
    return table.read(spark).where((F.col("date") == F.lit(week))
                                   & F.col("category").isin(categories(specs)))


def publish_history_backfill(spark, online, offline, specs, sink, write_time=None) -> DataFrame:
    """Append mart rows for every readable online week, each as its own reporting week."""
    rows = mart_rows(spark, online, offline, specs, Periods.every_readable_week(online), write_time)
    return _publish(spark, rows, sink)


def _loaded_after(online: DataFrame, offline: DataFrame, cutoff: str) -> DataFrame:
    after = F.col("loaded_at") > F.lit(f"{cutoff}+00:00").cast("timestamp")
    return (
        online.select(F.lit(ONLINE).alias("source"), "week", "volume", "loaded_at").where(after)
        .unionByName(offline.select(F.lit(OFFLINE).alias("source"), "week", "volume", "loaded_at").where(after))
    )


def weeks_to_republish(online: DataFrame, offline: DataFrame, cutoff: str) -> DataFrame:
    """Per source and exact week label, the rows loaded after ``cutoff`` (a UTC timestamp text)."""
    return _loaded_after(online, offline, cutoff).groupBy("source", "week").agg(
        F.count(F.lit(1)).alias("rows_after"),
        F.sum("volume").alias("units_after"),
        F.min("loaded_at").alias("first_loaded_after"),
    )


def stale_periods(online: DataFrame, offline: DataFrame, cutoff: str) -> Periods:
    """Readable online weeks whose own or prior-year rows were loaded after ``cutoff``."""
    changed = _loaded_after(online, offline, cutoff).select("week").distinct()
    every = Periods.every_readable_week(online)
    stale = (
        every.roles()
        .join(changed, F.col("label") == F.col("week"), "left_semi")
        .select("report_week").distinct()
        .join(every.frame, "report_week")
    )
    return Periods.from_frame(stale)


def republish_stale_weeks(spark, online, offline, specs, table, cutoff: str, write_time=None) -> DataFrame:
    """Rebuild and replace the mart rows of every week whose inputs changed after ``cutoff``.

    The weeks are found once; both feeds are then reduced to them and their
    prior-year weeks before anything is summed.
    """
    periods = Periods.from_frame(_materialize(spark, stale_periods(online, offline, cutoff).frame))
    needed = periods.roles().select(F.col("label").alias("week")).distinct()
    online, offline = (feed.join(needed, "week", "left_semi") for feed in (online, offline))
    rows = mart_rows(spark, online, offline, specs, periods, write_time)
    return _publish(spark, rows, table, replace=True)
