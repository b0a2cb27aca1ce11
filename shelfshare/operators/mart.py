"""Shaping reports into the 15-column reporting table ("mart").

The layout is an external contract: names, order and types are fixed.  Share
rows carry the channel in ``line``; model rows carry ``up_model`` (online)
or ``off_model`` (stores).  ``marketshareMom`` holds the year-on-year
*difference* of shares despite its name, and is NULL for model rows, which
have no year-on-year rule.  ``writeTime`` is the spec's epoch seconds shown
as ``yyyy-MM-dd HH:mm:ss`` in UTC.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshare.functions.text import utc_seconds_text
from shelfshare.sources.schemas import MART_SCHEMA
from shelfshare.spec import spec_frame

ONLINE_MODEL_LINE = "up_model"
OFFLINE_MODEL_LINE = "off_model"


def _mart(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    return df.select(*[values[f.name].cast(f.dataType).alias(f.name) for f in MART_SCHEMA.fields])


def _with_write_time(spark: SparkSession, report: DataFrame, specs, write_time: int | None) -> DataFrame:
    """Attach the spec's write time (or the given one) per category, by broadcast join."""
    times = spec_frame(spark, specs).select("category", F.col("write_time").alias("_write_time"))
    joined = report.join(times, "category")
    if write_time is not None:
        return joined.withColumn("_write_time", F.lit(int(write_time)).cast("bigint"))
    # A spec without a write time is stamped with the start of this run.
    return joined.withColumn("_write_time", F.coalesce(F.col("_write_time"), F.lit(int(time.time()))))


def share_mart(spark: SparkSession, report: DataFrame, specs, write_time: int | None = None) -> DataFrame:
    """Channel-report rows (with ``report_week``) in the mart layout."""
    df = _with_write_time(spark, report, specs, write_time)
    return _mart(df, {
        "zzid": F.lit(0),
        "category": F.col("category"),
        "brand": F.col("brand"),
        "dateType": F.lit("0"),
        "date": F.col("report_week"),
        "line": F.col("channel"),
        "channelType": F.lit(""),
        "model": F.lit(""),
        "ranking": F.lit(0),
        "modelRanking": F.lit(0),
        "modelPrice": F.lit(0.0),
        "marketshare": F.col("share"),
        "marketshareMom": F.col("share_yoy"),
        "writeTime": utc_seconds_text(F.col("_write_time")),
        "sales": F.lit(0),
    })


def model_mart(spark: SparkSession, report: DataFrame, line: str, specs,
               write_time: int | None = None) -> DataFrame:
    """Model-report rows (with ``report_week``) in the mart layout under ``line``."""
    df = _with_write_time(spark, report, specs, write_time)
    ranking = F.coalesce(F.col("overall_rank"), F.lit(0)) if "overall_rank" in df.columns else F.lit(0)
    return _mart(df, {
        "zzid": F.lit(0),
        "category": F.col("category"),
        "brand": F.col("brand"),
        "dateType": F.lit("0"),
        "date": F.col("report_week"),
        "line": F.lit(line),
        "channelType": F.lit(""),
        "model": F.col("model"),
        "ranking": ranking,
        "modelRanking": F.col("brand_rank"),
        "modelPrice": F.col("avg_price"),
        "marketshare": F.col("model_share"),
        "marketshareMom": F.lit(None),
        "writeTime": utc_seconds_text(F.col("_write_time")),
        "sales": F.lit(0),
    })
