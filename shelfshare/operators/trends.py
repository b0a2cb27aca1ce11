"""Unit shares over several weeks: a trailing window and the year so far.

Both pool units and totals over their weeks before they divide, so a week
with few sales weighs little and a week without a brand still counts in the
total.  Week labels are compared by the numbers they read as: ``27W9`` and
``27W09`` are one week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfshare.functions.weeks import starts_with_year, week_number, week_year, year_and_week
from shelfshare.operators.weeks import readable_labels
from shelfshare.sources.feeds import load_weekly_sources
from shelfshare.spec import categories, tracked_brands


def _ratio(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def weeks_in_order(online: DataFrame) -> DataFrame:
    """Every readable label with its ``place`` (from 1) among the weeks that occur, missing weeks not counted."""
    # A few hundred labels, so one task orders them all.
    return readable_labels(online).select(
        "week", F.dense_rank().over(Window.orderBy("year", "week_no")).alias("place"))


def share_history_rolling(spark: SparkSession, online: DataFrame, specs, weeks: int) -> DataFrame:
    """Each tracked brand's online share over every week and the ``weeks`` - 1 before it that occur.

    Returns ``category, week, brand, weeks, units, share`` for every readable
    label and every tracked brand with rows in its window; ``weeks`` is the
    length of the window, shorter at the start.
    """
    places = weeks_in_order(online)
    units = (online.where(F.col("category").isin(categories(specs)))
             .groupBy("category", "week", "brand").agg(F.sum("volume").alias("units")).join(places, "week"))
    # A week's units count in its own window and in those of the next weeks.
    windows = (units.withColumn("place", F.explode(F.sequence("place", F.col("place") + (weeks - 1))))
               .groupBy("category", "place", "brand").agg(F.sum("units").alias("units"))
               .withColumn("total", F.sum("units").over(Window.partitionBy("category", "place"))))
    return (
        windows.join(tracked_brands(spark, specs).select("category", "brand"), ["category", "brand"])
        .join(places, "place")
        .select("category", "week", "brand", F.least("place", F.lit(weeks)).cast("bigint").alias("weeks"), "units",
                _ratio(F.col("units"), F.col("total")).alias("share"))
    )


def share_year_to_date(spark: SparkSession, online: DataFrame, offline: DataFrame, specs, week: str) -> DataFrame:
    """Each tracked brand's share from week 1 to the reporting week, and its change on the same weeks last year.

    Returns ``source, category, brand, units, share, share_yoy`` for brands
    with rows in both periods.
    """
    year, last = year_and_week(week)
    before = (year - 1) % 100
    sales = load_weekly_sources(online, offline).where(
        F.col("category").isin(categories(specs)) & (starts_with_year("week", year) | starts_with_year("week", before)))
    by_label = sales.groupBy("source", "category", "week", "brand").agg(F.sum("volume").alias("units"))
    by_label = by_label.where(week_number("week").between(1, last))
    now, then = week_year("week") == year, week_year("week") == before
    brands = by_label.groupBy("source", "category", "brand").agg(
        F.count_if(now).alias("n_now"), F.count_if(then).alias("n_then"),
        F.sum(F.when(now, F.col("units"))).alias("units"), F.sum(F.when(then, F.col("units"))).alias("units_then"))
    market = Window.partitionBy("source", "category")
    share = _ratio(F.col("units"), F.sum("units").over(market))
    share_then = _ratio(F.col("units_then"), F.sum("units_then").over(market))
    return (
        brands.withColumns({"share": share, "share_yoy": share - share_then})
        .where("n_now > 0 AND n_then > 0")
        .join(tracked_brands(spark, specs).select("category", "brand"), ["category", "brand"])
        .select("source", "category", "brand", "units", "share", "share_yoy")
    )
