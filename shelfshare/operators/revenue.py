"""What stands behind a brand's revenue: its models, their units and their prices.

Sales rows are aggregated once to models per source, category and brand; a
NULL model is one model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfshare.operators.weeks import Periods
from shelfshare.sources.feeds import load_weekly_sources
from shelfshare.spec import categories, tracked_brands

MONEY = "decimal(28,2)"


def revenue_change_breakdown(spark: SparkSession, online: DataFrame, offline: DataFrame, specs,
                             periods: Periods) -> DataFrame:
    """Each tracked brand's revenue against the same week last year, split by what changed it.

    ``revenue - prior_revenue`` is the sum of ``new_models`` and
    ``departed_models`` (sold in one of the weeks only), and for models sold in both
    ``volume_effect`` (the change in units at last year's price),
    ``price_effect`` (the change in price on this year's units) and
    ``other_change`` (models whose units are not above 0 in both weeks, such
    as those with returns only).  ``periods`` holds one reporting week.  Brands need rows in both weeks.
    """
    (week,) = periods.current_labels
    now = F.col("week") == week

    def of(rows: Column, column: str) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col(column))), F.lit(0))

    sales = periods.filter_labels(load_weekly_sources(online, offline)).where(F.col("category").isin(categories(specs)))
    models = (
        sales.join(tracked_brands(spark, specs).select("category", "brand"), ["category", "brand"])
        .groupBy("source", "category", "brand", "model")
        .agg(F.count_if(now).alias("n"), F.count_if(~now).alias("n0"),
             of(now, "volume").alias("u"), of(~now, "volume").alias("u0"),
             of(now, "amount").cast(MONEY).alias("r"), of(~now, "amount").cast(MONEY).alias("r0"))
    )
    both = (F.col("n") > 0) & (F.col("n0") > 0)
    priced = both & (F.col("u") > 0) & (F.col("u0") > 0)
    old_price = F.try_divide(F.col("r0").cast("double"), F.col("u0").cast("double"))

    def part(rows: Column, value: Column, kind: str) -> Column:
        return F.sum(F.when(rows, value).otherwise(F.lit(0))).cast(kind)

    brands = models.groupBy("source", "category", "brand").agg(
        F.sum("n").alias("n"), F.sum("n0").alias("n0"),
        F.sum("r").cast(MONEY).alias("revenue"), F.sum("r0").cast(MONEY).alias("prior_revenue"),
        part(F.col("n0") == 0, F.col("r"), MONEY).alias("new_models"),
        part(F.col("n") == 0, -F.col("r0"), MONEY).alias("departed_models"),
        part(priced, (F.col("u") - F.col("u0")) * old_price, "double").alias("volume_effect"),
        part(priced, F.col("r").cast("double") - F.col("u") * old_price, "double").alias("price_effect"),
        part(both & ~priced, F.col("r") - F.col("r0"), MONEY).alias("other_change"))
    return brands.where("n > 0 AND n0 > 0").drop("n", "n0")


def price_band_share(spark: SparkSession, online: DataFrame, offline: DataFrame, specs, periods: Periods,
                     width: int) -> DataFrame:
    """Each tracked brand's share of the units in every price band of its category, per source.

    A model's price is its revenue divided by its units in the reporting week;
    the bands are ``width`` wide and named by their lower end, ``price_from``.
    Models without a name, revenue or units form a band of their own, NULL.
    Returns ``source, category, price_from, brand, units, band_share``.
    """
    sales = periods.filter_labels(load_weekly_sources(online, offline), current_only=True)
    models = (sales.where(F.col("category").isin(categories(specs)))
              .groupBy("source", "category", "brand", "model")
              .agg(F.sum("volume").alias("units"), F.sum("amount").alias("revenue")))
    # In whole cents, so that a price at the edge of a band is never rounded into the next one.
    cents = (F.col("revenue") * 100 * F.signum("units").cast("int")).cast("decimal(38,0)")
    step = (F.abs("units").cast("decimal(20,0)") * (width * 100)).cast("decimal(38,0)")
    bands = models.withColumns({"cents": cents, "step": step}).withColumn("price_from", F.when(
        F.col("model").isNotNull() & (F.col("units") != 0),
        F.expr("(cents - pmod(cents, step)) div step") * width))
    groups = bands.groupBy("source", "category", "price_from", "brand").agg(F.sum("units").alias("units"))
    total = F.sum("units").over(Window.partitionBy("source", "category", "price_from"))
    return (
        groups.withColumn("band_share", F.try_divide(F.col("units").cast("double"), total.cast("double")))
        .join(tracked_brands(spark, specs).select("category", "brand"), ["category", "brand"])
        .select("source", "category", "price_from", "brand", "units", "band_share")
    )
