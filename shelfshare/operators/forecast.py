"""Weekly units to come, with a test of the same rule on weeks held back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfshare.functions.weeks import week_number, week_year
from shelfshare.operators.weeks import readable_labels
from shelfshare.sources.feeds import load_weekly_sources
from shelfshare.spec import categories, tracked_brands

YEAR_WEEKS = 52
# Weeks on either side of the same week last year that count too; single weeks are too uneven to repeat.
NEARBY_WEEKS = 2


def sales_forecast(spark: SparkSession, online: DataFrame, offline: DataFrame, specs, horizon: int) -> DataFrame:
    """Each tracked brand's weekly units for ``horizon`` weeks to come, per source.

    The forecast is the brand's mean over the five weeks around the same week a
    year earlier.  Where the feeds do not reach back so far, it is the mean over
    all weeks known at the time, or 0 if none is.  It is never below 0.

    Returns ``source, category, brand, ahead, units, forecast``.  ``ahead`` 0
    is the latest week that occurs online, 1 the next.  The last ``horizon``
    weeks that occur are forecast too, each from weeks before all of them only,
    so their ``units`` show how far to trust the rest.
    """
    if not 1 <= horizon <= YEAR_WEEKS - NEARBY_WEEKS:
        raise ValueError(f"horizon must be from 1 to {YEAR_WEEKS - NEARBY_WEEKS} weeks, not {horizon}")
    # A few hundred weeks, so one task orders them all.
    weeks = readable_labels(online).select("year", "week_no").distinct().withColumn(
        "ahead", 1 - F.row_number().over(Window.orderBy(F.desc("year"), F.desc("week_no"))))
    known = weeks.count()
    keys = ["source", "category", "brand"]
    labels = (load_weekly_sources(online, offline).where(F.col("category").isin(categories(specs)))
              .join(tracked_brands(spark, specs).select("category", "brand"), ["category", "brand"])
              .groupBy(*keys, "week").agg(F.sum("volume").alias("units")))
    sold = (labels.withColumns({"year": week_year("week"), "week_no": week_number("week")})
            .join(weeks, ["year", "week_no"])
            .groupBy(*keys, "ahead").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units")))

    before_test = F.when(F.col("ahead") <= -horizon, F.col("units"))
    brands = sold.groupBy(*keys).agg(
        (F.coalesce(F.sum(before_test), F.lit(0)) / max(known - horizon, 1)).alias("test_mean"),
        (F.sum("units") / known).alias("mean"))
    wanted = brands.withColumn("ahead", F.explode(F.sequence(F.lit(1 - horizon), F.lit(horizon))))
    # Every week counts in the forecasts of those about a year later.
    later = F.sequence(F.col("ahead") + YEAR_WEEKS - NEARBY_WEEKS, F.col("ahead") + YEAR_WEEKS + NEARBY_WEEKS)
    year_ago = sold.withColumn("ahead", F.explode(later)).groupBy(*keys, "ahead").agg(F.sum("units").alias("nearby"))

    first = F.greatest(F.col("ahead") - YEAR_WEEKS - NEARBY_WEEKS, F.lit(1 - known))
    weeks_nearby = F.col("ahead") - YEAR_WEEKS + NEARBY_WEEKS - first + 1
    mean = F.when(F.col("ahead") > 0, F.col("mean")).otherwise(F.col("test_mean"))
    forecast = F.when(weeks_nearby > 0, F.coalesce("nearby", F.lit(0)) / weeks_nearby).otherwise(mean)
    return (
        wanted.join(sold, [*keys, "ahead"], "left").join(year_ago, [*keys, "ahead"], "left")
        .select(*keys, F.col("ahead").cast("bigint").alias("ahead"),
                F.when(F.col("ahead") <= 0, F.coalesce("units", F.lit(0))).alias("units"),
                F.greatest(forecast, F.lit(0.0)).alias("forecast"))
    )
