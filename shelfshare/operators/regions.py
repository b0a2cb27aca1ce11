"""Sales regions where a brand sells less or more than its usual share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshare.operators.quality import full_rows
from shelfshare.operators.weeks import Periods
from shelfshare.sources.feeds import OFFLINE, ONLINE
from shelfshare.spec import categories, tracked_brands


def region_gaps(spark: SparkSession, online: DataFrame, offline: DataFrame, specs, periods: Periods) -> DataFrame:
    """Each tracked brand's units per region against those its overall share of the market would give.

    A brand that sells in a source and category gets a row for every region
    with sales of that category there, its own or not; a NULL region is one of
    its own.  Returns ``source, category, brand, region, units, market_units,
    expected_units``; over all regions the expected units add up to the brand's.
    """
    rows = full_rows(online, ONLINE).unionByName(full_rows(offline, OFFLINE))
    sales = periods.filter_labels(rows, current_only=True)
    units = (sales.where(F.col("category").isin(categories(specs)))
             .groupBy("source", "category", "region", "brand").agg(F.coalesce(F.sum("volume"), F.lit(0)).alias("units")))
    market = ["source", "category"]
    regions = units.groupBy(*market, "region").agg(F.sum("units").alias("market_units"))
    totals = units.groupBy(*market).agg(F.sum("units").alias("all_units"))
    own = units.join(tracked_brands(spark, specs).select("category", "brand"), ["category", "brand"])
    brands = own.groupBy(*market, "brand").agg(F.sum("units").alias("brand_units"))
    # A brand's row for each region, and the units of those where it has some.
    offered = brands.join(regions, market).withColumn("units", F.lit(0).cast("bigint"))
    sold = own.withColumns({"brand_units": F.lit(None).cast("bigint"), "market_units": F.lit(None).cast("bigint")})
    gaps = offered.unionByName(sold).groupBy(*market, "brand", "region").agg(
        F.sum("units").alias("units"), F.max("market_units").alias("market_units"), F.max("brand_units").alias("brand_units"))
    expected = F.try_divide(F.col("market_units").cast("double") * F.col("brand_units"), F.col("all_units").cast("double"))
    return gaps.join(totals, market).select(
        *market, "brand", "region", "units", "market_units", expected.alias("expected_units"))
