"""Brand-level views of a reporting week: league tables and brands the YoY reports drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfshare.operators.weeks import CURRENT, PRIOR, Periods
from shelfshare.sources.feeds import OFFLINE, ONLINE
from shelfshare.spec import categories, tracked_brands


def _stacked(online: DataFrame, offline: DataFrame, cols: list[str]) -> DataFrame:
    return (online.select(F.lit(ONLINE).alias("source"), *cols)
            .unionByName(offline.select(F.lit(OFFLINE).alias("source"), *cols)))


def brand_rank(online: DataFrame, offline: DataFrame, specs, periods: Periods) -> DataFrame:
    """All non-NULL brands of each spec category ranked by units, per source.

    ``share`` divides by the source's whole category total, NULL brands
    included.  Returns ``report_week, category, source, brand, units, share,
    brand_rank``.
    """
    sales = _stacked(periods.filter_labels(online, True), periods.filter_labels(offline, True),
                     ["week", "category", "brand", "volume"])
    units = (sales.where(F.col("category").isin(categories(specs)))
             .groupBy("source", "week", "category", "brand").agg(F.sum("volume").alias("units"))
             .join(periods.current(), F.col("week") == F.col("label")))
    total = F.sum("units").over(Window.partitionBy("report_week", "source", "category"))
    order = Window.partitionBy("report_week", "source", "category").orderBy(
        F.col("units").desc_nulls_last(), F.col("brand").asc())
    return (
        units.withColumn("total", total)
        .where(F.col("brand").isNotNull())
        .select("report_week", "category", "source", "brand", "units",
                F.try_divide(F.col("units").cast("double"), F.col("total").cast("double")).alias("share"),
                F.row_number().over(order).cast("bigint").alias("brand_rank"))
    )


def new_and_departed_brands(spark: SparkSession, online: DataFrame, offline: DataFrame, specs,
                            periods: Periods) -> DataFrame:
    """Tracked brands with rows in only one of the two compared weeks, per source.

    ``status`` is ``new`` (only in the reporting week) or ``departed`` (only
    in the prior-year week).  Returns ``report_week, category, source, brand,
    status``.
    """
    sales = _stacked(periods.filter_labels(online), periods.filter_labels(offline),
                     ["week", "category", "brand"])
    present = (sales.where(F.col("category").isin(categories(specs)))
               .select("source", "week", "category", "brand").distinct()
               .join(periods.roles(), F.col("week") == F.col("label"))
               .join(tracked_brands(spark, specs).select("category", "brand"), ["category", "brand"]))
    flags = present.groupBy("report_week", "category", "source", "brand").agg(
        F.count_if(F.col("role") == CURRENT).alias("n_cur"),
        F.count_if(F.col("role") == PRIOR).alias("n_pri"))
    status = (F.when((F.col("n_cur") > 0) & (F.col("n_pri") == 0), F.lit("new"))
              .when((F.col("n_cur") == 0) & (F.col("n_pri") > 0), F.lit("departed")))
    return flags.select("report_week", "category", "source", "brand", status.alias("status")).where(
        F.col("status").isNotNull())


def brand_price_index(spark: SparkSession, online: DataFrame, offline: DataFrame, specs,
                      periods: Periods) -> DataFrame:
    """Each tracked brand's units-weighted price against its category's, per source.

    ``avg_price`` = the brand's revenue / units; ``market_avg_price`` = the
    same over every row of the category and source, untracked and NULL brands
    included; ``price_index`` = their ratio, so 1.2 means 20% above the
    market.  ``price_index_yoy`` is the index minus the prior-year week's,
    NULL when the brand did not sell then.  One row per brand with rows in
    the reporting week.  Returns ``report_week, category, source, brand,
    units, avg_price, market_avg_price, price_index, price_index_yoy``.
    """
    sales = _stacked(periods.filter_labels(online), periods.filter_labels(offline),
                     ["week", "category", "brand", "volume", "amount"])
    groups = (sales.where(F.col("category").isin(categories(specs)))
              .groupBy("source", "week", "category", "brand")
              .agg(F.sum("volume").alias("units"), F.sum("amount").alias("revenue")))
    market = Window.partitionBy("source", "week", "category")

    def ratio(num, den):
        return F.try_divide(num.cast("double"), den.cast("double"))

    priced = groups.select(
        "source", "week", "category", "brand", "units",
        ratio(F.col("revenue"), F.col("units")).alias("avg_price"),
        ratio(F.sum("revenue").over(market), F.sum("units").over(market)).alias("market_avg_price"))
    tracked = (priced.join(periods.roles(), F.col("week") == F.col("label"))
               .join(tracked_brands(spark, specs).select("category", "brand"), ["category", "brand"])
               .withColumn("price_index", ratio(F.col("avg_price"), F.col("market_avg_price"))))
    cur = F.col("role") == CURRENT
    pri = F.col("role") == PRIOR
    folded = tracked.groupBy("report_week", "category", "source", "brand").agg(
        F.count_if(cur).alias("n_cur"),
        F.count_if(pri).alias("n_pri"),
        F.max(F.when(cur, F.col("units"))).alias("units"),
        F.max(F.when(cur, F.col("avg_price"))).alias("avg_price"),
        F.max(F.when(cur, F.col("market_avg_price"))).alias("market_avg_price"),
        F.max(F.when(cur, F.col("price_index"))).alias("price_index"),
        F.max(F.when(pri, F.col("price_index"))).alias("prior_index"),
    ).where(F.col("n_cur") > 0)
    return folded.select(
        "report_week", "category", "source", "brand", "units", "avg_price", "market_avg_price",
        "price_index",
        F.when(F.col("n_pri") > 0, F.col("price_index") - F.col("prior_index")).alias("price_index_yoy"))
