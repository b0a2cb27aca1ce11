"""Where and when models sell below their other prices: promotions, and platforms against stores.

A row's price is its ``amount`` divided by its ``volume``; rows without a
model belong to no product and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfshare.functions.weeks import week_number, week_year, year_and_week
from shelfshare.operators.weeks import Periods, readable_labels
from shelfshare.sources.feeds import load_weekly_sources
from shelfshare.spec import categories, tracked_brands

_MODEL = ["source", "category", "brand", "model"]


def _price(revenue: Column | str, units: Column | str) -> Column:
    revenue, units = (F.col(c) if isinstance(c, str) else c for c in (revenue, units))
    return F.try_divide(revenue.cast("double"), units.cast("double"))


def _tracked_models(spark: SparkSession, sales: DataFrame, specs) -> DataFrame:
    named = sales.where(F.col("category").isin(categories(specs)) & F.col("model").isNotNull())
    return named.join(tracked_brands(spark, specs).select("category", "brand"), ["category", "brand"])


def channel_price_gap(spark: SparkSession, online: DataFrame, offline: DataFrame, specs, periods: Periods) -> DataFrame:
    """Each tracked brand's models at their price on every platform against their price in stores.

    Returns ``category, brand, model, platform, platform_units,
    platform_price, store_units, store_price, price_ratio`` for models with
    units and revenue above 0 in both places; a ratio below 1 means that the
    platform undercuts the stores.  A NULL platform is one of its own.
    """
    def sold(feed: DataFrame, place: str, *keys: str) -> DataFrame:
        models = _tracked_models(spark, periods.filter_labels(feed, current_only=True), specs)
        sums = models.groupBy("category", "brand", "model", *keys).agg(
            F.sum("volume").alias(f"{place}_units"), F.sum("amount").alias("revenue"))
        return (sums.where((F.col(f"{place}_units") > 0) & (F.col("revenue") > 0))
                .withColumn(f"{place}_price", _price("revenue", f"{place}_units")).drop("revenue"))

    return (
        sold(online, "platform", "ec").join(sold(offline, "store"), ["category", "brand", "model"])
        .select("category", "brand", "model", F.col("ec").alias("platform"), "platform_units", "platform_price",
                "store_units", "store_price", (F.col("platform_price") / F.col("store_price")).alias("price_ratio"))
    )


def _recent_weeks(spark: SparkSession, online: DataFrame, week: str, weeks: int) -> DataFrame:
    """``year, week_no`` of the reporting week and the ``weeks`` before it that occur online."""
    year, number = year_and_week(week)
    until = (F.col("year") < year) | ((F.col("year") == year) & (F.col("week_no") <= number))
    recent = (readable_labels(online).where(until).select("year", "week_no").distinct()
              .orderBy(F.desc("year"), F.desc("week_no")).limit(weeks + 1))
    return F.broadcast(spark.createDataFrame(recent.collect(), recent.schema))


def promotion_prices(spark: SparkSession, online: DataFrame, offline: DataFrame, specs, week: str, discount: float,
                     weeks: int) -> DataFrame:
    """How much of each tracked brand's models sold well below their usual price in the reporting week.

    The usual price of a model is the median over its rows in the same source,
    in the reporting week and the ``weeks`` before it; a row priced below
    ``1 - discount`` times that is a promotion.  Rows whose units or revenue are not above 0 are
    left out.  Returns ``source, category, brand, model, usual_price, units,
    promotion_units, regular_price, promotion_price``, the last two NULL where nothing sold so.
    """
    sales = _tracked_models(spark, load_weekly_sources(online, offline), specs)
    sales = sales.where("volume > 0 AND amount > 0").withColumns({"year": week_year("week"), "week_no": week_number("week")})
    now = F.col("week") == week
    # Rows of one price are one row from here on, so a model sold everywhere stays small.
    prices = (
        sales.join(_recent_weeks(spark, online, week, weeks), ["year", "week_no"])
        .groupBy(*_MODEL, _price("amount", "volume").alias("price"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.when(now, F.col("volume"))).alias("units"),
             F.sum(F.when(now, F.col("amount"))).alias("revenue"))
    )
    model = Window.partitionBy(*_MODEL)
    upto, every = F.sum("n").over(model.orderBy("price")), F.sum("n").over(model)

    def at(place: Column) -> Column:
        """The price of the row at ``place``, from 0, among the model's rows in order of price."""
        return F.min(F.when(F.col("upto") > place, F.col("price"))).over(model)

    usual = (at(F.floor((F.col("every") - 1) / 2)) + at(F.floor(F.col("every") / 2))) / 2
    rated = prices.withColumns({"upto": upto, "every": every}).withColumn("usual_price", usual).where("units IS NOT NULL")
    low = F.col("price") < (1 - discount) * F.col("usual_price")

    def of(rows: Column, column: str) -> Column:
        return F.sum(F.when(rows, F.col(column)))

    return rated.groupBy(*_MODEL).agg(
        F.first("usual_price").alias("usual_price"), F.sum("units").alias("units"),
        F.coalesce(of(low, "units"), F.lit(0)).alias("promotion_units"),
        _price(of(~low, "revenue"), of(~low, "units")).alias("regular_price"),
        _price(of(low, "revenue"), of(low, "units")).alias("promotion_price"))
