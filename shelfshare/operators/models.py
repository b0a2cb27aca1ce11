"""Model-level reports: each tracked brand's best sellers with share, price and rank.

Within a category and reporting week, a *model group* is a (brand, model)
pair; a NULL model is a group of its own.  ``units`` sums volume and
``revenue`` sums amount (NULLs skipped).  Rankings order by units descending,
then model ascending by code point, NULLs last in both, and number the groups
1, 2, 3 with no gaps or ties.

* ``model_share`` = units / all units of the category in the week (a share of
  the category, not of the brand).
* ``avg_price`` = revenue / units, weighted by units rather than a mean of row
  prices; NULL for zero units.
* ``overall_rank`` ranks model *names* across all brands of the category, so a
  name sold by two brands is pooled.

Plan.  Fact rows are aggregated once, by ``(week, category, brand, model)``
with map-side partial aggregation; the category total, the brand ranking and
the market-wide ranking are windows over that aggregate, which holds one row
per model group rather than per sale.  The per-brand top-n is a
``row_number`` filter with a literal bound, which Spark turns into a
per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfshare.operators.weeks import CURRENT, Periods
from shelfshare.spec import categories, max_top_n, tracked_brands


def _rank_order(units: str = "units", name: str = "model"):
    return [F.col(units).desc_nulls_last(), F.col(name).asc_nulls_last()]


def model_groups(sales: DataFrame, periods: Periods, category_names: list[str] | None) -> DataFrame:
    """``report_week, category, brand, model, units, revenue`` for the reporting weeks."""
    df = periods.filter_labels(sales, current_only=True)
    if category_names is not None:
        df = df.where(F.col("category").isin(category_names))
    groups = df.groupBy("week", "category", "brand", "model").agg(
        F.sum("volume").alias("units"), F.sum("amount").alias("revenue"))
    return (
        groups.join(periods.current(), F.col("week") == F.col("label"))
        .select("report_week", "category", "brand", "model", "units", "revenue")
    )


def with_model_measures(groups: DataFrame) -> DataFrame:
    """Attach ``model_share`` (of the category) and ``avg_price`` to model groups."""
    total = F.sum("units").over(Window.partitionBy("report_week", "category"))
    return groups.select(
        "*",
        F.try_divide(F.col("units").cast("double"), total.cast("double")).alias("model_share"),
        F.try_divide(F.col("revenue").cast("double"), F.col("units").cast("double")).alias("avg_price"),
    )


def tracked_model_measures(spark: SparkSession, sales: DataFrame, specs, periods: Periods,
                           groups: DataFrame | None = None) -> DataFrame:
    """Every model group of every tracked brand with units, revenue, share and price."""
    if groups is None:
        groups = model_groups(sales, periods, categories(specs))
    return with_model_measures(groups).join(tracked_brands(spark, specs), ["category", "brand"])


def rank_within_brand(measured: DataFrame, limit: int, top_col: str | None = "top_n") -> DataFrame:
    """Keep each brand's first groups by units, numbered in ``brand_rank``.

    ``limit`` is a literal upper bound (the largest top_n); ``top_col`` names
    a per-row bound such as each spec's own top_n.
    """
    by_brand = Window.partitionBy("report_week", "category", "brand").orderBy(*_rank_order())
    ranked = measured.withColumn("brand_rank", F.row_number().over(by_brand))
    ranked = ranked.where(F.col("brand_rank") <= F.lit(limit))
    if top_col is not None:
        ranked = ranked.where(F.col("brand_rank") <= F.col(top_col))
    return ranked.withColumn("brand_rank", F.col("brand_rank").cast("bigint"))


def top_models(spark: SparkSession, sales: DataFrame, specs, periods: Periods) -> DataFrame:
    """Each tracked brand's top-n model groups: ``report_week, category, brand, brand_rank, model, units``."""
    ranked = rank_within_brand(tracked_model_measures(spark, sales, specs, periods), max_top_n(specs))
    return ranked.select("report_week", "category", "brand", "brand_rank", "model", "units")


def model_share(spark: SparkSession, sales: DataFrame, specs, periods: Periods) -> DataFrame:
    """Every model group of each tracked brand with its share of the category."""
    return tracked_model_measures(spark, sales, specs, periods).select(
        "report_week", "category", "brand", "model", "units", "model_share")


def model_avg_price(spark: SparkSession, sales: DataFrame, specs, periods: Periods) -> DataFrame:
    """Every model group of each tracked brand with its units-weighted average price."""
    return tracked_model_measures(spark, sales, specs, periods).select(
        "report_week", "category", "brand", "model", "units", "revenue", "avg_price")


def rank_model_names(groups: DataFrame) -> DataFrame:
    """Rank model names per reporting week and category over model groups, brands pooled."""
    names = groups.groupBy("report_week", "category", "model").agg(F.sum("units").alias("units"))
    by_category = Window.partitionBy("report_week", "category").orderBy(*_rank_order())
    return names.withColumn("overall_rank", F.row_number().over(by_category).cast("bigint"))


def with_overall_rank(groups: DataFrame) -> DataFrame:
    """Attach each group's market-wide ``overall_rank`` without leaving the model groups.

    A name's units are a window sum over its groups; ``dense_rank`` over the
    category then gives every group of a name the same rank and the names
    consecutive ranks, exactly as ranking the pooled names would.  All
    windows here and in :func:`with_model_measures` share the
    ``(report_week, category)`` clustering, so this adds no shuffle and no
    second scan of the feed.
    """
    name_units = F.sum("units").over(Window.partitionBy("report_week", "category", "model"))
    by_category = Window.partitionBy("report_week", "category").orderBy(
        *_rank_order("_name_units"))
    return (groups.withColumn("_name_units", name_units)
            .withColumn("overall_rank", F.dense_rank().over(by_category).cast("bigint"))
            .drop("_name_units"))


def overall_model_rank(sales: DataFrame, periods: Periods, category_names: list[str] | None) -> DataFrame:
    """Rank of every model name in its category, pooling all brands.

    Returns ``report_week, category, model, units, overall_rank``.
    """
    return rank_model_names(model_groups(sales, periods, category_names))


def _report_rows(spark: SparkSession, sales: DataFrame, specs, periods: Periods,
                 groups: DataFrame | None = None) -> DataFrame:
    measured = tracked_model_measures(spark, sales, specs, periods, groups)
    ranked = rank_within_brand(measured, max_top_n(specs))
    # A NULL model is a real group for ranking, but has no price in the reports.
    return ranked.withColumn(
        "avg_price", F.when(F.col("model").isNotNull(), F.col("avg_price")))


def online_model_report(spark: SparkSession, online: DataFrame, specs, periods: Periods,
                        rank_periods: Periods | None = None) -> DataFrame:
    """Top-n online models per tracked brand with share, price and market-wide rank.

    ``rank_periods`` takes the market-wide rank from another week (one
    period), ranked separately and joined by name; by default it comes from
    each reporting week itself, as windows over the report's own model
    aggregate.  Returns
    ``report_week, brand_rank, category, brand, model, model_share,
    avg_price, overall_rank``.
    """
    groups = model_groups(online, periods, categories(specs))
    cols = ("report_week", "brand_rank", "category", "brand", "model", "model_share", "avg_price",
            "overall_rank")
    if rank_periods is None:
        rows = _report_rows(spark, online, specs, periods, with_overall_rank(groups))
        # A NULL model holds a place in the ranking but gets no rank of its own.
        return rows.withColumn(
            "overall_rank", F.when(F.col("model").isNotNull(), F.col("overall_rank"))).select(*cols)
    rows = _report_rows(spark, online, specs, periods, groups)
    ranks = overall_model_rank(online, rank_periods, categories(specs)).select(
        F.col("category").alias("r_category"), F.col("model").alias("r_model"), "overall_rank")
    # Equality never matches a NULL model, so it keeps a NULL overall_rank.
    cond = [F.col("category") == F.col("r_category"), F.col("model") == F.col("r_model")]
    return rows.join(ranks, cond, "left").select(*cols)


def offline_model_report(spark: SparkSession, offline: DataFrame, specs, periods: Periods) -> DataFrame:
    """Top-n store models per tracked brand with share and price; no market-wide rank."""
    return _report_rows(spark, offline, specs, periods).select(
        "report_week", "brand_rank", "category", "brand", "model", "model_share", "avg_price")


def top_models_all_brands(sales: DataFrame, specs, periods: Periods) -> DataFrame:
    """Top-n models of every non-NULL brand in each spec category, tracked or not."""
    limits = {s.category: s.top_n for s in specs}
    measured = with_model_measures(model_groups(sales, periods, list(limits)))
    top_n = F.lit(None).cast("int")
    for cat, n in limits.items():
        top_n = F.when(F.col("category") == F.lit(cat), F.lit(n)).otherwise(top_n)
    ranked = rank_within_brand(
        measured.where(F.col("brand").isNotNull()).withColumn("top_n", top_n), max(limits.values()))
    return ranked.select("report_week", "category", "brand", "brand_rank", "model", "units", "model_share")


def model_rank_yoy(online: DataFrame, specs, periods: Periods) -> DataFrame:
    """Market-wide rank of each model name now and in the prior-year week.

    Both weeks are aggregated in one pass over the feed and ranked per week;
    one more aggregation pairs a name's two ranks, keeping names ranked in
    both weeks.  A NULL name holds its place in each ranking but is not
    reported.
    """
    sales = periods.filter_labels(online).where(F.col("category").isin(categories(specs)))
    names = (sales.groupBy("week", "category", "model").agg(F.sum("volume").alias("units"))
             .join(periods.roles(), F.col("week") == F.col("label")))
    by_week = Window.partitionBy("report_week", "role", "category").orderBy(*_rank_order())
    ranked = names.withColumn("overall_rank", F.row_number().over(by_week).cast("bigint"))
    now = F.col("role") == CURRENT
    paired = (ranked.where(F.col("model").isNotNull())
              .groupBy("report_week", "category", "model")
              .agg(F.max(F.when(now, F.col("overall_rank"))).alias("rank_now"),
                   F.max(F.when(~now, F.col("overall_rank"))).alias("rank_prior"))
              .where(F.col("rank_now").isNotNull() & F.col("rank_prior").isNotNull()))
    return paired.select("report_week", "category", "model", "rank_now", "rank_prior",
                         (F.col("rank_prior") - F.col("rank_now")).alias("rank_change"))


def model_share_yoy(spark: SparkSession, sales: DataFrame, specs, periods: Periods) -> DataFrame:
    """Each tracked brand's top-n models with their category share now and a year earlier.

    The prior share is the same (brand, model) group's share of the whole
    category in the prior-year week (a NULL model matches a NULL model); it
    is NULL when the group did not sell then, and so is ``share_yoy``, the
    difference of the two shares.  Returns ``report_week, category, brand, brand_rank,
    model, model_share, prior_model_share, share_yoy``.
    """
    cats = categories(specs)
    top = rank_within_brand(tracked_model_measures(spark, sales, specs, periods), max_top_n(specs))
    priors = periods.priors()
    prior = with_model_measures(model_groups(sales, priors, cats)).select(
        F.col("report_week").alias("p_week"), F.col("category").alias("p_category"),
        F.col("brand").alias("p_brand"), F.col("model").alias("p_model"),
        F.col("model_share").alias("prior_model_share"))
    top = top.join(periods.frame, "report_week")
    cond = [F.col("prior_week") == F.col("p_week"), F.col("category") == F.col("p_category"),
            F.col("brand") == F.col("p_brand"), F.col("model").eqNullSafe(F.col("p_model"))]
    joined = top.join(prior, cond, "left")
    return joined.select(
        "report_week", "category", "brand", "brand_rank", "model", "model_share", "prior_model_share",
        (F.col("model_share") - F.col("prior_model_share")).alias("share_yoy"))
