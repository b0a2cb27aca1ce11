"""What wrong or late deliveries do to the share reports.

Brand names delivered in another spelling, files delivered twice and rows
that arrive long after their week all move the reported shares.  Each report
here puts a number on one of these.  The sales rows are aggregated once to brands
per source, category and week; everything else works on those groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfshare.functions.text import spelling_key
from shelfshare.functions.weeks import repaired_week
from shelfshare.operators.quality import full_rows, redelivered_files
from shelfshare.session import stored
from shelfshare.sources.feeds import OFFLINE, ONLINE, load_weekly_sources
from shelfshare.spec import categories, tracked_brands


def _ratio(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def _tracked(spark: SparkSession, specs) -> DataFrame:
    return tracked_brands(spark, specs).select("category", "brand")


def missed_brand_spellings(spark: SparkSession, online: DataFrame, offline: DataFrame, specs) -> DataFrame:
    """Sales under names that differ from a tracked brand's only in width, A-Z case or outer spaces.

    The reports match brands by exact name and miss these rows.  Returns
    ``source, category, brand, spelling, rows, units, missed_ratio``, where
    the last divides by the units under the brand's exact name (NULL if there
    are none).  A spelling close to two tracked brands is listed under both.
    """
    names = (load_weekly_sources(online, offline)
             .where(F.col("category").isin(categories(specs)) & F.col("brand").isNotNull())
             .groupBy("source", "category", "brand")
             .agg(F.count(F.lit(1)).alias("rows"), F.sum("volume").alias("units")))
    tracked = _tracked(spark, specs)
    exact = names.join(tracked, ["category", "brand"]).select(
        "source", "category", "brand", F.col("units").alias("exact_units"))
    spellings = (names.join(tracked, ["category", "brand"], "left_anti")
                 .withColumnRenamed("brand", "spelling").withColumn("key", spelling_key(F.col("spelling"))))
    return (
        spellings.join(tracked.withColumn("key", spelling_key(F.col("brand"))), ["category", "key"])
        .join(exact, ["source", "category", "brand"], "left")
        .select("source", "category", "brand", "spelling", "rows", "units",
                _ratio(F.col("units"), F.col("exact_units")).alias("missed_ratio"))
    )


def _marked_shares(spark: SparkSession, sales: DataFrame, marked: Column, specs) -> DataFrame:
    """Tracked brands' shares with and without the rows that ``marked`` holds for.

    Covers every source, category and week with such rows.  Returns ``source,
    category, week, brand, marked_units, share_without, share``.
    """
    groups = (sales.where(F.col("category").isin(categories(specs)) & F.col("week").isNotNull())
              .groupBy("source", "category", "week", "brand")
              .agg(F.count_if(marked).alias("marked_rows"),
                   F.sum(F.when(marked, F.col("volume"))).alias("marked_units"),
                   F.sum(F.when(~marked, F.col("volume"))).alias("other_units"),
                   F.sum("volume").alias("units")))
    market = Window.partitionBy("source", "category", "week")
    return (
        groups.withColumn("any_marked", F.sum("marked_rows").over(market) > 0)
        .withColumn("share_without", _ratio(F.col("other_units"), F.sum("other_units").over(market)))
        .withColumn("share", _ratio(F.col("units"), F.sum("units").over(market)))
        .where("any_marked")
        .join(_tracked(spark, specs), ["category", "brand"])
        .select("source", "category", "week", "brand", F.coalesce("marked_units", F.lit(0)).alias("marked_units"),
                "share_without", "share")
    )


def share_restatements(spark: SparkSession, online: DataFrame, offline: DataFrame, specs, lateness: str) -> DataFrame:
    """How far rows that came late moved each tracked brand's share after its week was first reported.

    A row is late when it was loaded more than ``lateness`` (an interval such
    as ``7 days``) after the first row of its source and week label.  Returns
    ``source, category, week, brand, late_units, first_share, share,
    share_change`` for every source, category and week with late rows; a brand
    with late rows only has no first share.
    """
    sales = load_weekly_sources(online, offline).where(F.col("week").isNotNull())
    # Rows of one week and brand come in few files, so this is far smaller than the feeds.
    loads = sales.groupBy("source", "week", "category", "brand", "loaded_at").agg(F.sum("volume").alias("volume"))
    first = loads.groupBy("source", "week").agg(F.min("loaded_at").alias("first_loaded_at"))
    late = F.coalesce(F.col("loaded_at") > F.col("first_loaded_at") + F.expr(f"INTERVAL {lateness}"), F.lit(False))
    shares = _marked_shares(spark, loads.join(first, ["source", "week"]), late, specs)
    return shares.select(
        "source", "category", "week", "brand", F.col("marked_units").alias("late_units"),
        F.col("share_without").alias("first_share"), "share",
        (F.col("share") - F.col("share_without")).alias("share_change"))


def retract_redelivered_files(spark: SparkSession, online: DataFrame, offline: DataFrame, specs,
                              target_dir: str) -> DataFrame:
    """Write both feeds without the files that were delivered twice, and compare the shares.

    Of files with equal content the one loaded first stays.  Three tables are
    written under ``target_dir``, which must not hold them yet:
    ``online_weekly`` and ``offline_weekly`` without the copies' rows, and
    ``retracted`` with those rows and their ``source``.  The inputs stay as they are.

    Returns ``source, category, week, brand, copied_units, share,
    clean_share`` of the tracked brands wherever a copy has rows.
    """
    copies = stored(redelivered_files(online, offline).select("source", "batch_id"), "copied-files")
    for source, feed in ((ONLINE, online), (OFFLINE, offline)):
        of_feed = copies.where(F.col("source") == source)
        feed.join(of_feed, "batch_id", "left_anti").select(*feed.columns).write.parquet(f"{target_dir}/{source}_weekly")
    rows = full_rows(online, ONLINE).unionByName(full_rows(offline, OFFLINE))
    rows.join(copies, ["source", "batch_id"], "left_semi").select(*rows.columns).write.parquet(f"{target_dir}/retracted")
    flagged = load_weekly_sources(online, offline).join(
        copies.withColumn("copied", F.lit(True)), ["source", "batch_id"], "left")
    return _marked_shares(spark, flagged, F.coalesce("copied", F.lit(False)), specs).select(
        "source", "category", "week", "brand", F.col("marked_units").alias("copied_units"), "share",
        F.col("share_without").alias("clean_share"))


def _respelled_brands(rows: DataFrame) -> DataFrame:
    """``brand, usual_brand`` for every spelling that is not the most frequent one of its name.

    The rows are read once; all spellings of a name are then compared side by side.
    """
    names = rows.where(F.col("brand").isNotNull()).groupBy("brand").agg(F.count(F.lit(1)).alias("n"))
    same_name = Window.partitionBy(spelling_key(F.col("brand")))
    usual = F.min_by("brand", F.struct(-F.col("n"), "brand")).over(same_name)
    return names.withColumn("usual_brand", usual).where("brand != usual_brand").select("brand", "usual_brand")


def clean_sales_history(online: DataFrame, offline: DataFrame, target_dir: str) -> None:
    """Write both feeds with repaired week labels and one spelling per brand.

    Labels such as `` 2027w9`` become ``27W09``.  Brand names that differ only
    in width, A-Z case or outer spaces take the spelling with the most rows in
    both feeds together, the first in code-point order among equals.  Other
    columns and repeated rows stay as they are.

    Three tables are written under ``target_dir``, which must not hold them
    yet: ``online_weekly`` and ``offline_weekly``, in the feeds' own layout, and
    ``set_aside`` with the rows whose week cannot be repaired, unchanged, and
    their ``source``.
    """
    rows = full_rows(online, ONLINE).unionByName(full_rows(offline, OFFLINE))
    respelled = stored(_respelled_brands(rows), "respelled-brands")
    for source, feed in ((ONLINE, online), (OFFLINE, offline)):
        clean = (feed.withColumn("week", repaired_week("week")).where(F.col("week").isNotNull())
                 .join(respelled, "brand", "left").withColumn("brand", F.coalesce("usual_brand", "brand")))
        clean.select(*feed.columns).write.parquet(f"{target_dir}/{source}_weekly")
    rows.where(repaired_week("week").isNull()).write.parquet(f"{target_dir}/set_aside")
