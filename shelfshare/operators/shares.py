"""Unit-share reports: per tracked brand and sales channel, with year-on-year change.

Channels of a tracked brand ``b`` in category ``c`` (units are volume sums):

* each named platform ``p``: b's units on ``p`` / all units on ``p``;
* ``up_other``: b's units on non-NULL platforms outside the named ones (the
  empty platform counts as other) / all online units, NULL platform included;
* ``up``: b's online units / all online units;
* ``off``: b's store units / all store units;
* ``all``: b's units over the sources where b has rows that week / the sum of
  those sources' totals.  ``combined_total="market"`` always divides by both
  sources' totals instead.

A brand gets a row for a channel only when it has rows for that channel in
both the reporting week and its prior-year week; ``share_yoy`` is the
difference of the two shares, never a growth rate.  Zero or NULL
denominators give NULL.  Totals count every brand, untracked and NULL ones
included, so the brand filter is applied only after the totals exist.

Plan.  The fact rows are aggregated exactly once, by ``(source, category,
week, ec, brand)``, with map-side partial aggregation, so a brand or category
holding a large part of the rows never reaches a shuffle as more than one row
per task.  Everything after that works on this small cube: the totals are
window sums over one ``(category, week)`` partitioning, the periods and the
tracked brands are broadcast joins, and one final aggregation folds the
sources and the two weeks into report rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfshare.operators.weeks import CURRENT, PRIOR, Periods
from shelfshare.sources.feeds import OFFLINE, ONLINE
from shelfshare.spec import categories, tracked_brands

UP_OTHER = "up_other"
UP = "up"
OFF = "off"
ALL = "all"
PLATFORMS = "platforms"
CHANNEL_ORDER = (PLATFORMS, UP_OTHER, UP, OFF, ALL)

REPORT_COLUMNS = ("category", "brand", "channel", "share", "share_yoy")


def unit_cube(online: DataFrame | None, offline: DataFrame | None, periods: Periods,
              category_names: list[str] | None) -> DataFrame:
    """Units by ``(source, category, week, ec, brand)`` over the labels the periods need."""
    parts = []
    for feed, source in ((online, ONLINE), (offline, OFFLINE)):
        if feed is None:
            continue
        df = periods.filter_labels(feed)
        if category_names is not None:
            df = df.where(F.col("category").isin(category_names))
        ec = F.col("ec") if "ec" in feed.columns else F.lit(None).cast("string")
        parts.append(df.select(F.lit(source).alias("source"), "category", "week",
                               ec.alias("ec"), "brand", "volume"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("source", "category", "week", "ec", "brand").agg(
        F.sum("volume").alias("units"))


def _with_totals(cube: DataFrame) -> DataFrame:
    """Attach market, source and platform totals as window sums over the cube.

    All three windows are clustered by (category, week) first, so one shuffle
    serves them all.
    """
    by_week = Window.partitionBy("category", "week")
    by_source = Window.partitionBy("category", "week", "source")
    by_platform = Window.partitionBy("category", "week", "source", "ec")
    return (
        cube.withColumn("market_total", F.sum("units").over(by_week))
        .withColumn("source_total", F.sum("units").over(by_source))
        .withColumn("platform_total", F.sum("units").over(by_platform))
    )


def _entry(channel: Column | str, units: str, den: str) -> Column:
    ch = F.lit(channel) if isinstance(channel, str) else channel
    return F.struct(ch.alias("channel"), F.col(units).alias("num"), F.col(den).alias("den"))


def _channel_entries(channels: tuple[str, ...]) -> Column:
    online = F.col("source") == F.lit(ONLINE)
    offline = F.col("source") == F.lit(OFFLINE)
    named = F.coalesce(F.array_contains("platforms", F.col("ec")), F.lit(False))
    items = []
    if PLATFORMS in channels:
        items.append(F.when(online & named, _entry(F.col("ec"), "units", "platform_total")))
    if UP_OTHER in channels:
        items.append(F.when(online & F.col("ec").isNotNull() & ~named,
                            _entry(UP_OTHER, "units", "source_total")))
    if UP in channels:
        items.append(F.when(online, _entry(UP, "units", "source_total")))
    if OFF in channels:
        items.append(F.when(offline, _entry(OFF, "units", "source_total")))
    if ALL in channels:
        items.append(_entry(ALL, "units", "source_total"))
    return F.filter(F.array(*items), lambda e: e.isNotNull())


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _pooled(a: Column, b: Column) -> Column:
    """a + b with NULL meaning "absent": NULL only when both are."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def fold_periods(entries: DataFrame, keys: list[str], other_prior_total: str = "prior",
                 combined_total: str = "present") -> DataFrame:
    """Fold (role, source) rows into one row per report key with share and share_yoy.

    ``entries`` has ``keys`` plus ``role, source, num, den, market_total``.
    A key is kept only when it has rows in both roles (an inner pairing of
    the two weeks, done as one aggregation instead of a join).
    """
    cur = F.col("role") == F.lit(CURRENT)
    pri = F.col("role") == F.lit(PRIOR)
    on = F.col("source") == F.lit(ONLINE)
    off = F.col("source") == F.lit(OFFLINE)
    folded = entries.groupBy(*keys).agg(
        F.count_if(cur).alias("n_cur"),
        F.count_if(pri).alias("n_pri"),
        F.sum(F.when(cur, F.col("num"))).alias("num_cur"),
        F.sum(F.when(pri, F.col("num"))).alias("num_pri"),
        F.max(F.when(cur & on, F.col("den"))).alias("den_cur_on"),
        F.max(F.when(cur & off, F.col("den"))).alias("den_cur_off"),
        F.max(F.when(pri & on, F.col("den"))).alias("den_pri_on"),
        F.max(F.when(pri & off, F.col("den"))).alias("den_pri_off"),
        F.max(F.when(cur, F.col("market_total"))).alias("mkt_cur"),
        F.max(F.when(pri, F.col("market_total"))).alias("mkt_pri"),
    ).where((F.col("n_cur") > 0) & (F.col("n_pri") > 0))

    den_cur = _pooled(F.col("den_cur_on"), F.col("den_cur_off"))
    den_pri = _pooled(F.col("den_pri_on"), F.col("den_pri_off"))
    if "channel" in keys:
        if combined_total == "market":
            den_cur = F.when(F.col("channel") == ALL, F.col("mkt_cur")).otherwise(den_cur)
            den_pri = F.when(F.col("channel") == ALL, F.col("mkt_pri")).otherwise(den_pri)
        if other_prior_total == "current":
            den_pri = F.when(F.col("channel") == UP_OTHER, den_cur).otherwise(den_pri)
    share = _ratio(F.col("num_cur"), den_cur)
    return folded.select(*keys, share.alias("share"),
                         (share - _ratio(F.col("num_pri"), den_pri)).alias("share_yoy"))


def _check_switches(other_prior_total: str, combined_total: str) -> None:
    if other_prior_total not in ("prior", "current"):
        raise ValueError("other_prior_total must be 'prior' or 'current'")
    if combined_total not in ("present", "market"):
        raise ValueError("combined_total must be 'present' or 'market'")


def channel_shares(spark: SparkSession, online: DataFrame | None, offline: DataFrame | None,
                   specs, periods: Periods, channels: tuple[str, ...] = CHANNEL_ORDER,
                   other_prior_total: str = "prior", combined_total: str = "present") -> DataFrame:
    """Shares of every tracked brand for the requested channels and every period.

    Returns ``report_week, category, brand, channel, share, share_yoy``.
    """
    _check_switches(other_prior_total, combined_total)
    needs_online = any(c in channels for c in (PLATFORMS, UP_OTHER, UP, ALL))
    needs_offline = any(c in channels for c in (OFF, ALL))
    if needs_online and online is None:
        raise ValueError(f"channels {channels} need the online feed")
    if needs_offline and offline is None:
        raise ValueError(f"channels {channels} need the store feed")
    cube = unit_cube(online if needs_online else None, offline if needs_offline else None,
                     periods, categories(specs))
    with_totals = _with_totals(cube)
    brands = tracked_brands(spark, specs)
    rows = (
        with_totals.join(periods.roles(), F.col("week") == F.col("label"))
        .join(brands, ["category", "brand"])
    )
    entries = rows.select(
        "report_week", "role", "category", "brand", "source", "market_total",
        F.inline(_channel_entries(tuple(channels))),
    )
    return fold_periods(entries, ["report_week", "category", "brand", "channel"],
                        other_prior_total, combined_total)


def _single(report: DataFrame) -> DataFrame:
    return report.select(*REPORT_COLUMNS)


def platform_share(spark, online, specs, periods) -> DataFrame:
    """Share of each tracked brand on each named platform."""
    return _single(channel_shares(spark, online, None, specs, periods, (PLATFORMS,)))


def other_platform_share(spark, online, specs, periods, other_prior_total: str = "prior") -> DataFrame:
    """Share of each tracked brand on the platforms not named, of the whole online market."""
    return _single(channel_shares(spark, online, None, specs, periods, (UP_OTHER,),
                                  other_prior_total=other_prior_total))


def online_share(spark, online, specs, periods) -> DataFrame:
    """Share of each tracked brand in all online units."""
    return _single(channel_shares(spark, online, None, specs, periods, (UP,)))


def offline_share(spark, offline, specs, periods) -> DataFrame:
    """Share of each tracked brand in all store units."""
    return _single(channel_shares(spark, None, offline, specs, periods, (OFF,)))


def combined_share(spark, online, offline, specs, periods, combined_total: str = "present") -> DataFrame:
    """Pooled online plus store share of each tracked brand."""
    return _single(channel_shares(spark, online, offline, specs, periods, (ALL,),
                                  combined_total=combined_total))


def channel_report(spark, online, offline, specs, periods, other_prior_total: str = "prior",
                   combined_total: str = "present") -> DataFrame:
    """Every channel of every tracked brand, built in one pass over each feed."""
    return channel_shares(spark, online, offline, specs, periods, CHANNEL_ORDER,
                          other_prior_total, combined_total)


def yoy_change(online: DataFrame, periods: Periods) -> DataFrame:
    """Online unit share of every non-NULL brand of every non-NULL category, with its YoY change.

    No spec is involved: the denominators are whole categories, NULL brands
    included.  Returns ``report_week, category, brand, share, share_yoy``.
    """
    cube = unit_cube(online, None, periods, None)
    with_totals = cube.withColumn(
        "source_total", F.sum("units").over(Window.partitionBy("category", "week")))
    entries = (
        with_totals.where(F.col("category").isNotNull() & F.col("brand").isNotNull())
        .join(periods.roles(), F.col("week") == F.col("label"))
        .select("report_week", "role", "category", "brand", "source",
                F.col("units").alias("num"), F.col("source_total").alias("den"),
                F.lit(None).cast("bigint").alias("market_total"))
    )
    return fold_periods(entries, ["report_week", "category", "brand"])
