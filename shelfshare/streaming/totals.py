"""Streaming versions of the market totals and the online share, and a watch for new models.

The feeds land as Parquet files, one or more per delivery, and are read with
Spark's file stream source, which records in its checkpoint which files each
micro-batch consumed.  A restart therefore resumes after the last committed
batch without reading a file twice or skipping one.

The aggregations keep state per (source, category, week), (category, week,
brand) or (category, brand, model).  There is deliberately no watermark:
deliveries for a week can arrive months late, and every week must stay open.
The state is bounded by the label, category, brand and model vocabularies, not
by the number of rows.

Each micro-batch writes the groups that it changed to a new folder, together
with its number.  The current result is the newest version of every group; a
batch that is replayed after a stop writes the same versions again.  A
versioned list names the folders that count.  Older folders are merged into one
while the stream goes on, and readers see the same result before, during and
after a merge.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfshare.operators import shares as share_ops
from shelfshare.operators.weeks import Periods, resolve_reporting_week
from shelfshare.sources.feeds import OFFLINE, ONLINE
from shelfshare.sources.schemas import OFFLINE_SCHEMA, ONLINE_SCHEMA
from shelfshare.sources.versions import TableVersions
from shelfshare.spec import categories, tracked_brands

TOTAL_KEYS = ("source", "category", "week")
SHARE_KEYS = ("category", "week", "brand")
MODEL_KEYS = ("category", "brand", "model")
# Result folders that may pile up before they are merged.
MERGE_AFTER = 20


def _file_stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def _newest(versions: DataFrame, keys) -> DataFrame:
    """The newest version of every group, with the number of its ``batch``."""
    values = [c for c in versions.columns if c not in keys]
    newest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def merge_results(spark: SparkSession, output_dir: str, keys) -> None:
    """Replace all result folders written so far by one that holds the newest version of every group.

    Safe while the stream runs: folders added meanwhile stay.
    """
    table = TableVersions(spark, output_dir)
    _, old = table.latest()
    if len(old) < 2:
        return
    merged = f"{old[-1].split('/')[0]}/{uuid.uuid4().hex}"
    _newest(spark.read.parquet(*[f"{output_dir}/{folder}" for folder in old]), keys).write.parquet(f"{output_dir}/{merged}")
    table.change(lambda folders: [merged, *(f for f in folders if f not in old)])


def _versioned_sink(output_dir: str, keys, merge_after: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{batch_id}/{uuid.uuid4().hex}"
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.parquet(f"{output_dir}/{folder}")
        table = TableVersions(spark, output_dir)
        table.change(lambda folders: [*folders, folder])
        if len(table.latest()[1]) > merge_after:
            merge_results(spark, output_dir, keys)
    return write


def _start(agg: DataFrame, keys, output_dir: str, checkpoint_dir: str, name: str, merge_after: int) -> StreamingQuery:
    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(_versioned_sink(output_dir, keys, merge_after))
        .option("checkpointLocation", checkpoint_dir)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )


def start_weekly_totals_stream(spark: SparkSession, online_dir: str, offline_dir: str, output_dir: str,
                               checkpoint_dir: str, max_files_per_trigger: int | None = None,
                               merge_after: int = MERGE_AFTER) -> StreamingQuery:
    """Start (or resume) the market-totals stream over everything landed so far.

    Rows, units and revenue per source, category and exact week label.
    """
    online = _file_stream(spark, online_dir, ONLINE_SCHEMA, max_files_per_trigger).select(
        F.lit(ONLINE).alias("source"), "category", "week", "volume", "amount")
    offline = _file_stream(spark, offline_dir, OFFLINE_SCHEMA, max_files_per_trigger).select(
        F.lit(OFFLINE).alias("source"), "category", "week", "volume", "amount")
    agg = online.unionByName(offline).groupBy(*TOTAL_KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("volume").alias("units"), F.sum("amount").alias("revenue"))
    return _start(agg, TOTAL_KEYS, output_dir, checkpoint_dir, "weekly_totals", merge_after)


def start_online_units_stream(spark: SparkSession, online_dir: str, output_dir: str, checkpoint_dir: str,
                              max_files_per_trigger: int | None = None,
                              merge_after: int = MERGE_AFTER) -> StreamingQuery:
    """Start (or resume) the stream of online units per category, week and brand."""
    online = _file_stream(spark, online_dir, ONLINE_SCHEMA, max_files_per_trigger)
    agg = online.groupBy(*SHARE_KEYS).agg(F.sum("volume").alias("volume"))
    return _start(agg, SHARE_KEYS, output_dir, checkpoint_dir, "online_units", merge_after)


def start_model_launches_stream(spark: SparkSession, online_dir: str, offline_dir: str, specs, output_dir: str,
                                checkpoint_dir: str, max_files_per_trigger: int | None = None,
                                merge_after: int = MERGE_AFTER) -> StreamingQuery:
    """Start (or resume) the stream of first sales per category, brand and model, for every brand of the spec categories."""
    def sold(path: str, schema, source: str) -> DataFrame:
        rows = _file_stream(spark, path, schema, max_files_per_trigger)
        rows = rows.where((F.col("volume") > 0) & F.col("brand").isNotNull() & F.col("model").isNotNull()
                          & F.col("category").isin(categories(specs)))
        return rows.select(*MODEL_KEYS, *[(F.col("loaded_at") if s == source else F.lit(None).cast("timestamp")).alias(name)
                                          for s, name in ((ONLINE, "online_since"), (OFFLINE, "store_since"))])

    sales = sold(online_dir, ONLINE_SCHEMA, ONLINE).unionByName(sold(offline_dir, OFFLINE_SCHEMA, OFFLINE))
    agg = sales.groupBy(*MODEL_KEYS).agg(F.min("online_since").alias("online_since"), F.min("store_since").alias("store_since"))
    return _start(agg, MODEL_KEYS, output_dir, checkpoint_dir, "model_launches", merge_after)


def latest_versions(spark: SparkSession, output_dir: str, keys, schema: str) -> DataFrame:
    """The current result of a stream: the newest version of every group, as columns of ``schema``."""
    folders = TableVersions(spark, output_dir).latest()[1]
    if not folders:
        return spark.createDataFrame([], schema)
    versions = spark.read.schema(f"{schema}, batch bigint").parquet(*[f"{output_dir}/{folder}" for folder in folders])
    return _newest(versions, keys).drop("batch")


def weekly_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current totals kept by :func:`start_weekly_totals_stream`."""
    return latest_versions(spark, output_dir, TOTAL_KEYS,
                           "source string, category string, week string, rows bigint, "
                           "units bigint, revenue decimal(28,2)")


def online_units(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current online units per category, week and brand kept by :func:`start_online_units_stream`."""
    return latest_versions(spark, output_dir, SHARE_KEYS,
                           "category string, week string, brand string, volume bigint")


def model_launches(spark: SparkSession, output_dir: str, specs) -> DataFrame:
    """Since when each model has sold online and in stores, kept by :func:`start_model_launches_stream`.

    ``tracked`` tells whether the category's spec tracks the brand.
    """
    tracked = tracked_brands(spark, specs).select("category", "brand", F.lit(True).alias("tracked"))
    launches = latest_versions(spark, output_dir, MODEL_KEYS, "category string, brand string, model string, "
                               "online_since timestamp, store_since timestamp")
    return launches.join(tracked, ["category", "brand"], "left").select(
        *MODEL_KEYS, F.coalesce("tracked", F.lit(False)).alias("tracked"), "online_since", "store_since")


def online_share_from_units(spark: SparkSession, units: DataFrame, specs) -> DataFrame:
    """The online share report computed from streamed unit totals instead of raw rows.

    Sums of sums equal the sums over rows, and a group exists exactly when
    rows exist, so the result equals the batch report on the same data.
    """
    week = resolve_reporting_week(units)
    return share_ops.online_share(spark, units, specs, Periods.single(spark, week))
