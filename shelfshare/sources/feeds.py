"""Typed loading of the two weekly sales feeds, the manifest and week-label quarantine.

Both feeds are read by name, so extra columns are ignored and column order
does not matter.  A missing required column fails at once with its name;
columns a report can live without are filled with typed NULLs.  Values are
cast to the declared types with a lazy check that no digits are lost, so a
fractional ``volume`` raises instead of being truncated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfshare.functions.weeks import is_readable
from shelfshare.sources.schemas import (
    LOAD_BATCHES_SCHEMA,
    OFFLINE_REQUIRED,
    OFFLINE_SCHEMA,
    ONLINE_REQUIRED,
    ONLINE_SCHEMA,
    SALES_SCHEMA,
)

ONLINE = "online"
OFFLINE = "offline"


class MissingColumnError(ValueError):
    """A feed lacks a column the reports need."""


def _exact_cast(column: Column, name: str, source: T.DataType, target: T.DataType) -> Column:
    """Cast ``column`` to ``target``; raise at run time if a value does not survive the trip."""
    if source == target:
        return column
    cast = column.cast(target)
    if isinstance(target, (T.StringType, T.TimestampType)):
        return cast
    lossless = cast.cast(source) == column
    return F.when(column.isNull() | lossless, cast).otherwise(
        F.raise_error(F.concat(F.lit(f"column {name}: value cannot be stored as {target.simpleString()}: "),
                               column.cast("string")))
    )


def conform(df: DataFrame, schema: T.StructType, required: tuple[str, ...], table: str) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, typed, checking required ones."""
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnError(f"{table} lacks required column(s): {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(_exact_cast(F.col(field.name), field.name, present[field.name],
                                    field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def conform_online(df: DataFrame) -> DataFrame:
    return conform(df, ONLINE_SCHEMA, ONLINE_REQUIRED, "online_weekly")


def conform_offline(df: DataFrame) -> DataFrame:
    return conform(df, OFFLINE_SCHEMA, OFFLINE_REQUIRED, "offline_weekly")


def read_online(spark: SparkSession, path: str) -> DataFrame:
    """The online feed (one row per delivered record), typed."""
    return conform_online(spark.read.parquet(path))


def read_offline(spark: SparkSession, path: str) -> DataFrame:
    """The store feed, typed; it has no platform column."""
    return conform_offline(spark.read.parquet(path))


def online_table(spark: SparkSession, name: str) -> DataFrame:
    """The online feed from the catalog table or view ``name``, typed."""
    return conform_online(spark.table(name))


def offline_table(spark: SparkSession, name: str) -> DataFrame:
    """The store feed from the catalog table or view ``name``, typed."""
    return conform_offline(spark.table(name))


def read_load_batches(spark: SparkSession, path: str) -> DataFrame:
    """The delivery manifest, one row per registered file."""
    return conform(spark.read.parquet(path), LOAD_BATCHES_SCHEMA,
                   ("batch_id", "source", "week"), "load_batches")


def tag_source(feed: DataFrame, source: str) -> DataFrame:
    """A typed feed in the stacked layout, with ``source`` set and ``ec`` NULL offline."""
    cols = []
    for field in SALES_SCHEMA.fields:
        if field.name == "source":
            cols.append(F.lit(source).alias("source"))
        elif field.name in feed.columns:
            cols.append(F.col(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return feed.select(*cols)


def load_weekly_sources(online: DataFrame, offline: DataFrame) -> DataFrame:
    """Both typed feeds stacked into one table tagged by source; nothing filtered or trimmed."""
    return tag_source(online, ONLINE).unionByName(tag_source(offline, OFFLINE))


QUARANTINE_COLUMNS = ("source", "batch_id", "week", "category", "brand", "model",
                      "volume", "amount", "loaded_at")


def split_unreadable_weeks(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stacked sales into (reportable rows, quarantined rows with a reason).

    A row is quarantined when its week label is NULL (reason ``null``) or can
    never be read as a (year, week) pair (reason ``unreadable``).  Both sides
    are lazy filters over the same input, so each is a single scan.
    """
    readable = is_readable("week")
    passed = sales.where(readable)
    quarantined = sales.where(~readable).select(
        *QUARANTINE_COLUMNS,
        F.when(F.col("week").isNull(), F.lit("null")).otherwise(F.lit("unreadable")).alias("reason"),
    )
    return passed, quarantined


def quarantine_unreadable_weeks(sales: DataFrame, quarantine_path: str, readable_path: str) -> None:
    """Write the rows with unusable week labels to one table and all others, unchanged, to another."""
    passed, quarantined = split_unreadable_weeks(sales)
    quarantined.write.parquet(quarantine_path)
    passed.write.parquet(readable_path)
