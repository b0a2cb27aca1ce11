"""Declared schemas of the sales feeds, the manifest and the reporting table."""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT_TYPE = T.DecimalType(18, 2)

ONLINE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("week", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("ec", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("volume", T.LongType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

OFFLINE_SCHEMA = T.StructType([f for f in ONLINE_SCHEMA.fields if f.name != "ec"])

# Columns a report cannot run without; the rest are filled with NULL when absent.
ONLINE_REQUIRED = ("week", "category", "brand", "model", "ec", "volume", "amount")
OFFLINE_REQUIRED = ("week", "category", "brand", "model", "volume", "amount")

# Both feeds stacked, tagged by source.
SALES_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("week", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("ec", T.StringType()),
        T.StructField("volume", T.LongType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

LOAD_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("week", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

REPORT_SPECS_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("brands", T.ArrayType(T.StringType())),
        T.StructField("platforms", T.ArrayType(T.StringType())),
        T.StructField("top_n", T.IntegerType()),
        T.StructField("write_time", T.LongType()),
    ]
)

# The reporting table ("mart"): names, order and types are an external contract.
MART_SCHEMA = T.StructType(
    [
        T.StructField("zzid", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("dateType", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("channelType", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("ranking", T.LongType()),
        T.StructField("modelRanking", T.LongType()),
        T.StructField("modelPrice", T.DoubleType()),
        T.StructField("marketshare", T.DoubleType()),
        T.StructField("marketshareMom", T.DoubleType()),
        T.StructField("writeTime", T.StringType()),
        T.StructField("sales", T.LongType()),
    ]
)

MART_COLUMNS = tuple(f.name for f in MART_SCHEMA.fields)
