"""Ranks of rows by whole-number keys: a distributed radix sort from the lowest digit up.

Each pass is a stable counting sort on one digit.  The rows stand in numbered
places, cut into blocks.  Counting each digit in each block gives the place
where the block's rows with that digit begin: behind all rows with a smaller
digit and those with the same digit in earlier blocks.  A block is never larger
than ``BLOCK_ROWS``, whatever the keys, so no group of equal keys meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfshare.llm.tables import saved

BLOCK_ROWS = 1 << 20
DIGIT_BITS = 16


def _digits(key: str, low: int, high: int) -> list[Column]:
    """The digits of a bigint column with values from ``low`` to ``high``, the lowest first."""
    if high - low < 1 << 63:
        held = F.col(key) - F.lit(low)
    else:  # flipping the sign bit orders signed numbers as unsigned ones
        held = F.col(key).bitwiseXOR(F.lit(-(1 << 63)))
    bits = (high - low).bit_length()
    passes = -(-bits // DIGIT_BITS)
    width = -(-bits // passes) if passes else 0
    return [F.shiftrightunsigned(held, p * width).bitwiseAND(F.lit((1 << width) - 1)).cast("int") for p in range(passes)]


def radix_ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``rank``, from 1, in ascending order of the bigint columns ``keys``, the first counting most.

    Keys must not be null.  Rows with equal keys get ranks next to each other
    in an order that depends on their columns only; every row has its own rank.
    """
    bounds = rows.agg(F.count(F.lit(1)).alias("rows"), *[
        f(k).alias(f"{name} {k}") for k in keys for name, f in (("low", F.min), ("high", F.max))]).first()
    if not bounds["rows"]:
        return rows.withColumn("rank", F.lit(None).cast("bigint"))
    blocks = -(-bounds["rows"] // BLOCK_ROWS)
    start = F.xxhash64(*rows.columns)
    placed = rows.withColumns({"_place": start, "_block": F.pmod(start, F.lit(blocks))})
    digits = [d for k in reversed(keys) for d in _digits(k, bounds[f"low {k}"], bounds[f"high {k}"])]
    for digit in digits or [F.lit(0)]:
        placed = placed.withColumn("_digit", digit)
        counts = placed.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("_rows"))
        # At most 2 ** DIGIT_BITS rows: one for each digit.
        smaller = counts.groupBy("_digit").agg(F.sum("_rows").alias("_rows")).select(
            "_digit", (F.sum("_rows").over(Window.orderBy("_digit")) - F.col("_rows")).alias("_smaller"))
        earlier = F.sum("_rows").over(Window.partitionBy("_digit").orderBy("_block")) - F.col("_rows")
        begins = counts.withColumn("_earlier", earlier).join(smaller, "_digit").select(
            "_digit", "_block", (F.col("_smaller") + F.col("_earlier")).alias("_begin"))
        within = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_place"))
        placed = placed.withColumn("_within", within).join(begins, ["_digit", "_block"]).select(
            *rows.columns, (F.col("_begin") + F.col("_within") - 1).alias("_place"))
        placed = saved(placed.withColumn("_block", F.floor(F.col("_place") / BLOCK_ROWS)), "places")
    return placed.select(*rows.columns, (F.col("_place") + 1).alias("rank"))
