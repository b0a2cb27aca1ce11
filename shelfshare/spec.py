"""Report configuration: which categories, brands and platforms a report covers.

The configuration table holds one row per reported category and does not
grow with the sales data.  It is read once on the driver and turned back into
DataFrames that the reports join: by broadcast while they are small, and by an
ordinary join beyond that.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfshare.sources.feeds import conform
from shelfshare.sources.schemas import REPORT_SPECS_SCHEMA

# Rows up to which a configuration table is sent to every task: a few MB at most.
BROADCAST_ROWS = 10_000


@dataclass(frozen=True)
class ReportSpec:
    """One reported category with its tracked brands and singly reported platforms."""

    category: str
    brands: tuple[str, ...]
    platforms: tuple[str, ...] = ()
    top_n: int = 10
    write_time: int | None = None

    def __post_init__(self) -> None:
        if self.category is None:
            raise ValueError("a report spec needs a category")
        if self.top_n is None or self.top_n < 1:
            raise ValueError(f"top_n must be positive for category {self.category!r}")
        object.__setattr__(self, "brands", tuple(self.brands))
        object.__setattr__(self, "platforms", tuple(self.platforms))


def check_specs(specs: list[ReportSpec] | tuple[ReportSpec, ...]) -> tuple[ReportSpec, ...]:
    specs = tuple(specs)
    if not specs:
        raise ValueError("no report specs given")
    seen = set()
    for s in specs:
        if s.category in seen:
            raise ValueError(f"category {s.category!r} is specified twice")
        seen.add(s.category)
    return specs


def specs_from_frame(df: DataFrame) -> tuple[ReportSpec, ...]:
    """Collect a configuration table into specs."""
    typed = conform(df, REPORT_SPECS_SCHEMA, ("category", "brands", "platforms", "top_n"), "report_specs")
    rows = typed.collect()
    return check_specs(
        [
            ReportSpec(
                category=r["category"],
                brands=tuple(r["brands"] or ()),
                platforms=tuple(r["platforms"] or ()),
                top_n=int(r["top_n"]),
                write_time=None if r["write_time"] is None else int(r["write_time"]),
            )
            for r in rows
        ]
    )


def read_specs(spark: SparkSession, path: str) -> tuple[ReportSpec, ...]:
    return specs_from_frame(spark.read.parquet(path))


def categories(specs) -> list[str]:
    return [s.category for s in specs]


def max_top_n(specs) -> int:
    return max(s.top_n for s in specs)


_SPEC_FRAME_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType(), False),
        T.StructField("platforms", T.ArrayType(T.StringType(), False), False),
        T.StructField("top_n", T.IntegerType(), False),
        T.StructField("write_time", T.LongType(), True),
    ]
)


def _joinable(df: DataFrame, rows: list[tuple]) -> DataFrame:
    """``df``, made of ``rows``, marked for broadcast if it and its lists of platforms are small."""
    size = sum(1 + sum(len(x) for x in row if isinstance(x, list)) for row in rows)
    return F.broadcast(df) if size <= BROADCAST_ROWS else df


def spec_frame(spark: SparkSession, specs) -> DataFrame:
    """One row per spec: category, platforms, top_n, write_time."""
    rows = [(s.category, list(s.platforms), int(s.top_n), s.write_time) for s in check_specs(specs)]
    return _joinable(spark.createDataFrame(rows, _SPEC_FRAME_SCHEMA), rows)


_BRAND_FRAME_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType(), False),
        T.StructField("brand", T.StringType(), False),
        T.StructField("platforms", T.ArrayType(T.StringType(), False), False),
        T.StructField("top_n", T.IntegerType(), False),
    ]
)


def tracked_brands(spark: SparkSession, specs) -> DataFrame:
    """One row per spec category and tracked brand."""
    rows = []
    for s in check_specs(specs):
        for b in dict.fromkeys(s.brands):
            rows.append((s.category, b, list(s.platforms), int(s.top_n)))
    return _joinable(spark.createDataFrame(rows, _BRAND_FRAME_SCHEMA), rows)
