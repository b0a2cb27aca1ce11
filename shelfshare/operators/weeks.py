"""Resolving the reporting week and pairing it with its prior-year week.

The reporting week ``W`` is the readable online label with the greatest
numeric (year, week).  It is found from the *distinct* labels: a hash
aggregate on the dictionary-encoded ``week`` column collapses every task's
rows to a few hundred labels before anything is parsed, so the parse and the
ordering run over labels, not over fact rows.  When several labels read as
the same greatest pair, the canonical one wins, then the smallest text, so
the choice is deterministic.

:class:`Periods` names the weeks a report runs for: one ``(report_week,
prior_week)`` row for the weekly refresh, or one per readable label for
history and restatement jobs.  Every report joins its aggregates to this
frame, so the same plan serves one week or all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfshare.functions.weeks import (
    is_canonical,
    is_readable,
    prior_year_label,
    prior_year_week,
    week_number,
    week_year,
)


class NoReportingWeekError(ValueError):
    """The online table holds no readable week label."""


def readable_labels(sales: DataFrame) -> DataFrame:
    """Distinct readable week labels of ``sales`` with their numeric (year, week)."""
    labels = sales.select("week").where(F.col("week").isNotNull()).distinct()
    return (
        labels.select("week", week_year("week").alias("year"), week_number("week").alias("week_no"))
        .where(F.col("year").isNotNull() & F.col("week_no").isNotNull())
    )


def latest_week(online: DataFrame) -> DataFrame:
    """One row, column ``week``: the greatest readable label; empty when there is none."""
    order_key = F.struct(
        (-F.col("year")).alias("y"),
        (-F.col("week_no")).alias("w"),
        (~is_canonical("week")).alias("odd"),
        F.col("week").alias("label"),
    )
    best = readable_labels(online).agg(F.min_by("week", order_key).alias("week"))
    return best.where(F.col("week").isNotNull())


def latest_week_or_fail(online: DataFrame) -> DataFrame:
    """:func:`latest_week` as a lazy frame that fails at run time when no label is readable."""
    order_key = F.struct(
        (-F.col("year")).alias("y"),
        (-F.col("week_no")).alias("w"),
        (~is_canonical("week")).alias("odd"),
        F.col("week").alias("label"),
    )
    best = readable_labels(online).agg(F.min_by("week", order_key).alias("week"))
    return best.select(
        F.when(F.col("week").isNull(),
               F.raise_error(F.lit("no readable week label in the online sales table")))
        .otherwise(F.col("week")).alias("week")
    )


def resolve_reporting_week(online: DataFrame) -> str:
    """Fetch ``W`` to the driver once per run (a one-row result)."""
    row = latest_week(online).first()
    if row is None:
        raise NoReportingWeekError("no readable week label in the online sales table")
    return row["week"]


def with_prior_year_week(sales: DataFrame) -> DataFrame:
    """Every row unchanged, plus ``prior_week``, the same week one year earlier."""
    return sales.withColumn("prior_week", prior_year_week("week"))


def reporting_week_sales(online: DataFrame, week: str) -> DataFrame:
    """All rows whose label is exactly ``week``; the literal reaches the Parquet scan."""
    return online.where(F.col("week") == F.lit(week))


_PERIOD_SCHEMA = T.StructType(
    [
        T.StructField("report_week", T.StringType(), False),
        T.StructField("prior_week", T.StringType(), True),
    ]
)

CURRENT = "current"
PRIOR = "prior"


@dataclass(frozen=True)
class Periods:
    """Reporting weeks and their comparison weeks.

    ``frame`` has columns ``report_week, prior_week``.  ``labels`` lists every
    label the reports need when it is known on the driver; reports then filter
    the scan with it so Parquet statistics can skip row groups.
    """

    frame: DataFrame
    labels: tuple[str, ...] | None
    current_labels: tuple[str, ...] | None
    bounded: bool

    @staticmethod
    def single(spark: SparkSession, week: str) -> "Periods":
        prior = prior_year_label(week)
        frame = spark.createDataFrame([(week, prior)], _PERIOD_SCHEMA)
        return Periods(frame, (week, prior), (week,), True)

    @staticmethod
    def of_weeks(spark: SparkSession, weeks: list[str]) -> "Periods":
        """Periods for a driver-side list of labels (bounded by the caller)."""
        pairs = [(w, prior_year_label(w)) for w in dict.fromkeys(weeks)]
        frame = spark.createDataFrame(pairs, _PERIOD_SCHEMA)
        labels = tuple(dict.fromkeys([w for p in pairs for w in p]))
        return Periods(frame, labels, tuple(p[0] for p in pairs), len(pairs) <= 1000)

    @staticmethod
    def every_readable_week(online: DataFrame) -> "Periods":
        """One period per distinct readable online label, derived by Spark."""
        frame = readable_labels(online).select(
            F.col("week").alias("report_week"), prior_year_week("week", trim=True).alias("prior_week")
        )
        return Periods(frame, None, None, False)

    @staticmethod
    def from_frame(frame: DataFrame) -> "Periods":
        return Periods(frame.select("report_week", "prior_week"), None, None, False)

    def priors(self) -> "Periods":
        """The prior-year weeks as reporting weeks of their own (no further comparison)."""
        frame = (self.frame.where(F.col("prior_week").isNotNull())
                 .select(F.col("prior_week").alias("report_week"),
                         F.lit(None).cast("string").alias("prior_week")).distinct())
        labels = None
        if self.labels is not None and self.current_labels is not None:
            labels = tuple(dict.fromkeys(prior_year_label(x) for x in self.current_labels))
        return Periods(frame, labels, labels, self.bounded)

    def _small(self, df: DataFrame) -> DataFrame:
        # A driver-built frame has a known size; a derived one is left to adaptive execution.
        return F.broadcast(df) if self.bounded else df

    def roles(self) -> DataFrame:
        """``report_week, label, role``: each period's current and prior label."""
        cur = self.frame.select("report_week", F.col("report_week").alias("label"),
                                F.lit(CURRENT).alias("role"))
        pri = self.frame.where(F.col("prior_week").isNotNull()).select(
            "report_week", F.col("prior_week").alias("label"), F.lit(PRIOR).alias("role"))
        return self._small(cur.unionByName(pri))

    def current(self) -> DataFrame:
        """``report_week, label`` for the current week only."""
        return self._small(self.frame.select("report_week", F.col("report_week").alias("label")))

    def filter_labels(self, sales: DataFrame, current_only: bool = False) -> DataFrame:
        """Restrict ``sales`` to the needed labels by literal, when they are known."""
        wanted = self.current_labels if current_only else self.labels
        if wanted is None:
            return sales.where(is_readable("week")) if current_only else sales
        return sales.where(F.col("week").isin(list(wanted)))
