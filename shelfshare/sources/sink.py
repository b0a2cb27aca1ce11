"""Reporting-table sinks for mart rows.

Two targets share one small interface (``append``, ``read`` and, where the
store supports it, ``replace``):

* :class:`JdbcReportingTable` appends over JDBC to a relational table.  The
  caller supplies the URL, table and connection properties; nothing is
  embedded.  Errors propagate.  Appends are not idempotent: running the same
  publish twice stores every row twice.  A JDBC append is one transaction per
  writer partition, so by default the (small) mart is written by a single
  partition.
* :class:`ParquetReportingTable` keeps the mart as Parquet files.  Every write
  goes to a new folder, and one atomic step then makes it part of the table
  (see :mod:`shelfshare.sources.versions`).  ``replace`` swaps the stored rows
  of every ``(date, category, line)`` present in the new rows, over any number
  of weeks, in that same single step.  A rerun therefore leaves one copy, and a
  run that stops at any point leaves either the earlier rows or the new ones.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshare.sources.schemas import MART_COLUMNS, MART_SCHEMA
from shelfshare.sources.versions import TableVersions

# Folder layout of the file-based reporting table.
PARTITION_KEY = "date"
# A replace swaps every stored row that shares these values with a new row.
REPLACE_KEY = ("date", "category", "line")


def _mart_rows(df: DataFrame) -> DataFrame:
    missing = [c for c in MART_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"mart rows lack column(s): {', '.join(missing)}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in MART_SCHEMA.fields])


class JdbcReportingTable:
    """Append-only reporting table reached over JDBC."""

    def __init__(self, url: str, table: str, properties: dict[str, str] | None = None,
                 num_partitions: int = 1, batch_size: int = 1000) -> None:
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.num_partitions = num_partitions
        self.batch_size = batch_size

    def append(self, rows: DataFrame) -> None:
        (
            _mart_rows(rows)
            .coalesce(self.num_partitions)
            .write.mode("append")
            .option("batchsize", str(self.batch_size))
            .option("numPartitions", str(self.num_partitions))
            .jdbc(self.url, self.table, properties=self.properties)
        )

    def replace(self, rows: DataFrame) -> None:
        raise NotImplementedError(
            "a JDBC target can only be appended to; deleting a week's rows needs a statement "
            "the DataFrame writer cannot issue. Publish replacements to a ParquetReportingTable."
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return _mart_rows(spark.read.jdbc(self.url, self.table, properties=self.properties))


class ConcurrentChangeError(RuntimeError):
    """Another writer changed the weeks that a replace was working on."""


class ParquetReportingTable:
    """Reporting table stored as Parquet, with one folder per write and reported week.

    Few folders per week (not one per category and line) keep a history
    backfill at a few hundred files instead of thousands of tiny ones.
    """

    def __init__(self, path: str) -> None:
        self.path = path.rstrip("/")

    def _written(self, rows: DataFrame, versions: TableVersions) -> list[str]:
        """Write ``rows`` to folders that no version names yet; return the folders."""
        folder = f"write={uuid.uuid4().hex}"
        # Clustering by week gives each week folder one file per write.
        rows.repartition(PARTITION_KEY).write.partitionBy(PARTITION_KEY).parquet(f"{self.path}/{folder}")
        return [f"{folder}/{week}" for week in versions.subfolders(f"{self.path}/{folder}")]

    def append(self, rows: DataFrame) -> None:
        versions = TableVersions(rows.sparkSession, self.path)
        added = self._written(_mart_rows(rows), versions)
        versions.change(lambda folders: folders + added)

    def replace(self, rows: DataFrame) -> None:
        """Swap the stored rows of every (date, category, line) present in ``rows``, all in one step."""
        new = _mart_rows(rows)
        spark = new.sparkSession
        versions = TableVersions(spark, self.path)
        _, before = versions.latest()
        keys = new.select(*[F.col(c).alias(f"new_{c}") for c in REPLACE_KEY]).distinct()

        def same(*columns: str) -> Column:  # NULL equals NULL
            return reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in columns])

        stored = self._rows(spark, before)
        kept = stored.join(keys, same(PARTITION_KEY), "left_semi").join(keys, same(*REPLACE_KEY), "left_anti")
        added = self._written(new.unionByName(kept), versions)

        def swapped(folders: list[str]) -> list[str]:
            weeks = {folder.split("/")[1] for folder in added}
            others = [folder for folder in folders if folder.split("/")[1] not in weeks]
            if {*folders} - {*others} != {folder for folder in before if folder.split("/")[1] in weeks}:
                raise ConcurrentChangeError(f"{self.path}: another writer changed weeks that this run replaces")
            return others + added

        versions.change(swapped)

    def _rows(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], MART_SCHEMA)
        reader = spark.read.schema(MART_SCHEMA).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders]).select(*MART_COLUMNS)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table's rows as of now; later writes do not change them."""
        return self._rows(spark, TableVersions(spark, self.path).latest()[1])
