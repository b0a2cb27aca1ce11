"""Intermediate tables kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfshare.session import fresh_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps read the files, so neither a lost executor nor a second use
    runs the work behind ``df`` again.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
