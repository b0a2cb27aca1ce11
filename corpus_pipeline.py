"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and is written as
Parquet before the next one reads it, so a lost executor costs no more than
the stage that runs.  All stages but the last return documents with their
columns as they came.  Rows without a ``doc_id`` are never dropped as copies;
of several rows with one ``doc_id``, all stay if one of them does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshare.llm.decontamination import without_benchmark
from shelfshare.llm.exact_dedup import exact_duplicates
from shelfshare.llm.jobs import packed_training_documents, read_benchmark, read_documents
from shelfshare.llm.language_id import drop_unidentified, fit_language_model
from shelfshare.llm.near_duplicates import near_duplicates
from shelfshare.llm.tables import saved


def _without_copies(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` less those that ``groups`` (doc_id, kept) keeps no row of."""
    dropped = groups.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without text in a language that the labelled ones teach; without any label, those without letters."""
    return drop_unidentified(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the latest of the documents with the same text; repeated rows of one document become one."""
    named = _without_copies(docs.where("doc_id IS NOT NULL"), exact_duplicates(docs)).dropDuplicates(["doc_id", "text"])
    return named.unionByName(docs.where("doc_id IS NULL"))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group that shares 80 % or more of its five-word shingles."""
    return _without_copies(docs, near_duplicates(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that cover a test item of the benchmark."""
    return without_benchmark(docs, read_benchmark(spark, data_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return packed_training_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
