"""Ready-to-run corpus jobs over a folder with ``documents.parquet`` and ``benchmark.parquet``."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfshare.llm.centroid_clusters import centroid_clusters
from shelfshare.llm.decontamination import benchmark_overlaps
from shelfshare.llm.exact_dedup import exact_duplicates
from shelfshare.llm.importance_sampling import importance_sample
from shelfshare.llm.language_id import fit_language_model, identify_language
from shelfshare.llm.line_dedup import drop_shared_lines
from shelfshare.llm.near_duplicates import near_duplicates
from shelfshare.llm.ngram_scores import ngram_scores
from shelfshare.llm.packing import packed_documents
from shelfshare.llm.passage_dedup import drop_repeated_passages
from shelfshare.llm.pieces import decode_pieces, encode_pieces
from shelfshare.llm.secret_scan import scan_secrets
from shelfshare.llm.token_files import token_files

TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
# Documents a token file holds on average.
DOCS_PER_FILE = 5000
PACKED_LENGTH = 2048


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def with_text_digest(df: DataFrame) -> DataFrame:
    """``df`` with its text replaced by ``kept_sha256``, the digest of the text's UTF-8 bytes."""
    return df.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 85 % or more of their three-word shingles."""
    return near_duplicates(read_documents(spark, data_dir), shingle_size=3, similarity=0.85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that cover test items of the benchmark."""
    return benchmark_overlaps(read_documents(spark, data_dir), read_benchmark(spark, data_dir))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the lines that earlier documents hold."""
    return with_text_digest(drop_shared_lines(read_documents(spark, data_dir)))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words or more that occurred before."""
    return with_text_digest(drop_repeated_passages(read_documents(spark, data_dir)))


def corpus_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's likelihood under an n-gram model of all documents."""
    return ngram_scores(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, from a model fitted on three quarters of the labelled documents."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_language(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files, and what the files hold of each."""
    docs = read_documents(spark, data_dir)
    return token_files(docs, tokenizer_path(), end_id=2, n_files=math.ceil(docs.count() / DOCS_PER_FILE) or 1)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text, of which the latest stays."""
    return exact_duplicates(read_documents(spark, data_dir))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and random-looking strings in every document."""
    return scan_secrets(read_documents(spark, data_dir))


def packed_training_documents(docs: DataFrame) -> DataFrame:
    """``docs`` packed into sequences of 2048 token ids, each document closed by id 0."""
    return packed_documents(docs, tokenizer_path(), end_id=0, capacity=PACKED_LENGTH)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_training_documents(read_documents(spark, data_dir))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn by how much they read like the benchmark."""
    return importance_sample(read_documents(spark, data_dir), read_benchmark(spark, data_dir), percent=5, min_words=20, seed=42)


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    coded = decode_pieces(encode_pieces(read_documents(spark, data_dir), model), model)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings in 16 clusters."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return centroid_clusters(vectors, clusters=16, rounds=3, dims=64, scale=64, seed=1)
