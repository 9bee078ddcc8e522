"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

MAX_TRUSTED_DOCUMENTS = 20_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from training: item_id and text."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ``doc_id`` that ``labels`` marks as high quality and never as low quality or toxic."""
    return (
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
        .filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
    )


def read_trusted_documents(
    spark: SparkSession, data_dir: str, max_documents: int = MAX_TRUSTED_DOCUMENTS
) -> DataFrame:
    """Read the documents labelled high quality and never low quality or toxic, as a target corpus for model fitting.

    The sample is limited to the ``max_documents`` ids with the lowest hashes, which bounds the broadcast size.
    """
    sampled_ids = (
        read_trusted_ids(spark, data_dir)
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    return read_documents(spark, data_dir).join(
        broadcast(sampled_ids), "doc_id", "left_semi"
    )
