"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the last
preserve their input columns, regardless of name. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stationlake.llm import decontamination, lines, mixing, quality, simhash
from stationlake.llm.frames import materialize
from stationlake.llm.tables import (
    read_benchmark,
    read_documents,
    read_trusted_documents,
)
from stationlake.sources.scratch import discarding_staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive or unlike the trusted set. Duplicates get the same result."""
    return quality.drop_low_quality(
        docs, quality.fit_log_ratios(read_trusted_documents(spark, sf_dir), docs)
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return lines.drop_boilerplate_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts without words are kept."""
    return decontamination.drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle rows so that each source, including null, is weighted by the square root of its size."""
    return mixing.mix(docs, mixing.repetition_rates(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mix", mix_sources),
]


def _run_and_read_output(spark: SparkSession, stages: list, sf_dir: str) -> DataFrame:
    """Run the stages and read their final output back from Parquet. Intermediate files are deleted."""
    if not stages:
        return read_documents(spark, sf_dir)
    *upstream_stages, (_, stage) = stages
    with discarding_staged(keep_last=True):
        return materialize(
            stage(spark, _run_and_read_output(spark, upstream_stages, sf_dir), sf_dir)
        )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``. Each stage reads Parquet input from the shared directory."""
    *upstream_stages, (_, stage) = STAGES
    return stage(spark, _run_and_read_output(spark, upstream_stages, sf_dir), sf_dir)
