"""Queries that run each operator with default settings on the full ``documents`` table of a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from stationlake.llm import (
    cross_entropy,
    decontamination,
    language,
    licenses,
    lines,
    mixing,
    quality,
    secrets,
    simhash,
    substrings,
)
from stationlake.llm.expressions import total, text_or_empty
from stationlake.llm.tables import (
    read_benchmark,
    read_documents,
    read_trusted_documents,
    read_trusted_ids,
)

FOLDS = 5


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of boilerplate lines dropped, and SHA-256 of the remaining text."""
    deduplicated = lines.deduplicate_lines(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter fitted on the trusted documents."""
    docs = read_documents(spark, data_dir)
    return quality.assess_quality(
        docs, quality.fit_log_ratios(read_trusted_documents(spark, data_dir), docs)
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its loss under a model of all trusted documents and a corpus model; lower is better."""
    docs = read_documents(spark, data_dir)
    return cross_entropy.score(
        docs, cross_entropy.fit_models(read_trusted_ids(spark, data_dir), docs)
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and span counts for long repeated substrings, and the SHA-256 of the remainder."""
    n_removed = total(transform("removed", lambda span: span["end"] - span["start"]))
    return substrings.remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest of pattern-matched secrets, and all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    pattern_kinds = [secret_pattern.kind for secret_pattern in secrets.SECRET_PATTERNS]
    return secrets.find_secrets(
        read_documents(spark, data_dir), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch of the corpus, weighting each source by the square root of its size."""
    docs = read_documents(spark, data_dir)
    return mixing.mix(docs, mixing.repetition_rates(docs))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained without the ``held_out`` fold (a fifth of the ids).

    Rows with a null id belong to no fold, so they are neither held out nor used for training.
    """
    docs = read_documents(spark, data_dir)
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(fold != 0))
    )
    return predictions.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's governing license, its category, and the matched licenses and sentences."""
    scan_results = licenses.scan_licenses(read_documents(spark, data_dir))
    return scan_results.withColumns(
        {name: array_join(name, ",") for name in ("licenses", "sentences")}
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, the number of matched items, and the SHA-256 of their ids."""
    contamination = decontamination.detect_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )
