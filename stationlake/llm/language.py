"""Compression-based language identification: predict the language whose PPM model gives the shortest code length."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    rint,
    sort_array,
    struct,
    transform,
    when,
)

from stationlake.llm import ppm
from stationlake.llm.buffers import flatten_texts, split_batches
from stationlake.llm.expressions import text_bytes, text_or_empty
from stationlake.llm.frames import build_output_schema, materialize
from stationlake.llm.ppm_joins import code_lengths_by_joins

UNDETERMINED = "und"
ORDER = 3
MAX_GRAMS = 2_000_000

_SLICE_BYTES = 1 << 21
# Joined code lengths are summed as fixed-point integers so that row order cannot affect tie-breaking.
_FIXED_POINT_SCALE = 2**26


class NgramCounts(NamedTuple):
    """Models with over ``max_grams`` n-grams, stored as a ``counts`` DataFrame of ``lang``, ``gram`` and ``n``."""

    counts: DataFrame
    order: int
    max_grams: int


LanguageModels = dict[str, ppm.ContextTree] | NgramCounts


def _extract_ngrams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte and each text's start offset. Texts are left-padded with spaces."""
    data, offsets = flatten_texts(texts, b" " * order)
    ngrams = data.astype(np.int64)
    for lag in range(1, order + 1):
        ngrams[lag:] |= data[:-lag].astype(np.int64) << 8 * lag
    padding = offsets[:-1, None] + np.arange(order)
    return np.delete(ngrams, padding.ravel()), offsets[:-1] - order * np.arange(
        len(texts)
    )


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count the n-grams in ``data`` per language, returning ``lang``, ``gram`` and ``n``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data", 2 * _SLICE_BYTES):
            for lang, texts in batch.to_pandas().groupby("lang")["data"]:
                ngrams, counts = np.unique(
                    _extract_ngrams(texts.tolist(), order)[0], return_counts=True
                )
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
                )

    partial_counts = texts.mapInArrow(count_partition, "lang string, gram long, n long")
    return materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )


def fit_languages(
    labelled: DataFrame, order: int = ORDER, max_grams: int = MAX_GRAMS
) -> LanguageModels:
    """Fit one model per ``lang`` on all n-grams of its texts. Rows missing a language or text are ignored.

    ``max_grams`` limits how much is collected and broadcast, and only affects the execution plan. Models
    whose combined n-gram count is within the limit become context trees; larger ones stay in a table
    that ``identify_languages`` joins against.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must be between 0 and 6 bytes.")
    counts = _count_ngrams(
        labelled.select("lang", text_bytes()).where("lang IS NOT NULL"), order
    )
    if counts.count() > max_grams:
        return NgramCounts(counts, order, max_grams)
    return {
        lang: ppm.build_context_tree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
        for lang, lang_counts in counts.toArrow().to_pandas().groupby("lang")
    }


def _text_code_lengths(trees: list[ppm.ContextTree], texts: list[bytes]) -> np.ndarray:
    """Return each text's code length under each tree, scoring distinct n-grams once. Texts must be non-empty."""
    ngrams, starts = _extract_ngrams(texts, len(trees[0]) - 1)
    inverse, distinct = pd.factorize(ngrams)
    return np.stack(
        [
            np.add.reduceat(ppm.code_lengths(tree, distinct)[inverse], starts)
            for tree in trees
        ],
        axis=1,
    )


def _ngram_code_lengths(
    texts: DataFrame, models: NgramCounts, languages: list[str]
) -> DataFrame:
    """Return each ``gram`` with its count ``n`` and its fixed-point code lengths ``units`` in ``languages`` order."""
    ngrams = _count_ngrams(
        texts.select(lit(UNDETERMINED).alias("lang"), "data"), models.order
    ).drop("lang")
    lookup_keys = ngrams.select("gram", explode(lit(languages)).alias("lang"))
    code_length = struct(
        "lang", rint(col("bits") * _FIXED_POINT_SCALE).cast("long").alias("units")
    )
    by_ngram = code_lengths_by_joins(models.counts, lookup_keys, models.order).groupBy(
        "gram"
    )
    return materialize(
        by_ngram.agg(
            sort_array(collect_list(code_length))["units"].alias("units")
        ).join(ngrams, "gram")
    )


def _text_code_lengths_by_joins(
    texts: DataFrame, models: NgramCounts, languages: list[str]
) -> DataFrame:
    """Return ``doc_id``, ``has_letter`` and code ``lengths`` in ``languages`` order. Texts must be non-empty.

    Code lengths of frequent n-grams are broadcast to avoid join skew; the rest are joined.
    """
    ngram_lengths = _ngram_code_lengths(texts, models, languages)
    order = models.order
    n_langs = len(languages)
    n_bytes = ngram_lengths.agg(F.sum("n")).first()[0] or 1
    is_frequent = col("n") / n_bytes * (models.max_grams // n_langs) >= 1
    frequent_lookup = texts.sparkSession.sparkContext.broadcast(
        ngram_lengths.where(is_frequent).toArrow()
    )

    def score_frequent_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Compute each text's partial code lengths, excluding its ``rare`` n-grams."""
        index = pd.Index(frequent_lookup.value["gram"].to_numpy())
        units = (
            frequent_lookup.value["units"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, n_langs)
        )
        units_by_lang = [np.append(lang_units, 0) for lang_units in units.T]
        for batch in split_batches(batches, "data", _SLICE_BYTES):
            ngrams, starts = _extract_ngrams(batch["data"].to_pylist(), order)
            lookup_idx = index.get_indexer(ngrams)
            rare_idx = np.flatnonzero(lookup_idx < 0)
            offsets = np.searchsorted(rare_idx, [*starts, len(ngrams)]).astype(np.int32)
            sums = np.stack(
                [
                    np.add.reduceat(lang_units[lookup_idx], starts)
                    for lang_units in units_by_lang
                ],
                axis=1,
            )
            columns = {
                "units": list(sums),
                "rare": pa.ListArray.from_arrays(offsets, ngrams[rare_idx]),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "has_letter": batch["has_letter"],
                    **columns,
                }
            )

    schema = build_output_schema(
        texts, "doc_id", "has_letter boolean, units array<long>, rare array<long>"
    )
    # Materialize the generated row IDs before using them so that task retries cannot reassign them.
    scored = materialize(
        texts.mapInArrow(score_frequent_ngrams, schema).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    rare_sums = (
        scored.select("row_no", explode("rare").alias("gram"))
        .join(ngram_lengths.where(~is_frequent), "gram")
        .groupBy("row_no")
        .agg(array(*(F.sum(col("units")[i]) for i in range(n_langs))).alias("rest"))
    )
    lengths = transform(
        "units",
        lambda units, i: (units + coalesce(col("rest")[i], lit(0)))
        / _FIXED_POINT_SCALE,
    )
    return scored.join(rare_sums, "row_no", "left").select(
        "doc_id", "has_letter", lengths.alias("lengths")
    )


def _identify_by_joins(texts: DataFrame, models: NgramCounts) -> DataFrame:
    languages = sorted(
        row.lang for row in models.counts.select("lang").distinct().collect()
    )
    non_empty = texts.withColumn(
        "data", when(col("has_letter"), col("data")).otherwise(lit(b" "))
    )
    scored = _text_code_lengths_by_joins(non_empty, models, languages).withColumn(
        "bits", array_min("lengths")
    )
    best_lang = lit(languages)[array_position("lengths", col("bits")) - 1]
    normalizer = aggregate(
        "lengths", lit(0.0), lambda acc, length: acc + F.pow(2.0, col("bits") - length)
    )
    outputs = {
        "lang_pred": (best_lang, UNDETERMINED),
        "score": (1 / normalizer, 0.0),
        "bits": (col("bits"), 0.0),
    }
    columns = (
        when(col("has_letter"), value).otherwise(default).alias(name)
        for name, (value, default) in outputs.items()
    )
    return scored.select("doc_id", *columns)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its probability ``score`` across the models, and its code length in ``bits``.

    Ties are broken by language sort order. If a text is null or has no letters, or there are no models,
    the prediction is ``und`` and ``score`` and ``bits`` are zero. Context tree models need no shuffle.
    """
    texts = docs.select(
        "doc_id", text_bytes(), text_or_empty().rlike(r"\p{L}").alias("has_letter")
    )
    if isinstance(models, NgramCounts):
        return _identify_by_joins(texts, models)
    languages = np.array(sorted(models), dtype=object)
    trees = docs.sparkSession.sparkContext.broadcast(
        [models[lang] for lang in languages]
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data", _SLICE_BYTES):
            preds = np.full(len(batch), UNDETERMINED, object)
            scores = np.zeros(len(batch))
            bits = np.zeros(len(batch))
            has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
            if len(languages) and has_letter.any():
                lengths = _text_code_lengths(
                    trees.value, batch["data"].filter(has_letter).to_pylist()
                )
                preds[has_letter], bits[has_letter] = languages[
                    lengths.argmin(axis=1)
                ], lengths.min(axis=1)
                scores[has_letter] = 1 / np.exp2(bits[has_letter, None] - lengths).sum(
                    axis=1
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": preds,
                    "score": scores,
                    "bits": bits,
                }
            )

    return texts.mapInArrow(
        predict,
        build_output_schema(
            texts, "doc_id", "lang_pred string, score double, bits double"
        ),
    )
