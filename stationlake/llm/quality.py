"""Quality filtering using length and repetition rules and a likelihood ratio against trusted text.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
Unigrams and bigrams are hashed into buckets, and one multinomial over the buckets is fitted to
trusted text and one to the raw corpus. A document's score is its mean log ratio per feature. Typical
text scores near zero, while text whose features are rare in the trusted documents scores far lower.
"""

import json
import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_prepend,
    col,
    concat_ws,
    explode,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode_outer,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stationlake.llm.expressions import (
    expand_struct,
    let,
    extract_matches,
    total,
    text_or_empty,
)
from stationlake.llm.frames import pack, unpack

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
BUCKET_BITS = 14
MIN_LOG_RATIO = -0.25

_SYMBOL = "[#*$%&|<>]"
# A run of ASCII punctuation is a separate token. Case is preserved because all-caps text signals low quality.
_TOKEN = r"[\x{80}-\x{10FFFF}\p{Alnum}]+|\p{Punct}+"
_UNITS_PER_NAT = 10_000


def _hashes(tokens: Column) -> Column:
    return transform(tokens, lambda token: xxhash64(token))


def _feature_buckets(
    token_hash: Column, prev_hash: Column, n_buckets: int
) -> tuple[Column, Column]:
    """Return the buckets of a token's unigram and of the bigram it forms with the previous token."""
    bigram_hash = shiftrightunsigned(prev_hash, 32).bitwiseXOR(token_hash)
    return token_hash.bitwiseAND(n_buckets - 1), bigram_hash.bitwiseAND(n_buckets - 1)


def _bucket_counts(docs: DataFrame, n_buckets: int) -> dict[int, int]:
    tokens = docs.select(
        extract_matches(text_or_empty(), _TOKEN).alias("tokens")
    ).select("*", posexplode_outer("tokens"))
    buckets = _feature_buckets(
        xxhash64("col"), xxhash64(get("tokens", col("pos") - 1)), n_buckets
    )
    features = tokens.filter("pos IS NOT NULL").select(
        explode(array(*buckets)).alias("bucket")
    )
    return dict(features.groupBy("bucket").count().collect())


def fit_log_ratios(
    trusted: DataFrame, corpus: DataFrame, bits: int = BUCKET_BITS, prior: float = 4.0
) -> list[float]:
    """Estimate the log probability ratio of ``trusted`` to the full ``corpus`` for each of ``2**bits`` buckets.

    Both multinomials are smoothed with the same uniform weight, equivalent to ``prior`` trusted
    features per bucket. Sparse counts therefore give ratios near zero, and no trusted text gives exactly zero.
    """
    trusted_counts = _bucket_counts(trusted, 2**bits)
    corpus_counts = _bucket_counts(corpus, 2**bits)
    scale = sum(trusted_counts.values()) / max(sum(corpus_counts.values()), 1)
    return [
        math.log(
            (trusted_counts.get(bucket, 0) + prior)
            / (corpus_counts.get(bucket, 0) * scale + prior)
        )
        for bucket in range(2**bits)
    ]


def _mean_log_ratio(text: Column, log_ratios: Sequence[float]) -> Column:
    # Spark constant-folds this into a single array literal.
    lookup = from_json(
        lit(json.dumps([round(ratio * _UNITS_PER_NAT) for ratio in log_ratios])),
        "array<long>",
    )

    def score_token(token_hash: Column, prev_hash: Column) -> Column:
        unigram_bucket, bigram_bucket = _feature_buckets(
            token_hash, prev_hash, len(log_ratios)
        )
        return lookup[unigram_bucket] + lookup[bigram_bucket]

    def compute_mean_score(hashes: Column) -> Column:
        prev_hashes = F.slice(
            array_prepend(hashes, xxhash64(lit(None))), 1, F.size(hashes)
        )
        return (
            total(zip_with(hashes, prev_hashes, score_token))
            / greatest(2 * F.size(hashes), lit(1))
            / _UNITS_PER_NAT
        )

    return let(_hashes(extract_matches(text, _TOKEN)), compute_mean_score)


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window by repeatedly doubling its width: two words, then four, and so on."""

    def extend_windows(hashes: Column, step: int, shift: int) -> Column:
        size = greatest(F.size(hashes) - step, lit(0))
        heads = F.slice(hashes, 1, size)
        tails = F.slice(hashes, 1 + step, size)
        return zip_with(
            heads, tails, lambda head, tail: shiftleft(head, shift).bitwiseXOR(tail)
        )

    hashes, width = _hashes(words), 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        hashes, width = (
            let(hashes, partial(extend_windows, step=step, shift=width)),
            width + step,
        )
    return hashes


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must make equal keys adjacent."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: key(entry).isin(
                [key(get(sorted_entries, i + offset)) for offset in (-1, 1)]
            ),
        )

    return let(sort_array(entries), keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    If all hashes are distinct, nothing repeats. Otherwise the windows are sorted as integers, with the hash in the
    high bits and the start in the low bits. Only candidate duplicates are compared as text, to rule out collisions.
    """

    def decode_window(packed_window: Column) -> Column:
        start = packed_window.bitwiseAND(2**32 - 1)
        window = concat_ws(" ", *(words[start + i] for i in range(REPEAT_WINDOW)))
        return struct(window.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        packed_windows = transform(
            hashes,
            lambda window_hash, start: shiftleft(window_hash, 32).bitwiseOR(start),
        )
        candidates = transform(
            _filter_duplicate_keys(
                packed_windows, lambda packed_window: shiftright(packed_window, 32)
            ),
            decode_window,
        )
        starts = sort_array(
            _filter_duplicate_keys(candidates, lambda candidate: candidate["window"])[
                "start"
            ]
        )
        return when(F.size(array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(starts, count_covered_words)
        )

    return let(_window_hashes(words), count_from_hashes)


def _quality_metrics(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(extract_matches(text, r"\S+"), compute_metrics)


def _with_quality_metrics(
    docs: DataFrame, log_ratios: Sequence[float], min_log_ratio: float
) -> DataFrame:
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return (
        pack(docs)
        .select("*", expand_struct(_quality_metrics(text_or_empty())))
        .select(
            "*",
            expand_struct(
                struct(_mean_log_ratio(text_or_empty(), log_ratios).alias("log_ratio"))
            ),
        )
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~col("base_failed") & (col("log_ratio") >= min_log_ratio))
    )


def assess_quality(
    docs: DataFrame, log_ratios: Sequence[float], min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Compute each document's quality metrics, ``base_failed``, ``kept`` and ``log_ratio`` without a shuffle.

    Words are split on ASCII whitespace. A document fails the base rules if it has fewer than ten words
    (including null text) or if over 20% of its words are in repeated five-word windows. Otherwise it
    is kept if its log ratio is at least ``min_log_ratio``. Text without tokens has a log ratio of zero.
    """
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return _with_quality_metrics(docs, log_ratios, min_log_ratio).select(
        "doc_id", *metric_columns, "base_failed", "kept", "log_ratio"
    )


def drop_low_quality(
    docs: DataFrame, log_ratios: Sequence[float], min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the documents that pass ``assess_quality``, with all their original columns."""
    return unpack(
        _with_quality_metrics(docs, log_ratios, min_log_ratio).filter("kept"), docs
    )
