"""Cross-entropy difference scoring (Moore and Lewis, 2010).

Two bigram models use the same vocabulary, smoothing and training size: a target model fitted to the target
texts and a background model fitted to the whole corpus. The lower a document's target loss relative to its
background loss, the more it resembles the target. Both use interpolated absolute discounting:

    p(word | before) = (max(count - 1, 0) + (followers + 1) * p(word)) / (count(before) + 1)

where ``followers`` is the number of distinct words seen after ``before``. A discount of one
prevents a document from being rewarded for bigrams that are unique to it.

The model with more training data would have a lower loss from size alone. Instead of downsampling its data
to match the other model, each of its statistics is replaced by its expected value over all such samples.

The vocabulary and bigram counts stay in distributed tables. Frequent words and bigrams, which are few
by definition and would be hot keys, are broadcast; occurrences of all others are joined to the tables.
There are nearly as many bigrams as tokens, so they are shuffled in serialized batches (see ``parcels``).
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    expr,
    greatest,
    lit,
    log2,
    rint,
    struct,
)

from stationlake.llm import parcels
from stationlake.llm.buffers import coalesce_batches, split_batches
from stationlake.llm.expressions import text_or_empty
from stationlake.llm.frames import materialize, with_settings
from stationlake.llm.vocabulary import (
    WORD_BITS,
    Vocabulary,
    encode,
    build_vocabulary,
    split_words,
    get_token_ids,
)
from stationlake.sources.scratch import discarding_staged

# At most 1 million words and 4 million bigrams in a corpus can reach these relative frequencies.
BROADCAST_WORD_SHARE = 1e-6
BROADCAST_PAIR_SHARE = 2.5e-7

_MODELS = ("target", "background")
# Sum fractions as fixed-point integers so that scores do not depend on row order.
_FIXED_POINT_SCALE = 2**20
_SLICE_BYTES = 1 << 20
# Entry types in the scoring shuffle: per-term loss reductions, rare term occurrences and per-document partial sums.
# The per-term loss reductions must arrive first in each bucket.
_REBATES, _OCCURRENCES, _REFUNDS = range(3)
# Intermediate tables are about as large as the corpus, and Arrow batches use off-heap executor memory.
_COMPACT_STORAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * _SLICE_BYTES),
}


class BigramModels(NamedTuple):
    """The shared ``vocabulary``, the bigram ``counts``, the original ``corpus`` and its ``encoded`` form.

    ``counts`` holds the ``target`` and ``background`` counts for each ``pair`` of word IDs. If a bigram occurs
    at most once in each dataset, no statistic depends on its second word. That word is dropped, so that one
    row represents ``n_pairs`` bigrams.
    """

    vocabulary: Vocabulary
    counts: DataFrame
    corpus: DataFrame
    encoded: DataFrame


def _n_tokens() -> Column:
    return expr(f"length(tokens) div {WORD_BITS // 8}")


def _encode_bigrams(tokens: np.ndarray) -> np.ndarray:
    """Encode the bigram ending at each token. Every text ends with a boundary token, so each also follows one."""
    return np.roll(tokens, 1) << WORD_BITS | tokens


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", 4 * _SLICE_BYTES):
        yield pa.record_batch(
            split_words(batch["text"])[0].value_counts().flatten(), ["word", "n"]
        )


def _build_vocabulary(
    target: DataFrame, corpus: DataFrame, broadcast_share: float
) -> Vocabulary:
    text_dfs = (docs.select(text_or_empty().alias("text")) for docs in (target, corpus))
    target, corpus = (
        df.mapInArrow(_count_words, "word string, n long") for df in text_dfs
    )
    combined = target.selectExpr("word", "n AS target", "0 AS background").union(
        corpus.selectExpr("word", "0", "n")
    )
    words = combined.groupBy("word").agg(
        *(F.sum(model).alias(model) for model in _MODELS)
    )
    with discarding_staged(keep_last=True):
        words = materialize(words)
        is_frequent = col("background") > broadcast_share * (
            words.agg(F.sum("background")).first()[0] or 0
        )
        return build_vocabulary(
            words.where(greatest(*_MODELS) > 1).select(
                "word", is_frequent.alias("is_frequent")
            )
        )


def _count_bigrams(target: DataFrame, corpus: DataFrame) -> DataFrame:
    """Compute ``BigramModels.counts`` from the encoded texts."""
    n_tokens = (
        target.select("tokens")
        .union(corpus.select("tokens"))
        .select(F.sum(_n_tokens()))
        .first()[0]
    )
    n_buckets = parcels.required_buckets(n_tokens or 0)

    def count_partition(
        model_index: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "tokens", 2 * _SLICE_BYTES):
            yield parcels.serialize_entries(
                np.unique(_encode_bigrams(get_token_ids(batch)[0]), return_counts=True),
                n_buckets,
                model_index,
            )

    def merge_counts(bucket: parcels.BucketEntries) -> Iterator[pa.RecordBatch]:
        counts = np.empty((3, 0), np.int64)
        for model_index, (bigrams, n) in bucket:
            counts = parcels.sum_by_key(
                np.hstack([counts, [bigrams, n * (1 - model_index), n * model_index]])
            )
        is_repeated = counts[1:].max(axis=0) > 1
        yield pa.record_batch(
            [*counts[:, is_repeated], np.ones(is_repeated.sum(), np.int64)], columns
        )
        # For the remaining bigrams both counts are 0 or 1, so pack them into the key in place of the second word.
        bigrams, in_target, in_corpus = counts[:, ~is_repeated]
        group_keys, n_pairs = np.unique(
            bigrams & -(2**WORD_BITS) | in_target << 1 | in_corpus, return_counts=True
        )
        yield pa.record_batch(
            [
                group_keys & -(2**WORD_BITS),
                group_keys >> 1 & 1,
                group_keys & 1,
                n_pairs,
            ],
            columns,
        )

    columns = ["pair", *_MODELS, "n_pairs"]
    token_dfs = (docs.select("tokens", "found") for docs in (target, corpus))
    count_dfs = (
        docs.mapInArrow(partial(count_partition, i), parcels.SCHEMA)
        for i, docs in enumerate(token_dfs)
    )
    return parcels.shuffle_and_map_buckets(
        DataFrame.union(*count_dfs),
        merge_counts,
        ", ".join(f"{name} long" for name in columns),
    )


def fit_models(
    target: DataFrame,
    corpus: DataFrame,
    broadcast_word_share: float = BROADCAST_WORD_SHARE,
) -> BigramModels:
    """Fit the target and background models by counting all bigrams in ``target`` and ``corpus``.

    Texts are split on ASCII whitespace, with A to Z lowercased. The vocabulary contains every word that occurs
    at least twice in either dataset; both models map all others to one unknown token. ``broadcast_word_share``
    affects only the query plan, never the results. A ``target`` without a ``text`` column selects corpus
    documents by ``doc_id``, which avoids reading and encoding them a second time.
    """
    has_text_column = "text" in map(str.lower, target.columns)
    with with_settings(corpus.sparkSession, _COMPACT_STORAGE_CONF):
        # A target that is a subset of the corpus cannot add any words to the vocabulary.
        vocabulary = _build_vocabulary(
            target if has_text_column else corpus.limit(0), corpus, broadcast_word_share
        )
        encoded = encode(corpus, vocabulary, None if has_text_column else target)
        with discarding_staged(keep_last=True):
            target = (
                encode(target, vocabulary)
                if has_text_column
                else encoded.where("is_marked")
            )
            return BigramModels(
                vocabulary,
                materialize(_count_bigrams(target, encoded)),
                corpus,
                encoded,
            )


@discarding_staged(keep_last=True)
def _term_loss_reductions(
    counts: DataFrame, fractions: dict[str, float], total: int
) -> DataFrame:
    """Return each ``term`` with its loss reduction under each model and its corpus count ``n``.

    With ``p(word) = (count(word) + 1) / total``, the unigram counts cancel out over a text, because each
    token ends one bigram and starts another. That leaves ``log2(total)`` per token, minus ``log2(followers + 1)``
    for its word and a further reduction if its bigram occurs at least twice. A term is either an encoded bigram
    or the bitwise complement of a word ID.
    """

    def to_fixed_point(value: Column) -> Column:
        return rint(value * _FIXED_POINT_SCALE).cast("long")

    def word_stats(model: str) -> Column:
        followers = (
            F.sum(
                to_fixed_point(1 - F.pow(1 - fractions[model], model)) * col("n_pairs")
            )
            / _FIXED_POINT_SCALE
        )
        unigram_prob = (
            F.sum(col(model) * col("n_pairs")) * fractions[model] + 1
        ) / total
        return struct(followers.alias("followers"), unigram_prob.alias("share")).alias(
            model
        )

    def bigram_loss_reduction(model: str) -> Column:
        discounted = greatest(
            col(model) * fractions[model] - 1 + F.pow(1 - fractions[model], model),
            lit(0),
        )
        backoff_mass = (col(f"{model}_followers") + 1) * col(f"{model}_share")
        return to_fixed_point(log2(1 + discounted / backoff_mass)).alias(model)

    bigrams = counts.selectExpr(
        "*", f"pair >> {WORD_BITS} AS before", f"pair & {2**WORD_BITS - 1} AS word"
    )
    words = materialize(
        bigrams.groupBy("before").agg(
            *map(word_stats, _MODELS), expr("sum(background * n_pairs) AS n")
        )
    )
    followers = words.selectExpr(
        "before", *(f"{m}.followers AS {m}_followers" for m in _MODELS)
    )
    unigram_probs = words.selectExpr(
        "before AS word", *(f"{m}.share AS {m}_share" for m in _MODELS)
    )
    word_reductions = [to_fixed_point(log2(col(m)["followers"] + 1)) for m in _MODELS]
    return materialize(
        bigrams.where(greatest(*_MODELS) > 1)
        .join(followers.hint("merge"), "before")
        .join(unigram_probs.hint("merge"), "word")
        .select(
            col("pair").alias("term"),
            col("background").alias("n"),
            *map(bigram_loss_reduction, _MODELS),
        )
        .union(words.select(bitwise_not("before"), "n", *word_reductions))
    )


def _sum_loss_reductions(
    encoded: DataFrame, term_reductions: DataFrame, is_frequent: Column, n_buckets: int
) -> DataFrame:
    """Sum the term loss reductions per document (``row_no``) under each model."""
    broadcast = encoded.sparkSession.sparkContext.broadcast
    frequent_terms = broadcast(
        term_reductions.where(is_frequent).drop("n").toArrow().combine_chunks()
    )

    def join_frequent_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Emit each document's summed loss reduction for frequent terms, and its rare term occurrences."""
        index = pd.Index(frequent_terms.value["term"].to_numpy())
        reductions = [
            np.append(frequent_terms.value[name].to_numpy(), 0) for name in _MODELS
        ]
        for batch in split_batches(batches, "tokens", _SLICE_BYTES):
            tokens, offsets = get_token_ids(batch)
            terms, offsets = (
                np.stack([_encode_bigrams(tokens), ~tokens], axis=1).ravel(),
                2 * offsets,
            )
            indices, row_ids = index.get_indexer(terms), batch["row_no"].to_numpy()
            rare_indices = np.flatnonzero(indices < 0)
            sums = (
                np.add.reduceat(reduction[indices], offsets[:-1])
                for reduction in reductions
            )
            yield parcels.serialize_entries([row_ids, *sums], n_buckets, _REFUNDS)
            yield parcels.serialize_entries(
                [terms[rare_indices], row_ids.repeat(np.diff(offsets))[rare_indices]],
                n_buckets,
                _OCCURRENCES,
            )

    def serialize_lookup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, parcels.ENTRIES_PER_BUCKET):
            yield parcels.serialize_entries(
                [column.to_numpy() for column in batch.columns], n_buckets, _REBATES
            )

    def join_rare_terms(bucket: parcels.BucketEntries) -> Iterator[pa.RecordBatch]:
        lookup_tables = []
        for entry_type, entries in bucket:
            if entry_type == _REBATES:
                lookup_tables.append((pd.Index(entries[0]), entries[1:]))
            elif entry_type == _REFUNDS:
                yield parcels.serialize_entries(entries, n_buckets)
            else:
                for index, reductions in lookup_tables:
                    indices = index.get_indexer(entries[0])
                    matches = np.vstack(
                        [
                            entries[1, indices >= 0],
                            reductions.take(indices[indices >= 0], axis=1),
                        ]
                    )
                    yield parcels.serialize_entries(
                        parcels.sum_by_key(matches), n_buckets
                    )

    def sum_by_document(bucket: parcels.BucketEntries) -> Iterator[pa.RecordBatch]:
        for _, entries in bucket:
            yield pa.record_batch(
                list(parcels.sum_by_key(entries)), ["row_no", *_MODELS]
            )

    doc_entries = encoded.drop("doc_id").mapInArrow(join_frequent_terms, parcels.SCHEMA)
    lookup_entries = (
        term_reductions.where(~is_frequent)
        .select("term", *_MODELS)
        .mapInArrow(serialize_lookup, parcels.SCHEMA)
    )
    partial_sums = parcels.shuffle_and_map_buckets(
        doc_entries.union(lookup_entries), join_rare_terms, parcels.SCHEMA
    )
    return materialize(
        parcels.shuffle_and_map_buckets(
            partial_sums, sum_by_document, "row_no long, target long, background long"
        )
        .groupBy("row_no")
        .agg(*(F.sum(name).alias(name) for name in _MODELS))
    )


def score(
    docs: DataFrame,
    models: BigramModels,
    broadcast_pair_share: float = BROADCAST_PAIR_SHARE,
) -> DataFrame:
    """Score each document by cross-entropy difference.

    Returns ``doc_id``, ``n_tokens``, per-token ``target_bits`` and ``background_bits``, and their difference ``score``.
    Tokens are the words plus an end-of-text token, so a null or empty text has one token. Lower scores
    are closer to the target. ``broadcast_pair_share`` affects only the query plan, never the results.
    """
    sizes = [
        size or 0
        for size in models.counts.selectExpr(
            *(f"sum({m} * n_pairs)" for m in _MODELS)
        ).first()
    ]
    total = min(sizes) + models.vocabulary.size
    is_frequent = col("n") > broadcast_pair_share * float(sizes[-1])
    with with_settings(docs.sparkSession, _COMPACT_STORAGE_CONF):
        encoded = (
            models.encoded if docs is models.corpus else encode(docs, models.vocabulary)
        )
        with discarding_staged(keep_last=True):
            term_reductions = _term_loss_reductions(
                models.counts,
                {m: min(sizes) / max(size, 1) for m, size in zip(_MODELS, sizes)},
                total,
            )
            doc_reductions = _sum_loss_reductions(
                encoded,
                term_reductions,
                is_frequent,
                parcels.required_buckets(sum(sizes)),
            )
    doc_lengths = encoded.select("row_no", "doc_id", _n_tokens().alias("n_tokens"))
    bits_per_token = [
        (math.log2(total) - col(m) / col("n_tokens") / _FIXED_POINT_SCALE).alias(
            f"{m}_bits"
        )
        for m in _MODELS
    ]
    losses = doc_lengths.join(doc_reductions, "row_no").select(
        "doc_id", "n_tokens", *bits_per_token
    )
    return losses.withColumn("score", col("target_bits") - col("background_bits"))
