"""Encode texts as token ids using a vocabulary stored in a distributed table.

Frequent words are broadcast, since they are few by definition and would be hot keys in a join. All other
words are looked up by joining to the vocabulary table.
"""

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
)

from stationlake.errors import StationLakeError
from stationlake.llm.buffers import flatten_texts, split_batches
from stationlake.llm.expressions import text_or_empty
from stationlake.llm.frames import build_output_schema, materialize
from stationlake.sources.scratch import discarding_staged

BOUNDARY, UNKNOWN, FIRST_WORD = range(3)
WORD_BITS = 32

# monotonically_increasing_id() stores the row's position in its partition in this many low bits, and the partition id above.
_POSITION_BITS = 33
_SLICE_BYTES = 1 << 22


class Vocabulary(NamedTuple):
    """Two lookup tables from ``word`` to token id (``number``). ``size`` includes the boundary and unknown tokens."""

    frequent: Broadcast
    rare: DataFrame
    size: int


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase texts and split on whitespace (both ASCII only), returning the words and the row index of each."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(parts.flatten(), "")
    return (
        parts.flatten().filter(is_word),
        pc.list_parent_indices(parts).filter(is_word).to_numpy(),
    )


def build_vocabulary(words: DataFrame) -> Vocabulary:
    """Build a vocabulary from a table with a unique ``word`` column and an ``is_frequent`` flag."""
    indexed = materialize(words.withColumn("id", monotonically_increasing_id()))
    partition_id = shiftright("id", _POSITION_BITS).cast("int")
    position = col("id") % 2**_POSITION_BITS
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)),
            initial=FIRST_WORD,
        )
    )
    if offsets[-1] > 2 ** (WORD_BITS - 1):
        raise StationLakeError(
            f"{offsets[-1]} words are too many for signed {WORD_BITS}-bit numbers."
        )
    table = indexed.select(
        "word", (lit(offsets)[partition_id] + position).alias("number"), "is_frequent"
    )
    frequent, rare = (
        table.filter(predicate).drop("is_frequent")
        for predicate in ("is_frequent", "NOT is_frequent")
    )
    return Vocabulary(
        words.sparkSession.sparkContext.broadcast(frequent.toArrow().combine_chunks()),
        rare,
        offsets[-1],
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, marked_ids: DataFrame | None = None
) -> DataFrame:
    """Encode documents as ``doc_id``, a unique ``row_no``, and the ``tokens`` and ``found`` columns for ``get_token_ids``.

    If ``marked_ids`` is given, add ``is_marked``, which is true for those documents and null for the others.
    """
    frequent = vocabulary.frequent

    def encode_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield each text's tokens with rare words encoded as ``UNKNOWN``, and list those words in order in ``rare``."""
        frequent_words = frequent.value["word"].combine_chunks()
        token_ids = np.append(frequent.value["number"].to_numpy(), UNKNOWN)
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            words, row_indices = split_words(batch["text"])
            vocab_indices = pc.index_in(words, frequent_words).fill_null(-1).to_numpy()
            tokens = np.full(len(words) + len(batch), BOUNDARY, np.uint32)
            tokens[np.arange(len(words)) + row_indices] = token_ids[vocab_indices]
            token_bytes = [
                row_tokens.tobytes()
                for row_tokens in np.split(
                    tokens, np.flatnonzero(tokens == BOUNDARY)[:-1] + 1
                )
            ]
            offsets = np.searchsorted(
                row_indices[vocab_indices < 0], np.arange(len(batch) + 1)
            ).astype(np.int32)
            rare_words = pa.ListArray.from_arrays(
                offsets, words.filter(vocab_indices < 0)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "tokens": token_bytes, "rare": rare_words}
            )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    staged = texts.mapInArrow(
        encode_frequent_words,
        build_output_schema(texts, "doc_id", "tokens binary, rare array<string>"),
    )
    with discarding_staged(keep_last=True):
        # Materialize the non-deterministic row ids before using them, so a task retry cannot reassign them.
        staged = materialize(staged.withColumn("row_no", monotonically_increasing_id()))
        rare_matches = materialize(
            staged.select("row_no", posexplode("rare").alias("place", "word"))
            .join(vocabulary.rare.hint("merge"), "word")
            .groupBy("row_no")
            .agg(
                expr(
                    f"collect_list(shiftleft(bigint(place), {WORD_BITS}) | number) AS found"
                )
            )
        )
        encoded = staged.drop("rare").join(rare_matches.hint("merge"), "row_no", "left")
        if marked_ids is not None:
            marked_rows = staged.join(marked_ids, "doc_id", "left_semi").selectExpr(
                "row_no", "true AS is_marked"
            )
            encoded = encoded.join(marked_rows.hint("merge"), "row_no", "left")
        return materialize(encoded)


def get_token_ids(encoded: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids, with a boundary token after each text, and the offsets of the texts."""
    data, offsets = flatten_texts(encoded["tokens"].to_pylist())
    tokens = data.view(np.uint32).astype(np.int64)
    offsets = offsets // (WORD_BITS // 8)
    rare_pos = np.flatnonzero(tokens == UNKNOWN)
    matches = encoded["found"].flatten().to_numpy()
    row_indices = pc.list_parent_indices(encoded["found"]).to_numpy()
    tokens[
        rare_pos[
            np.searchsorted(rare_pos, offsets)[row_indices] + (matches >> WORD_BITS)
        ]
    ] = matches & (2**WORD_BITS - 1)
    return tokens, offsets
