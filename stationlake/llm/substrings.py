"""Exact substring deduplication (Lee et al., "Deduplicating Training Data...", 2022) using a sparse suffix array.

A *window* is any ``min_length`` consecutive bytes of a text. Its *seed* is its minimiser: the leftmost
seed-length substring with the lowest hash. Equal windows have the same seed at the same offset, so only
suffixes that start at seeds need sorting, and the suffix array can be partitioned into independent buckets:

1. Consecutive windows that share a seed form a *piece*. Only the seed hashes are shuffled and counted,
   and only pieces whose seed occurs more than once are extracted from the texts.
2. In each bucket, the suffixes starting at the seed are sorted, as are the reversed prefixes before it.
   A window is a duplicate if its piece shares a long enough prefix with the same other piece in both orders.
3. A bucket too large for one task is deduplicated, and its distinct pieces are processed recursively as
   texts, with longer seeds. At the last level the seed is the whole window.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    inline,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from stationlake.llm.buffers import (
    PrefixHashes,
    flatten_texts,
    split_batches,
    align_batches_to_groups,
)
from stationlake.llm.expressions import digest, let, text_bytes
from stationlake.llm.frames import pack, build_output_schema, materialize
from stationlake.llm.suffix_sort import suffix_array
from stationlake.operators.hot_keys import skew_join

MIN_LENGTH = 200
MAX_BUCKET = 512

_SLICE_BYTES = 1 << 18
_LOW_HALF = np.uint64(2**32 - 1)


def _minimisers(seeds: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes, by their upper 32 bits."""
    minima = seeds & ~_LOW_HALF | np.arange(len(seeds), dtype=np.uint64)
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    return (minima & _LOW_HALF).view(np.int64)


def _periodic_runs(
    data: np.ndarray,
    hashes: PrefixHashes,
    starts: np.ndarray,
    ends: np.ndarray,
    min_length: int,
) -> Iterator[tuple[int, int]]:
    """Yield the first and last index of each run of identical adjacent pieces, as produced by text like ``abababab...``."""
    piece_hashes = hashes.of(starts, ends)
    lengths = ends - starts
    is_adjacent = starts[1:] == ends[:-1] - min_length + 1
    matches_previous = (
        is_adjacent
        & (piece_hashes[1:] == piece_hashes[:-1])
        & (lengths[1:] == lengths[:-1])
    )
    for first, last in np.flatnonzero(
        np.diff(matches_previous, prepend=False, append=False)
    ).reshape(-1, 2):
        if np.array_equal(
            data[starts[first] : ends[last - 1]], data[starts[first + 1] : ends[last]]
        ):
            yield first, last


def _chunk_texts(texts: DataFrame, min_length: int) -> DataFrame:
    """Split texts into bounded, overlapping chunks with their ``origin`` offset. Each window is in exactly one chunk."""

    def split_text(text: Column) -> Column:
        def build_chunk(origin: Column) -> Column:
            data = substring(text, origin + 1, _SLICE_BYTES + min_length - 1)
            return struct(origin.alias("origin"), data.alias("data"))

        last_start = length(text) - min_length
        return when(
            last_start >= 0,
            transform(sequence(lit(0), last_start, lit(_SLICE_BYTES)), build_chunk),
        )

    return texts.select("text_key", inline(let(col("data"), split_text)))


def _find_pieces(
    batches: Iterator[pa.RecordBatch], min_length: int, seed_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each piece's ``seed``, ``start``, ``length`` and ``lead`` (the number of bytes before the seed).

    A periodic run is collapsed into its first piece, with ``run_length`` set to the length of the run.
    """
    for batch in split_batches(batches, "data", _SLICE_BYTES):
        data, offsets = flatten_texts(batch["data"].to_pylist())
        hashes = PrefixHashes(data)
        seeds = hashes.of(slice(None, -seed_length), slice(seed_length, None))
        seed_offsets = _minimisers(seeds, min_length - seed_length + 1)
        for boundary in offsets[1:-1].tolist():
            seed_offsets[max(boundary - min_length + 1, 0) : boundary] = -1
        change_points = np.flatnonzero(np.diff(seed_offsets, prepend=-1, append=-1))
        within_text = seed_offsets[change_points[:-1]] >= 0
        starts = change_points[:-1][within_text]
        ends = change_points[1:][within_text] + min_length - 1
        run_lengths = np.zeros_like(starts)
        keep_mask = np.ones(len(starts), bool)
        for first, last in _periodic_runs(data, hashes, starts, ends, min_length):
            run_lengths[first], keep_mask[first + 1 : last + 1] = (
                ends[last] - starts[first],
                False,
            )
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        pieces = {
            "text_key": batch["text_key"].take(row_indices),
            "seed": seeds[seed_offsets[starts]].view(np.int64),
        }
        origins = batch["origin"].to_numpy() - offsets[:-1]
        pieces |= {
            "start": starts + origins[row_indices],
            "length": ends - starts,
            "lead": seed_offsets[starts] - starts,
        }
        yield pa.record_batch(pieces | {"run_length": run_lengths}).filter(keep_mask)


def _find_repeats(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the span of each piece's duplicate windows, which all overlap at the seed. Input must be sorted by seed."""
    for batch in align_batches_to_groups(batches, "seed"):
        data, offsets = flatten_texts(batch["data"].to_pylist())
        seeds = batch["seed"].to_numpy()
        leads = batch["lead"].to_numpy()
        n = len(batch)
        seed_offsets = offsets[:-1] + leads
        forward, forward_lcp = suffix_array(data, seed_offsets, offsets[1:], seeds)
        backward, backward_lcp = suffix_array(
            data[::-1], len(data) - seed_offsets, len(data) - offsets[:-1], seeds
        )
        backward_rank = np.argsort(backward)[forward]
        min_lead = np.full(n, min_length)
        max_lead = np.full(n, -1)
        for lead in range(leads.max() + 1):
            forward_groups = np.cumsum(forward_lcp < min_length - lead)
            backward_groups = np.cumsum(backward_lcp < lead)
            window_keys = forward_groups * (n + 1) + backward_groups[backward_rank]
            order = np.argsort(window_keys, kind="stable")
            duplicates = np.flatnonzero(np.diff(window_keys[order]) == 0)
            repeated = forward[order[np.concatenate([duplicates, duplicates + 1])]]
            min_lead[repeated], max_lead[repeated] = (
                np.minimum(min_lead[repeated], lead),
                lead,
            )
        seed_starts = batch["start"].to_numpy() + leads
        spans = {
            "text_key": batch["text_key"],
            "start": seed_starts - max_lead,
            "end": seed_starts - min_lead + min_length,
        }
        yield pa.record_batch(spans).filter(max_lead >= 0)


def _find_candidate_pieces(
    texts: DataFrame, piece_metadata: DataFrame, max_bucket: int
) -> DataFrame:
    """Return the pieces whose seed occurs more than once, with their ``data``. ``crowded`` flags oversized buckets."""

    def extract(text: Column) -> Column:
        return transform(
            "wanted",
            lambda p: p.withField("data", substring(text, p["start"] + 1, p["length"])),
        )

    buckets = (
        piece_metadata.groupBy("seed")
        .count()
        .filter("count > 1")
        .selectExpr("seed", f"count > {max_bucket} AS crowded")
    )
    candidates = (
        skew_join(piece_metadata, buckets, ["seed"])
        .groupBy("text_key")
        .agg(
            sort_array(
                collect_set(struct("start", "length", "lead", "seed", "crowded"))
            ).alias("wanted")
        )
    )
    return materialize(
        texts.join(materialize(candidates), "text_key").select(
            "text_key", inline(let(col("data"), extract))
        )
    )


def _find_repeated_spans(
    texts: DataFrame, min_length: int, seed_lengths: Sequence[int], max_bucket: int
) -> DataFrame:
    """Return possibly overlapping spans (``text_key``, ``start``, ``end``) that cover exactly the duplicate windows."""
    schema = build_output_schema(
        texts,
        "text_key",
        "seed long, start long, length long, lead long, run_length long",
    )
    find_pieces = partial(
        _find_pieces, min_length=min_length, seed_length=seed_lengths[0]
    )
    find_repeats = partial(_find_repeats, min_length=min_length)
    piece_metadata = materialize(
        _chunk_texts(texts, min_length).mapInArrow(find_pieces, schema)
    )
    pieces = _find_candidate_pieces(texts, piece_metadata, max_bucket)
    spans = (
        pieces.filter("NOT crowded")
        .select("text_key", "seed", "start", "lead", "data")
        .repartition("seed")
        .sortWithinPartitions("seed")
        .mapInArrow(
            find_repeats, build_output_schema(texts, "text_key", "start long, end long")
        )
        .union(
            piece_metadata.filter("run_length > 0").selectExpr(
                "text_key", "start", "start + run_length"
            )
        )
    )
    skewed_pieces = pieces.filter("crowded")
    if skewed_pieces.isEmpty():
        return spans
    distinct = materialize(
        skewed_pieces.groupBy("data")
        .count()
        .withColumn("text_key", digest(col("data")))
    )
    piece_spans = distinct.filter("count > 1").selectExpr(
        "text_key", "0 AS start", "length(data) AS end"
    )
    if seed_lengths[1:]:
        piece_spans = piece_spans.union(
            _find_repeated_spans(
                distinct.drop("count"), min_length, seed_lengths[1:], max_bucket
            )
        )
    span_bounds = F.min("start").alias("first"), F.max("end").alias("last")
    by_piece = piece_spans.groupBy(col("text_key").alias("piece")).agg(*span_bounds)
    occurrences = skewed_pieces.select(
        "text_key", "start", digest(col("data")).alias("piece")
    )
    return spans.union(
        skew_join(occurrences, by_piece, ["piece"]).selectExpr(
            "text_key", "start + first", "start + last"
        )
    )


def _merge_spans(spans: pa.StructArray) -> np.ndarray:
    """Merge sorted spans that overlap or touch, returning a flat array of alternating start and end offsets."""
    starts = spans.field("start").to_numpy()
    max_ends = np.maximum.accumulate(spans.field("end").to_numpy())
    gaps = starts[1:] > max_ends[:-1]
    return np.stack(
        [starts[np.append(True, gaps)], max_ends[np.append(gaps, True)]], axis=1
    ).ravel()


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_list_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in split_batches(batches, "data", 16 * _SLICE_BYTES):
        removed_spans, deduped_texts = [], []
        for text, spans in zip(batch["data"].to_pylist(), batch["spans"]):
            bounds = _merge_spans(spans.values).tolist() if spans.is_valid else []
            removed_spans.append(list(zip(bounds[0::2], bounds[1::2])))
            deduped_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip([0, *bounds[1::2]], [*bounds[0::2], None])
                )
            )
        columns = {
            "removed": pa.array(removed_spans, span_list_type),
            "kept": pa.array(deduped_texts, batch["data"].type),
        }
        yield pa.record_batch({"doc_id": batch["doc_id"]} | columns)


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Deduplicate substrings, returning ``doc_id``, merged ``removed`` spans (``start``, exclusive ``end``) and ``kept`` bytes.

    A byte is removed if it lies in a window of ``min_length`` UTF-8 bytes that also occurs at another
    position, in any document. All occurrences are removed, so a duplicate row loses all its text unless
    that is shorter than ``min_length``. Null text is treated as empty. ``kept`` is binary because a span
    boundary can split a multi-byte character. ``max_bucket`` affects only the query plan, never the result.
    """
    if min_length < 2:
        raise ValueError("A repeat must be at least two bytes long.")
    texts = pack(docs).select(col("row_key").alias("text_key"), text_bytes())
    seed_lengths = sorted({max(min_length * eighths // 8, 1) for eighths in (2, 7, 8)})
    spans = materialize(
        _find_repeated_spans(texts, min_length, seed_lengths, max_bucket)
        .groupBy("text_key")
        .agg(sort_array(collect_set(struct("start", "end"))).alias("spans"))
    )
    texts_with_spans = texts.join(spans, "text_key", "left").select(
        "text_key.doc_id", "data", "spans"
    )
    schema = build_output_schema(
        texts_with_spans,
        "doc_id",
        "removed array<struct<start: long, end: long>>, kept binary",
    )
    return texts_with_spans.mapInArrow(_remove_spans, schema)
