"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and deletion-variant signatures.

When split into ``distance // 2 + 1`` segments, two fingerprints within ``distance`` bits have a segment
that differs in at most one bit. They therefore share a signature: that segment itself, or the segment with
the differing bit replaced by a wildcard (Zhang et al., "HmSearch", 2013). An equi-join on signatures
finds every matching pair, and each candidate is verified by its Hamming distance.

Identical fingerprints are deduplicated before the search. Fingerprints that share a segment are grouped
into blocks of bounded size, and the edges between two blocks are immediately reduced to a spanning forest.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from stationlake.llm.buffers import chunk_by_size, concat_ranges, split_batches
from stationlake.llm.expressions import text_bytes
from stationlake.llm.frames import (
    passthrough_columns,
    pack,
    build_output_schema,
    materialize,
    unpack,
)
from stationlake.operators.components import connected_components
from stationlake.operators.hot_keys import top_n_per_group, skew_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 8192

_SEED = 42
_SLICE_BYTES = 1 << 22
_SMALL_PAIR_COUNT = 1 << 14
_MAX_PENDING_EDGES = 1 << 19


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash as a signed integer: the bitwise majority of its shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _compute_fingerprints(packed: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data", _SLICE_BYTES):
            fingerprints = [
                fingerprint(text, shingle_words) for text in batch["data"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    texts = packed.select("row_key", text_bytes())
    return materialize(
        texts.mapInArrow(
            fingerprint_batches,
            build_output_schema(texts, "row_key", "fingerprint long"),
        )
    )


def _spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce a (2, n) edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    src, dst = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_child = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_child], "other_node": nodes[roots[is_child]]}
    )


def _find_matching_ranges(
    left: np.ndarray, right: np.ndarray, bit_positions: Iterable[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``right`` sorted by the given bits, and the start and end of the range matching each ``left`` value on them."""
    mask = np.uint64(sum(1 << bit for bit in bit_positions)).view(np.int64)
    sorted_right = right[np.argsort(right & mask)]
    return sorted_right, *(
        np.searchsorted(sorted_right & mask, left & mask, side)
        for side in ("left", "right")
    )


def _candidate_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield candidate pairs covering all matches between two blocks, as (2, n) arrays of bounded size.

    In a very large corpus, random collisions fill the blocks. With the bits split into ``max_distance + 1``
    bands, matching fingerprints agree on at least one whole band, which prunes nearly all those comparisons.
    """
    if len(left) * len(right) <= _SMALL_PAIR_COUNT:
        yield np.stack([left.repeat(len(right)), np.tile(right, len(left))])
        return
    match_ranges = [
        _find_matching_ranges(left, right, range(band, 64, max_distance + 1))
        for band in range(max_distance + 1)
    ]
    # Near duplicates match in several bands, so fall back to a cross product when it yields fewer pairs.
    if sum((ends - starts).sum() for _, starts, ends in match_ranges) > len(left) * len(
        right
    ):
        match_ranges = [_find_matching_ranges(left, right, ())]
    for sorted_right, starts, ends in match_ranges:
        for rows in chunk_by_size(ends - starts, _MAX_PENDING_EDGES):
            yield np.stack(
                [
                    left[rows].repeat((ends - starts)[rows]),
                    sorted_right[concat_ranges(starts[rows], ends[rows])],
                ]
            )


def _verify_candidates(block_pairs: DataFrame, max_distance: int) -> DataFrame:
    def find_edges(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for left, right in zip(batch["members"], batch["other_members"]):
            for pairs in _candidate_pairs(
                left.values.to_numpy(), right.values.to_numpy(), max_distance
            ):
                yield pairs[
                    :,
                    np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
                    <= max_distance,
                ]

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pending, n_pending = [], 0
            for edges in find_edges(batch):
                pending.append(edges)
                n_pending += edges.shape[1]
                if n_pending > _MAX_PENDING_EDGES:
                    yield _spanning_forest(np.hstack(pending))
                    pending, n_pending = [], 0
            if n_pending:
                yield _spanning_forest(np.hstack(pending))

    return block_pairs.select("members", "other_members").mapInArrow(
        verify_batches, "node long, other_node long"
    )


def _split_into_segments(fingerprints: DataFrame, n_segments: int) -> DataFrame:
    """Explode each ``fingerprint`` into one row per segment, with its bit offset (``segment``), ``width`` and ``bits``."""
    segments = [
        struct(
            lit(low).alias("segment"),
            lit(high - low).alias("width"),
            shiftrightunsigned("fingerprint", low)
            .bitwiseAND(2 ** (high - low) - 1)
            .alias("bits"),
        )
        for low, high in pairwise(64 * i // n_segments for i in range(n_segments + 1))
    ]
    return fingerprints.select("fingerprint", inline(array(*segments)))


def _wildcard_signatures(blocks: DataFrame) -> DataFrame:
    """Explode each block into one row per ``wildcard``: a single-bit mask cleared from ``bits``, or zero for none."""
    return (
        blocks.withColumn("position", explode(sequence(lit(0), "width")))
        .withColumn(
            "wildcard", expr("if(position < width, shiftleft(1L, position), 0)")
        )
        .selectExpr(
            "segment",
            "wildcard",
            "bits & ~wildcard AS bits",
            "bits & wildcard AS hidden",
            "block",
            "members",
        )
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges (``node``, ``other_node``) that span each near-duplicate cluster of distinct ``fingerprint`` values."""
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be between 0 and 63 bits.")
    segments = _split_into_segments(fingerprints, max(max_distance // 2 + 1, 2))
    block_counts = segments.groupBy("segment", "bits").agg(
        ceil(count("*") / block_size).alias("n_blocks")
    )
    hot_keys = materialize(block_counts.filter("n_blocks > 1"))
    n_blocks = coalesce("n_blocks", lit(1))
    blocks = materialize(
        segments.join(hot_keys, ["segment", "bits"], "left")
        .withColumn("block", pmod(xxhash64("fingerprint"), n_blocks))
        .repartition("segment", "bits", "block")
        .groupBy("segment", "width", "bits", "block")
        .agg(collect_list("fingerprint").alias("members"))
    )
    # Equal segments join on the zero wildcard, so other wildcards only need to pair segments whose masked bit differs.
    left_signatures = _wildcard_signatures(blocks).filter("hidden = 0")
    right_signatures = (
        _wildcard_signatures(blocks)
        .filter("hidden = wildcard")
        .withColumnsRenamed({"block": "other_block", "members": "other_members"})
        .join(hot_keys, ["segment", "bits"], "left")
        .withColumn("block", explode(sequence(lit(0), n_blocks - 1)))
        .filter(
            "wildcard != 0 OR block < other_block OR block = other_block AND size(other_members) > 1"
        )
    )
    # Verify pairs of singleton blocks within the join to discard false positives early.
    block_pairs = left_signatures.join(
        right_signatures.hint("merge"), ["segment", "wildcard", "bits", "block"]
    ).filter(
        f"size(members) + size(other_members) > 2 OR bit_count(members[0] ^ other_members[0]) <= {max_distance}"
    )
    return materialize(_verify_candidates(block_pairs, max_distance))


def _find_cluster_representatives(
    packed: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and, per distinct fingerprint, its cluster representative's ``row_key`` as ``leader``."""
    fingerprints = _compute_fingerprints(packed, shingle_words)
    sort_key = struct(col("row_key.doc_id").isNull().alias("lacks_id"), "row_key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("eldest"))
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance, block_size)
    ).withColumnRenamed("node", "fingerprint")
    clustered = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    representatives = clustered.groupBy("component").agg(
        F.min("eldest")["row_key"].alias("leader")
    )
    return fingerprints, skew_join(clustered, representatives, ["component"]).select(
        "fingerprint", "leader"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the row's connected component.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Text with too few words forms one
    shingle. Text without words has fingerprint zero and is matched like any other. Sharing an id does not
    by itself connect rows, and ``component_id`` is null only if every id in the cluster is null.
    """
    fingerprints, representatives = _find_cluster_representatives(
        pack(docs), shingle_words, max_distance, block_size
    )
    clustered = fingerprints.join(representatives, "fingerprint")
    return clustered.select(
        "row_key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep one row per cluster with all its columns, choosing the smallest id and breaking ties deterministically."""
    packed = pack(docs)
    _, representatives = _find_cluster_representatives(
        packed, shingle_words, max_distance, block_size
    )
    representative_keys = representatives.select(
        col("leader").alias("row_key")
    ).distinct()
    unique_rows = top_n_per_group(
        packed,
        ["row_key"],
        [struct("doc_id", *passthrough_columns(packed)).cast("string")],
    )
    return unpack(unique_rows.join(representative_keys, "row_key", "left_semi"), docs)
