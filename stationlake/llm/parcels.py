"""Pack small integer records into binary blocks for shuffling, where per-row overhead would dominate.

Entries are the columns of an array whose first row holds their keys. They are hash-partitioned into
buckets by key, and all entries of a batch that share a bucket are serialized as a single row.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationlake.llm.buffers import HASH_BASE, split_batches

SCHEMA = "bucket int, kind int, width int, data binary"
ENTRIES_PER_BUCKET = 1 << 19

_SLICE_BYTES = 1 << 20
_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "kind": pa.int32(), "width": pa.int32(), "data": pa.binary()}
)

# The (kind, entries) pairs of one bucket, ordered by kind and split into chunks of bounded size.
BucketEntries = Iterator[tuple[int, np.ndarray]]


def required_buckets(n_entries: int) -> int:
    """Return the number of buckets needed for ``n_entries`` entries."""
    return n_entries // ENTRIES_PER_BUCKET + 1


def serialize_entries(
    fields: Sequence[np.ndarray], n_buckets: int, kind: int = 0
) -> pa.RecordBatch:
    """Serialize entries into one row per non-empty bucket, using the first array in ``fields`` as the key."""
    entries = np.asarray(fields, np.int64)
    hashes = entries[0].astype(np.uint64) * np.uint64(HASH_BASE) >> 32
    buckets = (hashes * n_buckets >> 32).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    bucket_ids, starts = np.unique(buckets[order], return_index=True)
    # Group bytes by significance so that the high-order bytes compress well in the shuffle.
    byte_planes = (
        entries.take(order, axis=1)
        .view(np.uint8)
        .reshape(*entries.shape, 8)
        .transpose(0, 2, 1)
    )
    data = [
        chunk.tobytes()
        for chunk in np.split(np.ascontiguousarray(byte_planes), starts, axis=2)[1:]
    ]
    return pa.record_batch(
        [bucket_ids.tolist(), [kind] * len(data), [len(entries)] * len(data), data],
        schema=_ARROW_SCHEMA,
    )


def _decode_entries(chunks: list[np.ndarray]) -> np.ndarray:
    return np.ascontiguousarray(np.concatenate(chunks, axis=2).transpose(0, 2, 1)).view(
        np.int64
    )[:, :, 0]


def _deserialize_bucket(rows: Iterable[tuple]) -> BucketEntries:
    for kind, kind_rows in groupby(rows, itemgetter(1)):
        chunks, n_buffered = [], 0
        for *_, width, data in kind_rows:
            if n_buffered >= ENTRIES_PER_BUCKET:
                yield kind, _decode_entries(chunks)
                chunks, n_buffered = [], 0
            chunks.append(np.frombuffer(data, np.uint8).reshape(width, 8, -1))
            n_buffered += chunks[-1].shape[2]
        yield kind, _decode_entries(chunks)


def shuffle_and_map_buckets(
    serialized_df: DataFrame,
    bucket_fn: Callable[[BucketEntries], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition serialized entries by bucket and apply ``bucket_fn`` to each bucket."""

    def map_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches(batches, "data", _SLICE_BYTES)
            for row in zip(*batch.to_pydict().values())
        )
        for _, bucket_rows in groupby(rows, itemgetter(0)):
            yield from bucket_fn(_deserialize_bucket(bucket_rows))

    return (
        serialized_df.repartition("bucket")
        .sortWithinPartitions("bucket", "kind")
        .mapInArrow(map_buckets, schema)
    )


def sum_by_key(entries: np.ndarray) -> np.ndarray:
    """Group entries by key and sum the remaining fields."""
    entries = entries.take(np.argsort(entries[0]), axis=1)
    starts = np.flatnonzero(np.diff(entries[0], prepend=~entries[0, :1]))
    return np.vstack([entries[0, starts], np.add.reduceat(entries[1:], starts, axis=1)])
