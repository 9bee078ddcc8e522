"""Executor-side text utilities: size-bounded batches, flat byte buffers and substring hashes."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return slices of consecutive items whose total size, excluding the first item, is less than ``limit``."""
    chunk_starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=-1)
    )
    return [slice(start, end) for start, end in pairwise([*chunk_starts, len(sizes)])]


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + (ends - np.cumsum(lengths)).repeat(lengths)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` in ``column``, excluding its first row."""
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in chunk_by_size(
                pc.binary_length(batch[column]).to_numpy(), max_bytes
            )
        )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce batches so that all but the last have at least ``min_rows`` rows."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= min_rows:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that equal values of ``column`` share a batch. The input must be sorted by that column."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        keys = batch[column].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = [batch.slice(last_group_start)]
    yield from pending


def flatten_texts(
    texts: Sequence[bytes], prefix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, each preceded by ``prefix``, and return the byte array and boundary offsets."""
    offsets = np.cumsum([0, *(len(prefix) + len(text) for text in texts)])
    return np.frombuffer(prefix + prefix.join(texts), np.uint8), offsets


def search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a non-empty sorted array, returning an in-bounds index and a match flag for each value."""
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return indices, sorted_array[indices] == values


class PrefixHashes:
    """Polynomial prefix hashes modulo 2**64, for hashing any substring in constant time."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE):
        powers = np.cumprod(np.full(len(data), base, np.uint64))
        powers *= data
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(powers, out=self._sums[1:])
        inverses = np.full(len(data) + 1, pow(base, -1, 2**64), np.uint64)
        inverses[0] = 1
        self._shifts = np.cumprod(inverses, out=inverses)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Return the hash of ``data[start:end]`` for each start and end. Only the high bits are well mixed."""
        return (self._sums[ends] - self._sums[starts]) * self._shifts[starts]
