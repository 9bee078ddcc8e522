"""Suffix sorting with hash-based comparisons.

A binary search over prefix hashes finds the longest common prefix (LCP) of two suffixes, and the next byte
determines their order, so a comparison takes logarithmic time. A bottom-up merge sort vectorises these
comparisons across many groups of suffixes. The result is verified against the raw bytes to catch hash collisions.
"""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stationlake.llm.buffers import HASH_BASE, PrefixHashes

Comparator = Callable[[np.ndarray, np.ndarray], np.ndarray]


class _Suffixes:
    """The byte strings ``data[start:end]``, addressed by index."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int
    ):
        self._starts = starts
        self._lengths = ends - starts
        self._width = int(self._lengths.max()) + 1
        self._data = np.pad(data, (0, self._width))
        self._hashes = PrefixHashes(data, base)

    def hashed_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's LCP length by comparing hashes. A collision can cause an overestimate."""
        left_starts = self._starts[left]
        right_starts = self._starts[right]
        limit = np.minimum(self._lengths[left], self._lengths[right])
        lcp = np.zeros_like(limit)
        for bit in reversed(range(self._width.bit_length())):
            length = np.minimum(lcp + (1 << bit), limit)
            is_match = self._hashes.of(
                left_starts, left_starts + length
            ) == self._hashes.of(right_starts, right_starts + length)
            lcp = np.where(is_match, length, lcp)
        return lcp

    def exact_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's exact LCP length by comparing bytes."""
        windows = sliding_window_view(self._data, self._width)
        mismatches = windows[self._starts[left]] != windows[self._starts[right]]
        mismatches[
            np.arange(len(left)), np.minimum(self._lengths[left], self._lengths[right])
        ] = True
        return mismatches.argmax(axis=1)

    def order_after(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Compare each pair given its LCP length: negative if ``left`` sorts first, zero if equal, otherwise positive."""

        def next_byte(suffix: np.ndarray) -> np.ndarray:
            return np.where(
                lcp < self._lengths[suffix],
                self._data[self._starts[suffix] + lcp].astype(int),
                -1,
            )

        return next_byte(left) - next_byte(right)


def _merge_sort(groups: np.ndarray, compare: Comparator) -> np.ndarray:
    """Return the sort order within each of the ``groups``. Merging binary-searches each element's position in the other run."""
    starts = np.searchsorted(groups, groups, "left")
    ends = np.searchsorted(groups, groups, "right")
    order = positions = np.arange(len(groups))
    width = 1
    while width < (ends - starts).max():
        left = positions - (positions - starts) % (2 * width)
        middle = np.minimum(left + width, ends)
        right = np.minimum(left + 2 * width, ends)
        in_right = positions >= middle
        low = np.where(in_right, left, middle)
        high = np.where(in_right, middle, right)
        while (active := np.flatnonzero(low < high)).size:
            probe = (low[active] + high[active]) // 2
            # Break ties in favour of the left run to keep the sort stable.
            precedes = compare(order[probe], order[active]) < in_right[active]
            low[active[precedes]] = probe[precedes] + 1
            high[active[~precedes]] = probe[~precedes]
        # Rank the target positions instead of assigning to them, so no element is lost if a collision makes two equal.
        order = order[np.argsort(positions + low - middle, kind="stable")]
        width = 2 * width
    return order


def suffix_array(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    groups: np.ndarray,
    base: int = HASH_BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and LCP array of the strings ``data[start:end]`` within ``groups``, which must be ascending.

    Each LCP entry is the prefix length shared with the previous string in sort order, or -1 for the first of a group.
    If verification finds adjacent strings out of order, the sort is retried with exact byte comparisons.
    """
    suffixes = _Suffixes(data, starts, ends, base)
    non_first = np.flatnonzero(groups[1:] == groups[:-1]) + 1
    lcp = np.full(len(groups), -1)
    for compute_lcp in (suffixes.hashed_extension, suffixes.exact_extension):
        order = _merge_sort(
            groups,
            lambda left, right: suffixes.order_after(
                left, right, compute_lcp(left, right)
            ),
        )
        lcp[non_first] = suffixes.exact_extension(
            order[non_first - 1], order[non_first]
        )
        if (
            suffixes.order_after(order[non_first - 1], order[non_first], lcp[non_first])
            <= 0
        ).all():
            break
    return order, lcp
