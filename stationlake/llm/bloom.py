"""A size-bounded Bloom filter, built with Spark and probed with NumPy.

It is only used to prune non-matching rows before a join. Once it reaches its maximum size, the false
positive rate rises, but results are unaffected.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

# The filter size ranges from 512 kB to 64 MB. Each key sets three bits in the 64-bit word indexed by its high bits.
_MIN_INDEX_BITS, _MAX_INDEX_BITS = 16, 23
_BIT_SHIFTS = (20, 26, 32)


def build_filter(df: DataFrame, column: str) -> np.ndarray:
    """Build a Bloom filter from a column of 64-bit hashes."""
    index_bits = min(max(df.count().bit_length() + 1, _MIN_INDEX_BITS), _MAX_INDEX_BITS)
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(({column} >> {shift}) & 63))" for shift in _BIT_SHIFTS
        )
    )
    indices, masks = (
        df.groupBy(shiftrightunsigned(column, 64 - index_bits))
        .agg(bit_or(mask))
        .toArrow()
        .columns
    )
    bitset = np.zeros(2**index_bits, np.int64)
    bitset[indices.to_numpy()] = masks.to_numpy()
    return bitset.view(np.uint64)


def probe_filter(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the filter."""
    hashes = hashes.view(np.uint64)
    words = bitset[(hashes >> (65 - len(bitset).bit_length())).view(np.int64)]
    bits = reduce(
        np.bitwise_and, (words >> (hashes >> shift & 63) for shift in _BIT_SHIFTS)
    )
    return np.flatnonzero(bits & 1)
