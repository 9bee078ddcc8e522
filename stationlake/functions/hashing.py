"""128-bit fingerprints for grouping large values by equality without shuffling the values themselves."""

from pyspark.sql import Column
from pyspark.sql.functions import array, bit_xor, lit, xxhash64

_SEEDS = (1, 2)


def row_fingerprint(*columns: Column | str) -> list[Column]:
    """Return the fingerprint of a row's values as two 64-bit hashes."""
    return [xxhash64(lit(seed), *columns) for seed in _SEEDS]


def group_fingerprint(*columns: Column | str) -> Column:
    """Aggregate a group of distinct rows into one order-independent fingerprint."""
    return array(*map(bit_xor, row_fingerprint(*columns)))
