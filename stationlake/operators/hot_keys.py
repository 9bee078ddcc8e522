"""Skew-resistant grouping and join operations for data with hot keys.

A plain window or join on a hot key would send all its rows to a single task. These helpers
reduce the group before the shuffle, salt the key, or avoid the shuffle entirely.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit, pmod, xxhash64

from stationlake.sources.scratch import checkpoint

SALTS = 1024
# Bloom filter size in 64-bit words. Gives a 2% false positive rate with ten million keys.
FILTER_WORDS = 2**21


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    For ``n`` up to 1,000, Spark applies the limit in every task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(f"place <= {n}")


def find_duplicates(rows: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Return rows with duplicate keys, adding each group's ``first_member`` and ``n_members``.

    ``id_column`` identifies and orders the rows within a group. Its hash salts both the aggregation
    and the join back to the input.
    """
    salted = rows.withColumn("salt", pmod(xxhash64(id_column), lit(SALTS)))
    group_window = Window.partitionBy(*keys)
    group_stats = (
        salted.groupBy(*keys, "salt")
        .agg(F.min(id_column).alias("lowest"), count("*").alias("n"))
        .select(
            *keys,
            "salt",
            F.min("lowest").over(group_window).alias("first_member"),
            F.sum("n").over(group_window).alias("n_members"),
        )
        .filter("n_members > 1")
    )
    return salted.join(group_stats, [*keys, "salt"]).drop("salt")


def _bloom_filter(lookup_keys: DataFrame) -> tuple[DataFrame, Column]:
    """Build a Bloom filter of ``lookup_keys``. Return its non-zero words and the membership join condition."""
    key_hash = f"xxhash64({', '.join(lookup_keys.columns)})"
    word_index = f"pmod({key_hash}, {FILTER_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))" for shift in (40, 46, 52)
    )
    words = lookup_keys.groupBy(expr(word_index).alias("filter_place")).agg(
        expr(f"bit_or({mask}) AS filter_word")
    )
    return words, expr(f"{word_index} = filter_place AND (({mask}) & ~filter_word) = 0")


def bloom_prefilter(rows: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Keep rows that may match ``lookup_keys``, using a bounded-size Bloom filter to avoid shuffling them."""
    words, may_match = _bloom_filter(lookup_keys)
    return rows.join(broadcast(words), may_match, "left_semi")


def bloom_split(rows: DataFrame, lookup_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that pass ``bloom_prefilter`` and the rest. Rows with the same key stay together.

    A shuffle join would send a hot key to one task, and a subsequent aggregation would inherit that skew.
    """
    words, may_match = _bloom_filter(lookup_keys)
    words = checkpoint(words)
    if words.isEmpty():
        return rows.limit(0), rows
    return rows.join(broadcast(words), may_match, "left_semi"), rows.join(
        broadcast(words), may_match, "left_anti"
    )


def skew_join(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a summary with one row per key, allowing Spark to split skewed partitions.

    Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
    Without the rebalance hint, a summary just grouped by the join keys would not be shuffled again.
    """
    return rows.join(summary.hint("rebalance"), list(keys), how)
