"""Unique, deterministic surrogate ids, generated without numbering rows in a single task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, pmod, shiftright, xxhash64

from stationlake.errors import ConstraintError

_ID_BUCKETS = 65536
# New ids are allocated from a range of 2**_RANGE_BITS unused values.
_RANGE_BITS = 52


def surrogate_id(keys: Sequence[str]) -> Column:
    """Return a unique positive id for each row. ``keys`` must uniquely identify the row.

    Rows are hashed into buckets that are numbered independently and interleaved, so ids are not contiguous.
    """
    bucket = pmod(xxhash64(*keys), lit(_ID_BUCKETS))
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("long")
    )
    return (row_number - 1) * _ID_BUCKETS + bucket + 1


def _find_free_range(ids: DataFrame, column: str) -> int:
    # Safe to collect: there are only 4096 possible ranges.
    used_ranges = {
        row[0]
        for row in ids.select(shiftright(column, _RANGE_BITS)).distinct().collect()
    }
    for candidate in range(2 ** (63 - _RANGE_BITS)):
        if candidate not in used_ranges:
            return candidate << _RANGE_BITS
    raise ConstraintError(f"The values of {column} leave no free range for new rows.")


def _union_ids(tables: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            table.select(*(name for name in columns if name in table.columns))
            for table in tables
        ),
    )


def _update_max_ids(ids: DataFrame, max_ids: dict[str, int]) -> dict[str, int]:
    # Predicate pushdown uses Parquet statistics to skip row groups that contain no higher id.
    higher_ids = ids.filter(
        " OR ".join(f"{name} > {max_ids[name]}" for name in ids.columns)
    )
    new_max_ids = higher_ids.agg(
        *(greatest(F.max(name), lit(max_ids[name])).alias(name) for name in ids.columns)
    )
    return max_ids | new_max_ids.first().asDict()


def free_id_bases(
    tables: Sequence[DataFrame], columns: Sequence[str]
) -> dict[str, int]:
    """Return an offset per id column to which any ``surrogate_id`` can be added without a collision.

    An id counts as used if it appears in any of the tables, so a new row never reuses an id that an
    orphaned observation still references. Pass the table with the foreign keys last: it is scanned
    in full, while the others are searched only for higher ids.
    """
    *referenced_tables, referencing_table = tables
    max_ids = _update_max_ids(
        _union_ids([referencing_table], columns), dict.fromkeys(columns, 0)
    )
    if referenced_tables:
        max_ids = _update_max_ids(_union_ids(referenced_tables, columns), max_ids)
    ids = _union_ids(tables, columns)
    has_headroom = {name: max_ids[name] < 2**63 - 2**_RANGE_BITS for name in columns}
    return {
        name: max_ids[name] if has_headroom[name] else _find_free_range(ids, name)
        for name in columns
    }
