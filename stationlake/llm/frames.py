"""DataFrame helpers for document operators: row keys, passthrough columns and intermediate tables."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from stationlake.sources.scratch import staged

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PASSTHROUGH_PREFIX = "carried_"


def _packed_name(position: int, name: str) -> str:
    return (
        name.lower()
        if name.lower() in ("doc_id", "text")
        else f"{_PASSTHROUGH_PREFIX}{position}"
    )


def pack(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Return ``doc_id``, ``text``, ``required_cols`` and ``row_key``, with all other columns renamed by position.

    Positional names avoid collisions with an operator's own columns. ``row_key`` is never null and
    distinguishes different texts whose IDs are null or duplicated.
    """
    names = [name.lower() for name in docs.columns]
    packed_names = [_packed_name(position, name) for position, name in enumerate(names)]
    aliased_cols = [
        col(packed_names[names.index(name)]).alias(name) for name in required_cols
    ]
    # Match the key's type after a Parquet round trip. Otherwise a join would cast it and shuffle again.
    key_type = (
        f"struct<doc_id: {docs.dtypes[names.index('doc_id')][1]}, text_hash: long>"
    )
    row_key = struct("doc_id", xxhash64("text")).cast(key_type)
    return docs.toDF(*packed_names).select("*", *aliased_cols, row_key.alias("row_key"))


def passthrough_columns(packed: DataFrame) -> list[str]:
    """Return the names that ``pack`` assigned to the passthrough columns."""
    return [name for name in packed.columns if name.startswith(_PASSTHROUGH_PREFIX)]


def unpack(packed: DataFrame, original: DataFrame, *added_cols: str) -> DataFrame:
    """Undo ``pack(original)`` and append ``added_cols``, replacing any input columns with the same names."""
    retained = [
        (position, name)
        for position, name in enumerate(original.columns)
        if name.lower() not in added_cols
    ]
    return packed.select(
        *(col(_packed_name(position, name)).alias(name) for position, name in retained),
        *added_cols,
    )


def build_output_schema(rows: DataFrame, kept: str, added_fields: str) -> str:
    """Build a DDL schema string of the passthrough column ``kept`` followed by ``added_fields``."""
    return f"{kept} {rows.schema[kept].dataType.simpleString()}, {added_fields}"


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration for jobs that run inside the block."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a staging table in the shared directory and clean up the resulting shuffle files."""
    settings = rows.sparkSession.conf
    previous_value = settings.get(_DROP_SHUFFLE_FILES)
    settings.set(_DROP_SHUFFLE_FILES, "true")
    try:
        return staged(rows)
    finally:
        settings.set(_DROP_SHUFFLE_FILES, previous_value)
