"""Find station names that are missing from the store and fuzzy-match them to stored stations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    expr,
    least,
    lit,
    lower,
    md5,
    regexp_replace,
    struct,
    unhex,
)

from stationlake.functions.values import is_blank, trim_whitespace
from stationlake.operators import hot_keys


def find_unknown_names(
    lines: DataFrame, register: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return each ``name`` with no exact match in ``locations``, with ``in_files`` and ``in_register`` flags."""
    file_station_names = lines.select(
        col("station").alias("name"), lit(True).alias("is_file")
    )
    register_names = register.select("name", lit(False).alias("is_file"))
    return (
        file_station_names.unionByName(register_names)
        .filter(~is_blank("name"))
        .groupBy("name")
        .agg(
            bool_or("is_file").alias("in_files"),
            bool_or(~col("is_file")).alias("in_register"),
        )
        .join(locations, "name", "left_anti")
    )


def _normalise_name(name: Column) -> Column:
    return regexp_replace(lower(trim_whitespace(name)), r"\s+", " ")


def _hash_edit_patterns(names: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Hash each normalised name and its variants with one wildcard substituted or inserted.

    Two names share a pattern if and only if their edit distance is at most 1. ``gap`` is the
    wildcard's position, or 0 for the unmodified name.
    """
    without_character = expr("if(gap = 0, text, overlay(text, '', gap, 1))")
    return (
        names.withColumn("text", _normalise_name(col("name")))
        .withColumn("gap", expr("explode(sequence(0, length(text) + 1))"))
        .withColumn("rest", explode(array("text", without_character)))
        .select(*passthrough_columns, "gap", unhex(md5("rest")).alias("rest"))
    )


def with_suggested_station(names: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the station whose name matches after normalising case and whitespace, falling back to edit distance 1.

    Stations are deduplicated to the lowest id per pattern and matched with an equi-join. This avoids
    pairwise comparison, so the cost scales with the total length of the names.
    """
    station_patterns = (
        _hash_edit_patterns(locations, "location_id")
        .groupBy("gap", "rest")
        .agg(F.min("location_id").alias("location_id"))
    )
    best_matches = (
        # Force a sort-merge join: Spark estimates the patterns as no larger than the names and would broadcast them.
        hot_keys.skew_join(
            _hash_edit_patterns(names, "name").hint("merge"),
            station_patterns,
            ["gap", "rest"],
        )
        .groupBy("name")
        .agg(
            F.min(struct(least("gap", lit(1)).alias("n_edits"), "location_id")).alias(
                "closest"
            )
        )
        .select("name", "closest.*")
        .join(
            locations.select("location_id", col("name").alias("stored_name")),
            "location_id",
        )
    )
    return names.join(best_matches, "name", "left").select(
        *names.columns, "location_id", "stored_name", "n_edits"
    )
