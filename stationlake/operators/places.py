"""Look up stations by name using case-insensitive literal substring matching (no wildcards)."""

from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    collect_set,
    count,
    explode,
    expr,
    left,
    lit,
    lower,
)

from stationlake.operators import hot_keys, shortlists
from stationlake.operators.reports import get_latest_months_by_station
from stationlake.sources.store import Store

_PREFIX_LENGTHS = (1, 2, 4, 8, 16, 32)


def find_first_match(locations: DataFrame, search_term: str) -> Row | None:
    """Return the station with the lowest id whose name contains ``search_term``, or None if there is no match."""
    return (
        locations.filter(lower("name").contains(lower(lit(search_term))))
        .orderBy("location_id")
        .first()
    )


def match_hints(hints: DataFrame, locations: DataFrame) -> DataFrame:
    """Return ``n_matches`` and the first matching station for each lower-cased ``hint`` found in a name.

    To avoid a cross join of hints and names, each hint's prefix (``anchor``) is matched against name n-grams
    to determine which substring lengths to extract at each position. The substrings are counted and then
    equi-joined to the full hints, so the cost scales with the total length of the names.
    """
    prefix_lengths = lit(list(_PREFIX_LENGTHS))
    hints = hints.select("hint").distinct()
    prefix_length = array_max(
        F.filter(prefix_lengths, lambda length: length <= F.length("hint"))
    )
    prefixes = hints.groupBy(left("hint", prefix_length).alias("anchor")).agg(
        collect_set(F.length("hint")).alias("hint_lengths")
    )
    names = locations.select("location_id", lower("name").alias("text"))
    ngrams = (
        names.withColumn("length", explode(prefix_lengths))
        .filter("length <= length(text)")
        .withColumn("start", expr("explode(sequence(1, length(text) - length + 1))"))
        .selectExpr("location_id", "start", "substring(text, start, length) AS anchor")
        # Force a sort-merge join: Spark estimates the n-grams to be no larger than the names and would broadcast them.
        .hint("merge")
    )
    return (
        hot_keys.skew_join(ngrams, prefixes, ["anchor"])
        .join(names, "location_id")
        .withColumn("hint_length", explode("hint_lengths"))
        .withColumn("hint", expr("substring(text, start, hint_length)"))
        # Keep only the first occurrence of the substring so each name is counted once.
        .filter("length(hint) = hint_length AND instr(text, hint) = start")
        .groupBy("hint")
        .agg(count("*").alias("n_matches"), F.min("location_id").alias("location_id"))
        .join(hints, "hint")
        .join(locations.select("location_id", "name"), "location_id")
    )


def get_latest_months_for_stations(
    store: Store, stations: DataFrame, n: int
) -> DataFrame:
    """Return the latest ``n`` months for each given station, without joining other stations' metric values."""
    station_ids = stations.select("location_id").distinct()
    filtered_store = replace(
        store,
        observations=store.observations.join(station_ids, "location_id", "left_semi"),
    )
    return get_latest_months_by_station(
        shortlists.shortlist_latest_by_station(filtered_store, n), store.locations, n
    )
