"""Validate, deduplicate and upsert the manually entered station register."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, isnull, max_by, struct, when

from stationlake.functions.values import finite_or_null, is_blank
from stationlake.operators import hot_keys, ids
from stationlake.schema import STATION_ATTRIBUTES


def get_latest_entries(register: DataFrame) -> DataFrame:
    """Return the most recently entered attributes for each station name."""
    latest = max_by(struct(*STATION_ATTRIBUTES), struct("entered_at", "entry_id"))
    return register.groupBy("name").agg(latest.alias("facts")).select("name", "facts.*")


def with_fallbacks(register: DataFrame, sites: DataFrame) -> DataFrame:
    """Append ``sites`` as fallback entries with no timestamp, so any register entry for the name takes precedence."""
    return register.unionByName(
        sites.withColumnRenamed("station", "name"), allowMissingColumns=True
    )


def find_nameless_entries(register: DataFrame) -> DataFrame:
    """Return entries that are invalid because their name is null or blank."""
    return register.filter(is_blank("name"))


def violations(register: DataFrame) -> DataFrame:
    """Return rule, station and position for each entry whose name is missing or duplicates an earlier one."""
    named_entries = register.filter(~is_blank("name")).select("name", "entry_id")
    duplicates = hot_keys.find_duplicates(named_entries, ["name"], "entry_id").filter(
        "entry_id > first_member"
    )
    columns = ("name AS station", "entry_id AS position")
    missing = find_nameless_entries(register).selectExpr(
        "'name_missing' AS rule", *columns
    )
    return missing.unionByName(
        duplicates.selectExpr("'name_repeated' AS rule", *columns)
    )


def upsert_locations(
    register: DataFrame, locations: DataFrame, id_offset: int
) -> DataFrame:
    """Upsert the register into ``locations`` and return every station with the ``action`` taken.

    Existing stations keep their ids; new stations get ids above ``id_offset``.
    """
    attributes = struct(
        *(
            finite_or_null(attribute).alias(attribute)
            for attribute in STATION_ATTRIBUTES
        )
    )
    incoming = get_latest_entries(register.filter(~is_blank("name"))).select(
        "name", attributes.alias("entered")
    )
    existing = locations.select("name", "location_id", attributes.alias("stored"))
    action = (
        when(isnull("stored"), "inserted")
        .when(isnull("entered"), "kept")
        .when(expr("entered <=> stored"), "unchanged")
        .otherwise("updated")
    )
    return (
        existing.join(incoming, "name", "full")
        .select(
            "name",
            coalesce("location_id", id_offset + ids.surrogate_id(["name"])).alias(
                "location_id"
            ),
            coalesce("entered", "stored").alias("facts"),
            action.alias("action"),
        )
        .select("name", "location_id", "facts.*", "action")
    )
