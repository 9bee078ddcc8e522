"""Jobs that build, update and export the four-table store.

Each job publishes its tables atomically in one release, so readers never see a partially updated
store. ``store_dir`` specifies the store to update when it is not in the data directory.
``buckets`` sets the bucket count for the two large tables; one bucket per four million readings
is a good choice. A merge that publishes to the store's own directory rewrites only the changed decades.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from stationlake.operators import (
    compaction,
    feed_audit,
    ids,
    loading,
    merging,
    parsing,
    register,
    reports,
    versions,
)
from stationlake.schema import SCHEMAS
from stationlake.sources import tidy_csv
from stationlake.sources.releases import Release, resolve_paths, publishing
from stationlake.sources.scratch import cached, checkpoint, discarding_staged, staged
from stationlake.sources.store import (
    Store,
    read_store,
    make_store_writer,
    updating,
    write_changes,
    write_store,
)
from stationlake.sources.tables import (
    read_parsed_records,
    read_register,
    read_station_lines,
    read_table,
    read_tidy_lines,
)
from stationlake.sources.wide import write_wide_table

_STORE_STATS = ("n_observations", "first_year", "last_year")


def _collect_load_stats(store: Store) -> dict:
    rows = [row.asDict() for row in reports.summarise_load(store).collect()]
    if not rows:
        return {"n_observations": 0}
    latest_rows = [
        {name: value for name, value in row.items() if name not in _STORE_STATS}
        for row in rows
    ]
    return {
        **{name: rows[0][name] for name in _STORE_STATS},
        "latest_rows": latest_rows,
    }


def _load_months(
    months: DataFrame, entries: DataFrame, buckets: int | None, release: Release
) -> Store:
    """Write parsed records, one per station-month, to a new store."""
    with cached(months.select("station", *loading.TIDY_FIELDS)) as months:
        store = loading.create_store(
            months, months, entries, make_store_writer(release, buckets)
        )
    release.report(**_collect_load_stats(store))
    return store


def _load_tidy_lines(
    lines: DataFrame, entries: DataFrame, buckets: int | None, release: Release
) -> Store:
    """Write stations with valid files to a new store, and list the others in ``failed_stations``."""
    with cached(loading.parse_body_lines(lines)) as parsed_lines:
        failures = release.write(failed_stations=loading.failed_stations(parsed_lines))[
            "failed_stations"
        ]
        failed_stations = failures.select("station")
        valid_stations = (
            lines.select("station")
            .distinct()
            .join(failed_stations, "station", "left_anti")
        )
        store = loading.create_store(
            valid_stations, parsed_lines, entries, make_store_writer(release, buckets)
        )
    release.report(
        **_collect_load_stats(store),
        n_failed_stations=failed_stations.distinct().count(),
    )
    return store


def load_star_schema(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load tidy CSV files into a new store, all-or-nothing per station, and return its content.

    A station with an invalid line or a duplicate month is listed in the ``failed_stations`` table. If the
    directory has no tidy files, the job loads the current versions of the records that
    ``parse_station_files`` published there.
    """
    entries = read_register(spark, data_dir, required=False)
    parsed_records = read_parsed_records(spark, data_dir)
    with publishing(spark, output) as release:
        if parsed_records is None:
            store = _load_tidy_lines(
                read_tidy_lines(spark, data_dir), entries, buckets, release
            )
        else:
            store = _load_months(
                versions.latest_lines(parsed_records), entries, buckets, release
            )
    return loading.store_content(store)


def rebuild_from_raw_files(
    spark: SparkSession,
    data_dir: str,
    *,
    facts_from_headers: bool = False,
    exclude_provisional: bool = False,
    buckets: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the store from raw files via tidy CSV, and return a summary of each station.

    Fails, keeping any earlier output, if no file contains a record. With ``facts_from_headers``, a station
    that is not in the register gets its coordinates and elevation from its file headers. With
    ``exclude_provisional``, provisional lines are filtered out, so each month uses its latest final version
    or is omitted.
    """
    lines = read_station_lines(spark, data_dir)
    if exclude_provisional:
        lines = lines.filter(~parsing.is_provisional())
    entries = read_register(spark, data_dir, required=False)
    if facts_from_headers:
        entries = register.with_fallbacks(entries, feed_audit.header_sites(lines))
    parsing.require_records(lines)
    with publishing(spark, output) as release:
        path = f"{release.path}/{tidy_csv.TIDY_RECORDS}"
        tidy_csv.write_records(versions.get_current_versions(lines), path)
        store = _load_months(
            tidy_csv.read_records(spark, path), entries, buckets, release
        )
    return loading.station_summaries(store)


def verify_load(
    spark: SparkSession, data_dir: str, *, n: int = reports.VERIFIED_ROWS
) -> DataFrame:
    """Return the store's latest readings with its observation count and year range."""
    return reports.summarise_load(read_store(spark, data_dir, needs_locations=False), n)


def upsert_files_into_store(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert stations and monthly records from the raw files into the store.

    Returns every month after the merge with its action: inserted, updated, unchanged or kept. Stations,
    dates and observations keep their ids, and the upsert is idempotent.
    """
    months = versions.get_current_versions(read_station_lines(spark, data_dir))
    with updating(spark, store_dir or data_dir, output) as release:
        merge_plan = merging.plan_merge(
            read_store(spark, store_dir or data_dir), months
        )
        write_changes(merge_plan.store, merging.table_changes(merge_plan), release)
    return merging.months_with_actions(merge_plan)


def reload_from_newest_file(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Overwrite the date range covered by each station's latest file, deleting months the file omits.

    Unlike an upsert, this lets a station retract a month. Files with no data are skipped. Returns the
    number of months replaced, inserted and deleted per station.
    """
    months = versions.newest_file_months(read_station_lines(spark, data_dir))
    with updating(spark, store_dir or data_dir, output) as release:
        merge_plan = merging.plan_merge(
            read_store(spark, store_dir or data_dir), months, replacing=True
        )
        deleted = staged(merging.withdrawn_observations(merge_plan))
        store = write_changes(
            merge_plan.store, merging.table_changes(merge_plan, deleted), release
        )
    return merging.reload_summaries(store, merge_plan.months, deleted)


def upsert_station_register(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert manually entered station metadata into ``locations``; unnamed entries go to ``rejected_entries``.

    The latest entry for each name takes precedence, including its nulls. Returns every station with its
    action: inserted, updated, unchanged or kept.
    """
    entries = read_register(spark, data_dir)
    store_dir = store_dir or data_dir
    with updating(spark, store_dir, output) as release:
        locations = read_table(spark, store_dir, "locations")
        tables_with_location_id = [locations]
        if resolve_paths(spark, store_dir, "observations.parquet"):
            tables_with_location_id.append(read_table(spark, store_dir, "observations"))
        id_base = ids.free_id_bases(tables_with_location_id, ["location_id"])[
            "location_id"
        ]
        merged = checkpoint(register.upsert_locations(entries, locations, id_base))
        release.write(
            locations=merged.select(*locations.columns),
            rejected_entries=register.find_nameless_entries(entries),
        )
    return merged


@discarding_staged()
def compact_store(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Rewrite the store with one metrics row per reading, bucketed only if ``buckets`` is set.

    Readings are unchanged, and stations, dates and observations keep their ids. Orphaned rows move
    to ``set_aside_observations`` and ``set_aside_weather_metrics``. Returns each large table's row
    counts before and after compaction, and its number of orphaned rows.
    """
    with updating(spark, data_dir, output) as release:
        before = read_store(spark, data_dir)
        compacted, orphans = compaction.compact_tables(before)
        orphan_tables = {f"set_aside_{table}": df for table, df in orphans.items()}
        after = write_store(compacted.in_buckets(buckets), release, **orphan_tables)
    written_orphans = {
        table: release.read(f"set_aside_{table}", SCHEMAS[table]) for table in orphans
    }
    return compaction.row_counts(
        n_before=before.tables(), n_after=after.tables(), n_set_aside=written_orphans
    )


def export_wide_readings(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Denormalise the store into one wide table so reports need no joins; report the excluded row count.

    An observation is excluded if its station, date or metrics row is missing from the store.
    ``sources.wide`` can read a single year or station without a full scan.
    """
    store = read_store(spark, data_dir)
    with publishing(spark, output) as release:
        wide_table = write_wide_table(store.named_readings(), release)
        n_stored = store.observations.agg(count("*")).scalar()
        counts = wide_table.agg(count("*").alias("n_exported")).withColumn(
            "n_left_out", n_stored - col("n_exported")
        )
        release.report(**counts.first().asDict())
    return wide_table
