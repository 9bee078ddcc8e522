"""The store, a four-table star schema, and the denormalised readings that reports query.

The store's keys imply two size bounds that the operators rely on. ``date_time`` has at most one
row per four-digit year and two-digit month: a million in the worst case and about two thousand
in practice. A station has at most one observation per date, so each per-station group is also
bounded by the number of dates, regardless of the number of stations.

Joins between tables that grow with the readings use a sort-merge hint. Spark estimates a table's size
from its compressed files and would otherwise broadcast millions of rows. These tables can be written
with the same bucket spec, so that joining them needs no shuffle.
"""

import heapq
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit

from stationlake.errors import ConcurrentUpdateError, MissingInputError
from stationlake.functions.periods import decade
from stationlake.functions.values import finite_columns
from stationlake.schema import FLAG_BY_METRIC, FLAGS, METRICS, SCHEMAS
from stationlake.sources import decades, folders
from stationlake.sources.buckets import Buckets
from stationlake.sources.releases import Release, TableWriter, resolve_paths, publishing
from stationlake.sources.scratch import run_concurrently
from stationlake.sources.tables import create_empty_df
from stationlake.sources.wide import has_wide_table, read_wide_table

LARGE_TABLES = ("weather_metrics", "observations")
STORE_TABLES = ("locations", "date_time", *LARGE_TABLES)

_MAX_ID_RANGES = 8
_SORT_KEYS = {"weather_metrics": "metric_id", "observations": "location_id"}


def _bucket_spec(n_buckets: int | None) -> Buckets | None:
    return Buckets("metric_id", n_buckets) if n_buckets else None


@dataclass(frozen=True)
class Store:
    """The station, date and metric tables, and the ``observations`` fact table that links them.

    ``buckets`` is the bucket spec of the two large tables and is preserved when a modified store is rewritten.
    ``paths`` maps each table to the path it was read from.
    """

    locations: DataFrame
    date_time: DataFrame
    weather_metrics: DataFrame
    observations: DataFrame
    buckets: Buckets | None = None
    paths: dict[str, str] = field(default_factory=dict)

    def in_buckets(self, n_buckets: int | None) -> "Store":
        """Return a copy that will be written with ``n_buckets`` buckets, or unbucketed if None."""
        return replace(self, buckets=_bucket_spec(n_buckets))

    def tables(self) -> dict[str, DataFrame]:
        """Return the four tables, keyed by name."""
        return {table: getattr(self, table) for table in STORE_TABLES}

    def values(self) -> DataFrame:
        """Return ``weather_metrics`` with missing values as null and flags as booleans."""
        flags = {flag: expr(f"{flag} <=> 1") for flag in FLAGS}
        return self.weather_metrics.withColumns({**finite_columns(METRICS), **flags})

    def dated_observations(self) -> DataFrame:
        """Return observations with their year, month and season."""
        return self.observations.join(broadcast(self.date_time), "date_id")

    def readings(self) -> DataFrame:
        """Join observations to their dates and metrics, including observations of unknown stations."""
        return self.dated_observations().join(self.values().hint("merge"), "metric_id")

    def named_readings(self) -> DataFrame:
        """Return the readings of known stations, with the station's attributes and its name as ``station``."""
        return self.readings().join(
            self.locations.withColumnRenamed("name", "station"), "location_id"
        )

    def of_station(self, location_id: int) -> "Store":
        """Return the store with its observations and metrics filtered to one station.

        The station's metric ids are bounded by the number of dates. They are split at the largest gaps into
        a few ranges and pushed down to the scan, so Parquet statistics let it skip most of ``weather_metrics``.
        """
        station_df = self.observations.filter(col("location_id") == location_id)
        ids = sorted(
            station_df.select("metric_id").dropna().toArrow()["metric_id"].to_pylist()
        )
        splits = heapq.nlargest(
            _MAX_ID_RANGES - 1, range(1, len(ids)), key=lambda i: ids[i] - ids[i - 1]
        )
        ranges = [
            f"metric_id BETWEEN {ids[a]}L AND {ids[b - 1]}L"
            for a, b in pairwise(sorted({0, *splits, len(ids)}))
        ]
        metrics_df = self.weather_metrics.filter(" OR ".join(ranges) or "false")
        return replace(
            self,
            observations=station_df,
            weather_metrics=metrics_df.join(
                broadcast(station_df), "metric_id", "left_semi"
            ),
        )

    def create_views(self) -> None:
        """Register the four tables and ``readings`` as temporary views with the same names."""
        for name, df in {**self.tables(), "readings": self.readings()}.items():
            df.createOrReplaceTempView(name)


@dataclass(frozen=True)
class TableChange:
    """A change set for a large table: a column of ids to delete, and rows to insert with their ``decade``."""

    removed: DataFrame
    added: DataFrame

    def applied_to(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` with the deletes and inserts applied."""
        retained_df = rows.join(self.removed, self.removed.columns, "left_anti")
        return retained_df.select(*rows.columns).union(self.added.select(*rows.columns))


ReadingsSource = Callable[[Callable[[Store], DataFrame]], DataFrame]


def _resolve_table_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    paths = resolve_paths(
        spark, folder, *(f"{table}.parquet" for table in STORE_TABLES)
    )
    return {name.removesuffix(".parquet"): path for name, path in paths.items()}


def read_store(
    spark: SparkSession, folder: str, *, needs_locations: bool = True
) -> Store:
    """Read a snapshot of the current store. Releases published later do not affect it."""
    paths = _resolve_table_paths(spark, folder)
    bucket_specs = {
        table: Buckets.of_table(spark, paths[table])
        for table in LARGE_TABLES
        if table in paths
    }

    def load_table(table: str) -> DataFrame:
        if buckets := bucket_specs.get(table):
            return buckets.read(spark, paths[table], SCHEMAS[table])
        if table in paths:
            return spark.read.schema(SCHEMAS[table]).parquet(
                *decades.resolve_read_paths(spark, paths[table])
            )
        if table == "locations" and not needs_locations:
            return create_empty_df(spark, SCHEMAS[table])
        raise MissingInputError(
            f"There is no store in {folder}: it lacks the {table} table. "
            "Build one with rebuild_from_raw_files or load_star_schema."
        )

    return Store(*map(load_table, STORE_TABLES), bucket_specs["observations"], paths)


def _mask_estimates(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: expr(f"if(int({flag}) = 1, NULL, {name})")
            for name, flag in FLAG_BY_METRIC.items()
        }
    )


def _resolve_station_id(station: str, lookup_df: DataFrame) -> int:
    match = lookup_df.filter(col("name") == station).select("location_id").first()
    if match is None:
        raise MissingInputError(f"There is no station named {station!r}.")
    return match.location_id


def open_readings(
    spark: SparkSession,
    folder: str,
    *,
    station: str | None = None,
    exclude_estimated: bool = False,
) -> ReadingsSource:
    """Open a snapshot of the folder's store, falling back to its wide export if there is no store.

    Returns a callable that takes a store query, such as ``Store.readings``, and returns the readings,
    filtered to ``station`` if one is given. With ``exclude_estimated``, estimated values are treated
    as missing.
    """
    apply_mask = _mask_estimates if exclude_estimated else lambda rows: rows
    try:
        store = read_store(spark, folder, needs_locations=False)
    except MissingInputError:
        if not has_wide_table(spark, folder):
            raise
        wide = apply_mask(read_wide_table(spark, folder))
        filtered = (
            wide
            if station is None
            else wide.filter(col("location_id") == _resolve_station_id(station, wide))
        )
        return lambda _: filtered
    if station is not None:
        store = store.of_station(_resolve_station_id(station, store.locations))
    return lambda query: query(
        replace(store, weather_metrics=apply_mask(store.weather_metrics))
    )


def read_readings(
    spark: SparkSession,
    folder: str,
    query: Callable[[Store], DataFrame] = Store.readings,
    **options,
) -> DataFrame:
    """Return the readings from ``open_readings``. A report that needs only a few can pass a cheaper ``query``."""
    return open_readings(spark, folder, **options)(query)


def make_store_writer(release: Release, n_buckets: int | None) -> TableWriter:
    """Return a function that writes store tables to the release, bucketing the large ones if ``n_buckets`` is set."""
    return partial(release.write, dict.fromkeys(LARGE_TABLES, _bucket_spec(n_buckets)))


def write_store(store: Store, release: Release, **extra_tables: DataFrame) -> Store:
    """Write the four tables and any extra tables, and return a store backed by the written files."""
    written = release.write(
        dict.fromkeys(LARGE_TABLES, store.buckets), **store.tables(), **extra_tables
    )
    return replace(store, **{table: written[table] for table in STORE_TABLES})


def _with_decades(store: Store, table: str) -> DataFrame:
    """Add ``decade`` to a large table: the decade of each row's earliest observation, or 0 if it has no date."""
    dates_df = broadcast(store.date_time.select("date_id", decade()))
    df = store.observations.join(dates_df, "date_id", "left")
    if table == "weather_metrics":
        min_decade_df = df.groupBy("metric_id").agg(F.min("decade").alias("decade"))
        df = store.weather_metrics.join(
            min_decade_df.hint("merge"), "metric_id", "left"
        )
    return df.select(
        *store.tables()[table].columns, coalesce("decade", lit(0)).alias("decade")
    )


def _write_changed_decades(
    store: Store, table: str, change: TableChange, release: Release
) -> DataFrame:
    spark = release.spark
    schema = SCHEMAS[table]
    path = release.table_path(table)
    partitions = decades.list_partitions(spark, store.paths[table])
    if partitions is None:
        df, partitions = _with_decades(store, table), {}
    else:
        removed_df = decades.read(spark, list(partitions.values()), schema).join(
            change.removed, change.removed.columns
        )
        affected = (
            removed_df.select("decade")
            .union(change.added.select("decade"))
            .distinct()
            .collect()
        )
        df = decades.read(
            spark,
            [
                partitions.pop(row.decade)
                for row in affected
                if row.decade in partitions
            ],
            schema,
        )
    decades.write(change.applied_to(df), path, [_SORT_KEYS[table]], partitions)
    return spark.read.schema(schema).parquet(*decades.resolve_read_paths(spark, path))


def write_changes(
    store: Store, changes: dict[str, TableChange], release: Release
) -> Store:
    """Apply changes to the store's large tables, write the result and return the updated store.

    A release in the store's own folder is incremental: it rewrites only the changed decade partitions, or
    nothing if there are no changes. The first such release rewrites the tables in full to partition them.
    A release in another folder or of a bucketed store is also a full rewrite.
    """
    output_dir = folders.qualify_path(release.spark, release.path).rpartition("/")[0]
    source_dir = folders.qualify_path(
        release.spark, store.paths["observations"]
    ).rpartition("/")[0]
    in_place = re.fullmatch(f"{re.escape(output_dir)}(/release-[^/]+)?", source_dir)
    if (
        in_place
        and changes["observations"].added.isEmpty()
        and changes["observations"].removed.isEmpty()
    ):
        return store
    if store.buckets or not in_place:
        updated_tables = {
            table: change.applied_to(store.tables()[table])
            for table, change in changes.items()
        }
        return write_store(replace(store, **updated_tables), release)
    steps = {
        table: partial(_write_changed_decades, store, table, change, release)
        for table, change in changes.items()
    }
    small_tables = release.write(locations=store.locations, date_time=store.date_time)
    return replace(store, **small_tables, **run_concurrently(release.spark, steps))


@contextmanager
def updating(
    spark: SparkSession, store_dir: str, output: str | None
) -> Iterator[Release]:
    """Like ``publishing``, with an optimistic concurrency check for updates to the store in ``store_dir``.

    If another run replaces one of the store's tables during the block, the release is not published, to avoid
    a lost update. This detects overlapping runs but is not a lock: two simultaneous commits can still race.
    """
    initial_paths = _resolve_table_paths(spark, store_dir)
    with publishing(spark, output) as release:
        yield release
        if _resolve_table_paths(spark, store_dir) != initial_paths:
            raise ConcurrentUpdateError(
                f"The store in {store_dir} changed during this run. Nothing was published."
            )
