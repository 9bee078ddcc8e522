"""Select candidate readings for a ranking or a year without shuffling the store's two large tables.

Each ranking depends on just one of those tables, so only its top rows are joined to the other.
Foreign keys are not enforced, so some of these rows may be unmatched. If too few match, the search
falls back to a full join, so the ranking is always exact.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, isnotnull

from stationlake.functions.periods import month_code
from stationlake.operators import hot_keys
from stationlake.sources.scratch import checkpoint, staged
from stationlake.sources.store import Store

SPARE_ROWS = 100


def _shortlist_or_all_readings(shortlist: DataFrame, n: int, store: Store) -> DataFrame:
    shortlist = checkpoint(shortlist)
    return shortlist if shortlist.count() >= n else store.readings()


def highest(store: Store, metric: str, n: int) -> DataFrame:
    """Return a superset of the top ``n`` readings by ``metric``, including all ties."""
    top_rows = (
        store.values()
        .select(metric)
        .filter(isnotnull(metric))
        .orderBy(desc(metric))
        .take(n + SPARE_ROWS)
    )
    threshold = top_rows[-1][metric] if top_rows else None
    filtered_store = replace(
        store, weather_metrics=store.weather_metrics.filter(col(metric) >= threshold)
    )
    # Ties make the row count unpredictable, so stage the candidates to give Spark an accurate size estimate.
    candidates = staged(filtered_store.values().select("metric_id", metric).dropna())
    return _shortlist_or_all_readings(
        store.dated_observations().join(candidates, "metric_id"), n, store
    )


def latest(store: Store, n: int) -> DataFrame:
    """Return a superset of the latest ``n`` readings, breaking ties by lowest location_id."""
    candidates = (
        store.dated_observations()
        .orderBy(-month_code(), "location_id")
        .limit(n + SPARE_ROWS)
    )
    return _shortlist_or_all_readings(
        store.values().join(broadcast(candidates), "metric_id"), n, store
    )


def join_metric_values(dated_observations: DataFrame, store: Store) -> DataFrame:
    """Join a small subset of observations to their metric values, applying a Bloom filter before the shuffle."""
    values = hot_keys.bloom_prefilter(
        store.values(), dated_observations.select("metric_id")
    )
    return dated_observations.join(values.hint("merge"), "metric_id")


def of_year(store: Store, year: int) -> DataFrame:
    """Return the readings for the given year."""
    return join_metric_values(
        store.dated_observations().filter(col("year") == year), store
    )


def shortlist_latest_by_station(store: Store, n: int) -> DataFrame:
    """Return a superset of the latest ``n`` readings for each station.

    A station's full history is joined only if one of its candidate observations has no matching metrics row.
    """
    observations = store.dated_observations()
    candidates = checkpoint(
        hot_keys.top_n_per_group(
            observations, ["location_id"], [-month_code()], n
        ).drop("place")
    )
    stored_ids = hot_keys.bloom_prefilter(
        store.weather_metrics.select("metric_id"), candidates.select("metric_id")
    )
    incomplete_stations = staged(
        candidates.join(stored_ids.hint("merge"), "metric_id", "left_anti").select(
            "location_id"
        )
    )
    full_histories = observations.join(incomplete_stations, "location_id", "left_semi")
    return join_metric_values(
        candidates.join(incomplete_stations, "location_id", "left_anti").unionByName(
            full_histories
        ),
        store,
    )
