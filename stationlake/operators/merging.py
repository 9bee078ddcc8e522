"""Applying monthly records to an existing store.

The changes are worked out once, in proportion to the incoming records. The large tables then only
lose and gain those rows. A corrected month always gets a metrics row of its own, because the old
one may also serve another observation.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from stationlake.functions import exact
from stationlake.functions.periods import decade, month_code, season
from stationlake.operators import hot_keys, ids
from stationlake.operators.loading import stored_values
from stationlake.operators.shapes import unpivot_metrics
from stationlake.schema import FLAG_BY_METRIC, METRICS_AND_FLAGS, MONTH_KEY
from stationlake.sources.scratch import checkpoint, staged
from stationlake.sources.store import TableChange, Store

_ID_COLUMNS = ("location_id", "date_id", "metric_id", "observation_id")
_STATION_DATE_KEY = ["location_id", "date_id"]
_RECORD_COLUMNS = (*MONTH_KEY, "dropped_at", *METRICS_AND_FLAGS)


@dataclass(frozen=True)
class MergePlan:
    """Incoming records lined up against a store.

    ``store`` already has their stations and dates. ``months`` has a row per month with its ``action``:
    inserted, updated or unchanged for a record, and kept for a stored month without one. ``changes`` has
    the inserted and updated ones, with their decade, the ids they will have and the ``old_metric_id`` they had.

    If the merge is ``replacing``, ``months`` has only the months within the records' stretches, and also
    gives their ids and ``dropped_at``.
    """

    store: Store
    months: DataFrame
    changes: DataFrame
    replacing: bool


def _with_stations_and_dates(
    store: Store, months: DataFrame, bases: dict[str, int]
) -> Store:
    new_stations = checkpoint(
        months.select(col("station").alias("name"))
        .distinct()
        .join(store.locations, "name", "left_anti")
        .withColumn("location_id", bases["location_id"] + ids.surrogate_id(["name"]))
    )
    new_dates = checkpoint(
        months.select("year", "month")
        .distinct()
        .join(broadcast(store.date_time), ["year", "month"], "left_anti")
        .select(
            "*",
            season(),
            (month_code().cast("long") + bases["date_id"] + 1).alias("date_id"),
        )
    )
    return replace(
        store,
        locations=store.locations.unionByName(new_stations, allowMissingColumns=True),
        date_time=store.date_time.unionByName(new_dates),
    )


def _with_month_ranges(stations: DataFrame, months: DataFrame) -> DataFrame:
    """The stations that have records, with the ``earliest`` and ``latest`` of their months.

    Nothing enforces that an id is listed once. Its rows share one stretch, and only the first ``may_withdraw`` months.
    """
    stretches = months.groupBy("station").agg(
        F.min(month_code()).alias("first"), F.max(month_code()).alias("last")
    )
    same_id = Window.partitionBy("location_id")
    return (
        stations.join(stretches, "station", "left")
        .select(
            *stations.columns,
            F.min("first").over(same_id).alias("earliest"),
            F.max("last").over(same_id).alias("latest"),
            (row_number().over(same_id.orderBy("station")) == 1).alias("may_withdraw"),
        )
        .filter("earliest IS NOT NULL")
    )


def _with_actions(store: Store, months: DataFrame, replacing: bool) -> DataFrame:
    """Every month of either side with its action and its values afterwards.

    The narrow observations go to the records, which stay where they are if they were just grouped by month.
    The values of either side are then shuffled once. Only records and months that may be withdrawn take
    their observation's ids along.
    """
    stations = store.locations.selectExpr("location_id", "name AS station")
    stored = store.values().select(
        *(
            col(name).alias(f"stored_{name}")
            for name in ("metric_id", *METRICS_AND_FLAGS)
        )
    )
    is_record = isnotnull("is_record")
    is_stored = isnotnull("stored_metric_id")
    if replacing:
        months = staged(months.select(*_RECORD_COLUMNS))
        named = store.dated_observations().join(
            staged(_with_month_ranges(stations, months)), "location_id"
        )
        named = named.filter(month_code().between(col("earliest"), col("latest")))
        needs_ids = is_record | col("may_withdraw")
    else:
        named, needs_ids = (
            store.dated_observations().join(stations, "location_id"),
            is_record,
        )
    # A month without an observation has no metric id; a stand-in keeps these rows from piling up.
    sought = coalesce("metric_id", xxhash64(*MONTH_KEY))
    action = (
        when(isnull("metric_id") | ~is_stored, when(is_record, "inserted"))
        .when(~is_record, "kept")
        .when(
            expr(
                " AND ".join(f"{name} <=> stored_{name}" for name in METRICS_AND_FLAGS)
            ),
            "unchanged",
        )
        .otherwise("updated")
    )
    values = (
        expr(f"if(is_record, {name}, stored_{name}) AS {name}")
        for name in METRICS_AND_FLAGS
    )
    return (
        months.select(*_RECORD_COLUMNS, lit(True).alias("is_record"))
        .join(named.hint("merge"), list(MONTH_KEY), "full")
        .withColumns(
            {
                name: when(needs_ids, col(name))
                for name in (*_STATION_DATE_KEY, "observation_id")
            }
        )
        .join(stored.hint("merge"), sought == col("stored_metric_id"), "left")
        .select(*MONTH_KEY, "dropped_at", *_ID_COLUMNS, *values, action.alias("action"))
        .filter("action IS NOT NULL")
    )


def plan_merge(
    store: Store, months: DataFrame, *, replacing: bool = False
) -> MergePlan:
    """Line up one record per station-month against what the store has for that month.

    With ``replacing``, a station's records stand for the whole stretch from their earliest to their latest
    month, and stored months outside these stretches are passed over.
    """
    unneeded = () if replacing else ("dropped_at", *_STATION_DATE_KEY)
    months = staged(_with_actions(store, months, replacing).drop(*unneeded))
    is_changed = col("action").isin("inserted", "updated")
    # New stations, dates and ids all follow from these months, which are usually a small part.
    changed = staged(months.filter(is_changed).drop(*_STATION_DATE_KEY))
    bases = ids.free_id_bases(list(store.tables().values()), _ID_COLUMNS)
    store = _with_stations_and_dates(store, changed, bases)
    serial = ids.surrogate_id(_STATION_DATE_KEY)
    new_ids = {
        "observation_id": coalesce("observation_id", serial + bases["observation_id"]),
        "metric_id": serial + bases["metric_id"],
    }
    changes = staged(
        changed.join(
            store.locations.selectExpr("location_id", "name AS station"), "station"
        )
        .join(broadcast(store.date_time.drop("season")), ["year", "month"])
        .withColumnRenamed("metric_id", "old_metric_id")
        .withColumns({**new_ids, "decade": decade()})
    )
    return MergePlan(
        store,
        months.filter(~is_changed).union(changes.select(*months.columns)),
        changes,
        replacing,
    )


def table_changes(
    merge: MergePlan, deleted: DataFrame | None = None
) -> dict[str, TableChange]:
    """What each large table loses and gains by the merge and by dropping the ``deleted`` observations.

    A metrics row goes with the last observation that used it. Rows that were unused before stay.
    """
    written = merge.changes
    outgoing = written.filter("old_metric_id IS NOT NULL").selectExpr(
        "observation_id", "old_metric_id AS metric_id"
    )
    if deleted is not None:
        outgoing = outgoing.unionByName(deleted.select("observation_id", "metric_id"))
    # With their size known, a few outgoing rows are broadcast and the observations need no shuffle.
    outgoing = staged(outgoing)
    released = outgoing.select("metric_id")
    still_used = hot_keys.bloom_prefilter(merge.store.observations, released).join(
        outgoing, "observation_id", "left_anti"
    )
    retired = staged(
        released.distinct().join(
            still_used.select("metric_id").distinct(), "metric_id", "left_anti"
        )
    )
    return {
        "observations": TableChange(outgoing.select("observation_id"), written),
        "weather_metrics": TableChange(
            retired, written.select("metric_id", *stored_values(), "decade")
        ),
    }


def months_with_actions(merge: MergePlan) -> DataFrame:
    """Every month of the merged store with what the merge did to it."""
    return merge.months.select(*MONTH_KEY, *stored_values(), "action")


def diff_metrics(store: Store, months: DataFrame) -> DataFrame:
    """Each metric of a stored month whose value or estimate flag the incoming record would change."""
    stored = store.named_readings().select(
        *MONTH_KEY, struct(*METRICS_AND_FLAGS).alias("stored")
    )

    def sides(metric: str) -> dict[str, Column]:
        return {
            "stored_value": col(f"stored.{metric}"),
            "stored_estimated": col(f"stored.{FLAG_BY_METRIC[metric]}"),
            "file_value": col(metric),
            "file_estimated": col(FLAG_BY_METRIC[metric]),
            "dropped_at": col("dropped_at"),
        }

    cells = unpivot_metrics(
        months.join(stored.hint("merge"), list(MONTH_KEY)), MONTH_KEY, sides
    )
    return cells.filter(
        "NOT stored_value <=> file_value OR stored_estimated != file_estimated"
    )


def withdrawn_observations(merge: MergePlan) -> DataFrame:
    """Stored months that lie within the stretch of a station's incoming records but are not among them."""
    if not merge.replacing:
        raise ValueError(
            "Only a merge that was planned with replacing=True withdraws months."
        )
    station = Window.partitionBy("location_id")
    date = Window.partitionBy(*_STATION_DATE_KEY)
    in_stretch = month_code().between(
        F.min("recorded").over(station), F.max("recorded").over(station)
    )
    return (
        merge.months.filter("location_id IS NOT NULL")
        .withColumn("recorded", when(col("action") != "kept", month_code()))
        .withColumn("is_withdrawn", in_stretch & (count("recorded").over(date) == 0))
        .filter("is_withdrawn")
        .select("location_id", "observation_id", "metric_id")
    )


def reload_summaries(store: Store, months: DataFrame, deleted: DataFrame) -> DataFrame:
    """What a reload did to each station, and what the refreshed store now holds for it."""
    loaded = staged(
        months.filter("action != 'kept'")
        .groupBy("location_id", "station", "dropped_at")
        .agg(
            count_if(col("action") != "inserted").alias("n_replaced"),
            count_if(col("action") == "inserted").alias("n_inserted"),
        )
    )
    removed = deleted.groupBy("location_id").agg(count("*").alias("n_deleted"))
    touched = replace(
        store,
        observations=hot_keys.bloom_prefilter(
            store.observations, loaded.select("location_id")
        ),
    )
    after = (
        touched.readings()
        .groupBy("location_id")
        .agg(count("*").alias("n_after"), exact.exact_sum("rain_mm"))
    )
    return (
        loaded.join(after, "location_id")
        .join(removed, "location_id", "left")
        .select(
            "station",
            "dropped_at",
            "n_replaced",
            "n_inserted",
            coalesce("n_deleted", lit(0)).alias("n_deleted"),
            "n_after",
            exact.rounded_total("rain_mm").alias("total_rain_after"),
        )
    )
