"""Exact k-nearest-neighbour search in a network whose active stations vary by year.

Searching each year separately would shuffle every station once per active year. Instead, a station has one row
per 64-year ``era`` with a ``years`` bitmask, and all years that need the same radius share a search. Searches
run in the cubes of a hierarchical grid, whose side is twice the search radius and halves at each ``level``.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    lead,
    lit,
    sequence,
    shiftright,
)

from stationlake.functions import geo
from stationlake.functions.geo import AXES
from stationlake.operators import hot_keys
from stationlake.operators.proximity import CELL_KEY, grid_cell
from stationlake.operators.shapes import repartition_for_parallelism
from stationlake.sources.scratch import staged

# A cube with more query stations than this is split into blocks of roughly this size.
QUERIES_PER_BLOCK = 1024

_ERA_YEARS = 64
# A cube this many levels finer has a diagonal shorter than the search radius.
_LEVEL_OFFSET = 2
# A radius of at least this leaves a one-metre margin for stations that tie with the k-th neighbour after rounding.
_MIN_RADIUS_KM = 0.008
_PAIRS_PER_BATCH = 2**15


def _build_era_bitmasks(stations: DataFrame, on: Sequence[str]) -> DataFrame:
    eras = stations.groupBy(
        "location_id", *AXES, *on, floor(col("year") / _ERA_YEARS).alias("era")
    )
    return staged(
        eras.agg(expr(f"bit_or(shiftleft(1L, pmod(year, {_ERA_YEARS}))) AS years"))
    )


def _explode_grid_levels(
    stations: DataFrame, radius_km: float, level_offset: int
) -> DataFrame:
    """Explode each row into one row per grid level, assigning it to its cube at ``level + level_offset``."""
    max_level = max(math.floor(math.log2(radius_km / _MIN_RADIUS_KM)), 0)
    side = lit(2.0 * radius_km) / expr(f"shiftleft(1L, level + {level_offset})")
    return stations.withColumn(
        "level", explode(sequence(lit(0), lit(max_level)))
    ).select("*", *grid_cell(side))


def _plan_searches(
    queries: DataFrame,
    candidates: DataFrame,
    min_count: int,
    radius_km: float,
    keys: Sequence[str],
) -> DataFrame:
    """Assign each query station's ``years`` to its cube at the finest level guaranteed to find ``min_count`` stations."""
    cube_key = [*keys, "level", *CELL_KEY]
    subcubes = (
        _explode_grid_levels(candidates, radius_km, _LEVEL_OFFSET)
        .filter("level > 0")
        .select(*cube_key, "years")
    )
    dense_cubes = subcubes.groupBy(*cube_key).count().filter(col("count") >= min_count)
    bit_exprs = (
        f"shiftleft(bigint(sum(getbit(years, {bit})) >= {min_count}), {bit})"
        for bit in range(_ERA_YEARS)
    )
    dense_years = (
        subcubes.join(dense_cubes, cube_key, "left_semi")
        .groupBy(*cube_key)
        .agg(expr(" | ".join(bit_exprs)).alias("full_years"))
    )
    next_level_years = lead("years", 1, 0).over(
        Window.partitionBy("location_id", *AXES, *keys).orderBy("level")
    )
    return (
        hot_keys.skew_join(
            _explode_grid_levels(queries, radius_km, _LEVEL_OFFSET),
            dense_years,
            cube_key,
            "left",
        )
        .withColumn("years", expr("if(level = 0, years, years & full_years)"))
        .filter("years != 0")
        .withColumn("years", col("years").bitwiseAND(bitwise_not(next_level_years)))
        .filter("years != 0")
        .withColumns({name: shiftright(name, _LEVEL_OFFSET) for name in CELL_KEY})
        .drop("full_years")
    )


def _find_candidates(
    cubes: DataFrame, candidates: DataFrame, radius_km: float, keys: Sequence[str]
) -> DataFrame:
    """Join each cube to the stations within half a side length of it that are active in any of its ``asked`` years."""
    half_columns = {name: f"half_{name}" for name in CELL_KEY}
    for name, half_column in half_columns.items():
        cubes = cubes.withColumn(
            half_column, expr(f"explode(sequence(2 * {name} - 1, 2 * {name} + 2))")
        )
    candidate_cells = _explode_grid_levels(candidates, radius_km, 1).withColumnsRenamed(
        half_columns
    )
    return cubes.join(
        candidate_cells.hint("merge"), [*keys, "level", *half_columns.values()]
    ).filter("(years & asked) != 0")


def _to_arrays(stations: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    positions = np.array([stations[axis].to_numpy() for axis in AXES])
    return stations["location_id"].to_numpy(), stations["years"].to_numpy(), positions


def _select_nearest_ids(
    queries: pa.Table, candidates: pa.Table, k: int, radius_km: float
) -> list[np.ndarray]:
    """For each query station, return the ids of the candidates among its ``k`` nearest in any shared year."""
    ids, years, positions = _to_arrays(queries)
    candidate_ids, candidate_years, candidate_positions = _to_arrays(
        candidates.sort_by("location_id")
    )
    neighbour_ids = []
    batch_size = _PAIRS_PER_BATCH // (len(candidates) + 1) + 1
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(queries), batch_size)
    ):
        distances = geo.pairwise_distances_km(positions[:, batch], candidate_positions)
        shared_years = years[batch, None] & candidate_years
        query_idx, candidate_idx = np.nonzero(
            (distances <= radius_km)
            & (shared_years != 0)
            & (ids[batch, None] != candidate_ids)
        )
        candidate_idx = candidate_idx[
            np.lexsort(
                (np.floor(distances[query_idx, candidate_idx] * 1000 + 0.5), query_idx)
            )
        ]
        year_bits = np.unpackbits(
            shared_years[query_idx, candidate_idx].view(np.uint8)
        ).reshape(-1, _ERA_YEARS)
        prefix_counts = np.cumsum(year_bits, axis=0, dtype=np.int32) - year_bits
        in_top_k = (
            year_bits
            & (prefix_counts - prefix_counts[np.searchsorted(query_idx, query_idx)] < k)
        ).any(axis=1)
        neighbour_ids += np.split(
            candidate_ids[candidate_idx[in_top_k]],
            np.searchsorted(query_idx[in_top_k], range(1, len(distances))),
        )
    return neighbour_ids


def find_nearest_in_any_year(
    stations: DataFrame,
    k: int,
    radius_km: float,
    *,
    on: Sequence[str] = (),
    block_size: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each station's ``neighbour_ids``: the union over all years of its ``k`` nearest within ``radius_km``.

    ``stations`` has one row per station and active ``year``. Each group of the ``on`` keys is searched separately.
    Neighbours are ranked as in ``proximity.find_nearest_neighbours``. Stations without neighbours are omitted.
    """
    min_count, keys = k + 1, [*on, "era"]
    cube_key = [*keys, "level", *CELL_KEY]
    output_key = ["location_id", *on]

    def search_block(table: pa.Table) -> pa.Table:
        block_queries = table.filter(table["is_asking"])
        block_candidates = table.filter(pc.invert(table["is_asking"]))
        neighbour_ids = _select_nearest_ids(
            block_queries,
            block_candidates,
            k,
            radius_km / 2 ** table["level"][0].as_py(),
        )
        return block_queries.select(output_key).append_column(
            "neighbour_ids", pa.array(neighbour_ids, pa.list_(pa.int64()))
        )

    # Among stations with identical coordinates, only those with the lowest ids can be selected as neighbours.
    candidates = _build_era_bitmasks(
        hot_keys.top_n_per_group(
            stations, [*on, "year", *AXES], ["location_id"], min_count
        ),
        on,
    )
    searches = staged(
        _plan_searches(
            _build_era_bitmasks(stations, on), candidates, min_count, radius_km, keys
        )
    )
    n_blocks = ceil(count("*") / block_size).alias("n_blocks")
    cubes = staged(
        searches.groupBy(*cube_key).agg(bit_or("years").alias("asked"), n_blocks)
    )
    salted_queries = searches.join(cubes, cube_key).withColumn(
        "block", expr("pmod(xxhash64(location_id), n_blocks)")
    )
    replicated_candidates = _find_candidates(
        cubes, candidates, radius_km, keys
    ).withColumn("block", expr("explode(sequence(0, n_blocks - 1))"))
    columns = (*cube_key, "block", "location_id", *AXES, "years")
    search_input = salted_queries.selectExpr(*columns, "true AS is_asking").union(
        replicated_candidates.selectExpr(*columns, "false")
    )
    return (
        repartition_for_parallelism(search_input, *cube_key, "block")
        .groupBy(*cube_key, "block")
        .applyInArrow(
            search_block,
            f"{searches.select(*output_key).schema.toDDL()}, neighbour_ids array<long>",
        )
        .filter("size(neighbour_ids) > 0")
        .groupBy(*output_key)
        .agg(
            expr(
                "sort_array(array_distinct(flatten(collect_list(neighbour_ids)))) AS neighbour_ids"
            )
        )
    )
