"""Exact distance joins that use a 3D grid index to avoid a cross join.

Inputs have Cartesian coordinates ``x``, ``y`` and ``z``. In the output, columns from the right side
are prefixed with ``other_``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from stationlake.functions import geo
from stationlake.functions.geo import AXES
from stationlake.operators import hot_keys
from stationlake.operators.shapes import repartition_for_parallelism
from stationlake.sources.scratch import staged

CELL_KEY = ("cell_x", "cell_y", "cell_z")
# Cells with more nearby stations than this are salted into blocks of roughly this size.
BLOCK_SIZE = 128

# Tolerance for floating-point error when determining which cells a search overlaps.
_TOLERANCE_KM = 1e-9
_METRE_KM = 0.001
# Bits per axis: three axes fit in a long and give a resolution of about six metres.
_Z_ORDER_BITS = 21


def placed(locations: DataFrame) -> DataFrame:
    """Return location_id, x, y and z for stations with valid coordinates."""
    return locations.filter(geo.has_valid_coordinates()).select(
        "location_id", *geo.to_cartesian()
    )


def distance_metres() -> Column:
    """Convert ``distance_km`` to whole metres, the precision used to rank neighbours."""
    return floor(col("distance_km") * 1000 + 0.5)


def grid_cell(cell_size: Column | float) -> list[Column]:
    """Return the index columns of the grid cell that contains each point."""
    return [
        floor(col(axis) / cell_size).alias(name) for axis, name in zip(AXES, CELL_KEY)
    ]


def _explode_to_nearby_cells(
    df: DataFrame, radius_km: Column | float, cell_size: Column | float
) -> DataFrame:
    """Replicate each row to every grid cell that could contain a point within ``radius_km``."""
    for axis, name in zip(AXES, CELL_KEY):
        low, high = (
            floor((col(axis) + sign * (radius_km + _TOLERANCE_KM)) / cell_size)
            for sign in (-1, 1)
        )
        df = df.withColumn(name, explode(sequence(low, high)))
    return df


def _join_within_distance(
    probes: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    radius_km: Column | float,
) -> DataFrame:
    right = right.select(
        *(
            col(name).alias(name if name in join_keys else f"other_{name}")
            for name in right.columns
        )
    )
    # Force a sort-merge join: Spark's size estimates miss that both sides are exploded, so broadcasting is unsafe.
    pairs = probes.join(right.hint("merge"), list(join_keys)).withColumn(
        "distance_km", geo.distance_km()
    )
    return pairs.filter(col("distance_km") <= radius_km)


def find_skewed_cells(
    stations: DataFrame, radius_km: float, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the cells that ``find_pairs_within`` should salt at this radius, with their ``n_blocks``."""
    counts = (
        _explode_to_nearby_cells(stations, radius_km, 2 * radius_km)
        .groupBy(*CELL_KEY)
        .count()
    )
    return staged(
        counts.select(
            *CELL_KEY, ceil(col("count") / block_size).alias("n_blocks")
        ).filter("n_blocks > 1")
    )


def _salt_skewed_cells(
    df: DataFrame, crowded: DataFrame, salt_col: str, other_salt_col: str
) -> DataFrame:
    hash_cols = [name for name in (*AXES, "location_id") if name in df.columns]
    return (
        df.join(crowded, list(CELL_KEY), "left")
        .fillna({"n_blocks": 1})
        .withColumn(salt_col, pmod(xxhash64(*hash_cols), col("n_blocks")))
        .withColumn(other_salt_col, expr("explode(sequence(0, n_blocks - 1))"))
        .drop("n_blocks")
    )


def find_pairs_within(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    *,
    on: Sequence[str] = (),
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Join rows that are at most ``radius_km`` apart and match on the additional join keys in ``on``.

    Cells are twice as wide as the radius, so each row probes eight. For the skewed cells in ``crowded``,
    both sides are salted into blocks and each pair of blocks gets its own join key. This bounds the
    work per task in dense areas without dropping any pairs.
    """
    probes = _explode_to_nearby_cells(left, radius_km, 2 * radius_km)
    right = right.select("*", *grid_cell(2 * radius_km))
    join_keys = [*CELL_KEY]
    if crowded is not None and not crowded.isEmpty():
        join_keys += ["block", "facing_block"]
        probes = repartition_for_parallelism(
            _salt_skewed_cells(probes, crowded, "block", "facing_block"),
            *join_keys,
            *on,
        )
        right = repartition_for_parallelism(
            _salt_skewed_cells(right, crowded, "facing_block", "block"), *join_keys, *on
        )
    return _join_within_distance(probes, right, [*join_keys, *on], radius_km).drop(
        *join_keys
    )


def find_unique_pairs(
    records: DataFrame, radius_km: float, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each unordered station pair within ``radius_km`` once, for rows that are expensive to shuffle.

    Pairs are found using coordinates only. Each cell's stations are split into blocks, each block pair
    is joined once, and a full row is shuffled only to the block pairs in which it has a match.
    """
    stations = records.select("location_id", *AXES)
    skewed_cells = find_skewed_cells(stations, radius_km, block_size)
    block_id = xxhash64(
        *CELL_KEY, pmod(xxhash64("location_id"), coalesce("n_blocks", lit(1)))
    )
    station_blocks = stations.select("*", *grid_cell(2 * radius_km)).join(
        skewed_cells, list(CELL_KEY), "left"
    )
    station_blocks = station_blocks.select(*stations.columns, block_id.alias("home"))
    pairs = staged(
        find_pairs_within(
            station_blocks, station_blocks, radius_km, crowded=skewed_cells
        )
        .filter(
            "home < other_home OR home = other_home AND location_id < other_location_id"
        )
        .selectExpr(
            "xxhash64(home, other_home) AS meeting", "location_id", "other_location_id"
        )
    )
    left_ids = pairs.groupBy("meeting", "location_id").agg(
        collect_list("other_location_id").alias("partners")
    )
    right_ids = pairs.drop("location_id").distinct()
    right_records = records.toDF(*(f"other_{name}" for name in records.columns))
    return (
        repartition_for_parallelism(left_ids.join(records, "location_id"), "meeting")
        .join(
            repartition_for_parallelism(
                right_ids.join(right_records, "other_location_id"), "meeting"
            ).hint("merge"),
            "meeting",
        )
        .filter("array_contains(partners, other_location_id)")
        .drop("partners")
    )


def assign_z_order_blocks(
    stations: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Assign each location_id to a ``block`` of at most ``block_size`` consecutive stations in Z-order."""
    quantised_axes = [
        f"floor(({axis} / {geo.EARTH_RADIUS_KM}D + 1) / 2 * {2**_Z_ORDER_BITS - 1}) AS {axis}"
        for axis in AXES
    ]
    bits = (
        f"(({axis} & {2**bit}L) << {2 * bit + n})"
        for bit in range(_Z_ORDER_BITS)
        for n, axis in enumerate(AXES)
    )
    return staged(
        stations.selectExpr("location_id", *quantised_axes)
        .selectExpr("location_id", f"{' | '.join(bits)} AS curve")
        .repartitionByRange("curve", "location_id")
        .sortWithinPartitions("curve", "location_id")
        .selectExpr(
            "location_id", f"monotonically_increasing_id() div {block_size} AS block"
        )
    )


def _cell_size(radius_km: float) -> Column:
    """Return the cell size at grid ``level``: twice the search radius, halved at each level."""
    return lit(2 * radius_km) / expr("shiftleft(1L, level)")


def _choose_search_levels(
    grid_index: DataFrame, n_candidates: int, max_level: int, on: Sequence[str]
) -> DataFrame:
    """Return the finest grid level at which each point's cell contains at least ``n_candidates`` stations.

    Only the first ``n_candidates`` stations per cell are retained, so dense cells add no extra cost.
    Cells with fewer stations retain them all, which marks the level as too fine for each of them.
    """
    cell_keys = [*on, "level", *CELL_KEY]
    point_keys = [*on, *AXES]
    sparse_cell_limits = (
        hot_keys.top_n_per_group(grid_index, cell_keys, ["location_id"], n_candidates)
        .withColumn("n", count("*").over(Window.partitionBy(*cell_keys)))
        .filter(col("n") < n_candidates)
        .select(*point_keys, (col("level") - 1).alias("level"))
    )
    level_limits = sparse_cell_limits.unionByName(
        grid_index.filter(col("level") == max_level).select(*point_keys, "level")
    )
    return level_limits.groupBy(*point_keys).agg(
        greatest(F.min("level"), lit(0)).alias("level")
    )


def find_nearest_neighbours(
    stations: DataFrame,
    k: int,
    radius_km: float,
    query_stations: DataFrame | None = None,
    *,
    on: Sequence[str] = (),
) -> DataFrame:
    """Return the ``k`` nearest neighbours within ``radius_km`` of each station, or only of ``query_stations``.

    Neighbours are ranked by distance in whole metres, then by id. Co-located stations share one search.
    The search radius is the diagonal of the smallest enclosing cell that contains enough stations,
    which keeps the candidate count similar in dense and sparse areas while remaining exact.
    With ``on``, a station may have one row per value of those keys, and each value is searched separately.
    """
    n_candidates, point_keys = k + 1, [*on, *AXES]
    max_level = max(math.ceil(math.log2(2 * radius_km / _METRE_KM)), 0)
    grid_index = (
        hot_keys.top_n_per_group(stations, point_keys, ["location_id"], n_candidates)
        .select(
            "location_id",
            *point_keys,
            explode(sequence(lit(0), lit(max_level))).alias("level"),
        )
        .select("*", *grid_cell(_cell_size(radius_km)))
    )
    searches = _choose_search_levels(grid_index, n_candidates, max_level, on)
    if query_stations is not None:
        searches = searches.join(
            query_stations.select(*point_keys).distinct(), point_keys
        )
    # Add one metre to include stations that tie with the last neighbour after rounding.
    searches = searches.withColumns(
        {
            "reach": least(
                _cell_size(radius_km) * (1.01 * math.sqrt(3)) + _METRE_KM,
                lit(float(radius_km)),
            ),
            "level": greatest(col("level") - 1, lit(0)),
        }
    )
    probes = _explode_to_nearby_cells(searches, col("reach"), _cell_size(radius_km))
    candidates = _join_within_distance(
        probes, grid_index, [*on, "level", *CELL_KEY], col("reach")
    )
    nearest = (
        hot_keys.top_n_per_group(
            candidates,
            point_keys,
            [distance_metres(), "other_location_id"],
            n_candidates,
        )
        .groupBy(*point_keys)
        .agg(
            sort_array(
                collect_list(struct("place", "other_location_id", "distance_km"))
            ).alias("closest")
        )
    )
    neighbours = F.slice(
        F.filter(
            "closest", lambda entry: entry.other_location_id != col("location_id")
        ),
        1,
        k,
    )
    return (
        hot_keys.skew_join(
            stations if query_stations is None else query_stations, nearest, point_keys
        )
        .select("location_id", *on, posexplode(neighbours).alias("offset", "other"))
        .selectExpr(
            "location_id",
            *on,
            "offset + 1 AS position",
            "other.other_location_id AS neighbour_id",
            "other.distance_km",
        )
    )
