"""Cluster stations into sites: connected components of stations linked by short distances.

All stations in a small grid cube are within range of each other, so the graph has one node per cube
and needs no station-level edges. Connectivity between two cubes is resolved from their bounding boxes
where possible. Otherwise, if both are dense, they are subdivided and their child cubes are compared.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, shiftright, struct

from stationlake.functions import geo
from stationlake.functions.geo import AXES
from stationlake.operators import hot_keys, proximity
from stationlake.operators.components import connected_components
from stationlake.sources.scratch import checkpoint

SAME_SITE_KM = 2.0

# The diagonal of a cube is 1.733 times its side.
_CELLS_PER_RADIUS = 1.75
# Two cubes are compared point by point if either has at most this many points.
_BRUTE_FORCE_THRESHOLD = 8
# After this many subdivisions, a cube is as small as the rounding error of a coordinate.
_MAX_SUBDIVISIONS = 40
_EDGE_COLUMNS = ["node", "other_node"]


def _assign_cubes(points: DataFrame, side: float) -> DataFrame:
    return points.withColumn("cube", struct(*proximity.grid_cell(side)))


def _compute_bounding_boxes(points: DataFrame, side: float) -> DataFrame:
    """Return the point count, bounding box and lowest-id point of each non-empty cube."""
    box = struct(
        count("*").alias("n"),
        F.min(struct("location_id", *AXES)).alias("first"),
        struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
    )
    return _assign_cubes(points, side).groupBy("cube").agg(box.alias("box"))


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _prune_box_pairs(pairs: DataFrame, radius_km: float) -> DataFrame:
    """Drop bounding box pairs that are out of range and flag those known to be connected."""
    gaps = (
        f"greatest(box.low.{a} - other_box.high.{a}, other_box.low.{a} - box.high.{a}, 0D)"
        for a in AXES
    )
    return pairs.filter(geo.arc_km(*gaps) <= radius_km).select(
        *_EDGE_COLUMNS,
        "cube",
        "other_cube",
        (geo.distance_km("box.first.", "other_box.first.") <= radius_km).alias("touch"),
        (least("box.n", "other_box.n") <= _BRUTE_FORCE_THRESHOLD).alias("few"),
    )


def _find_edges_brute_force(
    pairs: DataFrame, points: DataFrame, side: float, radius_km: float
) -> DataFrame:
    members = _assign_cubes(points, side).select("cube", *AXES)
    point_pairs = pairs.join(members, "cube").join(
        _with_other_prefix(members), "other_cube"
    )
    return point_pairs.filter(geo.distance_km() <= radius_km).select(*_EDGE_COLUMNS)


def _subdivide_pairs(pairs: DataFrame, points: DataFrame, side: float) -> DataFrame:
    parent_cube = struct(
        *(shiftright(col(f"cube.{name}"), 1).alias(name) for name in proximity.CELL_KEY)
    )
    child_cubes = _compute_bounding_boxes(points, side / 2).withColumn(
        "whole", parent_cube
    )
    return (
        pairs.selectExpr(*_EDGE_COLUMNS, "cube AS whole", "other_cube AS other_whole")
        .join(child_cubes, "whole")
        .join(_with_other_prefix(child_cubes), "other_whole")
    )


def _find_connected_cubes(
    cubes: DataFrame, points: DataFrame, side: float, radius_km: float
) -> DataFrame:
    """Return the edges (``node``, ``other_node``) between cubes with points within ``radius_km`` of each other."""
    # The lowest-id points of two connected cubes are at most the radius plus two diagonals apart.
    pairs = proximity.find_pairs_within(cubes, cubes, 3 * radius_km).filter(
        "node < other_node"
    )
    edges = []
    for depth in range(_MAX_SUBDIVISIONS + 1):
        candidates = checkpoint(_prune_box_pairs(pairs, radius_km))
        confirmed_edges = candidates.filter("touch").select(*_EDGE_COLUMNS)
        unresolved = candidates.filter("NOT touch").join(
            confirmed_edges, _EDGE_COLUMNS, "left_anti"
        )
        use_brute_force = col("few") | lit(depth == _MAX_SUBDIVISIONS)
        edges += [
            confirmed_edges,
            _find_edges_brute_force(
                unresolved.filter(use_brute_force), points, side, radius_km
            ),
        ]
        dense_pairs = unresolved.filter(~use_brute_force)
        if dense_pairs.isEmpty():
            break
        pairs = _subdivide_pairs(dense_pairs, points, side)
        side = side / 2
    return reduce(DataFrame.union, edges)


def cluster_sites(locations: DataFrame, radius_km: float = SAME_SITE_KM) -> DataFrame:
    """Return each station's site id (the lowest member id) and site size. An isolated station is its own site."""
    side = radius_km / _CELLS_PER_RADIUS
    stations = proximity.placed(locations)
    points = stations.groupBy(*AXES).agg(F.min("location_id").alias("location_id"))
    cubes = checkpoint(
        _compute_bounding_boxes(points, side)
        .select("cube", "box", "box.first.*")
        .withColumnRenamed("location_id", "node")
    )
    labels = cubes.join(
        connected_components(_find_connected_cubes(cubes, points, side, radius_km)),
        "node",
        "left",
    )
    members = (
        _assign_cubes(stations, side)
        .join(
            labels.select("cube", coalesce("component", "node").alias("component")),
            "cube",
        )
        .select("location_id", "component")
    )
    colocated = hot_keys.find_duplicates(
        checkpoint(members), ["component"], "location_id"
    )
    return locations.join(colocated, "location_id", "left").selectExpr(
        "location_id",
        "coalesce(first_member, location_id) AS site_id",
        "coalesce(n_members, 1) AS n_stations",
    )
