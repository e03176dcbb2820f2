"""Deterministic k-means clustering of geographic positions.

Centres are initialized from a coarse, fixed-size grid, which is accurate enough that the algorithm
usually converges in one or two full passes. Coordinates are summed as decimals, so the centres do
not depend on partitioning.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from chargelake.errors import LakeError
from chargelake.functions.geo import Area, bounding_box
from chargelake.sources.scratch import checkpoint

Centre = tuple[float, float]

# Stop iterating when updating the centres would reduce the squared error by at most this fraction.
TOLERANCE = 0.002

_MAX_ITERATIONS = 200
_SEED = 7
_INIT_CELLS_PER_SIDE = 128
_INIT_ITERATIONS = 25


def k_means(positions_df: DataFrame, k: int, lon_scale: float, area: Area) -> DataFrame:
    """Group rows with a ``lon`` and ``lat`` in ``area`` into ``k`` non-empty clusters.

    If there are fewer than ``k`` distinct positions, each becomes a centre. Longitude differences
    are scaled by ``lon_scale``. Returns ``zone_no`` (1-based, ordered by position), ``centre_lon``,
    ``centre_lat``, ``row_count`` and ``squared_error``.
    """
    points_df = checkpoint(
        positions_df.groupBy("lon", "lat").agg(F.count("*").alias("weight"))
    )
    centres = _init_centres(points_df, k, lon_scale, area)
    for _ in range(_MAX_ITERATIONS):
        assigned_df = _assign_clusters(points_df, centres, lon_scale)
        summary_df = _aggregate_clusters(assigned_df)
        clusters = summary_df.collect()
        total_error = sum(cluster.squared_error for cluster in clusters)
        new_centres = [(cluster.centre_lon, cluster.centre_lat) for cluster in clusters]
        if len(clusters) < k and total_error > 0:
            new_centres += _find_farthest_positions(assigned_df, k - len(clusters))
        elif (
            sum(_squared_error_reduction(cluster, lon_scale) for cluster in clusters)
            > TOLERANCE * total_error
        ):
            new_centres = [_compute_centroid(cluster) for cluster in clusters]
        if sorted(set(new_centres)) == centres:
            return summary_df.drop("lon_sum", "lat_sum", "box")
        centres = sorted(set(new_centres))
    raise LakeError(f"the centres did not settle in {_MAX_ITERATIONS} passes")


def _assign_clusters(
    points_df: DataFrame, centres: list[Centre], lon_scale: float
) -> DataFrame:
    """Add each point's nearest centre and squared ``distance``. Ties go to the first centre."""

    def to_double_array_sql(exprs: list[str]) -> str:
        return f"CAST(array({', '.join(exprs)}) AS ARRAY<DOUBLE>)"

    distances = [
        f"pow({lon_scale}D * (lon - {x}D), 2) + pow(lat - {y}D, 2)" for x, y in centres
    ]
    return (
        points_df.selectExpr("*", f"{to_double_array_sql(distances)} AS distances")
        .selectExpr("*", "array_min(distances) AS distance")
        .selectExpr("*", "CAST(array_position(distances, distance) AS INT) AS zone_no")
        .selectExpr(
            "*",
            f"element_at({to_double_array_sql([f'{x}D' for x, _ in centres])}, zone_no) AS centre_lon",
            f"element_at({to_double_array_sql([f'{y}D' for _, y in centres])}, zone_no) AS centre_lat",
        )
    )


def _aggregate_clusters(assigned_df: DataFrame) -> DataFrame:
    def exact_weighted_sum(column: str) -> Column:
        return F.sum((F.col("weight") * F.col(column)).cast("decimal(38, 18)"))

    return assigned_df.groupBy("zone_no", "centre_lon", "centre_lat").agg(
        F.sum("weight").alias("row_count"),
        F.sum(F.col("weight") * F.col("distance")).alias("squared_error"),
        exact_weighted_sum("lon").alias("lon_sum"),
        exact_weighted_sum("lat").alias("lat_sum"),
        bounding_box(F.col("lon"), F.col("lat")).alias("box"),
    )


def _compute_centroid(cluster: Row) -> Centre:
    """Return the cluster mean, clamped to its bounding box.

    Clamping prevents rounding error from shifting the centroid of a single-position cluster.
    """
    lon = float(cluster.lon_sum / cluster.row_count)
    lat = float(cluster.lat_sum / cluster.row_count)
    bbox = cluster.box
    return min(max(lon, bbox.west), bbox.east), min(max(lat, bbox.south), bbox.north)


def _squared_error_reduction(cluster: Row, lon_scale: float) -> float:
    """Return the reduction in squared error from moving a cluster's centre to its centroid."""
    lon, lat = _compute_centroid(cluster)
    squared_shift = (lon_scale * (lon - cluster.centre_lon)) ** 2 + (
        lat - cluster.centre_lat
    ) ** 2
    return cluster.row_count * squared_shift


def _find_farthest_positions(assigned_df: DataFrame, limit: int) -> list[Centre]:
    farthest_df = assigned_df.filter("distance > 0").orderBy(
        F.desc("distance"), "lon", "lat"
    )
    return [
        (point.lon, point.lat) for point in farthest_df.select("lon", "lat").take(limit)
    ]


def _init_centres(
    points_df: DataFrame, k: int, lon_scale: float, area: Area
) -> list[Centre]:
    """Initialize centres with weighted k-means++ on the occupied grid cells (at most 129 x 129)."""
    x = F.floor(
        (F.col("lon") - area.west) * (_INIT_CELLS_PER_SIDE / (area.east - area.west))
    )
    y = F.floor(
        (F.col("lat") - area.south) * (_INIT_CELLS_PER_SIDE / (area.north - area.south))
    )
    midpoints = [(F.min(axis) + F.max(axis)) / 2 for axis in ("lon", "lat")]
    cells = sorted(points_df.groupBy(x, y).agg(*midpoints, F.sum("weight")).collect())
    if len(cells) <= k:
        return sorted(tuple(cell[2:4]) for cell in cells)

    cell_matrix = np.array(cells, dtype=float)
    scale = np.array([lon_scale, 1.0])
    coords = cell_matrix[:, 2:4] * scale
    weights = cell_matrix[:, 4]
    rng = np.random.default_rng(_SEED)
    sampling_weights = weights
    min_sq_dist = np.inf
    seed_indices = []
    for _ in range(k):
        seed_indices.append(
            rng.choice(len(coords), p=sampling_weights / sampling_weights.sum())
        )
        min_sq_dist = np.minimum(
            min_sq_dist, ((coords - coords[seed_indices[-1]]) ** 2).sum(axis=1)
        )
        sampling_weights = weights * min_sq_dist
    centres = coords[seed_indices]
    for _ in range(_INIT_ITERATIONS):
        labels = ((centres**2).sum(axis=1) - 2 * coords @ centres.T).argmin(axis=1)
        for label in np.unique(labels):
            is_member = labels == label
            centres[label] = np.average(
                coords[is_member], axis=0, weights=weights[is_member]
            )
    return sorted({(lon, lat) for lon, lat in (centres / scale).tolist()})
