"""Exact radius and nearest-neighbour searches by great-circle distance.

Origins have an ``origin`` column and targets a ``position`` column, both structs of ``lon`` and
``lat``. Deduplicate each side by position first so that repeated locations are compared only once.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargelake.functions.geo import (
    Area,
    point_bounding_box,
    min_box_distance_km,
    distance_km,
)
from chargelake.operators.grid import (
    TOLERANCE_KM,
    Grid,
    cell_summaries,
    explode_child_cells,
    explode_neighbour_cells,
)
from chargelake.sources.scratch import stored

MAX_LEAF_POSITIONS = 64

_COARSEST_GRID = Grid(4.0, 4.0)
_LEVELS = 15
_LEVELS_PER_PASS = 5


def join_within_radius(
    origins: DataFrame, targets: DataFrame, radius_km: float, area: Area
) -> DataFrame:
    """Join each origin to every target at most ``radius_km`` away, adding ``distance_km``.

    One of the two sides must lie in ``area``. Origins are replicated to nine cells, so they should
    be the smaller side. Aggregate the result immediately to avoid shuffling the pairs.
    """
    grid = Grid.reaching(radius_km, area)
    search_cells = origins.withColumn("home", grid.cell("origin"))
    search_cells = search_cells.withColumn(
        "cell", explode_neighbour_cells("home")
    ).drop("home")
    return _join_targets_with_distance(search_cells, targets, grid).filter(
        F.col("distance_km") <= radius_km
    )


def find_nearest_candidates(
    origins: DataFrame,
    targets: DataFrame,
    area: Area,
    max_leaf_positions: int = MAX_LEAF_POSITIONS,
) -> DataFrame:
    """Return a few candidate targets per origin with ``distance_km``, including all the nearest.

    The search radius is unbounded. Targets must lie in ``area`` and are summarised on successively
    finer grids. At each level, an origin prunes cells whose bounding box is farther away than a
    known target. The search stops when no cell has more than ``max_leaf_positions`` positions.
    """
    origin = F.col("origin")
    origin_window = Window.partitionBy("origin_hash", "origin")
    upper_bound_km = F.min(distance_km(origin, F.col("example"))).over(origin_window)
    may_contain_nearest = (
        min_box_distance_km(point_bounding_box(origin), F.col("box"))
        <= upper_bound_km + TOLERANCE_KM
    )

    # Origins are small but compute-intensive, so Spark must not coalesce their partitions.
    num_partitions = origins.sparkSession.sparkContext.defaultParallelism
    origins = origins.withColumn("origin_hash", F.hash(origin)).repartition(
        num_partitions, "origin_hash"
    )
    search_cells = origins
    next_cells = _COARSEST_GRID.cells_over(area)
    for grid, summaries in _build_grid_pyramid(targets, max_leaf_positions):
        search_cells = (
            search_cells.select(*origins.columns, next_cells.alias("cell"))
            .join(summaries, "cell")
            .withColumn("is_open", may_contain_nearest)
            .filter("is_open")
        )
        next_cells = explode_child_cells("cell")
    return _join_targets_with_distance(
        search_cells.select(*origins.columns, "cell"), targets, grid
    ).drop("origin_hash")


def _build_grid_pyramid(
    targets: DataFrame, max_leaf_positions: int
) -> Iterator[tuple[Grid, DataFrame]]:
    """Yield successively finer grids and their summaries until no cell exceeds the leaf size.

    Each pass aggregates several levels; finer levels are computed only when needed.
    """
    for start_level in range(0, _LEVELS, _LEVELS_PER_PASS):
        grids = [
            _COARSEST_GRID.finer(start_level + level)
            for level in range(_LEVELS_PER_PASS)
        ]
        cells = F.posexplode(F.array(*[grid.cell("position") for grid in grids]))
        indexed_targets = targets.select("position", cells.alias("level", "cell"))
        summaries = stored(
            cell_summaries(indexed_targets, "level", "cell"), "cell-summaries"
        )
        dense_cells = summaries.filter(F.col("positions") > max_leaf_positions)
        leaf_level = dense_cells.agg(F.max("level") + 1).first()[0] or 0
        for level, grid in enumerate(grids):
            yield grid, summaries.filter(F.col("level") == level)
            if level == leaf_level:
                return


def _join_targets_with_distance(
    search_cells: DataFrame, targets: DataFrame, grid: Grid
) -> DataFrame:
    pairs = search_cells.join(
        targets.withColumn("cell", grid.cell("position")), "cell"
    ).drop("cell")
    return pairs.withColumn(
        "distance_km", distance_km(F.col("origin"), F.col("position"))
    )
