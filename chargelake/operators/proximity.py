"""Single-linkage clustering of positions without enumerating every linked pair.

The grid is fine enough that all positions in a cell are linked, so cells serve as the graph's
nodes. Two nearby cells share an edge if they contain any linked pair. Their bounding boxes and one
example position from each decide most cases. If either cell has only a few positions, they are
compared by brute force. Otherwise both cells are subdivided and the check repeats on the subcells.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.functions.geo import Area, min_box_distance_km, distance_km
from chargelake.operators.components import with_component
from chargelake.operators.grid import (
    TOLERANCE_KM,
    Grid,
    cell_summaries,
    explode_child_cells,
)
from chargelake.sources.scratch import checkpoint, stored

BRUTE_FORCE_THRESHOLD = 16

# At this depth subcells are nanometres wide, so any remaining positions are compared by brute force.
_MAX_DEPTH = 16


def with_single_linkage_cluster(
    df: DataFrame,
    link_km: float,
    area: Area,
    brute_force_threshold: int = BRUTE_FORCE_THRESHOLD,
) -> DataFrame:
    """Add a ``component`` that rows share if and only if links of at most ``link_km`` connect them.

    ``df`` must have a ``position`` struct within ``area``. It is read several times.
    """
    grid = Grid.spanning(link_km, area)
    indexed_df = df.withColumn("cell", grid.cell("position"))
    positions = indexed_df.select("cell", "position").distinct()
    cell_pairs = _find_candidate_cell_pairs(
        indexed_df.select("cell").distinct(), grid, link_km, area
    )
    edges = _find_linked_cell_pairs(
        cell_pairs, positions, grid, link_km, brute_force_threshold
    )
    return with_component(indexed_df, "cell", edges).drop("cell")


def _find_candidate_cell_pairs(
    cells: DataFrame, grid: Grid, link_km: float, area: Area
) -> DataFrame:
    """Return pairs of non-empty cells, with ``a`` < ``b``, that are close enough to be linked.

    Square blocks of cells serve as the join key. Each cell is replicated only to the one to four
    blocks that its search range overlaps, and a block has a fixed number of cells regardless of
    how many positions they contain.
    """
    lon_radius, lat_radius = area.degrees_within(link_km + TOLERANCE_KM)
    max_dx = math.ceil(lon_radius / grid.width)
    max_dy = math.ceil(lat_radius / grid.height)
    block_size = 4 * max(max_dx, max_dy)

    def get_block_key(dx: int, dy: int) -> Column:
        x = F.floor((F.col("cell.x") + dx) / block_size)
        y = F.floor((F.col("cell.y") + dy) / block_size)
        return F.struct(x.alias("block_x"), y.alias("block_y"))

    corner_blocks = [
        get_block_key(dx, dy) for dx, dy in product((0, max_dx), (-max_dy, max_dy))
    ]
    left = cells.select(
        F.col("cell").alias("a"), F.inline(F.array_distinct(F.array(*corner_blocks)))
    )
    right = cells.select(
        F.col("cell").alias("b"), F.inline(F.array(get_block_key(0, 0)))
    )
    return (
        left.join(right, ["block_x", "block_y"])
        .filter(f"b.x - a.x <= {max_dx} AND abs(b.y - a.y) <= {max_dy} AND a < b")
        .select("a", "b")
    )


def _find_linked_cell_pairs(
    cell_pairs: DataFrame,
    positions: DataFrame,
    grid: Grid,
    link_km: float,
    brute_force_threshold: int,
) -> DataFrame:
    """Return the cell pairs where a position in ``a`` is within ``link_km`` of one in ``b``."""
    edges = cell_pairs.limit(0)
    subcell_pairs = cell_pairs.selectExpr("a", "b", "a AS part_a", "b AS part_b")
    for depth in range(_MAX_DEPTH + 1):
        subcell_positions = positions.select(
            grid.finer(depth).cell("position").alias("part"), "position"
        )
        threshold = brute_force_threshold if depth < _MAX_DEPTH else math.inf
        classified_pairs = checkpoint(
            _classify_candidate_pairs(
                subcell_pairs, subcell_positions, link_km, threshold
            )
        )
        edges = edges.union(
            classified_pairs.filter("verdict = 'linked'").select("a", "b")
        )
        edges = edges.union(
            _find_links_by_brute_force(
                classified_pairs.filter("verdict = 'compare'"),
                subcell_positions,
                link_km,
            )
        )

        unresolved_pairs = classified_pairs.filter("verdict = 'divide'")
        if unresolved_pairs.isEmpty():
            break
        edges = checkpoint(edges.distinct())
        unresolved_pairs = unresolved_pairs.join(edges, ["a", "b"], "left_anti")
        unresolved_cells = unresolved_pairs.selectExpr(
            "explode(array(a, b)) AS cell"
        ).distinct()
        positions = stored(
            positions.join(unresolved_cells, "cell", "left_semi"), "crowded-spots"
        )
        subcell_pairs = unresolved_pairs.withColumn(
            "part_a", explode_child_cells("part_a")
        )
        subcell_pairs = stored(
            subcell_pairs.withColumn("part_b", explode_child_cells("part_b")),
            "cell-parts",
        )
    return edges


def _classify_candidate_pairs(
    subcell_pairs: DataFrame,
    subcell_positions: DataFrame,
    link_km: float,
    brute_force_threshold: float,
) -> DataFrame:
    """Prune distant subcell pairs and assign the rest a ``verdict``, using only their summaries."""
    verdict = (
        F.when(distance_km(F.col("example_a"), F.col("example_b")) <= link_km, "linked")
        .when(F.least("positions_a", "positions_b") <= brute_force_threshold, "compare")
        .otherwise("divide")
    )
    return (
        _join_both_sides(subcell_pairs, cell_summaries(subcell_positions, "part"))
        .filter(
            min_box_distance_km(F.col("box_a"), F.col("box_b"))
            <= link_km + TOLERANCE_KM
        )
        .select("a", "b", "part_a", "part_b", verdict.alias("verdict"))
    )


def _find_links_by_brute_force(
    subcell_pairs: DataFrame, subcell_positions: DataFrame, link_km: float
) -> DataFrame:
    is_link = distance_km(F.col("position_a"), F.col("position_b")) <= link_km
    return (
        _join_both_sides(subcell_pairs, subcell_positions)
        .filter(is_link)
        .select("a", "b")
    )


def _join_both_sides(subcell_pairs: DataFrame, subcell_df: DataFrame) -> DataFrame:
    for side in "ab":
        renamed = subcell_df.toDF(*[f"{name}_{side}" for name in subcell_df.columns])
        subcell_pairs = subcell_pairs.join(renamed, f"part_{side}")
    return subcell_pairs
