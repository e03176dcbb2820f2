"""Hierarchical longitude/latitude grids that turn distance searches into equi-joins."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.functions.geo import EARTH_RADIUS_KM, Area, bounding_box

# Added to distance bounds so that rounding errors never discard a true match.
TOLERANCE_KM = 1e-9

_SUBDIVISION_FACTOR = 4


@dataclass(frozen=True)
class Grid:
    """A grid of ``width`` by ``height`` degree cells, each a struct of integer indices x and y."""

    width: float
    height: float

    @classmethod
    def reaching(cls, distance_km: float, area: Area) -> "Grid":
        """Create a grid where a cell and its neighbours cover the radius around a point in ``area``."""
        return cls(*area.degrees_within(distance_km + TOLERANCE_KM))

    @classmethod
    def spanning(cls, distance_km: float, area: Area) -> "Grid":
        """Create a grid where points sharing a cell in ``area`` are at most ``distance_km`` apart."""
        side = 0.999 * math.degrees(distance_km / EARTH_RADIUS_KM) / math.sqrt(2)
        lat_nearest_equator = min(max(0.0, area.south), area.north)
        return cls(side / math.cos(math.radians(lat_nearest_equator)), side)

    def finer(self, levels: int = 1) -> "Grid":
        """Return the grid obtained by subdividing each cell 4 x 4, ``levels`` times."""
        return Grid(
            self.width / _SUBDIVISION_FACTOR**levels,
            self.height / _SUBDIVISION_FACTOR**levels,
        )

    def cell(self, position_column: str) -> Column:
        """Return the cell containing the ``lon``/``lat`` struct in ``position_column``."""
        x = f"floor({position_column}.lon / {self.width}D)"
        y = f"floor({position_column}.lat / {self.height}D)"
        return F.expr(_cell_struct_sql(x, y))

    def cells_over(self, area: Area) -> Column:
        """Generate one row for each cell that overlaps ``area``."""
        xs = range(
            math.floor(area.west / self.width), math.floor(area.east / self.width) + 1
        )
        ys = range(
            math.floor(area.south / self.height),
            math.floor(area.north / self.height) + 1,
        )
        return _explode_cells((f"{x}L", f"{y}L") for x, y in product(xs, ys))


def explode_neighbour_cells(cell_column: str) -> Column:
    """Generate one row for the cell in ``cell_column`` and for each of its eight neighbours."""
    offsets = product((-1, 0, 1), repeat=2)
    return _explode_cells(
        (f"{cell_column}.x + {dx}", f"{cell_column}.y + {dy}") for dx, dy in offsets
    )


def explode_child_cells(cell_column: str) -> Column:
    """Generate one row for each child of the cell in ``cell_column`` on the next finer grid."""
    return _explode_cells(
        (
            f"{cell_column}.x * {_SUBDIVISION_FACTOR} + {dx}",
            f"{cell_column}.y * {_SUBDIVISION_FACTOR} + {dy}",
        )
        for dx, dy in product(range(_SUBDIVISION_FACTOR), repeat=2)
    )


def cell_summaries(df: DataFrame, *keys: str) -> DataFrame:
    """Return each non-empty cell's ``positions`` count, bounding ``box`` and ``example`` position."""
    lon = F.col("position.lon")
    lat = F.col("position.lat")
    return df.groupBy(*keys).agg(
        F.count("*").alias("positions"),
        bounding_box(lon, lat).alias("box"),
        F.struct(F.min(lon).alias("lon"), F.min_by(lat, lon).alias("lat")).alias(
            "example"
        ),
    )


def _cell_struct_sql(x: str, y: str) -> str:
    return f"named_struct('x', {x}, 'y', {y})"


def _explode_cells(cells: Iterable[tuple[str, str]]) -> Column:
    return F.expr(
        f"explode(array({', '.join(_cell_struct_sql(x, y) for x, y in cells)}))"
    )
