"""Brute-force reference implementations of the library's distributed algorithms."""

import math
from collections.abc import Iterable, Mapping
from itertools import combinations


def groups_of(nodes: Iterable, edges: Iterable[tuple]) -> list[list]:
    """Return the sorted connected components of an undirected graph."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))
    return sorted(
        sorted(members)
        for members in {id(c): c for c in component_by_node.values()}.values()
    )


def great_circle_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Compute the great-circle distance in km between two (lon, lat) points from chord length."""

    def to_unit_vector(point: tuple[float, float]) -> tuple[float, float, float]:
        lon, lat = map(math.radians, point)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return 2 * 6371 * math.asin(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2)


def single_linkage_clusters(points: Mapping, max_distance_km: float) -> list[list]:
    """Return sorted single-linkage clusters of point keys by comparing all pairs."""
    pairs = combinations(points, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if great_circle_km(points[a], points[b]) <= max_distance_km
    ]
    return groups_of(points, edges)
