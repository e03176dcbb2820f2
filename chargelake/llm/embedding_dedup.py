"""Near-duplicate vector detection using tiled int8 dot products, with no false negatives.

A unit vector ``u`` is quantized to int8 codes and a scale, with a quantization error of norm ``e``.
By Cauchy-Schwarz, the cosine similarity of ``u`` and ``v`` exceeds their quantized dot product by
at most ``e_u + e_v + e_u * e_v``. Only pairs whose upper bound reaches the threshold are recomputed
in double precision.

Identical vectors are deduplicated first. Each group is hash-partitioned into blocks, and each pair
of blocks forms a tile of bounded size, so a large group is split across many tasks. Candidates are
filtered on quantized vectors alone; a full vector is shuffled only to tiles where it may match.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.errors import ConfigurationError
from chargelake.llm.arrays import (
    byte_slices,
    byte_view,
    list_view,
    concat_ranges,
    union_components,
)
from chargelake.llm.rows import column, content_key, is_finite_vector, join_results
from chargelake.llm.runtime import Store, working_tables
from chargelake.operators.components import with_component
from chargelake.operators.frames import with_group_totals
from chargelake.shipping import ship_package
from chargelake.sources.scratch import stored

BLOCK_VECTORS = 4096

_TILE_KEY = ("group", "low", "high")
_VECTORS_PER_BATCH = 256
_ELEMENTS_PER_BATCH = 2**20
# Exceeds the total rounding error of the candidate filter, which partly uses single precision.
_ROUNDING_TOLERANCE = 1e-5


class QuantizedVectors(NamedTuple):
    """Unit vectors as rows of int8 ``codes``, each with a ``scale`` and quantization ``error``."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray


def cluster_embeddings(
    df: DataFrame,
    threshold: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = "label",
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Adds ``n_links``, ``component_id`` (the minimum id in the component) and ``kept`` (whether the
    row has that id). Two rows are linked if their cosine similarity is at least ``threshold`` and
    they have the same vector dimension and ``group_column`` value. Without a group column, all
    rows are compared. Every link is counted.

    A row has no links and is kept if its id or group is null, or if its vector is null, empty, all
    zeros or contains a null or non-finite value. Duplicate rows link to each other and get the
    same results, and linked rows with the same id share a component. Input columns are preserved
    unless a result column of the same name overwrites them. Empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ConfigurationError(f"a cosine cannot be {threshold}")
    ship_package(df.sparkSession)
    row_id = column(id_column).cast("long")
    vector = column(vector_column)
    label = column(group_column) if group_column else F.lit(0)
    is_valid_vector = is_finite_vector(vector) & F.exists(vector, lambda x: x != 0)
    is_eligible = row_id.isNotNull() & label.isNotNull() & is_valid_vector
    key = content_key(is_eligible, label, vector)
    group = F.struct(label.alias("label"), F.size(vector).alias("size"))
    vectors_df = (
        df.filter(is_eligible)
        .select(
            key.alias("key"),
            group.alias("group"),
            vector.alias("vector"),
            row_id.alias("id"),
        )
        .groupBy("key", "group", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    with working_tables(df.sparkSession) as store:
        vectors_df = store(vectors_df, "vectors")
        candidates_df = _filter_candidates(
            _build_tiles(vectors_df, block_vectors), threshold
        )
        matches_df = store(
            _verify_candidates(candidates_df.join(vectors_df, "key"), threshold),
            "vector-links",
        )
        results_df = stored(
            _summarise_components(vectors_df, matches_df, store), "vector-groups"
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        component = F.coalesce(result["component_id"], row_id)
        n_links = F.coalesce(result["n_links"], F.lit(0))
        return {
            "n_links": n_links,
            "component_id": component,
            "kept": component.eqNullSafe(row_id),
        }

    return join_results(df, key, results_df, build_output_columns)


def quantize(vectors: np.ndarray) -> QuantizedVectors:
    """Normalize each row and quantize it to int8. Rows must be finite and non-zero."""
    scaled = _rescale_vectors(vectors)
    unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    scale = np.abs(unit_vectors).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit_vectors / scale)
    error = np.linalg.norm(unit_vectors - codes * scale, axis=1)
    return QuantizedVectors(codes.astype(np.int8), scale[:, 0], error)


def find_candidate_pairs(
    quantized: QuantizedVectors, left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs (left < right) whose cosine similarity may reach the threshold.

    Integer dot products use a float dtype that represents them exactly, because NumPy's matrix
    multiplication is only fast for floats.
    """
    codes, scale, error = quantized
    exact_dtype = np.float32 if codes.shape[1] * 127**2 < 2**24 else np.float64
    right_codes = codes[right].astype(exact_dtype)
    max_error = error[right].max(initial=0)
    for start in range(0, len(left), _VECTORS_PER_BATCH):
        batch = left[start : start + _VECTORS_PER_BATCH]
        right_start = np.searchsorted(right, batch[0])
        products = codes[batch].astype(exact_dtype) @ right_codes[right_start:].T
        products *= scale[right[right_start:]].astype(exact_dtype)
        cutoffs = (
            threshold - _ROUNDING_TOLERANCE - _error_bound(error[batch], max_error)
        ) / scale[batch]
        hits = np.flatnonzero(products >= cutoffs.astype(exact_dtype)[:, None])
        rows, cols = np.divmod(hits, max(products.shape[1], 1))
        a, b = batch[rows], right[right_start + cols]
        upper_bound = (
            products[rows, cols] * scale[a]
            + _error_bound(error[a], error[b])
            + _ROUNDING_TOLERANCE
        )
        is_candidate = (a < b) & (upper_bound >= threshold)
        yield a[is_candidate], b[is_candidate]


def _error_bound(left_error: np.ndarray, right_error: np.ndarray | float) -> np.ndarray:
    return left_error + right_error + left_error * right_error


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two so squaring cannot overflow. Cosines are unchanged."""
    _, exponent = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponent)


def _build_tiles(vectors_df: DataFrame, block_vectors: int) -> DataFrame:
    """Quantize each vector and replicate it to every tile that includes its block."""

    @F.arrow_udf("codes binary, scale double, error double")
    def quantize_udf(vectors: pa.Array) -> pa.Array:
        values, offsets = list_view(vectors)
        codes = np.empty(len(values), np.int8)
        sizes = np.diff(offsets)
        scale, error = np.empty((2, len(sizes)))
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            value_indices = concat_ranges(offsets[rows], sizes[rows]).reshape(-1, size)
            codes[value_indices], scale[rows], error[rows] = quantize(
                values[value_indices]
            )
        packed = byte_slices(codes, offsets).cast(pa.binary())
        return pa.StructArray.from_arrays(
            [packed, scale, error], QuantizedVectors._fields
        )

    quantized_df = vectors_df.select(
        "key", "group", quantize_udf("vector").alias("form")
    )
    sized_df = with_group_totals(
        quantized_df, "group", blocks=F.ceil(F.count("*") / block_vectors)
    )
    return sized_df.selectExpr(
        "*",
        "pmod(key.low, blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS partner",
    ).selectExpr(
        "group",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "block",
        "key",
        "form.*",
    )


def _split_tile_blocks(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks, which are identical for a diagonal tile."""
    block = tile["block"].to_numpy()
    return tuple(
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )


def _filter_candidates(tiles_df: DataFrame, threshold: float) -> DataFrame:
    """Filter each tile to the vectors that appear in at least one candidate pair."""

    def filter_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        codes = (
            byte_view(tile["codes"].combine_chunks())[0]
            .view(np.int8)
            .reshape(len(tile), -1)
        )
        quantized = QuantizedVectors(
            codes, tile["scale"].to_numpy(), tile["error"].to_numpy()
        )
        is_candidate = np.zeros(len(tile), bool)
        for left, right in find_candidate_pairs(
            quantized, *_split_tile_blocks(tile), threshold
        ):
            is_candidate[left] = is_candidate[right] = True
        return tile.select(output_columns).filter(is_candidate)

    output_columns = ["low", "high", "block", "key"]
    return tiles_df.groupBy(*_TILE_KEY).applyInArrow(
        filter_tile, tiles_df.select(output_columns).schema
    )


def _verify_candidates(candidates_df: DataFrame, threshold: float) -> DataFrame:
    """Return each matched vector's ``links`` count and component root (``leader``) per tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("id", "ascending")])
        vectors = _rescale_vectors(list_view(tile["vector"])[0].reshape(len(tile), -1))
        copy_counts = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right in _find_similar_pairs(
            vectors, *_split_tile_blocks(tile), threshold
        ):
            np.add.at(link_counts, left, copy_counts[right])
            np.add.at(link_counts, right, copy_counts[left])
            union_components(roots, left, right)
        result = tile.select(["key", "id"]).append_column(
            "leader", tile["id"].take(roots)
        )
        return result.append_column("links", pa.array(link_counts)).filter(
            link_counts > 0
        )

    schema = candidates_df.selectExpr(
        "key", "id", "id AS leader", "copies AS links"
    ).schema
    return candidates_df.groupBy(*_TILE_KEY).applyInArrow(verify_tile, schema)


def _find_similar_pairs(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    batch_size = max(_ELEMENTS_PER_BATCH // vectors.shape[1], 1)
    for left_idx, right_idx in find_candidate_pairs(
        quantize(vectors), left, right, threshold
    ):
        for start in range(0, len(left_idx), batch_size):
            a = left_idx[start : start + batch_size]
            b = right_idx[start : start + batch_size]
            dot_products = np.einsum("ij,ij->i", vectors[a], vectors[b])
            is_similar = (
                dot_products / np.sqrt(squared_norms[a] * squared_norms[b]) >= threshold
            )
            yield a[is_similar], b[is_similar]


def _summarise_components(
    vectors_df: DataFrame, matches_df: DataFrame, store: Store
) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for distinct vectors with a duplicate or a link."""
    duplicates_df = vectors_df.filter("copies > 1").selectExpr(
        "key", "id", "copies - 1 AS links"
    )
    counts_df = (
        matches_df.drop("leader")
        .unionByName(duplicates_df)
        .groupBy("key", "id")
        .sum("links")
    )
    edges_df = matches_df.selectExpr("leader AS a", "id AS b")
    components_df = with_component(
        counts_df.toDF("key", "id", "n_links"), "id", edges_df
    )
    labeled_df = with_group_totals(
        store(components_df, "components"), "component", component_id=F.min("id")
    )
    return labeled_df.select("key", "n_links", "component_id")
