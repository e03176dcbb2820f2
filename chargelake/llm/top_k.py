"""Exact top-k inner product search with term-at-a-time score accumulation.

The corpus is partitioned into shards and the queries into blocks, both of bounded size. Each task
processes a (block, shard) tile: it builds an inverted index of the shard, then scatter-adds the
weighted postings of each query term into a dense score array. Partition-based selection finds each
query's top k within the shard, and the per-shard results are merged.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelake.errors import ConfigurationError
from chargelake.llm.arrays import list_view, is_run_start
from chargelake.llm.rows import column, is_finite_vector
from chargelake.shipping import ship_package
from chargelake.sources.scratch import stored

SHARD_ROWS = 4096
BLOCK_QUERIES = 16_384

_QUERIES_PER_BATCH = 32
_HIT_SCHEMA = "query_id long, query_hash long, id long, score long"


def to_sparse_vectors(
    df: DataFrame,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Quantize dense vectors into sparse ``id``, ``terms`` and ``weights`` columns.

    ``weights`` holds the non-zero values of ``floor(scale * x)`` and ``terms`` their indices.
    A row is dropped if its id or vector is null, if the vector contains a null or non-finite value,
    or if its squared norm would overflow 64 bits. Other columns are ignored.
    """
    scaled = F.transform(column(vector_column), lambda x: x.cast("double") * scale)
    dense_df = df.select(
        column(id_column).cast("long").alias("id"), scaled.alias("scaled")
    )
    fits_int64 = F.expr(
        f"aggregate(scaled, 0D, (sum, x) -> sum + pow(abs(x) + 1, 2)) < {2.0**63}"
    )
    return (
        dense_df.filter(
            F.isnotnull("id") & is_finite_vector(F.col("scaled")) & fits_int64
        )
        .selectExpr("id", "transform(scaled, x -> floor(x)) AS weights")
        .selectExpr(
            "id",
            "array_compact(transform(weights, (weight, term) -> IF(weight = 0, NULL, term))) terms",
            "array_remove(weights, 0L) AS weights",
        )
    )


def top_k_search(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    k: int,
    skip_own_id: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the 1-based ``rank``, ``id`` and ``score`` of the top k corpus rows per ``query_id``.

    Both inputs use the ``to_sparse_vectors`` schema, with terms unique within a row. Every corpus
    row is a candidate, including rows that share no term and score 0, but rows with the query's id
    are excluded by default. Ties go to the smaller id. If there are fewer than k candidates, all
    are returned. Duplicate corpus rows are separate candidates, while queries are deduplicated.
    The result is empty if either input is empty.
    """
    if k < 1:
        raise ConfigurationError(f"k must be at least 1, not {k}")
    ship_package(corpus_df.sparkSession)
    corpus_df = stored(corpus_df.select("id", "terms", "weights"), "corpus")
    queries_df = stored(
        queries_df.select("id", "terms", "weights").distinct(), "queries"
    )
    num_shards = max(math.ceil(corpus_df.count() / shard_rows), 1)
    num_blocks = max(math.ceil(queries_df.count() / block_queries), 1)
    blocks_df = queries_df.withColumn(
        "query_hash", F.xxhash64("id", "terms", "weights")
    )
    blocks_df = blocks_df.withColumns(
        {"block": F.pmod("query_hash", num_blocks), "shard": _explode_range(num_shards)}
    )
    # Hash the stored row position: it is stable across retries and spreads duplicates over shards.
    position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    shards_df = corpus_df.select("*", F.pmod(position_hash, num_shards).alias("shard"))
    tiles_df = blocks_df.unionByName(
        shards_df.withColumn("block", _explode_range(num_blocks)), True
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, skip_own_id)

    hits_df = tiles_df.groupBy("block", "shard").applyInArrow(search_tile, _HIT_SCHEMA)
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "id"
    )
    ranked_df = hits_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked_df.select("query_id", "rank", "id", "score")


class _InvertedIndex:
    """Maps each term to its postings: the indices and weights of the rows that contain it."""

    def __init__(self, table: pa.Table, score_type: type) -> None:
        terms, offsets = list_view(table["terms"])
        sort_order = np.argsort(terms, kind="stable")
        term_starts = np.flatnonzero(is_run_start(terms[sort_order]))
        row_indices = np.repeat(np.arange(len(table)), np.diff(offsets))[sort_order]
        weights = list_view(table["weights"])[0].astype(score_type)[sort_order]
        postings = zip(
            np.split(row_indices, term_starts[1:]), np.split(weights, term_starts[1:])
        )
        self.ids: np.ndarray = table["id"].to_numpy()
        self.by_term = dict(zip(terms[sort_order[term_starts]].tolist(), postings))


def _explode_range(count: int) -> Column:
    return F.expr(f"explode(sequence(0L, {count - 1}L))")


def _search_tile(tile: pa.Table, k: int, skip_own_id: bool) -> pa.Table:
    is_query = pc.is_valid(tile["query_hash"])
    queries = tile.filter(is_query)
    score_type = _score_type(tile)
    shard = _InvertedIndex(tile.filter(pc.invert(is_query)).sort_by("id"), score_type)
    excluded_score = np.iinfo(score_type).min
    hits = [np.empty((3, 0), np.int64)]
    for start in range(0, len(queries) if len(shard.ids) else 0, _QUERIES_PER_BATCH):
        query_batch = _InvertedIndex(
            queries.slice(start, _QUERIES_PER_BATCH), score_type
        )
        scores = _accumulate_scores(query_batch, shard, score_type)
        if skip_own_id:
            scores[query_batch.ids[:, None] == shard.ids] = excluded_score
        query_idx, row_idx = np.nonzero(
            _top_k_per_row(scores, k) & (scores != excluded_score)
        )
        hits.append(
            np.stack(
                [start + query_idx, shard.ids[row_idx], scores[query_idx, row_idx]]
            )
        )
    query_idx, ids, scores = np.concatenate(hits, axis=1)
    query_keys = [queries[name].take(query_idx) for name in ("id", "query_hash")]
    return pa.table(
        [*query_keys, ids, scores], ["query_id", "query_hash", "id", "score"]
    )


def _score_type(tile: pa.Table) -> type:
    """Return the narrowest safe score dtype. Scores are bounded by the largest squared norm."""
    weights, offsets = list_view(tile["weights"])
    row_indices = np.repeat(np.arange(len(tile)), np.diff(offsets))
    squared_norms = np.bincount(row_indices, weights.astype(float) ** 2)
    return np.int32 if squared_norms.max(initial=0) < 2**31 else np.int64


def _accumulate_scores(
    query_batch: _InvertedIndex, shard: _InvertedIndex, score_type: type
) -> np.ndarray:
    """Return the score matrix, with one row per query and one column per shard row."""
    scores = np.zeros((len(shard.ids), len(query_batch.ids)), score_type)
    for term in query_batch.by_term.keys() & shard.by_term.keys():
        (query_idx, query_weights), (row_idx, row_weights) = (
            query_batch.by_term[term],
            shard.by_term[term],
        )
        if 4 * len(query_idx) < len(query_batch.ids):
            scores[np.ix_(row_idx, query_idx)] += np.outer(row_weights, query_weights)
        else:
            # When many queries contain the term, updating whole rows is faster than single cells.
            dense_query_weights = np.zeros(len(query_batch.ids), score_type)
            dense_query_weights[query_idx] = query_weights
            scores[row_idx] += np.outer(row_weights, dense_query_weights)
    return np.ascontiguousarray(scores.T)


def _top_k_per_row(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the k highest scores in each row, breaking ties by lowest column index."""
    kth_idx = max(scores.shape[1] - k, 0)
    kth_score = np.partition(scores, kth_idx, axis=1)[:, kth_idx, None]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    return is_above | is_tied & (
        is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True)
    )
