"""Exact top-k inner-product search with vector-approximation files (Weber et al., 1998).

Candidates and queries are hash-partitioned into blocks, and each pair of blocks is cogrouped into
a tile of bounded size. Within a tile, each candidate is quantized to a grid cell, which gives lower
and upper bounds on its score for any query. Exact scores are computed in descending order of upper
bound, stopping once no bound can reach the k-th score. Nothing is broadcast, and a tile returns at
most ``k`` rows per query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from meterhouse.llm.corpus import repeat_rows
from meterhouse.operators.ordering import top_n_per_group

_INT64_INFO = np.iinfo(np.int64)
_BOUNDS_PER_BATCH = 1_000_000
_EPSILON = 1e-12


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component ``x`` to ``floor(scale * x)``.

    Rows are dropped if ``embedding`` is null or contains a null or non-finite component.
    """
    values = embeddings["embedding"].cast("array<double>")
    is_finite = forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = transform(values, lambda x: floor(x * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    cell_bits: int = 6,
    block_components: int = 1_000_000,
) -> DataFrame:
    """Return the top ``k`` candidates for each query by inner product.

    Both inputs need ``vec_id`` and an integer ``vector`` without null components. The output has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, and is empty if either input is.

    A query never matches its own id, and ties go to the smaller id. Shorter vectors are
    zero-padded, and scores are clamped to the int64 range. Rows with a null id or vector are
    ignored. Duplicate candidates can occupy several ranks, identical queries are deduplicated, and
    queries with the same id share one ranking.

    The grid has ``2 ** cell_bits`` cells per dimension, and a block holds about
    ``block_components`` vector components. Neither setting affects the result.
    """
    if k < 1 or not 1 <= cell_bits <= 8:
        raise ValueError("k must be positive and cell_bits from 1 to 8")
    queries, candidates = _select_valid_vectors(
        queries
    ).distinct(), _select_valid_vectors(candidates)
    shape_aggs = count("*"), F.max(size("vector"))
    shapes = [df.agg(*shape_aggs).first() for df in (queries, candidates)]
    dimensions = max(width or 1 for _, width in shapes)
    query_blocks, candidate_blocks = (
        math.ceil(n * dimensions / block_components) or 1 for n, _ in shapes
    )
    candidate_blocks = max(
        candidate_blocks,
        candidates.sparkSession.sparkContext.defaultParallelism // query_blocks,
    )
    # Cap duplicates at k, since no more than that can appear in a ranking.
    candidate_counts = candidates.groupBy("vec_id", "vector").agg(
        least(count("*"), lit(k)).alias("n")
    )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        matches = [np.empty((0, 3), np.int64)]
        if len(query_table) and len(candidate_table):
            index = ApproximationFile(
                *_unpack_vectors(candidate_table, dimensions), cell_bits
            )
            matches.extend(index.search(*_unpack_vectors(query_table, dimensions), k))
        return pa.table(
            list(np.concatenate(matches).T), ["query_id", "vec_id", "score"]
        )

    tiled_queries = queries.select(
        "*",
        _hash_to_block(query_blocks).alias("row"),
        _explode_block_ids(candidate_blocks).alias("column"),
    )
    tiled_candidates = repeat_rows(candidate_counts, "n").select(
        "*",
        _explode_block_ids(query_blocks).alias("row"),
        _hash_to_block(candidate_blocks).alias("column"),
    )
    tiles = tiled_queries.groupBy("row", "column").cogroup(
        tiled_candidates.groupBy("row", "column")
    )
    tile_matches = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    ranked = top_n_per_group(
        tile_matches, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class ApproximationFile:
    """An index of vectors and their grid cells. ``reads`` counts exact vector reads."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, cell_bits: int) -> None:
        self.ids = ids
        self.vectors = vectors
        self.reads = 0
        values = vectors.astype(np.float64)
        cell_edges = np.quantile(
            values, np.linspace(0, 1, 2**cell_bits + 1), axis=0, method="nearest"
        )
        cells = np.column_stack(
            [
                np.searchsorted(edges[1:-1], column, "right")
                for edges, column in zip(cell_edges.T, values.T)
            ]
        )
        low, high = (
            np.take_along_axis(cell_edges, cells + offset, axis=0) for offset in (0, 1)
        )
        self._centres = (low + high) / 2
        self._radii = (high - low) / 2 + _EPSILON * (np.abs(low) + np.abs(high))
        self._largest = np.abs(cell_edges).max()

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Yield each query's top ``k`` (query id, vector id, score) rows by descending score."""
        batch_size = max(_BOUNDS_PER_BATCH // len(self.ids), 1)
        for start in range(0, len(ids), batch_size):
            batch = slice(start, start + batch_size)
            values = queries[batch].astype(np.float64)
            approx_scores = values @ self._centres.T
            margin = np.abs(values) @ self._radii.T
            lower_bounds = np.minimum(approx_scores - margin, _INT64_INFO.max)
            upper_bounds = np.maximum(approx_scores + margin, _INT64_INFO.min)
            for query_id, query, lower, upper in zip(
                ids[batch], queries[batch], lower_bounds, upper_bounds
            ):
                is_eligible = self.ids != query_id
                threshold = (
                    np.partition(lower[is_eligible], -k)[-k]
                    if is_eligible.sum() > k
                    else -np.inf
                )
                candidates = np.flatnonzero(is_eligible & (upper >= threshold))
                indices, scores = self._read(
                    query, candidates[np.argsort(-upper[candidates])], upper, k
                )
                yield np.column_stack(
                    [np.full(len(indices), query_id), self.ids[indices], scores]
                )

    def _read(
        self, query: np.ndarray, order: np.ndarray, upper_bounds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score vectors in ``order``, in growing batches, until none can reach the k-th score."""
        indices = order[:0]
        scores = np.empty(0, np.int64)
        num_read = 0
        while num_read < len(order) and (
            len(indices) < k or upper_bounds[order[num_read]] >= scores[-1]
        ):
            batch = order[num_read : 2 * num_read + k]
            indices = np.append(indices, batch)
            scores = np.append(scores, self._scores(query, batch))
            top_k = np.lexsort((self.ids[indices], ~scores))[:k]
            indices = indices[top_k]
            scores = scores[top_k]
            num_read = num_read + len(batch)
        self.reads += num_read
        return indices, scores

    def _scores(self, query: np.ndarray, indices: np.ndarray) -> np.ndarray:
        if self._largest * np.abs(query, dtype=np.float64).sum() < _INT64_INFO.max / 2:
            return self.vectors[indices] @ query
        exact_scores = self.vectors[indices].astype(object) @ query.astype(object)
        return np.clip(exact_scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    return df.select(
        df["vec_id"].cast("long"), df["vector"].cast("array<long>")
    ).dropna()


def _hash_to_block(num_blocks: int) -> Column:
    return pmod(xxhash64("vec_id", "vector"), lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _unpack_vectors(table: pa.Table, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    vectors = np.zeros((len(table), dimensions), np.int64)
    vectors[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return table["vec_id"].to_numpy(), vectors
