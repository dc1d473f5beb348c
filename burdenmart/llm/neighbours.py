"""Cosine nearest neighbour search using RaBitQ one-bit quantization (Gao and Long, 2024).

Each unit vector's residual from the mean is randomly rotated and stored as one sign bit per
coordinate plus three scalars. These give an unbiased estimate of its inner product with any query,
along with an error bound. A vector is reranked exactly only if its upper bound reaches the query's
current k-th best exact score.

Index rows and queries are hash-partitioned by id into size-bounded blocks, with one task per pair
of blocks. Neither side is broadcast, and duplicate vectors do not cause skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from burdenmart.llm.batches import apply_arrow_udf
from burdenmart.session import materialize, scratch_scope

MIN_CODE_BITS = 256
CONFIDENCE = 3.0
BLOCK_BYTES = 32 * 1024 * 1024

_CODE_TYPE = "struct<bits: binary, scale: float, offset: float, error: float>"
_SCALAR_FIELDS = ("scale", "offset", "error")
_MAX_CELLS_PER_BATCH = 2_000_000
_ROUNDING_MARGIN = 1e-5
_SEEDS_PER_NEIGHBOUR = 6


@dataclass(frozen=True)
class Quantizer:
    """One-bit quantizer defined by the mean unit vector and a random isometry into code space."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, least_bits: int, seed: int) -> Quantizer:
        n_bits = 8 * math.ceil(max(least_bits, len(centre), 2) / 8)
        q, r = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(n_bits, len(centre)))
        )
        return cls(centre, (q * np.sign(np.diag(r))).T)

    def encode(self, vectors: pa.Array) -> pa.StructArray:
        """Encode each vector as packed sign bits plus the scalars required by `bounds`."""
        residuals = (
            _normalize_rows(_to_scaled_matrix(vectors, len(self.centre))) - self.centre
        )
        rotated = residuals @ self.rotation
        n_bits = rotated.shape[1]
        squared_norms = (rotated**2).sum(axis=1)
        scale = squared_norms / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        error = np.sqrt(np.maximum(scale**2 * n_bits - squared_norms, 0) / (n_bits - 1))
        packed = pa.array(
            [row.tobytes() for row in np.packbits(rotated > 0, axis=1)], pa.binary()
        )
        scalars = (
            values.astype(np.float32)
            for values in (scale, residuals @ self.centre, error)
        )
        return pa.StructArray.from_arrays([packed, *scalars], ["bits", *_SCALAR_FIELDS])

    def bounds(
        self, queries: np.ndarray, codes: pa.StructArray, confidence: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return cosine similarity estimates and probabilistic error margins, one row per query."""
        packed = np.frombuffer(b"".join(codes.field("bits").to_pylist()), np.uint8)
        signs = np.unpackbits(packed).reshape(len(codes), -1).astype(np.float32) * 2 - 1
        scale, offset, error = (codes.field(name).to_numpy() for name in _SCALAR_FIELDS)
        unit_queries = _normalize_rows(queries)
        rotated = ((unit_queries - self.centre) @ self.rotation).astype(np.float32)
        query_dot_centre = (unit_queries @ self.centre).astype(np.float32)
        estimates = rotated @ signs.T * scale + offset + query_dot_centre[:, None]
        margins = np.outer(confidence * np.linalg.norm(rotated, axis=1), error)
        return estimates, margins + np.float32(_ROUNDING_MARGIN)


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of `size` (id, vector, code) rows and the quantizer that encoded it."""

    rows: DataFrame
    size: int
    quantizer: Quantizer


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    least_bits: int = MIN_CODE_BITS,
    seed: int = 0,
) -> VectorIndex:
    """Index all valid vectors, using one bit per dimension and at least `least_bits` per code.

    A row is dropped if its id is null, or if its vector is null, is all zeros, contains a null or
    non-finite value, or differs from the most common dimension. Duplicate ids are reduced to their
    lexicographically greatest vector. Other columns are ignored, and empty input produces an empty
    index.
    """
    with scratch_scope(vectors.sparkSession) as persist_result:
        valid_vectors = materialize(_select_valid_vectors(vectors, id_col, vector_col))
        dimension_counts = valid_vectors.groupBy(
            F.size("vector").alias("length")
        ).count()
        dimension, size = dimension_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        valid_vectors = valid_vectors.where(F.size("vector") == dimension)
        quantizer = Quantizer.around(
            _mean_unit_vector(valid_vectors, dimension), least_bits, seed
        )
        code = apply_arrow_udf(quantizer.encode, _CODE_TYPE, "vector")
        return VectorIndex(
            persist_result(valid_vectors.withColumn("code", code)), size, quantizer
        )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_self: bool = True,
    confidence: float = CONFIDENCE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return up to `k` nearest neighbours per query as `query_id`, 1-based `rank`, id and `score`.

    `score` is the double-precision cosine similarity of the original vectors, with ties broken by
    ascending id. A neighbour is missed only if its similarity is underestimated by `confidence`
    standard deviations. Queries are validated and deduplicated as in `build_index`.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    quantizer = index.quantizer
    dimension = len(quantizer.centre)
    valid_queries = materialize(
        _select_valid_vectors(queries, id_col, vector_col).where(
            F.size("vector") == dimension
        )
    )
    rows_per_block = max(block_bytes // (8 * dimension), 1)
    n_query_blocks = valid_queries.count() // rows_per_block + 1
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_row_blocks = max(
        index.size // rows_per_block + 1, math.ceil(parallelism / n_query_blocks)
    )

    schema = (
        StructType()
        .add("query_id", valid_queries.schema["id"].dataType)
        .add("id", index.rows.schema["id"].dataType)
        .add("score", DoubleType())
    )

    def search_tile(tile_queries: pa.Table, tile_rows: pa.Table) -> pa.Table:
        return _search_tile(
            tile_queries, tile_rows, quantizer, k, exclude_self, confidence
        )

    tile_keys = ["query_block", "row_block"]
    left = _replicate_across_blocks(
        valid_queries, "query_block", n_query_blocks, "row_block", n_row_blocks
    )
    right = _replicate_across_blocks(
        index.rows, "row_block", n_row_blocks, "query_block", n_query_blocks
    )
    candidates = (
        left.groupBy(*tile_keys)
        .cogroup(right.groupBy(*tile_keys))
        .applyInArrow(search_tile, schema)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_col), "score"
    )
    return ranked.where(F.col("rank") <= k)


def _select_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    return (
        vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
        .where(F.isnotnull("id") & is_finite & is_nonzero)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def _mean_unit_vector(vectors: DataFrame, dimension: int) -> np.ndarray:
    def compute_partial_sums(batches):
        for batch in batches:
            total = _normalize_rows(_to_scaled_matrix(batch["vector"], dimension)).sum(
                axis=0
            )
            yield pa.record_batch(
                {
                    "axis": np.arange(dimension),
                    "total": total,
                    "n": np.full(dimension, len(batch)),
                }
            )

    partial_sums = vectors.select("vector").mapInArrow(
        compute_partial_sums, "axis bigint, total double, n bigint"
    )
    # Round so that floating-point summation order does not affect the codes.
    means = dict(
        partial_sums.groupBy("axis")
        .agg(F.round(F.sum("total") / F.sum("n"), 6))
        .collect()
    )
    return np.array([means.get(axis, 0.0) for axis in range(dimension)])


def _replicate_across_blocks(
    df: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
) -> DataFrame:
    """Hash each row into a block by id and replicate it for every block on the other side."""
    return df.withColumn(
        block_col, F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
    ).withColumn(
        other_block_col, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
    )


def _search_tile(
    queries: pa.Table,
    rows: pa.Table,
    quantizer: Quantizer,
    k: int,
    exclude_self: bool,
    confidence: float,
) -> pa.Table:
    """Return the top `k` rows per query. Rows are sorted by id so that position breaks ties."""
    rows = rows.sort_by("id")
    dimension = len(quantizer.centre)
    query_vectors = _to_scaled_matrix(queries["vector"].combine_chunks(), dimension)
    vectors = _to_scaled_matrix(rows["vector"].combine_chunks(), dimension)
    codes = rows["code"].combine_chunks()
    row_idx_by_id = (
        {id_: idx for idx, id_ in enumerate(rows["id"].to_pylist())}
        if exclude_self
        else {}
    )
    self_indices = np.array(
        [row_idx_by_id.get(id_, -1) for id_ in queries["id"].to_pylist()], np.int64
    )

    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    row_batch_size = max(_MAX_CELLS_PER_BATCH // quantizer.rotation.shape[1], 1)
    query_batch_size = _MAX_CELLS_PER_BATCH // row_batch_size
    for query_offset in range(0, len(query_vectors), query_batch_size):
        query_slice = slice(query_offset, query_offset + query_batch_size)
        top_k = _TopKAccumulator(
            query_vectors[query_slice], self_indices[query_slice], vectors, k
        )
        for row_offset in range(0, len(vectors), row_batch_size):
            code_batch = codes.slice(row_offset, row_batch_size)
            top_k.consider(
                row_offset,
                *quantizer.bounds(query_vectors[query_slice], code_batch, confidence),
            )
        results.append((top_k.query + query_offset, top_k.row, top_k.score))
    query_idx, row_idx, scores = map(np.concatenate, zip(*results))
    columns = [queries["id"].take(query_idx), rows["id"].take(row_idx), scores]
    return pa.table(columns, names=["query_id", "id", "score"])


class _TopKAccumulator:
    """Running top k rows per query by exact score, in parallel arrays sorted by query and rank."""

    def __init__(
        self, queries: np.ndarray, self_indices: np.ndarray, vectors: np.ndarray, k: int
    ):
        self._queries = queries
        self._own_row = self_indices
        self._vectors = vectors
        self._k = k
        self.query = np.empty(0, np.int64)
        self.row = np.empty(0, np.int64)
        self.score = np.empty(0)
        self._score_to_beat = np.full(len(queries), -np.inf, np.float32)

    def consider(
        self, row_offset: int, estimates: np.ndarray, margins: np.ndarray
    ) -> None:
        """Update the top k with a batch of rows.

        The highest estimates are reranked first to tighten the pruning threshold, followed by any
        remaining rows whose upper bound reaches it.
        """
        n_seeds = min(_SEEDS_PER_NEIGHBOUR * self._k, estimates.shape[1])
        is_seed = np.zeros(estimates.shape, bool)
        seed_indices = np.argpartition(estimates, -n_seeds, axis=1)[:, -n_seeds:]
        np.put_along_axis(is_seed, seed_indices, True, axis=1)
        self._rerank(row_offset, is_seed)
        self._rerank(
            row_offset, ~is_seed & (estimates + margins >= self._score_to_beat[:, None])
        )

    def _rerank(self, row_offset: int, is_candidate: np.ndarray) -> None:
        query_idx, row_idx = np.nonzero(is_candidate)
        row_idx = row_idx + row_offset
        scores = _cosines(self._queries, query_idx, self._vectors, row_idx)
        is_eligible = (row_idx != self._own_row[query_idx]) & (
            scores + _ROUNDING_MARGIN >= self._score_to_beat[query_idx]
        )
        query_idx, row_idx, scores = (
            np.append(old, new[is_eligible])
            for old, new in (
                (self.query, query_idx),
                (self.row, row_idx),
                (self.score, scores),
            )
        )
        order = np.lexsort((row_idx, -scores, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k_idx = order[rank < self._k]
        kth_idx = order[rank == self._k - 1]
        self.query, self.row, self.score = (
            query_idx[top_k_idx],
            row_idx[top_k_idx],
            scores[top_k_idx],
        )
        self._score_to_beat[query_idx[kth_idx]] = scores[kth_idx]


def _cosines(
    left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each pair of rows in `left[i]` and `right[j]`.

    Sums are computed row by row so that identical vectors get identical scores.
    """
    scores = np.empty(len(i))
    batch_size = max(_MAX_CELLS_PER_BATCH // 8 // left.shape[1], 1)
    for start in range(0, len(i), batch_size):
        a = left[i[start : start + batch_size]]
        b = right[j[start : start + batch_size]]
        norms = np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
        scores[start : start + batch_size] = (a * b).sum(axis=1) / norms
    return scores


def _to_scaled_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row by a power of two.

    Scaling prevents overflow when squaring and leaves cosine similarities unchanged.
    """
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = values.reshape(-1, dimension)
    _, exponent = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponent)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
