"""Exact top-k inner product search using columnar branch-and-bound.

Queries and candidates are partitioned into blocks of bounded size, and each task searches one query
block against one candidate block. It stores the candidates in columnar layout and accumulates the
scores a few dimensions at a time. By Cauchy-Schwarz, the remaining dimensions contribute at most the
product of the two suffix norms, so after each step the candidates that can no longer reach the k-th
best score are pruned and the rest are compacted.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dutylens.functions.sql import with_columns, double, quoted
from dutylens.operators.ordering import top_n_per_group
from dutylens.workspace import MaterializedTable, job, snapshot

_DIMENSIONS_PER_STEP = 16
_MIN_BLOCK_ROWS = 1_000
_MAX_SCORE = 2**63 - 1
# Inflate the norms slightly so that floating-point rounding cannot invalidate the upper bounds.
_NORM_SLACK = 1 + 1e-9


def quantise_vector(column: str, scale: float) -> str:
    """Return a SQL expression that maps each component to ``floor(scale * x)``, or NULL if it is not finite."""
    return f"transform({quoted(column)}, x -> IF(abs(double(x)) < double('inf'), floor({double(scale)} * x), NULL))"


@job
def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = 2**22,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Both tables must have integer ids and integer vectors; see :func:`quantise_vector`. Ties are broken
    by smallest id, and candidates with the same id as the query are excluded. Each task holds about
    ``block_values`` vector components from each table.

    Rows with a NULL id, vector or component are skipped. Shorter vectors are zero-padded, and scores
    saturate at 64 bits. Duplicate rows are treated as separate queries or candidates. Other columns
    are ignored, and empty input returns an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_queries, valid_candidates = (
        _snapshot_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    )
    width = max(valid_queries.metrics["width"], valid_candidates.metrics["width"])
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_query_blocks = max(1, math.ceil(valid_queries.rows * width / block_values))
    num_candidate_blocks = max(
        1,
        math.ceil(valid_candidates.rows * width / block_values),
        min(parallelism, valid_candidates.rows // _MIN_BLOCK_ROWS),
    )

    tiles_df = with_columns(
        valid_queries.df,
        asks="true",
        y=f"pmod(hash(serial), {num_query_blocks})",
        x=f"explode(sequence(0, {num_candidate_blocks - 1}))",
    )
    tiles_df = tiles_df.unionByName(
        with_columns(
            valid_candidates.df,
            asks="false",
            x=f"pmod(hash(serial), {num_candidate_blocks})",
            y=f"explode(sequence(0, {num_query_blocks - 1}))",
        )
    )
    tiles_df = (
        with_columns(tiles_df, tile=f"y * {num_candidate_blocks} + x")
        .repartitionById(num_query_blocks * num_candidate_blocks, "tile")
        .drop("x", "y", "tile")
    )
    search_fn = functools.partial(_search_tile, k=k, width=width)
    matches_df = tiles_df.mapInArrow(
        search_fn, "serial long, query_id long, vec_id long, score long"
    )
    return top_n_per_group(
        matches_df, ["serial"], "score DESC, vec_id", k, "rank"
    ).select("query_id", "rank", "vec_id", "score")


class ColumnarBlock:
    """A block of candidates sorted by id and stored in columnar layout, with suffix norms for each step."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        # Order dimensions by descending sum of squares so that the suffix norms shrink quickly.
        self._order = np.argsort(
            -np.square(vectors.astype(float)).sum(axis=0), kind="stable"
        )
        self._columns = np.ascontiguousarray(vectors.T[self._order])
        self._remaining = _compute_suffix_norms(self._columns)
        self.products = 0

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` candidates. ``products`` tracks the multiplication count."""
        query = query[self._order]
        active = np.flatnonzero(self.ids != query_id)
        scores = np.zeros(len(active), self._columns.dtype)
        threshold = -math.inf
        for step, query_norm in enumerate(_compute_suffix_norms(query)):
            start = step * _DIMENSIONS_PER_STEP
            end = (step + 1) * _DIMENSIONS_PER_STEP
            query_slice = query[start:end]
            columns = self._columns[start:end]
            scores += (
                query_slice @ columns.take(active, axis=1)
                if step
                else (query_slice @ columns)[active]
            )
            self.products += len(query_slice) * len(active)
            if len(active) > k:
                partial_top_k = np.argpartition(scores, -k)[-k:]
                full_scores = (
                    scores[partial_top_k]
                    + query[end:] @ self._columns[end:, active[partial_top_k]]
                )
                threshold = max(threshold, min(full_scores.min(), _MAX_SCORE))
                if threshold > -_MAX_SCORE:
                    unpruned = np.flatnonzero(
                        threshold - scores <= query_norm * self._remaining[step, active]
                    )
                    active = active[unpruned]
                    scores = scores[unpruned]
        scores = np.clip(scores, -_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return self.ids[active[top_k]], scores[top_k]


def _snapshot_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> MaterializedTable:
    vectors_df = df.selectExpr(
        f"bigint({quoted(id_column)}) AS id", f"{quoted(vector_column)} AS vector"
    )
    if not vectors_df.dtypes[1][1].endswith("int>"):
        raise TypeError(
            f"{vector_column} must be an array of integers; quantise it first"
        )
    vectors_df = vectors_df.filter(
        "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return snapshot(
        with_columns(vectors_df, serial="monotonically_increasing_id()"),
        width="greatest(max(size(vector)), 1)",
    )


def _compute_suffix_norms(columns: np.ndarray) -> np.ndarray:
    """Return, for each step, the L2 norms over the dimensions that remain after it."""
    step_sums = np.add.reduceat(
        np.square(columns.astype(float)),
        np.arange(0, len(columns), _DIMENSIONS_PER_STEP),
    )
    suffix_sums = np.zeros_like(step_sums)
    suffix_sums[:-1] = np.cumsum(step_sums[:0:-1], axis=0)[::-1]
    return np.sqrt(suffix_sums) * _NORM_SLACK


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _search_tile(
    batches: Iterator[pa.RecordBatch], k: int, width: int
) -> Iterator[pa.RecordBatch]:
    buffered_batches = list(batches)
    if not buffered_batches:
        return
    tile = pa.Table.from_batches(buffered_batches).sort_by("id")
    is_query, ids, serials = (
        tile[name].to_numpy() for name in ("asks", "id", "serial")
    )
    if is_query.all() or not is_query.any():
        return
    vectors = _to_padded_matrix(tile["vector"], width)
    # Doubles are exact as long as no sum can exceed 2 ** 53; otherwise fall back to Python integers.
    vectors = vectors.astype(
        float if width * np.abs(vectors.astype(float)).max() ** 2 < 2**52 else object
    )
    block = ColumnarBlock(ids[~is_query], vectors[~is_query])
    match_ids, scores = zip(
        *(
            block.search(query, query_id, k)
            for query, query_id in zip(vectors[is_query], ids[is_query])
        )
    )
    query_indices = np.repeat(
        np.flatnonzero(is_query), [len(matches) for matches in match_ids]
    )
    columns = [
        serials[query_indices],
        ids[query_indices],
        np.concatenate(match_ids),
        np.concatenate(scores),
    ]
    yield pa.record_batch(columns, ["serial", "query_id", "vec_id", "score"])
