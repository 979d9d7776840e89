"""Exact top-k search by inner product, with pivot-based pruning.

This is LAESA (Mico, Oncina and Vidal, 1994) adapted to inner products. A table holds the
distances from every vector to many pivots. By the triangle inequality, the maximum of
``|d(q, p) - d(x, p)|`` over the pivots is a lower bound on ``d(q, x)``, and since
``2 q.x = |q|^2 + |x|^2 - d(q, x)^2`` it gives an upper bound on the score. Candidates are scored in
descending order of their bounds, until no bound reaches the k-th best score.

Corpus and queries are both partitioned into blocks, and each pair of blocks is a task. Nothing is
broadcast, so both may be of any size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from candleflow.llm.frames import deduplicate_by_id
from candleflow.llm.vectors import as_matrix, is_finite
from candleflow.sizing import parallelism
from candleflow.workspace import materialize

# Vector components per block. Blocks shrink up to 32-fold to keep a large cluster busy.
BLOCK_VALUES = 1 << 20
_SHRINK_FACTOR = 32
# Candidates are scored in batches that double in size, capped so they fit in the CPU cache.
_FIRST_STEP, _LARGEST_STEP = 64, 1024
# Bounds are computed in single precision, on vectors scaled to a norm of at most 1. They are
# relaxed by a tolerance many times larger than their rounding error.
_EPSILON = 1e-5


class PivotTable:
    """A block of vectors and their distances to pivots chosen by farthest-first traversal."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, num_pivots: int):
        self.ids, self.vectors = ids, vectors
        self.scored = 0
        self._unit = _l2_norms(vectors).max() or 1.0
        points = vectors / self._unit
        self._squares = np.square(points).sum(axis=1)
        pivot_rows, distances = [], []
        min_dists = self._squares
        for _ in range(min(num_pivots, len(points))):
            pivot_rows.append(min_dists.argmax())
            distances.append(np.linalg.norm(points - points[pivot_rows[-1]], axis=1))
            min_dists = (
                np.minimum(min_dists, distances[-1]) if pivot_rows[1:] else distances[0]
            )
        self._pivots = points[pivot_rows]
        self._distances = np.array(distances, np.float32)
        self._gaps = np.empty_like(self._distances)

    def search(
        self, query: np.ndarray, k: int, skip_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores, best first, excluding ``skip_id``."""
        upper_bounds = self._ceilings(query)
        order = np.argsort(-upper_bounds)
        if skip_id is not None:
            order = order[self.ids[order] != skip_id]
        ids = self.ids[:0]
        scores = np.empty(0, self.vectors.dtype)
        step = max(k, _FIRST_STEP)
        # A candidate whose bound equals the k-th score may still win the tie-break on id.
        while len(order) and (len(ids) < k or upper_bounds[order[0]] >= scores[-1]):
            rows = order[:step]
            order = order[step:]
            step = min(2 * step, _LARGEST_STEP)
            new_scores = np.einsum("ij,j->i", self.vectors.take(rows, axis=0), query)
            self.scored += len(rows)
            if len(ids) == k:
                rows = rows[new_scores >= scores[-1]]
                new_scores = new_scores[new_scores >= scores[-1]]
            ids = np.concatenate([ids, self.ids[rows]])
            scores = np.concatenate([scores, new_scores])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
        return ids, scores

    def _ceilings(self, query: np.ndarray) -> np.ndarray:
        """Return an upper bound on each vector's inner product with ``query``."""
        norm = _l2_norms(query) or 1.0
        pivot_dists = np.linalg.norm(self._pivots - query / norm, axis=1)
        diffs = np.subtract(
            self._distances, pivot_dists.astype(np.float32)[:, None], out=self._gaps
        )
        lower_bounds = np.abs(diffs, out=diffs).max(axis=0)
        return (
            ((1 + self._squares - np.square(lower_bounds)) / 2 + _EPSILON)
            * norm
            * self._unit
        )


def top_k_search(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = False,
    pivots: int = 32,
    block_values: int = BLOCK_VALUES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find up to ``k`` rows of ``corpus`` with the highest inner product for each query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id.
    If both inputs hold integers, scores are exact longs; otherwise they are doubles. With
    ``skip_own_id``, the row with the same id as the query is excluded.

    A row is dropped if its id or vector is null, if a component is null or not finite, or if its
    squared norm overflows the score type. Rows are deduplicated by id. Only vectors of the same
    dimension are compared. Other columns are ignored, and the result is empty if either input is
    empty.
    """
    if k < 1 or pivots < 1:
        raise ValueError("k and pivots must be positive")
    element_types = [
        df.schema[vector_column].dataType.elementType for df in (corpus, queries)
    ]
    score_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    corpus, queries = (
        _select_valid_vectors(df, id_column, vector_column, score_type)
        for df in (corpus, queries)
    )

    corpus_size, query_size = (
        df.agg(F.sum(F.col("length") + 1)).first()[0] or 1 for df in (corpus, queries)
    )
    min_blocks = min(
        parallelism(corpus.sparkSession),
        -(-corpus_size * _SHRINK_FACTOR // block_values),
    )
    num_blocks = {
        "stored": max(-(-corpus_size // block_values), min_blocks),
        "asked": -(-query_size // block_values),
    }

    def group_by_block_pair(
        df: DataFrame, block_column: str, other_column: str
    ) -> GroupedData:
        df = df.withColumn(
            block_column, F.pmod(F.xxhash64("id"), num_blocks[block_column]).cast("int")
        )
        df = df.withColumn(
            other_column,
            F.explode(F.sequence(F.lit(0), F.lit(num_blocks[other_column] - 1))),
        )
        return df.groupBy("length", "stored", "asked")

    def search_block_pair(corpus_block: pa.Table, query_block: pa.Table) -> pa.Table:
        empty = np.empty(0, np.int64)
        hits = [
            (
                empty,
                empty,
                empty.astype(np.int64 if score_type == "long" else np.float64),
            )
        ]
        if len(corpus_block) and len(query_block):
            table = PivotTable(
                corpus_block["id"].to_numpy(), as_matrix(corpus_block["vector"]), pivots
            )
            for query_id, query in zip(
                query_block["id"].to_numpy(), as_matrix(query_block["vector"])
            ):
                ids, scores = table.search(query, k, query_id if skip_own_id else None)
                hits.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            list(map(np.concatenate, zip(*hits))), ["query_id", "vec_id", "score"]
        )

    block_pairs = group_by_block_pair(corpus, "stored", "asked").cogroup(
        group_by_block_pair(queries, "asked", "stored")
    )
    hits = block_pairs.applyInArrow(
        search_block_pair, f"query_id long, vec_id long, score {score_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, avoiding underflow from squaring very small components."""
    return np.hypot.reduce(vectors, axis=-1, dtype=np.float64, initial=0)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, element_type: str
) -> DataFrame:
    df = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast(f"array<{element_type}>").alias("vector"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    limit = 9.22e18 if element_type == "long" else 1e307
    df = deduplicate_by_id(
        df.filter(is_finite(F.col("vector")) & (squared_norm < limit)), F.col("vector")
    )
    return materialize(df.withColumn("length", F.size("vector")), "vectors")
