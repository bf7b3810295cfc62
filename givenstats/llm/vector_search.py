"""Exact search for the vectors with the largest inner products, block by block.

Ranges of vectors form blocks that know the largest and smallest value of each
component, which bound the score of any vector in them. A query takes the blocks in the
order of their bounds and stops when no further block can reach its results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givenstats.scratch import staged

BLOCK_ROWS = 64
QUERIES_AT_ONCE = 4096


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.filter(F.col("vec_id").isNotNull() & finite).select("vec_id", whole.alias("vector"))


def _by_length(ids: np.ndarray, vectors: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids and matrix of the vectors of each length."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield int(length), ids[rows], vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), length)


class _Best:
    """The best results of one query so far: scores in falling order, ties by id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> float:
        return self.scores[-1] if len(self.scores) == self.k else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


def _search_rows(queries: np.ndarray, query_ids: np.ndarray, best: list[_Best], rows: np.ndarray, ids: np.ndarray) -> None:
    """Score rows against queries, leaving out blocks that cannot matter."""
    # Rows near the same sample row lie in the same block, which keeps bounds tight.
    near = rows.astype(np.float32) @ rows[:: BLOCK_ROWS * 2].astype(np.float32).T
    order = np.argsort(near.argmax(1), kind="stable")
    rows, ids = rows[order], ids[order]
    starts = np.arange(0, len(rows), BLOCK_ROWS)
    most, least = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    for query, own, bound, top in zip(queries, query_ids, bounds, best):
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] < top.least:
                break
            part = slice(starts[block], starts[block] + BLOCK_ROWS)
            scores = rows[part] @ query
            others = (ids[part] != own) & (scores >= top.least)
            if others.any():
                top.add(scores[others], ids[part][others])


def _searcher(query_ids: np.ndarray, queries: pa.ListArray, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    groups = {length: (ids, matrix) for length, ids, matrix in _by_length(query_ids, queries) if length}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {length: [_Best(k) for _ in ids] for length, (ids, _) in groups.items()}
        for batch in batches:
            for length, ids, rows in _by_length(batch["vec_id"].to_numpy(), batch["vector"]):
                if length in groups:
                    _search_rows(groups[length][1], groups[length][0], best[length], rows, ids)
        for length, (ids, _) in groups.items():
            sizes = [len(b.ids) for b in best[length]]
            yield pa.record_batch(
                {
                    "query_id": np.repeat(ids, sizes),
                    "vec_id": np.concatenate([b.ids for b in best[length]]),
                    "score": np.concatenate([b.scores for b in best[length]]),
                }
            )

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best vectors for each query.

    Both frames hold ``vec_id`` and ``vector`` (integers). Scores are inner products;
    ties go to the smaller ``vec_id``. A query's own id is no result, and only vectors of its
    length are. Rows that repeat a vector are results of their own. Queries are taken in
    blocks of ``queries_at_once``, each against all vectors; sums must fit 64 bits.
    """
    schema = "query_id bigint, vec_id bigint, score bigint"
    columns = [F.col("vec_id").cast("bigint").alias("vec_id"), "vector"]
    vectors = vectors.select(columns)
    found, block = [], []

    def search() -> None:
        ids = np.array([row.vec_id for row in block], np.int64)
        values = pa.array([row.vector for row in block], pa.list_(pa.int64()))
        found.append(staged(vectors.mapInArrow(_searcher(ids, values, k), schema), "search-results"))

    for row in queries.select(columns).toLocalIterator():
        block.append(row)
        if len(block) == queries_at_once:
            search()
            block = []
    if block or not found:
        search()
    results = found[0]
    for more in found[1:]:
        results = results.union(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return results.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
