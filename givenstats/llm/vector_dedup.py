"""Near copies among vectors, found by the signs of random projections.

Random planes cut the space; vectors on the same sides of a table's planes share its bucket,
which near vectors often do. Several tables make it likely that two near vectors meet in one
of them, where their cosine is computed in full. Buckets of any size are compared in blocks
that tasks share out, and only counts and a few links leave a block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from givenstats.llm.components import smallest_reachable
from givenstats.scratch import staged

COSINE = 0.95
#: The chance that two vectors which are only just near enough meet in a bucket.
RECALL = 0.99
#: About how many unrelated vectors share a bucket, and how many rows a block takes.
BUCKET_ROWS = 2048
BLOCK_ROWS = 4096
SEED = 7
#: Numbers from here on stand for vectors without an id.
NO_ID = 1 << 62


@dataclass(frozen=True)
class Tables:
    """How many tables there are, and how many planes each has."""

    count: int
    planes: int

    @classmethod
    def suited(cls, vectors: int, cosine: float, recall: float) -> Tables:
        """Buckets of about the same size for any number of vectors, and enough tables for the recall."""
        planes = max(4, math.ceil(math.log2(max(vectors, 1) / BUCKET_ROWS)))
        together = (1 - math.acos(cosine) / math.pi) ** planes
        return cls(math.ceil(math.log(1 - recall) / math.log(1 - together)), planes)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        normals = np.random.default_rng(SEED).standard_normal((vectors.shape[1], self.count * self.planes))
        sides = (vectors @ normals > 0).reshape(len(vectors), self.count, self.planes)
        return sides @ (1 << np.arange(self.planes, dtype=np.int64))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def _hasher(tables: Tables) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                keys = tables.keys(_matrix(rows["vector"])).ravel()
                offsets = np.arange(len(rows) + 1, dtype=np.int32) * tables.count
                yield rows.append_column("keys", pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys)))

    return add_keys


def _forest(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """Links between rows that join the same rows as all links of a symmetric matrix do."""
    fresh, ends, others = linked.any(1), [], []
    for start in np.flatnonzero(fresh):
        if not fresh[start]:
            continue
        fresh[start], reached = False, [start]
        while reached:
            near = np.flatnonzero(linked[reached.pop()] & fresh)
            fresh[near] = False
            reached += near.tolist()
            ends += near.tolist()
            others += [start] * len(near)
    return ends, others


def _comparer(cosine: float) -> Callable[[pa.Table], pa.Table]:
    def compare(block: pa.Table) -> pa.Table:
        """Links of a block's rows: how many each has, and with whom to tie it so that all linked rows hang together."""
        table, part, other = (block[c][0].as_py() for c in ("part_table", "part", "other_part"))
        ids, copies, own = (block[c].to_numpy() for c in ("id", "copies", "own_part"))
        keys = _matrix(block["keys"].combine_chunks()).astype(np.int64)
        vectors = _matrix(block["vector"].combine_chunks())
        vectors /= np.abs(vectors).max(1, keepdims=True)  # squares of the components must not over- or underflow
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        linked = np.zeros((len(ids), len(ids)), bool)
        for first in range(0, len(ids), 512):
            some = slice(first, first + 512)
            near = vectors[some] @ vectors.T >= cosine
            if part != other:
                near &= own[some, None] != own
            if near.any():
                for earlier in range(table):  # two vectors that met in an earlier table are linked there
                    near &= keys[some, earlier, None] != keys[:, earlier]
            linked[some] = near
        np.fill_diagonal(linked, False)
        linked |= linked.T
        links = linked @ copies
        ends, others = _forest(linked)
        tie = np.full(len(ids), -1)
        tie[ends] = others
        found = np.flatnonzero(links)
        return pa.table({"id": ids[found], "links": links[found], "tie": pa.array(ids[tie[found]], mask=tie[found] < 0)})

    return compare


def _links(distinct: DataFrame, tables: Tables, cosine: float) -> DataFrame:
    """``id``, ``links`` and ``tie`` of each vector in each block where it has links."""
    hashed = distinct.mapInArrow(_hasher(tables), "id bigint, copies bigint, vector array<double>, keys array<bigint>")
    hashed = staged(hashed, "vector-keys")
    bucket = ["length", "part_table", "key"]
    length = F.size("vector").alias("length")
    placed = hashed.select("id", length, F.posexplode("keys").alias("part_table", "key"))
    large = placed.groupBy(bucket).agg(F.count("*").alias("rows")).filter(F.col("rows") > BLOCK_ROWS)
    large = large.select(*bucket, F.ceil(F.col("rows") / BLOCK_ROWS).alias("parts"))
    rows = hashed.select("id", "copies", "vector", "keys", length, F.posexplode("keys").alias("part_table", "key"))
    rows = rows.join(large, bucket, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    # Every two parts of a large bucket meet in a block of their own.
    rows = rows.withColumn("own_part", F.pmod(F.xxhash64("id"), "parts"))
    rows = rows.withColumn("with_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    rows = rows.withColumn("part", F.least("own_part", "with_part")).withColumn("other_part", F.greatest("own_part", "with_part"))
    return rows.groupBy(*bucket, "part", "other_part").applyInArrow(_comparer(cosine), "id bigint, links bigint, tie bigint")


def near_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vec_id`` and ``embedding``.

    Two vectors are linked if they met in a bucket and their cosine is at least ``cosine``;
    vectors that are just so near meet with a chance of ``recall``, nearer ones more often.
    ``component_id`` is the smallest ``vec_id`` that links lead to, its own included, and the row
    with that id is ``kept``. Equal vectors are compared once and all linked with each other.
    A vector that is null, empty or all zero, or that holds a null or non-finite component, has no
    links, as do vectors of different lengths with each other. Rows that repeat a ``vec_id``
    stay and count as vectors of their own. A row without a ``vec_id`` gets the component of
    its vector, null if that has no id either, and is not kept.
    """
    rows = vectors.select("vec_id", F.when(usable(F.col("embedding")), F.col("embedding").cast("array<double>")).alias("vector"))
    rows = rows.select("vec_id", "vector", F.when(F.isnotnull("vector"), F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b"))).alias("print"))
    # Equal vectors go by the smallest id, or by a number above all ids if none has one.
    known = F.coalesce(F.min("vec_id"), F.shiftrightunsigned(F.xxhash64("vector"), 2) + NO_ID)
    distinct = rows.filter("vector IS NOT NULL").groupBy("vector").agg(known.alias("id"), F.count("*").alias("copies"))
    distinct = staged(distinct.select("id", "copies", "vector"), "distinct-vectors")
    found = staged(_links(distinct, Tables.suited(distinct.count(), cosine, recall), cosine), "vector-links")
    reached = smallest_reachable(found.select(F.col("id").alias("a"), F.col("tie").alias("b")).dropna())
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = distinct.join(links, "id", "left").join(reached, "id", "left").select(
        F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")).alias("print"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("smallest", "id").alias("component_id"),
    )
    own = F.when(F.isnull("component_id"), F.col("vec_id")).when(F.col("component_id") < NO_ID, F.col("component_id"))
    return rows.join(groups, "print", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"), F.coalesce(F.col("vec_id") == own, F.lit(False)).alias("kept")
    )
