"""Near vectors against all cosines. All vectors are made up for the tests."""

import numpy as np

from givenstats.llm import vector_dedup

SCHEMA = "vec_id bigint, embedding array<float>, id int, part_table string, vector int"


def near_vectors(spark, rows, **options):
    frame = spark.createDataFrame([(i, v, 1, "x", 2) for i, v in rows], SCHEMA).repartition(4)
    return vector_dedup.near_vectors(frame, **options).collect()


def plain_links(rows, cosine=0.95):
    """Number of links and smallest reachable id of each vector, from all cosines."""
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= cosine
    least = ids.copy()
    while True:
        now = np.where(linked, least, ids.max() + 1).min(1)
        if (now == least).all():
            return {int(i): (int(n), int(s)) for i, n, s in zip(ids, linked.sum(1) - 1, least)}
        least = now


def clusters(rng, sizes, noise, dims=16):
    rows = [c + noise * rng.standard_normal(dims) for size in sizes for c in [rng.standard_normal(dims)] for _ in range(size)]
    ids = rng.permutation(len(rows) * 2)[: len(rows)]
    return [(int(i), v.tolist()) for i, v in zip(ids, rows)]


def test_links_agree_with_all_cosines(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = clusters(rng, [1] * 200 + [2] * 30 + [40, 90], 0.12)
    wanted = plain_links(rows)
    for block_rows in (4096, 16):  # the second one spreads large buckets over many blocks
        monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block_rows)
        found = near_vectors(spark, rows, recall=0.999999)
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == wanted
        assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_recall_at_the_default(spark):
    rng = np.random.default_rng(6)
    rows = clusters(rng, [1] * 300 + [3] * 100, 0.13, dims=64)
    wanted = plain_links(rows)
    found = near_vectors(spark, rows)
    assert all(r.n_links <= wanted[r.vec_id][0] for r in found)
    assert sum(r.n_links for r in found) >= 0.95 * sum(n for n, _ in wanted.values()) > 0


def test_copies_and_unusable_vectors(spark):
    one, far = [1.0, 2.0, 3.0], [-3.0, 0.0, 1.0]
    odd = [None, [], [0.0, 0.0, 0.0], [1.0, None, 3.0], [float("nan"), 2.0, 3.0], [float("inf"), 2.0, 3.0]]
    rows = [(5, one), (3, one), (4, [2.0, 4.0, 6.0]), (9, far), (9, far), (8, [1.0, 2.0]), (None, one), (None, [5.0, -5.0, 0.0]), (20, [1e-30, 2e-30, 3e-30])]
    rows += list(enumerate(odd, 10))
    found = sorted(((r.vec_id, r.n_links, r.component_id, r.kept) for r in near_vectors(spark, rows)), key=str)
    wanted = [(3, 4, 3, True), (4, 4, 3, False), (5, 4, 3, False), (20, 4, 3, False), (None, 4, 3, False), (None, 0, None, False)]
    wanted += [(9, 1, 9, True)] * 2 + [(8, 0, 8, True)] + [(i, 0, i, True) for i in range(10, 16)]
    assert found == sorted(wanted, key=str)
    assert near_vectors(spark, []) == []
