"""Vector linking and search against brute force, on vectors made up for the tests."""

import numpy as np
import pytest

from tickloom.llm import embedding_dedup, vector_search, vector_shards

ODD = [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [float("nan")] + [1.0] * 15, 1), (9004, [None] + [1.0] * 15, 1),
       (9005, [1.0, 2.0], 1), (9006, [2.0, 4.0], 1), (9007, [float("inf")] * 16, 1), (None, [1.0] * 16, 1), (9008, [], 1)]
SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(3)
    x = draw.normal(size=(900, 16))
    x[300:500] = x[0] + 0.22 * draw.normal(size=(200, 16))  # a large group whose members differ by various amounts
    x[500:600] = x[200:300] + 0.25 * draw.normal(size=(100, 16))
    x = x.astype(np.float32)
    label = np.r_[np.zeros(450, int), np.ones(450, int)]
    label[500:600] = label[200:300]
    return x, label


def table(spark, vectors):
    x, label = vectors
    return spark.createDataFrame([(k, v.tolist(), int(l)) for k, (v, l) in enumerate(zip(x, label))]
                                 + [(9000, x[0].tolist(), None)] + ODD, SCHEMA)


def products(x):
    x = x.astype(float)
    return (x @ x.T) / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(x, axis=1))


@pytest.mark.parametrize("shard_rows", [4096, 150])
def test_links_equal_brute_force(spark, vectors, shard_rows, monkeypatch):
    monkeypatch.setattr(vector_shards, "SHARD_ROWS", shard_rows)
    x, label = vectors
    linked = (products(x) >= 0.93) & (label[:, None] == label) & ~np.eye(len(x), dtype=bool)
    smallest = np.arange(len(x))
    for _ in range(len(x)):
        smallest = np.minimum(smallest, np.where(linked, smallest, len(x)).min(axis=1))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in embedding_dedup.link_near_vectors(table(spark, vectors)).collect()}
    expected = {k: (int(linked[k].sum()), int(smallest[k]), bool(smallest[k] == k)) for k in range(len(x))}
    expected |= {k: (0, k, True) for k, _, _ in ODD} | {9000: (0, 9000, True)}
    expected |= {9005: (1, 9005, True), 9006: (1, 9005, False)}
    assert got == expected


def test_search_finds_the_nearest(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_shards, "SHARD_ROWS", 300)
    x, _ = vectors
    rows = table(spark, vectors).where("vec_id <> 9000")
    got = vector_search.nearest_vectors(rows, rows.where("vec_id % 50 = 0 or vec_id > 9000")).collect()
    near = products(x)
    np.fill_diagonal(near, -2)
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(found) == [*range(0, 900, 50), 9005, 9006] and len(found[9005]) == 1
    hits = 0
    for q in range(0, 900, 50):
        ranks, ids, scores = zip(*sorted(found[q]))
        assert ranks == (1, 2, 3, 4, 5) and np.allclose(scores, near[q, list(ids)], atol=1e-12)
        assert list(scores) == sorted(scores, reverse=True)
        hits += len({*ids} & {*np.argsort(-near[q])[:5].tolist()})
    assert hits >= 0.95 * 5 * 18


@pytest.fixture(scope="module")
def copied():
    """Vectors with groups of 2, 6, 100 and 1000 exact copies, and some that are near to a group."""
    draw = np.random.default_rng(8)
    x = draw.normal(size=(3000, 16))
    for first, size in ((0, 2), (10, 6), (100, 100), (1000, 1000)):
        x[first:first + size] = x[first]
        x[2500 + first // 10] = x[first] + 0.05 * draw.normal(size=16)
    return x[draw.permutation(len(x))].astype(np.float32)


def test_links_of_exact_copies_equal_brute_force(spark, copied):
    near = (products(copied) >= 0.93) & ~np.eye(len(copied), dtype=bool)
    rows = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(copied)], SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.link_near_vectors(rows).collect()}
    smallest = np.arange(len(copied))
    for _ in range(10):
        smallest = np.minimum(smallest, np.where(near, smallest, len(copied)).min(axis=1))
    assert got == {k: (int(near[k].sum()), int(smallest[k])) for k in range(len(copied))}


@pytest.mark.parametrize("shard_rows", [4096, 500])
def test_search_among_exact_copies(spark, copied, shard_rows, monkeypatch):
    monkeypatch.setattr(vector_shards, "SHARD_ROWS", shard_rows)
    rows = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(copied)], SCHEMA)
    got = {}
    for r in vector_search.nearest_vectors(rows, rows.where("vec_id % 5 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    _, same = np.unique(copied, axis=0, return_inverse=True)
    near = products(copied)
    hits = 0
    for q in range(0, len(copied), 5):
        copies = [k for k in np.flatnonzero(same == same[q]).tolist() if k != q][:5]
        assert [k for k, _ in got[q]][:len(copies)] == copies  # ties go to the smaller ids
        order = [k for k in np.lexsort((np.arange(len(copied)), -np.round(near[q], 12))).tolist() if k != q][:5]
        hits += len({*order} & {k for k, _ in got[q]})
    assert sorted(got) == [*range(0, len(copied), 5)] and hits >= 0.97 * 5 * len(got)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert embedding_dedup.link_near_vectors(none).count() == vector_search.nearest_vectors(none, none).count() == 0
