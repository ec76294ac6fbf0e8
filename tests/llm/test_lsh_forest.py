import numpy as np
import pytest

from pricevault.llm.lsh_forest import nearest_neighbours


def by_force(rows, query, k):
    qid, q = query
    near = sorted({(float(np.sqrt(((np.array(v) - q) ** 2).sum())), i) for i, v in rows if i != qid and len(v) == len(q)})
    return [(i, s) for s, i in near[:k]]


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(6000, 64)) + 0.5 * rng.normal(size=(10, 64))[rng.integers(0, 10, 6000)]
    rows = [(i, v.tolist()) for i, v in enumerate(data / np.linalg.norm(data, axis=1)[:, None])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(frame, frame.filter("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    hits = 0
    for i in range(0, 6000, 100):
        want = by_force(rows, (i, np.array(rows[i][1])), 10)
        assert len(got[i]) == 10 and got[i] == sorted(got[i], key=lambda x: (x[1], x[0]))
        hits += len({x for x, _ in want} & {x for x, _ in got[i]})
    assert hits / 600 >= 0.9


@pytest.fixture
def one_shard(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("size", [4, 12, 33, 300])
def test_small_tables_miss_no_neighbour(spark, one_shard, size):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(size).normal(size=(size, 16)))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(frame, frame.filter("vec_id < 20")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.id)
    assert got == {i: [x for x, _ in by_force(rows, (i, np.array(v)), 10)] for i, v in rows[:20]}


def test_own_row_is_not_counted_as_found(spark, one_shard):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(3).normal(size=(2000, 16)))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, frame.filter("vec_id < 50"), 10, effort=0.0).groupBy("query_id").count().collect()
    assert len(found) == 50 and all(r["count"] == 10 for r in found)


def test_odd_vectors_and_ties(spark):
    same = [1.0, 2.0]
    rows = [(i, same) for i in range(30, 0, -1)] + [(30, same)] * 20
    rows += [(100, [1.0, 2.5]), (101, [1.0, 2.0, 3.0]), (102, [1.0, 2.0, 4.0]), (103, [1.0]), (200, None), (201, []), (202, [0.0, 0.0]),
             (203, [1.0, None]), (204, [float("nan"), 1.0]), (205, [float("inf"), 1.0]), (None, same)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS id", "2 AS shard")
    got = {}
    for r in nearest_neighbours(frame, frame).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    assert set(got) == {*range(1, 31), 100, 101, 102}
    assert got[30] == [(i, 0.0) for i in range(1, 11)] and got[3] == [(i, 0.0) for i in (1, 2, *range(4, 12))]
    assert got[100] == [(i, 0.5) for i in range(1, 11)] and got[101] == [(102, 1.0)]


@pytest.mark.parametrize("empty", ["vectors", "queries"])
def test_empty_tables(spark, empty):
    frame = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "vec_id long, embedding array<float>")
    none = frame.limit(0)
    assert nearest_neighbours(none if empty == "vectors" else frame, none if empty == "queries" else frame).count() == 0
