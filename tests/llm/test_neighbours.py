import numpy as np

from ratebook.llm.neighbours import nearest

SCHEMA = "vec_id long, vector array<double>, score string, task string"


def expected(rows, every, k):
    """Every query against every other vector."""
    known = {}
    for name, vector in rows:
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            known[name] = max(vector, known.get(name, vector))
    width = max(map(len, known.values()), default=0)
    full = {name: np.array([*vector, *[0] * (width - len(vector))]) for name, vector in known.items()}
    length = {name: np.sqrt((v * v).sum()) for name, v in full.items()}
    for query in full:
        if query % every == 0:
            scores = sorted((-(full[query] * v).sum() / (length[query] * length[name]), name) for name, v in full.items() if name != query)
            yield from ((query, rank + 1, name, -score) for rank, (score, name) in enumerate(scores[:k]))


def check(spark, rows, every, k=5):
    frame = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)
    got, want = sorted(map(tuple, nearest(frame, every, k).collect())), sorted(expected(rows, every, k))
    assert [r[:3] for r in got] == [r[:3] for r in want]
    np.testing.assert_allclose([r[3] for r in got], [r[3] for r in want], atol=1e-12)
    return got


def test_equals_brute_force(spark):
    random = np.random.default_rng(5)
    rows = [(i, random.normal(size=24).tolist()) for i in range(2_500)]
    rows += [(2_500 + i, rows[i % 3 * 50][1]) for i in range(40)]  # ties with queries
    rows += [(3_000 + i, (np.array(rows[50][1]) + random.normal(size=24) * 1e-6).tolist()) for i in range(60)]
    assert len(check(spark, rows, 50)) > 250


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
            (7, [3.0]), (8, [-1.0, -2.0]), (9, [1e-200, 1e-200]), (9, [1e-200, 1e-200]), (10, [2.0, 1.0]), (10, [1.0, 9.0])]
    frame = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)
    found = [(r.query_id, r.vec_id) for r in nearest(frame, 8).orderBy("query_id", "rank").collect()]
    assert found == [(0, 9), (0, 10), (0, 7), (0, 8), (8, 7), (8, 10), (8, 9), (8, 0)]


def test_few_or_no_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [3.0, 4.0]), (2, [-1.0, -1.0])]
    assert len(check(spark, rows, 1)) == 6
    assert check(spark, rows[:1], 1) == check(spark, [], 1) == []
