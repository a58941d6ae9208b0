import numpy as np

from ratebook.llm import vector_search
from ratebook.llm.vector_search import top_matches


def expected(rows, every, k):
    known = [(i, v) for i, v in rows if v is not None and None not in v]
    for query, v in known:
        if query % every == 0:
            score = lambda w: sum(a * b for a, b in zip(v, w))
            best = sorted((-score(w), i) for i, w in known if i != query)[:k]
            yield from ((query, rank + 1, i, -s) for rank, (s, i) in enumerate(best))


def matches(spark, rows, every, k):
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, vector array<long>, score string")
    return sorted(map(tuple, top_matches(frame, every, k).collect()))


def test_equals_brute_force(spark):
    random = np.random.default_rng(3)
    rows = [(i, random.integers(-256, 256, 24).tolist()) for i in range(700)]
    rows += [(700 + i, rows[i % 3][1]) for i in range(40)]  # ties
    rows += [(800, None), (850, [1, None, 2]), (900, [0] * 24), (950, [5, 6])]
    assert matches(spark, rows, 50, 5) == sorted(expected(rows, 50, 5))


def test_fewer_others_than_asked_for(spark):
    rows = [(0, [1, 2]), (1, [3, 4]), (2, [-1, -1])]
    assert matches(spark, rows, 1, 5) == sorted(expected(rows, 1, 5))
    assert matches(spark, rows[:1], 1, 5) == matches(spark, [], 1, 5) == []


def test_repeated_rows_count_once(spark):
    rows = [(i, [i % 7, i % 5, -i % 3]) for i in range(120)]
    assert matches(spark, [*rows, *rows[45:55], *rows[:1]], 50, 5) == sorted(expected(rows, 50, 5))


def test_queries_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    rows = [(i, [i % 17, i % 5, -i % 3]) for i in range(200)]
    assert matches(spark, rows, 10, 5) == sorted(expected(rows, 10, 5))
