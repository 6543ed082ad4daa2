import numpy as np
import pytest

from barline.llm.vector_search import nearest


def brute(vectors, queries, k):
    out = {}
    for q in queries:
        if q not in vectors:
            continue
        rows = sorted((float(np.sqrt(((vectors[q] - v) ** 2).sum())), i) for i, v in vectors.items() if i != q)
        out[q] = rows[:k]
    return out


def searched(spark, rows, wanted, k):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int, vector string")
    found = {}
    for r in sorted(nearest(table, table.where(wanted), k).collect()):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    return found


@pytest.mark.parametrize("kind", ["random", "clustered"])
def test_recall_against_brute_force(spark, kind):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(3000, 24))
    if kind == "clustered":
        data = data[rng.integers(0, 60, 3000)] + 0.05 * data
    data = data.astype(np.float32)
    found = searched(spark, [(i, v.tolist(), 0, "") for i, v in enumerate(data)], "vec_id % 20 = 0", 10)
    want = brute({i: v.astype(float) for i, v in enumerate(data)}, range(0, 3000, 20), 10)
    hits = sum(len({i for _, i in found[q]} & {i for _, i in rows}) for q, rows in want.items())
    assert hits >= 0.9 * 10 * len(want)
    assert all(len(found[q]) == 10 for q in want)


def test_copies_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.0], 0, "") for i in range(30)] + [(30, [0.0, 1.0], 0, ""), (31, [900.0, 900.0], 0, "")]
    rows += [(32, None, 0, ""), (33, [0.0, 0.0], 0, ""), (34, [float("nan"), 1.0], 0, ""), (35, [1.0, None], 0, ""), (36, [1.0], 0, "")]
    found = searched(spark, rows, "true", 3)
    vectors = {i: np.array(v) for i, v, _, _ in rows[:32]}
    want = brute(vectors, range(37), 3)
    assert {q: [i for _, i in r] for q, r in found.items()} == {q: [i for _, i in r] for q, r in want.items()}


def test_repeated_rows_count_once(spark):
    rows = [(1, [1.0, 2.0], 0, "")] * 12 + [(i, [1.0, 2.0 + i], 0, "") for i in range(2, 8)]
    want = brute({i: np.array(v) for i, v, _, _ in rows}, range(1, 8), 5)
    assert searched(spark, rows, "true", 5) == want


def test_few_and_no_rows(spark):
    assert searched(spark, [(1, [1.0, 2.0], 0, ""), (2, [1.0, 3.0], 0, "")], "true", 5) == {1: [(1.0, 2)], 2: [(1.0, 1)]}
    assert searched(spark, [], "true", 5) == {}
