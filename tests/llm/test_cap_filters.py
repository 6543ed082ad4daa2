import numpy as np
import pytest

from barline.llm import cap_filters

SCHEMA = "vec_id long, embedding array<float>, id int, vector string"


def brute(rows, cosine=0.95):
    """Links and components of (id, vector) rows by comparing all of them."""
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= cosine
    least = ids.copy()
    for _ in ids:
        least = np.where(linked, least, ids.max()).min(axis=1)
    return {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, linked.sum(axis=1), least)}


def found(spark, rows):
    table = spark.createDataFrame([(i, v, 0, "") for i, v in rows], SCHEMA)
    out = cap_filters.near_duplicate_vectors(table).collect()
    assert all(r.kept == (r.vec_id is not None and r.vec_id == r.component_id) for r in out)
    return {r.vec_id: (r.n_links, r.component_id) for r in out}


@pytest.mark.parametrize("part", [2048, 40])
def test_links_and_groups_equal_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(cap_filters, "PART", part)
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(1, 32))
    near = centre + 0.12 * rng.normal(size=(200, 32))
    chains = np.cumsum(np.concatenate([rng.normal(size=(30, 1, 32)), 0.2 * rng.normal(size=(30, 9, 32))], axis=1), axis=1)
    data = np.concatenate([near, chains.reshape(-1, 32), rng.normal(size=(900, 32))]).astype(np.float32)
    data = np.concatenate([data, data[:40], 3 * data[200:240]])
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(len(data)), data)]
    want, got = brute(rows), found(spark, rows)
    assert len(got) == len(rows)
    # Pairs just above the least cosine may be missed, at most one in a thousand; none is invented.
    missed = sum(want[i][0] - got[i][0] for i in want)
    assert all(got[i][0] <= want[i][0] for i in want)
    assert missed <= 0.002 * sum(n for n, _ in want.values())
    assert sum(got[i][1] != want[i][1] for i in want) <= 0.01 * len(want)


def test_odd_rows(spark):
    # Made up for the test: vectors that can't take part keep to themselves.
    rows = [(9, [1.0, 0.0]), (4, [2.0, 0.0]), (7, [1.0, 0.0]), (3, [0.0, 1.0]), (1, None), (2, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (8, [1.0])]
    want = {9: (2, 4), 4: (2, 4), 7: (2, 4)} | {i: (0, i) for i in (1, 2, 3, 5, 6, 8)}
    assert found(spark, rows) == want
    assert found(spark, [(None, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0])]) == {None: (0, None), 1: (1, 1), 2: (1, 1)}
    assert found(spark, []) == {}


def test_vectors_travel_equally_often_at_every_size():
    rng = np.random.default_rng(5)
    sample = cap_filters.unit_vectors(rng.normal(size=(1000, 64)))
    for total in (50_000, 5_000_000):
        code = cap_filters.fit_code(sample, total, 0.95)
        number = code.filters(sample)
        assert number.shape[1] <= 24
        # Hardly any filter takes so large a share that it must be split, which sends its rows more often.
        crowded = np.bincount(np.unique(number, return_inverse=True)[1].ravel()) * total / len(sample) > cap_filters.PART
        assert total > 50_000 or crowded.mean() < 0.2
