import numpy as np
import pytest

from barline.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n int, vector string"


def expected(rows):
    x = np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 1024) + 100_000
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(values)[::-1]
    scores = (x - x.mean(axis=0)) @ directions[:, order] / np.sqrt(np.maximum(values[order], 1e-300))
    total = [int(s) for s in x.sum(axis=0)]
    deviation = [sum((len(x) * int(c) - s) ** 2 for c, s in zip(row, total)) for row in x]
    return values[order] / values.sum(), scores, deviation


@pytest.mark.parametrize("spread", [1.0, 0.01])
def test_equals_eigenvectors_of_the_covariance(spark, spread):
    rng = np.random.default_rng(1)
    data = (rng.normal(size=(700, 12)) * np.geomspace(1, spread, 12)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    explained, scores, deviation = expected(rows)
    found = whiten(spark.createDataFrame([(*r, 1, "") for r in rows], SCHEMA)).toPandas()
    assert len(found) == 700 * 8 and set(found["n"]) == {700}
    assert found["identity_error"].max() < 1e-9
    for k, own in found.sort_values("vec_id").groupby("component"):
        sign = np.sign(own["whitened"].iloc[0] * scores[0, k - 1])
        assert np.allclose(own["whitened"] * sign, scores[:, k - 1], atol=1e-8)
        assert np.allclose(own["explained"], explained[k - 1], rtol=1e-9)
        assert own["deviation"].tolist() == deviation


def test_missing_directions_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(50, 2))
    data = np.column_stack([base, base.sum(axis=1), np.ones(50)])
    rows = [(i, v.tolist(), 1, "") for i, v in enumerate(data)]
    # Made up for the test: vectors that can't take part.
    odd = [(90, None, 1, ""), (91, [1.0, None, 0.0, 0.0], 1, ""), (92, [float("nan")] * 4, 1, ""), (93, [float("inf")] * 4, 1, ""), (94, [1.0], 1, ""), (95, [], 1, "")]
    found = whiten(spark.createDataFrame(rows + odd + rows[:1], SCHEMA)).toPandas()
    assert set(found["vec_id"]) == set(range(50)) and set(found["n"]) == {51}
    # The third entry is almost the sum of the first two: rounding leaves it a little variance of its own.
    assert set(found["component"]) == {1, 2, 3}
    assert found["identity_error"].max() < 1e-4
    assert (found["vec_id"] == 0).sum() == 2 * 3


def test_tables_without_variance(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], 1, "")] * 3, SCHEMA)).count() == 0
