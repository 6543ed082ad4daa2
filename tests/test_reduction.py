"""Components, input windows and trend bands against NumPy on invented rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from barline.operators import splits as SP
from barline.plans import reduction as RD


def hourly(spark, names, columns):
    rows = [(1, i, *map(float, v)) for i, v in enumerate(np.column_stack(columns))]
    table = spark.createDataFrame(rows, f"feed_id long, i int, {', '.join(f'{n} double' for n in names)}")
    return table.withColumn("ts", F.timestamp_seconds(F.col("i") * 3600)).drop("i")


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(4)
    return rng.normal(size=(120, 4)) @ np.diag([5.0, 2.0, 1.0, 0.1]) @ rng.normal(size=(4, 4)) + [10, 0, -5, 100]


def test_variance_loadings_and_scores(spark, data):
    names = ["a", "b", "c", "d"]
    rows = hourly(spark, names, [data])
    z = (data - data.mean(axis=0)) / data.std(axis=0)
    values, vectors = np.linalg.eigh(z.T @ z / len(z))
    values, vectors = values[::-1], vectors[:, ::-1]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(4)])
    share = np.cumsum(values) / values.sum()
    kept = int((share < 0.9).sum()) + 1
    stats = RD._pca_stats(rows, names)
    found = RD.component_variance(stats, 4, 0.9).orderBy("component").toPandas()
    assert np.allclose(found["ratio"], values / values.sum()) and np.allclose(found["cumulative"], share)
    assert found["selected"].tolist() == [i < kept for i in range(4)]
    loadings = RD.component_loadings(stats, names, 0.9)
    table = loadings.toPandas().pivot(index="feature", columns="component", values="loading")
    assert np.allclose(table.to_numpy(), vectors[:, :kept])
    scaled = hourly(spark, names, [z])
    scores = RD.component_scores(scaled, loadings, names, ["feed_id", "ts"]).toPandas().pivot(index="ts", columns="component", values="score")
    assert np.allclose(scores.to_numpy(), z @ vectors[:, :kept])


def test_windows_hold_the_rows_before(spark, data):
    rows = hourly(spark, ["a", "b", "y"], [data[:20, :3]]).withColumn("split", F.lit("train"))
    one = SP.lookback_windows(rows, ["a", "b"], "y", 5).orderBy("ts").collect()
    assert len(one) == 15
    assert all(np.allclose(r.x, data[i : i + 5, :2]) and np.isclose(r.y, data[i + 5, 2]) for i, r in enumerate(one))
    many = SP.lookback_windows(rows, ["a", "b"], "y", 5, horizon=4).orderBy("origin_ts").collect()
    assert len(many) == 20 - 5 - 4
    assert all(np.allclose(r.y, data[i + 5 : i + 9, 2]) for i, r in enumerate(many))
