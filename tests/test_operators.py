"""Operators on small tables built here, including nulls, ties, repeats and zeros."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from barline.functions.parsing import coerce_decimal, parse_export_time
from barline.operators import direction as DIR
from barline.operators import indicators as I
from barline.operators import splits as SP

H = dt.timedelta(hours=1)
T0 = dt.datetime(2024, 1, 1)


def test_time_and_number_parsing(spark):
    rows = [(" 2024-01-01 05:00:00 ",), ("2024-01-01T06:00:00+00:00",), ("2024-01-01 07:00",), ("NaT",), ("#VALUE!",), ("",)]
    got = spark.createDataFrame(rows, "t string").select(parse_export_time("t").alias("ts")).collect()
    assert [r.ts for r in got] == [T0 + 5 * H, T0 + 6 * H, T0 + 7 * H, None, None, None]
    texts = [(" 1.5e2 ",), ("<1",), ("NaN",), ("n/a",), ("--",), ("",), (None,), ("-0.25",), ("Infinity",)]
    vals = spark.createDataFrame(texts, "v string").select(coerce_decimal("v").alias("x")).collect()
    assert [r.x for r in vals] == [150.0, None, None, None, None, None, None, -0.25, None]


def test_indicator_revisions_and_point_in_time(spark):
    day = dt.timedelta(days=1)
    rows = [
        (1, "fg", "s", T0, "50", T0 + 2 * H, 0),
        (2, "fg", "s", T0, "55", T0 + 5 * H, 1),
        (3, "fg", "s", T0, "55", T0 + 5 * H, 1),  # resend
        (4, "fg", "s", T0, "n/a", T0 + 9 * H, 1),  # unreadable, ignored
        (5, "fg", "s", T0 + day, "60", T0 + day + H, 0),
    ]
    feed = spark.createDataFrame(
        rows, "obs_id bigint, indicator string, source string, period_start timestamp, value_raw string, published_at timestamp, revision int"
    )
    latest = {r.period_start: r for r in I.latest_values(feed).collect()}
    assert latest[T0].value == 55.0 and latest[T0].versions == 2
    pit = {r.hour: r for r in I.point_in_time(feed, T0 + day).collect()}
    assert T0 + H not in pit
    assert pit[T0 + 2 * H].value == 50.0
    assert pit[T0 + 5 * H].value == 55.0
    # The new period is published an hour after it starts, past the last hour of the grid.
    assert pit[T0 + day].value == 55.0
    assert max(pit) == T0 + day


def test_random_holdout_ignores_layout(spark):
    rows = [(f, T0 + i * H) for f in (1, 2) for i in range(101)]
    df = spark.createDataFrame(rows, "feed_id bigint, ts timestamp")
    a = {(r.feed_id, r.ts): r.split for r in SP.random_holdout(df).collect()}
    b = {(r.feed_id, r.ts): r.split for r in SP.random_holdout(df.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b
    assert sum(1 for (f, _), s in a.items() if f == 1 and s == "test") == 21


def test_folds_sizes(spark):
    df = SP.with_position(spark.createDataFrame([(1, T0 + i * H) for i in range(11)], "feed_id bigint, ts timestamp"))
    got = SP.shuffled_folds(df).select("fold5", SP.contiguous_fold(F.col("pos"), F.col("n")).alias("fold3"), "pos").collect()
    sizes5 = np.bincount([r.fold5 for r in got])
    assert sizes5.max() - sizes5.min() <= 1
    assert [r.fold3 for r in sorted(got, key=lambda r: r.pos)] == [0] * 4 + [1] * 4 + [2] * 3


def test_purged_folds_gap(spark):
    folds = SP.purged_folds(spark.createDataFrame([(1, 1000)], "feed_id bigint, n bigint")).orderBy("fold").collect()
    assert len(folds) == 5
    s = 1000 // 6
    assert folds[0].test_start == 1000 - 5 * s and folds[-1].test_end == 1000
    assert all(f.test_start - f.train_end == 168 for f in folds)
    assert [f.fitted for f in folds] == [f.train_end >= 500 for f in folds]


def test_classification_scores(spark):
    rows = [(1, y, p) for y, p in [(1, 1), (1, 0), (0, 0), (0, 0), (0, 1), (1, 1)]]
    calls = spark.createDataFrame(rows, "feed_id bigint, label int, prediction int")
    scores = DIR.direction_scores(calls).first()
    assert scores.accuracy == pytest.approx(4 / 6)
    assert scores.balanced_accuracy == pytest.approx((2 / 3 + 2 / 3) / 2)
    # thresholds 1 then 0: recall 2/3 at precision 2/3, then recall 1 at precision 1/2
    assert scores.average_precision == pytest.approx(2 / 3 * 2 / 3 + 1 / 3 * 1 / 2)
    cells = {(r.label, r.prediction): r["count"] for r in DIR.confusion_matrix(calls).collect()}
    assert cells == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    none = spark.createDataFrame([(1, 0, 0)], "feed_id bigint, label int, prediction int")
    assert DIR.direction_scores(none).first().average_precision is None


def _system(seed=0, n=200, d=5):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, d))
    X[:, 3] = X[:, 0] * 0.5 + rng.normal(scale=0.1, size=n)
    X[:, 4] = 2.0  # constant feature
    y = X[:, 0] * 3 - X[:, 1] + rng.normal(size=n)
    data = np.column_stack([X, y])
    mean = data.mean(axis=0)
    cov = np.cov(data, rowvar=False, bias=True)
    return X, y, mean, cov


def _standardised(X):
    sd = X.std(axis=0)
    return np.where(sd > 0, (X - X.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)


def test_grouped_moments_match_numpy(spark):
    from barline.operators.moments import grouped_moments

    rng = np.random.default_rng(5)
    rows = []
    for feed in (1, 2):
        x = rng.normal(loc=[1e5, 1e-4, 3.0], scale=[1e3, 1e-5, 0.0], size=(60, 3))
        rows += [(feed, *map(float, r)) for r in x]
    df = spark.createDataFrame(rows, "feed_id bigint, a double, b double, c double").repartition(3)
    got = {r.feed_id: r for r in grouped_moments(df, ["feed_id"], ["a", "b", "c"]).collect()}
    for feed in (1, 2):
        x = np.array([r[1:] for r in rows if r[0] == feed])
        assert got[feed].n == 60
        assert np.allclose(got[feed].mean, x.mean(axis=0), rtol=1e-12)
        cov = np.array(got[feed].cov).reshape(3, 3)
        assert np.allclose(cov, np.cov(x, rowvar=False, bias=True), rtol=1e-9, atol=1e-300)
