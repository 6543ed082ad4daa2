"""Boosted up/down calls on invented rows whose label follows from two features."""

import datetime as dt

import numpy as np
import pytest

from barline.operators import boosting as BO
from barline.operators import splits as SP


def made_up(n, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    return x, ((x[:, 0] * x[:, 1] > 0) ^ (rng.random(n) < 0.05)).astype(float)


def test_learns_what_no_single_feature_tells():
    x, y = made_up(3000)
    later, label = made_up(1000, seed=1)
    model = BO.fit_calls(x, y)
    chance = BO.chances(model, later)
    assert ((chance >= 0.5) == label).mean() > 0.9
    sure = chance > 0.8
    assert abs(chance[sure].mean() - label[sure].mean()) < 0.08
    half = BO.fit_calls(x[:, [0, 2]], y)
    assert abs(((BO.chances(half, later[:, [0, 2]]) >= 0.5) == label).mean() - 0.5) < 0.1


def test_a_tree_takes_the_best_split_of_each_node():
    x, y = made_up(400, seed=2)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BO.BINS + 1)[1:-1])) for c in x.T]
    bins = BO._binned(x, cuts)
    slope, curve = 0.5 - y, np.full(400, 0.25)
    levels, leaf = BO._tree(bins, slope, curve, np.ones(4, bool), 2)

    def best(rows):
        tried = []
        for f in range(4):
            for cut in range(BO.BINS):
                left = rows & (bins[:, f] <= cut)
                right = rows & ~left
                if min(left.sum(), right.sum()) >= BO.LEAST_LEAF:
                    gain = sum(slope[s].sum() ** 2 / (curve[s].sum() + 1) * sign for s, sign in ((left, 1), (right, 1), (rows, -1)))
                    tried.append((round(gain, 9), -f, -cut))
        _, f, cut = max(tried)
        return -f, -cut

    f, cut = best(np.ones(400, bool))
    assert (levels[0][0][0], levels[0][1][0]) == (f, cut)
    left = bins[:, f] <= cut
    assert [(a, b) for a, b in zip(*levels[1])] == [best(left), best(~left)]
    node = BO._leaves(bins, levels)
    assert np.allclose(leaf, [-slope[node == i].sum() / (curve[node == i].sum() + 1) for i in range(4)])


def test_one_label_and_constant_features():
    model = BO.fit_calls(np.zeros((50, 2)), np.ones(50))
    assert (BO.chances(model, np.ones((3, 2))) > 0.9).all()


@pytest.fixture(scope="module")
def weeks(spark):
    """Two feeds of different length, the label following the first feature."""

    def table(change=lambda x, y: (x, y)):
        rows = []
        for feed, n in ((1, 1100), (2, 700)):
            x, _ = made_up(n, seed=feed)
            x, y = change(x, (x[:, 0] > 0).astype(int))
            rows += [(feed, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), i, int(y[i]), x[i].tolist()) for i in range(n)]
        return spark.createDataFrame(rows, "feed_id long, ts timestamp, pos long, label int, x array<double>")

    return table


def test_walk_forward_covers_the_test_rows_of_fitted_folds(weeks):
    rows, sets = weeks(), {"first": [0], "last": [3], "all": [0, 1, 2, 3]}
    folds = SP.purged_folds(rows.groupBy("feed_id").count().withColumnRenamed("count", "n")).cache()
    calls = BO.walk_forward(rows, folds, sets).toPandas()
    want = {(r.feed_id, r.fold): r.test_end - r.test_start for r in folds.where("fitted").collect()}
    for _, own in calls.groupby("feature_set"):
        assert own.groupby(["feed_id", "fold"]).size().to_dict() == want
        assert not own.duplicated(["feed_id", "ts"]).any()
    scores = {(r.feed_id, r.feature_set): r for r in BO.factor_scores(rows.sparkSession.createDataFrame(calls, BO.CALLS)).collect()}
    for feed in (1, 2):
        first, last = scores[feed, "first"], scores[feed, "last"]
        assert first.accuracy > 0.95 and abs(last.accuracy - 0.5) < 0.15
        assert (first.n, first.ups) == (last.n, last.ups)
        assert first.balanced_accuracy == pytest.approx((first.hits_up / first.ups + first.hits_down / (first.n - first.ups)) / 2)

    def other_last(x, y):
        x[:, 3] *= -7
        return x, y

    changed = BO.walk_forward(weeks(other_last), folds, {"first": [0]}).toPandas().sort_values(["feed_id", "ts"])
    before = calls[calls["feature_set"] == "first"].sort_values(["feed_id", "ts"])
    assert np.array_equal(changed["score"], before["score"])


def test_scores_of_one_label_have_no_balance(spark):
    calls = [(1, "own", 0, dt.datetime(2024, 1, 1, h), 1, 0.9, int(h > 0)) for h in range(4)]
    found = BO.factor_scores(spark.createDataFrame(calls, BO.CALLS)).first()
    assert tuple(found) == (1, "own", 4, 4, 3, 0, 0.75, None)


def test_one_split_is_called_by_a_model_with_the_wanted_settings(weeks):
    rows = weeks().where("feed_id = 2")
    split = rows.sparkSession.createDataFrame([(2, 0, 500, 500, 700, True)], "feed_id long, fold int, train_end long, test_start long, test_end long, fitted boolean")
    calls = BO.walk_forward(rows, split, {"own": [0]}, rate=0.1, share=1.0).orderBy("ts").toPandas()
    own = rows.orderBy("pos").toPandas()
    x, y = np.stack(own["x"])[:, :1], own["label"].to_numpy(float)
    assert np.array_equal(calls["score"], BO.chances(BO.fit_calls(x[:500], y[:500], rate=0.1, share=1.0), x[500:]))
