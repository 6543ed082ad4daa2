"""Boosted trees that call a price up or down, refitted for every walk-forward fold.

Values are sorted into bins once for each fit, and a tree splits all nodes of a level from
sums of their bins. A fold trains on the hours of one feed before it, which fit one
task, so every fold of every feed is fitted by a task of its own or shares one with
its neighbours.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bins of a feature, and rows that a leaf holds at least.
BINS, LEAST_LEAF = 64, 20
#: Folds that one task fits. Their training rows overlap, so rows travel once for all of them.
FOLDS_PER_TASK = 2

CALLS = "feed_id bigint, feature_set string, fold int, ts timestamp, label int, score double, prediction int"


class Booster(NamedTuple):
    """``base`` is the log odds without any tree; a tree is (feature and cut of each node by level, leaf values)."""

    cuts: list[np.ndarray]
    base: float
    trees: list[tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]]


def _binned(x: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1)


def _leaves(bins: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    node, at = np.zeros(len(bins), np.int64), np.arange(len(bins))
    for feature, cut in levels:
        node = 2 * node + (bins[at, feature[node]] > cut[node])
    return node


def _tree(bins: np.ndarray, slope: np.ndarray, curve: np.ndarray, used: np.ndarray, depth: int) -> tuple[list, np.ndarray]:
    """Splits of every level, and leaf values: one Newton step each, damped by one unit of curvature."""
    places = np.flatnonzero(used)
    columns = np.ascontiguousarray(bins[:, places].T)
    node, levels = np.zeros(len(bins), np.int64), []
    for level in range(depth):
        size = 1 << level
        # One feature after the other, as its rows then stay in the processor's cache.
        sums = np.empty((3, len(places), size * BINS))
        for i, column in enumerate(columns):
            at = node * BINS + column
            for part, w in zip(sums, (slope, curve, None)):
                part[i] = np.bincount(at, w, size * BINS)
        g, h, count = sums.reshape(3, len(places), size, BINS).transpose(0, 2, 1, 3).cumsum(axis=3)
        gt, ht, total = g[..., -1:], h[..., -1:], count[..., -1:]
        gain = g**2 / (h + 1) + (gt - g) ** 2 / (ht - h + 1) - gt**2 / (ht + 1)
        allowed = (count >= LEAST_LEAF) & (total - count >= LEAST_LEAF)
        gain = np.where(allowed, gain, 0.0).reshape(size, -1)
        best = gain.argmax(axis=1)
        # A node without a useful split sends all its rows left.
        splits = gain[np.arange(size), best] > 1e-9
        feature, cut = places[best // BINS], np.where(splits, best % BINS, BINS)
        levels.append((feature, cut))
        node = 2 * node + (bins[np.arange(len(bins)), feature[node]] > cut[node])
    size = 1 << depth
    return levels, -np.bincount(node, slope, size) / (np.bincount(node, curve, size) + 1)


def fit_calls(x: np.ndarray, y: np.ndarray, trees: int = 100, rate: float = 0.05, depth: int = 5, share: float = 0.8, seed: int = 42) -> Booster:
    """Fit labels 0 and 1 by logistic loss; every tree sees its own ``share`` of the rows and of the features."""
    cuts = [np.unique(c) for c in np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T]
    bins, rng = _binned(x, cuts), np.random.default_rng(seed)
    odds = (y.sum() + 0.5) / (len(y) - y.sum() + 0.5)
    model = Booster(cuts, float(np.log(odds)), [])
    score = np.full(len(y), model.base)
    for _ in range(trees):
        rows = rng.random(len(y)) < share
        used = np.zeros(x.shape[1], bool)
        used[rng.permutation(x.shape[1])[: max(1, round(share * x.shape[1]))]] = True
        p = 1 / (1 + np.exp(-score[rows]))
        levels, leaf = _tree(bins[rows], p - y[rows], p * (1 - p), used, depth)
        model.trees.append((levels, rate * leaf))
        score += rate * leaf[_leaves(bins, levels)]
    return model


def chances(model: Booster, x: np.ndarray) -> np.ndarray:
    """The chance of label 1 for each row."""
    bins = _binned(x, model.cuts)
    return 1 / (1 + np.exp(-sum((leaf[_leaves(bins, levels)] for levels, leaf in model.trees), np.full(len(x), model.base))))


def walk_forward(rows: DataFrame, folds: DataFrame, sets: dict[str, list[int]], **settings: float) -> DataFrame:
    """Calls for the test rows of every fitted fold, from models that see the fold's training rows only.

    ``rows`` has feed_id, ts, pos, label and x; ``sets`` names the places in ``x``
    that a model may use, and each set has models of its own, fitted by ``fit_calls``
    under the ``settings``. Returns (feed_id, feature_set, fold, ts, label, score, prediction), score being the chance of label 1.
    """
    part = F.floor(F.col("fold") / FOLDS_PER_TASK).alias("part")
    plan = folds.where("fitted").select("feed_id", part, "fold", "train_end", "test_start", "test_end")
    ends = plan.groupBy("feed_id", "part").agg(F.max("test_end").alias("end"))
    dealt = rows.join(ends, "feed_id").where(F.col("pos") < F.col("end")).select("feed_id", "part", "ts", "pos", "label", "x")

    def run(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        own, out = own.sort_values("pos"), []
        x = np.stack(own["x"].to_numpy()) if len(own) else np.zeros((0, 0))
        pos, y = own["pos"].to_numpy(), own["label"].to_numpy(float)
        for fold in wanted.sort_values("fold").itertuples() if len(own) else ():
            train, test = pos < fold.train_end, (pos >= fold.test_start) & (pos < fold.test_end)
            for name, places in sets.items():
                score = chances(fit_calls(x[train][:, places], y[train], **settings), x[test][:, places])
                calls = own.loc[test, ["feed_id", "ts", "label"]]
                out.append(calls.assign(feature_set=name, fold=fold.fold, score=score, prediction=(score >= 0.5).astype(int)))
        columns = [c.split()[0] for c in CALLS.split(", ")]
        return pd.concat(out)[columns] if out else pd.DataFrame(columns=columns)

    # Renewed columns, since both sides come from the same folds.
    dealt, plan = dealt.toDF(*dealt.columns), plan.toDF(*plan.columns)
    return dealt.groupBy("feed_id", "part").cogroup(plan.groupBy("feed_id", "part")).applyInPandas(run, CALLS)


def factor_scores(calls: DataFrame) -> DataFrame:
    """(feed_id, feature_set, n, ups, hits_up, hits_down, accuracy, balanced_accuracy) of pooled calls.

    Balanced accuracy is null if all labels are the same.
    """
    hit = F.col("prediction") == F.col("label")
    counts = calls.groupBy("feed_id", "feature_set").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("label") == 1).alias("ups"),
        F.count_if(hit & (F.col("label") == 1)).alias("hits_up"),
        F.count_if(hit & (F.col("label") == 0)).alias("hits_down"),
    )
    both = F.try_divide("hits_up", "ups") + F.try_divide("hits_down", F.col("n") - F.col("ups"))
    return counts.select("*", ((F.col("hits_up") + F.col("hits_down")) / F.col("n")).alias("accuracy"), (both / 2).alias("balanced_accuracy"))
