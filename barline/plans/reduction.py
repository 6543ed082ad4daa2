"""Collinearity, principal components and linear fits of the market features.

Each job computes a feed's moments in two distributed aggregations and does
its d × d algebra per feed on that one statistics row; row-level outputs
(component scores) are plain column expressions over the rows joined with
their feed's component matrix.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.functions.parsing import vif_band
from barline.operators import catalog as C
from barline.operators import linear as L
from barline.operators import moments as MO
from barline.operators import scaling as SC
from barline.plans import common
from barline.plans.preparation import TARGET, price_features, split_panel

SENTIMENT = "fear_greed"
COMPONENT_DDL = "feed_id bigint, component int, ratio double, cumulative double, selected boolean"
LOADING_DDL = "feed_id bigint, component int, feature string, loading double, rank int, top5 boolean"


def sentiment_features() -> list[str]:
    """The 28 close-panel columns other than the fear and greed index, in byte order."""
    return sorted(C.column_name(s) for s in C.close_series() if C.column_name(s) != SENTIMENT)


# ---------------------------------------------------------------- VIF


def vif_table(rows: DataFrame, features: list[str]) -> DataFrame:
    stats = MO.grouped_moments(rows, ["feed_id"], features)
    d = len(features)

    def fn(rec):
        _mean, cov = MO.as_matrix(rec, d)
        return [(rec["feed_id"], f, v) for f, v in zip(features, L.variance_inflation(cov))]

    vif = MO.per_group(stats, ["feed_id"], "feed_id bigint, feature string, vif double", fn)
    return vif.select("feed_id", "feature", "vif", vif_band("vif").alias("band"))


def vif_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return vif_table(common.close_panel(spark, source_dir), price_features())


# ---------------------------------------------------------------- PCA


def _pca_stats(rows: DataFrame, features: list[str], fit_on=None) -> DataFrame:
    """Per feed: covariance of the features over all rows and the scaling deviations of ``fit_on`` rows."""
    moments = MO.grouped_moments(rows, ["feed_id"], features)
    scale = SC.standard_stats(rows, features, fit_on)
    return moments.join(
        scale.select(
            "feed_id",
            F.array(*[F.col(f"__m{i}") for i in range(len(features))]).alias("fit_mean"),
            F.array(*[F.col(f"__s{i}") for i in range(len(features))]).alias("fit_sd"),
        ),
        "feed_id",
    )


def _components(rec, d):
    _mean, cov = MO.as_matrix(rec, d)
    sd = np.asarray(rec["fit_sd"], dtype=float)
    inv = np.where(sd > 0, 1.0 / np.where(sd > 0, sd, 1.0), 0.0)
    covz = cov * np.outer(inv, inv)
    return MO.signed_eigen(covz)


def component_variance(stats: DataFrame, d: int, threshold: float) -> DataFrame:
    def fn(rec):
        vals, _vecs = _components(rec, d)
        total = vals.sum()
        ratio = vals / total if total > 0 else np.zeros_like(vals)
        cum = np.cumsum(ratio)
        reach = np.flatnonzero(cum >= threshold - 1e-12)
        k = int(reach[0]) + 1 if reach.size else d
        return [(rec["feed_id"], i + 1, float(ratio[i]), float(cum[i]), i < k) for i in range(d)]

    return MO.per_group(stats, ["feed_id"], COMPONENT_DDL, fn)


def component_loadings(stats: DataFrame, features: list[str], threshold: float) -> DataFrame:
    """Loadings of the selected components, ranked by magnitude within each component."""
    d = len(features)

    def fn(rec):
        vals, vecs = _components(rec, d)
        total = vals.sum()
        cum = np.cumsum(vals / total) if total > 0 else np.zeros(d)
        reach = np.flatnonzero(cum >= threshold - 1e-12)
        k = int(reach[0]) + 1 if reach.size else d
        out = []
        for c in range(k):
            w = vecs[:, c]
            order = sorted(range(d), key=lambda j: (-abs(w[j]), features[j]))
            rank = {j: i + 1 for i, j in enumerate(order)}
            out.extend((rec["feed_id"], c + 1, features[j], float(w[j]), rank[j], rank[j] <= 5) for j in range(d))
        return out

    return MO.per_group(stats, ["feed_id"], LOADING_DDL, fn)


def component_scores(z: DataFrame, loadings: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """(keep..., component, score) with score the dot product of a row's z vector and the component.

    Each feed's component matrix is one row (components × features) joined
    to its rows; the products are column expressions, so rows never shuffle
    in long form.
    """
    d = len(features)
    matrix = loadings.groupBy("feed_id", "component").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "loading"))).alias("w")
    ).select(
        "feed_id",
        F.struct(
            F.col("component").alias("component"),
            F.array(*[F.col("w")[f] for f in features]).alias("w"),
        ).alias("c"),
    ).groupBy("feed_id").agg(F.collect_list("c").alias("components"))
    joined = z.join(matrix, "feed_id")
    zs = F.array(*[F.col(f"`{f}`") for f in features])
    dot = reduce(add, (F.col("__z")[j] * F.col("__c.w")[j] for j in range(d)), F.lit(0.0))
    return joined.select(*keep, zs.alias("__z"), F.explode("components").alias("__c")).select(
        *keep, F.col("__c.component").alias("component"), dot.alias("score")
    )


def price_pca_inputs(spark: SparkSession, source_dir: str):
    rows = split_panel(spark, source_dir)
    features = price_features()
    stats = _pca_stats(rows, features, fit_on=F.col("split") == "train")
    return rows, features, stats


def pca_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    _rows, features, stats = price_pca_inputs(spark, source_dir)
    return component_variance(stats, len(features), 0.95)


def pca_loadings(spark: SparkSession, source_dir: str) -> DataFrame:
    _rows, features, stats = price_pca_inputs(spark, source_dir)
    return component_loadings(stats, features, 0.95)


def pca_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    rows, features, stats = price_pca_inputs(spark, source_dir)
    z = SC.standardize(rows, features, fit_on=F.col("split") == "train", keep=["feed_id", "ts", TARGET])
    scores = component_scores(z, component_loadings(stats, features, 0.95), features, ["feed_id", "ts", TARGET])
    return scores.select("feed_id", "ts", "component", "score", F.col(TARGET).alias("target"))


def sentiment_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours where the 28 non-index close-or-value series all have values."""
    return common.closes_where_present(spark, source_dir, sentiment_features())


def sentiment_pca_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = sentiment_rows(spark, source_dir)
    features = sentiment_features()
    return component_variance(_pca_stats(rows, features), len(features), 0.90)


# ---------------------------------------------------------------- linear fits


def linear_fit(rows: DataFrame, features: list[str], target: str, solver) -> DataFrame:
    """(feed_id, feature, coefficient) in standardised units, plus the intercept."""
    cols = features + [target]
    stats = MO.grouped_moments(rows, ["feed_id"], cols)
    d = len(cols)

    def fn(rec):
        mean, cov = MO.as_matrix(rec, d)
        R, r, var_y, mean_y, active = L.standardised_system(mean, cov)
        b = solver(R, r, active, float(rec["n"]), var_y)
        out = [(rec["feed_id"], f, float(v)) for f, v in zip(features, b)]
        out.append((rec["feed_id"], "intercept", mean_y))
        return out

    return MO.per_group(stats, ["feed_id"], "feed_id bigint, feature string, coefficient double", fn)


def sentiment_model_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete hours: the 28 features and the index all present."""
    return common.close_panel(spark, source_dir)


def _fit(spark, source_dir, solver):
    return linear_fit(sentiment_model_rows(spark, source_dir), sentiment_features(), SENTIMENT, solver)


def linear_regression_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fit(spark, source_dir, lambda R, r, a, n, v: L.least_squares(R, r, a))


def ridge_regression_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fit(spark, source_dir, lambda R, r, a, n, v: L.ridge(R, r, a, n, alpha=1.0))


def lasso_regression_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fit(spark, source_dir, lambda R, r, a, n, v: L.lasso(R, r, a, alpha=1.0))


def elastic_net_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fit(spark, source_dir, lambda R, r, a, n, v: L.elastic_net(R, r, a, alpha=1.0, l1_ratio=0.5))


def bayesian_ridge_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fit(spark, source_dir, lambda R, r, a, n, v: L.bayesian_ridge(R, r, a, n, v))
