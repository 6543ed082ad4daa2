"""Model jobs: holdout regressors of the fear and greed index and up/down classifiers.

Regressors use the complete hours with the 28 other series standardised over
those hours; the last 20% of each feed's hours in time order is the holdout.
Classifiers use the up/down datasets; the walk-forward backtest refits on
every fitted purged fold and pools the test calls.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.operators import boosting as BO
from barline.operators import catalog as C
from barline.operators import direction as DIR
from barline.operators import forecasting as FC
from barline.operators import models as ML
from barline.operators import neighbours as KN
from barline.operators import scaling as SC
from barline.operators import splits as SP
from barline.plans import preparation as PR
from barline.plans import reduction as RD
from barline.session import cut_lineage, work_dir
from barline.sources.tables import read_table, write_table


def sentiment_holdout_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardised features, the index as ``label``, ``pos``/``n`` and an assembled vector."""
    features = RD.sentiment_features()
    rows = RD.sentiment_model_rows(spark, source_dir).select("feed_id", "ts", *features, F.col(RD.SENTIMENT).alias("label"))
    z = SC.standardize(rows, features, keep=["feed_id", "ts", "label"])
    return ML.assemble(SP.with_position(z), features)


def knn_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """The index of holdout hours as the mean of the five training hours most like them."""
    features = RD.sentiment_features()
    rows = RD.sentiment_model_rows(spark, source_dir).select("feed_id", "ts", *features, F.col(RD.SENTIMENT).alias("label"))
    z = SP.with_position(SC.standardize(rows, features, keep=["feed_id", "ts", "label"]))
    z = cut_lineage(z.select("feed_id", "ts", "pos", "n", "label", F.array(*features).alias("x")))
    return KN.nearest_mean(z, F.col("pos") < SP.train_size(F.col("n")))


def direction_classifier_holdout(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Boosted classifier on the first 80% of the daily up/down rows; calls on the rest."""
    out_dir = out_dir or work_dir(spark, "direction_holdout")
    daily = cut_lineage(PR.daily_direction(spark, source_dir))
    rows = FC.numbered(daily.select("feed_id", "ts", "label", F.array("trailing_return").alias("x")))
    size = SP.train_size(F.col("n"))
    split = daily.groupBy("feed_id").agg(F.count("*").alias("n")).select(
        "feed_id", F.lit(0).alias("fold"), size.alias("train_end"), size.alias("test_start"), F.col("n").alias("test_end"), (size > 0).alias("fitted")
    )
    calls = BO.walk_forward(rows, split, {"own": [0]}, rate=0.1, share=1.0).select("feed_id", "ts", "label", "prediction")
    path = os.path.join(out_dir, "calls")
    write_table(calls, path)
    calls = read_table(spark, path, calls.schema)
    write_table(DIR.classification_report(calls), os.path.join(out_dir, "report"))
    return calls


def fold_calls(weekly: DataFrame, sets: dict[str, list[str]]) -> DataFrame:
    """Test calls of classifiers refitted on every fitted fold, one for each set of features."""
    names = ["trailing_return", *PR.price_features()]
    x = F.concat(F.array("trailing_return"), F.transform("features", lambda f: f["value"]))
    rows = FC.numbered(weekly.select("feed_id", "ts", "label", x.alias("x")))
    return BO.walk_forward(rows, PR.weekly_folds(weekly), {name: [names.index(f) for f in own] for name, own in sets.items()})


def walk_forward_calls(weekly: DataFrame) -> DataFrame:
    """Pooled test calls from BTC's own trailing return and all other series."""
    calls = fold_calls(weekly, {"all": ["trailing_return", *PR.price_features()]})
    return calls.select("feed_id", "ts", "fold", "label", "prediction")


def walk_forward_direction_backtest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly BTC direction backtest over purged walk-forward folds; writes calls and scores."""
    out_dir = out_dir or work_dir(spark, "walk_forward")
    calls = walk_forward_calls(cut_lineage(PR.weekly_direction(spark, source_dir)))
    path = os.path.join(out_dir, "calls")
    write_table(calls, path)
    calls = read_table(spark, path, calls.schema)
    write_table(DIR.direction_scores(calls), os.path.join(out_dir, "scores"))
    write_table(DIR.confusion_matrix(calls), os.path.join(out_dir, "confusion"))
    return calls


def direction_factor_study(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether coins, commodities, indices or sentiment improve weekly BTC calls over its own past.

    The walk-forward backtest runs once for each group of series; every call is written with its set and fold.
    """
    own = ["trailing_return"]
    sets = {"own": own, "all": [*own, *PR.price_features()]}
    for series in C.close_series():
        if series != PR.TARGET:
            sets.setdefault(C.group_of(series), list(own)).append(C.column_name(series))
    path = os.path.join(out_dir or work_dir(spark, "direction_factors"), "calls")
    write_table(fold_calls(cut_lineage(PR.weekly_direction(spark, source_dir)), sets), path)
    return BO.factor_scores(read_table(spark, path, BO.CALLS))


def model_save_reload(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the boosted regressor per feed, save it with its history, load the copy and score the holdout with both.

    Returns (feed_id, ts, actual, prediction, reloaded); the two predictions
    are equal when the saved model is complete.
    """
    from pyspark.ml.regression import GBTRegressionModel

    out_dir = out_dir or work_dir(spark, "saved_models")
    rows = sentiment_holdout_rows(spark, source_dir)
    is_train = F.col("pos") < SP.train_size(F.col("n"))

    def run(part: DataFrame, key: tuple) -> DataFrame:
        test = part.filter(~is_train).select("feed_id", "ts", F.col("label").alias("actual"), ML.FEATURES)
        if not key:
            empty = F.lit(None).cast("double")
            return test.drop(ML.FEATURES).limit(0).select("*", empty.alias("prediction"), empty.alias("reloaded"))
        path = os.path.join(out_dir, f"feed={key[0]}")
        model = ML.gradient_boosting().fit(part.filter(is_train))
        model.write().save(os.path.join(path, "model"))
        loss = model.evaluateEachIteration(part.filter(is_train), "squared")
        history = [(i + 1, float(v)) for i, v in enumerate(loss)]
        spark.createDataFrame(history, "round int, train_loss double").coalesce(1).write.parquet(os.path.join(path, "history"))
        reloaded = GBTRegressionModel.load(os.path.join(path, "model")).setPredictionCol("reloaded")
        return reloaded.transform(model.transform(test)).drop(ML.FEATURES)

    return ML.each_group(rows, ["feed_id"], work_dir(spark, "fits"), run)
