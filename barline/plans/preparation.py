"""Modelling inputs and scores: splits, folds, scaling, up/down data and their metrics.

Jobs read the complete-hours close panel (one row per feed and hour where all
29 series are present) or BTC's rows of the long panel, and return tables.
Where a score needs calls or forecasts without a fitted model, a persistence
rule stands in for the model: the label 24 rows earlier for up/down calls,
the previous close for price forecasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.operators import catalog as C
from barline.operators import direction as DIR
from barline.operators import evaluation as EV
from barline.operators import scaling as SC
from barline.operators import splits as SP
from barline.plans import common

TARGET = "BTC"


def price_features() -> list[str]:
    """The 28 close-panel columns other than BTC, in byte order of name."""
    return sorted(C.column_name(s) for s in C.close_series() if s != TARGET)


def btc_closes(spark: SparkSession, source_dir: str) -> DataFrame:
    return common.closes(spark, source_dir, TARGET).select("feed_id", "ts", "value")


def split_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close panel with pos, n, split and val."""
    return SP.chronological_split(common.close_panel(spark, source_dir))


def chronological_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_panel(spark, source_dir).select("feed_id", "ts", "pos", "split", "val")


def random_holdout_split(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = common.close_panel(spark, source_dir).select("feed_id", "ts")
    return SP.random_holdout(rows, seed=343).select("feed_id", "ts", "split")


def kfold_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = SP.with_position(common.close_panel(spark, source_dir).select("feed_id", "ts"))
    return SP.shuffled_folds(rows, k=5, seed=42).select(
        "feed_id", "ts", "fold5", SP.contiguous_fold(F.col("pos"), F.col("n"), 3).alias("fold3")
    )


def standardize_features(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = split_panel(spark, source_dir)
    cols = price_features()
    z = SC.standardize(rows, cols, fit_on=F.col("split") == "train", keep=["feed_id", "ts"])
    return SC.to_long(z, ["feed_id", "ts"], cols, value="z")


def minmax_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = split_panel(spark, source_dir)
    cols = [TARGET] + price_features()
    scaled = SC.minmax_scale(rows, cols, fit_on=F.col("split") == "train", keep=["feed_id", "ts"])
    return SC.to_long(scaled, ["feed_id", "ts"], cols, value="scaled")


def daily_direction(spark: SparkSession, source_dir: str) -> DataFrame:
    return DIR.direction_dataset(btc_closes(spark, source_dir), "value", horizon=24)


def weekly_direction(spark: SparkSession, source_dir: str) -> DataFrame:
    return DIR.direction_dataset(
        common.close_panel(spark, source_dir), TARGET, horizon=168, features=price_features()
    )


def direction_dataset_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_direction(spark, source_dir)


def direction_dataset_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekly_direction(spark, source_dir)


def weekly_folds(weekly: DataFrame) -> DataFrame:
    counts = weekly.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n"))
    return SP.purged_folds(counts, period=168, gap=168)


def purged_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekly_folds(weekly_direction(spark, source_dir))


def fold_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    weekly = weekly_direction(spark, source_dir).select("feed_id", "ts")
    rows = SP.with_position(weekly)
    return SP.fold_summary(rows, weekly_folds(weekly))


def persistence_direction_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    return DIR.persistence_calls(daily_direction(spark, source_dir), lag=24)


def direction_confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return DIR.confusion_matrix(persistence_direction_calls(spark, source_dir))


def direction_classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return DIR.classification_report(persistence_direction_calls(spark, source_dir))


def direction_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return DIR.direction_scores(persistence_direction_calls(spark, source_dir))


def forecast_offset_correction(spark: SparkSession, source_dir: str) -> DataFrame:
    forecasts = EV.persistence_forecasts(btc_closes(spark, source_dir))
    return EV.offset_correction(forecasts, ["feed_id"]).select(
        "feed_id", "ts", "actual", "prediction", "corrected", "signed_corrected"
    )


def forecast_regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    corrected = forecast_offset_correction(spark, source_dir)
    variants = F.array(
        F.struct(F.lit("raw").alias("variant"), F.col("prediction").alias("forecast")),
        F.struct(F.lit("corrected").alias("variant"), F.col("corrected").alias("forecast")),
    )
    long = corrected.select("feed_id", "actual", F.explode(variants).alias("v")).select(
        "feed_id", "v.variant", "actual", F.col("v.forecast").alias("prediction")
    )
    return EV.regression_metrics(long, ["feed_id", "variant"])


def multi_horizon_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return EV.horizon_metrics(EV.horizon_pairs(btc_closes(spark, source_dir), horizon=336))


def lookback_windows(spark: SparkSession, source_dir: str, length: int = 168) -> DataFrame:
    """168-row input windows of the 28 features with the next BTC close as label, per split."""
    rows = split_panel(spark, source_dir)
    return SP.lookback_windows(rows, price_features(), TARGET, length).select(
        "feed_id", "split", "ts", "x", "y"
    )


def multi_horizon_windows(spark: SparkSession, source_dir: str, length: int = 168, horizon: int = 336) -> DataFrame:
    """168-row input windows labelled with the next 336 BTC closes, per split."""
    rows = split_panel(spark, source_dir)
    return SP.lookback_windows(rows, price_features(), TARGET, length, horizon=horizon).select(
        "feed_id", "split", "origin_ts", "x", "y"
    )
