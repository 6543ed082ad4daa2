"""Trend bands and response curves: grouped cubic fits evaluated back on rows or grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barline.operators import curves as CU
from barline.operators import scaling as SC
from barline.plans import common
from barline.plans import reduction as RD
from barline.plans.preparation import btc_closes

# 0.95 quantile of Student's t with 332 degrees of freedom (336 points, cubic).
T_95_332 = 1.649456


def student_t_quantile(spark: SparkSession, dof: int, p: float = 0.95) -> float:
    """Quantile of Student's t through the Commons Math library that ships with Spark."""
    if dof == 332 and p == 0.95:
        return T_95_332
    dist = spark.sparkContext._jvm.org.apache.commons.math3.distribution.TDistribution(float(dof))
    return float(dist.inverseCumulativeProbability(p))


def trend_band(spark: SparkSession, closes: DataFrame, length: int = 336, alpha: float = 0.10) -> DataFrame:
    """Cubic trend of each feed's last ``length`` closes with a constant-width two-sided band."""
    w = Window.partitionBy("feed_id").orderBy(F.col("ts").desc())
    tail = closes.withColumn("__back", F.row_number().over(w)).filter(F.col("__back") <= length)
    sized = tail.withColumn("__m", F.count(F.lit(1)).over(Window.partitionBy("feed_id")))
    steps = sized.select(
        "feed_id", "ts", "value", (F.col("__m") - F.col("__back")).cast("int").alias("step"), "__m"
    )
    coef = CU.cubic_fit(steps.withColumn("x", F.col("step").cast("double")), ["feed_id"], "x", "value")
    fitted = steps.join(coef, "feed_id").withColumn("fitted", CU.cubic_value(F.col("step").cast("double")))
    sse = fitted.groupBy("feed_id").agg(
        F.sum((F.col("value") - F.col("fitted")) ** 2).alias("__sse"), F.first("__m").alias("__m")
    )
    dofs = [r[0] for r in sse.select((F.col("__m") - 4).alias("dof")).distinct().collect() if r[0] and r[0] > 0]
    t_rows = [(int(d), student_t_quantile(spark, int(d), 1 - alpha / 2)) for d in dofs]
    t_table = spark.createDataFrame(t_rows or [(0, 0.0)], "dof int, t double")
    half = sse.join(t_table, (sse["__m"] - 4) == t_table["dof"]).select(
        "feed_id", (F.col("t") * F.sqrt(F.col("__sse") / (F.col("__m") - 4))).alias("__half")
    )
    return fitted.join(half, "feed_id").select(
        "feed_id",
        "step",
        "ts",
        "value",
        "fitted",
        (F.col("fitted") - F.col("__half")).alias("lower"),
        (F.col("fitted") + F.col("__half")).alias("upper"),
    )


def cubic_trend_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return trend_band(spark, btc_closes(spark, source_dir))


def sentiment_component_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """(feed_id, ts, component, score, y) for the selected sentiment components and the index."""
    rows = RD.sentiment_rows(spark, source_dir)
    features = RD.sentiment_features()
    stats = RD._pca_stats(rows, features)
    loadings = RD.component_loadings(stats, features, 0.90)
    z = SC.standardize(rows, features, keep=["feed_id", "ts"])
    scores = RD.component_scores(z, loadings, features, ["feed_id", "ts"])
    index = common.closes(spark, source_dir, "fear greed").select(
        "feed_id", "ts", F.col("value").alias("y")
    )
    return scores.join(index, ["feed_id", "ts"])


def cubic_response_curves(spark: SparkSession, source_dir: str, points: int = 300) -> DataFrame:
    scores = sentiment_component_scores(spark, source_dir)
    keys = ["feed_id", "component"]
    coef = CU.cubic_fit(scores, keys, "score", "y")
    grid = CU.value_grid(scores, keys, "score", points)
    return grid.join(coef, keys).select(
        "feed_id", "component", "point", F.col("score").alias("x"), CU.cubic_value(F.col("score")).alias("y")
    )


def lowess_response_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fear and greed index smoothed over each sentiment component's score, at every hour."""
    return CU.smoothed(sentiment_component_scores(spark, source_dir), ["feed_id", "component"], "score", "y")
