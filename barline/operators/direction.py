"""Up/down datasets and the classification scores of up/down calls.

Labels come from one window pass per series (trailing and forward returns
share the sort). Scores are grouped aggregates per feed: confusion cells,
per-class precision and recall, and average precision from a per-score
cumulative sum over the few distinct scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barline.functions.parsing import direction_label, ratio_return

FEED = ["feed_id"]


def direction_dataset(
    rows: DataFrame, price: str, horizon: int, lookback: int = 168, features: list[str] | None = None
) -> DataFrame:
    """(feed_id, ts, trailing_return, [features], label) where both returns exist.

    ``trailing_return = price / price lookback rows earlier - 1`` and the label
    is 1 when ``price horizon rows later / price - 1`` is positive. With
    ``features`` the named columns ride along as a name-sorted array of
    (feature, value) structs.
    """
    w = Window.partitionBy(*FEED).orderBy("ts")
    p = F.col(price)
    trailing = ratio_return(p, F.lag(p, lookback).over(w))
    fwd = ratio_return(F.lead(p, horizon).over(w), p)
    extra = []
    if features:
        names = sorted(features)
        extra = [
            F.array(
                *[F.struct(F.lit(n).alias("feature"), F.col(f"`{n}`").alias("value")) for n in names]
            ).alias("features")
        ]
    staged = rows.select("feed_id", "ts", trailing.alias("trailing_return"), fwd.alias("__fwd"), *extra)
    out = ["feed_id", "ts", "trailing_return"] + (["features"] if features else [])
    return staged.filter(
        F.col("trailing_return").isNotNull() & F.col("__fwd").isNotNull()
    ).select(*out, direction_label("__fwd").alias("label"))


def persistence_calls(dataset: DataFrame, lag: int = 24) -> DataFrame:
    """Calls equal to the label ``lag`` rows earlier; rows without one are left out."""
    w = Window.partitionBy(*FEED).orderBy("ts")
    return dataset.select(
        "feed_id", "ts", "label", F.lag("label", lag).over(w).alias("prediction")
    ).filter(F.col("prediction").isNotNull())


def confusion_matrix(calls: DataFrame, classes=(0, 1)) -> DataFrame:
    """Counts per (label, prediction), every cell of the class grid present."""
    counts = calls.groupBy("feed_id", "label", "prediction").agg(F.count(F.lit(1)).alias("count"))
    cells = F.array(
        *[
            F.struct(F.lit(a).cast("int").alias("label"), F.lit(b).cast("int").alias("prediction"))
            for a in classes
            for b in classes
        ]
    )
    grid = calls.select("feed_id").distinct().select("feed_id", F.explode(cells).alias("c")).select(
        "feed_id", "c.label", "c.prediction"
    )
    return grid.join(counts, ["feed_id", "label", "prediction"], "left").select(
        "feed_id", "label", "prediction", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def _ratio(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(calls: DataFrame, classes=(0, 1)) -> DataFrame:
    """Precision, recall, F1 and support per class, plus macro and weighted averages."""
    aggs = [F.count(F.lit(1)).alias("total")]
    for c in classes:
        aggs += [
            F.count_if((F.col("label") == c) & (F.col("prediction") == c)).alias(f"tp{c}"),
            F.count_if(F.col("prediction") == c).alias(f"pp{c}"),
            F.count_if(F.col("label") == c).alias(f"sup{c}"),
        ]
    stats = calls.groupBy("feed_id").agg(*aggs)
    per_class = []
    for c in classes:
        prec = _ratio(F.col(f"tp{c}"), F.col(f"pp{c}"))
        rec = _ratio(F.col(f"tp{c}"), F.col(f"sup{c}"))
        f1 = _ratio(2 * prec * rec, prec + rec)
        per_class.append((str(c), prec, rec, f1, F.col(f"sup{c}")))
    k = float(len(classes))
    macro = tuple(sum(pc[i] for pc in per_class) / k for i in (1, 2, 3))
    weighted = tuple(
        _ratio(sum(pc[i] * pc[4] for pc in per_class), F.col("total")) for i in (1, 2, 3)
    )
    rows = [
        F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"), s.cast("bigint").alias("support"))
        for name, p, r, f, s in per_class
    ]
    rows.append(F.struct(F.lit("macro avg").alias("class"), *[m.alias(n) for m, n in zip(macro, ("precision", "recall", "f1"))], F.col("total").cast("bigint").alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("class"), *[m.alias(n) for m, n in zip(weighted, ("precision", "recall", "f1"))], F.col("total").cast("bigint").alias("support")))
    return stats.select("feed_id", F.explode(F.array(*rows)).alias("r")).select("feed_id", "r.*")


def average_precision(calls: DataFrame, score: str = "prediction") -> DataFrame:
    """(feed_id, average_precision): recall gain times precision over distinct scores, high to low.

    NULL where no label is 1.
    """
    by_score = calls.groupBy("feed_id", F.col(score).alias("t")).agg(
        F.count(F.lit(1)).alias("cnt"), F.count_if(F.col("label") == 1).alias("pos")
    )
    w = Window.partitionBy(*FEED).orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*FEED)
    cum = by_score.select(
        "feed_id",
        "t",
        F.sum("cnt").over(w).alias("cnt_cum"),
        F.sum("pos").over(w).alias("tp_cum"),
        (F.sum("pos").over(w) - F.col("pos")).alias("tp_prev"),
        F.sum("pos").over(whole).alias("positives"),
    )
    gain = (F.col("tp_cum") - F.col("tp_prev")) / F.col("positives")
    precision = F.col("tp_cum") / F.col("cnt_cum")
    return cum.groupBy("feed_id").agg(
        F.when(F.max("positives") > 0, F.sum(F.when(F.col("positives") > 0, gain * precision))).alias("average_precision")
    )


def direction_scores(calls: DataFrame, score: str = "prediction") -> DataFrame:
    """n, accuracy, balanced accuracy (mean recall over present classes) and average precision."""
    per_class = calls.groupBy("feed_id", "label").agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("recall")
    )
    balanced = per_class.groupBy("feed_id").agg(F.avg("recall").alias("balanced_accuracy"))
    acc = calls.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )
    return (
        acc.join(balanced, "feed_id")
        .join(average_precision(calls, score), "feed_id")
        .select("feed_id", "n", "accuracy", "balanced_accuracy", "average_precision")
    )
