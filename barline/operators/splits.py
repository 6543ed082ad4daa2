"""Positions, leakage-safe splits, folds and walk-forward fold tables.

Every split is a per-feed window over the feed's complete hours, whose count
is bounded by the hours of its span. Shuffled splits rank rows by a hash of
(seed, feed_id, ts), so they depend on nothing but the data's keys: the same
rows in any order or partitioning give the same assignment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEED = ["feed_id"]


def with_position(df: DataFrame, keys=FEED, order: str = "ts") -> DataFrame:
    """Adds ``pos`` (0-based row position in ``order``) and ``n`` (rows of the key)."""
    w = Window.partitionBy(*keys).orderBy(order)
    whole = Window.partitionBy(*keys)
    return df.withColumn("pos", (F.row_number().over(w) - 1).cast("bigint")).withColumn(
        "n", F.count(F.lit(1)).over(whole)
    )


def train_size(n: Column, fraction: float = 0.8) -> Column:
    return F.floor(n * F.lit(fraction)).cast("bigint")


def chronological_split(df: DataFrame, train: float = 0.8, validation: float = 0.1) -> DataFrame:
    """``split`` train/test by position and ``val`` for the last share of train rows."""
    pos = with_position(df)
    n_train = train_size(F.col("n"), train)
    val_start = F.floor(n_train * F.lit(1.0 - validation))
    return pos.withColumn(
        "split", F.when(F.col("pos") < n_train, "train").otherwise("test")
    ).withColumn("val", (F.col("pos") < n_train) & (F.col("pos") >= val_start))


def seeded_hash(seed: int, keys=("feed_id", "ts")) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def random_holdout(df: DataFrame, seed: int = 343, test: float = 0.2) -> DataFrame:
    """Exactly ``ceil(test * n)`` rows per feed are test, chosen by a seeded hash rank."""
    w = Window.partitionBy(*FEED).orderBy(seeded_hash(seed), "ts")
    ranked = df.withColumn("__r", F.row_number().over(w) - 1).withColumn(
        "__n", F.count(F.lit(1)).over(Window.partitionBy(*FEED))
    )
    n_test = F.ceil(F.col("__n") * F.lit(test))
    return ranked.withColumn(
        "split", F.when(F.col("__r") < n_test, "test").otherwise("train")
    ).drop("__r", "__n")


def shuffled_folds(df: DataFrame, k: int = 5, seed: int = 42, name: str = "fold5") -> DataFrame:
    """Round-robin over a seeded hash rank: fold sizes per feed differ by at most one."""
    w = Window.partitionBy(*FEED).orderBy(seeded_hash(seed), "ts")
    return df.withColumn(name, ((F.row_number().over(w) - 1) % k).cast("int"))


def contiguous_fold(pos: Column, n: Column, k: int = 3) -> Column:
    """Fold of a position when n rows are cut into k runs, the first n mod k one longer."""
    q = F.floor(n / k)
    r = n % k
    head = r * (q + 1)
    return F.when(pos < head, F.floor(pos / (q + 1))).otherwise(
        r + F.floor((pos - head) / q)
    ).cast("int")


def purged_folds(counts: DataFrame, period: int = 168, gap: int = 168, min_train: float = 0.5) -> DataFrame:
    """Walk-forward folds per feed from its row count ``n``.

    ``k = n // period`` folds of ``s = n // (k + 1)`` test rows; fold i tests
    ``[n - (k - i) s, n - (k - i - 1) s)`` and trains on ``[0, test_start - gap)``.
    A fold is fitted when its train end reaches ``max(1, floor(min_train n))``.
    """
    k = F.floor(F.col("n") / period)
    s = F.floor(F.col("n") / (k + 1))
    folds = counts.select(
        "feed_id", "n", k.alias("k"), s.alias("s")
    ).filter(F.col("k") > 0).select(
        "feed_id", "n", "k", "s", F.explode(F.sequence(F.lit(0), (F.col("k") - 1).cast("int"))).alias("fold")
    )
    test_start = F.col("n") - (F.col("k") - F.col("fold")) * F.col("s")
    test_end = F.col("n") - (F.col("k") - F.col("fold") - 1) * F.col("s")
    threshold = F.greatest(F.lit(1), F.floor(F.col("n") * F.lit(min_train)))
    return folds.select(
        "feed_id",
        F.col("fold").cast("int").alias("fold"),
        (test_start - gap).cast("bigint").alias("train_end"),
        test_start.cast("bigint").alias("test_start"),
        test_end.cast("bigint").alias("test_end"),
        ((test_start - gap) >= threshold).alias("fitted"),
    )


def fold_ranges(folds: DataFrame) -> DataFrame:
    """(feed_id, fold, role, start, end) for the non-empty train and test ranges."""
    roles = F.array(
        F.struct(F.lit("train").alias("role"), F.lit(0).cast("bigint").alias("start"), F.col("train_end").alias("end")),
        F.struct(F.lit("test").alias("role"), F.col("test_start").alias("start"), F.col("test_end").alias("end")),
    )
    return (
        folds.select("feed_id", "fold", F.explode(roles).alias("r"))
        .select("feed_id", "fold", "r.role", "r.start", "r.end")
        .filter(F.col("end") > F.col("start"))
    )


def fold_summary(rows: DataFrame, folds: DataFrame) -> DataFrame:
    """First and last ts and row count of each fold range.

    Ranges are contiguous positions, so only their two end rows are looked up
    (an equi-join on position), never the rows inside.
    """
    ranges = fold_ranges(folds)
    at = rows.select("feed_id", "pos", "ts")
    first = at.select("feed_id", F.col("pos").alias("start"), F.col("ts").alias("first"))
    last = at.select("feed_id", (F.col("pos") + 1).alias("end"), F.col("ts").alias("last"))
    return (
        ranges.join(first, ["feed_id", "start"])
        .join(last, ["feed_id", "end"])
        .select("feed_id", "fold", "role", "first", "last", (F.col("end") - F.col("start")).alias("rows"))
    )


def lookback_windows(
    rows: DataFrame,
    features: list[str],
    target: str,
    length: int = 168,
    horizon: int | None = None,
    keys=("feed_id", "split"),
) -> DataFrame:
    """Input windows of the ``length`` rows before each row, inside each key (split).

    ``x`` holds the feature rows oldest first, each an array in ``features``
    order. Without ``horizon`` the label ``y`` is the target at the row; with
    it, ``y`` is the target at the ``horizon`` rows from the row on and an
    origin needs more than ``horizon`` rows after it (the last complete
    window is left out). Arrays come from sliding row frames over each
    split in time order; rows without a full window are dropped.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("ts")
    back = w.rowsBetween(-length, -1)
    vec = F.array(*[F.col(f"`{f}`").cast("double") for f in features])
    staged = rows.select(
        *keys,
        "ts",
        F.col(f"`{target}`").alias("__y"),
        vec.alias("__v"),
        (F.row_number().over(w) - 1).alias("__pos"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("__m"),
    )
    framed = staged.withColumn("x", F.collect_list("__v").over(back))
    if horizon is None:
        return framed.filter(F.col("__pos") >= length).select(*keys, "ts", "x", F.col("__y").alias("y"))
    ahead = w.rowsBetween(0, horizon - 1)
    framed = framed.withColumn("y", F.collect_list("__y").over(ahead))
    return framed.filter(
        (F.col("__pos") >= length) & (F.col("__pos") < F.col("__m") - horizon)
    ).select(*keys, F.col("ts").alias("origin_ts"), "x", "y")
