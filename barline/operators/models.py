"""MLlib estimators fitted per feed (and per fold), scored on held-out rows.

Every model is a ``pyspark.ml`` estimator trained on a feature vector
assembled from columns. MLlib fits one model per DataFrame, so a job fits one
model per feed, or per feed and fold for walk-forward backtests: each fit is
a distributed job over that feed's rows, and several run at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = "features"
#: Models fitted at the same time, and tasks that share one model's rows.
FITS_AT_ONCE, TASKS_PER_GROUP = 4, 8


def assemble(df: DataFrame, cols: list[str], out: str = FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="keep").transform(df)


def gradient_boosting(label: str = "label"):
    """100 rounds of depth-3 trees at learning rate 0.1 on squared loss."""
    return GBTRegressor(featuresCol=FEATURES, labelCol=label, maxIter=100, maxDepth=3, stepSize=0.1, seed=42)


def each_group(rows: DataFrame, groups: list[str], folder: str, run: Callable[[DataFrame, tuple], DataFrame]) -> DataFrame:
    """Apply ``run`` to the rows of each group and return all results as one table.

    MLlib fits one model per DataFrame. The rows are written by group once, so
    a fit reads its own rows only, dealt over several tasks; a few groups run
    at a time, and each writes its result beside the others. Plans stay the
    same size however many groups there are, and nothing stays cached.
    """
    spark = rows.sparkSession
    source, target = f"{folder}/rows", f"{folder}/results"
    spread = F.pmod(F.xxhash64(*rows.drop(FEATURES).columns), F.lit(TASKS_PER_GROUP))
    tagged = rows.select(*(F.col(g).alias(f"group_{g}") for g in groups), *rows.columns)
    names = [f"group_{g}" for g in groups]
    tagged.repartition(*names, spread).write.partitionBy(*names).parquet(source)
    keys = sorted(tuple(r) for r in tagged.select(*names).distinct().collect())

    def one(key: tuple) -> None:
        path = "/".join(f"{n}={v}" for n, v in zip(names, key))
        part = spark.read.schema(rows.schema).parquet(f"{source}/{path}")
        run(part, key).write.parquet(f"{target}/{path}")

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        list(pool.map(one, keys))
    schema = run(rows.limit(0), ()).schema
    if not keys:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{target}/*" + "/*" * (len(names) - 1))
