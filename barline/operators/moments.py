"""Grouped first and second moments, and small per-group solves on them.

Linear fits, collinearity diagnostics and principal components of a few
dozen columns only need each group's means and covariance. Those come from
two distributed passes (means, then sums of centred outer products, which
keeps the products well conditioned); the result is one small row per group.
The d × d algebra then runs per group in ``applyInPandas`` over that
statistics table, so it scales with the number of groups and never sees the
rows themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def grouped_moments(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """keys..., n, mean array<double> and population covariance as a flat d*d array.

    Pass one: per-group means (a plain aggregate). Pass two: each task sums
    the outer products of its rows' centred vectors per group with NumPy
    (``mapInPandas``, Arrow batches), emitting one partial d × d sum per
    group and task; the partial sums are then added per group by MLlib's
    vector ``Summarizer``. The shuffle carries one vector per group and task.
    """
    means = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(_q(c)) for c in cols]).alias("mean")
    )
    centred = df.join(means.select(*keys, "mean"), keys).select(
        *keys, F.array(*[_q(c).cast("double") - F.col("mean")[i] for i, c in enumerate(cols)]).alias("__c")
    )
    key_fields = [centred.schema[k] for k in keys]
    partial_schema = T.StructType(key_fields + [T.StructField("__s", T.ArrayType(T.DoubleType()))])

    def partial_sums(batches):
        acc: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for key, part in pdf.groupby(keys, sort=False):
                x = np.stack(part["__c"].to_numpy())
                s = x.T @ x
                k = key if isinstance(key, tuple) else (key,)
                acc[k] = acc[k] + s if k in acc else s
        rows = [list(k) + [v.reshape(-1).tolist()] for k, v in acc.items()]
        yield pd.DataFrame(rows, columns=keys + ["__s"])

    partial = centred.mapInPandas(partial_sums, partial_schema)
    summed = partial.select(*keys, array_to_vector("__s").alias("__v")).groupBy(*keys).agg(
        Summarizer.sum(F.col("__v")).alias("__sum")
    )
    return means.join(summed, keys).select(
        *keys,
        "n",
        "mean",
        F.transform(vector_to_array("__sum"), lambda v: v / F.col("n")).alias("cov"),
    )


def per_group(stats: DataFrame, keys: list[str], schema: str, fn) -> DataFrame:
    """Run ``fn(record)`` on every statistics row (a dict of its columns); it returns a list of tuples."""
    out_cols = [f.split()[0] for f in schema.split(",")]

    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for rec in pdf.to_dict("records"):
            rows.extend(fn(rec))
        return pd.DataFrame(rows, columns=out_cols)

    return stats.groupBy(*keys).applyInPandas(apply, schema)


def as_matrix(rec: dict, d: int) -> tuple[np.ndarray, np.ndarray]:
    mean = np.asarray(rec["mean"], dtype=float)
    cov = np.asarray(rec["cov"], dtype=float).reshape(d, d)
    return mean, cov


def signed_eigen(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues descending and unit eigenvectors (columns) whose largest-magnitude weight is positive."""
    vals, vecs = np.linalg.eigh((cov + cov.T) / 2)
    order = np.argsort(vals)[::-1]
    vals, vecs = np.clip(vals[order], 0.0, None), vecs[:, order]
    for k in range(vecs.shape[1]):
        j = int(np.argmax(np.abs(vecs[:, k])))
        if vecs[j, k] < 0:
            vecs[:, k] = -vecs[:, k]
    return vals, vecs
