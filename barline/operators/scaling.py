"""Feature scaling fitted on training rows only.

Statistics are one aggregate row per feed (means and population deviations,
or minima and maxima), joined back to every row; test rows use the training
statistics. A zero deviation gives 0 and a zero range counts as 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEED = ["feed_id"]


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def standard_stats(df: DataFrame, cols: list[str], fit_on: Column | None = None) -> DataFrame:
    rows = df.filter(fit_on) if fit_on is not None else df
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(_q(c)).alias(f"__m{i}"), F.stddev_pop(_q(c)).alias(f"__s{i}")]
    return rows.groupBy(*FEED).agg(*aggs)


def standardize(df: DataFrame, cols: list[str], fit_on: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """Each column replaced by ``(x - mean) / sd`` with the statistics of ``fit_on`` rows."""
    stats = standard_stats(df, cols, fit_on)
    keep = keep if keep is not None else [c for c in df.columns if c not in cols]
    joined = df.join(stats, FEED)
    z = [
        F.when(F.col(f"__s{i}") > 0, (_q(c) - F.col(f"__m{i}")) / F.col(f"__s{i}"))
        .otherwise(F.lit(0.0))
        .alias(c)
        for i, c in enumerate(cols)
    ]
    return joined.select(*keep, *z)


def minmax_stats(df: DataFrame, cols: list[str], fit_on: Column | None = None) -> DataFrame:
    rows = df.filter(fit_on) if fit_on is not None else df
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(_q(c)).alias(f"__lo{i}"), F.max(_q(c)).alias(f"__hi{i}")]
    return rows.groupBy(*FEED).agg(*aggs)


def minmax_scale(df: DataFrame, cols: list[str], fit_on: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """Each column replaced by ``(x - min) / (max - min)``, a zero range counting as 1; not clipped."""
    stats = minmax_stats(df, cols, fit_on)
    keep = keep if keep is not None else [c for c in df.columns if c not in cols]
    joined = df.join(stats, FEED)
    scaled = []
    for i, c in enumerate(cols):
        rng = F.col(f"__hi{i}") - F.col(f"__lo{i}")
        scaled.append(((_q(c) - F.col(f"__lo{i}")) / F.when(rng == 0, F.lit(1.0)).otherwise(rng)).alias(c))
    return joined.select(*keep, *scaled)


def to_long(df: DataFrame, keys: list[str], cols: list[str], name: str = "feature", value: str = "value") -> DataFrame:
    """Wide columns to (keys..., name, value) rows."""
    cells = F.array(*[F.struct(F.lit(c).alias(name), _q(c).cast("double").alias(value)) for c in cols])
    return df.select(*keys, F.explode(cells).alias("__c")).select(*keys, f"__c.{name}", f"__c.{value}")
