"""Correlations of many hourly series with one target over a range of shifts.

Hours are cut into blocks. The target's hours around a block travel with it, so a
task sees every pair of its own hours at every shift, and a few matrix products
give the sums of all series and shifts at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.operators.correlation import ROUNDING

#: Hours of one block.
BLOCK_HOURS = 1024
RESULT_DDL = "feed_id bigint, series string, lag int, n bigint, r double, strongest boolean"


def _sums(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Pairs of the rows of ``x`` with all shifts of ``y``: their number and sums of x, y, x², y², xy."""
    y = np.lib.stride_tricks.sliding_window_view(y, x.shape[1])
    seen_x, seen_y = ~np.isnan(x), ~np.isnan(y)
    x, y = np.where(seen_x, x, 0.0), np.where(seen_y, y, 0.0)
    seen_x, seen_y = seen_x.astype(float), seen_y.astype(float)
    return np.stack([seen_x @ seen_y.T, x @ seen_y.T, seen_x @ y.T, x**2 @ seen_y.T, seen_x @ (y**2).T, x @ y.T])


def shifted_correlations(rows: DataFrame, target: str, series: list[str], most: int = 168) -> DataFrame:
    """(feed_id, series, lag, n, r, strongest) for lags from ``-most`` to ``most`` hours.

    ``rows`` has feed_id, series, ts and value. A positive lag pairs a series with
    the target that many hours later. Only series with a row have results; r is
    null for fewer than two pairs or a side that is constant over them. Of equal
    |r| the shortest lag is the strongest, then the positive one.
    """
    size = BLOCK_HOURS
    hour = F.floor(F.unix_timestamp("ts") / 3600)
    # The target is also needed by blocks that it lies near to.
    near = F.when(F.col("series") == target, most).otherwise(0)
    blocks = F.sequence(F.floor((hour - near) / size), F.floor((hour + near) / size))
    dealt = rows.select("feed_id", "series", hour.alias("hour"), F.col("value").cast("double").alias("value"), F.explode(blocks).alias("block"))

    def measure(own: pd.DataFrame) -> pd.DataFrame:
        first = int(own["block"].iloc[0]) * size
        x, y = np.full((len(series), size), np.nan), np.full(size + 2 * most, np.nan)
        place = {name: i for i, name in enumerate(series)}
        is_target = (own["series"] == target).to_numpy()
        value, at = own["value"].to_numpy(float), own["hour"].to_numpy() - first
        y[at[is_target] + most] = value[is_target]
        others = ~is_target & own["series"].isin(place).to_numpy()
        x[own["series"][others].map(place).to_numpy(int), at[others]] = value[others]
        rows_ = np.bincount(own["series"][others].map(place).to_numpy(int), minlength=len(series)).astype(float)
        return pd.DataFrame({"feed_id": [own["feed_id"].iloc[0]], "sums": [np.append(_sums(x, y).ravel(), rows_)]})

    parts = dealt.groupBy("feed_id", "block").applyInPandas(measure, "feed_id bigint, sums array<double>")
    total = parts.groupBy("feed_id").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).select("feed_id", vector_to_array("sums").alias("sums"))
    lags = np.arange(-most, most + 1)

    def result(own: pd.DataFrame) -> pd.DataFrame:
        sums = np.asarray(own["sums"].iloc[0])
        n, sx, sy, sxx, syy, sxy = sums[: -len(series)].reshape(6, len(series), len(lags))
        with np.errstate(divide="ignore", invalid="ignore"):
            vx, vy, both = sxx - sx**2 / n, syy - sy**2 / n, sxy - sx * sy / n
            varies = (n >= 2) & (vx > ROUNDING * sxx) & (vy > ROUNDING * syy)
            r = np.where(varies, both / np.sqrt(vx * vy), np.nan)
        out = []
        for i in np.flatnonzero(sums[-len(series) :] > 0):
            order = np.lexsort((-lags, np.abs(lags), -np.nan_to_num(np.abs(r[i]), nan=-1.0)))
            best = lags[order[0]] if varies[i].any() else None
            out.append(pd.DataFrame({"series": series[i], "lag": lags, "n": n[i].round().astype(np.int64), "r": r[i], "strongest": lags == best}))
        found = pd.concat(out) if out else pd.DataFrame(columns=["series", "lag", "n", "r", "strongest"])
        found.insert(0, "feed_id", own["feed_id"].iloc[0])
        return found

    return total.groupBy("feed_id").applyInPandas(result, RESULT_DDL).withColumn("r", F.nanvl("r", F.lit(None).cast("double")))
