"""Forecasters fitted anew every week on what was known by then.

The model is that of ``forecasting``: it needs sums of products of windows, and
these add up. Each week's task sums the windows that became complete in that week,
from four weeks of rows at most. The model of any week then follows from the sums up
to it, so rows are read once however often the forecaster is refitted, and nothing
that a later row holds can reach an earlier model.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.operators import forecasting as FC

#: Rows between refits, and steps of each forecast.
WEEK, STEPS = 168, 336
#: Weeks of rows that the windows completed in one week reach back.
REACH = (FC.LENGTH + STEPS) // WEEK + 1

WEEK_DDL = "feed_id bigint, week long, n long, origin_ts timestamp, no_change double, latest array<double>, sums array<double>"
FORECAST_DDL = "feed_id bigint, origin_ts timestamp, step int, ts timestamp, no_change double, prediction double"


def weekly_sums(rows: DataFrame) -> DataFrame:
    """For every week of a feed from the first complete window on, sums over the windows completed in it.

    ``rows`` has feed_id, ts, x (features as an array) and y. Also returns the last
    row's time and target, and the summary of the window that ends there.
    """

    def run(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("pos")
        week, first = int(own["week"].iloc[0]), int(own["pos"].iloc[0])
        made, y = FC.summaries(np.stack(own["x"].to_numpy())), own["y"].to_numpy(float)
        # Windows whose last target lies in this week.
        end = WEEK * week - STEPS
        start = np.arange(max(FC.LENGTH, end - WEEK + 1), end + 1) - first
        a, b = made[start - FC.LENGTH], np.lib.stride_tricks.sliding_window_view(y, STEPS)[start]
        sums = np.concatenate([(a.T @ a).ravel(), (a.T @ b).ravel(), (b**2).sum(axis=0)])
        last = own.iloc[-1]
        return pd.DataFrame(
            {"feed_id": [last["feed_id"]], "week": [week], "n": [last["n"]], "origin_ts": [last["ts"]], "no_change": [y[-1]], "latest": [made[-1]], "sums": [sums]}
        )

    least = (FC.LENGTH + STEPS) // WEEK
    current = F.floor(F.col("pos") / WEEK) + 1
    first, last = F.greatest(F.lit(least), current), F.least(current + REACH - 1, F.floor(F.col("n") / WEEK))
    weeks = F.explode(F.when(first <= last, F.sequence(first, last))).alias("week")
    dealt = FC.numbered(rows).select("feed_id", "ts", "x", "y", "pos", "n", weeks)
    return dealt.groupBy("feed_id", "week").applyInPandas(run, WEEK_DDL)


def weights_known(sums: list[np.ndarray], trained: np.ndarray, recent: int, width: int) -> np.ndarray:
    """The model after the given weeks: ``trained`` sums all but the last ``recent`` weeks, which validate.

    With too few windows to train on, it forecasts the mean of each step so far.
    """
    held = np.sum(sums[-recent:], axis=0)
    weights, losses, _ = FC.train(np.concatenate([trained, held]), width, STEPS)
    if not losses:
        total = trained + held
        weights = np.zeros((width, STEPS))
        weights[0] = total[width * width : width * width + STEPS] / total[0]
    return weights


def weekly_forecasts(rows: DataFrame, start: float = 0.5) -> DataFrame:
    """(feed_id, origin_ts, step, ts, no_change, prediction): the next 336 hours, forecast anew every 168 rows.

    Each forecast comes from a model fitted on the rows up to its origin only. The
    first origin follows after the share ``start`` of a feed's rows. ``no_change``
    is the target at the origin. A feed's models are solved in one task, which holds
    half a megabyte for each week of the feed and none of its rows.
    """

    def run(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("week").reset_index(drop=True)
        sums, width = list(own["sums"]), len(own["latest"].iloc[0])
        trained, done, out = np.zeros(len(sums[0])), 0, []
        for i, row in enumerate(own.itertuples()):
            recent = max(1, (i + 1) // 10)
            while done < i + 1 - recent:
                trained, done = trained + sums[done], done + 1
            if row.week * WEEK >= int(start * row.n):
                prediction = row.latest @ weights_known(sums[: i + 1], trained, recent, width)
                out.append(pd.DataFrame({"origin_ts": row.origin_ts, "step": np.arange(1, STEPS + 1), "no_change": row.no_change, "prediction": prediction}))
        found = pd.concat(out) if out else pd.DataFrame(columns=["origin_ts", "step", "no_change", "prediction"])
        found["ts"] = found["origin_ts"] + pd.to_timedelta(found["step"], unit="h")
        found["feed_id"] = own["feed_id"].iloc[0]
        return found[[c.split()[0] for c in FORECAST_DDL.split(", ")]]

    return weekly_sums(rows).groupBy("feed_id").applyInPandas(run, FORECAST_DDL)
