"""Weekly refits on an invented series that follows its features."""

import datetime as dt

import numpy as np
import pytest
from barline.operators import refits as RF

START = dt.datetime(2024, 1, 1)


def table(spark, x, y):
    rows = [(1, START + dt.timedelta(hours=i), x[i].tolist(), float(y[i])) for i in range(len(y))]
    return spark.createDataFrame(rows, "feed_id long, ts timestamp, x array<double>, y double")


@pytest.fixture(scope="module")
def series():
    rng = np.random.default_rng(5)
    x = np.cumsum(rng.normal(size=(1700, 2)), axis=0) * 0.05
    return x, 100 + 3 * x[:, 0] + rng.normal(size=1700) * 0.01


def forecasts(spark, x, y):
    found = RF.weekly_forecasts(table(spark, x, y)).toPandas().sort_values(["origin_ts", "step"])
    return {origin: own for origin, own in found.groupby("origin_ts")}


def test_later_hours_change_no_forecast(spark, series):
    x, y = series
    whole = forecasts(spark, x, y)
    cut = 1176
    changed = forecasts(spark, np.concatenate([x[:cut], -x[cut:]]), np.concatenate([y[:cut], 5 * y[cut:]]))
    removed = forecasts(spark, x[:cut], y[:cut])
    kept = [o for o in whole if o < START + dt.timedelta(hours=cut)]
    assert len(kept) == 2 and set(kept) <= set(removed)
    for other in (changed, removed):
        assert all(np.allclose(whole[o]["prediction"], other[o]["prediction"], rtol=1e-9) for o in kept)


def test_short_series_forecast_their_mean(spark, series):
    x, y = series
    found = forecasts(spark, x[:504], y[:504])
    assert len(found) == 1
    # One window is complete by then.
    assert np.allclose(next(iter(found.values()))["prediction"], y[168:504])
    assert forecasts(spark, x[:503], y[:503]) == {}
