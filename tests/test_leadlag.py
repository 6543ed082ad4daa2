import datetime as dt

import numpy as np
import pytest

from barline.operators import leadlag


@pytest.mark.parametrize("size", [1024, 40])
def test_equals_plain_correlations(spark, monkeypatch, size):
    monkeypatch.setattr(leadlag, "BLOCK_HOURS", size)
    rng = np.random.default_rng(2)
    n, most = 300, 12
    btc = rng.normal(size=n)
    series = {"early": np.roll(btc, -5) + 0.1 * rng.normal(size=n), "flat": np.ones(n), "none": np.full(n, np.nan), "BTC": btc}
    gone = rng.random(n) < 0.1
    start = dt.datetime(2024, 1, 1)
    rows = [(1, s, start + dt.timedelta(hours=i), None if np.isnan(v[i]) else float(v[i])) for s, v in series.items() for i in range(n) if not (gone[i] and s != "none")]
    table = spark.createDataFrame(rows, "feed_id long, series string, ts timestamp, value double")
    found = {(r.series, r.lag): r for r in leadlag.shifted_correlations(table, "BTC", ["early", "flat", "none", "absent"], most).collect()}
    assert len(found) == 3 * (2 * most + 1)
    for (name, lag), r in found.items():
        pairs = [(series[name][i], btc[i + lag]) for i in range(n) if 0 <= i + lag < n and not gone[i] and not gone[i + lag] and name != "none"]
        assert r.n == len(pairs)
        if name == "early":
            assert np.isclose(r.r, np.corrcoef(np.array(pairs).T)[0, 1])
        else:
            assert r.r is None and not r.strongest
    assert [lag for (name, lag), r in found.items() if r.strongest] == [5]
