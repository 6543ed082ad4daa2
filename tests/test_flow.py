"""Flow and moves on a few invented hours, worked out by hand."""

import datetime as dt

import pytest

from barline.operators import flow as FL
from barline.operators import indicators as I


def hour(i):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)


def test_flow_of_an_hour(spark):
    prints = [(1, 7, hour(0), 10.0, 3.0, "buy"), (2, 7, hour(0), 11.0, 1.0, "sell"), (3, 7, hour(0), 12.0, 9.0, None),
              (4, 7, hour(1), 13.0, 2.0, None), (5, 7, hour(2), 14.0, 0.0, "buy"), (6, 7, hour(3), 15.0, 2.0, "sell")]
    table = spark.createDataFrame(prints, "trade_id long, instrument_id long, ts timestamp, price double, qty double, side string")
    found = {r.hour: (r.close, r.flow) for r in FL.hourly_flow(table).collect()}
    assert found == {hour(0): (12.0, 0.5), hour(1): (13.0, None), hour(2): (14.0, None), hour(3): (15.0, -1.0)}


def test_flow_meets_later_returns(spark):
    closes, flows = [1.0, 2.0, 2.0, 3.0, 3.0], [1.0, None, 0.5, 0.0, -1.0]
    rows = [(1, hour(i), c, f) for i, (c, f) in enumerate(zip(closes, flows))] + [(2, hour(0), 5.0, 1.0)]
    table = spark.createDataFrame(rows, "instrument_id long, hour timestamp, close double, flow double")
    found = {(r.instrument_id, r.lag): (r.n, r.r) for r in FL.flow_correlations(table, 4).collect()}
    # Returns are 1, 0, 0.5 and 0 from the second hour on.
    assert [found[1, lag][0] for lag in range(5)] == [3, 3, 2, 1, 1]
    assert found[1, 0][1] == pytest.approx(28**-0.5)
    assert found[1, 2][1] is None and found[1, 3][1] is None
    assert all(found[2, lag] == (0, None) for lag in range(5))


def test_only_altered_values_are_moves(spark):
    known = [("a", hour(i), v) for i, v in enumerate([3.0, 3.0, 4.0, 4.0, 1.0])] + [("b", hour(2), 9.0)]
    moves = FL.indicator_moves(spark.createDataFrame(known, "indicator string, hour timestamp, value double"))
    assert sorted(tuple(r) for r in moves.collect()) == [("a", hour(2), "up"), ("a", hour(4), "down")]
    closes = [(1, hour(i), float(c)) for i, c in enumerate([1, 1, 2, 3, 3, 6])]
    found = FL.changes_after(spark.createDataFrame(closes, "instrument_id long, hour timestamp, close double"), moves, (1, 2))
    got = {(r.move, r.k): (r.events, r.mean_change, r.rise_share, r.mean_any) for r in found.collect()}
    assert got == {
        ("up", 1): (1, 0.5, 1.0, pytest.approx((0 + 1 + 0.5 + 0 + 1) / 5)),
        ("up", 2): (1, 0.5, 1.0, pytest.approx((1 + 2 + 0.5 + 1) / 4)),
        ("down", 1): (1, 1.0, 1.0, pytest.approx(0.5)),
    }


def test_values_published_after_the_last_hour_are_never_known(spark):
    rows = [(1, "a", hour(0), "3", hour(1), 0), (2, "a", hour(2), "4", hour(9), 0), (3, "b", hour(2), "5", hour(9), 0)]
    feed = spark.createDataFrame(rows, "obs_id long, indicator string, period_start timestamp, value_raw string, published_at timestamp, revision int")
    found = sorted(tuple(r) for r in I.point_in_time(feed, hour(2)).select("indicator", "hour", "value").collect())
    assert found == [("a", hour(1), 3.0), ("a", hour(2), 3.0)]
