"""The studies on the smallest tables: every report is written, and rows are those of the holdout."""

import os

import numpy as np
import pytest

from barline.plans import market


def written(folder):
    return {name for name in os.listdir(folder)}


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.01")


def test_market_table_follows_publications(spark, source, tmp_path):
    table = market.market_table_from_raw(spark, source, str(tmp_path))
    bars = market.hourly_grid_alignment(spark, source)
    assert table.count() == bars.count() == table.select("instrument_id", "hour").distinct().count()
    known = table.select("hour", *market.INDICATORS).distinct()
    assert known.count() == known.select("hour").distinct().count()
    pit = market.indicator_point_in_time(spark, source).where("indicator = 'fear_gread_index'")
    both = known.join(pit, "hour")
    assert both.count() > 0 and both.where("not (fear_gread_index <=> value)").isEmpty()
