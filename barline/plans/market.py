"""Trade and indicator jobs: bars, grid alignment, catalog checks, indicator values."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.operators import flow as FL
from barline.operators import indicators as I
from barline.operators import quality as Q
from barline.operators import trades as TR
from barline.plans import common
from barline.session import cut_lineage, work_dir
from barline.sources.tables import merge_by_key, read_table, write_table


def trade_bars_hourly(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly OHLCV bars per instrument, written as a table, with rejected-print counts beside it."""
    out_dir = out_dir or work_dir(spark, "trade_bars")
    trades = common.trades(spark, source_dir)
    write_table(TR.rejection_counts(trades), os.path.join(out_dir, "rejections"))
    bars = TR.hourly_bars(trades).withColumn("day", F.to_date("hour"))
    path = os.path.join(out_dir, "bars")
    write_table(bars, path, ["day"])
    return read_table(spark, path, TR.BAR_DDL)


def hourly_grid_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    return TR.align_to_grid(TR.hourly_bars(common.trades(spark, source_dir)))


def trade_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.duplicate_keys(common.trades(spark, source_dir).select("trade_id"), ["trade_id"])


def trade_print_cleaning(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct priced prints as a clean table; unpriced prints quarantined with a reason."""
    out_dir = out_dir or work_dir(spark, "trade_prints")
    trades = common.trades(spark, source_dir)
    write_table(TR.rejected_prints(trades), os.path.join(out_dir, "quarantine"))
    clean = TR.clean_prints(trades)
    path = os.path.join(out_dir, "prints")
    write_table(clean.withColumn("day", F.to_date("ts")), path, ["day"])
    return read_table(spark, path, clean.schema)


def instrument_catalog_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return TR.clean_catalog(common.instruments(spark, source_dir))


def trade_symbol_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return TR.symbol_mismatches(
        common.trades(spark, source_dir), common.instruments(spark, source_dir)
    )


def indicator_value_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.parse_values(common.indicator_feed(spark, source_dir))


def indicator_latest_values(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest readable value per indicator period, merged into a keyed table."""
    out_dir = out_dir or work_dir(spark, "indicator_latest")
    latest = I.latest_values(common.indicator_feed(spark, source_dir))
    return merge_by_key(
        spark,
        latest,
        os.path.join(out_dir, "latest"),
        keys=["indicator", "period_start"],
        partition_by=["indicator"],
        schema=I.LATEST_DDL,
    )


def indicator_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = common.indicator_feed(spark, source_dir)
    last = feed.agg(F.max("period_start")).first()[0]
    return I.point_in_time(feed, last)


INDICATORS = ("funding_rate", "fear_gread_index", "google_trends_buy_crypto", "google_trends_bitcoin")


def market_table_from_raw(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """One hourly table out of raw prints, the catalog and publications.

    Every hour of an instrument has its close, volume and asset group, and each
    indicator as it was known by the end of that hour. A rerun replaces the table.
    """
    out_dir = out_dir or work_dir(spark, "market_table")
    bars = cut_lineage(TR.align_to_grid(TR.hourly_bars(common.trades(spark, source_dir))))
    feed = common.indicator_feed(spark, source_dir)
    last = max((t for t in (bars.agg(F.max("hour")).first()[0], feed.agg(F.max("period_start")).first()[0]) if t), default=None)
    known = I.point_in_time(feed, last).groupBy("hour").pivot("indicator", list(INDICATORS)).agg(F.first("value"))
    groups = common.instruments(spark, source_dir).select("instrument_id", "asset_group").dropDuplicates(["instrument_id"])
    merged = bars.join(groups, "instrument_id", "left").join(known, "hour", "left")
    merged = merged.select("instrument_id", "hour", "asset_group", "close", "volume", "filled", *INDICATORS)
    path = os.path.join(out_dir, "market")
    write_table(merged, path)
    return read_table(spark, path, merged.schema)


def order_flow_study(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether buying pressure goes with price moves of the same hour or the day after; writes the hourly flow."""
    path = os.path.join(out_dir or work_dir(spark, "order_flow"), "flow")
    flow = FL.hourly_flow(TR.clean_prints(common.trades(spark, source_dir)))
    write_table(flow, path)
    flow = read_table(spark, path, flow.schema)
    hours = TR.align_to_grid(flow).join(flow.select("instrument_id", "hour", "flow"), ["instrument_id", "hour"], "left")
    return FL.flow_correlations(hours)


def sentiment_event_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """What traded prices did in the hour, day and week after a sentiment indicator was known to rise or fall."""
    hours = cut_lineage(TR.align_to_grid(TR.hourly_bars(common.trades(spark, source_dir))).select("instrument_id", "hour", "close"))
    return FL.changes_after(hours, FL.indicator_moves(indicator_point_in_time(spark, source_dir)))
