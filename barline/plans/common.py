"""Shared loading for the jobs: each job takes a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barline.operators import panel as P
from barline.operators.catalog import series_columns
from barline.session import use_utc
from barline.sources.market import (
    read_indicator_feed,
    read_instruments,
    read_merged_export,
    read_trades,
    table_path,
)

#: Fields that hold a series' level: an instrument's close, an indicator's value.
LEVELS = ("close", "value")


def export(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_merged_export(spark, table_path(source_dir, "merged_hours"))


def trades(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_trades(spark, table_path(source_dir, "trades"))


def instruments(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_instruments(spark, table_path(source_dir, "instruments"))


def indicator_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_indicator_feed(spark, table_path(source_dir, "indicator_feed"))


def wide(
    spark: SparkSession, source_dir: str, fields: tuple[str, ...] | None = None, series: tuple[str, ...] | None = None
) -> DataFrame:
    """One row per feed and hour, repeats collapsed.

    With ``fields`` or ``series``, only their columns are read; collapsing the
    rest costs more than everything after it.
    """
    rows = export(spark, source_dir)
    wanted = [
        c.raw_name
        for c in series_columns(rows.columns)
        if (fields is None or c.field in fields) and (series is None or c.series in series)
    ]
    return P.hourly_wide(rows.select("feed_id", "datetime", *wanted))


def panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.long_panel(wide(spark, source_dir))


def closes(spark: SparkSession, source_dir: str, *series: str) -> DataFrame:
    """Long closes of instruments and values of indicators: the named series, or all."""
    return P.long_panel(wide(spark, source_dir, LEVELS, series or None))


def closes_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """A close or value column per series, on every hour."""
    return P.close_columns(wide(spark, source_dir, LEVELS))


def close_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours where all 29 close-or-value series are present, a column per series."""
    return P.complete_close_panel(wide(spark, source_dir, LEVELS))


def closes_where_present(spark: SparkSession, source_dir: str, cols: list[str]) -> DataFrame:
    """feed_id, ts and the named close columns on hours where all of them have values."""
    return closes_wide(spark, source_dir).select("feed_id", "ts", *[f"`{c}`" for c in cols]).dropna(how="any", subset=cols)
