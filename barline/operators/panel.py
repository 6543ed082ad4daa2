"""Hourly panels from the merged export.

The export is wide (one row per feed and hour, a column per instrument
field) and dirty: several time layouts, junk time text, NaN cells, indicator
numbers as text, repeated hours. ``parse_export`` cleans cells;
``hourly_wide`` collapses repeats to one row per (feed_id, ts) with the mean
of the non-null values of each column; ``long_panel`` turns that into
(feed_id, series, field, ts, value) rows.

The collapse is one hash aggregation on (feed_id, ts) with map-side partial
aggregation, so a feed that resends many copies is combined before the
shuffle. A feed holds at most the hours of its span, which bounds every later
per-feed or per-series window.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barline.functions.parsing import coerce_decimal, nan_to_null, parse_export_time
from barline.operators.catalog import (
    INDICATORS,
    close_series,
    column_name,
    export_columns,
    series_columns,
)

PANEL_COLUMNS = ["feed_id", "series", "field", "ts", "value"]
PANEL_DDL = "feed_id bigint, series string, field string, ts timestamp, value double"


def value_columns(df: DataFrame) -> list[str]:
    """Series columns present in an export frame, in frame order."""
    return [c.raw_name for c in series_columns(df.columns)]


class Cell(NamedTuple):
    name: str
    value: Column


def export_cells(df: DataFrame) -> list[Cell]:
    """Every series column as a clean double: prices lose NaN, indicator text is read as a decimal number."""
    indicators = {raw for raw, _ in INDICATORS}
    return [
        Cell(name, nan_to_null(coerce_decimal(F.col(name)) if name in indicators else F.col(name).cast("double")))
        for name in value_columns(df)
    ]


def parse_export(df: DataFrame) -> DataFrame:
    """feed_id, raw datetime, parsed ts, and the clean series columns.

    Rows whose time text does not parse keep ``ts`` NULL.
    """
    cells = [c.value.alias(c.name) for c in export_cells(df)]
    return df.select("feed_id", "datetime", parse_export_time("datetime").alias("ts"), *cells)


def unparseable_rows(df: DataFrame) -> DataFrame:
    """Raw export rows whose time text matches no known layout."""
    return df.filter(parse_export_time("datetime").isNull())


def hourly_wide(df: DataFrame) -> DataFrame:
    """One row per (feed_id, ts): mean of the non-null values of each series column."""
    parsed = parse_export(df).filter(F.col("ts").isNotNull())
    cols = value_columns(df)
    return parsed.groupBy("feed_id", "ts").agg(*[F.avg(c).alias(c) for c in cols])


def long_panel(wide: DataFrame) -> DataFrame:
    """(feed_id, series, field, ts, value) for every non-null cell of a wide panel."""
    cells = [
        F.struct(
            F.lit(c.series).alias("series"),
            F.lit(c.field).alias("field"),
            F.col(c.raw_name).alias("value"),
        )
        for c in series_columns(wide.columns)
    ]
    return (
        wide.select("feed_id", "ts", F.explode(F.array(*cells)).alias("cell"))
        .select("feed_id", "cell.series", "cell.field", "ts", "cell.value")
        .filter(F.col("value").isNotNull())
    )


def hourly_panel(export: DataFrame) -> DataFrame:
    """The long hourly panel straight from a raw export frame."""
    return long_panel(hourly_wide(export))


def close_columns(wide: DataFrame) -> DataFrame:
    """feed_id, ts and one column per close-or-value series, named for the series."""
    by_series = {
        c.series: c.raw_name
        for c in series_columns(wide.columns)
        if c.field in ("close", "value")
    }
    return wide.select(
        "feed_id",
        "ts",
        *[F.col(by_series[s]).alias(column_name(s)) for s in close_series()],
    )


def complete_close_panel(wide: DataFrame) -> DataFrame:
    """Hours at which all 29 close-or-value series have a value."""
    closes = close_columns(wide)
    names = [column_name(s) for s in close_series()]
    return closes.dropna(how="any", subset=names)


def closes_long(panel: DataFrame) -> DataFrame:
    """Close fields of instruments and value fields of indicators."""
    return panel.filter(F.col("field").isin("close", "value"))


def sentiment_features_wide(wide: DataFrame) -> DataFrame:
    """Close-or-value columns on hours where all 29 are present (features and target)."""
    return complete_close_panel(wide)


def all_series_columns() -> list[str]:
    return [c.raw_name for c in export_columns()]
