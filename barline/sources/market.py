"""Market sources: merged hourly export, trade prints, instruments, indicators.

Readers of the other tables pass an explicit schema; the export is read as
stored, since its columns change as series come and go.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barline.operators.catalog import INDICATORS, export_columns

TRADES_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("instrument_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("recv_ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("side", T.StringType()),
    ]
)

INSTRUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("instrument_id", T.LongType()),
        T.StructField("raw_name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("asset_group", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("quote_ccy", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
        T.StructField("tick_size", T.DoubleType()),
        T.StructField("notes", T.StringType()),
    ]
)

INDICATOR_FEED_SCHEMA = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("period_start", T.TimestampType()),
        T.StructField("value_raw", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("revision", T.IntegerType()),
    ]
)


def export_schema() -> T.StructType:
    """feed_id, datetime text, a double per instrument field, indicator text."""
    indicator_cols = {raw for raw, _ in INDICATORS}
    fields = [
        T.StructField("feed_id", T.LongType()),
        T.StructField("datetime", T.StringType()),
    ]
    for col in export_columns():
        kind = T.StringType() if col.raw_name in indicator_cols else T.DoubleType()
        fields.append(T.StructField(col.raw_name, kind))
    return T.StructType(fields)


def table_path(source_dir: str, name: str) -> str:
    """Location of one Parquet table inside a source folder."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_merged_export(spark: SparkSession, path: str) -> DataFrame:
    """The export with the columns it holds; new ones show in its catalog and profile."""
    return spark.read.parquet(path)


def read_export_csv(
    spark: SparkSession, path: str, sep: str = ",", schema: T.StructType | None = None
) -> DataFrame:
    """A merged export delivered as delimited text with a header row."""
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .schema(schema or export_schema())
        .csv(path)
    )


def read_trades(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRADES_SCHEMA).parquet(path)


def read_instruments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INSTRUMENTS_SCHEMA).parquet(path)


def read_indicator_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDICATOR_FEED_SCHEMA).parquet(path)
