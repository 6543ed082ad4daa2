"""Readers for the market sources, each with an explicit schema."""

from barline.sources.market import (
    INDICATOR_FEED_SCHEMA,
    INSTRUMENTS_SCHEMA,
    TRADES_SCHEMA,
    export_schema,
    read_export_csv,
    read_indicator_feed,
    read_instruments,
    read_merged_export,
    read_trades,
    table_path,
)

__all__ = [
    "INDICATOR_FEED_SCHEMA",
    "INSTRUMENTS_SCHEMA",
    "TRADES_SCHEMA",
    "export_schema",
    "read_export_csv",
    "read_indicator_feed",
    "read_instruments",
    "read_merged_export",
    "read_trades",
    "table_path",
]
