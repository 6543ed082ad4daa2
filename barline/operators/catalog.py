"""Series catalog: export column names to (series, field, group).

The merged export carries meaning in its column names. They are parsed once
here, by exact text, into a small catalog table; later operators select by
series or group and never by substring.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Coins quoted against USDT, in export order, and their bar fields.
COINS = ("btc", "eth", "bnb", "sol", "xrp", "doge")
BAR_FIELDS = ("open", "high", "low", "close", "volume")

# Commodity futures and equity indices: (name token, ticker token, series, group).
MARKETS = (
    ("cattle", "le_f", "cattle", "commodity"),
    ("corn", "zc_f", "corn", "commodity"),
    ("crude", "cl_f", "crude", "commodity"),
    ("gold", "gc_f", "gold", "commodity"),
    ("silver", "si_f", "silver", "commodity"),
    ("soybeans", "zs_f", "soybeans", "commodity"),
    ("wheat", "zw_f", "wheat", "commodity"),
    ("cac", "fchi", "CAC", "index"),
    ("dax", "gdaxi", "DAX", "index"),
    ("dow", "dji", "Dow", "index"),
    ("euro", "stoxx50e", "EURO", "index"),
    ("ftse", "ftse", "FTSE", "index"),
    ("ibovespa", "bvsp", "IBOVESPA", "index"),
    ("ipc", "mxx", "IPC", "index"),
    ("nasdaq", "ixic", "NASDAQ", "index"),
    ("russell", "rut", "Russell", "index"),
    ("sp", "gspc", "SP", "index"),
    ("sp", "gsptse", "SP_TSE", "index"),
    ("vix", "vix", "VIX", "macro"),
)

# Sentiment and funding indicators: (export column, series).
INDICATORS = (
    ("funding_rate", "funding rt"),
    ("fear_gread_index", "fear greed"),
    ("google_trends_buy_crypto", "G_Trends crypto"),
    ("google_trends_bitcoin", "G_Trends BTC"),
)

# Field spellings in market column names.
MARKET_FIELDS = {"close": "close", "volume": "volume", "vol": "volume"}

_COIN_RE = re.compile(r"^([a-z]+)_usdt_1h_(open|high|low|close|volume)$")
_MARKET_RE = re.compile(r"^([a-z]+)_(close|volume|vol)_([a-z0-9_]+)$")


@dataclass(frozen=True)
class SeriesColumn:
    raw_name: str
    series: str
    field: str
    group: str


def parse_column_name(name: str) -> SeriesColumn | None:
    """Series, field and group of one export column; None when it is not a series."""
    m = _COIN_RE.match(name)
    if m and m.group(1) in COINS:
        return SeriesColumn(name, m.group(1).upper(), m.group(2), "crypto")
    m = _MARKET_RE.match(name)
    if m:
        for token, ticker, series, group in MARKETS:
            if m.group(1) == token and m.group(3) == ticker:
                return SeriesColumn(name, series, MARKET_FIELDS[m.group(2)], group)
    for raw, series in INDICATORS:
        if name == raw:
            return SeriesColumn(name, series, "value", "macro")
    return None


def export_columns() -> list[SeriesColumn]:
    """The series columns of a complete merged export, in export order."""
    cols = []
    for coin in COINS:
        for field in BAR_FIELDS:
            cols.append(parse_column_name(f"{coin}_usdt_1h_{field}"))
    for token, ticker, _series, _group in MARKETS:
        vol = "vol" if token == "vix" else "volume"
        cols.append(parse_column_name(f"{token}_close_{ticker}"))
        cols.append(parse_column_name(f"{token}_{vol}_{ticker}"))
    for raw, _series in INDICATORS:
        cols.append(parse_column_name(raw))
    return cols


def series_columns(columns: list[str]) -> list[SeriesColumn]:
    """Parsed series columns among the given names, in their given order."""
    return [p for p in (parse_column_name(c) for c in columns) if p is not None]


def close_series() -> list[str]:
    """The 29 close-or-value series: 25 instruments and 4 indicators.

    Order: BTC first, then the other coins alphabetically, commodities,
    indices, VIX and the indicators.
    """
    coins = ["BTC"] + sorted(c.upper() for c in COINS if c != "btc")
    markets = [series for _t, _k, series, _g in MARKETS]
    return coins + markets + [series for _raw, series in INDICATORS]


def column_name(series: str) -> str:
    """Wide-panel column name of a series: spaces become underscores."""
    return series.replace(" ", "_")


def group_of(series: str) -> str:
    for col in export_columns():
        if col.series == series:
            return col.group
    raise KeyError(series)


def catalog_frame(spark: SparkSession, columns: list[str]) -> DataFrame:
    """One row per column except feed_id and datetime: raw_name, series, field, group."""
    rows = []
    for name in columns:
        if name in ("feed_id", "datetime"):
            continue
        p = parse_column_name(name)
        rows.append(
            (name, p.series, p.field, p.group) if p else (name, None, None, None)
        )
    return spark.createDataFrame(
        rows, "raw_name string, series string, field string, group string"
    )
