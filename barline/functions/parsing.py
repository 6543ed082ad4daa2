"""Scalar column expressions: time and number parsing, labels, bands.

Everything here is a plain ``Column`` built from ``pyspark.sql.functions`` so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time layouts the merged export uses for its hour text, tried in this order.
EXPORT_TIME_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss'+00:00'",
    "yyyy-MM-dd HH:mm",
)

# A plain decimal number with optional sign, fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_export_time(c) -> Column:
    """Trimmed hour text to a timestamp (UTC session); NULL when no layout fits."""
    t = F.trim(_col(c))
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(fmt)) for fmt in EXPORT_TIME_FORMATS])


def nan_to_null(c) -> Column:
    """NaN becomes NULL so that aggregates and comparisons skip it."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def coerce_decimal(c) -> Column:
    """Trimmed text read as a decimal number; anything else is NULL.

    Words such as ``NaN``, ``Infinity``, ``<1`` or ``n/a`` are not numbers here,
    so they do not slip through the looser string-to-double cast.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def ratio_return(num, den) -> Column:
    """``num / den - 1``; NULL when the divisor is 0 or either side is NULL."""
    return F.try_divide(_col(num), _col(den)) - F.lit(1.0)


def direction_label(ret) -> Column:
    """1 for a positive return, else 0; NULL stays NULL."""
    return F.when(_col(ret).isNotNull(), (_col(ret) > 0).cast("int"))


def vif_band(vif) -> Column:
    """green below 5, orange from 5 to 10 inclusive, red above 10."""
    v = _col(vif)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v < 5, "green")
        .when(v <= 10, "orange")
        .otherwise("red")
    )


def normalize_symbol(c) -> Column:
    """Symbol text trimmed and upper-cased."""
    return F.upper(F.trim(_col(c)))


def normalize_side(c) -> Column:
    """Aggressor side as ``buy`` / ``sell``; other spellings give NULL."""
    s = F.lower(F.trim(_col(c)))
    return (
        F.when(s.isin("buy", "b"), "buy")
        .when(s.isin("sell", "s"), "sell")
        .otherwise(F.lit(None).cast("string"))
    )
