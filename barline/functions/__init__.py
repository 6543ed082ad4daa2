"""Column expressions shared by the operators; all JVM-side built-ins."""

from barline.functions.parsing import (
    coerce_decimal,
    direction_label,
    nan_to_null,
    normalize_side,
    normalize_symbol,
    parse_export_time,
    ratio_return,
    vif_band,
)

__all__ = [
    "coerce_decimal",
    "direction_label",
    "nan_to_null",
    "normalize_side",
    "normalize_symbol",
    "parse_export_time",
    "ratio_return",
    "vif_band",
]
