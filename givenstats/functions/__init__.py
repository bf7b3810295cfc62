"""Column expressions shared by the feed parser, the build and the reports."""

from givenstats.functions.expressions import (
    classify_member,
    csv_fields,
    digits_within,
    fits_label,
    format_label,
    narrow_total,
    region_key,
    residual_amount,
    share_ratio,
    strip_carriage_return,
    year_from_member,
)

__all__ = [
    "classify_member",
    "csv_fields",
    "digits_within",
    "fits_label",
    "format_label",
    "narrow_total",
    "region_key",
    "residual_amount",
    "share_ratio",
    "strip_carriage_return",
    "year_from_member",
]
