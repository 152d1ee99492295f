"""Column expressions shared by every operator: parsing, derivations, means."""

from flatlens.functions.parsing import (
    MISSING_TOKENS,
    NUMBER_PATTERN,
    is_missing_text,
    parse_count,
    parse_number,
    strip_space,
)
from flatlens.functions.derive import (
    CITY_COUNTRIES,
    classify_flag,
    classify_status,
    country_of,
    floor_position,
    month_start,
    price_per_sqm,
    safe_ratio,
    size_category,
    to_usd,
)
from flatlens.functions.stats import mean, mean_if

__all__ = [
    "MISSING_TOKENS",
    "NUMBER_PATTERN",
    "CITY_COUNTRIES",
    "is_missing_text",
    "parse_count",
    "parse_number",
    "strip_space",
    "classify_flag",
    "classify_status",
    "country_of",
    "floor_position",
    "month_start",
    "price_per_sqm",
    "safe_ratio",
    "size_category",
    "to_usd",
    "mean",
    "mean_if",
]
