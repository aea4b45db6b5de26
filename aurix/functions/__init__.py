"""Column expressions shared by every job."""

from aurix.functions.prices import (
    PLAIN_DECIMAL,
    clean_price_text,
    parse_price,
    price_default_int,
    price_trunc_int,
    strip_space,
)
from aurix.functions.stamps import (
    calendar_parts,
    normalize_stamp,
    stamp_date,
    stamp_to_ts,
    utc_date,
    wall_clock,
    format_local,
)
from aurix.functions.changes import direction, safe_pct

__all__ = [
    "PLAIN_DECIMAL",
    "clean_price_text",
    "parse_price",
    "price_default_int",
    "price_trunc_int",
    "strip_space",
    "calendar_parts",
    "normalize_stamp",
    "stamp_date",
    "stamp_to_ts",
    "utc_date",
    "wall_clock",
    "format_local",
    "direction",
    "safe_pct",
]
