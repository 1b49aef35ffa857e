"""Column expressions: integer date keys and calendar periods."""

from tidemark.functions.keys import decode_date_key, encode_date_key, key_width
from tidemark.functions.periods import (
    UNITS,
    archive_token,
    normalize_unit,
    period_add,
    period_index,
    period_label,
    period_start,
    minute_stamp,
)

__all__ = [
    "UNITS",
    "archive_token",
    "decode_date_key",
    "encode_date_key",
    "key_width",
    "minute_stamp",
    "normalize_unit",
    "period_add",
    "period_index",
    "period_label",
    "period_start",
]
