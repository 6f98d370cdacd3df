"""Scalar column functions: strict casts, time arithmetic, exact rounding."""

from quayside.functions.casts import cast_columns, count_invalid, strict_cast, try_cast_text
from quayside.functions.numeric import checked_decimal, rounded_ratio
from quayside.functions.timing import LoadClock, epoch_seconds, load_clock, seconds_between

__all__ = [
    "LoadClock",
    "cast_columns",
    "checked_decimal",
    "count_invalid",
    "epoch_seconds",
    "load_clock",
    "rounded_ratio",
    "seconds_between",
    "strict_cast",
    "try_cast_text",
]
