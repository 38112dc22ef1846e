"""Native column expressions used by the loaders and queries."""

from headway.functions.clock import bad_clock, clock_seconds, format_clock, pad_clock
from headway.functions.values import NULL_MARKERS, NUMBER_PATTERN, clean_text, to_bigint, to_double

__all__ = [
    "NULL_MARKERS", "NUMBER_PATTERN", "bad_clock", "clean_text",
    "clock_seconds", "format_clock", "pad_clock",
    "to_bigint", "to_double",
]
