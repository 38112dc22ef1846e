"""Service-clock text: padding, parsing to seconds and printing.

GTFS clock values are ``H:MM:SS`` text that may run past ``24:00:00`` for
trips after midnight, so they are kept as text with the hour zero-padded to
two digits; then text order is time order (below 100 hours). Arithmetic uses
seconds since the start of the service day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A paddable clock: three ':'-separated parts whose first (the hour) is an
# integer, surrounding whitespace aside. The rewrite keeps a minus sign only
# for a non-zero hour, drops '+', spaces and leading zeros (one digit stays).
_PADDABLE = r"^\s*(?:\+|(-)(?=0*[1-9])|-)?0*(\d+)\s*(:[^:]*:[^:]*)$"
_SINGLE_DIGIT_HOUR = r"^(\d:[^:]*:[^:]*)$"
_THREE_PARTS = r"^[^:]*:[^:]*:[^:]*$"


def hour_is_integer(c: Column | str) -> Column:
    """True when the text has three ':'-parts and the first is a signed integer."""
    return _col(c).rlike(_PADDABLE)


def bad_clock(c: Column | str) -> Column:
    """True for a clock of three ':'-parts whose hour is not an integer."""
    s = _col(c)
    return s.rlike(_THREE_PARTS) & ~s.rlike(_PADDABLE)


def pad_clock(c: Column | str) -> Column:
    """Zero-pad the hour of an ``H:M:S`` clock to at least two digits.

    ``6:00:00`` and ``006:00:00`` become ``06:00:00``; ``6:5:3`` becomes
    ``06:5:3``; ``25:10:00`` and ``100:00:00`` are unchanged. Text that is not
    three parts with an integer hour (``6:00``, ``x:15:00``) is returned as is.
    The hour is handled as text, so no hour is ever truncated or overflows.
    Two regex rewrites: normalise the hour, then pad a single digit. Text that
    already starts with two digits and a colon is returned as is without any
    regex (the rewrites would reproduce it), which is the common case.
    """
    s = _col(c)
    padded = (F.substring(s, 1, 1).between("0", "9") & F.substring(s, 2, 1).between("0", "9")
              & (F.substring(s, 3, 1) == ":"))
    normalised = F.regexp_replace(s, _PADDABLE, "$1$2$3")
    return F.when(padded, s).otherwise(F.regexp_replace(normalised, _SINGLE_DIGIT_HOUR, "0$1"))


def clock_seconds(c: Column | str) -> Column:
    """Seconds of an ``h:m:s`` clock with three integer parts, else null.

    Each part is an optionally signed integer (surrounding spaces allowed);
    ``try_cast`` rejects anything else, so no regex is needed. The expression
    stays inside generated code. It names its input four times, so filter on
    the result only after an aggregate or window: a filter pushed down through
    the conform projection inlines the parse chain once per reference. Jobs
    here group first and drop unknown times by an aggregate count.
    """
    parts = F.split(_col(c), ":", -1)

    def part(i: int) -> Column:
        return parts.getItem(i).try_cast("bigint")

    seconds = F.try_add(F.try_add(F.try_multiply(part(0), F.lit(3600)),
                                  F.try_multiply(part(1), F.lit(60))), part(2))
    return F.when(F.size(parts) == 3, seconds)


def format_clock(secs: Column | str) -> Column:
    """Print seconds as ``HH:MM:SS`` with at least two hour digits (``25:05:00``)."""
    t = _col(secs)
    return F.format_string("%02d:%02d:%02d", F.floor(t / 3600), F.floor(t % 3600 / 60), t % 60)
