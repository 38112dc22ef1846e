"""Column expressions that turn raw feed text into typed values.

All of these are native Spark expressions, so conforming a table stays inside
whole-stage code generation and never leaves the JVM. They are written to
behave the same whether or not the session runs in ANSI mode: every parse is a
``try_cast`` guarded by a pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values read as "missing": the default missing-value markers of the
# pandas CSV reader, compared case-sensitively after leading spaces are dropped.
NULL_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# A plain decimal number: optional sign, digits with an optional point or a
# leading point, optional exponent, optional surrounding whitespace.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Drop leading U+0020 spaces and map missing-value markers to null.

    Trailing spaces are kept, as are look-alikes such as ``Na`` or ``none``.
    """
    stripped = F.ltrim(_col(c), F.lit(" "))
    return F.when(~stripped.isin(*NULL_MARKERS), stripped)


def to_bigint(c: Column | str) -> Column:
    """Parse cleaned text as a whole number, else null.

    ``'3.0'`` and ``'1e2'`` are whole and give 3 and 100; ``'3.5'``, ``'x'`` and
    ``'1,000'`` give null. Spark's casts ignore surrounding whitespace, and the
    pattern guard keeps out every spelling a cast would accept but a feed
    never means.
    """
    s = _col(c)
    # A decimal keeps all digits of a bigint; the double notices fractions too small for it.
    exact = s.try_cast("decimal(38,18)")
    whole = F.when((exact % 1 == 0) & (s.try_cast("double") % 1 == 0), exact.try_cast("bigint"))
    # Plain integers (the common case) parse without the pattern check.
    return F.coalesce(s.try_cast("bigint"), F.when(s.rlike(NUMBER_PATTERN), whole))


def to_double(c: Column | str) -> Column:
    """Parse cleaned text as a real number when it is a plain decimal, else null.

    Spellings Java would accept but a feed never means (``1d``, ``0x1p3``,
    ``inf``, ``1,5``) give null.
    """
    s = _col(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
