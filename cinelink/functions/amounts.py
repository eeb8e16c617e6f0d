"""Amounts read from text and the ratios built on them.

Spark's own string-to-double cast is lenient: it also reads ``5d``, ``1f`` and ``inf``.
The catalogue rules accept only a plain decimal number (sign, fraction and exponent
allowed, outer white space ignored), so the text is checked with a pattern first and
only then cast. All of it stays in Catalyst expressions and works with ANSI mode on or off.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelink.functions._col import as_col

# A decimal number with optional sign, fraction and exponent, padded by white space.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# The special values accepted when they are wanted: NaN and signed infinities.
SPECIAL_PATTERN = r"^\s*(NaN|[+-]?Infinity)\s*$"

_INF = float("inf")


def read_number(c: "Column | str", special_values: bool = True) -> Column:
    """The double a text reads as, or null when it does not read.

    Commas, words and empty text do not read. With ``special_values`` the texts
    ``NaN``, ``Infinity`` and ``-Infinity`` read as those values. Large values such as
    ``2500000000`` keep their value."""
    text = as_col(c)
    readable = text.rlike(NUMBER_PATTERN)
    if special_values:
        readable = readable | text.rlike(SPECIAL_PATTERN)
    return F.when(readable, F.trim(text).try_cast("double"))


def is_finite(x: Column) -> Column:
    """True for finite doubles, false for NaN, infinities and null."""
    return F.coalesce((x > -_INF) & (x < _INF), F.lit(False))


def finite_amount(c: "Column | str") -> Column:
    """The amount when the text reads as a finite number >= 0, else null."""
    x = read_number(c, special_values=False)
    return F.when(is_finite(x) & (x >= 0), x)


def guarded_ratio(budget: "Column | str", revenue: "Column | str") -> Column:
    """budget / revenue, null when either is null, zero, NaN or infinite."""
    b, r = as_col(budget), as_col(revenue)
    usable = is_finite(b) & is_finite(r) & (b != 0) & (r != 0)
    return F.when(usable, b / r)


def ratio_of_sums(sum_budget: "Column | str", sum_revenue: "Column | str") -> Column:
    """sum_budget / sum_revenue: 0 for a zero numerator, null for a zero divisor."""
    return F.try_divide(as_col(sum_budget), as_col(sum_revenue))
