"""Number parsing for the raw extract columns.

All measures arrive as spreadsheet text. Values are parsed as decimals so
sums do not depend on how rows are partitioned; rates are computed on doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(24, 6)

# Plain dot-decimal text: optional minus, digits, optional fraction.
DOT_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# Text a count column accepts: optional sign, digits with optional fraction,
# optional exponent, surrounding spaces allowed.
COUNT_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# What is left of a value after stripping currency and unit text.
STRIPPED_DECIMAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# The same with dots between thousands and a decimal comma.
GROUPED_DECIMAL = r"^-?[0-9]{1,3}(\.[0-9]{3})+(,[0-9]+)?\z"

# Cells that mean "no value" in a sell-in measure.
SELL_IN_NULL_TOKENS = ["-", ""]


def is_blank_measure(c: Column) -> Column:
    """True when a sell-in measure is null, empty or '-'."""
    return c.isNull() | c.isin(*SELL_IN_NULL_TOKENS)


def is_dot_decimal(c: Column) -> Column:
    """True when the text is a plain dot-decimal number."""
    return c.rlike(DOT_DECIMAL)


def dot_decimal(c: Column) -> Column:
    """Dot-decimal text as decimal(24,6); blank or unreadable text gives null."""
    return F.when(is_dot_decimal(c), c.try_cast(AMOUNT_TYPE))


def truncated_count(c: Column) -> Column:
    """Count text as a long, truncated toward zero; unreadable or null gives 0.

    ``3.9`` gives 3, ``-3.9`` gives -3, ``12.9999999`` gives 12, ``1e3`` gives 1000, ``n/d`` gives 0.
    """
    return F.coalesce(_whole_part(c), F.lit(0).cast("bigint"))


def _whole_part(c: Column) -> Column:
    """Integer part of count text: its own digits, so no rounding; text with an exponent goes through a decimal."""
    digits = F.regexp_extract(c, r"^\s*([+-]?[0-9]*)", 1)
    plain = F.when(digits.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(digits.try_cast("bigint"))
    scaled = c.try_cast(DecimalType(38, 18)).try_cast("bigint")
    return F.when(c.rlike(COUNT_TEXT), F.when(c.rlike("[eE]"), scaled).otherwise(plain))


def is_count_text(c: Column) -> Column:
    """True when :func:`truncated_count` reads a number from the text."""
    return _whole_part(c).isNotNull()


def _number_signs(c: Column) -> Column:
    return F.regexp_replace(c, r"[^0-9,.\-]", "")


def stripped_text(c: Column) -> Column:
    """Text with all but digits, ',', '.' and '-' removed and ',' turned into '.'."""
    return F.translate(_number_signs(c), ",", ".")


def stripped_decimal(c: Column) -> Column:
    """Sell-out value text as decimal(24,6), or null when unreadable.

    Currency and unit text is deleted and decimal commas become dots, so
    ``R$ 12,50`` and ``(12,50)`` read 12.5 and ``R$ 1.234`` reads 1.234.
    Thousands separators are not understood: ``1.234,56`` becomes
    ``1.234.56`` and reads null, so such a line is lost downstream.
    """
    s = stripped_text(c)
    return F.when(s.rlike(STRIPPED_DECIMAL), s.try_cast(AMOUNT_TYPE))


def grouped_decimal(c: Column) -> Column:
    """Value text with thousands separators as decimal(24,6): ``R$ 1.234,56`` reads 1234.56. Other text gives null."""
    s = _number_signs(c)
    return F.when(s.rlike(GROUPED_DECIMAL), F.translate(s, ",.", ".").try_cast(AMOUNT_TYPE))


def to_double(c: Column) -> Column:
    """Decimal or integer measure as a double, for rates and shares."""
    return c.cast("double")


def safe_ratio(num: Column, den: Column, on_zero: float | None = None) -> Column:
    """``num / den`` as doubles; ``on_zero`` (default null) when ``den`` is 0 or null."""
    r = F.try_divide(to_double(num), to_double(den))
    if on_zero is None:
        return r
    return F.coalesce(r, F.lit(float(on_zero)))


def round_half_even(x: Column, places: int) -> Column:
    """Round a double by scaling, rounding halves to even, and scaling back."""
    scale = 10.0**places
    return F.rint(x * F.lit(scale)) / F.lit(scale)
