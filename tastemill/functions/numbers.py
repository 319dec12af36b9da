"""Rounding and number formatting helpers for rankings and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARED_DECIMALS = 9


def round_for_comparison(value: Column | str) -> Column:
    """Round a value for ranking so that floating-point error does not break ties."""
    return F.round(value, COMPARED_DECIMALS)


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that is exact over the full bigint range."""
    return F.call_function("div", dividend, F.lit(divisor))


def cut_to_tenths(value: Column, by_float_division: bool = False) -> Column:
    """Truncate a non-negative value to one decimal place: 4.58 and 4.5 both give 4.5.

    Set `by_float_division` to reproduce Python's `(value // 0.1) / 10`, which turns 4.5 into 4.4,
    for comparison with reports generated using that formula.
    """
    if by_float_division:
        return F.round((value - value % 0.1) / 0.1) / 10
    return F.floor(F.round(value * 10, 6)) / 10


def short_text(value: Column) -> Column:
    """Format a rating-scale value with up to 12 significant digits: '4.0', '3.66666666667'."""
    rounded_half_even = F.when(F.abs(value) >= 1, F.bround(value, 11)).otherwise(value)
    return _drop_trailing_zeros(F.format_string("%.12g", rounded_half_even))


def full_text(value: Column) -> Column:
    """Format a number at full precision, using scientific notation only outside [1e-4, 1e16)."""
    text = value.cast("string")
    needs_fixed_point = (
        text.contains("E") & (F.abs(value) >= 1e-4) & (F.abs(value) < 1e16)
    )
    fixed_point_text = _drop_trailing_zeros(
        text.try_cast("decimal(38,22)").cast("string")
    )
    return F.when(needs_fixed_point, fixed_point_text).otherwise(text)


def _drop_trailing_zeros(text: Column) -> Column:
    return F.regexp_replace(text, r"(\.\d+?)0+(?=e|$)", "$1")
