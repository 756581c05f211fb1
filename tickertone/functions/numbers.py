"""Arithmetic that behaves the same with and without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_DIGITS = 309


def floor_to(value: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of `step`."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide an integer. The result is exact over the full 64-bit range."""
    truncated = F.call_function("div", value, F.lit(divisor))
    return truncated - (value % divisor < 0).cast("long")


def finite_or_null(value: Column | str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    value = F.col(value) if isinstance(value, str) else value
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.when(F.abs(value) < float("inf"), value)


def format_two_decimals(magnitude: Column) -> Column:
    """Format a non-negative double to two decimal places, rounding its exact value half to even.

    Unlike format_string and bround, format_number rounds the exact binary value. It is limited to
    17 digits, so it is applied only to the fractional part.
    """
    integer_part = F.floor(magnitude)
    fraction = F.call_function("format_number", magnitude - integer_part, F.lit("0.00"))
    formatted = (integer_part + fraction.cast("decimal(3,2)")).cast("string")
    formatted_large = F.concat(_format_large_double(magnitude), F.lit(".00"))
    return F.when(magnitude >= 2.0**62, formatted_large).otherwise(formatted)


def _format_large_double(value: Column) -> Column:
    """Return the exact decimal digits of a double that may overflow a long.

    Divide by a power of two so that it fits, then scale back up by doubling an array of digits.
    """

    def double_digits(digits: Column, _: Column) -> Column:
        carries = F.transform(
            F.slice(digits, 2, _MAX_DIGITS), lambda d: (d >= 5).cast("int")
        )
        return F.zip_with(
            digits, carries, lambda d, carry: d * 2 % 10 + F.zeroifnull(carry)
        )

    exponent = F.log2(value).cast("int") - 60
    padded = F.lpad(
        (value / F.pow(2.0, exponent)).cast("long").cast("string"), _MAX_DIGITS, "0"
    )
    steps = F.sequence(F.lit(1), exponent)
    digits = F.aggregate(steps, F.split(padded, "").cast("array<int>"), double_digits)
    return F.ltrim(F.array_join(digits.cast("array<string>"), ""), F.lit("0"))
