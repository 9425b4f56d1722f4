"""Numeric parsing for scraped text, and safe arithmetic that returns null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def is_digits(text: Column, max_length: int) -> Column:
    """Check whether `text` consists of 1 to `max_length` ASCII digits. Several times faster than a regex."""
    return F.octet_length(text).between(1, max_length) & (
        F.ltrim(text, F.lit("0123456789")) == ""
    )


def parse_count(value: Column) -> Column:
    """Parse a decimal number as an int, truncating toward zero: `12.7` becomes 12 and `1e1` becomes 10.

    Returns null for non-decimal text and values outside the 32-bit range. Numeric columns are also accepted.
    """
    text = value.cast("string")
    # Spark's casts accept `7d`, `NaN` and `0x1p3` as numbers, and reject invalid text by throwing, which is slow.
    is_decimal = text.rlike(rf"\A *{DECIMAL_NUMBER} *\z")
    number = F.when(is_digits(text, 9), text.cast("int")).when(
        is_decimal, text.cast("double")
    )
    # Spark's codegen extracts a common subexpression into its own method. Unlike `try_cast`, this range check
    # therefore keeps the generated code for many count columns small enough for the JVM to optimize.
    return F.when((number > -(2.0**31) - 1) & (number < 2.0**31), number.cast("int"))


def parse_dollars(text: Column) -> Column:
    """Parse an amount like `$1,250,000` as whole dollars; null unless stripping formatting leaves 1 to 12 digits."""
    digits = F.translate(text, "$, ", "")
    return F.when(is_digits(digits, 12), digits.cast("bigint"))


def band_start(value: Column, width: int) -> Column:
    """Round `value` down to a multiple of `width`. Negative values round toward negative infinity."""
    return F.try_subtract(value, F.pmod(value, F.lit(width)))


def ratio_of_sums(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the aggregate sum(numerator) / sum(denominator); null if either sum is null or the divisor is 0."""
    return F.try_divide(F.sum(numerator), F.sum(denominator))


def log_gamma(x: Column) -> Column:
    """Compute the log-gamma function for positive `x`, accurate to about 1e-9.

    Evaluates Stirling's series at `x + 7` to reach that accuracy, then shifts back using the gamma recurrence.
    """
    z = x + 7
    inverse_square = 1 / (z * z)
    series = (1 / 12 - (1 / 360 - inverse_square / 1260) * inverse_square) / z
    rising_factorial = math.prod((x + offset for offset in range(1, 7)), start=x)
    return (
        (z - 0.5) * F.ln(z)
        - z
        + math.log(math.tau) / 2
        + series
        - F.ln(rising_factorial)
    )
