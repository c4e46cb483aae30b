"""Parse numeric strings and round values for reporting."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType

# Capture groups: sign, integer digits, fractional digits and exponent.
_NUMBER = r"\A *+([+-]?)(?=\.?[0-9])([0-9]*+)\.?+([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z"
_WHOLE_NUMBER = r"\A *+[+-]?[0-9]++ *+\z"
_SMALL_DECIMAL = r"\A-?[0-9]{1,20}+(?:\.[0-9]*+)?+\z"

# Any number with this many integer digits overflows a bigint.
_OVERFLOW_DIGITS = 20
# Extra decimal places, so that floating-point summation error cannot affect rounding ties.
_GUARD_PLACES = 8


def is_number(text: Column) -> Column:
    """Check whether `text` is a decimal number. Unlike a cast, rejects `45d`, `NaN` and `inf`."""
    return text.rlike(_NUMBER)


def is_bigint(text: Column) -> Column:
    """Check whether `text` is a 64-bit integer with no decimal point or exponent."""
    return text.rlike(_WHOLE_NUMBER) & text.try_cast("bigint").isNotNull()


def to_double(text: Column) -> Column:
    """Parse a string as a double, returning null if it is non-numeric or overflows."""
    value = text.try_cast("double")
    return F.when(
        text.rlike(_SMALL_DECIMAL) | (is_number(text) & (F.abs(value) < math.inf)),
        value,
    )


def to_integer(text: Column, integer_type: str = "bigint") -> Column:
    """Parse a string as `integer_type`, returning null if it is non-numeric or out of range.

    Truncates toward zero on the string itself, because a double would corrupt 19-digit ids.
    """
    # Wrapping the rare case in a lambda excludes it from codegen. Inlined for a few columns, it
    # would make the generated method too large for the JVM to compile, slowing down every row.
    truncated = F.transform(F.array(text), _integer_part)[0]
    return (
        F.when(text.rlike(_WHOLE_NUMBER), text)
        .when(is_number(text), truncated)
        .try_cast(integer_type)
    )


def _integer_part(number: Column) -> Column:
    sign, integer, fraction, exponent = (
        F.regexp_extract(number, _NUMBER, n) for n in range(1, 5)
    )
    digits = F.ltrim(F.concat(integer, fraction), F.lit("0"))
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("double")) - F.length(
        fraction
    )
    width = F.greatest(
        F.least(F.length(digits) + shift, F.lit(_OVERFLOW_DIGITS)), F.lit(0)
    )
    return F.concat(sign, F.lit("0"), F.rpad(digits, width.cast("int"), "0"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as `data_type`, returning null for invalid values."""
    if isinstance(data_type, IntegralType):
        return to_integer(text, data_type.simpleString())
    if isinstance(data_type, DoubleType):
        return to_double(text)
    return text.try_cast(data_type)


def round_decimal(value: Column, places: int) -> Column:
    """Round a double half away from zero using decimal arithmetic, so that 0.285 gives 0.29."""
    rounded = F.round(value.try_cast(f"decimal(38,{places + _GUARD_PLACES})"), places)
    # A double that overflows the decimal type has no fractional part, so it needs no rounding.
    return F.coalesce(rounded.cast("double"), value)


def sum_of_counts(count: Column | str) -> Column:
    """Sum partial counts, returning 0 rather than null when there are none."""
    return F.coalesce(F.sum(count), F.lit(0))
