"""Calendar arithmetic on `yyyy-MM` strings and month names.

Functions that take a `month` expect a valid month string or null: filter with `is_valid_month` or
wrap the argument in `valid_month_or_null` first.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations used in the climate files.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_MONTH_SUFFIXES = [f"-{month:02d}" for month in range(1, 13)]


def is_valid_month(text: Column) -> Column:
    """Check whether `text` is exactly `yyyy-MM`, with year 0001 or later and month 01 to 12."""
    # Nearly every plan runs this check on every row, and a regex would be slower.
    # The cast ensures that the year is numeric; the comparison rejects signs, spaces and 0000.
    return (
        F.substring(text, 5, 4).isin(_MONTH_SUFFIXES)
        & (text > "0001")
        & first_day(text).isNotNull()
    )


def valid_month_or_null(text: Column) -> Column:
    """Return `text` if it is a valid month, otherwise null."""
    return F.when(is_valid_month(text), text)


def require_month(text: Column) -> Column:
    """Return `text` if it is a valid month or null, otherwise fail the job."""
    error = F.raise_error(F.concat(F.lit("not a valid yyyy-MM month: "), text))
    return F.when(text.isNull() | is_valid_month(text), text).otherwise(error)


def year_of(month: Column) -> Column:
    """Extract the year as an integer."""
    return F.substring(month, 1, 4).try_cast("int")


def month_of_year(month: Column) -> Column:
    """Extract the month of the year as an integer from 1 to 12."""
    return F.substring(month, 6, 2).try_cast("int")


def first_day(month: Column) -> Column:
    """Return the first day of the month as a date."""
    return month.try_cast("date")


def month_index(month: Column) -> Column:
    """Convert a month to a sequential index that is continuous across year boundaries."""
    return year_of(month) * 12 + month_of_year(month) - 1


def month_from_index(index: Column) -> Column:
    """Convert a `month_index` back to a `yyyy-MM` string."""
    return F.format_string("%04d-%02d", F.floor(index / 12), index % 12 + 1)


def months_until(month: Column, moment: Column) -> Column:
    """Return the number of calendar months from `month` to the month of a timestamp."""
    return F.year(moment) * 12 + F.month(moment) - 1 - month_index(month)


def month_number(name: Column) -> Column:
    """Map an exact month abbreviation (`Jan` to `Dec`) to 1 to 12, and anything else to null."""
    return F.nullif(F.array_position(F.lit(list(MONTH_NAMES)), name), F.lit(0)).cast(
        "int"
    )


def month_name(number: Column) -> Column:
    """Map a month number (1 to 12) to its abbreviation (`Jan` to `Dec`)."""
    return F.element_at(F.lit(list(MONTH_NAMES)), number)


def two_digits(number: Column) -> Column:
    """Zero-pad a month number to two digits, preserving nulls."""
    return F.lpad(number.cast("string"), 2, "0")


def week_start(moment: Column) -> Column:
    """Return the Monday of a timestamp's week."""
    day = moment.cast("date")
    return F.date_sub(day, F.weekday(day))


def start_of_day(day: date) -> Column:
    """Return midnight on `day` as a `timestamp_ntz`, matching the type of delivery timestamps."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def age(moment: Column) -> Column:
    """Return a sort key that orders timestamps descending, for use inside a struct."""
    return start_of_day(date(2000, 1, 1)) - moment
