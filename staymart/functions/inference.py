"""Infer the data type of a string column from all its values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staymart.functions.numbers import is_bigint, is_number


def infer_narrowest_type(text: Column) -> Column:
    """Build an aggregate that returns the name of the narrowest type that fits all values.

    Tries bigint, double, boolean and string, in that order. An empty or all-null column is
    inferred as double.
    """
    return (
        F.when(F.count(text) == 0, "double")
        .when(F.every(text.isNull() | is_bigint(text)), "bigint")
        .when(F.every(is_number(text)), "double")
        .when(F.every(F.lower(text).isin("true", "false")), "boolean")
        .otherwise("string")
    )
