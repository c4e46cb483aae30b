"""Column expressions for handling nulls and missing values."""

from collections.abc import Collection
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens treated as missing values when they match an entire CSV field.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def null_if_missing(text: Column, tokens: Collection[str] = MISSING_TOKENS) -> Column:
    """Replace strings that exactly match a missing-value token with null."""
    return F.when(~text.isin(*tokens), text) if tokens else text


def all_not_null(*columns: str) -> Column:
    """Check whether all columns are non-null. Unlike `dropna`, this allows predicate pushdown."""
    return reduce(and_, [F.col(column).isNotNull() for column in columns])
