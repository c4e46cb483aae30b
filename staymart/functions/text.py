"""Column expressions for name normalisation and dashboard filters."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_name(name: Column) -> Column:
    """Trim and lowercase a name, preserving accents and inner spaces."""
    return F.lower(F.trim(name))


def matches_choice(
    text: Column, choice: str | None, all_tokens: Collection[str] = ()
) -> Column:
    """Check whether `text` equals the user's filter value, ignoring case.

    If `choice` is None, empty or exactly one of `all_tokens`, every row matches, including nulls.
    """
    if not choice or choice in all_tokens:
        return F.lit(True)
    return F.lower(text) == F.lower(F.lit(choice))
