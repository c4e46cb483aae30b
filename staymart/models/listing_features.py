"""Build model features from listing attributes."""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.functions.text import normalise_name


def latest_attributes(columns: Sequence[str]) -> Column:
    """Aggregate a listing's most recently delivered `columns` into a struct.

    Ties are broken on those columns only, which prevents target leakage.
    """
    return F.max(F.struct("delivered_at", *columns)).dropFields("delivered_at")


def with_features(
    listings: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Mapping[str, Column],
    slots: int,
) -> DataFrame:
    """Add a `features` vector. Feature hashing needs no vocabulary, so it handles unseen values.

    Categorical values ignore case and padding. A null numeric value is treated as zero and sets
    a missing-value indicator.
    """
    inputs = {f"_{name}": normalise_name(F.col(name)) for name in categorical_cols}
    for name, value in numeric_cols.items():
        inputs[f"_{name}"] = value.cast("double")
        inputs[f"_no_{name}"] = F.when(value.isNull(), 1.0)
    hasher = FeatureHasher(
        inputCols=list(inputs), outputCol="features", numFeatures=slots
    )
    return hasher.transform(listings.withColumns(inputs)).drop(*inputs)


def non_negative(value: Column) -> Column:
    """Replace negative values with null, since they are invalid for counts and amounts."""
    return F.when(value >= 0, value)
