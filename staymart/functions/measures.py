"""Column expressions for guest ratings and weather station readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive lower bound of the top rating band.
EXCELLENT_RATING = 4.5
# Sentinel value that weather stations report for a missing reading.
MISSING_READING = -99.9


def rating_band(rating: Column) -> Column:
    """Map a guest rating to its dashboard band label. The labels use en dashes (U+2013)."""
    return (
        F.when(rating.isNull(), "Unrated")
        .when(rating < 3.0, "Low (<3.0)")
        .when(rating < 4.0, "Average (3.0–3.99)")
        .when(rating < EXCELLENT_RATING, "Good (4.0–4.49)")
        .otherwise("Excellent (4.5–5.0)")
    )


def null_if_missing_reading(reading: Column) -> Column:
    """Replace the `MISSING_READING` sentinel with null."""
    return F.nullif(reading, F.lit(MISSING_READING))
