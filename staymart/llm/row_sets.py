"""Apply document-level filtering results to the source rows with semi and anti joins.

The join key is the id plus a hash of the text, so the correct rows match even when ids are null
or duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_hash(text: Column | str) -> Column:
    """Hash a text column, treating null as an empty string."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def semi_join_documents(
    documents: DataFrame, keys_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return the documents that match a row in `keys_df` on `id` and `text_hash`."""
    return _join_documents(documents, keys_df, id_col, text_col, "left_semi")


def anti_join_documents(
    documents: DataFrame, keys_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return the documents that match no row in `keys_df` on `id` and `text_hash`."""
    return _join_documents(documents, keys_df, id_col, text_col, "left_anti")


def _join_documents(
    documents: DataFrame, keys_df: DataFrame, id_col: str, text_col: str, how: str
) -> DataFrame:
    document_hash = text_hash(documents[text_col])
    join_condition = documents[id_col].eqNullSafe(keys_df["id"]) & (
        document_hash == keys_df["text_hash"]
    )
    return documents.join(keys_df, join_condition, how)
