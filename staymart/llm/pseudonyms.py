"""Replace PII in text with format-preserving pseudonyms, using only built-in Spark functions.

A pseudonym is a keyed permutation of the value. For a given key, the mapping is one-to-one and
deterministic across documents and runs, and needs no lookup table or shuffle.
Anyone with the key can reverse it.
"""

import hashlib
import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm.feistel import FeistelCipher, bind_once
from staymart.llm.personal_formats import PII_FORMATS
from staymart.llm.workers import unique_column_name

# Spark redacts config entries with "secret" in their name from its logs.
SECRET_CONF_KEY = "spark.staymart.pseudonyms.secret"
PUBLIC_DEMO_KEY = "public trial key"
PII_KINDS = tuple(fmt.kind for fmt in PII_FORMATS)

logger = logging.getLogger(__name__)


def get_session_key(spark: SparkSession) -> str:
    """Return the key from the session config, falling back to an insecure public demo key."""
    if key := spark.conf.get(SECRET_CONF_KEY, None):
        return key
    logger.warning(
        "%s is not set, so anyone can reverse these pseudonyms", SECRET_CONF_KEY
    )
    return PUBLIC_DEMO_KEY


def pseudonymise(
    documents: DataFrame,
    key: str,
    kinds: Collection[str] = PII_KINDS,
    text_col: str = "text",
    kinds_col: str | None = None,
) -> DataFrame:
    """Replace the PII in `text_col` with pseudonyms, keeping all rows and columns.

    Supported `kinds` are email addresses, IBANs, payment cards, US social security numbers, dates
    from 1900 to 2099, IP addresses and phone numbers. Candidates that fail checksum or range
    validation are left unchanged, and pseudonyms pass the same validation. The mapping ignores case
    and separators. Text length and nulls are preserved, and duplicate rows remain identical.

    If set, `kinds_col` is added or overwritten with the kind of each replaced value, in text order.
    Query plans expose a digest that can be used in place of the key, so treat them as secrets too.
    """
    result = _replace_pii(F.col(text_col), key, kinds)
    if kinds_col is None:
        return documents.withColumn(text_col, result["text"])
    temp_col = unique_column_name(documents, f"{kinds_col}_and_text")
    output_cols = {
        text_col: F.col(temp_col)["text"],
        kinds_col: F.col(temp_col)["kinds"],
    }
    return (
        documents.withColumn(temp_col, F.explode(F.array(result)))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def _replace_pii(text: Column, key: str, kinds: Collection[str]) -> Column:
    """Return a struct of the pseudonymised `text` and the PII `kinds` detected."""
    if not key or not kinds or not set(kinds) <= set(PII_KINDS):
        raise ValueError(
            f"a key is needed, and one or more kinds among {', '.join(PII_KINDS)}"
        )
    formats = [fmt for fmt in PII_FORMATS if fmt.kind in kinds]
    digest = F.lit(hashlib.sha256(key.encode()).hexdigest())
    # Two cheap pre-checks: PII never starts mid-word or with a purely alphabetic word.
    pattern = rf"(?<![A-Za-z0-9])(?![A-Za-z]*+[ ,\n])(?:{'|'.join(fmt.pattern for fmt in formats)})"

    def pseudonymise_candidate(candidate: Column) -> Column:
        branches = [
            F.when(
                F.when(candidate.rlike(f"^{fmt.pattern}$"), fmt.is_valid(candidate)),
                F.array(
                    fmt.pseudonym(candidate, FeistelCipher(digest, fmt.kind)),
                    F.lit(fmt.kind),
                ),
            )
            for fmt in formats
        ]
        return F.coalesce(*branches, F.array(candidate, F.lit(None)))

    def build_result(replacements: Column) -> Column:
        segments = F.split(text, pattern, -1)
        parts = F.zip_with(
            segments,
            replacements,
            lambda segment, pair: F.concat_ws("", segment, pair[0]),
        )
        detected_kinds = F.filter(
            F.transform(replacements, lambda pair: pair[1]), F.isnotnull
        )
        return F.struct(
            F.array_join(parts, "").alias("text"), detected_kinds.alias("kinds")
        )

    def replace_candidates(candidates: Column) -> Column:
        return F.when(
            F.size(candidates) > 0,
            bind_once(F.transform(candidates, pseudonymise_candidate), build_result),
        )

    candidates = F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(pattern), 0)
    )
    unchanged = F.struct(
        text.alias("text"), F.array().cast("array<string>").alias("kinds")
    )
    return F.coalesce(bind_once(candidates, replace_candidates), unchanged)
