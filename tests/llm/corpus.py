"""Small synthetic corpora for the tests."""

import random

from tests.helpers import read_records

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "id row score rank root node key word window length offset shard fingerprint text_hash "
    "n_tokens sequence_id site host path rule label kinds vector"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    """Generate random text with skewed word frequencies, punctuation and line breaks."""
    rng = random.Random(seed)
    syllables = "ka lo mi re su ta vé no pi du".split()
    word_ids = [int(vocabulary ** rng.random()) for _ in range(num_words)]
    words = [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_edge_case_documents() -> list[tuple]:
    """Return documents with nulls, empty and long texts, duplicate rows and ids, and rare Unicode."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\x0b\x0c\r "),
        (904, "one"),
        (905, "Two WORDS"),
        (906, "É é \u00a0 e\u0301 İ ΟΔΟΣ 漢字かな 🙂\x00\x1c x\u2003 y\u0085 z"),
        (907, generate_text(7, 30_000)),
        (908, "x" * 20_000),
        (909, generate_text(9, 40)),
        (909, generate_text(9, 40)),
        (910, generate_text(10, 40)),
        (910, generate_text(11, 40)),
        (None, generate_text(12, 40)),
        (None, None),
        (-5, "it's <|endoftext|> they'll  go \n\n on"),
    ]


def table(spark, rows, schema: str = DOCUMENT_SCHEMA):
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema)
    return df.selectExpr(
        "*", *[f"'other' AS `{n}`" for n in CONFLICTING_COLUMNS if n not in df.columns]
    )


def read_sample_documents(data_dir: str) -> list[tuple]:
    """Read the (doc_id, text) pairs from a data directory."""
    return [(row["doc_id"], row["text"]) for row in read_records(data_dir, "documents")]


def lowercase_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def tokenize_on_whitespace(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return [word.decode() for word in lowercase_ascii(text).encode().split()]
