"""Compute exact token counts, distributing large documents across tasks as overlapping chunks.

A tokenizer splits text into pre-tokens using a pattern with no lookbehind and encodes each one
independently. Truncating a text affects only the pre-tokens within a small margin of the end. So
if a chunk matches the full-text encoding, and shares a pre-token boundary with the next chunk
outside both margins, the next chunk also matches from that boundary on. The first chunk matches
from its start, so merging all adjacent chunks at shared boundaries reproduces the full encoding.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Encoding

from staymart.llm.tokenization import encoder_for, broadcast_tokenizer
from staymart.llm.workers import Columns, select_id_and_text, map_blocks
from staymart.operators.frames import union_by_name
from staymart.sources.scratch import materialize

WIDENING_FACTOR = 8
# How far a split pattern looks ahead of a boundary, e.g. to match a contraction such as 'll.
_LOOK_AHEAD_CHARS = 3


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 128,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Count the tokens in each text using a `tokenizers` file, without adding special tokens.

    Texts longer than `chunk_chars` characters are split into chunks that extend `overlap_chars`
    past each split point. If adjacent chunks share no pre-token boundary, e.g. within a very long
    word, the document is retried with larger overlaps, ultimately as a single chunk. Neither size
    affects the token counts.

    Returns one row per input row, including duplicates and null ids, with the id, `n_bytes`
    (UTF-8), `n_tokens` and `n_chunks` (the number of chunks merged). Null text is treated as empty
    and has no tokens. A special token in the text counts as one token. Other columns are ignored.
    """
    if not 0 < 2 * overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and at most half a chunk")
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    texts = select_id_and_text(documents, id_col, text_col).select(
        F.monotonically_increasing_id().alias("row"),
        "id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.make_valid_utf8("text").alias("text"),
    )
    first_pass = materialize(
        map_blocks(
            texts,
            partial(
                _count_single_chunks, definition=definition, chunk_chars=chunk_chars
            ),
            "row long, id long, n_bytes long, n_tokens long, text string",
        )
    )
    counts = [first_pass.drop("text").withColumn("n_chunks", F.lit(1).cast("long"))]
    pending = first_pass.filter(F.isnull("n_tokens")).drop("n_tokens")
    while True:
        counts.append(
            materialize(
                _count_chunked_texts(pending, definition, chunk_chars, overlap_chars)
            )
        )
        unaligned = counts[-1].filter(F.isnull("n_tokens"))
        if unaligned.isEmpty():
            break
        pending = materialize(pending.join(unaligned, "row", "left_semi"))
        overlap_chars *= WIDENING_FACTOR
        chunk_chars = max(chunk_chars, 2 * overlap_chars)
    token_counts = union_by_name(counts).filter(F.isnotnull("n_tokens"))
    return token_counts.select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", "n_chunks"
    )


def _count_chunked_texts(
    texts: DataFrame, definition: Broadcast, size: int, overlap: int
) -> DataFrame:
    """Count tokens in chunks. `n_tokens` is null if any adjacent chunks cannot be aligned."""
    key_schema = "row long, id long, n_bytes long, seam long"
    chunks = map_blocks(
        texts,
        partial(_split_into_chunks, size=size, overlap=overlap),
        f"{key_schema}, text string",
    )
    encoded = map_blocks(
        chunks.repartition("row", "seam"),
        partial(_encode_chunks, definition=definition, size=size, overlap=overlap),
        f"{key_schema}, n_tokens long, head map<long,long>, tail map<long,long>",
    )
    chunk_window = Window.partitionBy("row").orderBy("seam")
    left, right = F.col("left_tail"), F.col("head")
    boundary = F.array_min(F.array_intersect(F.map_keys(left), F.map_keys(right)))
    overlap_tokens = F.try_element_at(left, boundary) + F.try_element_at(
        right, boundary
    )
    net_tokens = F.col("n_tokens") - F.when(F.col("seam") == 0, 0).otherwise(
        overlap_tokens
    )
    return (
        encoded.withColumn("left_tail", F.lag("tail").over(chunk_window))
        .withColumn("added", net_tokens)
        .groupBy("row", "id", "n_bytes")
        .agg(
            F.when(F.every(F.isnotnull("added")), F.sum("added")).alias("n_tokens"),
            F.count("*").alias("n_chunks"),
        )
    )


def _count_single_chunks(
    block: pa.RecordBatch, definition: Broadcast, chunk_chars: int
) -> Iterator[Columns]:
    """Count tokens for texts that fit in one chunk, and pass longer texts through."""
    is_long = pc.greater(pc.utf8_length(block["text"]), chunk_chars)
    short_docs = block.filter(pc.invert(is_long))
    long_docs = block.filter(is_long)
    _, offsets = encoder_for(definition.value).encode(short_docs["text"])
    yield _key_columns(short_docs) | {"n_tokens": np.diff(offsets)}
    yield _key_columns(long_docs) | {"text": long_docs["text"]}


def _split_into_chunks(
    block: pa.RecordBatch, size: int, overlap: int
) -> Iterator[Columns]:
    texts = block["text"].to_pylist()
    splits = [
        (i, offset)
        for i, text in enumerate(texts)
        for offset in range(0, len(text), size)
    ]
    yield _key_columns(block.take([i for i, _ in splits])) | {
        "seam": [offset for _, offset in splits],
        "text": [
            texts[i][max(offset - overlap, 0) : offset + size + overlap]
            for i, offset in splits
        ],
    }


def _encode_chunks(
    block: pa.RecordBatch, definition: Broadcast, size: int, overlap: int
) -> Iterator[Columns]:
    """Encode chunks, counting tokens before each `head` boundary and after each `tail` boundary."""
    encoder = encoder_for(definition.value)
    # Characters this close to a chunk edge may be mistokenized, e.g. in a truncated special token.
    margin = max(map(len, encoder.special_strings), default=0) + _LOOK_AHEAD_CHARS
    tokenizer = encoder.tokenizer
    radius = overlap - margin
    totals, heads, tails = [], [], []
    for split_offset, text in zip(block["seam"].to_pylist(), block["text"].to_pylist()):
        encoding, start = tokenizer.encode(text, add_special_tokens=False), max(
            split_offset - overlap, 0
        )
        head = _pretoken_boundaries(encoding, split_offset - start, radius)
        tail = _pretoken_boundaries(encoding, split_offset + size - start, radius)
        totals.append(len(encoding))
        heads.append([(start + offset, token) for offset, token in head.items()])
        tails.append(
            [(start + offset, len(encoding) - token) for offset, token in tail.items()]
        )
    yield _key_columns(block) | {
        "seam": block["seam"],
        "n_tokens": totals,
        "head": heads,
        "tail": tails,
    }


def _pretoken_boundaries(
    encoding: Encoding, centre: int, radius: int
) -> dict[int, int]:
    """Map each pre-token start offset within `radius` of `centre` to its first token's index."""

    def get_offset(token: int) -> int:
        return encoding.token_to_chars(token)[0]

    tokens = range(1, len(encoding))
    start, end = (
        bisect_left(tokens, centre + delta, key=get_offset)
        for delta in (-radius, radius)
    )
    return {
        get_offset(token): token
        for token in tokens[start:end]
        if encoding.token_to_word(token) != encoding.token_to_word(token - 1)
    }


def _key_columns(block: pa.RecordBatch) -> dict[str, pa.Array]:
    return {name: block[name] for name in ("row", "id", "n_bytes")}
