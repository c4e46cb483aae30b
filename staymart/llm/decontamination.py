"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles. A document can contain the window only
if it contains every shingle, so with shingles ordered by ascending corpus frequency, the prefix
is just the rarest one (Chaudhuri, Ganti and Kaushik 2006; Xiao et al. 2008). Documents are joined
on these prefix tokens, length and position filters prune windows that cannot fit, and the remaining
candidates are verified word by word. Hashes only select candidates, so the result is exact.

The corpus is scanned twice and never shuffled. The benchmark is broadcast to the scans as a
fixed-size bitmap: a larger benchmark sends more shingles to the join, with no false negatives.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymart.llm.row_sets import anti_join_documents, text_hash
from staymart.llm.words import (
    PUNCTUATION_TRANSLATION,
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from staymart.llm.workers import Columns, select_id_and_text, map_blocks
from staymart.sources.scratch import materialize

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    shingle_words: int = 4,
    bitmap_bits: int = 27,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Find the word spans in each document that match a window of any benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A
    window is `window_words` consecutive words of an item, or the whole item if it is shorter. The
    bitmap has 2 ** `bitmap_bits` bits; neither its size nor `shingle_words` affects the result.

    Returns one row per input row, including duplicate rows and null ids, with the id, `n_words`,
    `n_hit`, sorted `item_ids`, `spans` (merged ranges of matched words, zero-based with `end`
    exclusive) and `text_hash`. Null text has no words, and an item with no words has no windows.
    Duplicate items count once. Items with a null id still match but are omitted from `item_ids`.
    If `items` is empty, nothing matches. Other columns are ignored.
    """
    if min(window_words, shingle_words) < 1 or not 6 <= bitmap_bits <= 31:
        raise ValueError(
            "windows and shingles need a word, and bitmap_bits is from 6 to 31"
        )
    corpus = select_id_and_text(documents, id_col, text_col)
    windows = materialize(
        map_blocks(
            select_id_and_text(items, item_id_col, item_text_col),
            partial(
                _extract_item_windows,
                window_words=window_words,
                shingle_words=shingle_words,
            ),
            "item_id long, window string, length long, shingles array<long>",
        )
    )
    width = F.least("length", F.lit(shingle_words))
    widths = [row[0] for row in windows.select(width).distinct().collect()]
    prefixes = materialize(
        _select_rarest_shingles(windows, corpus, widths, bitmap_bits)
    )
    build_probes = partial(
        _build_probes,
        bitmap=_broadcast_bitmap(prefixes, bitmap_bits),
        widths=widths,
        window_words=window_words,
    )
    scanned = materialize(
        map_blocks(
            corpus.withColumns(
                {"row": F.monotonically_increasing_id(), "hash": text_hash("text")}
            ),
            build_probes,
            "row long, id long, text_hash long, n_words long, shingle long, position long, "
            "context_start long, context string",
        )
    )
    hits = materialize(
        _find_occurrences(scanned.filter(F.isnotnull("shingle")), prefixes)
    )
    hit_items = hits.select("row", "window").distinct().join(windows, "window")
    item_ids = hit_items.groupBy("row").agg(
        F.array_sort(F.collect_set("item_id")).alias("ids")
    )
    return (
        scanned.filter(F.isnull("shingle"))
        .join(_merge_spans(hits).join(item_ids, "row"), "row", "left")
        .select(
            F.col("id").alias(id_col),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("ids", F.array()).alias("item_ids"),
            F.coalesce("spans", F.array()).alias("spans"),
            "text_hash",
        )
    )


def remove_contaminated_documents(
    documents: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the documents in which `find_contamination` finds a match, keeping all columns."""
    contamination = find_contamination(
        select_id_and_text(documents, id_col, text_col),
        items,
        window_words,
        id_col="id",
    )
    flagged_keys = materialize(
        contamination.filter(F.col("n_hit") > 0).select("id", "text_hash")
    )
    return anti_join_documents(documents, flagged_keys, id_col, text_col)


def _select_rarest_shingles(
    windows: DataFrame, corpus: DataFrame, widths: Sequence[int], bitmap_bits: int
) -> DataFrame:
    """Return each distinct window with its rarest `shingle` (the prefix token) and its `offset`."""
    exploded = F.posexplode("shingles").alias("offset", "shingle")
    shingles = windows.select("window", "length", exploded)
    count_fn = partial(
        _count_shingles, bitmap=_broadcast_bitmap(shingles, bitmap_bits), widths=widths
    )
    partial_counts = map_blocks(
        corpus.select("text"), count_fn, "shingle long, uses long"
    )
    frequencies = partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    sort_key = F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "shingle", "offset")
    return (
        shingles.join(frequencies, "shingle", "left")
        .groupBy("window", "length")
        .agg(F.min(sort_key).alias("first"))
        .select("window", "length", "first.shingle", "first.offset")
    )


def _find_occurrences(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Find window occurrences: join on the prefix token, check bounds, then verify the text."""
    start = F.col("position") - F.col("offset")
    length = F.col("length")
    is_long_enough = F.col("n_words") >= length
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    candidate = F.slice(
        F.split("context", " "), start - F.col("context_start") + 1, length
    )
    is_match = F.when(
        is_long_enough & in_bounds, F.array_join(candidate, " ") == F.col("window")
    )
    return (
        probes.join(prefixes, "shingle")
        .filter(is_match)
        .select("row", "window", start.alias("start"), (start + length).alias("end"))
    )


def _merge_spans(hits: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent occurrences."""
    window_spec = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hits.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(window_spec))
        .groupBy("row", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )


def _broadcast_bitmap(shingles: DataFrame, bits: int) -> Broadcast:
    """Broadcast a membership bitmap of 2 ** `bits` bits, indexed by each shingle's low bits."""
    bit_index = F.pmod("shingle", F.lit(1 << bits))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap_words = (
        shingles.groupBy(F.shiftright(bit_index, 6)).agg(F.bit_or(bit_mask)).toArrow()
    )
    bitmap = np.zeros(1 << (bits - 6), "<i8")
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width` words starting at each position, even if they cross a text boundary."""
    hashes = word_hashes.copy()
    for shift in range(1, width):
        hashes[:-shift] = hashes[:-shift] * _ODD_MULTIPLIER + word_hashes[shift:]
    return hashes.view(np.int64)


def _filter_shingles(
    words: TokenizedTexts, bitmap: np.ndarray, widths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each width, yield the positions and hashes of shingles that pass the bitmap filter."""
    word_hashes = words.hashes()
    for width in widths:
        hashes = _shingle_hashes(word_hashes, width)
        positions = np.flatnonzero(
            bitmap[(hashes >> 3) & (len(bitmap) - 1)] >> (hashes & 7) & 1
        )
        positions = positions[
            positions + width <= words.bounds[words.owners[positions] + 1]
        ]
        yield positions, hashes[positions]


def _extract_item_windows(
    block: pa.RecordBatch, window_words: int, shingle_words: int
) -> Iterator[Columns]:
    words = split_words(block["text"], PUNCTUATION_TRANSLATION)
    word_hashes = words.hashes()
    window_lengths = np.minimum(words.counts, window_words)
    for length in np.unique(window_lengths[window_lengths > 0]):
        item_indices = np.flatnonzero(window_lengths == length)
        starts = concat_ranges(
            words.bounds[item_indices], words.counts[item_indices] - length + 1
        )
        width = min(length, shingle_words)
        lengths = np.full(len(starts), length)
        shingles = _shingle_hashes(word_hashes, width)[
            concat_ranges(starts, lengths - width + 1)
        ]
        yield {
            "item_id": block["id"].take(words.owners[starts]),
            "window": words.phrases(starts, lengths),
            "length": lengths,
            "shingles": pa.ListArray.from_arrays(
                lengths_to_offsets(lengths - width + 1), shingles
            ),
        }


def _count_shingles(
    block: pa.RecordBatch, bitmap: Broadcast, widths: Sequence[int]
) -> Iterator[Columns]:
    words = split_words(block["text"], PUNCTUATION_TRANSLATION)
    for _, hashes in _filter_shingles(words, bitmap.value, widths):
        shingles, counts = np.unique(hashes, return_counts=True)
        yield {"shingle": shingles, "uses": counts}


def _build_probes(
    block: pa.RecordBatch, bitmap: Broadcast, widths: Sequence[int], window_words: int
) -> Iterator[Columns]:
    """Emit one row per document, plus one per candidate prefix token with its context words."""
    words = split_words(block["text"], PUNCTUATION_TRANSLATION)
    key_columns = {"row": block["row"], "id": block["id"], "text_hash": block["hash"]}
    yield key_columns | {"n_words": words.counts}
    for positions, hashes in _filter_shingles(words, bitmap.value, widths):
        doc_indices = words.owners[positions]
        context_starts = np.maximum(
            positions - window_words + 1, words.bounds[doc_indices]
        )
        context_ends = np.minimum(
            positions + window_words, words.bounds[doc_indices + 1]
        )
        yield {
            "row": block["row"].take(doc_indices),
            "n_words": words.counts[doc_indices],
            "shingle": hashes,
            "position": positions - words.bounds[doc_indices],
            "context_start": context_starts - words.bounds[doc_indices],
            "context": words.phrases(context_starts, context_ends - context_starts),
        }
