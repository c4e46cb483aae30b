"""Group near-duplicate documents by SimHash fingerprint (Charikar 2002) using a Gray-order index.

Fingerprints are deduplicated before the search. Two fingerprints within Hamming distance d match
on at least one of d + 1 bit blocks, so there are d + 1 tables, each rotated to use a different
block as its key prefix. Spark sorts the tables by Gray rank, and tasks index and search segments
of bounded size. When a key spans several segments, as hot keys do, its fragments act as top-level
index nodes: Spark prunes fragment pairs by their shared bits, and tasks search the remaining
candidates. Each search returns a spanning forest rather than all matching pairs, and a connected
components pass merges the forests.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.llm.gray_index import GrayIndex, gray_codes, shared_bits
from staymart.llm.row_sets import semi_join_documents, anti_join_documents, text_hash
from staymart.llm.words import (
    WHITESPACE_TRANSLATION,
    hash_texts,
    concat_ranges,
    split_words,
)
from staymart.llm.workers import (
    Columns,
    select_id_and_text,
    map_blocks,
    map_partitions,
    unique_column_name,
)
from staymart.operators.components import find_connected_components
from staymart.sources.scratch import materialize

SEGMENT_ROWS = 250_000

_SHINGLE_BATCH_SIZE = 500_000
_BITS_OF_BYTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)
_LINKS_SCHEMA = "one long, other long"


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    segment_rows: int = SEGMENT_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates.

    A fingerprint bit is set if it is set in more than half of the text's shingle hashes. Text is
    split on ASCII whitespace, and A-Z is lowercased. Every occurrence of a shingle counts, and a
    text shorter than a shingle is treated as one shingle. Fingerprints match if their Hamming
    distance is at most `max_distance`. `segment_rows` does not affect the result.

    Returns one row per input row, including duplicates, with the id, `fingerprint` (64 bits as a
    bigint) and `component_id`. Null and empty texts have fingerprint 0 and are matched normally.
    Rows with a null id are also matched; `component_id` is null if every id in the group is null.
    Other columns are ignored.
    """
    texts = select_id_and_text(documents, id_col, text_col)
    grouped = _assign_duplicate_groups(texts, shingle_words, max_distance, segment_rows)
    component_ids = materialize(
        grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    )
    labelled = grouped.join(component_ids, "root")
    return labelled.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def deduplicate_documents(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by `near_duplicates`.

    The row with the minimum id is kept, with null ids ordered last. Ties between rows with the
    same id and text are broken arbitrarily.
    """
    texts = select_id_and_text(documents, id_col, text_col)
    rank = F.struct(F.isnull("id").alias("lacks_id"), "id", "text_hash").alias("rank")
    grouped = _assign_duplicate_groups(
        texts, shingle_words, max_distance, SEGMENT_ROWS
    ).select("root", rank)
    groups = grouped.groupBy("root").agg(
        F.min("rank").alias("best"), F.count("*").alias("size")
    )
    duplicates = grouped.join(materialize(groups.filter(F.col("size") > 1)), "root")
    is_best = (F.col("rank") == F.col("best")).alias("is_best")
    key_counts = duplicates.groupBy("rank.id", "rank.text_hash", is_best).count()
    drop_keys = materialize(
        key_counts.filter(~F.col("is_best") | (F.col("count") > 1)).drop("count")
    )
    deduplicated = anti_join_documents(documents, drop_keys, id_col, text_col)
    tied_keys = drop_keys.filter("is_best")
    if tied_keys.isEmpty():
        return deduplicated
    hash_col = unique_column_name(documents, "text_hash")
    tied_rows = semi_join_documents(documents, tied_keys, id_col, text_col).withColumn(
        hash_col, text_hash(text_col)
    )
    return deduplicated.union(
        tied_rows.dropDuplicates([id_col, hash_col]).drop(hash_col)
    )


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Return edges between distinct `fingerprint` values.

    The edges give the same connected components as the set of all pairs within `max_distance`.
    """
    if not 0 <= max_distance < 64 or segment_rows < 1:
        raise ValueError("max_distance must be from 0 to 63, and a segment needs a row")
    tables = _RotationTables(max_distance)
    ranks = fingerprints.select(
        F.posexplode(tables.rotations(fingerprints.fingerprint))
    ).toDF("table", "rank")
    # A code's Gray rank is the prefix XOR of its bits, starting from the most significant.
    for shift in (1, 2, 4, 8, 16, 32):
        ranks = ranks.withColumn(
            "rank", F.shiftrightunsigned("rank", shift).bitwiseXOR(ranks.rank)
        )
    segment_results = materialize(
        map_partitions(
            ranks.orderBy("table", F.col("rank") < 0, "rank"),
            partial(_search_segments, tables=tables, segment_rows=segment_rows),
            f"{_LINKS_SCHEMA}, table int, key long, first long, mask long, pattern long, ranks binary",
        )
    )
    pairs = _fragment_pairs(segment_results.filter(F.isnotnull("table")), max_distance)
    cross_edges = map_blocks(
        pairs, partial(_search_fragment_pairs, tables=tables), _LINKS_SCHEMA
    )
    return (
        segment_results.filter(F.isnotnull("one"))
        .select("one", "other")
        .union(cross_edges)
    )


def _assign_duplicate_groups(
    texts: DataFrame, width: int, max_distance: int, segment_rows: int
) -> DataFrame:
    """Return each row's `id`, `text_hash`, `fingerprint` and connected component `root`."""
    if width < 1:
        raise ValueError("a shingle needs at least one word")
    hashed = texts.withColumn("text_hash", text_hash("text"))
    schema = "id long, text_hash long, fingerprint long"
    fingerprints = materialize(
        map_blocks(hashed, partial(_compute_simhash, width=width), schema)
    )
    distinct_fingerprints = fingerprints.select("fingerprint").distinct()
    roots = find_connected_components(
        link_similar_fingerprints(distinct_fingerprints, max_distance, segment_rows)
    )
    joined = fingerprints.join(roots, F.col("fingerprint") == F.col("node"), "left")
    return materialize(
        joined.withColumn("root", F.coalesce("root", "fingerprint")).drop("node")
    )


@dataclass(frozen=True)
class _RotationTables:
    """Bit rotations such that fingerprints within `distance` share a key in at least one table."""

    distance: int

    @property
    def key_bits(self) -> int:
        return 64 // (self.distance + 1)

    @property
    def key_mask(self) -> int:
        return (1 << 64) - (1 << (64 - self.key_bits))

    def rotations(self, code: Column) -> Column:
        shifts = [table * self.key_bits for table in range(1, self.distance + 1)]
        rotated = [
            F.shiftleft(code, shift).bitwiseOR(F.shiftrightunsigned(code, 64 - shift))
            for shift in shifts
        ]
        return F.array(code, *rotated)

    def links(
        self, table: int, ranks: np.ndarray, across: int | None = None
    ) -> Columns:
        """Return a spanning forest of the matches among sorted ranks, as unrotated fingerprints."""
        codes = gray_codes(ranks)
        shift = table * self.key_bits
        roots = GrayIndex(codes).groups(self.distance, self.key_mask, across)
        fingerprints = (codes >> shift | codes << (-shift % 64)).view(np.int64)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return {"one": fingerprints[non_roots], "other": fingerprints[roots[non_roots]]}


def _fragment_pairs(fragments: DataFrame, max_distance: int) -> DataFrame:
    """Self-join fragments on table and key, prune pairs by shared bits, and attach their ranks."""
    nodes = fragments.select(
        "table", "key", F.struct("first", "mask", "pattern").alias("node")
    )
    low, high = F.col("low"), F.col("high")
    differing_bits = (
        low.pattern.bitwiseXOR(high.pattern).bitwiseAND(low.mask).bitwiseAND(high.mask)
    )
    pairs = (
        nodes.withColumnRenamed("node", "low")
        .join(nodes.withColumnRenamed("node", "high"), ["table", "key"])
        .filter(
            (low.first < high.first) & (F.bit_count(differing_bits) <= max_distance)
        )
        .select("table", low.first.alias("low"), high.first.alias("high"))
    )
    for side in ("low", "high"):
        ranks = fragments.select("table", "first", "ranks").toDF(
            "table", side, f"{side}_ranks"
        )
        pairs = pairs.join(ranks, ["table", side])
    return pairs.repartition("low", "high")


def _compute_simhash(block: pa.RecordBatch, width: int) -> Iterator[Columns]:
    words = split_words(block["text"], WHITESPACE_TRANSLATION)
    widths = np.minimum(words.counts, width)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    offsets = concat_ranges(words.bounds[:-1], shingle_counts)
    votes = np.zeros((len(block), 8, 8))
    for starts in np.split(
        offsets, range(_SHINGLE_BATCH_SIZE, len(offsets), _SHINGLE_BATCH_SIZE)
    ):
        row_indices = words.owners[starts]
        hash_bytes = hash_texts(words.phrases(starts, widths[row_indices])).view(
            np.uint8
        )
        # Building a histogram per byte takes an eighth of the work of counting each bit.
        for byte in range(8):
            histogram = np.bincount(
                row_indices * 256 + hash_bytes[byte::8], minlength=256 * len(block)
            )
            votes[:, byte] += histogram.reshape(-1, 256) @ _BITS_OF_BYTES
    is_set = 2 * votes > shingle_counts[:, None, None]
    fingerprints = np.packbits(is_set).view(np.int64)
    yield {
        "id": block["id"],
        "text_hash": block["text_hash"],
        "fingerprint": fingerprints,
    }


def _split_segments(
    blocks: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Split sorted ranks into segments of at most `size` rows, each from a single table."""
    current_table, buffer = 0, np.empty(0, np.uint64)
    for block in blocks:
        tables = block["table"].to_numpy()
        ranks = block["rank"].to_numpy().view(np.uint64)
        for table in np.unique(tables).tolist():
            if table != current_table and len(buffer):
                yield current_table, buffer
                buffer = buffer[:0]
            current_table = table
            buffer = np.concatenate([buffer, ranks[tables == table]])
            while len(buffer) > size:
                yield current_table, buffer[:size]
                buffer = buffer[size:]
    if len(buffer):
        yield current_table, buffer


def _search_segments(
    blocks: Iterator[pa.RecordBatch], tables: _RotationTables, segment_rows: int
) -> Iterator[Columns]:
    """Yield each segment's edges and fragments for its boundary keys, which may span segments."""
    for table, ranks in _split_segments(blocks, segment_rows):
        yield tables.links(table, ranks)
        keys = ranks & np.uint64(tables.key_mask)
        for key in np.unique(keys[[0, -1]]):
            fragment = ranks[keys == key]
            node = np.array(
                [key, fragment[0], *shared_bits(gray_codes(fragment))]
            ).view(np.int64)
            header = dict(zip(("key", "first", "mask", "pattern"), node[:, None]))
            yield header | {"table": [table], "ranks": [fragment.tobytes()]}


def _search_fragment_pairs(
    block: pa.RecordBatch, tables: _RotationTables
) -> Iterator[Columns]:
    for pair in block.to_pylist():
        low, high = (
            np.frombuffer(pair[side], np.uint64) for side in ("low_ranks", "high_ranks")
        )
        yield tables.links(pair["table"], np.concatenate([low, high]), across=len(low))
