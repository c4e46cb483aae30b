"""Exact top-k inner product search using tiled matrix multiplication.

Queries are partitioned into blocks and candidates into shards, both of bounded size. Each task
multiplies one block by one shard in tiles and keeps k candidates per query by partial selection.
Spark then merges each query's lists with a tree reduction, at most `fan_in` lists at a time.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.llm.workers import arrow_schema, ship_library, to_table
from staymart.sources.scratch import materialize

# Target number of vector components per query block or candidate shard, and of scores per tile.
BLOCK_VALUES = 1 << 20
TILE_SCORES = 1 << 21

_TOP_K_SCHEMA = "query_id long, shard long, best array<struct<cost: long, id: long>>"


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component to floor(`scale` * x); return null if any is null or not finite."""
    doubles = vector.cast("array<double>")
    is_finite = F.forall(doubles, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_values: int = BLOCK_VALUES,
    fan_in: int = 32,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to `k` candidates with the highest inner product for each query.

    Vectors hold integers (see `quantise`), so scores are exact; 64-bit overflow raises an error.
    Returns `query_id`, `rank` (1-based), the candidate id and `score`. Ties go to the smaller id.
    Rows with a null id, vector or component are dropped, and shorter vectors are zero-padded.
    Duplicate candidates are kept; queries are deduplicated by id, keeping the minimum vector.
    The result is empty if either input is empty. Other columns are ignored.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    ship_library(queries.sparkSession)
    query_df = (
        _select_valid_vectors(queries, id_col, vector_col)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    query_df, candidate_df = materialize(query_df), _select_valid_vectors(
        candidates, id_col, vector_col
    )
    num_blocks, num_shards = (
        _parts(df, block_values) for df in (query_df, candidate_df)
    )
    schema = arrow_schema(_TOP_K_SCHEMA)

    def search_shard(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return schema.empty_table()
        matches = _shard_top_k(block, shard.sort_by("id"), k, exclude_self)
        shard_ids = pa.repeat(key[1], len(block))
        return to_table(
            {"query_id": block["id"], "shard": shard_ids, "best": matches}, schema
        )

    top_k_lists = (
        _partition_and_replicate(query_df, "block", num_blocks, "shard", num_shards)
        .cogroup(
            _partition_and_replicate(
                candidate_df, "shard", num_shards, "block", num_blocks
            )
        )
        .applyInArrow(search_shard, _TOP_K_SCHEMA)
    )
    while num_shards > 1:
        num_shards = -(-num_shards // fan_in)
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        parent_shard = (F.col("shard") % num_shards).alias("shard")
        top_k_lists = top_k_lists.groupBy("query_id", parent_shard).agg(
            merged.alias("best")
        )
    return top_k_lists.select(
        "query_id", F.posexplode("best").alias("place", "found")
    ).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        F.col("found.id").alias(id_col),
        (-F.col("found.cost")).alias("score"),
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        F.col(id_col).cast("long"), F.col(vector_col).cast("array<long>")
    )
    return vectors.toDF("id", "vector").filter(
        F.isnotnull("id") & F.forall("vector", F.isnotnull)
    )


def _parts(vectors: DataFrame, block_values: int) -> int:
    num_rows, max_dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, -(-num_rows * (max_dim or 1) // block_values))


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
):
    """Hash-partition the rows and replicate them for every partition of the other side."""
    partition_id = F.pmod(F.xxhash64("id", "vector"), F.lit(num_partitions))
    replica_id = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_replicas - 1)))
    return (
        vectors.withColumn(partition_col, partition_id)
        .withColumn(replica_col, replica_id)
        .groupBy("block", "shard")
    )


def _shard_top_k(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Array:
    """Return each query's top `k` candidates in rank order. The shard must be sorted by id."""
    query_ids = block["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()
    queries, candidates = _to_matrices(block["vector"], shard["vector"])
    k = min(k, len(candidate_ids))
    tile_rows = max(1, TILE_SCORES // len(candidate_ids))
    tiles = []
    excluded_cost = np.iinfo(np.int64).max
    for start in range(0, len(queries), tile_rows):
        costs = (-queries[start : start + tile_rows] @ candidates.T).astype(np.int64)
        if exclude_self:
            costs[query_ids[start : start + tile_rows, None] == candidate_ids] = (
                excluded_cost
            )
        thresholds = np.minimum(
            np.partition(costs, k - 1, axis=1)[:, k - 1], excluded_cost - 1
        )
        rows, columns = np.nonzero(costs <= thresholds[:, None])
        columns = columns[np.lexsort((costs[rows, columns], rows))]
        is_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        rows, columns = rows[is_top_k], columns[is_top_k]
        matches = pa.StructArray.from_arrays(
            [costs[rows, columns], candidate_ids[columns]], ["cost", "id"]
        )
        offsets = np.searchsorted(rows, np.arange(len(costs) + 1))
        tiles.append(pa.ListArray.from_arrays(offsets, matches))
    return pa.concat_arrays(tiles)


def _to_matrices(*vector_arrays: pa.ChunkedArray) -> list[np.ndarray]:
    """Build zero-padded matrices of equal width, in the fastest dtype with an exact product."""
    lengths_per_array = [
        pc.list_value_length(vectors).to_numpy() for vectors in vector_arrays
    ]
    max_dim = score_bound = int(max(lengths.max() for lengths in lengths_per_array))
    matrices = []
    for vectors, lengths in zip(vector_arrays, lengths_per_array):
        matrix = np.zeros((len(vectors), max_dim), np.int64)
        matrix[np.arange(max_dim) < lengths[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
        score_bound *= max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        matrices.append(matrix)
    exact_dtype = (
        float if score_bound < 2**53 else np.int64 if score_bound < 2**63 else object
    )
    return [matrix.astype(exact_dtype) for matrix in matrices]
