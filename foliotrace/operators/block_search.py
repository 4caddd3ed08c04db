"""Distributed top-k search over blocks of bounded size.

Both the queries and the index have an ``id`` column. A ``BlockSearch`` scores a block of queries against a block
of index entries as one matrix and returns only each query's top hits, as ``(query_id, id, score)``, so the full
set of scored pairs is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64
from pyspark.sql.types import DoubleType, StructType

from foliotrace.operators.skew import top_k

SCORE_DECIMALS = 9
BLOCK_ROWS = 8_192

BlockSearch = Callable[[pa.Table, pa.Table], pa.Table]


def search_by_scan(
    queries: pa.Table, index: DataFrame, search: BlockSearch, schema: StructType
) -> DataFrame:
    """Broadcast one block of queries and scan the index once, without shuffling it."""
    broadcast_queries = index.sparkSession.sparkContext.broadcast(queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from search(broadcast_queries.value, pa.table(batch)).to_batches()

    return index.mapInArrow(search_partition, schema)


def search_in_grid(
    queries: DataFrame, index: DataFrame, search: BlockSearch, block_rows: int
) -> DataFrame:
    """Partition the queries and the index into blocks and search every (query block, index block) pair."""
    query_blocks, index_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, index)
    )
    queries = queries.select(
        "*",
        assign_salted_block(query_blocks).alias("row"),
        replicate_across_blocks(index_blocks).alias("column"),
    )
    index = index.select(
        "*",
        replicate_across_blocks(query_blocks).alias("row"),
        assign_salted_block(index_blocks).alias("column"),
    )
    return search_in_blocks(queries, index, ["row", "column"], search)


def search_in_blocks(
    queries: DataFrame, index: DataFrame, block_key: Sequence[str], search: BlockSearch
) -> DataFrame:
    """Cogroup the queries and the index on the ``block_key`` columns and search within each group."""
    # toDF gives each side new attribute ids, which avoids ambiguous columns when both come from the same table.
    query_groups, index_groups = (
        df.toDF(*df.columns).groupBy(*block_key) for df in (queries, index)
    )
    return query_groups.cogroup(index_groups).applyInArrow(
        lambda left, right: search(left, right), hit_schema(queries, index)
    )


def assign_salted_block(num_blocks: Column | int, *salt_cols: str) -> Column:
    """Assign each row a block number by hashing its id and any salt columns."""
    return pmod(xxhash64("id", *salt_cols), lit(num_blocks))


def replicate_across_blocks(num_blocks: Column | int) -> Column:
    """Explode each row into one copy per block number."""
    return explode(sequence(lit(0), lit(num_blocks).cast("bigint") - 1))


def hit_schema(queries: DataFrame, index: DataFrame) -> StructType:
    """Build the ``(query_id, id, score)`` schema from the id types of the queries and the index."""
    id_schema = (
        StructType()
        .add("query_id", queries.schema["id"].dataType)
        .add("id", index.schema["id"].dataType)
    )
    return id_schema.add("score", DoubleType())


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` rounded scores. Ties go to the lowest index."""
    remaining_scores = scores.round(SCORE_DECIMALS)
    row_indices = np.arange(len(scores))
    top_indices = np.empty((len(scores), min(k, scores.shape[1])), np.int64)
    for rank in range(top_indices.shape[1]):
        top_indices[:, rank] = remaining_scores.argmax(axis=1)
        remaining_scores[row_indices, top_indices[:, rank]] = -np.inf
    return top_indices


def build_hit_table(
    queries: pa.Table, index: pa.Table, top_indices: np.ndarray, scores: np.ndarray
) -> pa.Table:
    """Build a hit table from two matrices with one row per query: positions in ``index`` and their scores."""
    query_ids = queries["id"].take(np.arange(len(queries)).repeat(top_indices.shape[1]))
    return pa.table(
        {
            "query_id": query_ids,
            "id": index["id"].take(top_indices.ravel()),
            "score": scores.ravel(),
        }
    )


def rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's global top ``k`` hits as ``(query_id, hit_rank, id, score)``. Ties go to the lowest id."""
    ranked = top_k(
        hits,
        ["query_id"],
        [F.round("score", SCORE_DECIMALS).desc(), "id"],
        k,
        "hit_rank",
    )
    return ranked.select("query_id", "hit_rank", "id", "score")
