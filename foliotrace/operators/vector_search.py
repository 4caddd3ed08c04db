"""Exact and approximate top-k cosine similarity search over a table of vectors.

Both inputs must have ``id`` and ``embedding`` columns, with valid vectors of the same dimension. Results are
``(query_id, hit_rank, id, score)``.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, count, posexplode, when

from foliotrace.operators import block_search
from foliotrace.operators.block_search import (
    BLOCK_ROWS,
    top_k_indices,
    replicate_across_blocks,
    assign_salted_block,
    rank_hits,
)
from foliotrace.operators.embedding import to_list_array, to_matrix, normalize_rows
from foliotrace.operators.skew import collect_if_small, lookup_exploded
from foliotrace.sources.workspace import materialize

QUERIES_PER_PRODUCT = 256
MAX_DIRECTIONS = 64
BUCKETS_PER_BLOCK = 2
MIN_BUCKETS = 8
# Index of the fallback table that skips LSH, and the size of the random blocks it is partitioned into.
UNHASHED, UNHASHED_BLOCK_ROWS = 0, 64


def nearest(
    queries: DataFrame, index: DataFrame, k: int = 2, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each query, breaking ties by lowest id.

    Up to ``block_rows`` queries are broadcast, and the index is scanned once without being shuffled. Larger query
    sets are searched block by block, at a cost proportional to both input sizes; ``nearest_approx`` avoids that.
    """
    queries = queries.select("id", "embedding")
    index = index.select("id", "embedding")
    collected_queries = collect_if_small(queries, block_rows)
    search = partial(_best_in_block, k=k)
    if collected_queries is None:
        return rank_hits(
            block_search.search_in_grid(queries, index, search, block_rows), k
        )
    return rank_hits(
        block_search.search_by_scan(
            collected_queries, index, search, block_search.hit_schema(queries, index)
        ),
        k,
    )


def nearest_approx(
    queries: DataFrame | None,
    index: DataFrame,
    k: int = 2,
    bucket_rows: int = 1_024,
    seed: int = 0,
) -> DataFrame:
    """Find approximate nearest neighbours with exact cosine scores, at a cost nearly linear in the total input size.

    If ``queries`` is None, the index is searched against itself, excluding self-matches.

    Cross-polytope LSH (Andoni et al., 2015) assigns each vector to one bucket in each of a few hash tables, and
    a query searches its own buckets; larger buckets improve recall. Oversized buckets are salted into blocks of
    bounded size. An extra fallback table is partitioned at random, so even outliers get hits.
    """
    buckets = max(MIN_BUCKETS, math.ceil(index.count() / bucket_rows))
    block_rows = BUCKETS_PER_BLOCK * bucket_rows
    bucketed_index = _assign_lsh_buckets(index, buckets, seed)
    bucket_keys = ["table", "bucket"]
    rows_per_block = when(
        col("table") == UNHASHED, max(UNHASHED_BLOCK_ROWS, 4 * k)
    ).otherwise(block_rows)
    grid = bucketed_index.groupBy(*bucket_keys).agg(
        ceil(count("*") / rows_per_block).alias("columns")
    )
    salted_cols = [
        "id",
        "embedding",
        *bucket_keys,
        assign_salted_block(col("columns"), "table").alias("column"),
    ]

    if queries is None:
        blocks = (
            lookup_exploded(bucketed_index, grid, bucket_keys)
            .select(*salted_cols)
            .groupBy(*bucket_keys, "column")
        )
        schema = block_search.hit_schema(index, index)
        hits = blocks.applyInArrow(
            lambda block: _best_in_block(block, block, k + 1), schema
        ).filter("query_id != id")
    else:
        bucketed_queries = _assign_lsh_buckets(queries, buckets, seed)
        grid = grid.join(bucketed_queries.groupBy(*bucket_keys).count(), bucket_keys)
        grid = grid.withColumn("rows", ceil(col("count") / col("columns") / block_rows))
        bucketed_queries = lookup_exploded(bucketed_queries, grid, bucket_keys).select(
            *salted_cols, assign_salted_block(col("rows")).alias("row")
        )
        bucketed_index = lookup_exploded(bucketed_index, grid, bucket_keys).select(
            *salted_cols, replicate_across_blocks(col("rows")).alias("row")
        )
        hits = block_search.search_in_blocks(
            bucketed_queries,
            bucketed_index,
            [*bucket_keys, "column", "row"],
            partial(_best_in_block, k=k),
        )
    # Each query now has at most k + 1 hits per table, so it is safe to repartition by query.
    return rank_hits(
        hits.repartition("query_id")
        .groupBy("query_id", "id")
        .agg(F.max("score").alias("score")),
        k,
    )


def _assign_lsh_buckets(vectors: DataFrame, buckets: int, seed: int) -> DataFrame:
    """Return one row per vector and hash table, with its ``bucket`` out of approximately ``buckets``.

    A bucket id concatenates a few hashes, each identifying the closest of a set of random directions and their
    negations. Each extra hash lowers the collision probability for neighbours, so longer ids use more tables.
    """
    n_hashes = math.ceil(math.log(buckets, 2 * MAX_DIRECTIONS))
    n_directions = round(buckets ** (1 / n_hashes) / 2)
    n_tables = 3 + 2 * n_hashes

    def compute_bucket_ids(embeddings: pa.Array) -> pa.Array:
        matrix = to_matrix(embeddings)
        axes = np.random.default_rng(seed).standard_normal(
            (n_tables, n_hashes, matrix.shape[1], n_directions)
        )
        bucket_ids = np.zeros((len(matrix), n_tables), np.int64)
        for table, hash_idx in np.ndindex(n_tables, n_hashes):
            projections = matrix @ (
                axes[table, hash_idx] / np.linalg.norm(axes[table, hash_idx], axis=0)
            )
            bucket_ids[:, table] = bucket_ids[:, table] * 2 * n_directions + np.hstack(
                [projections, -projections]
            ).argmax(axis=1)
        return to_list_array(np.insert(bucket_ids, UNHASHED, 0, axis=1))

    hashed = vectors.select("id", "embedding")
    hashed = hashed.withColumn(
        "buckets", arrow_udf(compute_bucket_ids, "array<bigint>")("embedding")
    )
    return materialize(hashed, "buckets").select(
        "id", "embedding", posexplode("buckets").alias("table", "bucket")
    )


def _best_in_block(queries: pa.Table, index: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` hits within one block of the index."""
    k, index = min(k, len(index)), index.sort_by("id")
    top_indices = np.empty((len(queries), k), np.int64)
    scores = np.empty((len(queries), k))
    if top_indices.size:
        query_vectors = normalize_rows(to_matrix(queries["embedding"]))
        candidates = normalize_rows(to_matrix(index["embedding"]))
        for start in range(0, len(query_vectors), QUERIES_PER_PRODUCT):
            batch = slice(start, start + QUERIES_PER_PRODUCT)
            top_indices[batch] = top_k_indices(query_vectors[batch] @ candidates.T, k)
            # Unlike the matrix product, this sum's floating-point rounding does not depend on the block's shape.
            scores[batch] = (
                query_vectors[batch, None] * candidates[top_indices[batch]]
            ).sum(axis=2)
    return block_search.build_hit_table(queries, index, top_indices, scores)
