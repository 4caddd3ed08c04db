"""Exact batch top-k search by cosine similarity of term-frequency vectors.

A small query table is broadcast, and the documents are scanned once without a shuffle.

A large query table must be joined to the documents, but joining on shared terms is nearly a cross join,
since "revenue" is in every report. Candidates are therefore pruned as in MaxScore (Turtle and Flood, 1995):

1. Each term's highest-weight documents give every query a threshold, a lower bound on its k-th best score.
2. A query's most frequent terms are skipped as long as their combined maximum contribution is below that
   threshold. Only the remaining, rarer terms generate candidates, which are then scored on all terms.
3. A query that still has many candidates reads each posting list in tiers of descending weight, as in the
   threshold algorithm (Fagin, Lotem and Naor, 2003). It stops once the remaining tiers cannot reach its
   threshold. Each tier is scored in blocks against only the queries that read it.

A long query would match the same document once per shared term, so it skips pruning and is scored against
every document once, in blocks. Queries with identical term frequencies are deduplicated before searching.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_join,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    inline,
    lead,
    lit,
    log2,
    monotonically_increasing_id,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    try_divide,
    when,
)

from foliotrace.functions.columns import coalesce_zero, array_value_counts
from foliotrace.functions.text import has_words, lower_words
from foliotrace.operators import block_search
from foliotrace.operators.block_search import (
    BLOCK_ROWS,
    SCORE_DECIMALS,
    top_k_indices,
    replicate_across_blocks,
    assign_salted_block,
)
from foliotrace.operators.reports import deduplicate_reports
from foliotrace.operators.skew import (
    collect_if_small,
    semi_join,
    lookup_exploded,
    lookup_join,
    top_k,
)
from foliotrace.sources.workspace import materialize, measured_broadcasts

CELLS_PER_MATRIX = 4_000_000
# Lowers the score threshold just enough to keep candidates that tie with it after rounding.
FLOOR_MARGIN = 10.0 ** (1 - SCORE_DECIMALS)
# Joins are cheaper when a query's candidates do not exceed this count or this fraction of the documents.
FEW_CANDIDATES, FEW_CANDIDATES_SHARE = 100, 0.005
# Pruning cost is quadratic in a query's distinct terms, and is worthwhile up to about this many.
MAX_PRUNED_WORDS = 64
# Zero-weight sentinel term added to every text. It produces the hits that share no real term with the query.
ANY_TEXT = ""
# Number of weight quantization bands, and approximate document count of a term's first tier. Later tiers double.
WEIGHT_BANDS, FIRST_TIER_DOCUMENTS = 1_024, 16


def search_reports(queries: DataFrame, reports: DataFrame, k: int = 2) -> DataFrame:
    """Return the top ``k`` reports per distinct ``query_text``, with ``hit_rank``, ``score`` and the report columns."""
    hits = top_documents(
        queries,
        deduplicate_reports(reports).selectExpr("doc_id", "indexed_doc AS text"),
        k,
    )
    hits = materialize(hits, "hits")
    matched_reports = semi_join(reports, hits.select("doc_id"))
    return lookup_join(hits, matched_reports.dropDuplicates(["doc_id"]), ["doc_id"])


def top_documents(
    queries: DataFrame, documents: DataFrame, k: int = 2, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``(query_text, hit_rank, doc_id, score)`` for ``queries(query_text)`` over ``documents(doc_id, text)``.

    Ties resolve to the lowest ``doc_id``. There is no minimum score, so a hit may score 0. Queries and documents
    without words are excluded. The queries are broadcast if there are at most ``block_rows`` distinct ones.
    """
    bag_of_words = array_join(sort_array(lower_words("query_text")), " ").alias("bag")
    texts = (
        queries.select("query_text")
        .distinct()
        .filter(has_words("query_text"))
        .select("query_text", bag_of_words)
    )
    documents = documents.filter(has_words("text"))
    documents = documents.select(
        col("doc_id").alias("id"), lower_words("text").alias("words")
    )
    queries = texts.select(col("query_text").alias("id"), _split_words("bag"))
    collected_queries = collect_if_small(queries, block_rows)
    if collected_queries is None:
        texts = materialize(texts, "queries")
        # Use a fixed-size surrogate key, since the query ID is repeated for every term and candidate.
        distinct_bags = texts.select("bag").distinct()
        distinct_bags = materialize(
            distinct_bags.withColumn("query_id", monotonically_increasing_id()),
            "queries",
        )
        queries = distinct_bags.select(col("query_id").alias("id"), _split_words("bag"))
        # Terms and postings have one row per word, so they are many times larger than their source files.
        with measured_broadcasts(queries.sparkSession):
            hits = block_search.rank_hits(
                _search_pruned(queries, documents, k, block_rows), k
            )
            hits = materialize(
                lookup_join(texts, hits.join(distinct_bags, "query_id"), ["bag"]),
                "hits",
            )
    else:
        schema = block_search.hit_schema(queries, documents)
        hits = block_search.search_by_scan(
            collected_queries, documents, partial(_best_in_block, k=k), schema
        )
        hits = block_search.rank_hits(hits, k).withColumnRenamed(
            "query_id", "query_text"
        )
    return hits.select("query_text", "hit_rank", col("id").alias("doc_id"), "score")


def _split_words(bag_col: str) -> Column:
    return split(bag_col, " ").alias("words")


def _normalized_term_weights(
    words: pa.ChunkedArray, vocabulary: pa.Array
) -> list[np.ndarray]:
    """Return the row index, vocabulary index and weight of each in-vocabulary term, L2-normalized per text."""
    occurrences = pa.table(
        {"row": pc.list_parent_indices(words), "word": pc.list_flatten(words)}
    )
    term_counts = (
        occurrences.group_by(["row", "word"], use_threads=False)
        .aggregate([([], "count_all")])
        .sort_by("row")
    )
    row_indices = term_counts["row"].to_numpy()
    counts = term_counts["count_all"].to_numpy()
    weights = counts / np.sqrt(np.bincount(row_indices, counts**2))[row_indices]
    known_terms = pa.table(
        {
            "row": row_indices,
            "word": pc.index_in(term_counts["word"], vocabulary),
            "weight": weights,
        }
    ).drop_null()
    return [column.to_numpy() for column in known_terms.columns]


def _best_in_block(queries: pa.Table, documents: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` hits within a block of documents."""
    documents = documents.sort_by("id")
    doc_indices = np.empty((len(queries), 0), np.int64)
    scores = np.empty((len(queries), 0))
    if len(queries):
        vocabulary = pc.unique(pc.list_flatten(queries["words"]))
        row_indices, *term_arrays = _normalized_term_weights(
            queries["words"], vocabulary
        )
        query_vectors = list(
            zip(
                *(
                    np.split(values, np.flatnonzero(np.diff(row_indices)) + 1)
                    for values in term_arrays
                )
            )
        )
        batch_size = 1 + CELLS_PER_MATRIX // max(len(vocabulary), len(queries))
        for start in range(0, len(documents), batch_size):
            batch = documents["words"][start : start + batch_size]
            col_indices, term_indices, weights = _normalized_term_weights(
                batch, vocabulary
            )
            term_doc_matrix = np.zeros((len(vocabulary), len(batch)))
            term_doc_matrix[term_indices, col_indices] = weights
            similarities = np.array(
                [
                    query_weights @ term_doc_matrix[term_ids]
                    for term_ids, query_weights in query_vectors
                ]
            )
            batch_top_k = top_k_indices(similarities, k)
            doc_indices = np.hstack([doc_indices, start + batch_top_k])
            scores = np.hstack(
                [scores, np.take_along_axis(similarities, batch_top_k, 1)]
            )
            merged_top_k = top_k_indices(scores, k)
            doc_indices = np.take_along_axis(doc_indices, merged_top_k, 1)
            scores = np.take_along_axis(scores, merged_top_k, 1)
    return block_search.build_hit_table(queries, documents, doc_indices, scores)


def _build_postings(texts: DataFrame) -> DataFrame:
    """Return ``(id, word, weight)`` postings, with term frequencies L2-normalized per text."""
    term_counts = texts.select(
        "id",
        array_value_counts("words")
        .cast("array<struct<word: string, n: double>>")
        .alias("counts"),
    )
    squared_norm = aggregate("counts.n", lit(0.0), lambda acc, n: acc + n * n)
    entries = array_append(
        "counts", struct(lit(ANY_TEXT).alias("word"), lit(0.0).alias("n"))
    )
    # Divide the whole numbers before taking the square root, so that equal weights are bitwise identical.
    exploded_df = term_counts.withColumn("squares", squared_norm).select(
        "id", "squares", inline(entries)
    )
    return exploded_df.selectExpr("id", "word", "sqrt(n * n / squares) AS weight")


def _search_pruned(
    queries: DataFrame, documents: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Return scored candidates that are guaranteed to include each query's top ``k``."""
    # Among duplicate documents, only the k lowest IDs can be hits.
    hashed_documents = documents.withColumn(
        "print", sha2(array_join("words", " "), 256)
    )
    documents = materialize(
        top_k(hashed_documents, ["print"], ["id"], k, "copy_no").select("id", "words"),
        "documents",
    )
    is_long = size(array_distinct("words")) > MAX_PRUNED_WORDS
    queries, long_queries = queries.filter(~is_long), queries.filter(is_long)
    terms = _build_postings(queries).toDF("query_id", "word", "query_weight")
    postings = materialize(
        semi_join(_build_postings(documents), terms.select("word")), "postings"
    )

    def score_candidates(candidates: DataFrame) -> DataFrame:
        candidate_terms = lookup_join(
            candidates.select("query_id", "id").distinct(), terms, ["query_id"]
        )
        matches = lookup_join(candidate_terms, postings, ["id", "word"]).groupBy(
            "query_id", "id"
        )
        return matches.agg(F.sum(col("query_weight") * col("weight")).alias("score"))

    top_postings = top_k(postings, ["word"], [desc("weight"), "id"], k, "place")
    seed_hits = materialize(
        score_candidates(lookup_exploded(terms, top_postings, ["word"])), "seeds"
    )
    probe_plans = materialize(
        _plan_query_probes(terms, postings, seed_hits, k), "routes"
    )

    probes = probe_plans.filter("narrow").select("query_id", inline("probes"))
    hits = seed_hits.unionByName(
        score_candidates(
            lookup_join(postings, probes, ["word"]).filter("weight >= needed")
        )
    )
    broad_queries = probe_plans.filter("NOT narrow").select("query_id", "floor")
    if not broad_queries.isEmpty():
        tiered_hits = _search_tiers(
            queries,
            terms.join(broad_queries, "query_id"),
            postings,
            documents,
            k,
            block_rows,
        )
        hits = hits.unionByName(tiered_hits)
    if not long_queries.isEmpty():
        unpruned_hits = block_search.search_in_grid(
            long_queries, documents, partial(_best_in_block, k=k), block_rows
        )
        hits = hits.unionByName(unpruned_hits)
    return hits.groupBy("query_id", "id").agg(F.max("score").alias("score"))


def _search_tiers(
    queries: DataFrame,
    terms: DataFrame,
    postings: DataFrame,
    documents: DataFrame,
    k: int,
    block_rows: int,
) -> DataFrame:
    """Return each query's top ``k`` hits in every tier not pruned by its threshold (``floor`` in ``terms``)."""
    banded_postings = postings.filter(col("word") != ANY_TEXT).withColumn(
        "band", ceil(col("weight") * WEIGHT_BANDS)
    )
    bands = banded_postings.groupBy("word", "band").agg(
        count("*").alias("documents"), F.max("weight").alias("best")
    )
    cumulative_docs = F.sum("documents").over(
        Window.partitionBy("word").orderBy(desc("band"))
    )
    bands = materialize(
        bands.withColumn(
            "tier", ceil(log2(ceil(cumulative_docs / FIRST_TIER_DOCUMENTS)))
        ),
        "bands",
    )
    tier_keys = ["word", "tier"]
    num_blocks = ceil(F.sum("documents") / block_rows)
    tiers = bands.groupBy(*tier_keys).agg(
        num_blocks.alias("columns"), F.max("best").alias("best")
    )
    next_max_weight = lead("best", default=0.0).over(
        Window.partitionBy("word").orderBy("tier")
    )

    # Reading a tier reduces the term's maximum weight among unread documents by `drop`. The weighted sum of
    # drops over this and all later tiers is therefore an upper bound on the score of any document not yet read.
    remaining_tiers_window = Window.partitionBy("query_id").orderBy(
        desc("tier"), "word"
    )
    query_tiers = lookup_exploded(
        terms, tiers.withColumn("drop", col("best") - next_max_weight), ["word"]
    )
    tier_bounds = query_tiers.withColumn(
        "bound", F.sum(col("query_weight") * col("drop")).over(remaining_tiers_window)
    )
    required_tiers = materialize(
        tier_bounds.filter("bound >= floor").selectExpr(
            "query_id AS id", *tier_keys, "columns"
        ),
        "reads",
    )

    grid = required_tiers.groupBy(*tier_keys, "columns").agg(
        ceil(count("*") / block_rows).alias("rows")
    )
    grid_rows = col("rows")
    grid_cols = col("columns")
    query_blocks = lookup_join(required_tiers.drop("columns"), grid, tier_keys).join(
        queries, "id"
    )
    query_blocks = query_blocks.select(
        "id",
        "words",
        *tier_keys,
        assign_salted_block(grid_rows).alias("row"),
        replicate_across_blocks(grid_cols).alias("column"),
    )
    doc_blocks = lookup_join(
        banded_postings, bands.join(grid, tier_keys), ["word", "band"]
    ).join(documents, "id")
    doc_blocks = doc_blocks.select(
        "id",
        "words",
        *tier_keys,
        replicate_across_blocks(grid_rows).alias("row"),
        assign_salted_block(grid_cols).alias("column"),
    )
    return block_search.search_in_blocks(
        query_blocks,
        doc_blocks,
        [*tier_keys, "row", "column"],
        partial(_best_in_block, k=k),
    )


def _plan_query_probes(
    terms: DataFrame, postings: DataFrame, seed_hits: DataFrame, k: int
) -> DataFrame:
    """Return each query's score threshold (``floor``) and ``probes`` (terms and their minimum required weights).

    ``narrow`` is true if the probes generate few enough candidates to score with joins.
    """
    top_seeds_by_query = top_k(
        seed_hits, ["query_id"], [desc("score")], k, "place"
    ).groupBy("query_id")
    thresholds = top_seeds_by_query.agg((F.min("score") - FLOOR_MARGIN).alias("floor"))
    term_stats = postings.groupBy("word").agg(
        count("*").alias("documents"), F.max("weight").alias("best")
    )

    frequency_window = Window.partitionBy("query_id").orderBy(desc("documents"), "word")
    preceding_window = frequency_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_upper_bound = coalesce_zero(
        F.sum(col("query_weight") * col("best")).over(preceding_window)
    )
    pruning_cols = {
        "place": row_number().over(frequency_window),
        "needed": try_divide(col("floor") - prefix_upper_bound, col("query_weight")),
    }
    ranked_terms = (
        lookup_exploded(terms, term_stats, ["word"])
        .join(thresholds, "query_id")
        .withColumns(pruning_cols)
    )

    # Skip ANY_TEXT, which ranks first, and the second term: a document matching only that term cannot
    # outscore its seed hits.
    should_probe = expr("place > 2 AND needed <= best")
    max_candidates = greatest(
        F.max("documents") * FEW_CANDIDATES_SHARE, lit(FEW_CANDIDATES)
    )
    return ranked_terms.groupBy("query_id", "floor").agg(
        collect_list(when(should_probe, struct("word", "needed"))).alias("probes"),
        (
            F.sum(when(should_probe, col("documents")).otherwise(0)) <= max_candidates
        ).alias("narrow"),
    )
