"""Exact Jaccard similarity self-join of documents on word shingles, using prefix trees.

The local join is implemented in ``prefix_tree``. This module prunes and partitions the candidate sets for it.
Two sets are linked if their similarity meets the threshold.

1. Prune sets with too many corpus-unique shingles to reach the threshold. This removes most of a corpus.
2. Deduplicate identical sets. Order shingles globally, rarest first, and drop those that occur in only one set.
   Sets that are then equivalent, such as pages from one template, collapse into one weighted node.
3. Apply prefix filtering: linked nodes must share a token within a short prefix of both. Each prefix token is
   assigned to the group of the smallest node that has it, so a node is replicated to a few groups, not one per token.
4. Split groups into blocks of bounded size and run one tree join per block pair. Each join emits a spanning
   forest and link counts, never the pairs. A pair is counted only in the group of its first common token.
5. Merge the forests into connected components.

Counting links requires joining every block pair in a group. Deduplication does not: nodes already known to be
connected need not be compared, so the cost of a near-duplicate cluster is linear in its size.

Shingles are compared by 57-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    signum,
    sort_array,
    struct,
    when,
    xxhash64,
)

from foliotrace.functions.columns import coalesce_zero
from foliotrace.llm.batches import Columns, to_list_array, map_groups, map_texts
from foliotrace.llm.components import roots
from foliotrace.llm.documents import (
    broadcast_if_small,
    drop_rows,
    keep_rows,
    select_keyed_texts,
    with_doc_id,
)
from foliotrace.llm.hashing import (
    NON_WHITESPACE_ALPHABET,
    sizes_to_bounds,
    gram_hashes,
    sorted_unique,
    split_words,
)
from foliotrace.llm.prefix_tree import Block, find_similar_sets
from foliotrace.operators.skew import lookup_exploded, lookup_join
from foliotrace.sources.workspace import Materializer, materialize, scratch_tables

# The six bits above the hash hold a shingle's frequency class, so sorting numerically gives the global order.
HASH_BITS = 57
BLOCK_TOKENS = 1 << 19
BUNDLE_BYTES = 1 << 20
WITNESS_MARGIN = Fraction(3, 2)
VISIT = ("group", "node", "n_tokens", "openers")


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    block_sets: int = 1024,
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than ``shingle_words`` words forms
    one shingle. A null text or one without words has an empty set and matches nothing, not even its duplicates.
    ``block_sets`` controls task size and does not affect the result.

    Returns ``n_shingles``, ``n_links`` (the number of other rows that meet the threshold), ``component_id`` (the
    smallest ``doc_id`` in the connected component) and ``is_first`` (this row has that id, with ties broken by text
    hash). A null id is used only if the component has no other. Duplicate rows link to each other and get
    identical results.
    """
    return _self_join(docs, threshold, shingle_words, block_sets, count_links=True)


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    block_sets: int = 1024,
) -> DataFrame:
    """Keep only the document with the smallest id in each ``near_duplicates`` cluster, preserving all columns.

    If that row is duplicated, one copy is kept. Documents without words belong to no cluster and are all kept.
    """
    linked = _self_join(
        docs, threshold, shingle_words, block_sets, count_links=False
    ).filter(col("n_links") > 0)
    representatives = keep_rows(docs, linked.filter("is_first")).dropDuplicates(
        ["doc_id", "text"]
    )
    return drop_rows(docs, linked).union(representatives)


def _self_join(
    docs: DataFrame,
    threshold: float,
    shingle_words: int,
    block_sets: int,
    count_links: bool,
) -> DataFrame:
    """Run the similarity self-join and assign each row to a connected component.

    If ``count_links`` is false, the components are the same but ``n_links`` only indicates whether a row has any links.
    """
    ratio = Fraction(threshold).limit_denominator(10_000)
    if not 0 < ratio <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    texts = select_keyed_texts(docs)
    with scratch_tables(docs.sparkSession, "jaccard") as store:
        doc_summaries = _prefilter_candidates(texts, shingle_words, ratio, store)
        sets = store(_deduplicate_sets(doc_summaries))
        ranked = store(_rank_shingles(texts, sets, shingle_words, ratio, store))
        nodes = store(
            ranked.groupBy("profile", "size").agg(
                F.min("set_no").alias("node"),
                F.sum("copies").alias("weight"),
                first("tokens").alias("tokens"),
            )
        )
        block_assignments = _assign_blocks(
            store(_assign_prefix_groups(nodes, ratio)), block_sets, settled=lit(False)
        )
        if count_links:
            forests = store(_join_blocks(block_assignments, nodes, ratio))
        else:
            forests = _build_spanning_forests(
                block_assignments, nodes, ratio, block_sets, store
            )
        components = _summarise_components(sets, ranked, nodes, forests, ratio, store)
        representative_key = coalesce("first.row_key", "row_key")
        result = with_doc_id(
            lookup_join(doc_summaries, components, ["digest"], "left"),
            col("size").alias("n_shingles"),
            representative_key["doc_id"].alias("component_id"),
            coalesce_zero("n_links").alias("n_links"),
            (representative_key == col("row_key")).alias("is_first"),
        )
        return materialize(result, "near-duplicates")


def _build_shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    words = split_words(texts, NON_WHITESPACE_ALPHABET)
    shingles = gram_hashes(words.hashes, width)

    def get_shingles(start: int, end: int) -> np.ndarray:
        if end - start >= width:
            return shingles[start : end - width + 1]
        return gram_hashes(words.hashes[start:end], max(end - start, 1))

    shingles_per_text = map(
        get_shingles, words.bounds[:-1].tolist(), words.bounds[1:].tolist()
    )
    return [
        sorted_unique((hashes >> (64 - HASH_BITS)).view(np.int64))
        for hashes in shingles_per_text
    ]


def _arrays_to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(arrays), sizes_to_bounds([len(array) for array in arrays])
    )


def _can_reach_threshold(n_shared: Column, ratio: Fraction) -> Column:
    """Check whether a set is non-empty and its Jaccard upper bound, ``n_shared / size``, meets the threshold."""
    return (col("size") > 0) & (
        n_shared.cast("long") * ratio.denominator >= col("size") * ratio.numerator
    )


def _prefilter_candidates(
    texts: DataFrame, width: int, ratio: Fraction, store: Materializer
) -> DataFrame:
    """Assign each row an id, its shingle set's ``size`` and ``digest``, and a ``may_link`` candidate flag.

    A set can be pruned once it is known to have more unique shingles than the threshold allows, so only part of the
    hash space is counted across all documents. Sets that this fails to prune continue to the next stage.
    """
    hash_cutoff = int(
        min(1, WITNESS_MARGIN * (1 - ratio) + Fraction(1, 100)) * (1 << HASH_BITS)
    )

    def summarise_batch(batch_texts: list[bytes]) -> Columns:
        sets = _build_shingle_sets(batch_texts, width)
        samples = [shingles[: shingles.searchsorted(hash_cutoff)] for shingles in sets]
        return [
            [len(shingles) for shingles in sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            _arrays_to_list_array(samples),
        ]

    summaries = map_texts(
        texts, summarise_batch, "size BIGINT, digest BINARY, witnesses ARRAY<BIGINT>"
    )
    with scratch_tables(texts.sparkSession, "witnesses") as temp_store:
        rows = temp_store(summaries.withColumn("row_no", monotonically_increasing_id()))
        by_shingle = rows.select(
            "row_no", explode("witnesses").alias("shingle")
        ).groupBy("shingle")
        singletons = by_shingle.agg(
            count("*").alias("holders"), F.min("row_no").alias("row_no")
        ).filter("holders = 1")
        with_counts = rows.drop("witnesses").join(
            singletons.groupBy("row_no").count(), "row_no", "left"
        )
        return store(
            with_counts.withColumn(
                "may_link",
                _can_reach_threshold(col("size") - coalesce_zero("count"), ratio),
            ).drop("count")
        )


def _deduplicate_sets(doc_summaries: DataFrame) -> DataFrame:
    sort_key = struct(col("row_key.doc_id").isNull().alias("no_id"), "row_key")
    return (
        doc_summaries.filter("may_link")
        .groupBy("digest", "size")
        .agg(
            F.min("row_no").alias("set_no"),
            count("*").alias("copies"),
            F.min(sort_key).alias("first"),
        )
    )


def _rank_shingles(
    texts: DataFrame, sets: DataFrame, width: int, ratio: Fraction, store: Materializer
) -> DataFrame:
    """Return the sets that can still reach the threshold, with their shared shingles as globally ordered ``tokens``."""
    candidates = texts.join(
        broadcast_if_small(sets.select("first.row_key", "set_no")), "row_key"
    )
    representatives = candidates.select("set_no", "text").dropDuplicates(["set_no"])
    shingled = map_texts(
        representatives,
        lambda batch_texts: [
            _arrays_to_list_array(_build_shingle_sets(batch_texts, width))
        ],
        "shingles ARRAY<BIGINT>",
    )
    postings = store(shingled).select("set_no", explode("shingles").alias("shingle"))
    shared = postings.groupBy("shingle").count().filter(col("count") > 1)
    with_freq_class = lookup_exploded(
        postings,
        shared.select("shingle", floor(log2("count")).alias("class")),
        ["shingle"],
    )
    token = shiftleft("class", HASH_BITS) + col("shingle")
    ordered = with_freq_class.groupBy("set_no").agg(
        sort_array(collect_list(token)).alias("tokens")
    )
    tokens_hash = F.array(xxhash64("tokens"), xxhash64(lit(1), "tokens"))
    return (
        ordered.join(sets.select("set_no", "size", "copies"), "set_no")
        .withColumns(
            {"n_tokens": F.size("tokens").cast("long"), "profile": tokens_hash}
        )
        .filter(_can_reach_threshold(col("n_tokens"), ratio))
    )


def _assign_prefix_groups(nodes: DataFrame, ratio: Fraction) -> DataFrame:
    """Return one row per node and ``group``, with the node's prefix tokens that map to that group as ``openers``."""
    min_overlap = expr(
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}"
    )
    prefix = F.slice("tokens", 1, (col("n_tokens") - min_overlap + 1).cast("int"))
    with_counts = nodes.withColumn("n_tokens", F.size("tokens"))
    prefixes = with_counts.select("node", "n_tokens", explode(prefix).alias("token"))
    token_groups = prefixes.groupBy("token").agg(
        F.min("node").alias("group"), count("*").alias("holders")
    )
    with_group = lookup_exploded(
        prefixes, token_groups.filter("holders > 1").drop("holders"), ["token"]
    )
    return with_group.groupBy("group", "node", "n_tokens").agg(
        collect_list("token").alias("openers")
    )


def _assign_blocks(
    memberships: DataFrame, block_sets: int, settled: Column
) -> DataFrame:
    """Hash-partition each group into ``n_blocks`` blocks, of which the first ``n_open`` are joined with every block.

    Rows where ``settled`` is true need not be compared with each other and go into the remaining blocks. Groups
    with only such rows are dropped.
    """
    # Integer sums are order-independent, so a retried task produces the same block assignments.
    cost = greatest(col("n_tokens"), lit(BLOCK_TOKENS // block_sets))

    def count_blocks(condition: Column) -> Column:
        return least(
            ceil(F.sum(when(condition, cost).otherwise(0)) / BLOCK_TOKENS),
            count_if(condition),
        )

    groups = memberships.groupBy("group").agg(
        count_blocks(~settled).alias("n_open"), count_blocks(settled).alias("n_settled")
    )
    node_hash = xxhash64("node")
    n_open = col("n_open")
    n_settled = col("n_settled")
    block = when(settled, n_open + pmod(node_hash, n_settled)).otherwise(
        pmod(node_hash, n_open)
    )
    return lookup_join(memberships, groups.filter(n_open > 0), ["group"]).select(
        *VISIT, block.alias("block"), n_open, (n_open + n_settled).alias("n_blocks")
    )


def _build_spanning_forests(
    placed: DataFrame,
    nodes: DataFrame,
    ratio: Fraction,
    block_sets: int,
    store: Materializer,
) -> DataFrame:
    """Build spanning forests in two passes, yielding the same components as joining all block pairs.

    The first pass joins one block per group with every block, which connects most of a large cluster. The second
    compares the remaining nodes, skipping pairs within the group's largest component as they are already connected.
    """
    first_pass = store(_join_blocks(placed.withColumn("n_open", lit(1)), nodes, ratio))
    pending = placed.filter(col("block") > 0).select(*VISIT)
    if pending.isEmpty():
        return first_pass
    merged_forest = store(_merge_forests(first_pass, store))
    with_root = lookup_join(pending, merged_forest.drop("linked"), ["node"], "left")
    remaining = store(with_root.withColumn("root", coalesce("root", "node")))
    component_sizes = remaining.groupBy("group", "root").count()
    largest = component_sizes.groupBy("group").agg(
        F.max(struct("count", "root"))["root"].alias("largest")
    )
    reassigned = _assign_blocks(
        lookup_join(remaining, largest, ["group"]),
        block_sets,
        settled=col("root") == col("largest"),
    )
    return merged_forest.unionByName(store(_join_blocks(reassigned, nodes, ratio)))


def _tiles(placed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replicate each node to every ``tile`` it belongs to: a block pair with at least one index below ``n_open``."""
    n_paired_blocks = when(col("block") < col("n_open"), col("n_blocks")).otherwise(
        col("n_open")
    )
    replicated = placed.join(nodes, "node").withColumn(
        "other", explode(sequence(lit(0).cast("long"), n_paired_blocks - 1))
    )
    tile = xxhash64("group", least("block", "other"), greatest("block", "other"))
    side = signum(col("block") - col("other")).cast("int")
    return replicated.select(
        tile.alias("tile"),
        side.alias("side"),
        "node",
        "size",
        "weight",
        "tokens",
        "openers",
    )


def _join_blocks(placed: DataFrame, nodes: DataFrame, ratio: Fraction) -> DataFrame:
    """Join each tile, emitting a row per matched node with its local ``root`` and its ``linked`` document count."""

    def join_tiles(batch: pa.RecordBatch) -> Columns:
        starts = np.unique(batch["tile"].to_numpy(), return_index=True)[1].tolist()
        forests = [
            _join_tile(batch[start:end], ratio)
            for start, end in zip(starts, [*starts[1:], len(batch)])
        ]
        return list(np.concatenate(forests, axis=1))

    return map_groups(
        _tiles(placed, nodes),
        "tile",
        join_tiles,
        "node BIGINT, root BIGINT, linked BIGINT",
        BUNDLE_BYTES,
    )


def _join_tile(tile: pa.RecordBatch, ratio: Fraction) -> np.ndarray:
    """Join one block pair. ``side`` is 0 for a self-join, otherwise -1 for the build side and 1 for the probe side."""
    side, node, size, weight = (
        tile[name].to_numpy() for name in ("side", "node", "size", "weight")
    )
    build_rows = np.flatnonzero(side <= 0)
    probe_rows = np.flatnonzero(side >= 0)
    root = node.copy()
    link_counts = np.zeros(len(tile), np.int64)
    if len(build_rows) and len(probe_rows):
        tokens = [token_list.values.to_numpy() for token_list in tile["tokens"]]
        left, right = (
            Block([tokens[row] for row in rows], size[rows])
            for rows in (build_rows, probe_rows)
        )
        prefix_tokens = tile["openers"].flatten().to_numpy()
        for build_index, probe_indices in find_similar_sets(
            left, right if side.any() else None, prefix_tokens, ratio
        ):
            row, matches = build_rows[build_index], probe_rows[probe_indices]
            link_counts[row] += weight[matches].sum()
            link_counts[matches] += weight[row]
            other_roots = root[matches][root[matches] != root[row]]
            if len(other_roots):
                root[np.isin(root, other_roots) | (root == root[row])] = min(
                    other_roots.min(), root[row]
                )
    return np.stack((node, root, link_counts))[:, link_counts > 0]


def _merge_forests(forests: DataFrame, store: Materializer) -> DataFrame:
    """Merge the forests into one row per node, with ``root`` set to the smallest node in its connected component."""
    link_counts = forests.groupBy("node").agg(F.sum("linked").alias("linked"))
    with_root = link_counts.join(
        roots(forests.select("node", "root"), store), "node", "left"
    )
    return with_root.select("node", coalesce("root", "node").alias("root"), "linked")


def _summarise_components(
    sets: DataFrame,
    ranked: DataFrame,
    nodes: DataFrame,
    forests: DataFrame,
    ratio: Fraction,
    store: Materializer,
) -> DataFrame:
    """For each set ``digest``, return its component's representative row (``first``) and per-document ``n_links``."""
    node_links = nodes.drop("tokens").join(
        _merge_forests(forests, store), "node", "left"
    )
    sets_with_nodes = lookup_join(
        ranked.drop("tokens"), node_links, ["profile", "size"]
    )
    # The intersection of two sets in the same node is exactly the node's tokens.
    siblings_match = (
        col("n_tokens") * (ratio.numerator + ratio.denominator)
        >= col("size") * 2 * ratio.numerator
    )
    n_cross_set_links = coalesce_zero("linked") + when(
        siblings_match, col("weight") - col("copies")
    ).otherwise(0)
    set_links = sets_with_nodes.select(
        "set_no",
        n_cross_set_links.alias("others"),
        coalesce("root", "node").alias("root"),
    )
    set_components = store(
        sets.join(set_links.filter("others > 0"), "set_no", "left").select(
            "digest",
            "first",
            coalesce("root", "set_no").alias("component"),
            (col("copies") - 1 + coalesce_zero("others")).alias("n_links"),
        )
    )
    representatives = set_components.groupBy("component").agg(
        F.min("first").alias("first")
    )
    return lookup_join(
        set_components.drop("first"), representatives, ["component"]
    ).drop("component")
