"""SimHash fingerprints (Charikar, 2002) and near-duplicate search with permuted block tables (Manku et al., 2007).

Both use built-in functions only. The search is exact:

1. Identical fingerprints are deduplicated into one class, which is assigned to one bucket per table. Fingerprints
   within the radius share at least one bucket.
2. Near-duplicates produce dense buckets and are grouped into clusters, each around a centre. Unclustered classes
   are matched by a self-join on their buckets.
3. Each cluster is assigned its members and the nearby classes that share its buckets. These are compared once
   rather than in every table.
4. A class's ``ring`` is its distance from the cluster centre. Two classes whose distances sum to at most the radius
   must be neighbours, so they are counted from per-distance totals and never compared.
5. The remaining pairs are compared one panel (a batch of fingerprints) at a time and aggregated immediately. Large
   buckets and distance groups are split into tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    array_repeat,
    asc_nulls_last,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from foliotrace.functions.columns import let, coalesce_zero
from foliotrace.llm.documents import broadcast_if_small, select_keyed_texts, with_doc_id
from foliotrace.operators.skew import (
    lookup_exploded,
    lookup_join,
    repartition_across_cores,
)
from foliotrace.sources.workspace import materialize, scratch_tables

BITS = 64
LANE_BITS = 32
BOTH_LANES_MASK = 1 << LANE_BITS | 1
MAX_TERM_WEIGHT = 8
# Replacing one word in 35 gives a Jaccard similarity of 0.75 on five-word shingles. It changes a unigram
# fingerprint by 5 or 6 bits, plus or minus 2, while unrelated texts differ by about 30 bits.
RADIUS = 10
# A tile is replicated once per tile it is paired with. At this size, comparing two takes a few seconds at most.
TILE_SIZE = 8192
# Each segment of the fingerprint has one table per non-zero label, so at most 63.
MAX_LABEL_BITS = 6
# A bucket is dense when its class count exceeds a multiple of the expected random collisions by this many.
DENSE_CLUSTER_SIZE = 128
RANDOM_COLLISION_MARGIN = 8
# Each fingerprint in a panel needs two aggregates, and whole-stage codegen is limited to 100 columns.
PANEL_SIZE = 44
# A class's role in an assigned cluster: a member, a member of another cluster (GUEST), or unclustered (LONER).
MEMBER, GUEST, LONER = range(3)
BUCKET_KEYS = ["table", "prefix"]
CLASS_COLUMNS = ["fingerprint", "n_docs", "first_id"]
PAIR_SIDES = ["one", "other"]


def fingerprints(docs: DataFrame, shingle_words: int = 1) -> DataFrame:
    """Compute a 64-bit ``fingerprint`` of each document's full text, and its total term ``weight``.

    Terms are the distinct lowercased, whitespace-separated words or their shingles; a text shorter than a shingle
    is one term. An edit changes every shingle covering it, so longer shingles need a larger radius than ``RADIUS``.

    A term's weight is its length, capped at ``MAX_TERM_WEIGHT``: stop words are short, and a single long token
    must not dominate. Unlike inverse document frequency, this is independent of the corpus and does not down-weight
    the words of heavily duplicated texts. Each term adds its weight for the bits set in its hash and subtracts it
    for the others, and a fingerprint bit is set if its total is positive.

    Texts with the same terms have the same fingerprint. Null text or text without words has weight 0 and fingerprint 0.
    """

    def build_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        return array_remove(
            transform(
                starts, lambda i: array_join(F.slice(words, i, shingle_words), " ")
            ),
            "",
        )

    words = array_remove(split(lower("text"), r"\s+"), "")
    terms = array_distinct(words if shingle_words == 1 else let(words, build_shingles))
    weight = least(coalesce_zero(F.length("term")), lit(MAX_TERM_WEIGHT))
    weighted_terms = (
        select_keyed_texts(docs)
        .select("row_key.*", posexplode_outer(terms).alias("place", "term"))
        .select(
            "doc_id",
            "text_hash",
            "place",
            xxhash64("term").alias("term"),
            weight.alias("weight"),
        )
    )
    # Each sum packs the totals for two bits into its 32-bit lanes. Terms are aggregated before the shuffle.
    lane_sums = [
        expr(
            f"sum((shiftrightunsigned(term, {bit}) & {BOTH_LANES_MASK}L) * weight) AS lanes{bit}"
        )
        for bit in range(LANE_BITS)
    ]
    bit_totals = weighted_terms.groupBy("doc_id", "text_hash").agg(
        F.sum("weight").alias("votes"),
        count_if(coalesce_zero(col("place")) == 0).alias("copies"),
        *lane_sums,
    )

    def majority_bit_sql(bit: int) -> str:
        set_weight = f"(shiftrightunsigned(lanes{bit % LANE_BITS}, {bit - bit % LANE_BITS}) & {(1 << LANE_BITS) - 1}L)"
        return (
            f"IF({set_weight} - (votes - {set_weight}) > 0, shiftleft(1L, {bit}), 0L)"
        )

    result = bit_totals.select(
        struct("doc_id", "text_hash").alias("row_key"),
        expr(" | ".join(map(majority_bit_sql, range(BITS)))).alias("fingerprint"),
        expr("votes DIV copies").alias("weight"),
        "copies",
    )
    return with_doc_id(
        result.select("*", explode(sequence(lit(1), "copies"))), "fingerprint", "weight"
    )


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / BITS


def near_pairs(
    prints: DataFrame,
    radius: int = RADIUS,
    blocks: int | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each pair of distinct fingerprints within ``radius`` bits once: ``fingerprint``, ``other``, ``distance``.

    ``prints`` is the materialized output of ``fingerprints``, which also maps fingerprints back to documents.
    Documents without terms never match. ``blocks`` (see ``table_masks``) and ``tile_size`` only affect performance.
    """
    masks = table_masks(radius, blocks)
    classes, tiled_buckets = _build_fingerprint_classes(
        prints, radius, masks, tile_size
    )
    assignments, groups = _assign_to_clusters(classes, radius, masks, tile_size)
    left = col("one.fingerprint")
    right = col("other.fingerprint")
    clustered = _join_paired_groups(
        assignments, assignments, _pair_cluster_groups(groups, radius)
    ).filter((distance(left, right) <= radius) & (left < right))
    unclustered = _find_unclustered_pairs(classes, tiled_buckets, radius, masks)
    pairs = clustered.select(left, right.alias("other")).union(
        unclustered.select(left, right)
    )
    return pairs.withColumn("distance", distance(col("fingerprint"), col("other")))


def near_documents(
    prints: DataFrame,
    radius: int = RADIUS,
    blocks: int | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Summarise ``near_pairs`` per document, without storing or shuffling pairs, or enumerating those in a cluster.

    Adds ``n_near``, the number of other rows within ``radius`` bits, and ``first_near_id``, the smallest id among
    them and the row itself. Duplicate rows count as neighbours unless they have no terms.
    """
    masks = table_masks(radius, blocks)
    classes, tiled_buckets = _build_fingerprint_classes(
        prints, radius, masks, tile_size
    )
    directed_pairs = (
        struct(f"{src}.fingerprint", f"{dst}.n_docs", f"{dst}.first_id")
        for src, dst in permutations(PAIR_SIDES)
    )
    unclustered = _find_unclustered_pairs(classes, tiled_buckets, radius, masks).select(
        inline(array(*directed_pairs))
    )
    clustered = _count_cluster_neighbours(classes, radius, masks, tile_size)
    totals = _aggregate_totals(
        _filter_unclustered(classes).unionByName(unclustered).unionByName(clustered),
        "fingerprint",
    )
    has_terms = col("weight") > 0
    return with_doc_id(
        lookup_join(
            prints.select("row_key", "fingerprint", "weight"),
            totals,
            ["fingerprint"],
            "left",
        ),
        "fingerprint",
        coalesce_zero(when(has_terms, col("n_docs") - 1)).alias("n_near"),
        when(has_terms, col("first_id"))
        .otherwise(col("row_key.doc_id"))
        .alias("first_near_id"),
    )


def table_masks(radius: int, blocks: int | None = None) -> list[int]:
    """Return the prefix bits of each permuted table as a signed mask. Masking is equivalent to permuting.

    Fingerprints within ``radius`` bits differ in at most ``radius`` of their ``blocks``, so there is one table per
    combination of that many blocks. A large radius gives short keys: 12 blocks at radius 10 produce 66 tables, which
    compare 1 in 25 pairs of random fingerprints. The default therefore uses single-bit blocks selected by a covering
    code. At radius 10 this produces 94 tables with keys of at least 16 bits, which compare 1 in 700 pairs.
    """
    if not 0 <= radius < (BITS if blocks is None else blocks) <= BITS:
        raise ValueError(f"blocks must be above radius and at most {BITS}.")
    masks = (
        _covering_masks(radius)
        if blocks is None
        else map(sum, combinations(_block_masks(blocks), blocks - radius))
    )
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def _split_range(length: int, n_parts: int) -> list[range]:
    return [
        range(length * part // n_parts, length * (part + 1) // n_parts)
        for part in range(n_parts)
    ]


def _block_masks(blocks: int) -> list[int]:
    return [sum(1 << bit for bit in block) for block in _split_range(BITS, blocks)]


def _covering_masks(radius: int) -> Iterator[int]:
    """Yield masks such that any set of ``radius`` bits is disjoint from at least one mask (Pagh, 2016).

    The bits of each segment get fixed-width labels, and each table selects the bits whose label has odd parity when
    ANDed with the table's label. For any set of fewer bits than that width, some table has even parity with all of
    them. The widths sum to more than ``radius``, so at least one segment has fewer differing bits than its width.
    """
    n_segments = radius // MAX_LABEL_BITS + 1
    for bits, width in zip(
        _split_range(BITS, n_segments), map(len, _split_range(radius + 1, n_segments))
    ):
        labels = range((1 << width) - 1, 0, -1)
        for table_label in labels:
            yield sum(
                1 << bit
                for i, bit in enumerate(bits)
                if (labels[i % len(labels)] & table_label).bit_count() % 2
            )


def _aggregate_totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("n_docs").alias("n_docs"), F.min("first_id").alias("first_id")
    )


def _assign_buckets(classes: DataFrame, masks: list[int]) -> DataFrame:
    """Explode each class into one row per ``table``, with its bucket ``prefix`` in that table."""
    entries = repartition_across_cores(classes).select(
        "*", posexplode(lit(masks).cast("array<bigint>")).alias("table", "mask")
    )
    return entries.withColumn(
        "prefix", col("fingerprint").bitwiseAND(col("mask"))
    ).drop("mask")


def _build_fingerprint_classes(
    prints: DataFrame, radius: int, masks: list[int], tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return distinct fingerprints with ``n_docs``, ``first_id`` and cluster ``centre`` (if any), and tiled buckets.

    A bucket is split into ``n_tiles`` tiles if it has more than ``tile_size`` unclustered classes.

    A dense bucket's bitwise majority is a candidate centre for its classes within ``radius`` bits. Each class takes
    the candidate with the highest support, and a cluster is kept if it fills a panel. This heuristic only affects
    performance: any other clustering would give the same neighbours.
    """
    majority = " | ".join(
        f"IF(avg(getbit(fingerprint, {bit})) > 0.5, shiftleft(1L, {bit}), 0L)"
        for bit in range(BITS)
    )
    with scratch_tables(prints.sparkSession, "crowds") as store:
        grouped = prints.filter(col("weight") > 0).groupBy("fingerprint")
        classes = store(
            grouped.agg(count("*").alias("n_docs"), F.min("doc_id").alias("first_id"))
        )
        entries = _assign_buckets(classes, masks).select("fingerprint", *BUCKET_KEYS)
        expected_collisions = classes.count() >> min(
            (mask % (1 << BITS)).bit_count() for mask in masks
        )
        is_dense = col("count") > min(
            tile_size,
            DENSE_CLUSTER_SIZE + RANDOM_COLLISION_MARGIN * expected_collisions,
        )
        dense_buckets = store(
            entries.groupBy(*BUCKET_KEYS).count().filter(is_dense).drop("count")
        )

        dense_entries = store(
            entries.join(broadcast_if_small(dense_buckets), BUCKET_KEYS, "left_semi")
        )
        centres = dense_entries.groupBy(*BUCKET_KEYS).agg(
            expr(majority).alias("centre"), count("*").alias("size")
        )
        centres = centres.withColumn(
            "support", F.sum("size").over(Window.partitionBy("centre"))
        )
        candidates = lookup_join(dense_entries, centres, BUCKET_KEYS).filter(
            distance(col("fingerprint"), col("centre")) <= radius
        )
        best_centre = F.max(struct("support", "centre"))["centre"]
        assigned = store(
            candidates.groupBy("fingerprint").agg(best_centre.alias("centre"))
        )
        clusters = (
            assigned.groupBy("centre")
            .count()
            .filter(col("count") >= min(tile_size, PANEL_SIZE))
        )
        members = lookup_join(assigned, clusters, ["centre"], "left_semi")
        unclustered = dense_entries.join(members, "fingerprint", "left_anti").groupBy(
            *BUCKET_KEYS
        )
        tiled_buckets = unclustered.agg(
            ceil(count("*") / tile_size).alias("n_tiles")
        ).filter(col("n_tiles") > 1)
        return materialize(
            classes.join(members, "fingerprint", "left"), "fingerprints"
        ), materialize(tiled_buckets, "tiles")


def _filter_unclustered(classes: DataFrame) -> DataFrame:
    return classes.filter(col("centre").isNull()).select(*CLASS_COLUMNS)


def _find_unclustered_pairs(
    classes: DataFrame, tiled_buckets: DataFrame, radius: int, masks: list[int]
) -> DataFrame:
    """Return pairs of unclustered classes within ``radius`` bits, aliased as ``one`` and ``other``.

    A pair is kept only in the first table where it shares a bucket. Each pair of tiles in a bucket has its own
    ``meeting`` join key and opposite ``side`` values. Most buckets have a single tile.
    """
    # Removing null checks keeps the generated comparison against all masks small enough to be JIT-compiled.
    entries = _assign_buckets(
        _filter_unclustered(classes).withColumn(
            "fingerprint", coalesce_zero("fingerprint")
        ),
        masks,
    )
    entries = entries.join(broadcast_if_small(tiled_buckets), BUCKET_KEYS, "left")

    n_tiles = coalesce("n_tiles", lit(1))
    replicas = array_repeat(pmod(xxhash64("fingerprint"), n_tiles), n_tiles.cast("int"))
    replicated = entries.select(
        "*", posexplode(replicas).alias("partner", "tile")
    ).select(
        *BUCKET_KEYS,
        (greatest("tile", "partner") * n_tiles + least("tile", "partner")).alias(
            "meeting"
        ),
        (col("tile") - col("partner")).alias("side"),
        *CLASS_COLUMNS,
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast these rows.
    joined = replicated.alias("one").join(
        replicated.alias("other").hint("merge"), ["prefix", "table", "meeting"]
    )
    left = col("one.fingerprint")
    right = col("other.fingerprint")
    is_near = (
        (distance(left, right) <= radius)
        & (left < right)
        & (col("one.side") + col("other.side") == 0)
    )
    masked_diffs = expr(
        f"array({', '.join(f'(one.fingerprint ^ other.fingerprint) & {mask}L' for mask in masks)})"
    )
    return joined.filter(
        when(is_near, array_position(masked_diffs, 0) == col("table") + 1)
    )


def _assign_to_clusters(
    classes: DataFrame, radius: int, masks: list[int], tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each class to every cluster that may contain one of its neighbours.

    Returns the assignments, and the totals and ``n_tiles`` per group. The group key ``circle`` consists of the
    cluster centre (``host``), the ``role`` and the distance from that centre (``ring``). ``place`` is the row number
    within a ``tile``, ordered by ``first_id``. Candidate clusters are looked up per ``anchor``: the centre for all
    members of a cluster, or the fingerprint itself for an unclustered class.
    """
    centre, fingerprint, anchor, host = map(
        col, ("centre", "fingerprint", "anchor", "host")
    )
    anchored = classes.withColumn("anchor", coalesce(centre, fingerprint))
    with scratch_tables(classes.sparkSession, "hosts") as store:
        members = _assign_buckets(anchored.filter(centre.isNotNull()), masks).groupBy(
            *BUCKET_KEYS, "anchor"
        )
        cluster_buckets = store(
            members.agg(F.max(distance(fingerprint, anchor)).alias("reach"))
        )
        unclustered = _assign_buckets(anchored.filter(centre.isNull()), masks).select(
            *BUCKET_KEYS, "anchor", lit(0).alias("reach")
        )
        targets = broadcast_if_small(
            cluster_buckets.withColumnsRenamed(
                {"anchor": "host", "reach": "host_reach"}
            )
        )
        joined = (
            unclustered.unionByName(cluster_buckets)
            .hint("merge")
            .join(targets, BUCKET_KEYS)
        )
        in_range = joined.filter(
            distance(anchor, host) <= radius + col("reach") + col("host_reach")
        )
        candidates = lookup_join(
            anchored, store(in_range.select("anchor", "host").distinct()), ["anchor"]
        )

        role = (
            when(centre == host, MEMBER).when(centre.isNull(), LONER).otherwise(GUEST)
        )
        centre_distance = distance(fingerprint, host)
        group_key = struct(host, role.alias("role"), centre_distance.alias("ring"))
        assignments = candidates.filter(centre_distance <= 2 * radius).select(
            group_key.alias("circle"), *CLASS_COLUMNS
        )
        totals = assignments.groupBy("circle").agg(
            F.sum("n_docs").alias("n_docs"),
            F.min("first_id").alias("first_id"),
            ceil(count("*") / tile_size).alias("n_tiles"),
        )
        groups = materialize(totals, "circles")
        with_tile_counts = lookup_join(
            assignments, groups.select("circle", "n_tiles"), ["circle"]
        )
        tiled = with_tile_counts.select(
            "circle",
            pmod(xxhash64(fingerprint), col("n_tiles")).alias("tile"),
            *CLASS_COLUMNS,
        )
        tile_window = Window.partitionBy("circle", "tile").orderBy(
            asc_nulls_last("first_id"), fingerprint
        )
        return (
            materialize(
                tiled.withColumn("place", row_number().over(tile_window)), "seats"
            ),
            groups,
        )


def _pair_cluster_groups(groups: DataFrame, radius: int) -> DataFrame:
    """Pair each group (``one_circle``) with the groups to search for neighbours (``other_circle``) and their totals.

    Members are matched against all classes assigned to their cluster; unclustered classes only against members.
    """
    left = col("one.circle")
    right = col("other.circle")
    is_eligible = (left["role"] == MEMBER) | (left["role"] == LONER) & (
        right["role"] == MEMBER
    )
    joined = groups.alias("one").join(
        groups.alias("other"), left["host"] == right["host"]
    )
    return joined.filter(
        is_eligible & (F.abs(left["ring"] - right["ring"]) <= radius)
    ).select(
        *(
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for side in PAIR_SIDES
            for name in ("circle", "n_tiles")
        ),
        "other.n_docs",
        "other.first_id",
    )


def _join_paired_groups(
    left: DataFrame, right: DataFrame, group_pairs: DataFrame
) -> DataFrame:
    """Join the rows of paired groups, aliased as ``one`` and ``other``. Each tile pair has its own join key."""
    join_keys = [f"{side}_{name}" for side in PAIR_SIDES for name in ("circle", "tile")]
    tiles = (
        explode(sequence(lit(0), col(f"{side}_n_tiles") - 1)).alias(f"{side}_tile")
        for side in PAIR_SIDES
    )
    tile_pairs = group_pairs.select("one_circle", "other_circle", *tiles)

    def replicate(df: DataFrame, side: str) -> DataFrame:
        renames = {"circle": f"{side}_circle", "tile": f"{side}_tile"}
        return lookup_exploded(
            df.withColumnsRenamed(renames), tile_pairs, list(renames.values())
        ).alias(side)

    return replicate(left, "one").join(
        replicate(right, "other").hint("merge"), join_keys
    )


def _count_cluster_neighbours(
    classes: DataFrame, radius: int, masks: list[int], tile_size: int
) -> DataFrame:
    """Return partial totals of each class's neighbours within clusters. A member's totals include itself."""
    members = classes.filter(col("centre").isNotNull())
    if members.isEmpty():
        return members.select(*CLASS_COLUMNS)
    assignments, groups = _assign_to_clusters(classes, radius, masks, tile_size)
    group_pairs = _pair_cluster_groups(groups, radius)
    is_guaranteed_match = col("one_circle.ring") + col("other_circle.ring") <= radius
    guaranteed_totals = _count_neighbours_by_bounds(
        assignments, group_pairs.filter(is_guaranteed_match)
    )
    return guaranteed_totals.unionByName(
        _count_neighbours_by_comparison(
            assignments, group_pairs.filter(~is_guaranteed_match), radius
        )
    )


def _count_neighbours_by_bounds(
    assignments: DataFrame, group_pairs: DataFrame
) -> DataFrame:
    """For each assignment, total the groups that lie entirely within the radius by the triangle inequality."""
    totals = _aggregate_totals(group_pairs, "one_circle").withColumnRenamed(
        "one_circle", "circle"
    )
    return lookup_join(
        assignments.select("circle", "fingerprint"), totals, ["circle"], "left"
    ).select(*CLASS_COLUMNS)


def _count_neighbours_by_comparison(
    assignments: DataFrame, group_pairs: DataFrame, radius: int
) -> DataFrame:
    """Compare fingerprints directly and return neighbour totals per assignment and tile with matches."""
    grouped = assignments.groupBy(
        "circle", "tile", ceil(col("place") / PANEL_SIZE).alias("number")
    )
    panels = grouped.agg(collect_list("fingerprint").alias("panel"))
    slots = range(PANEL_SIZE)
    is_near = [
        f"bit_count(get(panel, {slot}) ^ fingerprint) <= {radius}" for slot in slots
    ]
    # Use the minimum ``place`` as a proxy for the minimum id, avoiding a sort-based aggregation for any id type.
    candidates = _join_paired_groups(panels, assignments, group_pairs).groupBy(
        "other_circle", "other_tile", "panel"
    )
    panel_totals = candidates.agg(
        *(
            expr(f"sum(IF({is_near[slot]}, n_docs, 0)) AS n_docs{slot}")
            for slot in slots
        ),
        *(
            expr(f"min(IF({is_near[slot]}, place, NULL)) AS place{slot}")
            for slot in slots
        ),
    )
    stack_args = ", ".join(
        f"get(panel, {slot}), n_docs{slot}, place{slot}" for slot in slots
    )
    stack_sql = f"stack({PANEL_SIZE}, {stack_args}) AS (fingerprint, n_docs, place)"
    matches = panel_totals.selectExpr(
        "other_circle AS circle", "other_tile AS tile", stack_sql
    ).filter(col("n_docs") > 0)
    join_keys = ["circle", "tile", "place"]
    return lookup_join(
        matches,
        assignments.select(*join_keys, "first_id").hint("merge"),
        join_keys,
        "left",
    ).select(*CLASS_COLUMNS)
