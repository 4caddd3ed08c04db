"""Resolve conflicting labels by iterative weighted voting, weighting experts by how often others agree with them.

An item is a (trace, review question) pair, and a vote group (an element of ``sides``) is the set of experts who
gave it the same rating. A group's support is its share of the item's total weight. Weights start at 1, and each
iteration sets an expert's weight to ``(1 + s) / (2 + m)``, where ``m`` is the number of items they share with
other experts and ``s`` is their total support on those items.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from foliotrace.functions.columns import collect_in_order, let, coalesce_zero
from foliotrace.operators.agreement import ITEM_KEY
from foliotrace.operators.skew import collect_if_small, lookup_join
from foliotrace.sources.workspace import materialize

MAX_BROADCAST_EXPERTS = 100_000
VOTE_KEY = (*ITEM_KEY, "choice_no", "rating")
SUPPORT_DECIMALS = 9


def compute_consensus(
    labels: DataFrame, iterations: int = 10, max_broadcast: int = MAX_BROADCAST_EXPERTS
) -> DataFrame:
    """Return each item's ``consensus`` rating, ``support`` and reviewer count. Ties go to the highest ``choice_no``.

    ``labels`` must be current labels. With up to ``max_broadcast`` experts, which also bounds the labels per item,
    the weights fit in a small vector and each iteration is one scan. With more, each iteration is a chain of joins.
    """
    labels = materialize(labels.select(*VOTE_KEY, "reviewer"), "labels")
    experts = collect_if_small(labels.select("reviewer").distinct(), max_broadcast)
    items = (
        _compute_support_by_joins(labels, iterations)
        if experts is None
        else _compute_support_by_broadcast(labels, experts, iterations)
    )

    def build_candidate(vote_group: Column, support: Column) -> Column:
        sort_key = (F.round(support, SUPPORT_DECIMALS), vote_group["choice_no"])
        return struct(
            *sort_key, vote_group["rating"].alias("consensus"), support.alias("support")
        )

    resolved_items = items.withColumn(
        "best", array_max(zip_with("sides", "supports", build_candidate))
    )
    return resolved_items.select(
        *ITEM_KEY, "best.consensus", "best.support", col("reviewers").cast("int")
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalize_weights(weights: Column) -> Column:
    return let(
        weights,
        lambda values: transform(values, lambda weight: weight / _array_sum(values)),
    )


def _compute_support_by_broadcast(
    labels: DataFrame, experts: pa.Table, iterations: int
) -> DataFrame:
    expert_ids = experts.sort_by("reviewer").append_column(
        "expert", pa.array(np.arange(len(experts), dtype=np.int32))
    )
    items = (
        labels.join(
            broadcast(labels.sparkSession.createDataFrame(expert_ids)), "reviewer"
        )
        .repartition(*ITEM_KEY)
        .groupBy(*VOTE_KEY)
        .agg(sort_array(collect_list("expert")).alias("experts"))
        .groupBy(*ITEM_KEY)
        .agg(
            collect_in_order(
                struct("choice_no", "rating", "experts"), ["experts"]
            ).alias("sides"),
            F.sum(size("experts")).alias("reviewers"),
        )
    )

    def compute_supports(groups_col: str, weights: np.ndarray) -> Column:
        weight_array = from_json(lit(json.dumps(weights.tolist())), "array<double>")
        return _normalize_weights(
            transform(
                groups_col,
                lambda group: _array_sum(
                    transform(group, lambda expert: weight_array[expert])
                ),
            )
        )

    # Items with the same vote groups have the same supports, so each distinct vote pattern is evaluated once.
    items = materialize(items, "items")
    vote_patterns = (
        items.filter("reviewers > 1")
        .groupBy(col("sides.experts").alias("split"))
        .count()
        .persist()
    )
    weights = np.ones(len(experts))
    for _ in range(iterations):
        vote_groups = vote_patterns.select(
            "count",
            inline(
                arrays_zip("split", compute_supports("split", weights).alias("support"))
            ),
        )
        votes_by_expert = vote_groups.withColumn("expert", explode("split")).groupBy(
            "expert"
        )
        updated_weights = votes_by_expert.agg(
            expr("(1 + sum(count * support)) / (2 + sum(count)) AS weight")
        ).toArrow()
        weights = np.full(len(experts), 1 / 2)
        weights[updated_weights["expert"].to_numpy()] = updated_weights[
            "weight"
        ].to_numpy()
    vote_patterns.unpersist()
    return items.withColumn("supports", compute_supports("sides.experts", weights))


def _compute_support_by_joins(labels: DataFrame, iterations: int) -> DataFrame:
    def aggregate_votes(weighted_labels: DataFrame) -> DataFrame:
        return weighted_labels.groupBy(*VOTE_KEY).agg(
            F.sum("weight").alias("weight"), count("*").alias("n")
        )

    item_window = Window.partitionBy(*ITEM_KEY)
    shared_item_support = when(
        F.sum("n").over(item_window) > 1,
        col("weight") / F.sum("weight").over(item_window),
    )
    vote_groups = aggregate_votes(labels.withColumn("weight", lit(1.0)))
    for _ in range(iterations):
        votes_by_expert = lookup_join(
            labels,
            vote_groups.select(*VOTE_KEY, shared_item_support.alias("support")),
            VOTE_KEY,
        ).groupBy("reviewer")
        weights = votes_by_expert.agg(
            ((1 + coalesce_zero(F.sum("support"))) / (2 + count("support"))).alias(
                "weight"
            )
        )
        vote_groups = aggregate_votes(
            lookup_join(labels, materialize(weights, "weights"), ["reviewer"])
        )
    items = vote_groups.groupBy(*ITEM_KEY).agg(
        collect_in_order(struct("choice_no", "rating", "weight"), ["choice_no"]).alias(
            "sides"
        ),
        F.sum("n").alias("reviewers"),
    )
    return items.withColumn("supports", _normalize_weights(col("sides.weight")))
