"""Cluster candidate buckets into verified connected components without an all-pairs comparison per bucket.

Each round compares the members of each bucket with a few pivots, merges the components of matching pairs, and
removes the pivots. A bucket is resolved once all its members are in one component, so a group of near-duplicates
takes one round and one comparison per member, regardless of its size.

Texts that only share a passage also form oversized buckets, which pivots cannot resolve. Their members are
rebucketed by their rarest shingles. This loses no similar pairs, and rounds continue until no buckets remain.

A member is a row of `bucket`, `node`, `size` (the size of its token set) and `reach` (an upper bound on its
overlap with any candidate not already covered by another bucket).
"""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import releases_memory
from tillstream.llm.documents import uniform
from tillstream.llm.near_dedup.bags import (
    min_overlap_ratio,
    decode_token_sets,
    weighted_jaccard,
)
from tillstream.llm.near_dedup.prefixes import build_prefix_buckets
from tillstream.operators.components import connected_components
from tillstream.operators.lookups import join_lookup, join_salted
from tillstream.sources.workspace import materialize

_MEMBER_COLUMNS = ("bucket", "node", "size", "reach")
_PIVOT_GROWTH = 32
_EDGES_PER_TASK = 500_000


def cluster_similar_nodes(
    members: DataFrame, token_sets: DataFrame, threshold: float, max_bucket_size: int
) -> DataFrame:
    """Return the `component` of each `node` that is similar to at least one other node.

    `token_sets` must contain the `tokens` of every member. Buckets with more than `max_bucket_size` members left
    after the first round are rebucketed using prefix filtering.
    """
    members = _select_pivots(
        members.withColumn("component", F.col("node")), 0, threshold
    )
    edges = _verify_pairs(
        _generate_candidate_pairs(members, threshold), token_sets, threshold
    )
    for round_number in count(1):
        components = connected_components(edges, _EDGES_PER_TASK)
        members = _select_pivots(
            _with_component(members.filter(~F.col("is_pivot")), components),
            round_number,
            threshold,
        )
        is_oversized = F.col("population") > max_bucket_size
        if round_number == 1 and not members.filter(is_oversized).isEmpty():
            rebucketed = build_prefix_buckets(
                members.filter(is_oversized), token_sets, threshold
            )
            members = (
                members.filter(~is_oversized).select(*_MEMBER_COLUMNS).union(rebucketed)
            )
            members = _select_pivots(
                _with_component(members, components), round_number, threshold
            )
        if members.isEmpty():
            return components
        # Few members remain after the first round, so filter and materialize their token sets before the pair joins.
        token_sets = materialize(
            join_lookup(
                token_sets, members.select("node").distinct(), ["node"], "semi"
            ),
            "bags",
        )
        edges = edges.union(
            _verify_pairs(
                _generate_candidate_pairs(members, threshold), token_sets, threshold
            )
        )


def _with_component(members: DataFrame, components: DataFrame) -> DataFrame:
    labelled = join_lookup(
        members.select(*_MEMBER_COLUMNS), components, ["node"], "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _can_match(max_overlap: Column, combined_size: Column, threshold: float) -> Column:
    return max_overlap >= combined_size * min_overlap_ratio(threshold)


def _select_pivots(
    members: DataFrame, round_number: int, threshold: float
) -> DataFrame:
    """Return the members of multi-component buckets, adding the bucket size (`population`) and an `is_pivot` flag.

    The first pivot is the member with the smallest token set, so the buckets of a duplicate group pick the same one.
    Later rounds sample a growing number of random pivots, so a text that belongs to a large component is merged
    into it long before being compared with all of its members.
    """
    bucket_stats = members.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("is_open"),
        F.count("*").alias("population"),
        F.sum("size").alias("volume"),
        F.min("size").alias("smallest"),
        F.min(F.struct("size", "node"))["node"].alias("leader"),
    )
    remaining = join_lookup(
        members, materialize(bucket_stats.filter("is_open"), "open-buckets"), ["bucket"]
    )
    remaining = remaining.filter(
        _can_match(F.col("reach"), F.col("size") + F.col("smallest"), threshold)
    )
    if round_number == 0:
        is_pivot = F.col("node") == F.col("leader")
    else:
        is_pivot = uniform("node", F.lit(round_number)) * F.col("population") < float(
            _PIVOT_GROWTH**round_number
        )
    return materialize(
        remaining.withColumn("is_pivot", is_pivot).drop("is_open", "leader"), "members"
    )


def _generate_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    pivots = members.filter("is_pivot").select(
        "bucket", F.struct("node", "size", "reach", "component").alias("pivot")
    )
    pairs = join_lookup(members, pivots, ["bucket"]).filter(
        (F.col("component") != F.col("pivot.component"))
        & (~F.col("is_pivot") | (F.col("node") < F.col("pivot.node")))
        & _can_match(
            F.least("reach", "pivot.reach"),
            F.col("size") + F.col("pivot.size"),
            threshold,
        )
    )
    endpoints = F.least("node", "pivot.node").alias("left"), F.greatest(
        "node", "pivot.node"
    ).alias("right")
    return materialize(pairs.select(*endpoints).distinct(), "pairs")


def _verify_pairs(
    pairs: DataFrame, token_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the pairs whose weighted Jaccard similarity is at least `threshold`.

    Token sets are as large as their texts, so they use the same join strategy at every scale and are never forced
    into a broadcast. The join is salted because a pivot with many candidates is a hot key.
    """
    for side in ("left", "right"):
        pairs = join_salted(pairs, token_sets.toDF(side, f"{side}_tokens"), [side])
    scored_pairs = pairs.mapInArrow(
        _compute_similarities, "left binary, right binary, similarity double"
    )
    return materialize(
        scored_pairs.filter(F.col("similarity") >= threshold).select("left", "right"),
        "links",
    )


@releases_memory
def _compute_similarities(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left = decode_token_sets(batch["left_tokens"])
        right = decode_token_sets(batch["right_tokens"])
        similarities = pa.array(list(map(weighted_jaccard, left, right)), pa.float64())
        yield pa.record_batch(
            {"left": batch["left"], "right": batch["right"], "similarity": similarities}
        )
