"""Split oversized buckets losslessly with the prefix and position filters of Xiao, Wang, Lin and Yu (WWW 2008).

With tokens ordered from rare to common, two token sets have no overlap before their first common token. A set is
therefore added to a token's bucket only if enough tokens remain from that position to meet the threshold. A shared
passage sorts last, so it produces no buckets unless it makes up nearly the whole text.

Members of an oversized bucket share most of their tokens, so counts are pre-aggregated in groups of bounded size
(the `party` column). Each group emits each token once and receives its global count once. Tokens are shuffled as
one array per group and hash range.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
)
from tillstream.llm.near_dedup.bags import min_overlap_ratio, decode_token_sets
from tillstream.operators.lookups import join_lookup
from tillstream.sources.workspace import materialize

_TOKENS_PER_GROUP = 100_000
_TOKENS_PER_RANGE = 1_000_000


def build_prefix_buckets(
    members: DataFrame, token_sets: DataFrame, threshold: float
) -> DataFrame:
    """Rebucket members by prefix token, returning `bucket`, `node`, `size` and `reach` rows.

    Any two similar members of an input bucket share at least one output bucket. `members` must also include each
    input bucket's minimum token set size (`smallest`) and the sum of its sizes (`volume`).
    """
    salt = F.pmod(F.xxhash64("node"), F.ceil(F.col("volume") / _TOKENS_PER_GROUP))
    largest_bucket = F.max(
        F.struct("volume", "bucket", F.xxhash64("bucket", salt).alias("party"))
    )
    nodes = members.groupBy("node", "size")
    nodes = nodes.agg(
        largest_bucket["party"].alias("party"), F.min("smallest").alias("smallest")
    )
    group_members = materialize(join_lookup(token_sets, nodes, ["node"]), "parties")
    total_tokens = nodes.agg(F.sum("size")).first()[0]
    num_ranges = max(
        members.sparkSession.sparkContext.defaultParallelism,
        total_tokens // _TOKENS_PER_RANGE,
    )

    def count_tokens(group: pa.Table) -> pa.Table:
        return _count_tokens(group, num_ranges)

    def extract_prefixes(group: pa.Table, totals: pa.Table) -> pa.Table:
        return _extract_prefixes(group, totals, threshold)

    counts_schema = "party long, tokens array<long>, counts array<long>"
    partial_counts = group_members.groupBy("party").applyInArrow(
        count_tokens, f"range long, {counts_schema}"
    )
    totals = materialize(
        partial_counts.groupBy("range").applyInArrow(
            _sum_shared_token_counts, counts_schema
        ),
        "shared-tokens",
    )
    cogrouped = group_members.groupBy("party").cogroup(totals.groupBy("party"))
    return materialize(
        cogrouped.applyInArrow(
            extract_prefixes, "bucket long, node binary, size long, reach long"
        ),
        "prefixes",
    )


def _count_tokens(group: pa.Table, num_ranges: int) -> pa.Table:
    tokens, counts = np.unique(
        np.concatenate(decode_token_sets(group["tokens"])), return_counts=True
    )
    range_ids = tokens // (np.iinfo(np.int64).max // num_ranges)
    offsets = run_offsets(range_ids)
    keys = {
        "range": range_ids[offsets[:-1]],
        "party": pa.repeat(group["party"][0], len(offsets) - 1),
    }
    return pa.table(
        {
            **keys,
            "tokens": to_list_array(tokens, offsets),
            "counts": to_list_array(counts, offsets),
        }
    )


def _sum_shared_token_counts(uses: pa.Table) -> pa.Table:
    """Sum counts across groups for one hash range, returning each group's tokens and totals where the total exceeds 1."""
    (tokens, offsets), (counts, _) = (
        flatten_list_array(uses[name].combine_chunks()) for name in ("tokens", "counts")
    )
    codes = np.unique(tokens, return_inverse=True)[1]
    totals = np.bincount(codes, counts).astype(np.int64)[codes]
    offsets = lengths_to_offsets(totals > 1)[offsets]
    tokens, totals = (
        to_list_array(values[totals > 1], offsets) for values in (tokens, totals)
    )
    return pa.table({"party": uses["party"], "tokens": tokens, "counts": totals})


def _extract_prefixes(group: pa.Table, totals: pa.Table, threshold: float) -> pa.Table:
    token_sets = decode_token_sets(group["tokens"])
    sizes = np.array([len(tokens) for tokens in token_sets])
    exploded = pa.table(
        {
            "bag": parent_indices(lengths_to_offsets(sizes)),
            "token": np.concatenate(token_sets),
        }
    )
    totals = pa.table(
        {
            "token": pc.list_flatten(totals["tokens"]),
            "total": pc.list_flatten(totals["counts"]),
        }
    )
    shared = exploded.join(totals, "token", join_type="inner", use_threads=False)
    shared = shared.sort_by(
        [("bag", "ascending"), ("total", "descending"), ("token", "ascending")]
    )

    set_idx = shared["bag"].to_numpy()
    max_overlap = np.arange(1, len(set_idx) + 1) - np.searchsorted(set_idx, set_idx)
    min_candidate_size = np.maximum(group["smallest"].to_numpy(), threshold * sizes)
    prefix_idx = np.flatnonzero(
        max_overlap
        >= (min_overlap_ratio(threshold) * (sizes + min_candidate_size))[set_idx]
    )
    columns = [
        shared["token"].take(prefix_idx),
        group["node"].take(set_idx[prefix_idx]),
        sizes[set_idx[prefix_idx]],
        max_overlap[prefix_idx],
    ]
    return pa.table(columns, ["bucket", "node", "size", "reach"])
