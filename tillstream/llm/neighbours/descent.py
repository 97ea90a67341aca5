"""NN-descent (Dong, Charikar and Li, WWW 2011) implemented as iterative Spark joins.

A neighbour's neighbour is likely to be a neighbour. Each round joins every node (the `hub`) with its forward and
reverse neighbours, compares those pairwise, and merges better edges into the neighbour lists. Reverse neighbours
are capped at the same limit as forward ones, so the work per node is bounded regardless of its in-degree.

Vectors are hash-partitioned into segments of bounded size, each with its own graph, so that a search task can
hold a whole segment in memory. Each round processes all segments at once and shuffles int8-quantized vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.arrays import flatten_list_array, run_offsets
from tillstream.llm.neighbours.vectors import filter_valid_vectors
from tillstream.operators.grouping import union_by_name
from tillstream.operators.lookups import join_lookup
from tillstream.session import get_shuffle_partitions
from tillstream.sources.workspace import MaterializationChain, materialize

_INITIAL_GROUPINGS = 2
_INITIAL_GROUP_SIZE = 200


@dataclass(frozen=True)
class NNDescentSettings:
    """Settings for building the NN-descent graph.

    Each node keeps `degree` neighbours within its segment, which holds up to roughly `segment_size` nodes.
    Iteration stops after `max_rounds`, or once the fraction of edges replaced in a round is at most `settled`.
    """

    degree: int = 20
    segment_size: int = 32_768
    max_rounds: int = 4
    settled: float = 0.05

    def __post_init__(self) -> None:
        if self.degree < 1 or self.segment_size < 1:
            raise ValueError("degree and segment_size must be positive")


def build_graph(
    embeddings: DataFrame, settings: NNDescentSettings = NNDescentSettings()
) -> DataFrame:
    """Build and materialize the index, with one row of `segment`, `id`, `vector` and `links` per valid vector.

    Input is filtered by `filter_valid_vectors`. `links` holds a node's nearest forward and reverse neighbours.
    Vectors of different dimensions never share a segment. Other columns are ignored, and empty input produces an
    empty index.
    """
    nodes = _assign_segments(
        materialize(filter_valid_vectors(embeddings), "vectors"), settings.segment_size
    )
    chain = MaterializationChain()
    edges = chain.advance(
        lambda: _select_best_edges(
            _propose_edges(_build_initial_groups(nodes), settings.degree),
            settings.degree,
        ),
        "edges",
    )
    for round_number in range(settings.max_rounds):
        edges = chain.advance(
            partial(_refine_edges, nodes, edges, settings.degree, round_number), "edges"
        )
        if (
            edges.agg(F.avg(F.col("is_new").cast("int"))).first()[0] or 0
        ) <= settings.settled:
            break

    reverse_edges = _top_n_per_key(
        edges,
        "neighbour",
        settings.degree,
        F.desc("score"),
        F.xxhash64("id", "neighbour"),
    )
    all_edges = edges.select("id", "neighbour").union(
        reverse_edges.select("neighbour", "id")
    )
    links = all_edges.groupBy("id").agg(F.collect_set("neighbour").alias("links"))
    return materialize(
        nodes.select("segment", "id", "vector").join(links, "id", "left"), "graph"
    )


def _assign_segments(vectors: DataFrame, segment_size: int) -> DataFrame:
    """Add `segment`, its expected node count (`population`), and the int8-quantized vector (`code` and `scale`)."""
    vectors = vectors.withColumn("dimension", F.size("vector"))
    with_counts = join_lookup(
        vectors,
        materialize(vectors.groupBy("dimension").count(), "dimensions"),
        ["dimension"],
    )
    num_segments = F.ceil(F.col("count") / segment_size)
    nodes = with_counts.select(
        "id",
        "vector",
        (
            F.shiftleft(F.col("dimension").cast("long"), 32)
            + F.pmod(F.xxhash64("id"), num_segments)
        ).alias("segment"),
        (F.col("count") / num_segments).alias("population"),
        F.greatest(F.array_max("vector"), -F.array_min("vector")).alias("largest"),
    )
    quantized = F.transform(
        "vector",
        lambda component: F.rint(component / F.col("largest") * 127).cast("byte"),
    )
    return materialize(
        nodes.withColumns({"code": quantized, "scale": F.col("largest") / 127}), "nodes"
    )


def _build_initial_groups(nodes: DataFrame) -> DataFrame:
    """Assign nodes to overlapping random groups, which provide rough initial neighbours."""
    num_groups = F.ceil(F.col("population") / _INITIAL_GROUP_SIZE)
    return union_by_name(
        nodes.select(
            F.xxhash64(
                "segment",
                F.lit(seed),
                F.pmod(F.xxhash64("id", F.lit(seed)), num_groups),
            ).alias("hub"),
            "id",
            F.lit(True).alias("is_new"),
            F.lit(float("-inf")).alias("to_beat"),
            "scale",
            "code",
        )
        for seed in range(_INITIAL_GROUPINGS)
    )


def _refine_edges(
    nodes: DataFrame, edges: DataFrame, degree: int, seed: int
) -> DataFrame:
    """Run one NN-descent round and return the updated edges."""
    candidates = _propose_edges(
        _build_neighbourhoods(nodes, edges, degree, seed), degree
    )
    return _select_best_edges(
        edges.withColumn("is_new", F.lit(False)).union(candidates), degree
    )


def _build_neighbourhoods(
    nodes: DataFrame, edges: DataFrame, degree: int, seed: int
) -> DataFrame:
    """Return each hub's neighbours and up to `degree` sampled reverse neighbours, with their quantized vectors."""
    reverse_edges = _top_n_per_key(
        edges, "neighbour", degree, F.xxhash64("id", "neighbour", F.lit(seed))
    )
    members = edges.select("neighbour", "id", "is_new").union(
        reverse_edges.select("id", "neighbour", "is_new")
    )
    score_threshold = (
        F.when(F.count("*") >= degree, F.min("score"))
        .otherwise(float("-inf"))
        .alias("to_beat")
    )
    node_attributes = nodes.select("id", "scale", "code").join(
        edges.groupBy("id").agg(score_threshold), "id"
    )
    return join_lookup(
        members.toDF("id", "hub", "is_new"),
        materialize(node_attributes, "guests"),
        ["id"],
    )


def _propose_edges(members: DataFrame, degree: int) -> DataFrame:
    partitioned = members.repartition(
        get_shuffle_partitions(members.sparkSession), "hub"
    ).sortWithinPartitions("hub", "id", "is_new")
    candidates = partitioned.mapInArrow(
        partial(_generate_candidate_pairs, degree=degree),
        "id long, neighbour long, score double",
    )
    return candidates.withColumn("is_new", F.lit(True))


def _select_best_edges(edges: DataFrame, degree: int) -> DataFrame:
    """Deduplicate edges and keep the top `degree` per node.

    Ties are broken by hash so that duplicate vectors do not all link to the same few nodes.
    """
    deduplicated = edges.groupBy("id", "neighbour").agg(
        F.max("score").alias("score"), F.bool_and("is_new").alias("is_new")
    )
    return _top_n_per_key(
        deduplicated, "id", degree, F.desc("score"), F.xxhash64("id", "neighbour")
    )


def _top_n_per_key(edges: DataFrame, key: str, n: int, *order_by: Column) -> DataFrame:
    # Spark also applies a row_number limit before the shuffle, so hot keys are trimmed on the map side.
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return edges.withColumn("place", rank).filter(F.col("place") <= n).drop("place")


def _generate_candidate_pairs(
    batches: Iterator[pa.RecordBatch], degree: int
) -> Iterator[pa.RecordBatch]:
    for batch, hub_offsets in _rebatch_by_hub(batches):
        ids, is_new, score_thresholds, scales = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("id", "is_new", "to_beat", "scale")
        )
        codes, offsets = flatten_list_array(batch["code"])
        codes, candidates = codes.astype(np.float32), []
        for start, end in pairwise(hub_offsets):
            hub_slice = slice(start, end)
            vectors = codes[offsets[start] : offsets[end]].reshape(end - start, -1)
            scores = (
                vectors @ vectors.T * np.outer(scales[hub_slice], scales[hub_slice])
            )
            # Skip self-pairs, and pairs of old neighbours, which were compared in an earlier round.
            scores[
                ~(is_new[hub_slice, None] | is_new[hub_slice])
                | (ids[hub_slice, None] == ids[hub_slice])
            ] = -np.inf
            if end - start > 2 * degree:
                np.put_along_axis(
                    scores,
                    np.argpartition(scores, -degree)[:, :-degree],
                    -np.inf,
                    axis=1,
                )
            rows, columns = np.nonzero(scores > score_thresholds[hub_slice, None])
            candidates.append(
                (ids[hub_slice][rows], ids[hub_slice][columns], scores[rows, columns])
            )
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*candidates)],
            ["id", "neighbour", "score"],
        )


def _rebatch_by_hub(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch input sorted by hub so that no hub spans two batches, yielding each batch with its hub offsets."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        hub_offsets = run_offsets(batch["hub"].to_numpy()).tolist()[:-1]
        remainder = batch[hub_offsets[-1] :]
        if len(hub_offsets) > 1:
            yield batch[: hub_offsets[-1]], hub_offsets
    if remainder is not None:
        yield remainder, [0, len(remainder)]
