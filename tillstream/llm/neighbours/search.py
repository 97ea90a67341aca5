"""Greedy best-first search over the nearest neighbour graph.

Each task holds one segment and one block of queries, both of bounded size. Every query is run against every segment
of the same dimension, and the results are merged with a top-k that Spark also applies before the shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.arrays import flatten_list_array, parent_indices, spans
from tillstream.llm.neighbours.vectors import as_matrix, filter_valid_vectors
from tillstream.operators.lookups import join_lookup
from tillstream.sources.workspace import materialize

_NUM_ENTRY_POINTS = 64
_EXPANSION_BATCH_SIZE = 48


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. A search stops once its top `beam` nodes are all expanded; a wider beam improves recall."""

    neighbours: int = 20
    beam: int = 384
    block_queries: int = 16_384

    def __post_init__(self) -> None:
        if not 1 <= self.neighbours < self.beam:
            raise ValueError("neighbours must be positive and smaller than the beam")


def find_nearest_neighbours(
    graph: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each valid query's approximate nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Queries are filtered by `filter_valid_vectors`. The score is the exact inner product in double precision, and
    ties go to the smaller id. Results exclude the query's own id and vectors of other dimensions. If there are fewer
    eligible nodes than requested, all are returned. Other columns are ignored, and an empty index or query set
    produces an empty result.
    """
    queries = materialize(
        filter_valid_vectors(queries).withColumn("dimension", F.size("vector")),
        "queries",
    )
    segments = materialize(
        graph.select(F.size("vector").alias("dimension"), "segment").distinct(),
        "segments",
    )
    cores_per_segment = graph.sparkSession.sparkContext.defaultParallelism // max(
        1, segments.count()
    )
    num_blocks = max(1, cores_per_segment, -(-queries.count() // config.block_queries))

    segment_queries = join_lookup(queries, segments, ["dimension"]).withColumn(
        "block", F.pmod(F.hash("id"), F.lit(num_blocks))
    )
    replicated_graph = graph.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )

    def search_segment(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_segment(nodes, query_block, config)

    results = replicated_graph.groupBy("segment", "block").cogroup(
        segment_queries.groupBy("segment", "block")
    )
    results = results.applyInArrow(
        search_segment, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= config.neighbours
    )


def _search_segment(
    nodes: pa.Table, queries: pa.Table, config: SearchConfig
) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(nodes) and len(queries):
        nodes = nodes.sort_by("id")
        ids = nodes["id"].to_numpy()
        vectors = as_matrix(nodes["vector"].combine_chunks())
        adjacency = _build_adjacency_lists(ids, nodes["links"].combine_chunks())
        entry_points = np.arange(0, len(ids), max(1, len(ids) // _NUM_ENTRY_POINTS))
        for query_id, query in zip(
            queries["id"].to_numpy(), as_matrix(queries["vector"].combine_chunks())
        ):
            self_idx = min(ids.searchsorted(query_id), len(ids) - 1)
            candidates, scores = _greedy_search(
                vectors,
                adjacency,
                query,
                np.union1d(entry_points, [self_idx]),
                config.beam,
            )
            top_k_idx = np.flatnonzero(ids[candidates] != query_id)[: config.neighbours]
            results.append(
                (
                    np.full(len(top_k_idx), query_id),
                    ids[candidates[top_k_idx]],
                    scores[top_k_idx],
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _build_adjacency_lists(ids: np.ndarray, links: pa.ListArray) -> np.ndarray:
    """Return one row of neighbour indices per node.

    Rows are padded with the next node's index, forming a ring that makes every node reachable.
    """
    targets, offsets = flatten_list_array(links)
    counts = np.diff(offsets)
    matrix = np.repeat(
        np.roll(np.arange(len(ids), dtype=np.int32), -1)[:, None],
        counts.max() + 1,
        axis=1,
    )
    matrix[parent_indices(offsets), spans(np.zeros_like(counts), counts)] = (
        ids.searchsorted(targets)
    )
    return matrix


def _greedy_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    query: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `beam_width` nodes found and their scores, in descending score order."""
    is_visited, is_expanded = np.zeros((2, len(vectors)), dtype=bool)
    beam = np.zeros(0, np.int64)
    scores = np.zeros(0)
    candidates = entry_points
    while True:
        is_visited[candidates] = True
        # Unlike matmul, einsum gives identical vectors identical scores regardless of row position.
        candidate_scores = np.einsum("nd,d->n", vectors[candidates], query)
        meets_cutoff = candidate_scores >= (
            scores[-1] if len(beam) == beam_width else -np.inf
        )
        beam = np.concatenate([beam, candidates[meets_cutoff]])
        scores = np.concatenate([scores, candidate_scores[meets_cutoff]])
        order = np.lexsort((beam, -scores))[:beam_width]
        beam, scores = beam[order], scores[order]

        frontier = beam[~is_expanded[beam]][:_EXPANSION_BATCH_SIZE]
        if not len(frontier):
            return beam, scores
        is_expanded[frontier] = True
        is_neighbour = np.zeros(len(vectors), dtype=bool)
        is_neighbour[adjacency[frontier]] = True
        candidates = np.flatnonzero(is_neighbour & ~is_visited)
