"""Find the connected components of a graph of any size and diameter by iterative contraction.

Each level splits the edges into partitions of bounded size, and each task merges the nodes connected within
its partition. A node in several partitions links their representatives, and those links form the next, smaller
graph. Nodes are ranked by a new hash at every level and a node's edges to lower-ranked neighbours are
contiguous, so each level is expected to eliminate a constant fraction of the nodes, even on a long chain of
ordered ids (randomised contraction, after Bögeholz, Brand and Todor, ICDE 2020). The edges of a high-degree
node are spread across many partitions.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.lookups import join_lookup
from tillstream.sources.workspace import materialize

EDGES_PER_TASK = 2_000_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` of the undirected edges (`left`, `right`) to a `component`, identified by one of its nodes.

    Nodes must be non-null strings, integers or binaries. Nodes with only self-loops are omitted.
    """
    parents_by_level = []
    while True:
        edges_df = materialize(edges_df.filter("left != right"), "edges")
        edge_count = edges_df.count()
        num_partitions = max(1, ceil(edge_count / edges_per_task))
        merged_df = materialize(
            _find_local_components(
                edges_df, num_partitions, level=len(parents_by_level)
            ),
            "merged",
        )
        if num_partitions == 1:
            break
        parents_df = materialize(
            merged_df.groupBy("node").agg(F.min("component").alias("parent")), "parents"
        )
        parents_by_level.append(parents_df)
        edges_df = (
            merged_df.join(parents_df, "node")
            .selectExpr("component AS left", "parent AS right")
            .distinct()
        )

    components_df = merged_df
    for parents_df in reversed(parents_by_level):
        joined_df = join_lookup(
            parents_df,
            components_df.withColumnRenamed("node", "parent"),
            ["parent"],
            "left",
        )
        components_df = materialize(
            joined_df.select(
                "node", F.coalesce("component", "parent").alias("component")
            ),
            "components",
        )
    return components_df


def _find_local_components(
    edges_df: DataFrame, num_partitions: int, level: int
) -> DataFrame:
    """Return one row per node and partition, with the lowest-ranked node connected to it in that partition."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_list = list(batches)
        if not batch_list:
            return
        table = pa.Table.from_batches(batch_list)
        endpoints = pa.concat_arrays([*table["worse"].chunks, *table["better"].chunks])
        encoded = endpoints.field("node").dictionary_encode()
        codes = encoded.indices.to_numpy()
        ranks = np.empty(len(encoded.dictionary), dtype=np.int64)
        ranks[codes] = endpoints.field("rank").to_numpy()
        rank_order = np.argsort(ranks)
        nodes = encoded.dictionary.take(rank_order)
        edges = np.argsort(rank_order)[codes].reshape(2, -1)

        root = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            edges = root[edges]
            edges = edges[:, edges[0] != edges[1]]
        yield pa.record_batch({"node": nodes, "component": nodes.take(root)})

    endpoints = [
        F.struct(
            F.xxhash64(side, F.lit(level)).alias("rank"), F.col(side).alias("node")
        )
        for side in ("left", "right")
    ]
    oriented_df = edges_df.select(
        F.greatest(*endpoints).alias("worse"), F.least(*endpoints).alias("better")
    ).distinct()
    ranks = (F.col("worse.rank"), F.col("better.rank"))
    partitioned_df = (
        oriented_df.repartitionByRange(num_partitions, *ranks)
        if num_partitions > 1
        else oriented_df.repartition(1)
    )
    node_type = edges_df.schema["left"].dataType.simpleString()
    return partitioned_df.mapInArrow(
        contract_partition, f"node {node_type}, component {node_type}"
    )
