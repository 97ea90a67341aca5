"""Cluster and deduplicate near-duplicate documents.

The first pass computes each document's bag digest and LSH band keys. Documents with identical bags collapse into
one node, so exact duplicates add no further cost. The second pass builds bags only for nodes that share a bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import to_list_array, releases_memory, split_batches
from tillstream.llm.documents import (
    ARROW_SLICE_BATCH_BYTES,
    document_key,
    filter_by_decisions,
    limit_arrow_batch_size,
    text_or_empty,
)
from tillstream.llm.near_dedup.bagminhash import bag_min_hash, band_keys
from tillstream.llm.near_dedup.bags import build_shingle_bags
from tillstream.llm.near_dedup.linking import cluster_similar_nodes
from tillstream.operators.lookups import join_lookup
from tillstream.sources.workspace import MaterializationChain, materialize

# Keep working arrays within the CPU cache. `row_bytes` accounts for the signature, which even an empty text has.
_BATCH_LIMITS = {"limit": 1 << 19, "row_bytes": 512}


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for matching texts whose word shingles have a weighted Jaccard similarity of at least `threshold`.

    Every match is verified. With the default bands, the false negative rate is 1 in 17,000 at similarity 0.8 and
    1 in 4 million at 0.85. `crowd` only selects between two exact bucket search strategies.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    crowd: int = 32

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "threshold must be in (0, 1], and shingle_words, bands and band_rows positive"
            )


def find_near_duplicates(
    docs_df: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `class_id`, `class_size` and `kept` for each row.

    Each cluster is a connected component of the similarity graph. The document with the smallest id (nulls last)
    is kept, and its id becomes the `class_id`. Full texts are compared, ignoring case and whitespace differences.
    Texts shorter than a shingle match only texts with the same words, and null, empty and blank texts form one
    cluster. Duplicate rows each count and get the same result. Other columns are ignored, and empty input
    produces empty output.
    """
    decisions_df = _mark_duplicates(docs_df, similarity)
    return decisions_df.select(
        "identity.doc_id",
        F.col("keeper.doc_id").alias("class_id"),
        "class_size",
        "kept",
    )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one full row per cluster, selected as in `find_near_duplicates`. Identical rows are kept only once."""
    return filter_by_decisions(docs_df, _mark_duplicates(docs_df, similarity))


def _mark_duplicates(docs_df: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    texts = docs_df.select(document_key(), text_or_empty().alias("text"))
    sketch_schema = "identity struct<doc_id: long, text_hash: long>, node binary, size long, buckets array<long>"
    with limit_arrow_batch_size(docs_df.sparkSession, ARROW_SLICE_BATCH_BYTES):
        sketches = materialize(
            texts.mapInArrow(
                partial(_sketch_batches, similarity=similarity), sketch_schema
            ),
            "sketches",
        )
        # The bags are as large as their texts, so release them as soon as clustering completes.
        components_df = MaterializationChain().advance(
            partial(_cluster_nodes, texts, sketches, similarity), "node-classes"
        )

    assignments_df = join_lookup(
        sketches.select("identity", "node"), components_df, ["node"], "left"
    )
    assignments_df = assignments_df.select(
        "identity", F.coalesce("component", "node").alias("component")
    )
    canonical_key = F.min(F.struct(F.isnull("identity.doc_id"), "identity"))["identity"]
    clusters_df = assignments_df.groupBy("component").agg(
        canonical_key.alias("keeper"), F.count("*").alias("class_size")
    )
    return (
        join_lookup(
            assignments_df,
            materialize(clusters_df.filter("class_size > 1"), "classes"),
            ["component"],
            "left",
        )
        .withColumns(
            {
                "keeper": F.coalesce("keeper", "identity"),
                "class_size": F.coalesce("class_size", F.lit(1)),
            }
        )
        .withColumn("kept", F.col("identity") == F.col("keeper"))
    )


def _cluster_nodes(
    texts: DataFrame, sketches: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    members_df = _find_band_collisions(sketches)
    bags_df = _build_node_bags(
        texts, sketches, members_df.select("node").distinct(), similarity
    )
    return cluster_similar_nodes(
        members_df, bags_df, similarity.threshold, similarity.crowd
    )


def _find_band_collisions(sketches: DataFrame) -> DataFrame:
    """Return the members of LSH buckets that contain more than one node.

    Most buckets are singletons, so bucket sizes are counted from the keys alone.
    """
    keys_df = (
        sketches.select("node", "buckets")
        .distinct()
        .select(F.explode("buckets").alias("bucket"))
    )
    shared_buckets_df = materialize(
        keys_df.groupBy("bucket").count().filter(F.col("count") > 1).select("bucket"),
        "buckets",
    )
    members_df = sketches.select(
        F.explode("buckets").alias("bucket"),
        "node",
        "size",
        F.col("size").alias("reach"),
    )
    return materialize(
        join_lookup(members_df, shared_buckets_df, ["bucket"], "semi").distinct(),
        "members",
    )


def _build_node_bags(
    texts: DataFrame,
    sketches: DataFrame,
    nodes_df: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Compute `tokens` for each node in `nodes_df` from one representative document."""
    doc_counts_df = (
        join_lookup(sketches, nodes_df, ["node"], "semi")
        .groupBy("node", "identity")
        .count()
    )
    representatives_df = doc_counts_df.groupBy("node").agg(
        F.min(F.struct("count", "identity")).alias("document")
    )
    representatives_df = materialize(
        representatives_df.select("node", "document.*"), "representatives"
    )
    node_texts_df = join_lookup(
        texts, representatives_df.filter(F.col("count") == 1), ["identity"]
    )
    duplicates_df = representatives_df.filter(F.col("count") > 1)
    if not duplicates_df.isEmpty():
        node_texts_df = node_texts_df.union(
            join_lookup(texts, duplicates_df, ["identity"]).distinct()
        )
    tokenize = partial(_tokenize_batches, shingle_words=similarity.shingle_words)
    return materialize(
        node_texts_df.select("node", "text").mapInArrow(
            tokenize, "node binary, tokens binary"
        ),
        "bags",
    )


@releases_memory
def _sketch_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, **_BATCH_LIMITS):
        bags = build_shingle_bags(batch["text"], similarity.shingle_words)
        bucket_keys = band_keys(
            bag_min_hash(bags, similarity.bands * similarity.band_rows),
            similarity.bands,
        )
        yield pa.record_batch(
            {
                "identity": batch["identity"],
                "node": pa.array(
                    [xxhash.xxh3_128_digest(tokens) for tokens in bags.as_sets()],
                    pa.binary(),
                ),
                "size": bags.sizes,
                "buckets": to_list_array(
                    bucket_keys.reshape(-1),
                    np.arange(len(bucket_keys) + 1) * similarity.bands,
                ),
            }
        )


@releases_memory
def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, **_BATCH_LIMITS):
        token_sets = build_shingle_bags(batch["text"], shingle_words).as_sets()
        yield pa.record_batch(
            {
                "node": batch["node"],
                "tokens": pa.array([tokens.tobytes() for tokens in token_sets]),
            }
        )
