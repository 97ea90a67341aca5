"""Exact deduplication with content-defined chunking, using only DataFrame functions.

Each text is split at boundaries determined by its words. Every distinct chunk gets an id, and a text is
represented by its manifest (the `recipe` column): the ordered list of its chunk ids, about 1% of its size. Texts
are equal if and only if their manifests are, so grouping and joining use manifests and never shuffle full texts.

A chunk id is a fingerprint plus a variant number. A fingerprint that occurs once needs no verification. Chunks
that share one are compared byte by byte, and different chunks get different variants, so a hash collision
cannot merge two texts. This takes one shuffle of chunks, plus a second pass over only those that collide.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.documents import document_key, filter_by_decisions, text_or_empty
from tillstream.operators.lookups import can_broadcast, join_lookup
from tillstream.sources.workspace import materialize


@dataclass(frozen=True)
class ChunkingSettings:
    """Chunks average `mean_words` words and are capped at `max_bytes`. No setting affects deduplication results."""

    mean_words: int = 256
    max_bytes: int = 1 << 16
    fingerprint_bits: int = 64

    def fingerprint(self, chunk: Column) -> Column:
        """Hash a chunk to `fingerprint_bits` bits, without checking for collisions."""
        return F.shiftright(F.xxhash64(chunk), 64 - self.fingerprint_bits)


def with_chunks(
    texts: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Replace the non-null `text` with binary `chunks` that concatenate to the text plus one trailing space.

    A chunk ends where the hash of its last two words is a multiple of `mean_words`, so an edit only affects
    adjacent boundaries.
    """
    words, ends = F.col("words"), F.col("ends")

    def is_boundary(word_count: Column) -> Column:
        window_hash = F.xxhash64(
            F.get(words, word_count - 2), F.get(words, word_count - 1)
        )
        return (window_hash % chunking.mean_words == 0) | (word_count == F.size(words))

    def build_chunk(end: Column, index: Column) -> Column:
        start = F.coalesce(F.get(ends, index - 1), F.lit(0))
        return F.concat(
            F.array_join(F.slice(words, start + 1, end - start), " "), F.lit(" ")
        ).cast("binary")

    def split_oversized(chunk: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(chunk), F.lit(chunking.max_bytes))
        return F.transform(
            starts, lambda start: F.substring(chunk, start, chunking.max_bytes)
        )

    return (
        texts.withColumn("words", F.split("text", " "))
        .withColumn("ends", F.filter(F.sequence(F.lit(1), F.size(words)), is_boundary))
        .withColumn(
            "chunks",
            F.flatten(F.transform(F.transform(ends, build_chunk), split_oversized)),
        )
        .drop("text", "words", "ends")
    )


def build_chunk_manifests(
    docs: DataFrame,
    *extra_cols: Column,
    chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Return each row's `identity`, `extra_cols` (the `carried` struct) and verified chunk ids (`recipe`)."""
    texts = docs.select(
        document_key(),
        F.struct(F.col("doc_id").cast("long"), *extra_cols).alias("carried"),
        "text",
    )
    chunked = with_chunks(texts.withColumn("text", text_or_empty()), chunking)
    unverified = chunked.select(
        "identity",
        "carried",
        F.transform("chunks", chunking.fingerprint).alias("fingerprints"),
    )
    unverified = materialize(unverified, "draft-recipes")

    # posexplode_outer stops Catalyst from chunking each text a second time just to check for a non-empty array.
    chunks = chunked.select(
        "identity", F.posexplode_outer("chunks").alias("position", "chunk")
    )
    chunks = chunks.withColumn("fingerprint", chunking.fingerprint(F.col("chunk")))
    verified = _with_collision_variants(
        unverified, chunks, _colliding_fingerprints(unverified, chunks)
    )

    def build_chunk_id(fingerprint: Column, position: Column) -> Column:
        variant = F.coalesce(F.try_element_at("variants", position), F.lit(0))
        return F.struct(fingerprint.alias("fingerprint"), variant.alias("variant"))

    return verified.select(
        "identity",
        "carried",
        F.transform("fingerprints", build_chunk_id).alias("recipe"),
    )


def find_exact_duplicates(
    docs: DataFrame,
    *extra_cols: Column,
    chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the named expressions in `extra_cols` for each row.

    Among identical texts of any length, the one with the largest id is kept. Null text is treated as empty, and
    null ids sort lowest. Duplicate rows each count towards `group_size` and get the same result. Other columns
    are ignored, and empty input produces empty output.
    """
    decisions = _mark_duplicates(
        build_chunk_manifests(docs, *extra_cols, chunking=chunking)
    )
    unpacked_cols = [
        F.col("carried")[name].alias(name)
        for name in decisions.schema["carried"].dataType.names[1:]
    ]
    return decisions.select(
        "identity.doc_id", "keep_id", "group_size", "kept", *unpacked_cols
    )


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Keep one full row per distinct text, chosen as in `find_exact_duplicates`. Repeated rows are kept once."""
    return filter_by_decisions(
        docs, _mark_duplicates(build_chunk_manifests(docs, chunking=chunking))
    )


def _duplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    return (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .select("fingerprint")
    )


def _colliding_fingerprints(manifests: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the fingerprints shared by more than one distinct chunk."""
    duplicates = materialize(
        _duplicate_fingerprints(
            manifests.select(F.explode("fingerprints").alias("fingerprint"))
        ),
        "repeated-chunks",
    )
    # Unique chunks need no comparison, but filtering them out with a shuffle join would cost more than it saves.
    if can_broadcast(duplicates):
        chunks = chunks.join(F.broadcast(duplicates), "fingerprint", "semi")
    # distinct() deduplicates map-side, so each task shuffles a chunk only once.
    return materialize(
        _duplicate_fingerprints(chunks.select("fingerprint", "chunk").distinct()),
        "colliding-fingerprints",
    )


def _with_collision_variants(
    manifests: DataFrame, chunks: DataFrame, colliding: DataFrame
) -> DataFrame:
    """Add `variants`, a map from chunk position to non-zero collision variant, or null if the document has none."""
    if colliding.isEmpty():
        return manifests.withColumn("variants", F.lit(None).cast("map<int, int>"))
    chunks = materialize(
        join_lookup(chunks, colliding, ["fingerprint"], "semi"), "colliding-chunks"
    )
    distinct_chunks = chunks.select("fingerprint", "chunk").distinct()
    variant = (
        F.row_number().over(Window.partitionBy("fingerprint").orderBy("chunk")) - 1
    )
    collisions = materialize(
        distinct_chunks.withColumn("variant", variant).filter("variant > 0"),
        "collisions",
    )
    positions = join_lookup(chunks, collisions, ["fingerprint", "chunk"]).groupBy(
        "identity"
    )
    variants = F.map_from_entries(F.collect_set(F.struct("position", "variant")))
    return join_lookup(
        manifests,
        materialize(positions.agg(variants.alias("variants")), "variants"),
        ["identity"],
        "left",
    )


def _mark_duplicates(manifests: DataFrame) -> DataFrame:
    doc_id = F.col("identity.doc_id")
    groups = manifests.groupBy("recipe").agg(
        F.max(doc_id).alias("keep_id"), F.count("*").alias("group_size")
    )
    duplicate_groups = materialize(groups.filter("group_size > 1"), "copy-groups")
    return (
        join_lookup(manifests, duplicate_groups, ["recipe"], "left")
        .withColumns(
            {
                "keep_id": F.coalesce("keep_id", doc_id),
                "group_size": F.coalesce("group_size", F.lit(1)),
            }
        )
        .withColumn("kept", doc_id.eqNullSafe(F.col("keep_id")))
    )
