"""Store a corpus as one plane-compressed sequence of token ids in ascending `doc_id` order.

The store is a directory with two tables. Parquet is only a container: it provides support for any file system,
and Spark's commit protocol protects against executor loss.

- `chunks` has one row per batch of whole documents: their ids and lengths, and their tokens in fixed-size
  blocks, each a list of planes. Each file holds one `part`, a range partition written by one task.
- `index` has one row per chunk: its part and chunk number, first and last document, and global `start` offset.
  It is written last, so a store without it is incomplete.
"""

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillstream.llm.arrays import flatten_list_array, lengths_to_offsets, split_batches
from tillstream.llm.documents import document_id, limit_arrow_batch_size, text_or_empty
from tillstream.llm.offsets import add_cumulative_offset
from tillstream.llm.tokens.encoding import WordwiseEncoder
from tillstream.llm.tokens.planes import (
    BIT_PLANES,
    BYTE_PLANES,
    pack_block,
    unpack_block,
)
from tillstream.operators.lookups import join_lookup
from tillstream.sources.files import join_path
from tillstream.sources.workspace import materialize

_CHUNK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "chunk": pa.int32(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "start_in_part": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "plane_bits": pa.int32(),
        "block_ids": pa.int32(),
        "blocks": pa.list_(pa.list_(pa.binary())),
    }
)

# Chunks are large and already compressed. Small row groups limit reader memory and enable row group skipping.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


@dataclass(frozen=True)
class StoreLayout:
    """Storage settings: 1- or 8-bit planes, `block_ids` tokens per block, about `part_bytes` of text per partition."""

    plane_bits: int = BYTE_PLANES
    block_ids: int = 1 << 16
    compression_level: int = 3
    part_bytes: int = 256 << 20

    def __post_init__(self) -> None:
        if self.plane_bits not in (BIT_PLANES, BYTE_PLANES) or self.block_ids < 1:
            raise ValueError("plane_bits must be 1 or 8, and block_ids positive")


def write_token_store(
    documents_df: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    layout: StoreLayout = StoreLayout(),
) -> None:
    """Tokenize each document in full, append `end_id`, and write the store to the new directory `path`.

    Null or empty text encodes to just `end_id`. Null ids sort first. Rows with duplicate ids are all stored,
    ordered by the `xxhash64` of their text. Other columns are ignored, and empty input produces an empty store.
    """
    spark = documents_df.sparkSession
    texts_df = documents_df.select(document_id(), text_or_empty().alias("text"))
    text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(text_bytes / layout.part_bytes)
    )
    # Salt against skew: the text hash spreads a hot id across partitions, and the partition id spreads duplicate rows.
    salted_df = texts_df.withColumns(
        {"text_hash": F.xxhash64("text"), "task": F.spark_partition_id()}
    )
    partitioned_df = salted_df.repartitionByRange(
        num_partitions, "doc_id", "text_hash", "task"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "doc_id", "text_hash", "text"
    ).select("doc_id", "text")

    pack = partial(
        _pack_part,
        definition=Path(tokenizer_file).read_text("utf-8"),
        end_id=end_id,
        layout=layout,
    )
    chunks_df = sorted_df.withColumn("part", F.spark_partition_id()).mapInArrow(
        pack, from_arrow_schema(_CHUNK_SCHEMA)
    )
    with limit_arrow_batch_size(spark):
        chunks_df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(
            join_path(path, "chunks")
        )

    metadata_df = _read_chunks(spark, path).select(
        "part", "chunk", "first_doc_id", "last_doc_id", "n_tokens"
    )
    index_df = add_cumulative_offset(
        metadata_df, [], "part", ["chunk"], F.col("n_tokens")
    ).withColumnRenamed("offset", "start")
    index_df.write.parquet(join_path(path, "index"))


def read_token_store(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens` and `ids` (binary, little-endian unsigned 32-bit integers).

    With an inclusive `id_range`, only the chunks that overlap it are unpacked. Corrupt planes raise an error.
    """
    index_df = spark.read.parquet(join_path(path, "index"))
    part_offsets_df = materialize(
        index_df.where("chunk = 0").select("part", "start"), "part-starts"
    )
    chunks_df = _read_chunks(spark, path)
    if id_range:
        within_upper_bound = F.isnull("first_doc_id") | (
            F.col("first_doc_id") <= id_range[1]
        )
        chunks_df = chunks_df.where(
            within_upper_bound & (F.col("last_doc_id") >= id_range[0])
        )
    documents_df = join_lookup(chunks_df, part_offsets_df, ["part"]).mapInArrow(
        _unpack_chunks, "doc_id long, start long, n_tokens long, ids binary"
    )
    return (
        documents_df.where(F.col("doc_id").between(*id_range))
        if id_range
        else documents_df
    )


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_CHUNK_SCHEMA)).parquet(
        join_path(path, "chunks")
    )


def _pack_part(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, layout: StoreLayout
) -> Iterator[pa.RecordBatch]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    compressor = zstandard.ZstdCompressor(
        level=layout.compression_level, write_checksum=True
    )
    encoder, start = None, 0
    for chunk_idx, batch in enumerate(split_batches(batches)):
        encoder = encoder or WordwiseEncoder(definition)
        ids, offsets = flatten_list_array(encoder(batch["text"]))
        ids = np.insert(ids.view(np.uint32), offsets[1:], end_id)
        blocks = (
            ids[i : i + layout.block_ids] for i in range(0, len(ids), layout.block_ids)
        )
        doc_ids = batch["doc_id"].to_pylist()
        chunk = {
            "part": batch["part"][0].as_py(),
            "chunk": chunk_idx,
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
            "n_tokens": len(ids),
            "start_in_part": start,
            "doc_ids": doc_ids,
            "lengths": np.diff(offsets) + 1,
            "plane_bits": layout.plane_bits,
            "block_ids": layout.block_ids,
            "blocks": [
                pack_block(block, layout.plane_bits, compressor) for block in blocks
            ],
        }
        yield pa.RecordBatch.from_pylist([chunk], _CHUNK_SCHEMA)
        start += len(ids)


def _unpack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for row_idx in range(len(batch)):
            (chunk,) = batch.slice(row_idx, 1).to_pylist()
            ids = np.empty(chunk["n_tokens"], dtype="<u4")
            for block_idx, frames in enumerate(chunk["blocks"]):
                block = ids[block_idx * chunk["block_ids"] :][: chunk["block_ids"]]
                block[:] = unpack_block(
                    frames, len(block), chunk["plane_bits"], decompressor
                )
            offsets = lengths_to_offsets(chunk["lengths"])
            buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
                    "start": chunk["start"] + chunk["start_in_part"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(offsets) - 1, buffers
                    ).cast(pa.binary()),
                }
            )
