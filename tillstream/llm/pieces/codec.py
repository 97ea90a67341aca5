"""SentencePiece encoding and decoding of DataFrames. Both run in a single pass without a shuffle."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillstream.llm.arrays import (
    WordCache,
    bytes_and_offsets,
    split_texts,
    flatten_list_array,
    to_list_array,
    releases_memory,
    split_batches,
)
from tillstream.llm.documents import document_id, text_or_empty
from tillstream.llm.pieces.lattice import Segmenter
from tillstream.llm.pieces.vocabulary import WORD_BOUNDARY_MARKER, Vocabulary


class PieceEncoder:
    """Encodes texts to the same token ids as the `sentencepiece` library, which is used only for normalisation.

    If no piece spans a word boundary, only the batch's uncached words are indexed.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._splits_words = vocabulary.splits_words
        self._normalize = SentencePieceProcessor(model_proto=vocabulary.model).normalize
        self._segment = WordCache(Segmenter(vocabulary))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null."""
        normalized = pa.array(
            map(self._normalize, texts.to_pylist()), pa.large_string(), size=len(texts)
        )
        data, offsets = bytes_and_offsets(normalized)
        byte0, byte1, byte2 = WORD_BOUNDARY_MARKER.encode()
        marker_positions = np.flatnonzero(
            (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
        )
        is_run_start = np.diff(marker_positions, prepend=-4) > 3
        words, word_offsets = split_texts(
            data, offsets, marker_positions[is_run_start & self._splits_words]
        )
        ids, id_offsets = flatten_list_array(self._segment(words))
        return to_list_array(ids, id_offsets[word_offsets])


class PieceDecoder:
    """Decodes lists of token ids to raw text bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._surfaces = pa.array(vocabulary.surfaces, pa.binary())

    def __call__(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Return the decoded bytes of each list. Lists must be non-null."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._vocabulary.unknown_id
        )
        offsets = id_lists.offsets.to_numpy()
        texts = pc.binary_join(
            to_list_array(self._surfaces.take(ids), offsets - offsets[0]), b""
        )
        if not self._vocabulary.adds_prefix:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, verify: bool = False
) -> DataFrame:
    """Tokenize the full text of each document, returning `doc_id`, `ids` and `n_tokens`.

    If `verify` is set, also return the `decoded` text and a `round_trip` flag for whether it matches the input. The
    round trip fails if the model's normaliser changes the text or the text contains the word boundary marker, U+2581.

    Null and empty texts produce no tokens. Null document ids and duplicate rows are preserved, other columns are
    ignored, and empty input produces an empty result.
    """
    schema = "doc_id long, ids array<int>, n_tokens long" + (
        ", decoded string, round_trip boolean" if verify else ""
    )
    texts = docs.select(document_id(), text_or_empty().alias("text"))
    return texts.mapInArrow(
        partial(_encode, vocabulary=vocabulary, verify=verify), schema
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into `doc_id` and `text`.

    Null lists are treated as empty and control tokens are dropped. Null and out-of-vocabulary ids decode to the
    unknown piece, and byte tokens that form invalid UTF-8 decode to U+FFFD.
    """
    ids = F.coalesce(F.col("ids").cast("array<long>"), F.array().cast("array<long>"))
    decoded = encoded.select(document_id(), ids.alias("ids")).mapInArrow(
        partial(_decode_batches, vocabulary=vocabulary), "doc_id long, text binary"
    )
    return decoded.withColumn("text", text_or_empty())


@releases_memory
def _encode(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, verify: bool
) -> Iterator[pa.RecordBatch]:
    encode = PieceEncoder(vocabulary)
    decode = PieceDecoder(vocabulary)
    for batch in split_batches(batches):
        ids = encode(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "ids": ids,
            "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
        }
        if verify:
            decoded = decode(ids).cast(pa.string())
            columns |= {
                "decoded": decoded,
                "round_trip": pc.equal(decoded, batch["text"]),
            }
        yield pa.record_batch(columns)


def _decode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    decode = PieceDecoder(vocabulary)
    for batch in batches:
        yield pa.record_batch({"doc_id": batch["doc_id"], "text": decode(batch["ids"])})
