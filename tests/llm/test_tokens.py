import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.comparing import sorted_rows
from tests.llm.corpora import documents_df, generate_text, read_sample_table
from tillstream.llm import queries
from tillstream.llm.arrays import WordCache
from tillstream.llm.tokens.encoding import WordwiseEncoder
from tillstream.llm.tokens.planes import (
    BIT_PLANES,
    BYTE_PLANES,
    pack_block,
    unpack_block,
)
from tillstream.llm.tokens.store import StoreLayout, read_token_store, write_token_store

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "́",
    "'s",
    "'",
    ".",
    "!?",
    "Σ",
    "İ",
    "é",
    "中",
    "😀",
    "7",
]
TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "the", "A", "<|endoftext|>"]) | st.text(max_size=3)
).map("".join)


def place_in_store(row):
    doc_id, text = row
    return (
        doc_id is not None,
        doc_id,
        int.from_bytes(
            xxhash.xxh64_digest((text or "").encode(), seed=42), signed=True
        ),
    )


def expected_documents(rows, tokenizer_file, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    offset = 0
    for doc_id, text in sorted(rows, key=place_in_store):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
        )
        yield doc_id, offset, len(ids), ids.tobytes()
        offset += len(ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_reference_tokenizer(name):
    tokenizer_json = Path(queries.tokenizer_file(name)).read_text("utf-8")
    encoder = WordwiseEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.reuses_words

    @settings(max_examples=150, deadline=None, derandomize=True, database=None)
    @given(st.lists(TEXTS, min_size=1, max_size=8))
    def assert_ids_match(texts):
        assert encoder(pa.array(texts)).to_pylist() == [
            tokenizer.encode(t, add_special_tokens=False).ids for t in texts
        ]

    assert_ids_match()


def test_encodes_text_containing_word_separator():
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    texts = ["before \ufdd0 in\ufdd0side", generate_text(0, 1000)]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert WordwiseEncoder(tokenizer.to_str())(pa.array(texts)).to_pylist() == expected


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert WordwiseEncoder(tokenizer.to_str())(pa.array(["a, b"])).to_pylist() == [
        tokenizer.encode("a, b").ids
    ]


def test_word_cache_returns_correct_values_when_full():
    length_cache = WordCache(pa.compute.utf8_length, capacity=60)
    for words in (["a", "bb", "a"], ["ccc", "bb", "dddd"], ["dddd", "a"], []):
        assert length_cache(pa.array(words, pa.large_string())).to_pylist() == list(
            map(len, words)
        )


@pytest.mark.parametrize("plane_bits", [BIT_PLANES, BYTE_PLANES])
@pytest.mark.parametrize("largest", [0, 1, 255, 256, 49_407, 2**32 - 1])
def test_block_packing_round_trips(plane_bits, largest):
    ids = np.append(
        np.random.default_rng(0).integers(largest + 1, size=1000), largest
    ).astype(np.uint32)
    frames = pack_block(ids, plane_bits, zstandard.ZstdCompressor())
    assert len(frames) == -(-largest.bit_length() // plane_bits)
    assert np.array_equal(
        unpack_block(frames, len(ids), plane_bits, zstandard.ZstdDecompressor()), ids
    )


def test_stored_sample_tokens_match_reference_tokenizer(spark, data_dir):
    rows = sorted_rows(read_sample_table(data_dir, "documents"), "doc_id", "text")
    expected = expected_documents(
        rows, queries.tokenizer_file(queries.WORD_TOKENIZER), 2
    )
    assert sorted_rows(queries.stored_tokens(spark, data_dir)) == [
        (*row, zlib.crc32(ids)) for *row, ids in expected
    ]


def test_edge_case_rows_round_trip_through_small_blocks_in_full_and_range_reads(
    spark, tmp_path, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rows = [
        (None, "no id"),
        (-5, None),
        (1, ""),
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (3, generate_text(0, 50_000)),
        (2**40, "last"),
    ]
    store_path = str(tmp_path / "store")
    tokenizer_file = queries.tokenizer_file("byte_bpe_50k.json")
    write_token_store(
        documents_df(*reversed(rows)),
        store_path,
        tokenizer_file,
        70_000,
        StoreLayout(BIT_PLANES, block_ids=999),
    )
    expected = list(expected_documents(rows, tokenizer_file, 70_000))
    assert sorted_rows(read_token_store(spark, store_path)) == expected
    assert sorted_rows(read_token_store(spark, store_path, (-5, 2))) == expected[1:6]


def test_skewed_ids_and_duplicate_rows_are_spread_across_partitions(spark, tmp_path):
    columns = (
        "if(id % 2 = 0, NULL, 7) AS doc_id",
        "if(id % 2 = 0, string(id), 'copy') AS text",
    )
    docs_df = spark.range(4000, numPartitions=8).selectExpr(*columns)
    store_path = str(tmp_path / "store")
    tokenizer_file = queries.tokenizer_file("byte_bpe_50k.json")
    write_token_store(
        docs_df, store_path, tokenizer_file, 2, StoreLayout(part_bytes=2000)
    )
    assert sorted_rows(read_token_store(spark, store_path)) == list(
        expected_documents(sorted_rows(docs_df), tokenizer_file, 2)
    )
    part_counts_df = (
        spark.read.parquet(f"{store_path}/chunks")
        .selectExpr("part", "explode(doc_ids)")
        .groupBy("part")
        .count()
    )
    assert max(count for _, count in sorted_rows(part_counts_df)) <= 1000
