import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparing import sorted_rows
from tests.llm.corpora import (
    documents_df,
    generate_text,
    read_sample_table,
    df_from_columns,
)
from tillstream.llm import queries
from tillstream.llm.pieces.codec import (
    PieceDecoder,
    PieceEncoder,
    decode_documents,
    encode_documents,
)
from tillstream.llm.pieces.suffixes import SuffixArray
from tillstream.llm.pieces.vocabulary import Vocabulary

FRAGMENTS = [
    " ",
    " " * 19,
    "▁",
    "\n",
    "\0",
    "<s>",
    "<0x0A>",
    "the",
    "ing",
    "internation",
    "==",
    "...",
    "ла",
    "梦",
    "𐐷",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.text("abest ", max_size=9) | st.text(max_size=2)
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.tokenizer_file(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library(vocabulary):
    return SentencePieceProcessor(model_proto=vocabulary.model)


def test_suffix_array_matches_linear_scan():
    rng = np.random.default_rng(0)
    text = rng.choice([1, 1, 1, 1, 1, 70_000], size=400)
    lengths = rng.integers(1, 15, size=60)
    patterns = np.array(
        [
            np.pad(rng.choice([1, 1, 1, 70_000], length), (0, 14 - length))
            for length in lengths
        ]
    )
    counts, starts = SuffixArray(text, depth=14).occurrences(patterns, lengths)
    for pattern, length, actual in zip(
        patterns, lengths, np.split(starts, np.cumsum(counts)[:-1])
    ):
        expected = [
            pos
            for pos in range(len(text))
            if np.array_equal(text[pos : pos + length], pattern[:length])
        ]
        assert sorted(actual) == expected


def test_encoding_and_decoding_match_sentencepiece(vocabulary, library):
    encode = PieceEncoder(vocabulary)
    decode = PieceDecoder(vocabulary)

    @settings(max_examples=60, deadline=None, derandomize=True, database=None)
    @given(st.lists(TEXTS, min_size=1, max_size=12))
    def assert_matches_reference(texts):
        ids = encode(pa.array(texts))
        assert ids.to_pylist() == library.encode(texts)
        assert decode(ids).cast(pa.string()).to_pylist() == [
            library.decode(token_ids) for token_ids in ids.to_pylist()
        ]

    assert_matches_reference()


def test_unigram_model_finds_highest_scoring_segmentation(vocabulary):
    # Append a second trainer_spec to the protobuf to override the model type.
    unigram = Vocabulary(vocabulary.model + b"\x12\x02\x18\x01")
    texts = [
        "internationalisation",
        "the tokenizer 𐐷x",
        *(generate_text(seed, 1) for seed in range(30)),
    ]
    actual_ids = PieceEncoder(unigram)(pa.array(texts))
    reference_ids = SentencePieceProcessor(model_proto=unigram.model).encode(texts)
    assert PieceDecoder(unigram)(actual_ids).cast(pa.string()).to_pylist() == texts
    total_scores = [
        [unigram.scores[ids].sum() for ids in batch]
        for batch in (actual_ids.to_pylist(), reference_ids)
    ]
    assert total_scores[0] == pytest.approx(total_scores[1], rel=1e-6)


def test_rejects_unsupported_model_types(vocabulary):
    with pytest.raises(ValueError, match="only BPE and unigram"):
        Vocabulary(vocabulary.model + b"\x12\x02\x18\x03")


def test_sample_token_ids_match_sentencepiece_and_round_trip(spark, data_dir, library):
    rows = sorted_rows(read_sample_table(data_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, ids := library.encode(text), len(ids), text, True)
        for doc_id, text in rows
    ]
    assert sorted_rows(queries.sentence_pieces(spark, data_dir)) == expected


def test_edge_case_rows_round_trip(vocabulary, library):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " a "),
        (3, " a "),
        (4, generate_text(0, 100_000)),
        (5, "ab" * 5000),
    ]
    encoded_df = encode_documents(documents_df(*rows).coalesce(1), vocabulary)
    assert sorted_rows(encoded_df, "doc_id", "ids") == [
        (doc_id, library.encode(text or "")) for doc_id, text in rows
    ]
    assert sorted_rows(decode_documents(encoded_df, vocabulary)) == [
        (doc_id, text or "") for doc_id, text in rows
    ]


def test_decoding_handles_null_control_and_invalid_ids(vocabulary):
    # Deliberately corrupted input: out-of-vocabulary IDs and a truncated UTF-8 sequence.
    ids = pa.array(
        [None, [1, 2], [None], [-1], [10**12], [vocabulary.byte_ids[0xC3]]],
        pa.list_(pa.int64()),
    )
    decoded_df = decode_documents(
        df_from_columns(doc_id=pa.array(range(6)), ids=ids).coalesce(1), vocabulary
    )
    assert [text for _, text in sorted_rows(decoded_df)] == [
        "",
        "",
        "⁇ ",
        "⁇ ",
        "⁇ ",
        "�",
    ]
