import pytest

from tests.comparing import assert_results_equal, sorted_rows
from tests.llm.corpora import (
    documents_df,
    generate_text,
    run_sql_on_tables,
    read_sample_table,
)
from tillstream.llm import queries
from tillstream.llm.exact_dedup import (
    ChunkingSettings,
    drop_exact_duplicates,
    find_exact_duplicates,
    with_chunks,
)
from tillstream.llm.statements import EXACT_DUPLICATES_SQL

LONG_TEXT = generate_text(0, 150_000)


def test_sample_duplicate_groups_match_reference_sql(spark, data_dir):
    expected = run_sql_on_tables(
        EXACT_DUPLICATES_SQL, documents=read_sample_table(data_dir, "documents")
    )
    assert_results_equal(queries.exact_copies(spark, data_dir), expected)


def test_chunking_is_lossless_and_stable_under_insertion():
    texts = [
        generate_text(1, 3000),
        "new words " + generate_text(1, 3000),
        "é" * 500,
        "",
    ]
    chunked_df = with_chunks(
        documents_df(*enumerate(texts)).select("doc_id", "text"),
        ChunkingSettings(16, max_bytes=301),
    )
    chunks = [doc_chunks for _, doc_chunks in sorted_rows(chunked_df)]
    assert [b"".join(doc_chunks).decode() for doc_chunks in chunks] == [
        text + " " for text in texts
    ]
    assert max(len(chunk) for doc_chunks in chunks for chunk in doc_chunks) == 301
    assert len(chunks[0]) > 100 and len(set(chunks[0]) - set(chunks[1])) <= 2


@pytest.mark.parametrize("broadcasts", [True, False])
def test_fingerprint_collisions_do_not_merge_distinct_texts(broadcasts, request):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    texts = [generate_text(doc_id % 40, 2) for doc_id in range(100)]
    groups_df = find_exact_duplicates(
        documents_df(*enumerate(texts)),
        chunking=ChunkingSettings(mean_words=2, fingerprint_bits=1),
    )
    max_ids = {text: doc_id for doc_id, text in enumerate(texts)}
    assert sorted_rows(groups_df) == [
        (n, max_ids[text], texts.count(text), n == max_ids[text])
        for n, text in enumerate(texts)
    ]


def test_groups_edge_cases_and_keeps_one_full_row_per_group():
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, LONG_TEXT),
        (5, LONG_TEXT),
        (6, LONG_TEXT + "."),
        (7, "a b"),
        (7, "a b"),
        (None, "a b"),
    ]
    docs = documents_df(*rows, (None, "b a"), (4, "A b"))
    assert sorted_rows(find_exact_duplicates(docs)) == [
        (None, None, 1, True),
        (None, 7, 3, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
        (6, 6, 1, True),
        *[(7, 7, 3, True)] * 2,
    ]
    assert_results_equal(
        drop_exact_duplicates(docs),
        documents_df(*rows[1:3], *rows[4:7], (None, "b a"), (4, "A b")),
    )
