import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import sorted_rows
from tests.llm.corpora import documents_df, generate_text, read_sample_table
from tillstream.llm import queries
from tillstream.sources.workspace import materialize


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            read_sample_table(data_dir, name).slice(0, 0),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    base_text = generate_text(1, 200)
    long_text = generate_text(2, 50_000)
    # Synthetic toxic text.
    toxic_row = (1, f"{generate_text(3, 30)} you stupid worthless idiot")
    duplicate_rows = [
        (2, base_text),
        (3, base_text),
        (4, base_text + " indeed"),
        *[(5, long_text, None)] * 2,
    ]
    docs = documents_df(
        toxic_row,
        *duplicate_rows,
        (6, None, None),
        (7, ""),
        (None, generate_text(4, 30)),
    )

    ids_by_stage, input_columns = {}, docs.columns
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.columns == input_columns
        ids_by_stage[name] = [doc_id for (doc_id,) in sorted_rows(docs, "doc_id")]
    assert ids_by_stage["toxicity"] == [None, 2, 3, 4, 5, 5, 6, 7]
    assert ids_by_stage["exact_dedup"] == [None, 3, 4, 5, 7]
    assert ids_by_stage["near_dedup"] == [None, 3, 5, 7]
    assert ids_by_stage["mixing"] == [None, None, 3, 3, 5]
    assert sorted_rows(
        encode(spark, docs, data_dir), "doc_id", "decoded"
    ) == sorted_rows(docs, "doc_id", "text")


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.source_mix,
        queries.exact_copies,
        queries.balanced_shards,
        queries.page_texts,
        queries.similar_vectors,
        queries.toxicity_scores,
        queries.near_copies,
        queries.stored_tokens,
        queries.sentence_pieces,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert sorted_rows(job(spark, empty_dir)) == []
