import math

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import sorted_rows
from tests.llm.corpora import (
    run_sql_on_tables,
    read_sample_table,
    df_from_columns,
    with_conflicting_columns,
)
from tillstream.llm import queries
from tillstream.llm.neighbours.descent import NNDescentSettings, build_graph
from tillstream.llm.neighbours.search import SearchConfig, find_nearest_neighbours
from tillstream.llm.statements import EXACT_NEIGHBOURS_SQL


def recall(actual, embeddings):
    """Return recall against the exact nearest neighbours, asserting that counts and scores of shared pairs match."""
    actual, expected = (
        {
            (query_id, vec_id): score
            for query_id, vec_id, score in sorted_rows(
                table, "query_id", "vec_id", "score"
            )
        }
        for table in (
            actual,
            run_sql_on_tables(EXACT_NEIGHBOURS_SQL, embeddings=embeddings),
        )
    )
    assert len(actual) == len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], rel=1e-12)
        for pair in actual.keys() & expected.keys()
    )
    return len(actual.keys() & expected.keys()) / len(expected)


def test_sample_search_has_high_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assert (
        recall(
            queries.similar_vectors(spark, data_dir),
            read_sample_table(data_dir, "embeddings"),
        )
        >= 0.98
    )


def test_nn_descent_and_search_handle_segments_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(4500, 8)) * rng.uniform(0.5, 2, (4500, 1))).astype(
        np.float32
    )
    vectors[1::3] = vectors[1] / np.linalg.norm(vectors[1])
    table = pa.table(
        {"vec_id": np.arange(len(vectors)), "embedding": pa.array(list(vectors))}
    )
    embeddings_df = spark.createDataFrame(table)
    graph_df = build_graph(
        embeddings_df, NNDescentSettings(degree=10, segment_size=2500)
    )

    nodes = sorted_rows(graph_df.select("id", "segment", "links"))
    segments = np.array([segment for _, segment, _ in nodes])
    assert len(nodes) == len(vectors) and len(set(segments)) == 2
    scores = np.where(
        segments[::3, None] == segments, vectors[::3] @ vectors.T, -np.inf
    )
    scores[np.arange(len(scores)), np.arange(0, len(vectors), 3)] = -np.inf
    assert (
        np.mean(
            [
                nearest in neighbours
                for nearest, (_, _, neighbours) in zip(
                    scores.argmax(axis=1), nodes[::3]
                )
            ]
        )
        >= 0.9
    )
    assert (
        recall(
            find_nearest_neighbours(
                graph_df, embeddings_df.filter("vec_id % 20 = 0"), SearchConfig(beam=64)
            ),
            table,
        )
        >= 0.95
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id():
    valid_rows = [
        (0, [1, 0]),
        (2, [3, 1]),
        (2, [3, 1]),
        (1, [3, 2]),
        (3, [-1, 0]),
        (4, [1, 1, 1]),
    ]
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0, -0.0]),
        (8, [1, None]),
        (9, [1, math.nan]),
        (10, [math.inf, 1]),
    ]
    ids, vectors = zip(*valid_rows, *invalid_rows, (None, [9, 9]))
    embeddings_df = with_conflicting_columns(
        df_from_columns(
            vec_id=pa.array(ids), embedding=pa.array(vectors, pa.list_(pa.float32()))
        )
    )
    neighbours_df = find_nearest_neighbours(
        build_graph(embeddings_df), embeddings_df.filter("vec_id = 0 OR vec_id > 3")
    )
    assert sorted_rows(neighbours_df) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, 3.0),
        (0, 3, 3, -1.0),
    ]
