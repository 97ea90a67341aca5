import math
from collections import Counter, defaultdict

import pytest

from tests.comparing import assert_results_equal, sorted_rows
from tests.llm.corpora import documents_df, run_sql_on_tables, read_sample_table
from tillstream.llm import queries
from tillstream.llm.mixing import (
    MixSettings,
    assign_round_robin_weights,
    compute_mix_decisions,
    mix_documents,
)
from tillstream.llm.statements import MIX_TARGETS_SQL


def target_deviations(decisions):
    """Return each source's target word count and the absolute deviation of its sampled word count."""
    sampled_words = Counter()
    for source, target, words in sorted_rows(decisions, "source", "target", "taken"):
        sampled_words[source, target] += words
    return {
        source: (target, abs(words - target))
        for (source, target), words in sampled_words.items()
    }


def test_sample_mix_meets_reference_targets_with_exponentially_tilted_rates(
    spark, data_dir
):
    decisions = queries.source_mix(spark, data_dir).toArrow()
    expected = run_sql_on_tables(
        MIX_TARGETS_SQL, documents=read_sample_table(data_dir, "documents")
    )
    assert_results_equal(decisions.select(expected.column_names), expected)
    assert all(
        deviation <= 0.01 * target
        for target, deviation in target_deviations(decisions).values()
    )

    tilts_by_source = defaultdict(list)
    expected_words = Counter()
    for source, target, size, rate, copies in sorted_rows(
        decisions, "source", "target", "size", "rate", "copies"
    ):
        assert math.floor(rate) <= copies <= math.ceil(rate) <= 2
        expected_words[source, target] += rate * size
        if 0 < rate < 2:
            tilts_by_source[source].append(math.log(rate) / size)
    assert all(
        words == pytest.approx(target, rel=1e-5)
        for (_, target), words in expected_words.items()
    )
    assert tilts_by_source and all(
        min(tilts) == pytest.approx(max(tilts)) for tilts in tilts_by_source.values()
    )


def test_weights_are_assigned_in_code_point_order_with_nulls_last():
    sources = ["B", "a", "￮", "😀", None]
    docs = documents_df(
        *((doc_id, "x", source) for doc_id, source in enumerate(sources * 2))
    )
    assert dict(sorted_rows(assign_round_robin_weights(docs, [5, 2, 1]))) == dict(
        zip(sources, [5, 2, 1, 5, 2])
    )


def test_mixing_handles_edge_cases_and_skew_regardless_of_partitioning(spark):
    skewed_rows = [(doc_id, "one two three", "hot") for doc_id in range(900)]
    edge_cases = [
        (1000, None, None),
        (1001, " \t\n", None),
        (None, "a b c", None),
        *[(1002, "w " * 300, None)] * 2,
    ]
    docs = documents_df(
        *skewed_rows,
        *edge_cases,
        (1003, "word " * 100_000, "unwanted"),
        (1004, "", "silent"),
    )
    weights_df = spark.sql(
        "FROM VALUES ('hot', 1), (NULL, 4), ('silent', 1) AS (source, weight)"
    )
    settings = MixSettings(volume=4000 / (2700 + 602 + 100_000))

    decisions = compute_mix_decisions(docs, weights_df, settings).toArrow()
    assert {
        source: pytest.approx(actual, abs=1e-6)
        for source, actual in target_deviations(decisions).items()
    } == {
        "hot": (2796, 0),
        None: (1204, 0),
        "silent": (0, 0),
        "unwanted": (0, 0),
    }
    mixed_df = mix_documents(docs.repartition(3), weights_df, settings)
    assert mixed_df.columns == docs.columns
    expected = [
        (doc_id,)
        for doc_id, copies in sorted_rows(decisions, "doc_id", "copies")
        for _ in range(copies)
    ]
    assert sorted_rows(mixed_df, "doc_id") == expected


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="max_copies"):
        MixSettings(max_copies=0)
