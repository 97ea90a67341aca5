"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic test data."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_results_equal, sorted_rows
from tests.llm.corpora import documents_df, generate_text, df_from_columns
from tillstream.llm import queries
from tillstream.llm.toxicity.kernel import LandmarkIndex, SubsequenceKernel
from tillstream.llm.toxicity.scoring import drop_toxic, toxicity_score
from tillstream.llm.toxicity.training import fit_toxicity_model

INSULTS = ["nitwit", "blockhead", "dimwad", "lummox"]


def labels_df(*rows):
    doc_ids, labels = zip(*rows)
    return df_from_columns(
        doc_id=pa.array(doc_ids, pa.int64()), toxic=pa.array(labels, pa.int32())
    )


def scores(model, texts):
    return np.concatenate(list(model.scores([pa.array(texts)])))


@pytest.fixture(scope="module")
def model(spark):
    sentences = [
        f"{generate_text(n, 6)} {INSULTS[n % 4] if n < 60 else ''} {generate_text(-n, 5)}."
        for n in range(1, 300)
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(1, 300)]
    docs_df = documents_df(
        *enumerate(sentences, 1),
        (1, sentences[0]),
        (300, None),
        (None, "x"),
        (301, "y"),
    )
    return fit_toxicity_model(
        docs_df,
        labels_df(*labels, *labels[:5], (300, 1), (301, None), (None, 1), (999, 1)),
    )


def test_kernel_matches_brute_force_subsequence_enumeration():
    kernel = SubsequenceKernel()
    words = ["nitwit", "nixtwit", "banana", "né", "a", ""]

    def to_unit_vector(word):
        weights, padded = Counter(), f"\0{word}\0"
        for indices in combinations(range(len(padded)), kernel.order):
            if (gap := indices[-1] - indices[0] + 1 - kernel.order) <= kernel.max_gap:
                weights[tuple(padded[i] for i in indices)] += kernel.decay**gap
        return Counter(
            {
                key: weight / np.linalg.norm(list(weights.values()))
                for key, weight in weights.items()
            }
        )

    vectors = list(map(to_unit_vector, words))
    expected = [
        [sum(a[key] * b[key] for key in a) ** kernel.degree for b in vectors]
        for a in vectors
    ]
    similarities = LandmarkIndex(kernel, pa.array(words)).similarities(pa.array(words))
    assert similarities == pytest.approx(np.array(expected), abs=1e-5)


def test_flags_obfuscated_insults_but_not_clean_text(model):
    obfuscated = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "l u m m o x",
        "dim*wad",
        "blo2ckhead",
        "blockxhead",
        "dimwaad",
        "luqmmox",
    ]
    assert (
        scores(
            model,
            [
                f"{generate_text(900, 30)} {word} {generate_text(901, 30)}"
                for word in obfuscated
            ],
        ).min()
        >= 0.3
    )
    assert (
        scores(
            model,
            [generate_text(seed, 300) for seed in range(1000, 1050)]
            + ["the lumber stood ahead"],
        ).max()
        < 0.3
    )


def test_scores_untruncated_texts_and_edge_case_rows(model):
    clean_rows = [
        (1, None),
        (2, ""),
        (None, " \n"),
        *[(3, generate_text(7, 200_000))] * 2,
        (4, "é" * 300_000),
    ]
    docs_df = documents_df(*clean_rows, (5, generate_text(7, 200_000) + " nitwit"))
    assert all(
        0 <= score <= 1
        for (score,) in sorted_rows(docs_df.select(toxicity_score(model)))
    )
    assert_results_equal(drop_toxic(docs_df, model, 0.3), documents_df(*clean_rows))


def test_scores_are_near_zero_without_toxic_training_examples():
    model = fit_toxicity_model(documents_df((1, "nitwit")), labels_df((1, 0)))
    assert scores(model, ["nitwit", ""]).max() < 1e-6


def test_held_out_recall_and_specificity_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion = Counter(
        sorted_rows(predictions_df.filter("held_out"), "toxic", "predicted")
    )
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[0, 0] >= 49 * confusion[0, 1]
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    original_labels_df = queries.read_table(spark, str(data_dir), "labels")
    original_labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert queries.toxicity_model(spark, str(tmp_path)) == queries.toxicity_model(
        spark, str(data_dir)
    )
