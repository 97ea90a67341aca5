import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_results_equal, sorted_rows
from tests.llm.corpora import documents_df, generate_text, read_sample_table
from tillstream.llm import queries
from tillstream.llm.near_dedup.bagminhash import bag_min_hash
from tillstream.llm.near_dedup.bags import (
    ShingleBags,
    build_shingle_bags,
    weighted_jaccard,
)
from tillstream.llm.near_dedup.classes import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)


def shingle_counts(text):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def reference_jaccard(left, right):
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap / (left.total() + right.total() - overlap)


def brute_force_clusters(rows):
    bags = {doc_id: shingle_counts(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in bags}
    for left, right in combinations(bags, 2):
        if (
            clusters[left] is not clusters[right]
            and reference_jaccard(bags[left], bags[right]) >= 0.8
        ):
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    )


def apply_random_edits(text, seed, num_edits):
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1] * 200, [1] * 150 + [2] * 50),
        ([3, 5, 100], [4, 7, 77]),
        ([1000], [801]),
        ([1, 1_000_000], [9, 600_000]),
    ],
)
def test_signatures_estimate_weighted_jaccard_regardless_of_margin(left, right):
    elements = np.random.default_rng(0).integers(
        1 << 63, size=len(left), dtype=np.uint64
    )
    bags = ShingleBags(
        np.tile(elements, 2), np.array(left + right), np.array([0, 1, 2]) * len(left)
    )
    signatures = bag_min_hash(bags, slots=8192)
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(expected, abs=0.02)
    assert np.array_equal(signatures, bag_min_hash(bags, slots=8192, margin=-8))


def test_weighted_jaccard_matches_reference():
    texts = [
        "a b " * 30,
        "A\tb\n" * 20,
        "a b " * 10 + generate_text(1, 9),
        "a b",
        " a  b ",
        "",
        "b a",
    ]
    shingle_sets = build_shingle_bags(pa.array(texts), 5).as_sets()
    for left, right in combinations(range(len(texts)), 2):
        assert weighted_jaccard(
            shingle_sets[left], shingle_sets[right]
        ) == reference_jaccard(
            shingle_counts(texts[left]), shingle_counts(texts[right])
        )


def test_sample_clusters_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = sorted_rows(read_sample_table(data_dir, "documents"), "doc_id", "text")
    assert sorted_rows(queries.near_copies(spark, data_dir)) == brute_force_clusters(
        rows
    )


def test_oversized_lsh_buckets_do_not_miss_duplicates():
    prefix = generate_text(1, 80)
    original = generate_text(2, 90)
    prefixed_texts = [
        f"{prefix} {generate_text(100 + i, 6 + i % 30)}" for i in range(120)
    ]
    edited_texts = [apply_random_edits(original, i, 1 + i % 3) for i in range(120)]
    sliding_windows = [
        " ".join(generate_text(3, 200).split()[start : start + 100])
        for start in range(0, 100, 9)
    ]
    rows = list(
        enumerate(
            [
                *prefixed_texts,
                prefixed_texts[29] + " more",
                *edited_texts,
                *[original] * 100,
                *sliding_windows,
            ]
        )
    )
    expected = brute_force_clusters(rows)
    assert 50 < len({row[1] for row in expected}) < 200
    assert (
        sorted_rows(
            find_near_duplicates(documents_df(*rows), SimilaritySettings(crowd=8))
        )
        == expected
    )


def test_keeps_one_full_row_per_cluster_for_edge_cases():
    long_text = generate_text(4, 100_000)
    nine_words = generate_text(5, 9)
    retained_rows = [
        (1, None),
        (4, "Short one"),
        (6, "short two"),
        (7, long_text),
        (9, nine_words),
        (None, "alone"),
    ]
    duplicate_rows = [
        (2, ""),
        (3, " \n"),
        (None, "short ONE"),
        (8, apply_random_edits(long_text, 0, 50)),
        (10, nine_words.rpartition(" ")[0]),
    ]
    same_shingles_different_counts = [(11, "la " * 50), (12, "la " * 20)]
    docs = documents_df(
        *retained_rows,
        *duplicate_rows,
        retained_rows[2],
        retained_rows[4],
        *same_shingles_different_counts,
    )
    assert_results_equal(
        drop_near_duplicates(docs),
        documents_df(*retained_rows, *same_shingles_different_counts),
    )
