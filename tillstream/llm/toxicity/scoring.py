"""Score whole texts with a toxicity model in a single pass, without a shuffle.

The kernel between two sentences is the sum of the subsequence kernel over their word pairs. A sentence's SVM
score therefore decomposes into one term per word, which each task computes once per distinct word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName
from tillstream.llm.arrays import WordCache, parent_indices, releases_memory, text_runs
from tillstream.llm.documents import text_or_empty
from tillstream.llm.toxicity.kernel import LandmarkIndex, SubsequenceKernel
from tillstream.llm.toxicity.sentences import (
    Sentences,
    normalize_words,
    split_sentences,
)


@dataclass(frozen=True)
class ToxicityModel:
    """A kernel SVM that scores a sentence as the coefficient-weighted sum of its landmark similarities.

    The SVM margins lie at 0 (the score of an empty sentence) and 2. A text's score is the logistic function
    of the dot product of `pooling` with the features from `build_pooling_features`.
    """

    kernel: SubsequenceKernel
    landmarks: tuple[str, ...]
    coefficients: tuple[float, ...]
    pooling: tuple[float, ...]

    @releases_memory
    def scores(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield batches of scores from 0 to 1, one score per text. Texts must be non-null."""
        landmark_index = LandmarkIndex(
            self.kernel, pa.array(self.landmarks, pa.large_string())
        )
        coefficients = np.array(self.coefficients)
        score_cache = WordCache(
            lambda words: pa.array(landmark_index.weighted_sums(words, coefficients)),
            16 << 20,
        )
        for texts in batches:
            for text_slice in text_runs(texts):
                sentences = split_sentences(texts[text_slice])
                encoded = sentences.words.dictionary_encode()
                word_scores = score_cache(
                    normalize_words(encoded.dictionary)
                ).to_numpy()[encoded.indices.to_numpy()]
                features = build_pooling_features(
                    sentences, sentences.sums(word_scores)
                )
                yield pa.array(logistic((features * self.pooling).sum(axis=1)))


def build_pooling_features(
    sentences: Sentences, sentence_scores: np.ndarray
) -> np.ndarray:
    """Build one feature row per text: a bias term of 1 and the top two positive sentence scores, zero-padded."""
    positive_idx = np.flatnonzero(sentence_scores > 0)
    text_idx = parent_indices(sentences.text_offsets)[positive_idx]
    order = np.lexsort((-sentence_scores[positive_idx], text_idx))
    rank = np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx)
    features = np.zeros((len(sentences.text_offsets) - 1, 3))
    features[:, 0] = 1
    features[text_idx[rank < 2], 1 + rank[rank < 2]] = sentence_scores[
        positive_idx[order[rank < 2]]
    ]
    return features


def logistic(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def toxicity_score(model: ToxicityModel, text: ColumnOrName = "text") -> Column:
    """Return a column with the probability that the whole text is toxic, from 0 to 1.

    The score depends only on the text, so duplicate rows score the same. Null and empty texts score the same as
    a text with no positive-scoring sentence. A toxic sentence carries the same weight regardless of text length.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return model.scores(batches)

    return score(text_or_empty(text))


def drop_toxic(
    documents_df: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Keep rows that score below `threshold`, preserving all columns. Empty input produces empty output."""
    return documents_df.filter(toxicity_score(model) < threshold)
