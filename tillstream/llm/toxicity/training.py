"""Train the toxicity model on a bounded sample of labelled texts.

The SVM is trained on sentences using multiple-instance learning: every sentence of a clean text is clean, but
a toxic text may contain only one toxic sentence (Andrews, Tsochantaridis and Hofmann, 2002). The positive
examples from each toxic text are its highest-scoring sentence plus any containing stems strongly associated
with toxic texts. Single-sentence texts therefore keep their original label.
"""

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    slices_by_size,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    splitmix64,
    spans,
)
from tillstream.llm.documents import document_id, text_or_empty
from tillstream.llm.toxicity.kernel import LandmarkIndex, SubsequenceKernel
from tillstream.llm.toxicity.scoring import (
    ToxicityModel,
    logistic,
    build_pooling_features,
)
from tillstream.llm.toxicity.sentences import (
    WORD_BYTES,
    normalize_words,
    split_sentences,
)
from tillstream.operators.grouping import union_by_name
from tillstream.sources.workspace import materialize

_STEM_LENGTHS = (4, 5, 7, WORD_BYTES)
# Minimum log-likelihood ratio (lower confidence bound) for a word to count as typical of toxic texts.
_TYPICAL = 1.5
# An obfuscated variant is safe to train on if it is this many times as similar to its word as any clean word is.
_OBFUSCATION_LEAD = 3
_NEWTON_STEPS = 30
_POOLING_STEPS = 500


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for the toxicity model.

    Each label is capped at `max_texts` texts and `max_bytes` bytes, and each text at 1/16 of `max_bytes`.
    Half of the `landmarks` are likely toxic words, and half are the clean words most similar to them. The SVM
    trains on at most `max_sentences` per label, with errors weighted by `cost`. The data is augmented with
    typical toxic words obfuscated by an inserted character, weighted by `disguise_cost`.
    """

    max_texts: int = 2500
    max_bytes: int = 6 << 20
    max_sentences: int = 8000
    landmarks: int = 512
    cost: float = 1.0
    disguise_cost: float = 30.0
    kernel: SubsequenceKernel = SubsequenceKernel()


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit the model on documents whose `toxic` label in `labels_df` is 1 (toxic) or 0 (clean).

    The text is the only feature. Null labels and labels with unknown or null ids are ignored, and ids are
    deduplicated. If either class has no examples, the model classifies nothing as toxic.
    """
    deduped_labels_df = labels_df.groupBy(document_id()).agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    valid_labels_df = deduped_labels_df.filter(F.col("toxic").isin(0, 1)).join(
        docs_df.select(document_id()).distinct(), "doc_id", "semi"
    )
    valid_labels_df = materialize(
        valid_labels_df.withColumn("lot", F.xxhash64("doc_id")), "labels"
    )
    sampled_labels_df = union_by_name(
        valid_labels_df.filter(F.col("toxic") == label)
        .orderBy("lot")
        .limit(training.max_texts)
        for label in (0, 1)
    )

    text_bytes = F.octet_length("text")
    texts_df = docs_df.select(document_id(), text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    texts_df = texts_df.groupBy("toxic", "lot").agg(F.min("text").alias("text"))
    sample_df = texts_df.filter(text_bytes.between(1, training.max_bytes // 16))
    sample_df = sample_df.withColumn(
        "bytes", F.sum(text_bytes).over(Window.partitionBy("toxic").orderBy("lot"))
    )
    table = (
        sample_df.filter(F.col("bytes") <= training.max_bytes).toArrow().sort_by("lot")
    )
    toxic_rate = valid_labels_df.agg(F.avg("toxic")).first()[0]
    model = fit_on_sample(
        table["text"].combine_chunks(),
        table["toxic"].to_numpy() == 1,
        training,
        toxic_rate,
    )
    # Arrow would otherwise retain the memory used for training for the lifetime of the application.
    pa.default_memory_pool().release_unused()
    return model


def fit_on_sample(
    texts: pa.Array,
    is_toxic: np.ndarray,
    training: TrainingConfig = TrainingConfig(),
    toxic_rate: float | None = None,
) -> ToxicityModel:
    """Fit the model on non-empty texts in memory. Pass the population's `toxic_rate` if the sample's differs."""
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(training.kernel, (), (), (-20.0, 0.0, 0.0))
    sample = _TrainingSample(texts, is_toxic)
    word_scores = sample.word_cues()
    landmark_words, toxic_similarity, obfuscated_words = _select_landmarks(
        sample, word_scores, training
    )
    landmarks = LandmarkIndex(training.kernel, landmark_words)

    coefficients = _fit_coefficients(
        landmarks.similarities(landmark_words),
        toxic=sample.sentence_kernels(
            sample.toxic_sentences(word_scores)[: training.max_sentences], landmarks
        ),
        clean=sample.sentence_kernels(
            sample.clean_sentences(toxic_similarity)[: training.max_sentences],
            landmarks,
        ),
        disguised=landmarks.similarities(obfuscated_words),
        training=training,
    )
    sentence_scores = sample.sentences.sums(
        landmarks.weighted_sums(sample.vocabulary, coefficients)[sample.words]
    )
    features = build_pooling_features(sample.sentences, sentence_scores)
    pooling_weights = _fit_pooling(
        features[sample.counts], is_toxic[sample.counts], toxic_rate
    )
    return ToxicityModel(
        training.kernel,
        tuple(landmark_words.to_pylist()),
        tuple(coefficients.tolist()),
        pooling_weights,
    )


class _TrainingSample:
    """Labelled texts encoded as indices into a `vocabulary` of normalized words."""

    def __init__(self, texts: pa.Array, is_toxic: np.ndarray) -> None:
        self.is_toxic = is_toxic
        self.sentences = split_sentences(texts)
        raw_words = self.sentences.words.dictionary_encode()
        normalized = normalize_words(raw_words.dictionary).dictionary_encode()
        self.vocabulary = normalized.dictionary
        self.words = normalized.indices.to_numpy()[raw_words.indices.to_numpy()]
        self.text_of_sentence = parent_indices(self.sentences.text_offsets)
        text_word_offsets = self.sentences.word_offsets[self.sentences.text_offsets]
        self.text_of_word = parent_indices(text_word_offsets).astype(np.int32)

        # Near-duplicates usually share their minimum trigram hash (MinHash). The `counts` mask keeps one of
        # each; otherwise a heavily duplicated toxic text would inflate the scores of all its words.
        trigram_hashes = np.zeros(len(self.words), np.uint64)
        for shift in range(3):
            is_same_text = np.roll(self.text_of_word, shift) == self.text_of_word
            shifted_words = np.where(is_same_text, np.roll(self.words, shift), -1)
            trigram_hashes = splitmix64(
                trigram_hashes ^ shifted_words.astype(np.uint64)
            )
        self.counts = np.zeros(len(texts), dtype=bool)
        self.counts[
            np.unique(
                np.minimum.reduceat(trigram_hashes, text_word_offsets[:-1]) + is_toxic,
                return_index=True,
            )[1]
        ] = True

    def word_cues(self) -> np.ndarray:
        """Score each word by a conservative toxic-to-clean log-likelihood ratio for its most predictive stem."""
        scores = []
        for length in _STEM_LENGTHS:
            stems = (
                pc.utf8_slice_codeunits(self.vocabulary, 0, length)
                .dictionary_encode()
                .indices.to_numpy()
            )
            toxic_freq, clean_freq = (
                self._texts_holding(stems, self.counts & class_mask)
                for class_mask in (self.is_toxic, ~self.is_toxic)
            )
            prior = (toxic_freq.sum() + 1) / (toxic_freq.sum() + clean_freq.sum() + 2)
            toxic_freq = toxic_freq + prior
            clean_freq = clean_freq + 1 - prior
            scores.append(
                (
                    np.log(toxic_freq / clean_freq * (1 - prior) / prior)
                    - 2 / np.sqrt(toxic_freq)
                    - 1 / np.sqrt(clean_freq)
                )[stems]
            )
        # Among words that share a stem, those that are predictive on their own rank higher.
        return (
            np.max(scores, axis=0)
            + np.tanh(scores[-1] / 4) / 2
            - 100 * (toxic_freq[stems] < 1)
        )

    def toxic_sentences(self, word_scores: np.ndarray) -> np.ndarray:
        """Return the indices of sentences treated as toxic, starting with the highest-scoring one of each text."""
        sentence_scores = np.maximum.reduceat(
            word_scores[self.words], self.sentences.word_offsets[:-1]
        )
        top_per_text = np.lexsort((-sentence_scores, self.text_of_sentence))[
            self.sentences.text_offsets[:-1]
        ]
        candidates = np.concatenate(
            [
                top_per_text,
                np.setdiff1d(np.flatnonzero(sentence_scores >= _TYPICAL), top_per_text),
            ]
        )
        return candidates[
            (self.is_toxic & self.counts)[self.text_of_sentence[candidates]]
        ]

    def clean_sentences(self, toxic_similarity: np.ndarray) -> np.ndarray:
        """Return the indices of clean sentences, interleaving the hardest negatives with random ones."""
        clean_indices = np.flatnonzero(
            (~self.is_toxic & self.counts)[self.text_of_sentence]
        )
        hard_negatives = clean_indices[
            _top_k_indices(
                self.sentences.sums(toxic_similarity[self.words])[clean_indices],
                len(clean_indices),
            )
        ]
        interleaved = np.column_stack(
            [hard_negatives, np.random.default_rng(0).permutation(clean_indices)]
        ).reshape(-1)
        return interleaved[np.sort(np.unique(interleaved, return_index=True)[1])]

    def sentence_kernels(
        self, sentence_indices: np.ndarray, landmarks: LandmarkIndex
    ) -> np.ndarray:
        """Compute the kernel matrix between the given sentences and the landmarks."""
        starts = self.sentences.word_offsets[sentence_indices]
        lengths = np.diff(self.sentences.word_offsets)[sentence_indices]
        rows = []
        for block in slices_by_size(lengths, 4096):
            unique_words, inverse = np.unique(
                self.words[spans(starts[block], lengths[block])], return_inverse=True
            )
            similarities = landmarks.similarities(self.vocabulary.take(unique_words))
            rows += [
                similarities[indices].sum(axis=0)
                for indices in np.split(
                    inverse, lengths_to_offsets(lengths[block])[1:-1]
                )
            ]
        return np.array(rows)

    def _texts_holding(self, stems: np.ndarray, text_mask: np.ndarray) -> np.ndarray:
        word_mask = text_mask[self.text_of_word]
        stem_text_keys = np.sort(
            stems[self.words[word_mask]].astype(np.int64) * len(text_mask)
            + self.text_of_word[word_mask]
        )
        return np.bincount(
            stem_text_keys[run_offsets(stem_text_keys)[:-1]] // len(text_mask),
            minlength=stems.max() + 1,
        )


def _select_landmarks(
    sample: _TrainingSample, word_scores: np.ndarray, training: TrainingConfig
) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """Return the landmarks, each word's similarity to the toxic landmarks, and obfuscations safe to train on."""
    toxic_indices = _top_k_indices(word_scores, training.landmarks // 2)
    toxic_landmarks = LandmarkIndex(
        training.kernel, sample.vocabulary.take(toxic_indices)
    )
    clean_counts = np.bincount(
        sample.words[~sample.is_toxic[sample.text_of_word]], minlength=len(word_scores)
    )
    toxic_similarity = np.zeros(len(word_scores))
    max_clean_similarity = np.zeros(len(toxic_indices))
    for block, similarities in toxic_landmarks.in_blocks(sample.vocabulary):
        toxic_similarity[block] = similarities.sum(axis=1)
        max_clean_similarity = np.maximum(
            max_clean_similarity,
            similarities[clean_counts[block] > 0].max(axis=0, initial=0),
        )
    hard_negatives = _top_k_indices(
        toxic_similarity * np.log1p(clean_counts), training.landmarks // 2
    )

    obfuscated_words = []
    for i in np.flatnonzero(word_scores[toxic_indices] >= _TYPICAL):
        word = sample.vocabulary[toxic_indices[i]].as_py()
        variants = [f"{word[:pos]}*{word[pos:]}" for pos in range(1, len(word))]
        variant_similarity = toxic_landmarks.similarities(
            pa.array(variants, pa.string())
        )[:, i]
        obfuscated_words += compress(
            variants, variant_similarity > _OBFUSCATION_LEAD * max_clean_similarity[i]
        )
    return (
        sample.vocabulary.take(np.union1d(toxic_indices, hard_negatives)),
        toxic_similarity,
        pa.array(obfuscated_words, pa.string()),
    )


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    return np.argsort(-values, kind="stable")[:k]


def _fit_coefficients(
    gram_matrix: np.ndarray,
    toxic: np.ndarray,
    clean: np.ndarray,
    disguised: np.ndarray,
    training: TrainingConfig,
) -> np.ndarray:
    """Fit one coefficient per landmark from the kernel matrices between each example set and the landmarks."""
    # Nyström approximation: inner products in the whitened space approximate the kernel using the landmarks.
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix.astype(np.float64))
    whitening = (
        eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(eigenvalues[eigenvalues > 1e-4])
    ).astype(np.float32)
    counts = [len(disguised), len(toxic), len(clean)]
    costs = np.repeat([training.disguise_cost, training.cost, training.cost], counts)
    features = np.concatenate([disguised, toxic, clean]) @ whitening
    return whitening @ _fit_svm(features, np.repeat([1.0, 1.0, -1.0], counts), costs)


def _fit_svm(features: np.ndarray, labels: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss using Newton steps on the support vectors (Chapelle, 2007).

    The bias is fixed at -1 so that clean words need no negative weights, which could cancel out a toxic word.
    """
    support_mask = np.ones(len(features), dtype=bool)
    for _ in range(_NEWTON_STEPS):
        scales = np.sqrt(costs[support_mask], dtype=features.dtype)
        vectors = features[support_mask]
        targets = (labels[support_mask] + 1).astype(features.dtype) * scales
        vectors *= scales[:, None]
        weights = np.linalg.solve(
            vectors.T @ vectors + np.eye(features.shape[1]) / 2, targets @ vectors
        )
        previous_mask = support_mask
        support_mask = labels * (features @ weights.astype(features.dtype) - 1) < 1
        if np.array_equal(previous_mask, support_mask):
            break
    return weights


def _fit_pooling(
    features: np.ndarray, is_toxic: np.ndarray, toxic_rate: float | None
) -> tuple[float, ...]:
    """Fit a logistic regression regularized towards the SVM's prediction: 0.5 at its decision boundary."""
    prior = np.array([-4.0, 4.0, 0.0])
    regularization = np.eye(features.shape[1]) * (1 + len(features) / 1000)
    # Scaling steps by a bound on the Hessian avoids overshooting, which Newton steps can do on well-separated classes.
    weights = prior
    preconditioner = np.linalg.inv(features.T @ features / 4 + regularization)
    for _ in range(_POOLING_STEPS):
        gradient = features.T @ (
            logistic(features @ weights) - is_toxic
        ) + regularization @ (weights - prior)
        weights = weights - preconditioner @ gradient
    if toxic_rate is not None:
        weights[0] += np.log(
            toxic_rate / (1 - toxic_rate) * (~is_toxic).sum() / is_toxic.sum()
        )
    return tuple(weights.tolist())
