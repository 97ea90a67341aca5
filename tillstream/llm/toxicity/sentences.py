"""Tokenize a batch of texts into sentences and words."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.arrays import (
    bytes_and_offsets,
    split_texts,
    lengths_to_offsets,
    spans,
)

# Longer words and sentences are split, never truncated, so toxic content cannot evade detection in a long span.
WORD_BYTES = 48
SENTENCE_WORDS = 24

_IS_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


@dataclass(frozen=True)
class Sentences:
    """Tokenized texts: the raw `words`, each sentence's word offset and each text's sentence offset."""

    words: pa.LargeStringArray
    word_offsets: np.ndarray
    text_offsets: np.ndarray

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each sentence."""
        return np.add.reduceat(word_values, self.word_offsets[:-1])


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences at line breaks and terminal punctuation.

    Three or more s p a c e d letters form one word. Consecutive repeats of a word are deduplicated.
    """
    data, offsets = bytes_and_offsets(texts)
    is_whitespace = data <= 0x20
    is_word_start = np.zeros(len(data) + 1, dtype=bool)
    is_word_start[1:-1] = is_whitespace[:-1] & ~is_whitespace[1:]
    is_word_start[offsets] = True
    word_starts = np.flatnonzero(is_word_start)
    word_starts = np.delete(
        word_starts, _find_spaced_letter_continuations(data, word_starts)
    )

    split_points = _get_strided_positions(word_starts, WORD_BYTES)
    for _ in range(3):
        split_points -= data[split_points] & 0xC0 == 0x80
    words, text_word_offsets = split_texts(
        data, offsets, np.concatenate([word_starts, split_points])
    )

    word_ends = bytes_and_offsets(words)[1][1:]
    is_sentence_start = np.zeros(len(words) + 1, dtype=bool)
    is_sentence_start[1:] = (data[word_ends - 1] == 0x0A) | (
        is_whitespace[word_ends - 1] & _IS_SENTENCE_TERMINATOR[data[word_ends - 2]]
    )
    is_sentence_start[text_word_offsets] = True
    is_sentence_start[
        _get_strided_positions(np.flatnonzero(is_sentence_start), SENTENCE_WORDS)
    ] = True
    word_offsets = np.flatnonzero(is_sentence_start)

    keep_mask = is_sentence_start[:-1].copy()
    keep_mask[1:] |= pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
    return Sentences(
        words.filter(keep_mask),
        lengths_to_offsets(keep_mask)[word_offsets],
        np.searchsorted(word_offsets, text_word_offsets),
    )


def normalize_words(words: pa.Array) -> pa.Array:
    """Strip non-letter characters from each word and lowercase it."""
    return pc.utf8_lower(
        pc.replace_substring_regex(pc.ascii_rtrim(words, " \n.,"), r"\PL+", "")
    )


def _find_spaced_letter_continuations(
    data: np.ndarray, word_starts: np.ndarray
) -> np.ndarray:
    """Return the indices of all but the first word in each run of three or more single-character words."""
    lengths = np.diff(word_starts)
    second_bytes = data.take(word_starts[:-1] + 1, mode="clip")
    is_spaced = (lengths == 2) & (second_bytes == 0x20)
    is_single_char = (lengths <= 2) | ((lengths == 3) & _IS_PUNCTUATION[second_bytes])
    match_starts = np.flatnonzero(is_spaced[:-2] & is_spaced[1:-1] & is_single_char[2:])
    return np.union1d(match_starts + 1, match_starts + 2)


def _get_strided_positions(offsets: np.ndarray, step: int) -> np.ndarray:
    """Return the positions inside each span that are a positive multiple of `step` from its start."""
    long_spans = np.flatnonzero(np.diff(offsets) > step)
    split_counts = (np.diff(offsets)[long_spans] - 1) // step
    return (
        np.repeat(offsets[long_spans], split_counts)
        + spans(np.ones_like(split_counts), split_counts) * step
    )
