"""Tokenize text with a `tokenizers` definition, caching the token ids of each distinct word."""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from tillstream.llm.arrays import (
    WordCache,
    bytes_and_offsets,
    split_texts,
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
)

# Covers every type of word boundary, in contexts where per-word and whole-text encoding could differ.
_PROBE_TEXT = "It's one, two.  Three!?\n\nfour:\tfive; \n été 中文 12 3.5 (x) e.g. of the ́a  b.\n"

# A Unicode noncharacter, reserved for internal use.
_SEPARATOR = "\ufdd0"
_WORDS_PER_LIST = 128

_BLANK, _LETTER, _STOP, _SOLID = 1, 2, 4, 8
_BYTE_KINDS = np.zeros(256, dtype=np.uint8)
_BYTE_KINDS[0x21:] = _SOLID
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_BYTE_KINDS[[0xC2, 0xE1, 0xE2, 0xE3]] = 0
_BYTE_KINDS[list(b" \t\n")] = _BLANK
_BYTE_KINDS[[byte for byte in range(128) if chr(byte).isalpha()]] |= _LETTER
_BYTE_KINDS[list(b".,;:!?")] |= _STOP


class WordwiseEncoder:
    """An encoder that matches `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Tokenizers that split on whitespace and punctuation encode each word independently, so ids are cached per word.
    Falls back to whole-text encoding if a probe shows that tokenization depends on neighbouring words.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separating = Tokenizer.from_str(self._tokenizer.to_str())
        # Share the model between both tokenizers, since it accounts for most of their memory.
        self._separating.model = self._tokenizer.model
        self._separating.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._memo = WordCache(self._encode_in_lists)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array([_PROBE_TEXT, *(f"a  {token}  b" for token in added_tokens)])
        self.reuses_words = self._encode_by_word(probes).equals(
            self._encode_whole(probes)
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null."""
        return (
            self._encode_by_word(texts)
            if self.reuses_words
            else self._encode_whole(texts)
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = bytes_and_offsets(texts)
        byte_flags = np.frombuffer(
            data.tobytes().translate(_BYTE_KINDS.tobytes()), np.uint8
        )
        is_boundary = np.zeros(len(data), dtype=bool)
        is_boundary[:-1] = (byte_flags[:-1] == _BLANK) & (byte_flags[1:] >= _SOLID)
        is_boundary[1:] |= (byte_flags[:-1] == _LETTER | _SOLID) & (
            byte_flags[1:] == _STOP | _SOLID
        )
        words, word_offsets = split_texts(data, offsets, np.flatnonzero(is_boundary))
        ids, id_offsets = flatten_list_array(self._memo(words))
        return to_list_array(ids, id_offsets[word_offsets])

    def _encode_in_lists(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches joined by a separator token, to amortize the tokenizer's per-text overhead."""
        batch_offsets = np.append(np.arange(0, len(words), _WORDS_PER_LIST), len(words))
        batches = pc.binary_join(
            to_list_array(words, batch_offsets), pa.scalar(_SEPARATOR, words.type)
        )
        ids, _ = flatten_list_array(
            _encode_texts(
                self._separating, [batch + _SEPARATOR for batch in batches.to_pylist()]
            )
        )
        sep_positions = np.flatnonzero(ids == self._separating.token_to_id(_SEPARATOR))
        # A word containing the separator would misalign all subsequent words.
        if len(sep_positions) != len(words):
            return self._encode_whole(words)
        return to_list_array(
            np.delete(ids, sep_positions),
            np.append(0, sep_positions - np.arange(len(sep_positions))),
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        return _encode_texts(
            self._tokenizer, texts.to_numpy(zero_copy_only=False).tolist()
        )


def _encode_texts(tokenizer: Tokenizer, texts: Sequence[str]) -> pa.ListArray:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
    return to_list_array(
        np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1]), offsets
    )
