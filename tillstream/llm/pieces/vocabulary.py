"""Parse a SentencePiece model into the lookup tables used for matching, segmentation and decoding."""

import struct
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np

WORD_BOUNDARY_MARKER = "▁"
NO_MERGE_RANK = np.iinfo(np.int32).max

# Protobuf field numbers and enum values of the SentencePiece model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE, _ADD_DUMMY_PREFIX = 3, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


class Vocabulary:
    """A BPE or unigram model with byte fallback and without user-defined or unused pieces.

    `letters` maps characters to 1-based character ids. All out-of-vocabulary characters share the last id, which
    represents the unknown piece. `spellings` holds each piece's zero-padded character ids, and `lengths` holds
    the unpadded lengths, which are 0 for pieces that segmentation never produces.
    """

    def __init__(self, model: bytes) -> None:
        fields = list(_iter_protobuf_fields(model))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        pieces = [entry[_PIECE_TEXT].decode() for entry in entries]
        piece_types = [entry.get(_PIECE_KIND, _NORMAL) for entry in entries]
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        ids = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_types[piece_id] == _NORMAL
        }
        characters = sorted(set("".join(ids)))
        if (
            model_type not in (_UNIGRAM, _BPE)
            or piece_types.count(_BYTE) != 256
            or not set(piece_types) <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
            or not ids.keys() >= set(characters)
        ):
            raise ValueError(
                "only BPE and unigram models with byte fallback and ordinary pieces are supported"
            )

        self.model = model
        self.adds_prefix = bool(normalizer.get(_ADD_DUMMY_PREFIX, True))
        self.splits_words = not any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER) for piece in ids
        )
        self.unknown_id = piece_types.index(_UNKNOWN)
        self.byte_ids = np.array(
            [pieces.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.surfaces = [
            _piece_to_bytes(piece, piece_type)
            for piece, piece_type in zip(pieces, piece_types)
        ]
        self.scores = np.array(
            [
                struct.unpack("<f", entry.get(_PIECE_SCORE, bytes(4)))[0]
                for entry in entries
            ]
        )
        self.merges = BpeMerges(ids, self.scores) if model_type == _BPE else None

        self._characters = np.array([*map(ord, characters), NO_MERGE_RANK])
        char_to_id = {
            character: char_id for char_id, character in enumerate(characters, 1)
        }
        self.spellings = np.zeros((len(pieces), max(map(len, ids))), np.int32)
        self.spellings[self.unknown_id, 0] = self.letter_count
        for piece, piece_id in ids.items():
            if self.merges is None or self.merges.is_reachable[piece_id]:
                self.spellings[piece_id, : len(piece)] = [
                    char_to_id[character] for character in piece
                ]
        self.lengths = np.count_nonzero(self.spellings, axis=1).astype(np.int32)

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a `.model` file, which only needs to exist on the driver."""
        return cls(Path(model_file).read_bytes())

    @property
    def letter_count(self) -> int:
        """The number of character ids, including the last one, which all unknown characters share."""
        return len(self._characters)

    def letters(self, code_points: np.ndarray) -> np.ndarray:
        """Map each code point to its character id."""
        positions = np.searchsorted(self._characters, code_points)
        return np.where(
            self._characters[positions] == code_points, positions + 1, self.letter_count
        )


class BpeMerges:
    """The BPE merge sequence that builds each piece from its characters: lowest rank first, leftmost on ties.

    `heads[piece, k]` and `tails[piece, k]` are the piece's first and last symbols before merge `k`.
    `steps[piece, k]` is the rank of that merge, or `NO_MERGE_RANK` once the piece is fully merged.
    """

    def __init__(self, ids: dict[str, int], scores: np.ndarray) -> None:
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        shape = (len(scores), max(map(len, ids)))
        self.steps = np.full(shape, NO_MERGE_RANK, np.int32)
        self.heads = np.repeat(
            np.arange(len(scores), dtype=np.int32), shape[1]
        ).reshape(shape)
        self.tails = self.heads.copy()
        self.is_reachable = np.zeros(len(scores), dtype=bool)

        pair_ranks = {len(scores) ** 2: NO_MERGE_RANK}
        for piece, piece_id in ids.items():
            for left, right in (
                (piece[:split], piece[split:]) for split in range(1, len(piece))
            ):
                if left in ids and right in ids:
                    pair_ranks[ids[left] * len(scores) + ids[right]] = ranks[piece_id]
            symbols = list(piece)
            while candidates := [
                (ranks[ids[a + b]], i)
                for i, (a, b) in enumerate(pairwise(symbols))
                if a + b in ids
            ]:
                step = piece_id, len(piece) - len(symbols)
                self.heads[step], self.tails[step] = ids[symbols[0]], ids[symbols[-1]]
                self.steps[step], i = min(candidates)
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            self.is_reachable[piece_id] = len(symbols) == 1
        self._join_keys, self._join_ranks = np.array(
            sorted(pair_ranks.items())
        ).T.copy()

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether the concatenated text of each pair of pieces encodes back to the same two pieces.

        Replays both merge sequences in rank order. A pair fails if a merge across its boundary ever takes priority.
        """
        is_valid = np.ones(len(left), dtype=bool)
        pair_idx = np.arange(len(left))
        left, right = (
            side.astype(np.int64) * self.steps.shape[1] for side in (left, right)
        )
        while len(pair_idx):
            left_rank = self.steps.take(left)
            right_rank = self.steps.take(right)
            boundary_key = self.tails.take(left).astype(np.int64) * len(
                self.steps
            ) + self.heads.take(right)
            key_idx = np.searchsorted(self._join_keys, boundary_key)
            boundary_rank = np.where(
                self._join_keys[key_idx] == boundary_key,
                self._join_ranks[key_idx],
                NO_MERGE_RANK,
            )
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            is_valid[pair_idx[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.minimum(left_rank, right_rank) < NO_MERGE_RANK
            )
            left_first = left_rank <= right_rank
            pair_idx, left, right = (
                pair_idx[active],
                (left + left_first)[active],
                (right + ~left_first)[active],
            )
        return is_valid


def _piece_to_bytes(piece: str, piece_type: int) -> bytes:
    if piece_type == _BYTE:
        return bytes.fromhex(piece[3:5])
    return (
        {_CONTROL: "", _UNKNOWN: " ⁇ "}
        .get(piece_type, piece.replace(WORD_BOUNDARY_MARKER, " "))
        .encode()
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield `(field_number, value)` for each field of a Protocol Buffers message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte = message[position]
            value, shift, position = (
                value | (byte & 0x7F) << shift,
                shift + 7,
                position + 1,
            )
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
