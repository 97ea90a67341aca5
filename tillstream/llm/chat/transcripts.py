"""Infer roles and turns with Viterbi decoding and render them as ChatML.

A line's hidden state combines its role and its part in the turn: marked start, unmarked start or body. This lets
the model treat a false-positive marker as plain text and detect a turn whose marker is missing.
Each transcript is a single row, so neither training nor parsing needs to group rows by transcript.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import lengths_to_offsets, split_batches, text_runs
from tillstream.llm.chains import viterbi
from tillstream.llm.chat.lines import (
    FEATURE_VALUES,
    ROLES,
    Line,
    line_features,
    parse_lines,
)
from tillstream.llm.documents import text_or_empty

STATES = tuple(
    (role, part) for role in ROLES for part in ("marked", "unmarked", "body")
)

_STATE_INDEX = {f"{role}:{part}": index for index, (role, part) in enumerate(STATES)}
# The count table has one row per state: transition counts, the initial-state count, then emission counts.
_COLUMN_OFFSETS = lengths_to_offsets([len(STATES), 1, *FEATURE_VALUES])
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
# Per-feature weight of the marginal distribution in each state's emissions. It is kept low for the marker.
_BACKOFF_WEIGHTS = (0.001, 0.02, 0.1, 0.1)
_SMOOTHING = 0.05


@dataclass(frozen=True)
class TranscriptModel:
    """A hidden Markov model with initial-state, transition and per-feature emission log probabilities."""

    first: np.ndarray
    transitions: np.ndarray
    emissions: Sequence[np.ndarray]

    def parse(self, transcripts: Sequence[str]) -> list[list[dict[str, str]]]:
        """Parse a small batch of transcripts into turns."""
        all_lines = [
            parse_lines(text.strip("\r\n")) if text.strip() else []
            for text in transcripts
        ]
        features = np.array(
            [row for lines in all_lines for row in line_features(lines)], int
        )
        by_feature = features.reshape(-1, len(FEATURE_VALUES)).T
        scores = sum(
            table.T[values] for table, values in zip(self.emissions, by_feature)
        )
        offsets = lengths_to_offsets([len(lines) for lines in all_lines])
        scores[offsets[:-1][np.diff(offsets) > 0]] += self.first
        states = viterbi(
            scores, self.transitions[None], np.zeros(len(scores), int), offsets
        )
        return list(map(_group_into_turns, all_lines, np.split(states, offsets[1:-1])))


def fit_transcript_model(labelled: DataFrame) -> TranscriptModel:
    """Fit the model from counts over `transcript` and `line_states` (one label per line, e.g. `user:marked`).

    Lines with a null, missing or unknown label are skipped. With few or no labels, the model falls back on
    a prior that follows speaker markers and assumes alternating turns.
    """
    texts = labelled.select(
        text_or_empty("transcript").alias("text"),
        F.col("line_states").cast("array<string>"),
    )
    cell_counts = (
        texts.mapInArrow(_count, "cell long, seen long")
        .groupBy("cell")
        .agg(F.sum("seen"))
    )
    counts = _prior_counts()
    for cell, count in cell_counts.collect():
        counts.flat[cell] += count
    transitions, initial, *emissions = np.split(counts, _COLUMN_OFFSETS[1:-1], axis=1)
    # A body state can only follow a state with the same role.
    can_follow = np.array(
        [
            [part != "body" or role == prev_role for role, part in STATES]
            for prev_role, _ in STATES
        ]
    )
    with np.errstate(divide="ignore"):
        return TranscriptModel(
            np.log(
                _normalize_counts(initial[:, 0] + _SMOOTHING * can_follow.all(axis=0))
            ),
            np.log(_normalize_counts((transitions + _SMOOTHING) * can_follow)),
            [
                np.log(_smooth_with_backoff(table, weight))
                for table, weight in zip(emissions, _BACKOFF_WEIGHTS)
            ],
        )


def parse_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse each full `transcript`, adding its `turns` (role, text) and their ChatML rendering as `chat`.

    A null or blank transcript has no turns, and blank lines around a turn are dropped. Rows are parsed
    independently, so duplicates get the same result. Existing `turns` and `chat` columns are overwritten;
    all other columns are preserved.
    """

    @F.arrow_udf("array<struct<role: string, text: string>>")
    def parse_turns(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(model.parse(texts[rows].to_pylist()), _TURNS_TYPE)
                for rows in text_runs(texts)
            ]
        )

    return transcripts.withColumn(
        "turns", parse_turns(text_or_empty("transcript"))
    ).withColumn("chat", to_chatml("turns"))


def to_chatml(turns_col: str) -> Column:
    """Render an array of turns as ChatML, escaping control tokens in the text to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = F.replace(turn["text"], F.lit("<|im_"), F.lit("< |im_"))
        return F.concat(
            F.lit("<|im_start|>"),
            turn["role"],
            F.lit("\n"),
            text,
            F.lit("<|im_end|>\n"),
        )

    return F.array_join(F.transform(turns_col, render_turn), "")


def _group_into_turns(
    lines: Sequence[Line], states: np.ndarray
) -> list[dict[str, str]]:
    turns: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, states.tolist()):
        role, part = STATES[state]
        if part != "body" or not turns:
            turns.append((role, []))
        turns[-1][1].append(line.content if part == "marked" else line.text)
    return [
        {"role": role, "text": "\n".join(texts).strip("\n")} for role, texts in turns
    ]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(STATES) * _COLUMN_OFFSETS[-1], np.int64)
    for batch in split_batches(batches):
        cells = list(
            map(
                _count_table_indices,
                batch["text"].to_pylist(),
                batch["line_states"].to_pylist(),
            )
        )
        counts += np.bincount(np.concatenate(cells), minlength=len(counts))
    yield pa.record_batch({"cell": np.flatnonzero(counts), "seen": counts[counts > 0]})


def _count_table_indices(
    transcript: str, labels: Sequence[str | None] | None
) -> np.ndarray:
    """Return the flat count table indices to increment for one labelled transcript."""
    labelled_features = zip(labels or (), line_features(parse_lines(transcript)))
    rows = np.array(
        [(_STATE_INDEX.get(label, -1), *values) for label, values in labelled_features],
        int,
    )
    rows = rows.reshape(-1, 1 + len(FEATURE_VALUES))
    states, is_known = rows[:, 0], rows[:, 0] >= 0
    row_offsets = states * _COLUMN_OFFSETS[-1]
    return np.concatenate(
        [
            (row_offsets[:-1] + states[1:])[is_known[:-1] & is_known[1:]],
            (row_offsets[:1] + _COLUMN_OFFSETS[1])[is_known[:1]],
            (row_offsets[:, None] + _COLUMN_OFFSETS[2:-1] + rows[:, 1:])[
                is_known
            ].ravel(),
        ]
    )


def _prior_counts() -> np.ndarray:
    """Build pseudocounts from a few synthetic conversations that cover every state."""
    marked = [
        _count_table_indices(
            "\n".join(f"{role}: text\ntext" for role in roles),
            _make_state_labels(roles, "marked"),
        )
        for roles in [ROLES[1:] * 2] * 3 + [ROLES + ROLES[1:]] * 3
    ]
    unmarked = _count_table_indices(
        "text\n\n" * len(ROLES), _make_state_labels(ROLES[1:] + ROLES[:1], "unmarked")
    )
    counts = np.bincount(
        np.concatenate([*marked, unmarked]), minlength=len(STATES) * _COLUMN_OFFSETS[-1]
    )
    return counts.reshape(len(STATES), -1)


def _make_state_labels(roles: Sequence[str], start_part: str) -> list[str]:
    return [f"{role}:{part}" for role in roles for part in (start_part, "body")]


def _smooth_with_backoff(counts: np.ndarray, weight: float) -> np.ndarray:
    """Interpolate each state's distribution with the marginal, so that unseen values favour no state."""
    marginal = _normalize_counts(counts.sum(axis=0) + 1)
    return (1 - weight) * _normalize_counts(
        counts + _SMOOTHING * marginal * counts.any(axis=0)
    ) + weight * marginal


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)
