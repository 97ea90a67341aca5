"""Line parsing and feature extraction for transcripts: speaker markers and text layout."""

import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

# Common speaker names for each role.
ROLE_ALIASES = {
    "system": "context instructions sys system",
    "user": "client customer human me prompt q question user you",
    "assistant": "a agent ai answer assistant bot gpt model response support",
}
ROLES = tuple(ROLE_ALIASES)

_SPEAKER_NAME = r"([^\W\d][\w.'-]{0,23}(?: [\w.'-]{1,23})?)"
# One alternative per speaker marker style. Each captures the speaker's name.
_SPEAKER_MARKER = re.compile(
    "|".join(
        [
            rf"<\|im_start\|>{_SPEAKER_NAME}\s*$",
            rf"<\|{_SPEAKER_NAME}\|>",
            rf"<{_SPEAKER_NAME}>(?= |$)",
            rf"#{{1,4}} {_SPEAKER_NAME}(?::|\s*$)",
            rf"\*\*{_SPEAKER_NAME}(?::\*\*|\*\*:)",
            rf"\[{_SPEAKER_NAME}\]:?(?= |$)",
            rf"[\[(]?\d\d?:\d\d(?::\d\d)?[\])]? {_SPEAKER_NAME}:(?= |$)",
            rf"{_SPEAKER_NAME} ?:(?= |$)",
        ]
    )
)
_ROLE_INDEX_BY_ALIAS = {
    alias: index
    for index, role in enumerate(ROLES)
    for alias in ROLE_ALIASES[role].split()
}

# Marker feature values. Aliases get one per role; other names get two per rank (repeated or seen only once).
_NO_MARKER = 0
_FENCED = 1
_OTHER_STYLE = 2
_STRANGER = 3
_ALIAS = 4
_NAME_RANK = 7
_NAME_RANKS = 4

# Cardinality of each feature: marker, previous line, length bucket and last character.
FEATURE_VALUES = (_NAME_RANK + 2 * _NAME_RANKS, 6, 4, 3)


class Line(NamedTuple):
    """A parsed line: its text, the content after any candidate marker, and the marker's style and lowercased name."""

    text: str
    content: str
    style: int | None
    speaker: str | None
    is_fenced: bool


def parse_lines(transcript: str) -> list[Line]:
    """Parse a transcript into one or more lines. An unclosed code fence is ignored."""
    texts = [
        text.removesuffix("\r").removesuffix("<|im_end|>")
        for text in transcript.split("\n")
    ]
    fences_left = sum(text.startswith("```") for text in texts) // 2 * 2
    lines = []
    for text in texts:
        fences_left -= fences_left > 0 and text.startswith("```")
        if marker := _SPEAKER_MARKER.match(text):
            content = text[marker.end() :].removeprefix(" ")
            speaker = marker[marker.lastindex].lower()
            lines.append(
                Line(text, content, marker.lastindex, speaker, fences_left % 2 == 1)
            )
        else:
            lines.append(Line(text, text, None, None, fences_left % 2 == 1))
    return lines


def line_features(lines: Sequence[Line]) -> list[tuple[int, int, int, int]]:
    """Extract the features of each line. The first marker outside a code fence sets the transcript's style."""
    primary_style = next(
        (line.style for line in lines if line.style and not line.is_fenced), None
    )
    marker_indices = [
        i
        for i, line in enumerate(lines)
        if line.style and line.style == primary_style and not line.is_fenced
    ]
    speaker_counts = Counter(lines[i].speaker for i in marker_indices)
    ranks = {
        speaker: min(rank, _NAME_RANKS - 1)
        for rank, speaker in enumerate(speaker_counts)
    }
    has_aliases = 2 * sum(
        count
        for speaker, count in speaker_counts.items()
        if speaker in _ROLE_INDEX_BY_ALIAS
    ) > len(marker_indices)
    has_blank_separators = (
        2 * sum(i > 0 and not lines[i - 1].text.strip() for i in marker_indices)
        >= len(marker_indices) - 1
    )

    def encode_marker(line: Line) -> int:
        if line.is_fenced:
            return _FENCED
        if line.style is None or line.style != primary_style:
            return _OTHER_STYLE if line.style else _NO_MARKER
        if line.speaker in _ROLE_INDEX_BY_ALIAS:
            return _ALIAS + _ROLE_INDEX_BY_ALIAS[line.speaker]
        return (
            _STRANGER
            if has_aliases
            else _NAME_RANK
            + 2 * ranks[line.speaker]
            + (speaker_counts[line.speaker] == 1)
        )

    features, prev_line_type = [], 0
    for line in lines:
        content = line.content.strip()
        length_bucket = (len(content) > 0) + (len(content) > 40) + (len(content) > 240)
        features.append(
            (
                encode_marker(line),
                2 * prev_line_type + has_blank_separators,
                length_bucket,
                {"?": 1, ":": 2}.get(content[-1:], 0),
            )
        )
        prev_line_type = 2 if content else int(line.style is not None)
    return features
