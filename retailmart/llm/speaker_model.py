"""A hidden Markov model that assigns a speaker role to each line of a transcript.

A line's hidden state is a role and a phase: the line opens a turn, continues it, or is a blank
line after it. The observation is a *symbol* that encodes the line's speaker marker, shape and
length. These three features are assumed to be conditionally independent given the state.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Speaker roles and their common aliases in transcripts.
ROLE_NAMES = {
    "system": ("system", "sys", "instructions", "context"),
    "user": ("user", "human", "customer", "client", "me", "q", "question"),
    "assistant": ("assistant", "ai", "bot", "agent", "support", "model", "a", "answer"),
}
ROLES = tuple(ROLE_NAMES)
OPENS, CONTINUES, PAUSES = PHASES = range(3)
NUM_STATES = len(ROLES) * len(PHASES)
# Sentinel for the state before a transcript's first line.
START_STATE = NUM_STATES

_NAME_PATTERN = r"(\p{L}[\p{L}\p{N}_.-]{0,19}(?: [\p{Lu}\p{N}][\p{L}\p{N}_.-]{0,19})?)"
# Matches <|name|>, [name], <name>, **name:** or name:, with an optional timestamp or # prefix.
_MARKER_PATTERN = (
    r"^(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?(?:#{1,4} )?"
    rf"(?:<\|?{_NAME_PATTERN}\|?>|\[{_NAME_PATTERN}\]:?(?!\S)|\*\*{_NAME_PATTERN}(?::\*\*|\*\*:)|{_NAME_PATTERN}:(?!\S)) ?"
)
# Line shapes, in order: blank, code/list/quote, question, and lead-in ending with a colon.
_LINE_SHAPE_PATTERNS = (r"^\s*$", r"^(```|\s|[-*>] |\d+[.)] )", r"\?$", r":$")
_NUM_LENGTH_BINS = 6
# Number of values per feature. A marker is a known role, an unknown speaker, or absent.
_FEATURE_CARDINALITIES = (
    len(ROLES) + 2,
    len(_LINE_SHAPE_PATTERNS) + 1,
    _NUM_LENGTH_BINS,
)


def strip_speaker_marker(line: Column) -> Column:
    """Remove the leading speaker marker from a line, if present."""
    return F.regexp_replace(line, _MARKER_PATTERN, "")


def symbol(line: Column) -> Column:
    """Encode a line's speaker marker, shape and length as an integer observation symbol."""
    marker = F.regexp_extract(line, _MARKER_PATTERN, 0)
    name = F.lower(F.regexp_extract(marker, r"\p{L}+", 0))
    speaker_ids = {
        alias: role
        for role, aliases in enumerate(ROLE_NAMES.values())
        for alias in aliases
    }
    speaker_ids[""] = len(ROLES) + 1
    speaker_map = F.map_from_arrays(
        F.lit(list(speaker_ids)), F.lit(list(speaker_ids.values()))
    )
    speaker = F.coalesce(F.try_element_at(speaker_map, name), F.lit(len(ROLES)))
    shape_matches = (
        F.when(line.rlike(pattern), idx)
        for idx, pattern in enumerate(_LINE_SHAPE_PATTERNS)
    )
    shape = F.coalesce(*shape_matches, F.lit(len(_LINE_SHAPE_PATTERNS)))
    length_bin = F.least(
        F.floor(F.log2(F.length(line) / 16 + 1)), F.lit(_NUM_LENGTH_BINS - 1)
    )
    return (
        (speaker * _FEATURE_CARDINALITIES[1] + shape) * _NUM_LENGTH_BINS + length_bin
    ).cast("int")


@dataclass(frozen=True)
class SpeakerModel:
    """Log probabilities of ``transitions`` (previous state, state) and ``emissions`` (symbol, state)."""

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: Iterable[tuple[int | None, int, int, int]]
    ) -> SpeakerModel:
        """Estimate the model from rows of (previous state or None, state, symbol, line count).

        Uses additive smoothing, with a larger pseudocount for a marker that opens a turn of its
        own role, so the model follows explicit markers even without training data.
        """
        transition_counts = np.full((NUM_STATES + 1, NUM_STATES), 0.1)
        emission_counts = np.zeros((NUM_STATES, *_FEATURE_CARDINALITIES))
        for prev_state, state, symbol_id, n_lines in counts:
            emission_counts[
                (state, *np.unravel_index(symbol_id, _FEATURE_CARDINALITIES))
            ] += n_lines
            if prev_state is not None:
                transition_counts[prev_state, state] += n_lines

        role, phase = np.divmod(np.arange(NUM_STATES), len(PHASES))
        speakers, shapes, lengths = (
            emission_counts.sum(axis=axes) + 1 for axes in ((2, 3), (1, 3), (1, 2))
        )
        speakers[np.arange(NUM_STATES), np.where(phase == OPENS, role, -1)] += 20
        shapes[phase == PAUSES, 1:] = 0
        speakers, shapes, lengths = map(
            _to_log_probabilities, (speakers, shapes, lengths)
        )
        joint = (
            speakers[:, :, None, None]
            + shapes[:, None, :, None]
            + lengths[:, None, None, :]
        )

        # A turn may open at any line, but only the same role can continue it or pause after it.
        same_turn = (role[:, None] == role) & (phase[:, None] <= phase)
        is_allowed = (phase == OPENS) | np.vstack([same_turn, phase == PAUSES])
        return cls(
            _to_log_probabilities(transition_counts * is_allowed),
            joint.reshape(NUM_STATES, -1).T.copy(),
        )

    def steps(self, symbols: Sequence[int]) -> Iterator[np.ndarray]:
        """Yield a log-score matrix for each line, indexed by (previous state, state)."""
        return (self.transitions + emission for emission in self.emissions[symbols])


def compute_transfer_matrix(steps: Iterable[np.ndarray]) -> np.ndarray:
    """Return the max-plus product of the steps: the best score per (initial state, final state)."""
    return reduce(
        lambda scores, step: (scores[:, :, None] + step[:NUM_STATES]).max(axis=1), steps
    )


def viterbi(
    steps: Iterable[np.ndarray], before: int = START_STATE, last: int | None = None
) -> list[int]:
    """Decode the most likely state sequence from each step's (previous state, state) scores."""
    scores = np.full((NUM_STATES + 1, 1), -np.inf)
    scores[before] = 0
    backpointers = []
    for step in steps:
        candidates = scores + step
        backpointers.append(candidates.argmax(axis=0))
        scores[:NUM_STATES, 0], scores[START_STATE] = candidates.max(axis=0), -np.inf
    path = [int(scores.argmax()) if last is None else last]
    for prev_states in reversed(backpointers[1:]):
        path.append(int(prev_states[path[-1]]))
    return path[::-1]


def _to_log_probabilities(counts: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(counts / counts.sum(axis=1, keepdims=True))
