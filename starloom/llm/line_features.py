"""Language-agnostic line features for the quality model, based on word shape and repetition."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.batches import TokenizedTexts

# Each pattern yields one feature, based on the fraction of a line's words that match it.
WORD_SHAPE_PATTERNS = {
    "capitalised": r"^\p{Lu}",
    "shouted": r"\p{Lu}{2}",
    "with_digit": r"\pN",
    "without_letter": r"^\PL*$",
    "with_symbol": r"""[^\pL\pM\pN.,;:?'"()-]""",
    "with_run_of_marks": r"[^\pL\pM\pN]{2}",
    "ends_clause": r"[.,;:?]$",
    "short": r"^.{1,3}$",
}
# Word shapes, three repetition features, word count, mean word length, and first- and last-word flags.
N_FEATURES = len(WORD_SHAPE_PATTERNS) + 7


@dataclass(frozen=True)
class Lines:
    """The non-blank lines of a text batch, with their text index (`owner`), zero-based line `number` and features."""

    owner: np.ndarray
    number: np.ndarray
    length: np.ndarray
    features: np.ndarray
    per_text: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> Lines:
        line_lists = pc.split_pattern(texts, "\n")
        non_blank = np.flatnonzero(
            pc.binary_length(pc.ascii_trim_whitespace(line_lists.flatten()))
        )
        lines = line_lists.flatten().take(non_blank)
        text_index = pc.list_parent_indices(line_lists).to_numpy()[non_blank]
        lengths = pc.utf8_length(lines).to_numpy()
        line_numbers = non_blank - line_lists.offsets.to_numpy()[text_index]
        return Lines(
            text_index,
            line_numbers,
            lengths,
            _compute_features(lines, text_index, lengths),
            np.bincount(text_index, minlength=len(texts)),
        )

    def listed(self, values: pa.Array) -> pa.Array:
        """Group per-line values into one list per text."""
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(self.per_text)), values)


def _compute_features(
    lines: pa.Array, line_to_text: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    words = TokenizedTexts.of(lines)
    word_counts = words.sums()
    word_to_text = line_to_text[words.owner]
    shape_flags = {
        name: _matches_regex(words.distinct, pattern)[words.index]
        for name, pattern in WORD_SHAPE_PATTERNS.items()
    }
    prev_word = np.where(
        np.diff(word_to_text, prepend=-1) == 0, np.roll(words.index, 1), -1
    )
    repetitions = [
        prev_word == words.index,
        _is_duplicated(words.owner, words.index),
        _is_duplicated(word_to_text, prev_word, words.index),
    ]
    ratio_features = [
        np.sqrt(words.sums(flags) / word_counts)
        for flags in (*shape_flags.values(), *repetitions)
    ]
    last_word_pos = np.cumsum(word_counts) - 1
    boundary_flags = [
        shape_flags["capitalised"][last_word_pos + 1 - word_counts],
        shape_flags["ends_clause"][last_word_pos],
    ]
    return np.column_stack(
        [
            *ratio_features,
            np.log(word_counts),
            np.log(lengths / word_counts),
            *boundary_flags,
        ]
    ).astype(np.float32)


def _matches_regex(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def _is_duplicated(*columns: np.ndarray) -> np.ndarray:
    """Flag rows whose combination of values in the integer `columns` occurs more than once."""
    keys = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        keys = (keys + column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
