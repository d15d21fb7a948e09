"""Text profiles: the combination of bins that a text's language-independent signals fall into.

The number of profiles is fixed, so the table of text counts per profile stays small regardless of corpus size. Those
counts are all that is needed to train a classifier on profiles.
"""

import math
import unicodedata
from bisect import bisect_right
from collections import Counter
from functools import cache
from itertools import pairwise
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

Profiles = TypeVar("Profiles", np.ndarray, Column)

# Bin edges for each signal. A value equal to an edge falls into the upper bin.
BIN_EDGES = {
    "words": (8, 50),
    "characters_per_word": (3, 9, 14),
    "short_word_share": (0.03, 0.12, 0.8),
    "top_word_share": (0.2, 0.35, 0.6),
    "repeated_pair_share": (0.25, 0.5, 0.8),
    "capital_share": (0.2, 0.4, 0.7),
    "digit_share": (0.1, 0.3),
    "symbol_share": (0.02, 0.06, 0.15),
    "stops_per_word": (0.01, 0.6, 1.2),
}
_BIN_COUNTS = [len(edges) + 1 for edges in BIN_EDGES.values()]
NUM_PROFILES = math.prod(_BIN_COUNTS)

_LETTER, _CAPITAL, _DIGIT, _STOP, _PUNCTUATION, _SYMBOL, _SPACE = range(7)
# Sentence terminators, and other punctuation common in prose.
_STOPS = ".!?。！？।؟"
_PROSE_MARKS = ",;:'\"()-–—‘’“”„«»¿¡、，：；،"
_MAX_CLASSIFIED_CODE_POINT = 0xFFFF


def compute_profile(text: str) -> int:
    """Return the profile ID of the full text, in the range ``[0, NUM_PROFILES)``."""
    profile = 0
    for name, value in compute_signals(text).items():
        profile = profile * (len(BIN_EDGES[name]) + 1) + bisect_right(
            BIN_EDGES[name], value
        )
    return profile


def compute_signals(text: str) -> dict[str, float]:
    """Compute each signal in ``BIN_EDGES``. The first occurrence of a word or bigram does not count as a repeat."""
    words = text.split()
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    class_counts = np.bincount(
        _build_character_class_table().take(code_points, mode="clip"),
        minlength=_SPACE + 1,
    ).tolist()
    char_count = sum(class_counts[:_SPACE]) or 1
    word_count = len(words) or 1
    word_freqs = Counter(words)
    return {
        "words": len(words),
        "characters_per_word": char_count / word_count,
        "short_word_share": sum(
            n for word, n in word_freqs.items() if len(word) <= 3 and word.isalpha()
        )
        / word_count,
        "top_word_share": (max(word_freqs.values(), default=1) - 1) / word_count,
        "repeated_pair_share": (word_count - 1 - len(set(pairwise(words))))
        / word_count,
        "capital_share": class_counts[_CAPITAL]
        / (class_counts[_CAPITAL] + class_counts[_LETTER] or 1),
        "digit_share": class_counts[_DIGIT] / char_count,
        "symbol_share": class_counts[_SYMBOL] / char_count,
        "stops_per_word": class_counts[_STOP] / word_count,
    }


def thermometer_encode(profile: Profiles) -> list[Profiles]:
    """Encode an array or column of profile IDs as one boolean per bin edge, true if the signal is at or above it."""
    strides = [
        math.prod(_BIN_COUNTS[signal_index + 1 :])
        for signal_index in range(len(_BIN_COUNTS))
    ]
    return [
        profile % (stride * num_bins) >= stride * bin_index
        for stride, num_bins in zip(strides, _BIN_COUNTS, strict=True)
        for bin_index in range(1, num_bins)
    ]


@cache
def _build_character_class_table() -> np.ndarray:
    """Map code points to character classes. The last entry, a symbol, also covers all higher code points."""

    def classify(char: str) -> int:
        if char in _STOPS or char in _PROSE_MARKS:
            return _STOP if char in _STOPS else _PUNCTUATION
        if char.isspace() or char.isupper():
            return _SPACE if char.isspace() else _CAPITAL
        return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(
            unicodedata.category(char)[0], _SYMBOL
        )

    return np.array(
        [
            classify(chr(code_point))
            for code_point in range(_MAX_CLASSIFIED_CODE_POINT + 1)
        ],
        np.uint8,
    )
