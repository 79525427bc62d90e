"""Language-independent text signals and features for the quality classifier."""

import math
from collections import Counter
from operator import eq
from string import ascii_uppercase, digits, punctuation

import numpy as np

SIGNALS = (
    "length",
    "word_length",
    "line_length",
    "short_words",
    "long_words",
    "repeated_words",
    "repeated_triples",
    "stutters",
    "repeated_lines",
    "unfinished_lines",
    "capitals",
    "digits",
    "pauses",
    "exclamations",
    "symbols",
)
# Character classes counted by the last five signals. The first matching class takes precedence.
CHARACTER_KINDS = (ascii_uppercase, digits, ".,;:'\"()-", "!?", punctuation)
KIND_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(CHARACTER_KINDS)
            if chr(byte) in chars
        ),
        255,
    )
    for byte in range(256)
)
IGNORED_BYTES = bytes(
    byte for byte, class_id in enumerate(KIND_OF_BYTE) if class_id == 255
)
SENTENCE_ENDS = tuple(".!?\"'”’»。！？")
# Smoothing terms added to ratio denominators to avoid extreme values for short texts.
SPARE_CHARS, SPARE_WORDS, SPARE_LINES = 30, 6, 2
# Features ramp from 0 to 1 between these distances from the mean, in standard deviations.
RAMP_EDGES = np.array([2.0, 3.0, 5.0, 8.0])
N_FEATURES = 1 + 2 * (len(RAMP_EDGES) - 1) * len(SIGNALS)


def signals_of(text: str) -> list[float]:
    """Compute ``SIGNALS`` over the full text: three log lengths, then square roots of ratios."""
    words = text.split()
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    length_counts = Counter(map(len, words))
    char_classes = text.encode().translate(KIND_OF_BYTE, IGNORED_BYTES)
    n_chars = sum(length * count for length, count in length_counts.items())
    word_counts = (
        sum(count for length, count in length_counts.items() if 2 <= length <= 3),
        sum(count for length, count in length_counts.items() if length > 20),
        len(words) - len(set(words)),
        len(words[2:]) - len(set(zip(words, words[1:], words[2:]))),
        sum(map(eq, words, words[1:])),
    )
    line_counts = (
        len(lines) - len(set(lines)),
        sum(not x.endswith(SENTENCE_ENDS) for x in lines),
    )
    ratios = (
        *(count / (len(words) + SPARE_WORDS) for count in word_counts),
        *(count / (len(lines) + SPARE_LINES) for count in line_counts),
        *(
            char_classes.count(class_id) / (n_chars + SPARE_CHARS)
            for class_id in range(len(CHARACTER_KINDS))
        ),
    )
    sizes = (len(words), n_chars / max(len(words), 1), len(words) / max(len(lines), 1))
    return [*map(math.log1p, sizes), *map(math.sqrt, ratios)]


def build_features(
    signals: np.ndarray, centre: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    """Build an intercept and ramp features for each signal's deviation above and below its mean."""
    z_scores = (signals - centre) / spread
    distances = np.hstack([z_scores, -z_scores])
    ramps = (
        (distances - a).clip(0, b - a) / (b - a)
        for a, b in zip(RAMP_EDGES, RAMP_EDGES[1:])
    )
    return np.hstack([np.ones((len(signals), 1)), *ramps])
