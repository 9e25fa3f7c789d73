"""Feature extraction for the quality classifier: hashed words, text structure and metadata."""

import math
import string
import zlib
from collections.abc import Mapping
from typing import Any

import numpy as np

from starmart.llm.factorisation_machine import SparseRow

WORD_BUCKETS = 2**14
CATEGORICAL_BUCKETS = 2**14
NUM_FEATURES = WORD_BUCKETS + CATEGORICAL_BUCKETS
RATIO_BINS = 10

_CHARACTER_CLASSES = {
    "lower": list(string.ascii_lowercase.encode()),
    "upper": list(string.ascii_uppercase.encode()),
    "digits": list(string.digits.encode()),
    "stops": list(b".,;:"),
    "exclamations": list(b"!?"),
    "symbols": list(b"#*$%&<>@^~=+_\\/"),
    "bars": list(b"|"),
    "brackets": list(b"()[]{}"),
    "beyond_ascii": list(range(0x80, 0x100)),
}
_CLASS_MATRIX = np.array(
    [np.isin(range(256), codes) for codes in _CHARACTER_CLASSES.values()], int
)


def extract_features(text: bytes, metadata: Mapping[str, Any]) -> SparseRow:
    """Extract a sparse feature vector from the full UTF-8 text and its metadata.

    Word frequencies form a vector with unit L2 norm. Each statistic and metadata value becomes a
    category, such as ``upper=3``, that is hashed to a feature index.
    """
    words = np.fromiter(map(zlib.crc32, text.lower().split()), np.uint32)
    word_buckets, counts = np.unique(words % WORD_BUCKETS, return_counts=True)
    categories = [
        f"{name}={bin_id}"
        for name, bin_id in _extract_structure_features(text, words, counts).items()
    ]
    categories += [
        f"metadata {name}={_discretize(value)}" for name, value in metadata.items()
    ]
    category_buckets = sorted(
        {
            WORD_BUCKETS + zlib.crc32(c.encode()) % CATEGORICAL_BUCKETS
            for c in categories
        }
    )
    values = [np.sqrt(counts / max(len(words), 1)), np.full(len(category_buckets), 0.5)]
    return np.concatenate([word_buckets, category_buckets]).astype(
        np.int16
    ), np.concatenate(values)


def _extract_structure_features(
    text: bytes, words: np.ndarray, counts: np.ndarray
) -> dict[str, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    class_counts = _CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    bigrams = np.sort(words[:-1].astype(np.uint64) << 32 | words[1:])
    return {
        "words": _bin_magnitude(len(words)),
        "words_per_line": _bin_magnitude(len(words) / max(len(lines), 1)),
        "word_length": min(len(text) // max(len(words), 1), 20),
        "commonest_word": _bin_ratio(counts.max(initial=1) - 1, len(words)),
        "doubled_words": _bin_ratio(
            np.count_nonzero(words[:-1] == words[1:]), len(words)
        ),
        "repeated_pairs": _bin_ratio(
            np.count_nonzero(bigrams[:-1] == bigrams[1:]), len(words)
        ),
        "repeated_lines": _bin_ratio(len(lines) - len(set(lines)), len(lines)),
        "ended_lines": _bin_ratio(
            sum(line.rstrip().endswith(b".") for line in lines), len(lines)
        ),
        **{
            name: _bin_ratio(n, len(text))
            for name, n in zip(_CHARACTER_CLASSES, class_counts.tolist())
        },
    }


def _bin_ratio(numerator: int, denominator: int) -> int:
    """Bin a ratio on a square-root scale, which gives finer bins near zero."""
    return int(RATIO_BINS * math.sqrt(numerator / max(denominator, 1)))


def _bin_magnitude(value: float) -> int:
    return int(math.copysign(math.log2(1 + abs(value)), value))


def _discretize(value: Any) -> Any:
    """Bin finite numbers on a log scale. Return other values, including null, unchanged."""
    is_number = isinstance(value, int | float) and math.isfinite(value)
    return _bin_magnitude(value) if is_number else value
