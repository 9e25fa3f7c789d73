"""Tokenize texts and extract shape, context and document-level features for each token.

A token is a run of letters and digits, or any other single visible character. Each line is one CRF
sequence. All computation is vectorized over a batch of texts.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmart.llm.batches import get_utf8_buffers
from starmart.llm.crf import SequenceBatch

LOWER = 1
UPPER = 2
DIGIT = 4
BEYOND_HEX = 8
BEYOND_ASCII = 16
MARK = 32

WORD_OFFSETS = (-4, -3, -2, -1, 0, 1, 2)
SHAPE_OFFSETS = (-2, -1, 0, 1, 2)
NUM_TEMPLATES = len(WORD_OFFSETS) + len(SHAPE_OFFSETS) + 5
TEMPLATE_BITS = 14
NUM_FEATURES = NUM_TEMPLATES * 2**TEMPLATE_BITS

_LENGTH_BINS = np.digitize(range(65), [2, 3, 5, 7, 10, 14, 19, 24, 32, 41, 64])
_TRANSITION_BINS = np.digitize(range(10), [1, 2, 3, 5, 9])
_RATIO_BIN_EDGES = [0.001, 0.01, 0.03, 0.1, 0.25, 0.4]
_PREFIX_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LOWERCASE_MASK = np.uint64(int.from_bytes(b" " * 8))
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _build_byte_classes() -> bytes:
    classes = np.zeros(256, np.uint8)
    for characters, flag in [
        (string.ascii_lowercase, LOWER),
        (string.ascii_uppercase, UPPER),
        (string.digits, DIGIT),
        (string.ascii_lowercase[6:] + string.ascii_uppercase[6:], BEYOND_HEX),
        (string.punctuation, MARK),
    ]:
        classes[list(characters.encode())] |= flag
    classes[0x80:] = LOWER | BEYOND_HEX | BEYOND_ASCII
    return classes.tobytes()


_BYTE_CLASSES = _build_byte_classes()


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch, with each token's text index and byte range within that text."""

    text_numbers: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    chains: SequenceBatch


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize non-null texts. A text's features are independent of the rest of the batch."""
    raw, offsets = get_utf8_buffers(texts)
    # Surround each text with newlines so that tokens and lines never cross text boundaries.
    data = np.append(np.insert(raw, offsets, ord("\n")), np.zeros(8, np.uint8))
    text_starts = offsets + np.arange(len(offsets)) + 1

    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_visible = classes > 0
    in_word = is_visible & (classes != MARK)
    is_boundary = ~(in_word[1:] & in_word[:-1])
    starts = np.flatnonzero(is_boundary & is_visible[1:]) + 1
    ends = np.flatnonzero(is_boundary & is_visible[:-1]) + 1

    text_sizes = np.diff(np.searchsorted(starts, text_starts))
    text_indices = np.repeat(np.arange(len(texts)), text_sizes)
    line_sizes = np.diff(np.searchsorted(starts, np.flatnonzero(data == ord("\n"))))
    line_sizes = line_sizes[line_sizes > 0]

    hashes = _hash_token_stems(data, starts, ends)
    shapes = _extract_shapes(classes, starts, ends)
    adjacency = 2 * is_visible[starts - 1] + is_visible[ends]
    is_run_start = adjacency < 2
    run_ids = np.cumsum(is_run_start) - 1
    run_shapes = _extract_shapes(
        classes, starts[is_run_start], ends[adjacency % 2 == 0]
    )[run_ids]
    templates = [
        *_get_context_values(hashes, line_sizes, WORD_OFFSETS),
        *_get_context_values(shapes, line_sizes, SHAPE_OFFSETS),
        2 * run_shapes + is_run_start,
        4 * np.where(in_word[starts], 0, data[starts]).astype(int) + adjacency,
        _get_previous_word(hashes, in_word[starts], line_sizes),
        *(
            _bin_mark_density(data[starts], marks, text_indices, text_sizes)
            for marks in (b"=:", b"\"'_")
        ),
    ]
    features = np.stack(templates, dtype=np.int32, casting="unsafe")
    features += np.arange(NUM_TEMPLATES, dtype=np.int32)[:, None] << TEMPLATE_BITS
    origins = text_starts[text_indices]
    return Tokens(
        text_indices,
        starts - origins,
        ends - origins,
        SequenceBatch(features, line_sizes),
    )


def _hash_token_stems(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a case-insensitive hash of each token's stem (its first eight bytes)."""
    byte_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    stems = (byte_windows[starts] | _LOWERCASE_MASK) & _PREFIX_MASKS.take(
        ends - starts, mode="clip"
    )
    return ((stems * _GOLDEN_RATIO) >> (64 - TEMPLATE_BITS)).astype(np.int32)


def _extract_shapes(
    classes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Encode each span's character classes, binned length and binned class transition count."""
    base_classes = classes & (LOWER | UPPER | DIGIT | MARK)
    changes = np.cumsum(base_classes[1:] != base_classes[:-1], dtype=np.int32)
    mask = np.bitwise_or.reduceat(classes, starts).astype(np.int32)
    length_bin = _LENGTH_BINS.take(ends - starts, mode="clip")
    change_bin = _TRANSITION_BINS.take(
        changes[ends - 2] - changes[starts - 1], mode="clip"
    )
    return (mask * (_LENGTH_BINS[-1] + 1) + length_bin) * (
        _TRANSITION_BINS[-1] + 1
    ) + change_bin


def _get_context_values(
    values: np.ndarray, line_sizes: np.ndarray, offsets: tuple[int, ...]
) -> list[np.ndarray]:
    """Return the values at each offset from every token, zero-padded at line boundaries."""
    padding = max(map(abs, offsets))
    indices = np.arange(len(values)) + padding * np.repeat(
        np.arange(len(line_sizes)), line_sizes
    )
    padded = np.zeros(len(values) + padding * (len(line_sizes) + 2), np.int32)
    padded[padding:][indices] = values
    return [padded[padding + offset :][indices] for offset in offsets]


def _get_previous_word(
    hashes: np.ndarray, is_word: np.ndarray, line_sizes: np.ndarray
) -> np.ndarray:
    """Return the hash of the previous word on the line, skipping punctuation, or 0 if none."""
    last_word_index = np.maximum.accumulate(
        np.where(is_word, np.arange(len(hashes)), -1)
    )
    prev_word_index = np.concatenate([[-1], last_word_index])[:-1]
    line_starts = np.repeat(np.cumsum(line_sizes) - line_sizes, line_sizes)
    return np.where(prev_word_index >= line_starts, hashes[prev_word_index], 0)


def _bin_mark_density(
    first_bytes: np.ndarray,
    marks: bytes,
    text_indices: np.ndarray,
    text_sizes: np.ndarray,
) -> np.ndarray:
    """Bin the density of ``marks`` in each token's text, to separate config and code from prose."""
    is_mark = np.isin(range(256), list(marks))[first_bytes]
    counts = np.bincount(text_indices[is_mark], minlength=len(text_sizes))
    return np.digitize(counts / np.maximum(text_sizes, 1), _RATIO_BIN_EDGES)[
        text_indices
    ]
