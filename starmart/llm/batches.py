"""Helpers for running UDFs on size-limited Arrow batches and accessing their text as bytes."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

MEGABYTE = 2**20
SPACE = 0x20
CHUNKS_PER_PART = 2**15

BatchFunction = Callable[[pa.Array], pa.Array]


def map_batches(
    column: Column,
    transform_factory: Callable[[], BatchFunction],
    return_type: str,
    max_bytes: int,
) -> Column:
    """Apply an array-to-array function, built once per task by ``transform_factory``, to a column.

    Each call receives at most ``max_bytes``, except that a single oversized value is passed whole.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in batches:
            transform = transform or transform_factory()
            yield from map(transform, _slice_by_size(batch, max_bytes))
        # Python workers are reused across tasks, so release memory for other stages.
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)(column)


def _slice_by_size(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    if len(values) > 1 and values.nbytes > max_bytes:
        midpoint = len(values) // 2
        yield from _slice_by_size(values[:midpoint], max_bytes)
        yield from _slice_by_size(values[midpoint:], max_bytes)
    elif len(values):
        yield values


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each one."""
    _, offset_buffer, data = (large_strings := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Chunks:
    """A batch of texts as dictionary-encoded chunks, so each distinct chunk is tokenised once.

    Text ``i`` is the concatenation of ``distinct[j]`` for ``j`` in
    ``sequence[bounds[i]:bounds[i + 1]]``.
    """

    distinct: pa.Array
    sequence: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, at_spaces: bool) -> "Chunks":
        """Encode whole texts or, with ``at_spaces``, split at spaces that follow non-whitespace."""
        data, offsets = get_utf8_buffers(texts)
        splits = _find_split_offsets(data, offsets, at_spaces)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
        encoded = pa.Array.from_buffers(
            pa.string(), len(splits) - 1, buffers
        ).dictionary_encode()
        pa.default_memory_pool().release_unused()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(splits, offsets),
        )

    def parts(self) -> Iterator[pa.Array]:
        """Yield distinct chunks in one or more slices small enough to convert to Python strings."""
        for start in range(0, max(len(self.distinct), 1), CHUNKS_PER_PART):
            yield self.distinct.slice(start, CHUNKS_PER_PART)

    def totals(self, chunk_values: np.ndarray) -> np.ndarray:
        """Sum ``chunk_values``, which holds one value per distinct chunk, over each text."""
        sums = (
            chunk_values[self.sequence[start:end]].sum()
            for start, end in pairwise(self.bounds)
        )
        return np.fromiter(sums, np.int64)


def _find_split_offsets(
    data: np.ndarray, offsets: np.ndarray, at_spaces: bool
) -> np.ndarray:
    split_offsets = []
    for start in range(0, len(data) + 1, MEGABYTE):
        is_split = np.zeros(MEGABYTE, bool)
        is_split[offsets[(offsets >= start) & (offsets < start + MEGABYTE)] - start] = (
            True
        )
        if at_spaces:
            space_offsets = np.flatnonzero(data[start : start + MEGABYTE] == SPACE)
            is_split[space_offsets[_follows_word(data, start + space_offsets)]] = True
        split_offsets.append((start + np.flatnonzero(is_split)).astype(np.int32))
    return np.concatenate(split_offsets)


def _follows_word(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    last, second_last, third_last = (
        data.take(offsets - lag, mode="clip") for lag in (1, 2, 3)
    )
    # Non-ASCII whitespace and the SentencePiece marker have UTF-8 lead byte C2, E1, E2 or E3.
    may_be_whitespace = (second_last == 0xC2) | (
        (third_last >= 0xE1) & (third_last <= 0xE3)
    )
    return (last > SPACE) & ~may_be_whitespace
