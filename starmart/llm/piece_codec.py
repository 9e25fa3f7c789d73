"""SentencePiece encoding and decoding, with the model rebuilt in the ``tokenizers`` library.

None of these expressions needs a shuffle. Batch encoding is multithreaded; set the thread count
with ``spark.executorEnv.RAYON_NUM_THREADS`` (default: 2).
"""

import os
import re
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

from starmart.llm.batches import (
    MEGABYTE,
    BatchFunction,
    Chunks,
    map_batches,
    get_utf8_buffers,
)
from starmart.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from starmart.llm.text import sanitize_text

WORD_MARKER = "▁"
BATCH_BYTES = 10 * MEGABYTE
WORDS_PER_STRING = 32
DEFAULT_THREADS = 2

_MARKER_INSIDE = re.compile(f"[^{WORD_MARKER}]{WORD_MARKER}")
_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")


def encode(text: Column | str, model: PieceModel) -> Column:
    """Encode the full text as piece ids, without BOS or EOS. Null or empty text yields no ids."""
    return _apply_codec(sanitize_text(text), model, PieceCodec.encode, "array<int>")


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode piece ids to text (empty for null). Out-of-vocabulary ids map to the unknown piece."""
    ids = coalesce(ids, array()).cast("array<bigint>")
    return _apply_codec(ids, model, PieceCodec.decode, "string")


def encode_verified(text: Column | str, model: PieceModel) -> Column:
    """Return a struct of the ``ids`` from ``encode`` and two validation flags.

    ``has_parity`` is true if the ``sentencepiece`` library produces the same ids. ``round_trips``
    is true if they decode to the exact input, so it is false when normalisation changes the text.
    """
    result_type = "struct<ids: array<int>, has_parity: boolean, round_trips: boolean>"
    return _apply_codec(
        sanitize_text(text), model, PieceCodec.encode_verified, result_type
    )


def _apply_codec(
    column: Column, model: PieceModel, method: Callable, result_type: str
) -> Column:
    serialized = model.serialized

    def create_batch_function() -> BatchFunction:
        os.environ.setdefault("RAYON_NUM_THREADS", str(DEFAULT_THREADS))
        codec = PieceCodec(PieceModel.parse(serialized))
        return lambda batch: method(codec, batch)

    return map_batches(column, create_batch_function, result_type, BATCH_BYTES)


class PieceCodec:
    """Encodes and decodes batches within one task.

    If no piece in the vocabulary spans a word boundary, each distinct word in a batch is
    segmented only once.
    """

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._normalizer = _normalizer(model)
        self._tokenizer = _tokenizer(model)
        self._original = SentencePieceProcessor(model_proto=model.serialized)
        self._surfaces = _surfaces(model)
        self._markers = np.array(
            [piece.text.count(WORD_MARKER) for piece in model.pieces]
        )
        self._is_wordwise = model.add_dummy_prefix and not any(
            _MARKER_INSIDE.search(piece.text) for piece in model.pieces
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        normalized = (self._normalizer.normalize_str(text.as_py()) for text in texts)
        chunks = Chunks.of(
            pa.array(normalized, pa.string(), size=len(texts)), self._is_wordwise
        )
        if self._is_wordwise:
            ids = pa.concat_arrays(
                [self._segment_words(words) for words in chunks.parts()]
            )
        else:
            ids = self._segment(chunks.distinct.to_pylist())
        offsets = np.concatenate(
            [[0], np.cumsum(chunks.totals(ids.value_lengths().to_numpy()))]
        )
        return pa.ListArray.from_arrays(offsets, ids.take(chunks.sequence).flatten())

    def decode(self, ids: pa.Array) -> pa.Array:
        return pa.array(
            (self._decode_one(row.values) for row in ids), pa.string(), size=len(ids)
        )

    def encode_verified(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        reference_ids = self._original.encode_as_numpy(texts.to_pylist(), num_threads=1)
        fields = {
            "ids": ids,
            "has_parity": pa.array(
                map(np.array_equal, (row.values for row in ids), reference_ids)
            ),
            "round_trips": pc.equal(self.decode(ids), texts),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def _segment(self, strings: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _segment_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated groups, then recover word offsets by counting markers."""
        data, offsets = get_utf8_buffers(words)
        # A text's last word may end in a space, which would merge with the next word's marker.
        ends_in_space = pc.match_substring_regex(
            words, rf"[ {WORD_MARKER}]\z"
        ).to_numpy(False)
        bounds = np.unique(
            [*offsets[::WORDS_PER_STRING], *offsets[1:][ends_in_space], offsets[-1]]
        )
        strings = [
            data[start:end].tobytes().decode() for start, end in pairwise(bounds)
        ]
        ids = self._segment(strings).flatten()
        n_markers = pc.add(
            pc.count_substring(words, " "), pc.count_substring(words, WORD_MARKER)
        )
        marker_offsets = np.concatenate([[0], np.cumsum(n_markers)])
        starts = np.searchsorted(
            np.cumsum(self._markers[ids.to_numpy()]), marker_offsets, "right"
        )
        return pa.ListArray.from_arrays(starts, ids)

    def _decode_one(self, row: pa.Array) -> str:
        ids = row.fill_null(-1).to_numpy() if row.null_count else row.to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            ids = np.where(
                (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unknown_id
            )
        surfaces = self._surfaces.take(ids)
        data = surfaces.buffers()[2].to_pybytes()[self._leading_markers(ids) :]
        try:
            return data.decode()
        except UnicodeDecodeError:
            return _UNDECODED_BYTE.sub("�", data.decode(errors="surrogateescape"))

    def _leading_markers(self, ids: np.ndarray) -> int:
        """Count the leading word markers that do not represent a space in the original text."""
        model, count = self._model, 0
        if model.add_dummy_prefix or model.remove_extra_whitespace:
            for piece in (
                model.pieces[id_] for id_ in ids if model.pieces[id_].kind != CONTROL
            ):
                count += piece.text.startswith(WORD_MARKER)
                if piece.text != WORD_MARKER or not model.remove_extra_whitespace:
                    break
        return count


def _normalizer(model: PieceModel) -> normalizers.Normalizer:
    steps = []
    if model.character_map:
        steps.append(normalizers.Precompiled(model.character_map))
    if model.remove_extra_whitespace:
        steps.append(normalizers.Replace(Regex(" {2,}"), " "))
        steps.append(normalizers.Replace(Regex(rf"\A |[ {WORD_MARKER}]+\z"), ""))
    if model.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    return normalizers.Sequence(steps)


def _tokenizer(model: PieceModel) -> Tokenizer:
    """Build a tokenizer that expects normalised text."""
    tokenizer = Tokenizer(
        _bpe(model) if model.algorithm == BPE else _build_unigram_model(model)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
        WORD_MARKER, prepend_scheme="never", split=False
    )
    symbols = [piece.text for piece in model.pieces if piece.kind == USER_DEFINED]
    if symbols:
        # User-defined symbols are matched before pre-tokenisation and may contain the word marker.
        tokenizer.normalizer = normalizers.Replace(" ", WORD_MARKER)
        tokenizer.add_tokens(
            [AddedToken(symbol, normalized=True) for symbol in symbols]
        )
    return tokenizer


def _bpe(model: PieceModel) -> models.BPE:
    """Build a BPE model, deriving merges from piece scores since SentencePiece stores no merges.

    Every split of a piece into two known pieces becomes a merge ranked by that piece's score.
    SentencePiece merges the leftmost pair first on ties, so longer left parts sort first here.
    """
    scores = {piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL}
    merges = sorted(
        (-score, -split_index, text[:split_index], text[split_index:])
        for text, score in scores.items()
        for split_index in range(1, len(text))
        if text[:split_index] in scores and text[split_index:] in scores
    )
    return models.BPE(
        {piece.text: id_ for id_, piece in enumerate(model.pieces)},
        [(left, right) for _, _, left, right in merges],
        unk_token=model.pieces[model.unknown_id].text,
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
        cache_capacity=0,
    )


def _build_unigram_model(model: PieceModel) -> models.Unigram:
    """Build a unigram model in which only normal and user-defined pieces match input text.

    Byte pieces must keep their names, so they score below any other segmentation of those names.
    Other special pieces are prefixed with a space, which cannot match once spaces have been
    replaced with word markers.
    """
    penalty_score = min(piece.score for piece in model.pieces) - 1
    vocabulary = []
    for text, score, kind in model.pieces:
        if kind == BYTE:
            vocabulary.append((text, penalty_score * len(text)))
        else:
            vocabulary.append(
                (text if kind in (NORMAL, USER_DEFINED) else f" {text}", score)
            )
    return models.Unigram(vocabulary, model.unknown_id, model.byte_fallback)


def _surfaces(model: PieceModel) -> pa.Array:
    """Return the decoded bytes of each piece, indexed by id."""
    special_surfaces = {CONTROL: b"", UNKNOWN: model.unknown_surface.encode()}
    surfaces = [
        (
            bytes.fromhex(text[3:5])
            if kind == BYTE
            else special_surfaces.get(kind, text.replace(WORD_MARKER, " ").encode())
        )
        for text, _, kind in model.pieces
    ]
    return pa.array(surfaces, pa.binary())
