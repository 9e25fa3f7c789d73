"""Exact BPE token counting that skips merges for pre-tokens known to encode as a single token."""

import codecs
import json
import re
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from tokenizers import Tokenizer

from starmart.llm.batches import MEGABYTE, Chunks, map_batches, get_utf8_buffers
from starmart.llm.text import sanitize_text

BATCH_BYTES = 20 * MEGABYTE

# Byte-level BPE pre-tokenization pattern. Python applies it faster than the tokenizers library, but
# may use a different Unicode version, so it is limited to the stable blocks up to Cyrillic.
_BYTE_LEVEL_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BEYOND_CYRILLIC = re.compile(r"[^\x00-\u04ff]")
# Matches most chunks: a Latin, Greek or Cyrillic word and optional punctuation, one pre-token each.
_PLAIN_CHUNK = r"^(?P<word> ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+)(?P<marks>[[:punct:]]*)$"


@dataclass(frozen=True)
class Vocabulary:
    """A BPE tokenizer's JSON definition and the pre-tokens verified to encode as a single token."""

    definition: str
    whole_tokens: frozenset[str]

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file. The path only needs to be readable from the driver."""
        return cls.prove(Path(path).read_text("utf-8"))

    @classmethod
    def prove(cls, definition: str) -> "Vocabulary":
        """Tokenize every vocabulary entry and keep those that encode as a single token.

        Vocabulary membership is not enough, because a higher-priority merge may break up the pair
        that would have formed the entry.
        """
        tokenizer = Tokenizer.from_str(definition)
        if tokenizer.model.dropout:
            raise ValueError("a tokenizer with dropout has no fixed token counts")
        suffix = tokenizer.model.end_of_word_suffix or ""
        candidates = {
            entry.removesuffix(suffix) for entry in tokenizer.get_vocab(False)
        }
        verified = (
            token for token in candidates if len(tokenizer.model.tokenize(token)) == 1
        )
        return cls(definition, frozenset(verified))


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Count the tokens in each text without a shuffle. Null or empty text counts as 0.

    No special tokens are added, and truncation and padding are disabled. A special token that
    appears in the text counts as one token.
    """
    return map_batches(
        sanitize_text(text), partial(TokenCounter, vocabulary), "bigint", BATCH_BYTES
    )


class TokenCounter:
    """Counts tokens for batches of texts within a single task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._normalizer = self._tokenizer.normalizer
        self._pre_tokenizer = self._tokenizer.pre_tokenizer
        self._whole_tokens = vocabulary.whole_tokens
        self._merge = self._tokenizer.model.tokenize

        config = json.loads(vocabulary.definition)
        added_token_patterns = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        self._added_token = re.compile("|".join(added_token_patterns) or r"[^\s\S]")
        self._is_byte_level = _is_plain_byte_level(config)
        self._alphabet = _byte_alphabet()
        self._has_shortcut = self._pre_tokenizer is not None and not (
            self._normalizer
            and any(token["normalized"] for token in config["added_tokens"])
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunks = Chunks.of(texts, at_spaces=self._is_byte_level)
        count_tokens = (
            self._count_in_bulk if self._is_byte_level else self._count_singly
        )
        return pa.array(chunks.totals(count_tokens(chunks.distinct)))

    def _count_in_bulk(self, chunks: pa.Array) -> np.ndarray:
        """Count tokens, splitting plain chunks in Arrow so Python processes each word only once."""
        matches = pc.extract_regex(chunks, _PLAIN_CHUNK)
        has_added_token = pc.match_substring_regex(chunks, self._added_token.pattern)
        is_plain = pc.and_not(matches.is_valid(), has_added_token).to_numpy(False)
        counts = np.empty(len(chunks), np.int32)
        counts[is_plain] = sum(map(self._lengths, matches.filter(is_plain).flatten()))
        counts[~is_plain] = self._count_singly(chunks.filter(~is_plain))
        return counts

    def _count_singly(self, chunks: pa.Array) -> np.ndarray:
        return np.fromiter((self._count(chunk.as_py()) for chunk in chunks), np.int32)

    def _count(self, chunk: str) -> int:
        if not self._has_shortcut or self._added_token.search(chunk):
            return len(self._tokenizer.encode(chunk, add_special_tokens=False))
        return sum(map(self._length, self._pre_tokens(chunk)))

    def _lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        encoded = pre_tokens.dictionary_encode()
        data, offsets = get_utf8_buffers(encoded.dictionary)
        byte_level_text = self._spelled(data.tobytes())
        pieces = (
            byte_level_text[start:end] for start, end in pairwise(offsets.tolist())
        )
        return np.fromiter(map(self._length, pieces), np.int32)[
            encoded.indices.to_numpy()
        ]

    def _length(self, pre_token: str) -> int:
        return 1 if pre_token in self._whole_tokens else len(self._merge(pre_token))

    def _spelled(self, data: bytes) -> str:
        return codecs.charmap_decode(data, "strict", self._alphabet)[0]

    def _pre_tokens(self, chunk: str) -> list[str]:
        if self._is_byte_level and not _BEYOND_CYRILLIC.search(chunk):
            return [
                self._spelled(piece.encode())
                for piece in _BYTE_LEVEL_SPLIT.findall(chunk)
            ]
        if self._normalizer:
            chunk = self._normalizer.normalize_str(chunk)
        return [piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(chunk)]


def _byte_alphabet() -> str:
    """Build the byte-to-Unicode table: visible bytes map to Latin-1, the rest to U+0100 onward."""
    placeholders = map(chr, range(0x100, 0x200))
    return "".join(
        char if char.isprintable() and char != " " else next(placeholders)
        for char in map(chr, range(256))
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer splits raw text with the standard byte-level pattern.

    If so, no token spans a word and the space after it.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            " " in token["content"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )
