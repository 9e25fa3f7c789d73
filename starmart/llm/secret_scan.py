"""Detect and redact credentials using regex patterns, plus a tagger for secrets they miss.

The tagger is a conditional random field (CRF) that assigns each token a BIO (begin, inside,
outside) tag. Scanning does not require a shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, pmod, substr, when

from starmart.llm.batches import MEGABYTE, map_batches
from starmart.llm.crf import ChainModel
from starmart.llm.sampling import bounded_sample
from starmart.llm.secret_examples import LabelledExample, generate_synthetic_examples
from starmart.llm.secret_features import NUM_FEATURES, tokenize
from starmart.llm.text import sanitize_text, replace_text

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
TAGGED = "tagged"
BATCH_BYTES = MEGABYTE
MIN_TAGGED_CHARS = 6

# Maps each secret kind to (regex, capture group holding the secret, minimum secret length).
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        6,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}


class Span(NamedTuple):
    """A secret's kind and its ``[start, end)`` code point offsets."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector that combines the regex patterns with a fitted tagger."""

    tagger: ChainModel

    @classmethod
    def fit(cls, examples: Sequence[LabelledExample]) -> "SecretScanner":
        """Train the tagger on texts with labelled secret spans."""
        tokens = tokenize(pa.array([example.text for example in examples], pa.string()))
        tags = np.full(len(tokens.starts), OUTSIDE)
        bounds = np.searchsorted(tokens.text_numbers, range(len(examples) + 1))
        for (text, secrets), low, high in zip(examples, bounds, bounds[1:]):
            for secret in secrets:
                byte_offsets = [len(text[:position].encode()) for position in secret]
                start, end = low + np.searchsorted(
                    tokens.starts[low:high], byte_offsets
                )
                tags[start:end] = INSIDE
                tags[start:end][:1] = BEGIN
        return cls(ChainModel.fit(tokens.chains, tags, (len(TAGS), NUM_FEATURES)))

    @classmethod
    def for_corpus(
        cls,
        docs: DataFrame,
        sample_size: int = 500,
        examples: int = 1500,
        excerpt_chars: int = 2000,
    ) -> "SecretScanner":
        """Train without labels by inserting synthetic secrets into text sampled from the corpus.

        Samples up to ``excerpt_chars`` characters from each of up to ``sample_size`` documents.
        Documents and excerpt offsets are selected by hash. Scanning always covers the full text.
        """
        n_offsets = greatest(length(sanitize_text()) - excerpt_chars, lit(0)) + 1
        start = (pmod(F.hash("doc_id"), n_offsets) + 1).cast("int")
        excerpt = substr(sanitize_text(), start, lit(excerpt_chars))
        excerpts_df = docs.select("doc_id", excerpt.alias("text"))
        sample = bounded_sample(excerpts_df, sample_size).collect()
        lines = [
            line for row in sample for line in row.text.split("\n") if line.strip()
        ]
        clean_lines = [line for line in lines if not find_pattern_spans(line)]
        return cls.fit(generate_synthetic_examples(clean_lines, examples))

    def spans(self, text: Column | str = "text", whole_matches: bool = False) -> Column:
        """Return a text's ``Span``s sorted by start, then kind. Null or empty text has no spans.

        All pattern matches are included. The tagger adds ``tagged`` spans of at least six
        characters unless pattern matches already cover them. An assignment's span covers only its
        value, or starts at the keyword if ``whole_matches`` is set.
        """
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
        )

        def scan_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.scan(texts, whole_matches), pa.list_(span_type))

        result_type = "array<struct<kind: string, start: int, end: int>>"
        return map_batches(
            sanitize_text(text), lambda: scan_batch, result_type, BATCH_BYTES
        )

    def redact(self, docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
        """Replace secret spans with ``placeholder``, preserving nulls and updating ``n_chars``."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), self.scan(texts))
            return pa.array(
                [placeholder.join(_iter_text_between_spans(*pair)) for pair in pairs],
                pa.string(),
            )

        redacted_text = map_batches(
            sanitize_text(), lambda: redact_batch, "string", BATCH_BYTES
        )
        return replace_text(docs, when(col("text").isNotNull(), redacted_text))

    def scan(self, texts: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
        """Find the secret spans of each text in a batch. Runs within a single task."""
        strings = texts.to_pylist()
        spans_by_text = [find_pattern_spans(text, whole_matches) for text in strings]
        for text_index, byte_ranges in self._tagged_bytes(texts).items():
            is_matched = np.zeros(len(strings[text_index]), bool)
            for span in spans_by_text[text_index]:
                is_matched[span.start : span.end] = True
            spans_by_text[text_index] += [
                Span(TAGGED, start, end)
                for start, end in _to_code_point_ranges(
                    strings[text_index], byte_ranges
                )
                if end - start >= MIN_TAGGED_CHARS and not is_matched[start:end].all()
            ]
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_text]

    def _tagged_bytes(self, texts: pa.Array) -> dict[int, list[list[int]]]:
        tokens = tokenize(texts)
        tags = self.tagger.decode(tokens.chains)
        is_continuation = (tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE)
        is_continuation[np.cumsum(tokens.chains.lengths) - tokens.chains.lengths] = (
            False
        )
        ranges_by_text: dict[int, list[list[int]]] = {}
        for token_index in np.flatnonzero(tags != OUTSIDE):
            byte_ranges = ranges_by_text.setdefault(
                tokens.text_numbers[token_index], []
            )
            if is_continuation[token_index]:
                byte_ranges[-1][1] = tokens.ends[token_index]
            else:
                byte_ranges.append(
                    [tokens.starts[token_index], tokens.ends[token_index]]
                )
        return ranges_by_text


def find_pattern_spans(text: str, whole_matches: bool = False) -> list[Span]:
    """Return the leftmost matches that meet the minimum length, in ``PATTERNS`` order."""
    return [
        Span(kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]


def _to_code_point_ranges(text: str, byte_ranges: list[list[int]]) -> list[list[int]]:
    char_starts = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)
    return np.searchsorted(char_starts, byte_ranges).tolist()


def _iter_text_between_spans(text: str, spans: Sequence[Span]) -> Iterator[str]:
    position = 0
    for span in spans:
        if span.start >= position:
            yield text[position : span.start]
        position = max(position, span.end)
    yield text[position:]
