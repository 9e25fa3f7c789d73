"""Quality rules with adaptive thresholds per language and source instead of fixed cutoffs.

Text metrics are computed once, and each ratio is summarised in a quantile sketch per language and
source. Outlier bounds are set a multiple of the interquartile range (IQR) beyond the quartiles, and
documents are joined to their group's bounds. Unlike a percentile cutoff, this rejects only
outliers, so a clean source loses no documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_entries,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from starmart.llm.quantile_sketch import (
    merge_sketches,
    estimate_quantiles,
    build_sketches,
)
from starmart.llm.text import document_key, has_word, sanitize_text, split_words
from starmart.operators.joins import enrich
from starmart.storage.scratch import materialize

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 3
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts, checked against an upper bound and, if ``two_sided``, a lower bound.

    ``min_spread`` is a floor on the IQR, so that small deviations in a low-variance group are not
    flagged as outliers.
    """

    name: str
    part: str
    whole: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return try_divide(self.part, self.whole)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", min_spread=0.5, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", min_spread=0.03),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.15),
    Signal("repeated_words", "n_repeat_words", "n_words", min_spread=0.12),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality criteria that a document must meet.

    Attributes:
        min_words, max_repeat_percent: the base rules, which apply to every group.
        reach: IQR multiplier that sets the distance from a quartile to its outlier bound.
        min_group: a source with fewer documents in a language uses the language-level bounds.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    signals: Sequence[Signal] = SIGNALS
    reach: float = 3.0
    min_group: int = 50


def evaluate_rules(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the rules for each row of ``docs_df``, which must include ``lang`` and ``source``.

    Returns ``doc_id``, the ``COUNTS``, ``base_failed``, ``kept`` and ``outliers``, the
    comma-separated names of out-of-bounds signals. Null or empty text has all-zero counts and
    fails the base rules. A null language or source forms its own group. Duplicate rows contribute
    to the sketches once per occurrence. A value equal to a bound passes.
    """
    return _flag_documents(docs_df, rules).select(
        "document.doc_id", *COUNTS, "base_failed", "kept", "outliers"
    )


def filter_by_rules(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_rules``, with all their original columns."""
    rejected_df = (
        _flag_documents(docs_df, rules).filter(~col("kept")).select("document")
    )
    keyed_df = docs_df.select(
        document_key().alias("document"), struct("*").alias("row")
    )
    return keyed_df.join(rejected_df, "document", "left_anti").select("row.*")


def compute_text_metrics(docs_df: DataFrame) -> DataFrame:
    """Return each ``document`` key with its ``lang``, ``source``, ``n_lines`` and ``COUNTS``.

    ``n_lines`` counts only lines that contain a word.
    """
    text = sanitize_text()
    parsed_df = docs_df.select(
        document_key().alias("document"),
        "lang",
        "source",
        regexp_count(text, lit(SYMBOLS)).alias("symbols"),
        F.filter(split(text, "\n"), has_word).alias("lines"),
        split_words(text).alias("words"),
    )
    parsed_df = parsed_df.withColumn("windows", _sorted_ngrams(col("words")))
    parsed_df = parsed_df.withColumn("starts", _repeated_ngram_starts(col("windows")))
    counts = {
        "n_lines": size("lines"),
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_covered_words(col("starts")),
    }
    count_columns = (count.cast("bigint").alias(name) for name, count in counts.items())
    return parsed_df.select("document", "lang", "source", *count_columns)


def sketch_signals(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a sketch per ``lang``, ``source`` and ``signal`` that can be stored and merged."""
    ratios_df = metrics_df.select(
        "lang", "source", *(s.value().alias(s.name) for s in rules.signals)
    )
    unpivoted_df = ratios_df.unpivot(["lang", "source"], None, "signal", "value")
    return build_sketches(unpivoted_df, ["lang", "source", "signal"], "value")


def compute_outlier_bounds(
    sketches_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute the ``low`` and ``high`` outlier bounds per ``lang``, ``source`` and ``signal``."""
    quartile_ranks = {"first": 0.25, "third": 0.75}
    join_key = struct("lang", "signal").alias("language")
    by_lang_df = estimate_quantiles(
        merge_sketches(sketches_df, ["lang", "signal"]),
        ["lang", "signal"],
        quartile_ranks,
    )
    joined_df = (
        estimate_quantiles(sketches_df, ["lang", "source", "signal"], quartile_ranks)
        .select("*", join_key)
        .join(
            by_lang_df.select(join_key, struct(*quartile_ranks).alias("wider")),
            "language",
        )
    )
    quartiles = when(
        col("count") >= rules.min_group, struct(*quartile_ranks)
    ).otherwise(col("wider"))
    min_iqr = coalesce(
        *(
            when(col("signal") == signal.name, signal.min_spread)
            for signal in rules.signals
        )
    )
    margin = rules.reach * greatest(quartiles["third"] - quartiles["first"], min_iqr)
    low = quartiles["first"] - margin
    high = quartiles["third"] + margin
    return joined_df.select(
        "lang", "source", "signal", low.alias("low"), high.alias("high")
    )


def _flag_documents(docs_df: DataFrame, rules: QualityRules) -> DataFrame:
    metrics_df = materialize(compute_text_metrics(docs_df))
    group_key = to_json(struct("lang", "source")).alias("group")
    entries = collect_list(struct("signal", struct("low", "high")))
    by_group = compute_outlier_bounds(sketch_signals(metrics_df, rules), rules).groupBy(
        group_key
    )
    bounds_df = materialize(by_group.agg(map_from_entries(entries).alias("fences")))

    def flag_outlier(signal: Signal) -> Column:
        bounds = col("fences")[signal.name]
        is_low = (signal.value() < bounds["low"]) & signal.two_sided
        return when(is_low | (signal.value() > bounds["high"]), signal.name)

    n_words = col("n_words")
    n_repeats = col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeats > rules.max_repeat_percent * n_words
    )
    outliers = concat_ws(",", *map(flag_outlier, rules.signals))
    return enrich(metrics_df.select("*", group_key), bounds_df, "group").withColumns(
        {
            "base_failed": base_failed,
            "outliers": outliers,
            "kept": ~base_failed & (outliers == ""),
        }
    )


def _sorted_ngrams(words: Column) -> Column:
    """Return all word n-grams with their start indices, sorted so that duplicates are adjacent."""
    ngram_count = greatest(size(words) - (WINDOW_WORDS - 1), lit(0))

    def build_ngram(first_word: Column, start: Column) -> Column:
        rest = (words[start + offset] for offset in range(1, WINDOW_WORDS))
        return struct(
            concat_ws(" ", first_word, *rest).alias("text"), start.alias("start")
        )

    return sort_array(transform(F.slice(words, 1, ngram_count), build_ngram))


def _repeated_ngram_starts(ngrams: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        prev_text, next_text = (
            get(ngrams, index + offset)["text"] for offset in (-1, 1)
        )
        return (ngram["text"] == prev_text) | (ngram["text"] == next_text)

    return sort_array(F.filter(ngrams, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(WINDOW_WORDS)),
    )
    return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)
