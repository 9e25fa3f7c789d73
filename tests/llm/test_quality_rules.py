import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from starmart.llm import queries
from starmart.llm.quality_rules import (
    COUNTS,
    evaluate_rules,
    filter_by_rules,
    compute_text_metrics,
)
from starmart.llm.quantile_sketch import (
    RELATIVE_ERROR,
    merge_sketches,
    estimate_quantiles,
    build_sketches,
)
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    uses_python_workers,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows, table


def reference_metrics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def generate_prose(seed, word_length, n_symbols=0):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghij", k=word_length)) for _ in range(60)]
    return " ".join(words) + "#" * n_symbols


def test_query_metrics_match_brute_force(spark, medium_dir, corpus):
    assert_same_rows(
        queries.quality_verdicts(spark, medium_dir).select(
            "doc_id", *COUNTS, "base_failed"
        ),
        [(id_, *reference_metrics(text)) for id_, text in corpus.items()],
    )


def test_drops_low_quality_and_keeps_high_quality_documents(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    long_docs = queries.quality_verdicts(spark, medium_dir).filter("n_words >= 50")
    labelled = long_docs.join(labels, "doc_id")

    pass_rates = dict(
        labelled.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98
    assert pass_rates[0] < 0.05


def test_handles_edge_case_texts_and_duplicate_rows(spark):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS))
    evaluated = evaluate_rules(docs.union(docs))

    assert_same_rows(
        evaluated.select("doc_id", *COUNTS, "base_failed"),
        2
        * [(id_, *reference_metrics(text)) for id_, text in enumerate(EDGE_CASE_TEXTS)],
    )
    assert evaluated.filter("kept IS NULL OR kept AND base_failed").isEmpty()
    assert not uses_python_workers(
        compute_text_metrics(docs)
    ) and not uses_python_workers(evaluated)


def test_handles_empty_input(spark):
    assert filter_by_rules(make_documents(spark, [])).collect() == []


def test_outlier_bounds_are_per_source_and_fall_back_to_language_for_small_sources(
    spark, at_scale
):
    groups = [("en", "web", 4, 0), ("en", None, 4, 30), (None, "web", 12, 0)]
    inliers = [
        (generate_prose(n, *params), lang, source)
        for lang, source, *params in groups
        for n in range(60)
    ]
    outliers = [
        (generate_prose(0, 4, 30), "en", "web"),
        (generate_prose(0, 12), "en", "web"),
        (generate_prose(0, 4), None, "web"),
        (generate_prose(0, 4), None, "tiny"),
    ]
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, *row, 0) for n, row in enumerate(outliers + inliers)],
    )

    assert_same_rows(
        evaluate_rules(docs).filter("NOT kept").select("doc_id", "outliers"),
        [(0, "symbols"), (1, "word_length"), (2, "word_length"), (3, "word_length")],
    )
    conflicting_df = with_conflicting_columns(docs)
    assert_same_rows(
        filter_by_rules(conflicting_df), conflicting_df.filter("doc_id >= 4")
    )


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    values = np.random.default_rng(1).lognormal(0, 3, 3000) * (np.arange(3000) % 5 > 0)
    df = table(
        spark,
        "g int, part int, v double",
        [(0, n % 7, v) for n, v in enumerate(values)],
    )
    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.99}

    merged = merge_sketches(build_sketches(df, ["g", "part"], "v"), ["g"])

    assert_same_rows(merged, build_sketches(df, ["g"], "v"))
    [(_, count, *estimates)] = collect_rows(
        estimate_quantiles(merged, ["g"], quantiles)
    )
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert count == 3000
    assert estimates == pytest.approx(exact, rel=RELATIVE_ERROR)
