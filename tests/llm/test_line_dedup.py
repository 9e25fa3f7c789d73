"""Test line deduplication against a brute-force reference. Lines and typos are synthetic."""

import random
from os.path import commonprefix

import pytest
from pyspark.sql.functions import col, format_string

from starmart.llm import queries
from starmart.llm.line_dedup import deduplicate_lines
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    uses_python_workers,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, count_collect_queries, collect_rows


def is_within_edit_distance(left, right, max_edits):
    if left == right or abs(len(left) - len(right)) > max_edits or max_edits == 0:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    return any(
        is_within_edit_distance(
            left[prefix_len + left_skip :],
            right[prefix_len + right_skip :],
            max_edits - 1,
        )
        for left_skip, right_skip in [(1, 1), (1, 0), (0, 1)]
    )


def brute_force_line_dedup(texts, max_edits):
    seen, results = [], []
    for id_, text in texts:
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            if not split_words(line) or not any(
                is_within_edit_distance(line, earlier, max_edits) for earlier in seen
            ):
                kept_lines.append(line)
            seen += [line] if split_words(line) else []
        deduped = "\n".join(kept_lines)
        n_removed = len(lines) - len(kept_lines)
        results.append(
            (id_, None, None, 0)
            if text is None
            else (id_, deduped, len(deduped), n_removed)
        )
    return results


def select_result_columns(docs):
    return docs.select("doc_id", "text", "n_chars", "n_removed_lines")


def add_typos(line, count, rng):
    for _ in range(count):
        pos = rng.choice([0, len(line), len(line) // 2, rng.randint(0, len(line))])
        inserted = rng.choice(["", "a", "é", "\U0001f6b2"])
        n_deleted = rng.randint(0, 1)
        line = line[:pos] + inserted + line[pos + n_deleted :]
    return line


def test_query_matches_brute_force(spark, small_dir):
    texts = sorted(
        collect_rows(
            spark.read.parquet(f"{small_dir}/documents.parquet")["doc_id", "text"]
        )
    )
    assert_same_rows(
        select_result_columns(queries.deduplicated_lines(spark, small_dir)),
        brute_force_line_dedup(texts, 1),
    )


@pytest.mark.parametrize("edits, longest", [(0, 50), (1, 900), (2, 90)])
def test_matches_brute_force_for_each_edit_distance(spark, at_scale, edits, longest):
    rng = random.Random(edits)
    lengths = [1, 2, 3, 8, 47, 48, 49, longest]
    originals = ["".join(rng.choices("aab cé", k=length)) for length in lengths]
    sampled = rng.choices(originals, k=250 if edits < 2 else 125)
    lines = [add_typos(line, rng.randint(0, 4), rng) for line in sampled]
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    deduped = deduplicate_lines(make_documents(spark, texts), edits)

    assert_same_rows(
        select_result_columns(deduped), brute_force_line_dedup(enumerate(texts), edits)
    )
    assert not uses_python_workers(deduped)


def test_handles_edge_case_texts_and_single_typo_in_long_line(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT[:200_000] + LONG_TEXT[200_001:],
        LONG_TEXT[:-2],
    ]
    docs = with_conflicting_columns(make_documents(spark, texts))

    deduped = deduplicate_lines(docs)

    assert_same_rows(
        select_result_columns(deduped), brute_force_line_dedup(enumerate(texts), 1)
    )
    assert_same_rows(
        deduped.drop("text", "n_chars", "n_removed_lines"), docs.drop("text", "n_chars")
    )


def test_removes_near_duplicates_of_removed_lines(spark):
    deduped = deduplicate_lines(make_documents(spark, ["abcd", "abcx", "abyx\nnew"]))
    assert_same_rows(
        deduped.select("doc_id", "text"), [(0, "abcd"), (1, ""), (2, "new")]
    )


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(spark):
    rows = [
        (5, "footer\nown\nown"),
        (5, "footer\nown\nown"),
        (None, "footer"),
        (5, "unrelated"),
    ]
    deduped = deduplicate_lines(make_documents_with_ids(spark, rows))

    expected = [(5, "own"), (5, "own"), (None, "footer"), (5, "unrelated")]
    assert_same_rows(deduped.select("doc_id", "text"), expected)


def test_handles_skew_from_repeated_line_and_template(spark, at_scale):
    text = format_string(
        "footer\nthis page was generated for visitor number %05d", "id"
    )
    docs = spark.range(0, 20_000, 1, 8).select(
        col("id").alias("doc_id"), text.alias("text")
    )

    non_empty_ids = deduplicate_lines(docs).filter("text != ''").select("doc_id")

    assert_same_rows(non_empty_ids, [(0,)])


def test_handles_empty_input_and_rejects_unsupported_edit_distance(spark):
    assert deduplicate_lines(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="edit bound"):
        deduplicate_lines(make_documents(spark, []), 3)


def test_lookup_stats_are_computed_during_write(spark):
    docs = make_documents(spark, ["a" * 900, "a" * 901])
    assert count_collect_queries(spark, lambda: deduplicate_lines(docs)) <= 1
