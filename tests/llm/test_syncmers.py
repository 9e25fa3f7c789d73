import random

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from starmart.llm.syncmers import (
    SyncmerConfig,
    extract_anchors,
    format_anchors,
    find_corpus_matches,
    likeness,
    matches,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    uses_python_workers,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows, table


def chained_hash(hashes):
    seed = 42
    for value in hashes:
        seed = xxh64_intdigest(value.to_bytes(8, "little"), seed)
    return (seed + 2**63) % 2**64 - 2**63


def brute_force_fingerprints(text, config):
    tokens = (list(text or "") or [""]) if config.by_character else split_words(text)
    hashes = [xxh64_intdigest(token.encode(), 42) for token in tokens]
    anchors = []
    for start in range(len(hashes) - config.k + 1):
        kmer = hashes[start : start + config.k]
        smer_hashes = [
            chained_hash(kmer[offset : offset + config.s])
            for offset in range(config.k - config.s + 1)
        ]
        smer_hashes = (
            smer_hashes if config.s > 1 else [(value + 2**63) % 2**64 for value in kmer]
        )
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            anchors.append({"hash": chained_hash(kmer), "position": start})
    return anchors or [{"hash": chained_hash(hashes), "position": 0}]


def generate_passage(seed, num_words):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(num_words))


def compare_fingerprints(spark, left_text, right_text, compare_fn):
    pair_df = table(spark, "one string, other string", [(left_text, right_text)])
    fingerprints_df = pair_df.select(
        extract_anchors("one").alias("one"), extract_anchors("other").alias("other")
    )
    return fingerprints_df.select(compare_fn(col("one"), col("other"))).first()[0]


@pytest.mark.parametrize(
    "scheme",
    [
        SyncmerConfig(),
        SyncmerConfig(2, 1),
        SyncmerConfig(4, 2),
        SyncmerConfig(9, 3, True),
    ],
    ids=str,
)
def test_anchors_match_brute_force_for_edge_cases_and_duplicate_rows(
    spark, corpus, scheme
):
    texts = [
        *EDGE_CASE_TEXTS[: -1 if scheme.by_character else None],
        *list(corpus.values())[:10],
    ]
    docs = with_conflicting_columns(make_documents(spark, texts))

    anchors_df = docs.union(docs).select("doc_id", extract_anchors("text", scheme))

    assert collect_rows(anchors_df) == 2 * [
        (n, brute_force_fingerprints(text, scheme)) for n, text in enumerate(texts)
    ]
    assert not uses_python_workers(anchors_df)


def test_anchors_have_bounded_gaps_and_expected_density(spark):
    positions = (
        make_documents(spark, [generate_passage(1, 2000)])
        .select(extract_anchors("text")["position"])
        .first()[0]
    )

    assert (
        max(current - previous for previous, current in zip(positions, positions[1:]))
        <= 4
    )
    assert len(positions) == pytest.approx(2000 * 2 / 5, rel=0.1)


def test_shifted_passage_matches_all_anchors_at_constant_offset(spark):
    shared = generate_passage(1, 80)
    left_text = f"{generate_passage(2, 30)} {shared}"
    right_text = (
        f"{generate_passage(3, 100)} {shared} {generate_passage(4, 9)} {shared}"
    )

    shared_positions = [
        anchor["position"]
        for anchor in brute_force_fingerprints(shared, SyncmerConfig())
    ]
    assert compare_fingerprints(spark, left_text, right_text, matches) == [
        (pos + 30, pos + 100) for pos in shared_positions
    ]


@pytest.mark.parametrize(
    "one, other, expected",
    [
        (generate_passage(1, 50), generate_passage(1, 50), 1),
        (None, "", 1),
        ("short text", "short texts", 0),
        (generate_passage(1, 50), generate_passage(2, 50), 0),
        (
            generate_passage(1, 1000),
            f"{generate_passage(1, 500)} {generate_passage(2, 500)}",
            1 / 3,
        ),
    ],
    ids=["equal", "empty", "short", "unrelated", "half replaced"],
)
def test_similarity_score(spark, one, other, expected):
    assert compare_fingerprints(spark, one, other, likeness) == pytest.approx(
        expected, abs=0.03
    )


def test_formats_anchors_and_handles_empty_table(spark):
    text = generate_passage(1, 20)
    expected = brute_force_fingerprints(text, SyncmerConfig())
    formatted = [
        f"{anchor['position']:X}:{anchor['hash'] % 2**64 >> 32:X}"
        for anchor in expected
    ]

    assert make_documents(spark, [text]).select(
        format_anchors(extract_anchors("text"))
    ).first()[0] == " ".join(formatted)
    assert make_documents(spark, []).select(extract_anchors("text")).collect() == []


def get_anchored_span(text):
    first, *_, last = (
        anchor["position"] for anchor in brute_force_fingerprints(text, SyncmerConfig())
    )
    return first, last - first + SyncmerConfig().k


def test_frequent_passage_is_matched_to_first_occurrence(spark, at_scale):
    shared = generate_passage(0, 51)
    texts = [
        f"{generate_passage(n, n)} {shared if n % 3 == 2 else ''} end{n}"
        for n in range(1, 301)
    ]

    matches_df = find_corpus_matches(
        make_documents_with_ids(spark, enumerate(texts, 1))
    )

    start, length = get_anchored_span(shared)
    assert_same_rows(
        matches_df, [(n, n + start, length, 2, 2 + start) for n in range(5, 301, 3)]
    )
    assert not uses_python_workers(matches_df)


def test_matched_span_tolerates_word_substitution_but_splits_on_long_gap(spark):
    head = generate_passage(1, 60)
    tail = generate_passage(2, 60)
    source = f"{head} {generate_passage(3, 30)} {tail}"
    edited = f"{head} {generate_passage(3, 29)} other {tail}"

    matches_df = find_corpus_matches(
        make_documents(
            spark, [source, edited, f"{head} {generate_passage(4, 30)} {tail}"]
        )
    )

    spans = [
        (row.doc_id, row.position, row.position + row.length)
        for row in matches_df.collect()
    ]
    assert [doc_id for doc_id, _, _ in sorted(spans)] == [1, 2, 2]
    expected = [(0, 150), (0, 60), (90, 150)]
    assert [span[1:] for span in sorted(spans)] == [
        pytest.approx(bounds, abs=3) for bounds in expected
    ]


def test_corpus_matching_handles_edge_cases_duplicate_rows_and_empty_table(spark):
    shared = generate_passage(1, 80)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS[:-1], 100),
        (None, shared),
        (200, shared),
    ]
    docs = with_conflicting_columns(make_documents_with_ids(spark, 2 * rows))

    start, length = get_anchored_span(shared)
    assert_same_rows(find_corpus_matches(docs), [(200, start, length, None, start)])
    assert find_corpus_matches(make_documents(spark, [])).collect() == []
