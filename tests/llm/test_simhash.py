import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sha2, when

from starmart.llm import queries
from starmart.llm.popcount_grid import GridConfig, find_spanning_edges
from starmart.llm.simhash import find_near_duplicate_groups, remove_near_duplicates
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    count_collect_queries,
    collect_rows,
    settings,
    table,
)


def simhash(text):
    words = split_words("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(bit_strings)] for bits in zip(*bit_strings)
        ),
        2,
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(docs):
    fingerprints = {doc_id: simhash(text) for doc_id, text in docs}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in connected_components(fingerprints, edges).items()
    ]


def test_query_matches_brute_force(spark, medium_dir, corpus):
    assert_same_rows(
        queries.simhash_groups(spark, medium_dir), brute_force_clusters(corpus.items())
    )


def test_handles_edge_case_texts_and_duplicate_rows(spark):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS))
    assert_same_rows(
        find_near_duplicate_groups(docs.union(docs)),
        2 * brute_force_clusters(enumerate(EDGE_CASE_TEXTS)),
    )


@pytest.mark.parametrize(
    "grid",
    [
        GridConfig(),
        GridConfig(tile_points=5),
        GridConfig(3, 8),
        GridConfig(0),
        GridConfig(1, 4),
        GridConfig(6, 4, tile_points=40),
    ],
    ids=str,
)
def test_range_join_components_match_brute_force(spark, at_scale, grid):
    rng, fingerprints = random.Random(3), set()
    for fingerprint in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]:
        for _ in range(12):
            fingerprints.add(fingerprint)
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 7))
            )
    signed_fingerprints = {(bits + 2**63) % 2**64 - 2**63 for bits in fingerprints}

    def is_within_max_distance(left, right):
        return ((left ^ right) % 2**64).bit_count() <= grid.max_distance

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges = collect_rows(
            find_spanning_edges(
                table(spark, "fingerprint bigint", zip(signed_fingerprints)), grid
            )
        )

    brute_force_edges = [
        pair
        for pair in combinations(signed_fingerprints, 2)
        if is_within_max_distance(*pair)
    ]
    assert all(is_within_max_distance(*edge) for edge in edges)
    assert connected_components(signed_fingerprints, edges) == connected_components(
        signed_fingerprints, brute_force_edges
    )


def test_dense_component_yields_far_fewer_edges_than_pairs(spark):
    dense_df = spark.range(2**12).toDF("fingerprint")
    edges = collect_rows(find_spanning_edges(dense_df))

    assert set(connected_components(range(2**12), edges).values()) == {0}
    assert len(edges) < 8 * 2**12


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [(7, "A b c d"), (3, "a  b c D"), (3, "a  b c D"), (None, "a b c d")]
    rows += [(9, None), (8, " "), (None, "all by itself")]
    docs = with_conflicting_columns(make_documents_with_ids(spark, rows))

    deduplicated_df = remove_near_duplicates(docs)

    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df["doc_id", "text"],
        [(3, "a  b c D"), (8, " "), (None, "all by itself")],
    )


def test_null_id_rows_are_not_merged_on_32_bit_hash_collision(spark):
    texts_df = spark.range(300_000).select(sha2(F.hex("id"), 256).alias("text"))
    hash_groups_df = texts_df.groupBy(F.hash("text")).agg(
        collect_list("text").alias("texts")
    )
    colliding_texts = hash_groups_df.filter("size(texts) > 1").first().texts

    deduplicated_df = remove_near_duplicates(
        make_documents_with_ids(spark, [(None, text) for text in colliding_texts])
    )

    assert_same_rows(deduplicated_df.select("text"), zip(colliding_texts))


def test_texts_are_not_reshuffled_after_join(spark, at_scale, capsys):
    remove_near_duplicates(
        make_documents(spark, ["a b c", "a b c"]).repartition(2)
    ).explain()

    post_join_plan, join_node, _ = capsys.readouterr().out.partition("SortMergeJoin")
    assert join_node and "Exchange" not in post_join_plan


def test_handles_skewed_duplicate_group(spark, at_scale):
    text = when(col("id") % 3 == 1, "the very same text").otherwise(
        sha2(F.hex("id"), 256)
    )
    docs = spark.range(0, 9000, 1, 8).select(
        col("id").alias("doc_id"), text.alias("text")
    )

    group_sizes_df = (
        find_near_duplicate_groups(docs)
        .groupBy("component_id")
        .count()
        .filter("count > 1")
    )

    assert_same_rows(group_sizes_df, [(1, 3000)])


def test_handles_empty_table(spark):
    assert remove_near_duplicates(make_documents(spark, [])).collect() == []


def test_grouping_does_not_collect_to_estimate_lookup_size(spark):
    docs = make_documents(spark, ["one two three", "one two three", "four five six"])
    assert count_collect_queries(spark, lambda: remove_near_duplicates(docs)) == 0
