import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from starmart.llm import queries
from starmart.llm.packing import (
    PackingConfig,
    find_optimal_boundaries,
    fill_batches,
    plan_batches,
)
from tests.support import assert_same_rows, collect_rows, table

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint"
SMALL_PACKING = PackingConfig(max_length=10, buckets=3, batch_tokens=25)


def count_padded_tokens(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


def assert_valid_packing(plan, lengths, config):
    sequences = [row for row in plan.collect() if row.n_tokens]
    expected = [
        (id_, start, min(config.max_length, n_tokens - start))
        for id_, n_tokens in lengths
        for start in range(0, n_tokens or 0, config.max_length)
    ]
    assert_same_rows([row[:3] for row in sequences], expected)

    boundaries = find_optimal_boundaries(
        Counter(row.n_tokens for row in sequences), config.buckets
    )
    batches = defaultdict(list)
    for row in sequences:
        assert row.padded_length == min(b for b in boundaries if b >= row.n_tokens)
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    spare_capacity = [
        (b, config.batch_tokens - b * len(slots)) for (_, b), slots in batches.items()
    ]
    assert all(free >= 0 for _, free in spare_capacity)
    assert (
        max(Counter(b for b, free in spare_capacity if free >= b).values(), default=0)
        <= 1
    )


@pytest.mark.parametrize("seed", range(30))
def test_bucket_boundaries_minimize_padding(seed):
    rng = random.Random(seed)
    lengths = sorted(rng.sample(range(1, 60), rng.randint(1, 13)))
    histogram = {length: rng.choice([1, 1, 2, 50]) for length in lengths}
    n_buckets = rng.randint(1, 6)

    boundaries = find_optimal_boundaries(histogram, n_buckets)

    candidates = combinations(lengths[:-1], min(n_buckets, len(lengths)) - 1)
    min_tokens = min(
        count_padded_tokens(histogram, [*candidate, lengths[-1]])
        for candidate in candidates
    )
    assert len(boundaries) <= n_buckets
    assert count_padded_tokens(histogram, boundaries) == min_tokens


def test_query_packs_every_token(spark, medium_dir):
    lengths = collect_rows(
        queries.token_counts(spark, medium_dir).select("doc_id", "n_tokens")
    )
    assert_valid_packing(
        queries.training_batches(spark, medium_dir), lengths, PackingConfig()
    )


def test_handles_null_empty_long_and_duplicate_documents(spark):
    lengths = [
        (1, None),
        (2, 0),
        (3, 10),
        (4, 11),
        (4, 11),
        (None, 3),
        (5, 1005),
        (6, 3),
        (7, 7),
    ]
    conflicting_df = table(spark, LENGTHS_SCHEMA, lengths).selectExpr(
        "*", "'x' AS slot", "'y' AS number"
    )

    plan = plan_batches(conflicting_df, SMALL_PACKING)

    assert_valid_packing(plan, lengths, SMALL_PACKING)
    assert_same_rows(
        plan.filter("n_tokens = 0"), [(id_, 0, 0, None, None, None) for id_ in (1, 2)]
    )


def test_plan_handles_skewed_lengths_and_ignores_row_order(spark, at_scale):
    lengths = [(id_, 5 if id_ % 2 else id_ % 13) for id_ in range(3000)]
    plan = plan_batches(table(spark, LENGTHS_SCHEMA, lengths), SMALL_PACKING)

    assert_valid_packing(plan, lengths, SMALL_PACKING)
    assert_same_rows(
        plan_batches(
            table(spark, LENGTHS_SCHEMA, lengths[::-1]).repartition(3), SMALL_PACKING
        ),
        plan,
    )


def test_filled_batches_contain_tokens_and_padding(spark):
    tokens = table(
        spark, "doc_id bigint, ids array<int>", enumerate([[1, 2, 3, 4, 5], [6], []])
    )
    plan = plan_batches(
        tokens.selectExpr("doc_id", "size(ids) AS n_tokens"), PackingConfig(3, 1, 6)
    )

    batches = fill_batches(plan, tokens, pad_id=0).collect()

    assert sorted(len(batch.input_ids) for batch in batches) == [1, 2]
    rows = sorted(
        row for batch in batches for row in zip(batch.input_ids, batch.lengths)
    )
    assert rows == [([1, 2, 3], 3), ([4, 5, 0], 2), ([6, 0, 0], 1)]


def test_handles_empty_input_and_rejects_token_budget_below_max_length(spark):
    assert plan_batches(table(spark, LENGTHS_SCHEMA, [])).collect() == []
    with pytest.raises(ValueError, match="must hold"):
        PackingConfig(max_length=10, batch_tokens=9)


def test_filled_batches_include_documents_with_null_id(spark):
    tokens = table(spark, "doc_id bigint, ids array<int>", [(None, [7, 8, 9])])
    plan = plan_batches(tokens.selectExpr("doc_id", "size(ids) AS n_tokens"))

    assert fill_batches(plan, tokens, pad_id=0).collect() == [(0, [[7, 8, 9]], [3])]
