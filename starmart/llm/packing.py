"""Group sequences into training batches using length buckets that minimise padding."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from starmart.operators.numbering import add_row_numbers
from starmart.session import create_small_dataframe
from starmart.storage.scratch import materialize

_BUCKET_SCHEMA = (
    "padded_length bigint, first_number bigint, first_batch bigint, batch_rows bigint"
)


@dataclass(frozen=True)
class PackingConfig:
    """Limits on sequence length, bucket count and tokens per batch (including padding)."""

    max_length: int = 2048
    buckets: int = 16
    batch_tokens: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        if not (1 <= self.max_length <= self.batch_tokens and self.buckets >= 1):
            raise ValueError(
                "a batch must hold the longest sequence, and there must be a bucket"
            )


def plan_batches(
    lengths_df: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign all tokens to batches, given a DataFrame of ``doc_id`` and ``n_tokens``.

    Documents longer than ``max_length`` are split into several sequences. Returns one row per
    sequence with ``doc_id``, the zero-based ``first_token``, ``n_tokens``, the bucket's
    ``padded_length``, ``batch_id`` and ``slot``. Order within a bucket is randomised by ``seed``,
    and only the last batch of a bucket can be partial. A null or zero length yields one row with
    no batch. Duplicate rows are packed once per occurrence.

    Only the length histogram is collected to the driver. Row numbering is distributed across
    tasks, even within a single large bucket.
    """
    doc_length = greatest(col("n_tokens").cast("bigint"), lit(0))
    offsets = sequence(lit(0), greatest(doc_length - 1, lit(0)), lit(config.max_length))
    sequence_length = least(doc_length - col("first_token"), lit(config.max_length))
    sequences_df = (
        materialize(lengths_df.select("doc_id", "n_tokens"))
        .withColumn("first_token", explode(offsets))
        .select("doc_id", "first_token", sequence_length.alias("n_tokens"))
    )
    non_empty_df = sequences_df.filter("n_tokens > 0")
    empty_df = sequences_df.filter("n_tokens = 0")
    histogram = dict(non_empty_df.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_boundaries(histogram, config.buckets)

    candidates = F.filter(
        lit(boundaries).cast("array<bigint>"), lambda b: b >= col("n_tokens")
    )
    random_sort_key = xxhash64(lit(config.seed), "doc_id", "first_token")
    numbered_df = add_row_numbers(
        non_empty_df.withColumn("padded_length", array_min(candidates)),
        ["padded_length", random_sort_key, *sequences_df.columns],
        "number",
    )
    buckets = _build_bucket_layout(histogram, boundaries, config.batch_tokens)
    layout_df = create_small_dataframe(lengths_df.sparkSession, buckets, _BUCKET_SCHEMA)
    batched_df = numbered_df.join(broadcast(layout_df), "padded_length").selectExpr(
        *sequences_df.columns,
        "padded_length",
        "first_batch + (number - first_number) DIV batch_rows AS batch_id",
        "(number - first_number) % batch_rows AS slot",
    )
    return batched_df.unionByName(empty_df, allowMissingColumns=True)


def fill_batches(plan_df: DataFrame, tokens_df: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per ``batch_id`` with a padded ``input_ids`` matrix and unpadded ``lengths``.

    ``tokens_df`` must have one row of ``ids`` per ``doc_id``. The join on ``doc_id`` is null-safe.
    """
    token_ids = F.slice(
        "ids", col("first_token").cast("int") + 1, col("n_tokens").cast("int")
    )
    padding = array_repeat(lit(pad_id), expr("int(padded_length - n_tokens)"))
    row = struct("slot", "n_tokens", concat(token_ids, padding).alias("ids"))
    return (
        plan_df.filter(col("batch_id").isNotNull())
        .join(tokens_df.selectExpr("doc_id AS owner", "ids"), expr("doc_id <=> owner"))
        .groupBy("batch_id")
        .agg(sort_array(collect_list(row)).alias("rows"))
        .selectExpr("batch_id", "rows.ids AS input_ids", "rows.n_tokens AS lengths")
    )


def find_optimal_boundaries(
    histogram: Mapping[int, int], max_buckets: int
) -> list[int]:
    """Return up to ``max_buckets`` padded lengths that minimise total padding, in ascending order.

    Uses dynamic programming: ``cost[j]`` is the minimum token count, including padding, for the
    ``j`` shortest lengths with the current number of buckets.
    """
    lengths = sorted(histogram)
    if len(lengths) <= max_buckets:
        return lengths
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    padded_lengths = np.array([0, *lengths])
    cost = cum_counts * padded_lengths
    starts_by_bucket = []
    for _ in range(max_buckets - 1):
        cost, starts = _add_bucket(cost, cum_counts, padded_lengths)
        starts_by_bucket.append(starts)
    ends = [len(lengths)]
    for starts in reversed(starts_by_bucket):
        ends.append(starts[ends[-1]])
    return sorted({lengths[end - 1] for end in ends if end})


def _add_bucket(
    cost: np.ndarray, cum_counts: np.ndarray, padded_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cost and the last bucket's start index for each prefix, given one more bucket.

    Uses divide and conquer: the optimal start is non-decreasing in the end index, so solving the
    midpoint halves the search space.
    """
    new_cost = np.zeros_like(cost)
    starts = np.zeros_like(cost)
    stack = [(1, len(cost) - 1, 0, len(cost) - 1)]
    while stack:
        min_end, max_end, min_start, max_start = stack.pop()
        if min_end > max_end:
            continue
        end = (min_end + max_end) // 2
        candidates = slice(min_start, min(max_start + 1, end))
        totals = (
            cost[candidates]
            + (cum_counts[end] - cum_counts[candidates]) * padded_lengths[end]
        )
        start = min_start + int(totals.argmin())
        new_cost[end], starts[end] = totals[start - min_start], start
        stack.append((min_end, end - 1, min_start, start))
        stack.append((end + 1, max_end, start, max_start))
    return new_cost, starts


def _build_bucket_layout(
    histogram: Mapping[int, int], boundaries: Sequence[int], batch_tokens: int
) -> list[dict[str, int]]:
    layout, row_number, batch_id = [], 1, 0
    for lower, upper in zip([0, *boundaries], boundaries):
        batch_rows = batch_tokens // upper
        offsets = {"first_number": row_number, "first_batch": batch_id}
        layout.append({"padded_length": upper, "batch_rows": batch_rows, **offsets})
        bucket_size = sum(
            count for length, count in histogram.items() if lower < length <= upper
        )
        row_number = row_number + bucket_size
        batch_id = batch_id + -(-bucket_size // batch_rows)
    return layout
