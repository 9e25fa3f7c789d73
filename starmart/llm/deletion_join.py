"""Edit-distance similarity join using deletion variants.

Two strings are within k edits if and only if deleting at most one character from each at the same
k positions gives the same text (Bocek et al., "Fast Similarity Search in Large Dictionaries",
2007). Variants are keyed by that text and those positions. Strings that share a key are all
near-duplicates, so each is compared only with the earliest, avoiding an all-pairs comparison.

Long strings have too many variants to shuffle, and most have no match, so candidates are pruned
from coarse to fine. Whole blocks are deleted first: a deletion inside those blocks can only match
if the remaining text matches another string's. The deleted blocks (the *core*) are split again
until they are short, and the remaining text is hashed (the *context*). Pruning loses no matches.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    count_if,
    explode,
    floor,
    from_json,
    greatest,
    least,
    length,
    lit,
    log2,
    min_by,
    sequence,
    substr,
    when,
    xxhash64,
)

from starmart.llm.text import bind_once
from starmart.operators.joins import UniqueLookup, enrich
from starmart.storage.scratch import materialize

NUM_BLOCKS = 12
# Longest core to expand into variants, by max_edits. Each has about (2 * size) ** max_edits.
MAX_CORE_LENGTH = {1: 48, 2: 12}


def blocking_keys(text: Column, max_edits: int) -> Column:
    """Return hashed blocking keys. Any two strings within ``max_edits`` share at least one."""
    num_blocks, keys = max_edits + 1, []
    for block_ids, length_deltas in _enumerate_block_deletions(num_blocks, max_edits):
        size = length(text) - sum(length_deltas)
        context_parts, _, _ = _split_blocks(
            text, size, num_blocks, [*map(lit, block_ids)], [*map(lit, length_deltas)]
        )
        keys.append(xxhash64(size, lit(list(block_ids)), *context_parts))
    return array(*keys)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one row."""
    return df.groupBy(key).count().filter("count > 1").select(key)


def find_near_duplicates(strings_df: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each string that is within ``max_edits`` of an earlier string.

    ``strings_df`` must have a unique ``id``, a unique sort key ``place``, and a ``text`` column.
    Edits are insertions, deletions and substitutions of code points.
    """
    lookup = UniqueLookup.store(strings_df, "id")
    variants_df = materialize(
        _generate_deletion_variants(
            _build_short_cores(lookup.table, max_edits), max_edits
        )
    )
    matched_df = materialize(
        variants_df.join(find_duplicate_keys(variants_df, "key"), "key", "left_semi")
    )
    positions_df = materialize(
        enrich(matched_df, lookup.table.select("id", "place"), "id")
    )
    earliest_df = positions_df.groupBy("key").agg(
        min_by("id", "place").alias("earliest")
    )
    candidates_df = (
        UniqueLookup.store(earliest_df, "key")
        .enrich(positions_df)
        .filter("id != earliest")
    )
    pairs_df = materialize(candidates_df.select("id", "earliest").distinct())

    other_texts_df = lookup.table.select("id", "text").toDF("earliest", "other")
    enriched_df = UniqueLookup(other_texts_df, "earliest", lookup.is_small).enrich(
        pairs_df
    )
    # Each id has at most one pair per variant, so this join has no hot keys.
    text_pairs_df = enriched_df.join(
        lookup.table.hint("broadcast" if lookup.is_small else "merge"), "id"
    )
    is_near_duplicate = _is_within_edit_distance(col("text"), col("other"), max_edits)
    return text_pairs_df.filter(is_near_duplicate).select("place").distinct()


def _is_within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check for edit distance at most ``max_edits`` by trying each edit at the first mismatch.

    Spark's ``levenshtein`` takes quadratic time on long strings, even with a threshold.
    """
    if max_edits == 0:
        return left == right

    def extend_prefix(prefix_len: Column, exponent: Column) -> Column:
        next_len = prefix_len + F.pow(lit(2), exponent).cast("int")
        return when(
            F.left(left, next_len) == F.left(right, next_len), next_len
        ).otherwise(prefix_len)

    def matches_after_edit(prefix_len: Column) -> Column:
        suffix_pairs = (
            (
                substr(left, prefix_len + 1 + left_skip),
                substr(right, prefix_len + 1 + right_skip),
            )
            for left_skip, right_skip in [(1, 1), (1, 0), (0, 1)]
        )
        return greatest(
            *(_is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs)
        )

    exponents = sequence(floor(log2(length(left) + 1)), lit(0))
    return (left == right) | bind_once(
        aggregate(exponents, lit(0), extend_prefix), matches_after_edit
    )


def _build_short_cores(strings_df: DataFrame, max_edits: int) -> DataFrame:
    """Build rows of ``id``, ``context`` and ``core`` in which near-duplicates share a context.

    Block boundaries depend on ``size``, the core length in the shorter string of a pair. That
    length is not known in advance, so each string is exploded into one row per possible length.
    """
    excess = explode(sequence(lit(0), least(lit(max_edits), length("text"))))
    size = length("text") - col("excess")
    cores_df = strings_df.select("id", "text", excess.alias("excess")).select(
        "id",
        xxhash64(size).alias("context"),
        col("text").alias("core"),
        size.alias("size"),
    )
    is_short = col("size") <= MAX_CORE_LENGTH[max_edits]
    short_cores_df = cores_df.filter(is_short)
    has_long_cores = True
    while has_long_cores:
        narrowed_df = _narrow_cores(cores_df.filter(~is_short), max_edits)
        shared_contexts = UniqueLookup.store(
            find_duplicate_keys(narrowed_df, "context"), "context"
        )
        observation = Observation()
        matched_df = shared_contexts.matching(narrowed_df)
        cores_df = materialize(
            matched_df.observe(observation, count_if(~is_short).alias("long"))
        )
        short_cores_df = short_cores_df.unionByName(cores_df.filter(is_short))
        has_long_cores = observation.get["long"] > 0
    return short_cores_df


def _narrow_cores(cores_df: DataFrame, max_edits: int) -> DataFrame:
    """For each block deletion, move the remaining blocks from the core into the context hash."""
    deletions = [
        [*block_ids, *length_deltas]
        for block_ids, length_deltas in _enumerate_block_deletions(
            NUM_BLOCKS, max_edits
        )
    ]
    deletion, size = col("deletion"), col("size")
    block_ids = [deletion[index] for index in range(max_edits)]
    length_deltas = [deletion[max_edits + index] for index in range(max_edits)]
    context_parts, core_parts, core_size = _split_blocks(
        col("core"), size, NUM_BLOCKS, block_ids, length_deltas
    )
    all_deletions = from_json(lit(str(deletions)), "array<array<int>>")
    return (
        cores_df.withColumn("excess", length("core") - size)
        .withColumn("deletion", explode(all_deletions))
        .filter(sum(length_deltas) == col("excess"))
        .select(
            "id",
            xxhash64("context", *block_ids, *context_parts).alias("context"),
            concat(*core_parts).alias("core"),
            core_size.alias("size"),
        )
    )


def _generate_deletion_variants(cores_df: DataFrame, max_edits: int) -> DataFrame:
    """Emit a ``key`` per variant, deleting up to one character at each of ``max_edits`` offsets."""
    core, offset = col("core"), col("at")
    for _ in range(max_edits):
        cores_df = (
            cores_df.withColumn("at", explode(sequence(lit(0), length(core))))
            .withColumn("gone", explode(array(lit(0), lit(1))))
            .filter(offset + col("gone") <= length(core))
            .select(
                "id",
                xxhash64("context", F.left(core, offset)).alias("context"),
                substr(core, offset + col("gone") + 1).alias("core"),
            )
        )
    return cores_df.select("id", xxhash64("context", "core").alias("key"))


def _enumerate_block_deletions(
    num_blocks: int, max_edits: int
) -> list[tuple[tuple[int, ...], tuple[int, ...]]]:
    """List the possible sets of edited blocks and their length deltas in the longer string."""
    if max_edits not in MAX_CORE_LENGTH:
        raise ValueError(
            "the edit bound must be 1 or 2; beyond that there are too many variants"
        )
    valid_deltas = [
        length_deltas
        for length_deltas in product(range(-max_edits, max_edits + 1), repeat=max_edits)
        if sum(length_deltas) >= 0 and sum(map(abs, length_deltas)) <= max_edits
    ]
    return list(product(combinations(range(num_blocks), max_edits), valid_deltas))


def _split_blocks(
    text: Column,
    size: Column,
    num_blocks: int,
    block_ids: list[Column],
    length_deltas: list[Column],
) -> tuple[list[Column], list[Column], Column]:
    """Return the text around the given blocks, the blocks, and their total size before deltas."""

    def get_block_start(block_id: Column) -> Column:
        return floor(size.cast("bigint") * block_id / num_blocks).cast("int")

    context_parts, core_parts = [], []
    position = shift = core_size = lit(0)
    for block_id, delta in zip(block_ids, length_deltas):
        start = get_block_start(block_id) + shift
        width = get_block_start(block_id + 1) - get_block_start(block_id)
        context_parts.append(substr(text, position + 1, start - position))
        core_parts.append(substr(text, start + 1, width + delta))
        position = start + width + delta
        shift = shift + delta
        core_size = core_size + width
    return [*context_parts, substr(text, position + 1)], core_parts, core_size
