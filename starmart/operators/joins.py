"""Skew-resistant joins that handle hot keys on either side.

A side that passes the size check is broadcast, which avoids skew entirely. A larger one is shuffled
with its hot keys salted; detecting them costs an extra scan of the join key column.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from math import prod
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from starmart.concurrency import run_concurrently
from starmart.operators.sizes import (
    get_broadcast_limit,
    fits_broadcast,
    fits_hash_join,
    prevent_broadcast,
    total_size_expr,
)
from starmart.operators.skew import SALT, HotKeys, hot_keys, with_salt
from starmart.storage.scratch import materialize

# A lookup table and its join key, which has the same name on both sides of the join.
Lookup = tuple[DataFrame, str]
HotKeyFinder = Callable[[DataFrame, str], HotKeys]


@dataclass(frozen=True)
class UniqueLookup:
    """A lookup table with a unique, non-null ``key``. It is broadcast if ``is_small`` is set.

    Joining it triggers no extra jobs to measure its size or detect its hot keys. This matters for
    long join chains, because the driver retains the plan and metrics of every job.
    """

    table: DataFrame
    key: str
    is_small: bool

    @classmethod
    def store(cls, table: DataFrame, key: str) -> "UniqueLookup":
        """Materialize a table, measuring its size during the write."""
        observation = Observation()
        materialized = materialize(
            table.observe(observation, total_size_expr(table).alias("size"))
        )
        return cls(
            materialized, key, observation.get["size"] <= get_broadcast_limit(table)
        )

    def enrich(self, rows: DataFrame) -> DataFrame:
        """Left join the lookup table to ``rows``, whose join keys may be skewed or null."""
        if self.is_small:
            joined = rows.join(broadcast(self.table), self.key, "left")
        else:
            hot_left = hot_keys(rows, self.key)
            joined = _salted_left_join(
                rows, self.table, self.key, hot_left, {}, hashed=False
            )
        return joined.select(
            *rows.columns, *(c for c in self.table.columns if c != self.key)
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key exists in the lookup table (left semi join)."""
        keys_df = self.table.select(col(self.key).alias("_listed"))
        if self.is_small:
            return rows.join(
                broadcast(keys_df), _matches_listed_key(self.key), "left_semi"
            )
        return _salted_filter(rows, self.key, keys_df, "left_semi")


def enrich(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join ``lookup`` to ``rows`` on ``key``. See ``left_join_lookups``."""
    return left_join_lookups(rows, [(lookup, key)])


def left_join_lookups(
    rows: DataFrame,
    lookups: Iterable[Lookup],
    find_hot_keys: HotKeyFinder = hot_keys,
    replaced_by: Mapping[str, str] | None = None,
    prefer_hash: bool = False,
) -> DataFrame:
    """Left join multiple lookup tables to ``rows``, each on its own join key.

    Unmatched rows are kept and null keys never match. A duplicate lookup key fans out its rows,
    which may make it a hot key in a later join. Pass ``find_hot_keys`` if there is a cheaper way
    to detect the hot keys of ``rows``.

    ``replaced_by`` maps a join key to a column of its lookup. Where the join populates that column,
    the key is set to null so later shuffles do not carry both. For materialized ``rows``,
    ``prefer_hash`` avoids the sort with a shuffled hash join if the lookup fits in task memory.
    """
    spark = rows.sparkSession
    valid_lookups = [
        (lookup.filter(col(key).isNotNull()), key) for lookup, key in lookups
    ]
    can_broadcast = run_concurrently(
        spark, [partial(fits_broadcast, table) for table, _ in valid_lookups]
    )
    get_left_hot_keys = cache(partial(find_hot_keys, rows))
    get_lookup_hot_keys = cache(hot_keys)

    joined = rows
    for i, (lookup, key) in enumerate(valid_lookups):
        if can_broadcast[i]:
            joined = joined.join(broadcast(lookup), key, "left")
        else:
            same_key_lookups = [
                table for table, join_key in valid_lookups[: i + 1] if join_key == key
            ]
            hot_key_jobs = [
                partial(get_lookup_hot_keys, table, key) for table in same_key_lookups
            ]
            *hot_upstream, hot_right = run_concurrently(
                spark, [partial(get_left_hot_keys, key), *hot_key_jobs]
            )
            hot_left = _multiply_salt_factors(hot_upstream)
            use_hash_join = prefer_hash and fits_hash_join(lookup, rows)
            joined = _salted_left_join(
                joined, lookup, key, hot_left, hot_right, use_hash_join
            )
        if replaced_by and key in replaced_by:
            joined = joined.withColumn(key, when(isnull(replaced_by[key]), col(key)))
    return joined.select(
        *rows.columns, *(c for c in joined.columns if c not in rows.columns)
    )


def semi_join_keys(rows: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in the single-column ``keys_df``, using null-safe equality."""
    return _filter_by_keys(rows, key, keys_df, "left_semi")


def anti_join_keys(rows: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``keys_df``; the complement of ``semi_join_keys``."""
    return _filter_by_keys(rows, key, keys_df, "left_anti")


def find_orphans(fact: DataFrame, dimensions: Sequence[Lookup]) -> DataFrame:
    """Return fact rows unmatched in at least one dimension, joined to the dimensions they match.

    The first scan extracts the distinct foreign keys, and only those are checked against the
    dimensions. A second selects the orphans, so a valid fact table is never fully shuffled.
    """
    keys = [key for _, key in dimensions]

    def build_key_struct(key: str) -> Column:
        null_fields = {
            name: lit(None).cast(fact.schema[name].dataType) for name in keys
        }
        return struct(
            *(
                value.alias(name)
                for name, value in (null_fields | {key: col(key)}).items()
            )
        )

    fact_keys = fact.select(
        explode(array(*map(build_key_struct, keys))).alias("key")
    ).distinct()
    dimension_keys = [
        dimension.select(build_key_struct(key).alias("key"))
        for dimension, key in dimensions
    ]
    orphan_keys = materialize(
        fact_keys.join(reduce(DataFrame.union, dimension_keys), "key", "left_anti")
    )
    flag_lookups = [
        (orphan_keys.select(f"key.{key}", lit(True).alias(f"{key}_dangles")), key)
        for key in keys
    ]
    orphan_conditions = [col(key).isNull() | col(f"{key}_dangles") for key in keys]
    unmatched = (
        left_join_lookups(fact, flag_lookups)
        .filter(reduce(or_, orphan_conditions))
        .select(*fact.columns)
    )
    return left_join_lookups(materialize(unmatched), dimensions)


def _multiply_salt_factors(factors: Sequence[HotKeys]) -> HotKeys:
    return {
        key: prod(factor.get(key, 1) for factor in factors)
        for counts in factors
        for key in counts
    }


def _salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_left: HotKeys,
    hot_right: HotKeys,
    hashed: bool,
) -> DataFrame:
    """Left join, salting each hot key's larger side and replicating the other to every bucket."""

    def apply_join_hint(df: DataFrame) -> DataFrame:
        # Exact duplicates under a hot lookup key share a bucket and may not fit in a hash table.
        return (
            df.hint("shuffle_hash")
            if hashed and not hot_right
            else prevent_broadcast(df)
        )

    if not hot_left and not hot_right:
        return left.join(apply_join_hint(right), key, "left")

    right_heavy_keys = {
        value for value, count in hot_right.items() if count > hot_left.get(value, 0)
    }
    left_heavy_keys = hot_left.keys() - right_heavy_keys
    left = with_salt(left, key, sliced=left_heavy_keys, copied=right_heavy_keys)
    right = with_salt(right, key, sliced=right_heavy_keys, copied=left_heavy_keys)
    joined = left.join(
        apply_join_hint(right.withColumnRenamed("_is_copy", "_match")),
        [key, SALT],
        "left",
    )
    # A right-side hot key always has matches, so an unmatched replica just hit an empty bucket.
    should_keep = col("_match").isNotNull() | ~col("_is_copy")
    return joined.filter(should_keep).drop(SALT, "_is_copy", "_match")


def _matches_listed_key(key: str) -> Column:
    return col(key).eqNullSafe(col("_listed"))


def _filter_by_keys(
    rows: DataFrame, key: str, keys_df: DataFrame, how: str
) -> DataFrame:
    # Duplicates are harmless in a broadcast, so only shuffle to deduplicate if the keys do not fit.
    for candidate_df in (keys_df.toDF("_listed"), keys_df.toDF("_listed").distinct()):
        if fits_broadcast(candidate_df):
            return rows.join(broadcast(candidate_df), _matches_listed_key(key), how)
    return _salted_filter(rows, key, candidate_df, how)


def _salted_filter(
    rows: DataFrame, key: str, keys_df: DataFrame, how: str
) -> DataFrame:
    keys_df = prevent_broadcast(keys_df)
    join_condition = _matches_listed_key(key)
    if hot_key_counts := hot_keys(rows, key):
        rows = with_salt(rows, key, sliced=hot_key_counts, copied=[])
        keys_df = with_salt(keys_df, "_listed", sliced=[], copied=hot_key_counts)
        keys_df = keys_df.select("_listed", col(SALT).alias("_slice"))
        join_condition &= col(SALT) == col("_slice")
    return rows.join(keys_df, join_condition, how).drop(SALT, "_is_copy")
