"""Test the distributed operators against naive implementations and check their skew handling."""

import random
from datetime import date, datetime
from itertools import accumulate, pairwise
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    grouping,
    java_method,
    lead,
    lit,
    spark_partition_id,
)

from starmart.operators import joins
from starmart.operators.components import connected_components
from starmart.operators.cube import exact_cube
from starmart.operators.joins import (
    UniqueLookup,
    enrich,
    find_orphans,
    semi_join_keys,
    anti_join_keys,
)
from starmart.operators.numbering import add_row_numbers
from starmart.operators.sizes import fits_broadcast, measure_size
from starmart.operators.skew import SALT, SALT_BUCKETS_PER_TASK, hot_keys, with_salt
from starmart.operators.versions import keep_latest, with_validity_ranges, join_as_of
from starmart.plans.gold import build_customer_rows
from starmart.storage.scratch import materialize
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_rows,
    nulls_first,
    collect_rows,
    settings,
    table,
)

ELIMINATE_SORTS = "org.apache.spark.sql.catalyst.optimizer.EliminateSorts"


@pytest.fixture(autouse=True)
def at_scale(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


def make_keyed_df(spark, num_rows, key_expr, value_col):
    return spark.range(0, num_rows, 1, 8).selectExpr(
        f"{key_expr} AS k", f"id AS {value_col}"
    )


def get_partition_sizes(df):
    return [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]


def max_partition_share(df):
    sizes = get_partition_sizes(df)
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("unique_by", [None, "v"])
def test_hot_keys_detects_frequent_keys_including_null(spark, unique_by):
    df = make_keyed_df(
        spark, 30_000, "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END", "v"
    )
    assert set(hot_keys(df, "k", unique_by)) == {7, None}


def test_all_hot_keys_are_detected_and_salted_with_many_shuffle_partitions(spark):
    df = make_keyed_df(spark, 6_000_000, "id % 1500", "v")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "4000",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with settings(spark, shuffle_conf):
        skewed_keys = hot_keys(df, "k")
        salted = with_salt(df.filter("v < 30000"), "k", sliced=skewed_keys, copied=[])

    assert set(skewed_keys) == set(range(1500))
    assert salted.groupBy("k", SALT).count().agg(F.max("count")).first()[0] <= 3


def test_lookup_small_on_disk_but_large_in_memory_is_not_broadcast(spark, capsys):
    lookup = materialize(
        make_keyed_df(spark, 20_000, "id", "v").withColumn("v", lit("remark " * 200))
    )
    df = make_keyed_df(spark, 10**6, "id", "a")

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        df.join(lookup, "k", "left").explain()
        assert "Broadcast" in capsys.readouterr().out
        enrich(df, lookup, "k").explain()
        assert "Broadcast" not in capsys.readouterr().out


def test_fits_broadcast_accepts_only_tables_under_threshold(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert fits_broadcast(spark.range(1000))
        assert not fits_broadcast(spark.range(10**15))


def test_fits_broadcast_uses_actual_size_when_estimate_is_inconclusive(spark):
    def make_text_df(length):
        return spark.range(100_000).selectExpr("id", f"lpad(id, {length}, '0') AS text")

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert fits_broadcast(make_text_df(10))
        assert not fits_broadcast(make_text_df(1000))
    assert not fits_broadcast(make_text_df(10))


def test_measure_size_counts_bytes_of_strings_and_nested_values(spark):
    df = table(
        spark, "n int, s string, a array<int>", [(1, "é", [10]), (None, None, None)]
    )

    assert measure_size(df) == 2 * 32 + len("é".encode()) + len("[10]")
    assert measure_size(df.limit(0)) == 0


@pytest.mark.parametrize(
    "left_key, right_key",
    [
        ("if(id % 3 = 0, 7, id)", "id div 2"),
        ("if(id % 3 = 0, NULL, id)", "if(id % 3 = 0, NULL, id)"),
        ("id", "if(id % 3 < 2, 7, id)"),
    ],
    ids=["hot on the left", "hot null", "hot on the right"],
)
def test_enrich_matches_left_join_and_reduces_skew(spark, left_key, right_key):
    left = make_keyed_df(spark, 30_000, left_key, "a")
    right = make_keyed_df(spark, 30_000, right_key, "b")
    unsalted = left.join(right, "k", "left")
    salted = enrich(left, right, "k")

    assert_same_rows(salted, unsalted)
    assert max_partition_share(salted) < 0.3 < max_partition_share(unsalted)


def test_salted_join_is_correct_when_lost_shuffle_output_is_recomputed_in_different_order(
    spark,
):
    unseeded_random = java_method(lit("java.lang.Math"), lit("random"))
    left = make_keyed_df(spark, 30_000, "if(id % 3 = 0, 7, id)", "a")
    reordered = (
        left.withColumn("r", unseeded_random).sortWithinPartitions("r").drop("r")
    )
    right = make_keyed_df(spark, 30_000, "id", "b")
    sc = spark.sparkContext

    with settings(spark, {"spark.sql.optimizer.excludedRules": ELIMINATE_SORTS}):
        joined = enrich(reordered, right, "k").rdd
    partition_ids = list(range(joined.getNumPartitions()))
    before_loss = sc.runJob(joined, list, partition_ids[::2])
    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    after_loss = sc.runJob(joined, list, partition_ids[1::2])

    assert_same_rows(before_loss + after_loss, left.join(right, "k", "left"))


def test_enrich_handles_hot_key_on_both_sides(spark):
    left = make_keyed_df(spark, 1500, "if(id < 1400, 7, id)", "a")
    right = spark.range(0, 1500, 1, 1).selectExpr("7L AS k", "1 AS b")
    assert list(hot_keys(left, "k")) == list(hot_keys(right, "k")) == [7]

    totals = enrich(left, right, "k").agg(count("*"), count("b"))
    assert_same_rows(totals, [(1400 * 1500 + 100, 1400 * 1500)])


@pytest.mark.parametrize("left_rows, right_rows", [(30_000, 2000), (2000, 30_000)])
def test_enrich_replicates_smaller_side_when_key_is_hot_on_both_sides(
    spark, monkeypatch, left_rows, right_rows
):
    salted_sides = []

    def with_salt_spy(*args, **kwargs):
        salted_sides.append(with_salt(*args, **kwargs))
        return salted_sides[-1]

    monkeypatch.setattr(joins, "with_salt", with_salt_spy)
    enrich(
        make_keyed_df(spark, left_rows, "7", "a"),
        make_keyed_df(spark, right_rows, "7", "b"),
        "k",
    )

    assert sorted(side.count() for side in salted_sides) == [
        30_000,
        8 * SALT_BUCKETS_PER_TASK * 2000,
    ]


def test_demographics_fan_out_does_not_skew_locations_join(spark):
    ids = spark.range(0, 30_000, 1, 8)
    blank_cols = [
        "cst_firstname",
        "cst_lastname",
        "cst_marital_status",
        "cst_gndr",
        "cst_create_date",
    ]
    customers = ids.selectExpr(
        "id AS cst_id", "hex(id) AS cst_key", *(f"'' AS {c}" for c in blank_cols)
    )
    demographics = ids.selectExpr(
        "hex(if(id % 3 = 0, 7, id)) AS cid", "id AS bdate", "'' AS gen"
    )
    locations = ids.selectExpr("hex(id) AS cid", "'' AS cntry")

    sizes = get_partition_sizes(build_customer_rows(customers, demographics, locations))

    assert sum(sizes) == 40_000
    assert max(sizes) < 2 * median(sizes)


@pytest.mark.parametrize("listed", [[], [1, 1, 9], [None, 2]])
def test_semi_and_anti_joins_are_complementary_and_null_safe(spark, listed):
    rows = [(1, "a"), (1, "a"), (2, "b"), (None, "c")]
    source = table(spark, "k int, v string", rows)
    keys = table(spark, "x int", zip(listed))

    assert_same_rows(
        semi_join_keys(source, "k", keys), [row for row in rows if row[0] in listed]
    )
    assert_same_rows(
        anti_join_keys(source, "k", keys), [r for r in rows if r[0] not in listed]
    )


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_semi_and_anti_joins_avoid_skew_for_matched_and_unmatched_hot_keys(spark, hot):
    df = make_keyed_df(spark, 30_000, f"if(id % 3 = 0, {hot}, id + 10)", "v")
    is_excluded = col("v") % 3 == 1
    excluded_keys, included_keys = (
        df.filter(cond).select("k") for cond in (is_excluded, ~is_excluded)
    )

    for filtered in (
        semi_join_keys(df, "k", included_keys),
        anti_join_keys(df, "k", excluded_keys),
    ):
        assert_same_rows(filtered, df.filter(~is_excluded))
        assert max_partition_share(filtered) < 0.3


def test_find_orphans_detects_null_or_unmatched_foreign_keys_for_either_dimension(
    spark,
):
    fact = table(spark, "c int, p int", [(1, 1), (1, 9), (1, 9), (None, 1), (9, None)])
    customers = table(spark, "c int, name string", [(1, "Ana")])
    products = table(spark, "p int, title string", [(1, "Cap")])

    assert_same_rows(
        find_orphans(fact, [(customers, "c"), (products, "p")]),
        [
            (1, 9, "Ana", None),
            (1, 9, "Ana", None),
            (None, 1, None, "Cap"),
            (9, None, None, None),
        ],
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_are_consecutive_and_ordered_regardless_of_partitioning(
    spark, partitions
):
    rng = random.Random(5)
    rows = [
        (rng.choice([None, "", "a", "B", "é"]), rng.randint(-5, 50))
        for _ in range(3000)
    ]
    source = table(spark, "s string, n int", rows).repartition(partitions)

    numbered = add_row_numbers(
        source, ["s", "n"], "position", running_totals={"so_far": "n"}
    )

    ordered = sorted(rows, key=nulls_first)
    totals = accumulate(n for _, n in ordered)
    assert_same_rows(
        numbered, [(i + 1, *ordered[i], total) for i, total in enumerate(totals)]
    )


def test_add_row_numbers_distributes_duplicates_across_partitions(spark):
    numbered = add_row_numbers(
        make_keyed_df(spark, 20_000, "7", "v").drop("v"), ["k"], "position"
    )

    assert len(numbered.inputFiles()) >= 4
    assert_same_rows(numbered, [(position, 7) for position in range(1, 20_001)])


def test_keep_latest_prefers_non_null_dates_and_breaks_ties_by_value(spark):
    rows = [
        (1, 5, "a"),
        (1, 5, "b"),
        (1, None, "z"),
        (1, 4, "z"),
        (2, None, None),
        (None, 9, "x"),
    ]
    latest = keep_latest(
        table(spark, "k int, day int, v string", rows), "k", ["day"], "seen"
    )
    assert_same_rows(latest, [(1, 5, "b", 4), (2, None, None, 1)])


def test_validity_ranges_match_per_key_window_without_skew(spark):
    rng = random.Random(7)
    starts = [
        None,
        *(datetime(2024, 3, day, hour) for day in range(1, 9) for hour in (0, 15)),
    ]
    rows = [
        (rng.choice([None, rng.randrange(500)]), rng.choice(starts), rng.randrange(40))
        for _ in range(6000)
    ]
    versions = table(spark, "k int, start timestamp_ntz, id int", rows)
    next_start = lead(col("start").cast("date"))
    expected_end = date_sub(
        next_start.over(Window.partitionBy("k").orderBy("start", "id")), 1
    )

    result = with_validity_ranges(versions, "k", "start", "end", ["id"])

    assert_same_rows(result, versions.withColumn("end", expected_end))
    assert max_partition_share(result.dropna(subset="end")) < 0.3


def test_join_as_of_uses_latest_change_on_or_before_date(spark):
    first, second, third = (date(2024, 1, day) for day in (1, 2, 3))
    days = [(1, first), (1, second), (1, third), (2, third), (None, third)]
    changes = [
        (1, second, 10),
        (1, None, 99),
        (2, first, 20),
        (2, third, 30),
        (None, first, 99),
    ]

    joined = join_as_of(
        table(spark, "k int, day date", days),
        table(spark, "k int, day date, v int", changes),
        *("k", "day", "v"),
    )

    expected = [None, 10, 10, 30, None]
    assert_same_rows(
        joined, [(*row, value) for row, value in zip(days, expected, strict=True)]
    )


def test_exact_cube_matches_builtin_cube(spark):
    rng = random.Random(9)
    column_values = [[None, 1, 2], [None, 1, 2, 3], [None, *range(40)], [None, 5, -7]]
    rows = [tuple(map(rng.choice, column_values)) for _ in range(300)]
    df = table(spark, "x int, y int, who int, v int", rows)
    distinct_cols = {"people": "who", "values": "v"}

    cube = exact_cube(
        df, {"x": "all_x", "y": "all_y"}, {"total": col("v")}, distinct_cols
    )

    flags = [grouping("x") == 1, grouping("y") == 1]
    counts = map(count_distinct, distinct_cols.values())
    assert_same_rows(cube, df.cube("x", "y").agg(*flags, F.sum("v"), *counts))


@pytest.mark.parametrize("threshold, is_small", [("150", True), ("149", False)])
def test_unique_lookup_respects_broadcast_threshold_and_handles_hot_and_null_keys(
    spark, threshold, is_small
):
    df = make_keyed_df(
        spark, 20_000, "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 200 END", "v"
    )
    lookup_df = make_keyed_df(spark, 100, "id", "w")

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        lookup = UniqueLookup.store(lookup_df, "k")

    assert lookup.is_small == is_small
    assert_same_rows(lookup.enrich(df), df.join(lookup_df, "k", "left"))
    assert_same_rows(lookup.matching(df), df.join(lookup_df, "k", "left_semi"))
    assert max(get_partition_sizes(lookup.enrich(df))) < 6000


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    shuffled_nodes = random.Random(11).sample(range(1000, 1100), 100)
    groups = [list(range(-50, 50)), shuffled_nodes, [500, 501, 502, 500], [900, 900]]
    edges = [edge for group in groups for edge in pairwise(group)]
    groups.append(list(range(2000, 2301)))
    edges += [(2300, leaf) for leaf in groups[-1]]

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        roots = connected_components(table(spark, "a bigint, b bigint", edges))

    assert_same_rows(
        roots, {(n, min(group)) for group in groups for n in group if n != min(group)}
    )
