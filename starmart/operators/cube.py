"""Cube aggregation with exact distinct counts, without shuffling each row once per grouping set."""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    struct,
    when,
)

from starmart.functions.arithmetic import sum_or_zero
from starmart.operators.numbering import add_row_numbers
from starmart.operators.sizes import broadcast_if_small
from starmart.storage.scratch import materialize


def exact_cube(
    df: DataFrame,
    dimensions: Mapping[str, str],
    sums: Mapping[str, Column],
    distinct: Mapping[str, str],
) -> DataFrame:
    """Aggregate by every subset of the dimensions, evaluating the input only once.

    ``dimensions`` maps each grouping column to a flag that is true where it is rolled up.
    ``sums`` maps output names to expressions to sum, and ``distinct`` maps output names to columns
    whose distinct values are counted.

    With three dimensions and two distinct counts, ``DataFrame.cube`` expands every row 24 times
    before its shuffle. Here, sums are rolled up from the finest-grained cells and each subtotal
    gets an ID. Each distinct value then collects its cells' subtotal IDs into one row and counts
    once toward each. Partial aggregation reduces a hot value to one row per task before that shuffle.
    """
    columns = dict.fromkeys([*dimensions, *distinct.values()])
    aliases = {name: f"_term_{position}" for position, name in enumerate(sums)}
    base_df = materialize(
        df.select(*columns, *(sums[name].alias(aliases[name]) for name in sums))
    )
    keyed_df = base_df.withColumn("_cell", struct(*dimensions))

    cells_df = base_df.groupBy(*dimensions).agg(
        struct(*dimensions).alias("_cell"),
        *(F.sum(aliases[name]).alias(name) for name in sums),
    )
    subtotal_key = explode(_expand_grouping_sets(dimensions)).alias("_subtotal")
    expanded_df = materialize(cells_df.select("_cell", subtotal_key, *sums))
    subtotal_ids_df = add_row_numbers(
        expanded_df.select("_subtotal").distinct(), ["_subtotal"], "_number"
    )
    indexed_df = expanded_df.join(subtotal_ids_df, "_subtotal")
    id_list = collect_list(col("_number").cast("int")).alias("_numbers")
    cell_lookup_df = broadcast_if_small(
        materialize(indexed_df.groupBy("_cell").agg(id_list))
    )

    def count_distinct(name: str, column: str) -> DataFrame:
        return (
            keyed_df.filter(col(column).isNotNull())
            .join(cell_lookup_df, "_cell")
            .groupBy(column)
            .agg(array_distinct(flatten(collect_set("_numbers"))).alias("_numbers"))
            .select(explode("_numbers").alias("_number"))
            .groupBy("_number")
            .agg(count("*").alias(name))
        )

    measures_df = indexed_df.select("_number", *sums)
    for name, column in distinct.items():
        measures_df = measures_df.unionByName(
            count_distinct(name, column), allowMissingColumns=True
        )
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    return (
        measures_df.groupBy("_number")
        .agg(*sum_exprs, *(sum_or_zero(name).alias(name) for name in distinct))
        .join(subtotal_ids_df, "_number")
        .select(
            *(f"_subtotal.{n}" for n in (*dimensions, *dimensions.values())),
            *sums,
            *distinct,
        )
    )


def _expand_grouping_sets(dimensions: Mapping[str, str]) -> Column:
    """Return an array with one struct of dimension values and rollup flags per grouping set."""

    def build_subtotal_key(rollup_mask: tuple[bool, ...]) -> Column:
        fields = []
        for (column, flag), is_total in zip(
            dimensions.items(), rollup_mask, strict=True
        ):
            fields.append(when(lit(not is_total), col(column)).alias(column))
            fields.append(lit(is_total).alias(flag))
        return struct(*fields)

    return array(
        *map(build_subtotal_key, product([False, True], repeat=len(dimensions)))
    )
