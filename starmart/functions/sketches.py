"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    when,
    xxhash64,
)

# 2^14 registers take 16 KB and have a standard error of 0.8%.
LOG_REGISTERS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate: build a HyperLogLog sketch of the non-null values in a column of any type."""
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), LOG_REGISTERS
    )


def distinct_estimate(sketch: Column | str) -> Column:
    """Estimate the distinct count from a sketch."""
    return hll_sketch_estimate(sketch)
