"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path of n edges
converges in about log n steps, and no step increases the edge count.
"""

from itertools import cycle

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from starmart.operators.joins import UniqueLookup
from starmart.operators.sizes import get_broadcast_limit, total_size_expr
from starmart.storage.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node ID in its connected component.

    ``links`` is an edge list with two integer columns. Root nodes have no output row of their own.
    """
    src, dst = links.columns
    oriented_df = links.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    links, metrics = _checkpoint_edges(oriented_df.filter(col("node") != col("root")))

    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        # Each step's lookup has one edge per node, so the edge list's size is an upper bound.
        is_small = metrics["size"] <= get_broadcast_limit(links)
        links, new_metrics = _checkpoint_edges(next(steps)(links, is_small))
        unchanged_steps = unchanged_steps + 1 if new_metrics == metrics else 0
        metrics = new_metrics
    return links


def _checkpoint_edges(links: DataFrame) -> tuple[DataFrame, dict]:
    """Materialize the deduplicated edges and return them with their size and endpoint sum.

    A step only merges edges or lowers their endpoint IDs, so equal metrics imply equal edges.
    """
    observation = Observation()
    endpoint_sum = col("node").cast("decimal(20,0)") + col("root")
    metrics = total_size_expr(links).alias("size"), F.sum(endpoint_sum).alias("ends")
    return materialize(links.distinct().observe(observation, *metrics)), observation.get


def _large_star(links: DataFrame, is_small: bool) -> DataFrame:
    """Replace each edge's root with that root's minimum neighbor, if it has a smaller one."""
    min_roots_df = links.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined_df = UniqueLookup(min_roots_df, "root", is_small).enrich(links)
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(links: DataFrame, is_small: bool) -> DataFrame:
    """Keep only each node's minimum root, and connect its other roots to that root."""
    min_roots_df = links.groupBy("node").agg(F.min("root").alias("lowest"))
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = UniqueLookup(min_roots_df, "node", is_small).enrich(links)
    return joined_df.select(new_node.alias("node"), col("lowest").alias("root"))
