"""Market basket analysis: find subcategories that are frequently ordered together."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_set, size, sort_array

from starmart.functions.text import hyphens_to_underscores
from starmart.operators.joins import enrich
from starmart.operators.versions import filter_current_versions
from starmart.session import create_small_dataframe
from starmart.storage.scratch import materialize

RESULT_SCHEMA = "item_set string, set_size int, basket_count bigint, support double"


def find_frequent_itemsets(
    sales_df: DataFrame,
    products_df: DataFrame,
    min_support: Fraction = Fraction(1, 1000),
    min_baskets: int = 10,
) -> DataFrame:
    """Find category itemsets of any size that meet both ``min_support`` and ``min_baskets``.

    An order's basket holds the distinct category IDs of its current products, so its size is
    bounded by the number of categories, however many lines the order has. FP-growth mines the
    baskets without enumerating their subsets.
    """
    categories_df = (
        filter_current_versions(products_df, "prd_end_dt")
        .select("prd_key", "cat_id")
        .distinct()
    )
    lines_df = sales_df.select(
        "sls_ord_num", hyphens_to_underscores("sls_prd_key").alias("prd_key")
    )
    baskets_df = materialize(
        enrich(lines_df, materialize(categories_df), "prd_key")
        .dropna()
        .groupBy("sls_ord_num")
        .agg(collect_set("cat_id").alias("items"))
        .select("items")
    )
    num_baskets = baskets_df.count()
    threshold = max(min_baskets, math.ceil(num_baskets * min_support), 1)
    if num_baskets < threshold:
        return create_small_dataframe(sales_df.sparkSession, [], RESULT_SCHEMA)

    # Subtract 0.5 from the threshold so floating-point error cannot shift the cutoff.
    model = FPGrowth(minSupport=(threshold - 0.5) / num_baskets).fit(baskets_df)
    return model.freqItemsets.select(
        array_join(sort_array("items"), ",").alias("item_set"),
        size("items").alias("set_size"),
        col("freq").alias("basket_count"),
        (col("freq") / num_baskets).alias("support"),
    )
