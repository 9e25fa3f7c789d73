"""Query interface to the star schema, backed by stored tables or derived on demand."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, lit, sequence, trunc

from starmart.concurrency import run_concurrently
from starmart.operators.checks import find_duplicate_values
from starmart.operators.joins import Lookup, enrich, left_join_lookups
from starmart.plans import gold
from starmart.plans.silver import LayerReader
from starmart.sources import feeds
from starmart.storage.scratch import materialize

# An aggregate function that supports re-aggregation (sum, min or max), and its input fact column.
AggregateSpec = tuple[Callable[[str], Column], str]

_COPIES = "_copies"


class Star(ABC):
    """The sales fact table and its two dimensions.

    ``customers`` and ``products`` expose the dimension rows for queries that need no surrogate key.
    """

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame
    customers: DataFrame
    products: DataFrame

    def lines(self, *columns: str) -> DataFrame:
        """Return the requested fact and dimension columns at the fact table's grain."""
        sales, lookups = self._tables(columns)
        return left_join_lookups(sales, lookups).select(*columns)

    def stored_lines(self, *columns: str) -> DataFrame:
        """Return ``lines`` for fact columns only, in a form that can be reread without joins."""
        return self.lines(*columns)

    def totals(
        self, *attributes: str, period: str | None = None, **measures: AggregateSpec
    ) -> DataFrame:
        """Aggregate the fact table by one dimension's attributes. Unmatched rows group under null.

        With a ``period`` such as ``"year"``, also group by ``order_date`` truncated to that period
        and exclude rows with no order date.

        The fact table is pre-aggregated by the dimension key, which keeps the join small and
        avoids skew.
        """
        date_columns = ["order_date"] if period else []
        lines, lookups = self._tables(
            {*attributes, *date_columns, *(column for _, column in measures.values())}
        )
        if period:
            dated_lines = lines.filter(col("order_date").isNotNull())
            lines = dated_lines.withColumn("order_date", trunc("order_date", period))
        grain = {*attributes, *date_columns, *(key for _, key in lookups)}
        subtotals = lines.groupBy(
            *(name for name in lines.columns if name in grain)
        ).agg(
            *(
                aggregate(column).alias(name)
                for name, (aggregate, column) in measures.items()
            )
        )
        return (
            left_join_lookups(subtotals, lookups, find_hot_keys=lambda df, key: {})
            .groupBy(*attributes, *date_columns)
            .agg(
                *(
                    aggregate(name).alias(name)
                    for name, (aggregate, _) in measures.items()
                )
            )
        )

    @abstractmethod
    def _tables(self, columns: Collection[str]) -> tuple[DataFrame, list[Lookup]]:
        """Return the sales rows and the lookups to join to produce fact rows with ``columns``."""


class StoredStar(Star):
    """A star schema backed by three prebuilt tables, joined on their surrogate keys."""

    def __init__(
        self, dim_customers: DataFrame, dim_products: DataFrame, fact_sales: DataFrame
    ):
        self.dim_customers = self.customers = dim_customers
        self.dim_products = self.products = dim_products
        self.fact_sales = fact_sales.select(*gold.FACT_COLUMNS)

    def _tables(self, columns: Collection[str]) -> tuple[DataFrame, list[Lookup]]:
        dimensions = {
            "product_key": self.dim_products,
            "customer_key": self.dim_customers,
        }
        lookups = [
            (gold.select_existing_columns(dimension, key, *columns), key)
            for key, dimension in dimensions.items()
            if any(name != key and name in columns for name in dimension.columns)
        ]
        return (
            gold.select_existing_columns(
                self.fact_sales, *columns, *(key for _, key in lookups)
            ),
            lookups,
        )


class DerivedStar(Star):
    """A star schema derived lazily from silver tables, for ad hoc analysis.

    The full fact table is not materialized, and a dimension is only sorted and assigned surrogate
    keys if they are used. Assigning keys materializes the dimension, so it is not recomputed.
    """

    def __init__(self, spark: SparkSession, silver: LayerReader) -> None:
        self._spark = spark
        self._silver = silver

    @cached_property
    def customers(self) -> DataFrame:
        sources = (feeds.CUSTOMERS, feeds.DEMOGRAPHICS, feeds.LOCATIONS)
        return gold.build_customer_rows(*map(self._silver, sources))

    @cached_property
    def products(self) -> DataFrame:
        return gold.build_product_rows(
            self._silver(feeds.PRODUCTS), self._silver(feeds.CATEGORIES)
        )

    @cached_property
    def dim_customers(self) -> DataFrame:
        self.customers = gold.dim_customers(self.customers)
        return self.customers

    @cached_property
    def dim_products(self) -> DataFrame:
        self.products = gold.dim_products(self.products)
        return self.products

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self.lines(*gold.FACT_COLUMNS)

    def stored_lines(self, *columns: str) -> DataFrame:
        return materialize(self.lines(*columns))

    def _tables(self, columns: Collection[str]) -> tuple[DataFrame, list[Lookup]]:
        def get_sales() -> DataFrame:
            lines = gold.build_sales_lines(self._silver(feeds.SALES))
            return gold.select_existing_columns(lines, *gold.SURROGATE_KEYS, *columns)

        def get_product_lookup() -> Lookup:
            if "product_key" in columns:
                return _build_lookup(self.dim_products, "product_number", columns)
            return _materialize_lookup(self.products, "product_number", columns)

        def get_customer_lookup() -> Lookup:
            if "customer_key" in columns:
                return _build_lookup(self.dim_customers, "customer_id", columns)
            return _materialize_lookup(self.customers, "customer_id", columns)

        lines, *lookups = run_concurrently(
            self._spark, [get_sales, get_product_lookup, get_customer_lookup]
        )
        for lookup_df, key in lookups:
            if _COPIES in lookup_df.columns:
                copy_index = explode_outer(sequence(lit(1), _COPIES))
                lines = (
                    enrich(lines, lookup_df, key)
                    .withColumn(_COPIES, copy_index)
                    .drop(_COPIES)
                )
        return lines, [(df, key) for df, key in lookups if _COPIES not in df.columns]


def _build_lookup(
    dimension: DataFrame, join_key: str, columns: Collection[str]
) -> Lookup:
    return gold.select_existing_columns(dimension, join_key, *columns), join_key


def _materialize_lookup(
    dimension: DataFrame, join_key: str, columns: Collection[str]
) -> Lookup:
    """Materialize a dimension's required columns so its actual size drives the join strategy.

    Duplicate keys fan out sales rows even when no dimension attributes are requested. In that
    case, only the duplicate keys and their row counts are materialized.
    """
    lookup_df = gold.select_existing_columns(dimension, join_key, *columns)
    if lookup_df.columns == [join_key]:
        lookup_df = find_duplicate_values(lookup_df, join_key, _COPIES)
    return materialize(lookup_df), join_key
