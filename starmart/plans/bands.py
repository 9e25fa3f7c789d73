"""Business rules for segmenting and banding customers and products."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when


@dataclass(frozen=True)
class SegmentRule:
    """Segment thresholds: a VIP's orders span at least ``min_months`` and total over ``vip_spend``."""

    min_months: int = 12
    vip_spend: int = 5000

    def segment(self, lifespan: Column, spend: Column) -> Column:
        """Classify a customer into one of ``SEGMENTS``. A null lifespan or spend maps to "New"."""
        is_established = lifespan >= self.min_months
        return (
            when(is_established & (spend > self.vip_spend), "VIP")
            .when(is_established & spend.isNotNull(), "Regular")
            .otherwise("New")
        )


SEGMENTS = ("New", "Regular", "VIP")
DEFAULT_SEGMENT_RULE = SegmentRule()


@dataclass(frozen=True)
class Bands:
    """Labels for integer ranges, keyed by inclusive upper bound in ascending order."""

    up_to: dict[int, str]
    above: str
    missing: str

    def label(self, column: str) -> Column:
        """Return the label of the band that contains the column's value."""
        value = col(column)
        label_expr = when(value.isNull(), self.missing)
        for upper_bound, label in self.up_to.items():
            label_expr = label_expr.when(value <= upper_bound, label)
        return label_expr.otherwise(self.above)


# Reporting bands for customer age, product cost and product revenue.
AGE_GROUPS = Bands(
    {19: "Under 20", 29: "20-29", 39: "30-39", 49: "40-49"},
    above="50 and above",
    missing="50 and above",
)
COST_RANGES = Bands(
    {99: "below 100", 500: "100-500", 1000: "500-1000"},
    above="above 1000",
    missing="above 1000",
)
REVENUE_BANDS = Bands(
    {9_999: "Low-Performers", 50_000: "Mid-Range"},
    above="High-Performers",
    missing="Low-Performers",
)
