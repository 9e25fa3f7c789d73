"""Read extracts: directories containing one Parquet table, ``<name>.parquet``, per feed."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.sources.archive import ARCHIVE_SCHEMA
from starmart.sources.feeds import CUSTOMERS, PRODUCTS, SALES, Feed
from starmart.storage.files import HadoopFileSystem

ARCHIVE_TABLE = "feed_lines"
DELTA_TABLES = {
    CUSTOMERS: "crm_cust_delta",
    PRODUCTS: "crm_prd_delta",
    SALES: "crm_sales_delta",
}


@dataclass(frozen=True)
class Extract:
    """Reads an extract's tables with their declared schemas. A table is a file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def read(self, feed: Feed) -> DataFrame:
        """Read a feed with its declared schema, without cleansing."""
        return self.spark.read.schema(feed.ddl).parquet(self.path(feed.table))

    def stream(self, feed: Feed, options: Mapping[str, str] | None = None) -> DataFrame:
        """Stream a feed. ``options`` such as ``maxBytesPerTrigger`` control micro-batch size."""
        reader = self.spark.readStream.schema(feed.ddl).options(**(options or {}))
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(self.path("{" + feed.table + "}"))

    def deliveries(self, feed: Feed) -> DataFrame:
        """Read the CRM deltas sent after the extract: the feed's columns, then ``delivered_on``."""
        reader = self.spark.read.schema(f"{feed.ddl}, delivered_on date")
        return reader.parquet(self.path(DELTA_TABLES[feed]))

    def deliveries_by_day(self) -> dict[date, dict[Feed, DataFrame]]:
        """Group deltas by delivery date (oldest first) and feed, omitting feeds with no rows."""
        fs = HadoopFileSystem(self.spark)
        deltas_by_day = {}
        for feed, table_name in DELTA_TABLES.items():
            if fs.exists(self.path(table_name)):
                df = self.deliveries(feed)
                for [day] in df.select("delivered_on").distinct().collect():
                    deltas_by_day.setdefault(day, {})[feed] = df.filter(
                        col("delivered_on") == day
                    )
        return dict(sorted(deltas_by_day.items()))

    def archive(self) -> DataFrame:
        """Read the archived CSV files, one row per line."""
        return self.spark.read.schema(ARCHIVE_SCHEMA).parquet(self.path(ARCHIVE_TABLE))
