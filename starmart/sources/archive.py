"""Line archives: the feeds' CSV files stored in a single table with one row per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, col, floor, md5

from starmart.functions.text import map_code_to_label
from starmart.sources.feeds import FEEDS, Feed

ARCHIVE_SCHEMA = "file_name string, line_no bigint, feed string, line_text string"
LINES_PER_CHUNK = 1_000_000

_NAMES_TABLE = "file_names.parquet"


def archived_lines(archive: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's archived lines, excluding headers, as input for ``parse_lines``."""
    is_data_line = (col("feed") == feed.table) & (col("line_no") != 1)
    return archive.filter(is_data_line).select("file_name", "line_text")


def unpack(
    archive: DataFrame,
    target_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> None:
    """Restore archived files as CSV in a new directory so they can be reloaded.

    Each file is written in parallel chunks, each with the feed's column names as its header.
    The chunks go in a directory named after a hash of the file name, which may be arbitrary text.
    """
    lines_df = archive.filter(
        col("feed").isin([feed.table for feed in feeds])
    ).withColumns(
        {"file_id": md5("file_name"), "piece": floor(col("line_no") / lines_per_piece)}
    )
    partition_cols = ["feed", "file_id", "piece"]
    header_text = map_code_to_label(
        col("feed"), {feed.table: ",".join(feed.columns) for feed in feeds}
    )
    headers_df = (
        lines_df.select(*partition_cols).distinct().withColumn("line_text", header_text)
    )
    (
        lines_df.filter(col("line_no") != 1)
        .unionByName(headers_df, allowMissingColumns=True)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, asc_nulls_first("line_no"))
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .text(target_dir)
    )
    lines_df.select("file_id", "file_name").distinct().write.parquet(
        f"{target_dir}/{_NAMES_TABLE}"
    )


def read_unpacked_file_names(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read the ``file_id`` to ``file_name`` lookup table from a directory written by ``unpack``."""
    reader = spark.read.schema("file_id string, file_name string")
    return reader.parquet(f"{target_dir}/{_NAMES_TABLE}")
