"""Read the feeds' CSV files and validate each line against its feed's schema.

The format is strict: one header line, positional fields split on every comma, no quoting, and
empty fields as null. Spark's CSV reader is more permissive and skips lines made up of control
characters, so files are read as text and parsed with column expressions.
"""

from collections.abc import Iterator, Mapping
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    get,
    size,
    split,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from starmart.operators.sizes import broadcast_if_small
from starmart.sources.archive import read_unpacked_file_names
from starmart.sources.feeds import Feed
from starmart.storage.files import HadoopFileSystem

REJECT_COLUMNS = ("feed", "file_name", "line_text", "reason")

# Regex that a non-empty field of each data type must match.
_INTEGER = "[+-]?[0-9]+"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FIELD_FORMATS = {
    "string": "[^,]+",
    "int": _INTEGER,
    "bigint": _INTEGER,
    "date": _DATE,
    "timestamp_ntz": _DATE + "(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?",
}


def read_lines(
    spark: SparkSession, source_dir: str, feed: Feed, line_end: str = "\n"
) -> DataFrame:
    """Read a feed's lines as ``file_name`` and ``line_text``, skipping headers and blank lines.

    ``source_dir`` is searched recursively for the feed's files, e.g. ``cust_info*.csv``. It may
    also be a directory written by ``archive.unpack``. The first line of a file is always treated
    as the header, regardless of content. A line is blank if it is empty or contains only spaces.
    """
    return _lines(spark.read, spark, source_dir, feed, line_end)


def stream_lines(
    spark: SparkSession,
    source_dir: str,
    feed: Feed,
    line_end: str = "\n",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Streaming version of ``read_lines``.

    Use ``options`` such as ``maxBytesPerTrigger`` to control the micro-batch size.
    """
    reader = spark.readStream.options(**(options or {}))
    return _lines(reader, spark, source_dir, feed, line_end)


def _lines(
    reader: DataFrameReader | DataStreamReader,
    spark: SparkSession,
    source_dir: str,
    feed: Feed,
    line_end: str,
) -> DataFrame:
    reader = reader.option("lineSep", line_end)
    chunks_dir = f"{source_dir}/feed={feed.table}"
    if HadoopFileSystem(spark).exists(chunks_dir):
        df = (
            reader.schema("line_text string, file_id string")
            .text(chunks_dir)
            .filter(~_is_header())
        )
        df = df.join(
            broadcast_if_small(read_unpacked_file_names(spark, source_dir)), "file_id"
        )
    else:
        reader = reader.options(
            recursiveFileLookup=True, pathGlobFilter=f"{feed.file_stem}*.csv"
        )
        df = reader.schema("line_text string").text(source_dir).filter(~_is_header())
        df = df.withColumn("file_name", col("_metadata.file_path"))
    return df.filter(trim("line_text") != "").select("file_name", "line_text")


def _is_header() -> Column:
    """Return a column that is true for the first line a task reads from a file's first split.

    Uses a UDF because no built-in expression can access the previous row without a shuffle.
    Only one integer per line is sent to Python.
    """

    def is_first_line(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = 0
        for batch in batches:
            file_hashes = np.concatenate([[previous_hash], batch.to_numpy()])
            yield pa.array(
                (file_hashes[1:] != file_hashes[:-1]) & (file_hashes[1:] != 0)
            )
            previous_hash = file_hashes[-1]

    is_first_split = col("_metadata.file_block_start") == 0
    file_hash = when(is_first_split, xxhash64("_metadata.file_path")).otherwise(0)
    # Mark the UDF nondeterministic so that no other filter is pushed down ahead of it.
    return arrow_udf(is_first_line, "boolean").asNondeterministic()(file_hash)


def parse_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse each non-blank line into a row of the feed's typed columns plus ``REJECT_COLUMNS``.

    ``reason`` is null for valid lines. For rejected lines it is ``field_count`` or ``bad_value``,
    and the other reject columns identify the source line.
    """
    line = col("line_text")
    split_df = lines_df.filter(trim(line) != "").withColumn("_fields", split(line, ","))

    line_pattern = ",".join(
        f"(?:{_FIELD_FORMATS[dtype]})?" for dtype in feed.columns.values()
    )
    typed_cols = []
    checks = [line.rlike(rf"\A{line_pattern}\z")]
    for position, (name, dtype) in enumerate(feed.columns.items()):
        raw_value = get("_fields", position)
        typed_value = when(raw_value != "", raw_value).try_cast(dtype)
        typed_cols.append(typed_value.alias(name))
        if dtype != "string":
            checks.append((raw_value == "") | typed_value.isNotNull())
    reason = when(size("_fields") != len(feed.columns), "field_count").when(
        ~reduce(and_, checks), "bad_value"
    )

    validated_df = split_df.select(
        *typed_cols, "file_name", line, reason.alias("reason")
    )
    is_rejected = col("reason").isNotNull()
    return validated_df.select(
        *feed.columns,
        when(is_rejected, feed.table).alias("feed"),
        when(is_rejected, col("file_name")).alias("file_name"),
        when(is_rejected, line).alias("line_text"),
        "reason",
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines rejected by ``parse_lines``, with their source file and reject reason."""
    # Use explode: a filter would be pushed below the parsing and re-split each line per field.
    reason_array = when(col("reason").isNotNull(), array("reason"))
    return parsed.select(*REJECT_COLUMNS).withColumn("reason", explode(reason_array))
