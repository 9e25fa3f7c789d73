"""Read WARC web archives (ISO 28500) into a DataFrame of HTTP captures."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    instr,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
)

from starmart.llm.batches import MEGABYTE

BATCH_BYTES = 8 * MEGABYTE
HEADER_TERMINATOR = "\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a raw ``record`` column. Each file is read by one task.

    A corrupt file yields the records before the corruption, followed by one null record.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(_extract_file_records, "path string, record binary")


def parse_records(raw_df: DataFrame, column: str = "record") -> DataFrame:
    """Parse each raw record into one capture row. Missing or malformed fields are null.

    Returns ``record_id``, ``type``, ``url``, ``date``, ``profile`` and ``is_truncated`` from the
    WARC header, and ``status``, ``headers`` and ``payload`` from the enclosed HTTP response.
    """
    record = col("record")
    warc_header = col("head")
    block = col("block")
    http_header = col("http_head")

    def extract_field(name: str) -> Column:
        value = regexp_extract(warc_header, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)
        return nullif(trim(value), lit(""))

    content_length = coalesce(extract_field("Content-Length").try_cast("int"), lit(0))
    status = regexp_extract(http_header, r"\AHTTP/\S+ (\d{3})", 1).try_cast("int")
    return (
        raw_df.select(col(column).cast("binary").alias("record"))
        .withColumn("head", _extract_header_block(record))
        .withColumn("block", substr(record, _body_offset(warc_header), content_length))
        .withColumn("http_head", _extract_header_block(block))
        .select(
            extract_field("WARC-Record-ID").alias("record_id"),
            lower(extract_field("WARC-Type")).alias("type"),
            btrim(extract_field("WARC-Target-URI"), lit("<>")).alias("url"),
            extract_field("WARC-Date").try_cast("timestamp").alias("date"),
            extract_field("WARC-Profile").alias("profile"),
            extract_field("WARC-Truncated").isNotNull().alias("is_truncated"),
            status.alias("status"),
            when(status.isNotNull(), _parse_headers(http_header)).alias("headers"),
            when(status.isNotNull(), substr(block, _body_offset(http_header))).alias(
                "payload"
            ),
        )
    )


def _extract_header_block(message: Column) -> Column:
    return substring_index(message.cast("string"), HEADER_TERMINATOR, 1)


def _body_offset(header_block: Column) -> Column:
    return octet_length(header_block) + len(HEADER_TERMINATOR) + 1


def _parse_headers(header_block: Column) -> Column:
    """Parse headers into ordered ``name``/``value`` structs, unfolding continuation lines."""
    unfolded = regexp_replace(header_block, r"\r?\n[ \t]+", " ")
    lines = regexp_extract_all(unfolded, lit(r"\n([^:\r\n]+:[^\r\n]*)"), 1)

    def parse_header(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(
            trim(substring_index(line, ":", 1)).alias("name"), value.alias("value")
        )

    return transform(lines, parse_header)


def _extract_file_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for records in _batch_records(_iter_records(content.as_py())):
                columns = [
                    pa.repeat(path, len(records)),
                    pa.array(records, pa.binary()),
                ]
                yield pa.record_batch(columns, ["path", "record"])


def _batch_records(records: Iterator[bytes | None]) -> Iterator[list[bytes | None]]:
    batch, size_bytes = [], 0
    for record in records:
        batch.append(record)
        size_bytes += len(record or b"")
        if size_bytes > BATCH_BYTES:
            yield batch
            batch, size_bytes = [], 0
    yield batch


def _iter_records(content: bytes) -> Iterator[bytes | None]:
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for first_line in filter(bytes.strip, stream):
            yield _read_record(first_line, stream)
    except (EOFError, ValueError, gzip.BadGzipFile, zlib.error):
        yield None


def _read_record(first_line: bytes, stream: BinaryIO) -> bytes:
    lines = [first_line]
    while lines[-1].strip():
        lines.append(stream.readline())
    warc_header = b"".join(lines)
    length_match = _CONTENT_LENGTH.search(warc_header)
    if not warc_header.startswith(b"WARC/") or not length_match:
        raise ValueError("not a WARC record")
    block = stream.read(int(length_match[1]))
    if len(block) < int(length_match[1]):
        raise EOFError
    return warc_header + block
