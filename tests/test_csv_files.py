"""Tests for reading and validating CSV feeds. All malformed lines in this file are synthetic."""

from datetime import date, datetime

import pytest

from starmart.sources.archive import ARCHIVE_SCHEMA, unpack
from starmart.sources.csv_files import (
    parse_lines,
    read_lines,
    rejected_lines,
    stream_lines,
)
from starmart.sources.feeds import DEMOGRAPHICS, LOCATIONS, PRODUCTS
from starmart.streaming.sink import run_available_now
from tests.support import assert_same_rows, collect_rows, settings, table

EDGE_CASE_LINES = [
    '"a,b',
    " a , b ",
    "a,b\r",
    "a\rb,c",
    "#a,b",
    '\\,\\"',
    ",",
    "\0,é",
    "x" * 50_000,
]
EDGE_CASE_LINES += ["\t", "\r", "\x01", " \t "]


def parse_texts(spark, feed, lines):
    lines_df = table(
        spark, "file_name string, line_text string", [("f.csv", line) for line in lines]
    )
    return parse_lines(lines_df, feed)


def test_valid_lines_preserve_text_verbatim(spark):
    lines = ['+7,"K, 26" ,-0,,2024-02-29,2024-02-29 23:59:59', ",,,,,,", "", "   "]
    start = datetime(2024, 2, 29)
    end = datetime(2024, 2, 29, 23, 59, 59)
    assert_same_rows(
        parse_texts(spark, PRODUCTS, lines).select(*PRODUCTS.columns, "reason"),
        [(7, '"K', ' 26" ', 0, None, start, end, None), (None,) * 8],
    )


def test_rejects_values_invalid_for_column_type(spark):
    invalid_ids = ["1.0", " 1", "1 ", "1e3", "٣", "-", str(2**63)]
    invalid_start_dates = [
        "2023-02-29",
        "2023-1-05",
        "0000-01-01",
        "2023-01-05T10:00:00",
        "2023-01-05 24:00:00",
    ]
    lines = [
        *(f"{value},K,N,1,M,," for value in invalid_ids),
        *(f"1,K,N,1,M,{value}," for value in invalid_start_dates),
        f"1,K,N,{2**31},M,,",
        "1,K,N,1,M,,2023-01-05\r",
    ]
    assert_same_rows(
        rejected_lines(parse_texts(spark, PRODUCTS, lines)),
        [("crm_prd_info", "f.csv", line, "bad_value") for line in lines],
    )


def test_field_count_error_takes_precedence_over_bad_value(spark):
    lines = [
        "K,never",
        '"K, old",1980-01-01,F',
        "K;1980-01-01;F",
        "\t",
        "K,9999-12-31,F",
    ]
    assert_same_rows(
        parse_texts(spark, DEMOGRAPHICS, lines).select("reason", "bdate"),
        [("field_count", None)] * 4 + [(None, date(9999, 12, 31))],
    )


@pytest.fixture(params=["batch", "stream"])
def texts_in(request, spark, tmp_path_factory):
    def collect_lines(source_dir, feed=LOCATIONS, line_end="\n"):
        if request.param == "batch":
            return collect_rows(
                read_lines(spark, str(source_dir), feed, line_end).select("line_text")
            )
        rows = []
        lines_df = stream_lines(spark, str(source_dir), feed, line_end).select(
            "line_text"
        )
        writer = lines_df.writeStream.foreachBatch(
            lambda batch_df, _: rows.extend(collect_rows(batch_df))
        )
        run_available_now(
            writer.option(
                "checkpointLocation", str(tmp_path_factory.mktemp("checkpoint"))
            )
        )
        return rows

    return collect_lines


def test_discovers_files_by_name_and_skips_only_headers(texts_in, tmp_path):
    (tmp_path / "erp").mkdir()
    (tmp_path / "erp" / "loc_a101.csv").write_bytes(
        "\n".join(["B,A", *EDGE_CASE_LINES, ""]).encode()
    )
    (tmp_path / "loc_a101_2.csv").write_text("cid,cntry\ncid,cntry\n")
    (tmp_path / "loc_a101_3.csv").write_text("\nK1,DE\n")
    (tmp_path / "loc_a101_4.csv").write_text("")
    (tmp_path / "cust_az12.csv").write_text("cid,bdate,gen\nanother,,feed\n")

    assert_same_rows(texts_in(tmp_path), zip([*EDGE_CASE_LINES, "cid,cntry", "K1,DE"]))
    assert texts_in(tmp_path, PRODUCTS) == []


def test_skips_header_once_when_file_spans_multiple_partitions(
    spark, texts_in, tmp_path
):
    lines = [f"K{i % 700},DE" for i in range(3000)]
    (tmp_path / "loc_a101.csv").write_text("\n".join(lines))
    small_partition_settings = {
        "spark.sql.files.maxPartitionBytes": "5000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }

    with settings(spark, small_partition_settings):
        assert read_lines(spark, str(tmp_path), LOCATIONS).rdd.getNumPartitions() >= 4
        assert_same_rows(texts_in(tmp_path), zip(lines[1:]))


def test_supports_crlf_line_endings(texts_in, tmp_path):
    (tmp_path / "loc_a101.csv").write_bytes(b"cid,cntry\r\nK1,DE\r\n\r\n")
    assert texts_in(tmp_path, line_end="\r\n") == [("K1,DE",)]


def test_archive_round_trips_when_unpacked_in_chunks(spark, tmp_path):
    file_names = ["a b/ü%20=.csv", "売上明細" * 40 + ".csv"]
    archive_rows = [
        (file_name, line_no, LOCATIONS.table, line)
        for file_name, header in zip(file_names, ["CID,CNTRY", ""], strict=True)
        for line_no, line in enumerate([header, *EDGE_CASE_LINES], start=1)
    ]
    output_dir = str(tmp_path / "unpacked")

    unpack(table(spark, ARCHIVE_SCHEMA, archive_rows), output_dir, lines_per_piece=4)

    lines_df = read_lines(spark, output_dir, LOCATIONS)
    assert sum(file.endswith(".txt") for file in lines_df.inputFiles()) == 8
    assert_same_rows(
        lines_df,
        [(file_name, line) for file_name in file_names for line in EDGE_CASE_LINES],
    )
