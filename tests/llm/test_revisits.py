"""Test WARC parsing and revisit resolution. All captures are synthetic."""

import gzip
import random
from datetime import UTC, datetime, timedelta
from urllib.parse import quote

import pytest
from pyspark.sql.functions import col

from starmart.llm.revisits import resolve_revisits
from starmart.llm.urls import canonical_url
from starmart.llm.warc import parse_records, read_records
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_same_rows, table

CAPTURES_SCHEMA = """
    record_id string, type string, url string, date timestamp, profile string, is_truncated boolean,
    status int, headers array<struct<name: string, value: string>>, payload binary
"""
PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
URL = "http://example.com/"
TAG = ("ETag", '"1"')
DATE = ("Last-Modified", "Mon, 05 Jan 2026 00:00:00 GMT")


def timestamp_at(second):
    return (
        None
        if second is None
        else datetime(2026, 1, 1, tzinfo=UTC) + timedelta(seconds=second)
    )


def response(id_, second, headers=(TAG,), url=URL, status=200, is_truncated=None):
    return (
        id_,
        "response",
        url,
        timestamp_at(second),
        None,
        is_truncated,
        status,
        headers,
        id_.encode(),
    )


def revisit(id_, second, headers=(TAG,), url=URL, profile=PROFILE):
    return (
        id_,
        "revisit",
        url,
        timestamp_at(second),
        profile,
        False,
        304,
        headers,
        b"",
    )


def resolve_captures(spark, *captures):
    return resolve_revisits(
        with_conflicting_columns(table(spark, CAPTURES_SCHEMA, captures))
    )


def make_warc_record(record_type, day, block, *extra_headers):
    header_lines = [
        f"WARC-Type: {record_type}",
        f"warc-date: 2026-01-0{day}T00:00:00Z",
        *extra_headers,
    ]
    header_lines += [f"WARC-Target-URI: <{URL}é>", f"Content-Length: {len(block)}"]
    return (
        "\r\n".join(["WARC/1.1", *header_lines, "", ""]).encode() + block + b"\r\n\r\n"
    )


def test_canonicalizes_urls(spark):
    cases = [
        (" HTTP://Example.COM:80 ", "http://example.com/"),
        ("https://example.com.:443/a/./b/../C#top", "https://example.com/a/C"),
        ("https://User@example.com:80/a/b/..", "https://User@example.com:80/a/"),
        (
            "http://example.com/../%c3%a9x?b=%2f&utm_id=x&&a",
            "http://example.com/%C3%A9x?a&b=%2F",
        ),
        ("http://www.example.com/.hidden/?gclid=1", "http://www.example.com/.hidden/"),
        ("/relative", None),
        ("", None),
        (None, None),
    ]
    urls = table(spark, "url string, canonical string", cases)
    assert_same_rows(urls.select("url", canonical_url("url")), cases)


def test_percent_decodes_only_unreserved_characters(spark):
    cases = [
        (f"{URL}a%{code:02x}", f"{URL}a{quote(bytes([code]), '')}")
        for code in range(256)
    ]
    cases += [(f"{URL}a/%2e%2E/b?%75tm_x=1&q=%7e", f"{URL}b?q=~"), (f"{URL}5%off",) * 2]
    urls = table(spark, "url string, canonical string", cases)
    assert_same_rows(urls.select("url", canonical_url("url")), cases)


def test_resolves_to_latest_strictly_earlier_complete_response(spark):
    result = resolve_captures(
        spark,
        response("old", 1),
        response("tied a", 2),
        response("tied b", 2),
        response("tied b", 2),
        response("cut", 3, is_truncated=True),
        response("error", 4, status=503),
        response("elsewhere", 4, url=f"{URL}other"),
        response("same instant", 5),
        response("undated", None),
        response("nowhere", 1, url=None),
        *2 * [revisit("plain", 5, url="HTTP://EXAMPLE.com#x")],
        revisit("too early", 1),
        revisit("undated", None),
        revisit(None, 9, url=None),
        revisit("by digest", 9, profile="identical-payload-digest"),
        (None,) * 9,
    )
    assert_same_rows(
        result.select("record_id", "response_id", "outcome", "payload"),
        2 * [("plain", "tied b", "resolved", b"tied b")]
        + [(id_, None, "no_response", None) for id_ in ("too early", "undated", None)],
    )


def test_http_validators_determine_outcome(spark):
    cases = {
        "weak tag": ([("etag", 'W/"1"')], "resolved"),
        "date only": ([DATE], "resolved"),
        "tag before date": ([("ETag", '"2"'), DATE], "validator_mismatch"),
        "other date": ([("Last-Modified", "never")], "validator_mismatch"),
        "neither": ([("Server", "x"), (None, None)], "no_validator"),
        "no headers": (None, "no_validator"),
    }
    revisits = [revisit(name, 2, headers) for name, (headers, _) in cases.items()]

    result = resolve_captures(spark, response("page", 1, [TAG, DATE]), *revisits)

    assert_same_rows(
        result.select("record_id", "outcome", col("payload").isNotNull()),
        [
            (name, outcome, outcome == "resolved")
            for name, (_, outcome) in cases.items()
        ],
    )


def test_only_permitted_headers_are_merged(spark):
    preserved = [
        ("Content-Length", "4"),
        ("Content-Type", "text/html"),
        ("X-Hop", "old"),
    ]
    replaced = [TAG, ("Set-Cookie", "a=1"), ("set-cookie", "b=1")]
    ignored = [
        ("content-length", "0"),
        ("Connection", "close, X-Hop"),
        ("X-Hop", "new"),
    ]
    updates = [TAG, ("SET-COOKIE", "a=2"), ("Expires", "soon"), ("Expires", "later")]

    result = resolve_captures(
        spark,
        response("page", 1, replaced + preserved),
        revisit("r", 2, ignored + updates),
    )

    assert result.first().headers == preserved + updates


def test_skewed_url_spanning_many_ranges_matches_brute_force(spark, at_scale):
    rng = random.Random(6)

    def generate_captures(make_capture, count):
        paths = rng.choices(["hot"] * 80 + [*map(str, range(40))], k=count)
        return [
            make_capture(f"{n:05}", rng.randrange(900), url=URL + p)
            for n, p in enumerate(paths)
        ]

    responses = generate_captures(response, 12)
    revisits = generate_captures(revisit, 6000)

    def find_latest_response_id(url, date):
        earlier = [(r[3], r[0]) for r in responses if r[2] == url and r[3] < date]
        return max(earlier)[1] if earlier else None

    assert_same_rows(
        resolve_captures(spark, *responses, *revisits).select(
            "record_id", "response_id"
        ),
        [
            (id_, find_latest_response_id(url, date))
            for id_, _, url, date, *_ in revisits
        ],
    )


@pytest.mark.parametrize("compress", [bytes, gzip.compress])
def test_warc_file_with_binary_payload_resolves_end_to_end(spark, tmp_path, compress):
    payload = b"\xff\xfe\r\n\r\nWARC/1.1\r\n\x00" * 200_000
    records = [
        make_warc_record("warcinfo", 1, b"software: none"),
        make_warc_record(
            "response",
            2,
            b'HTTP/1.1 200 OK\r\nETag: "1"\r\nVary: a,\r\n\tb\r\n\r\n' + payload,
        ),
        make_warc_record(
            "revisit",
            3,
            b'HTTP/1.1 304 \r\netag:"1"\r\n\r\n',
            f"WARC-Profile: {PROFILE}",
        ),
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(map(compress, records)))

    [result] = resolve_revisits(
        parse_records(read_records(spark, str(tmp_path)))
    ).collect()

    assert (result.url, result.payload) == (f"{URL}é", payload)
    assert result.headers == [("Vary", "a, b"), ("etag", '"1"')]


def test_corrupt_file_yields_earlier_records_and_null_marker_row(spark, tmp_path):
    valid_record = make_warc_record("response", 1, b"HTTP/1.1 200 OK\r\n\r\nbody")
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-10])
    (tmp_path / "junk.warc").write_bytes(b"not an archive")

    captures = parse_records(read_records(spark, str(tmp_path)))

    assert_same_rows(
        captures["type", "payload"], [("response", b"body"), *2 * [(None, None)]]
    )


def test_handles_empty_input(spark):
    assert resolve_captures(spark).collect() == []
