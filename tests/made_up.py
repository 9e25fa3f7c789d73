"""Synthetic test extracts with deliberately corrupted values and malformed CSV lines.

Values come from small pools, so nulls, ties, duplicates and hot keys occur in every combination.
"""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.sources.extract import ARCHIVE_TABLE, DELTA_TABLES
from starmart.sources.feeds import FEEDS, Feed

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
COLUMNS = {
    **{feed.table: feed.columns for feed in FEEDS},
    **{
        name: {**feed.columns, "delivered_on": "date"}
        for feed, name in DELTA_TABLES.items()
    },
    ARCHIVE_TABLE: dict(
        file_name="string", line_no="bigint", feed="string", line_text="string"
    ),
}
DELIVERY_DAYS = [date(2026, 1, 8), date(2026, 1, 15), date(2026, 1, 22)]

EDGE_CASE_NAMES = [
    "Ana",
    " Bo ",
    "\tCy",
    "Di ",
    "",
    "  ",
    '"Ed',
    "Ａ",
    "\U0001f6b2",
    "ana",
    None,
]
CATEGORY_IDS = ["AA-BB", "AA-CC", "DD-EE", "FF-GG", "ZZ-ZZ"]
EDGE_CASE_INT_DATES = [
    0,
    -20230101,
    5489,
    202301011,
    20230230,
    20231301,
    10000101,
    99991231,
    None,
]


def write_table(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    schema = pa.schema(
        [(col, ARROW_TYPES[dtype]) for col, dtype in COLUMNS[table_name].items()]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_extract(
    out_dir: Path, tables: Mapping[str, Sequence[tuple]], num_files: int = 3
) -> str:
    """Write each table as a directory of Parquet files; omitted tables are written empty."""
    for table_name in COLUMNS:
        for part in range(num_files):
            rows = tables.get(table_name, [])[part::num_files]
            write_table(
                out_dir / f"{table_name}.parquet" / f"{part}.parquet", table_name, rows
            )
    return str(out_dir)


def csv_line(row: tuple) -> str:
    return ",".join(
        "" if value is None else str(value).removesuffix(" 00:00:00") for value in row
    )


def write_csv_feeds(out_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write the six CSV feeds in the source layout: one directory per system, one file per feed."""
    for feed in FEEDS:
        path = out_dir / feed.table.partition("_")[0] / f"{feed.file_stem}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        lines = [",".join(feed.columns), *map(csv_line, tables[feed.table])]
        path.write_bytes("\n".join(lines).encode())
    return str(out_dir)


def generate_edge_case_tables(
    seed: int, sales_lines: int = 2500
) -> dict[str, list[tuple]]:
    """Generate a full extract with sales skewed toward one customer, one product and one order."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_corrupt(value, *edge_cases):
        return choice(edge_cases) if rng.random() < 0.15 else value

    def skew_key(hot_key, default):
        return hot_key if rng.random() < 0.35 else default

    def customer(ids: int = 60) -> tuple:
        cust_id = rng.randrange(ids)
        return (
            maybe_corrupt(cust_id, None, -1, 2**40),
            maybe_corrupt(
                f"K{cust_id}", f"K{cust_id + 1}", f" k{cust_id + 2}", "", " ", None
            ),
            choice(EDGE_CASE_NAMES),
            choice(EDGE_CASE_NAMES),
            choice(["S", "M", " s", "Married", None]),
            choice(["F", "m ", "Female", "F\t", None]),
            choice([date(2024, 5, 1), date(2025, 1, 1), date(1500, 1, 1), None]),
        )

    def product(ids: int = 80) -> tuple:
        number = rng.randrange(30)
        category = maybe_corrupt(CATEGORY_IDS[number % 5], *CATEGORY_IDS)
        start_ts = datetime(
            choice([2020, 2022, 2024]), choice([1, 3]), 1, choice([0, 0, 9])
        )
        return (
            maybe_corrupt(rng.randrange(ids), None),
            maybe_corrupt(
                f"{category}-P-{number}", "AB", "", f"{category}-P-{number} ", None
            ),
            maybe_corrupt(f"Item {number // 2}", *EDGE_CASE_NAMES),
            choice([None, -5, 0, 99, 100, 500, 501, 1000, 1001]),
            choice(["M", "r ", " S", "T", "X", None]),
            maybe_corrupt(start_ts, None),
            choice([None, datetime(2019, 1, 1)]),
        )

    def sale() -> tuple:
        day = date(2022, 11, 20) + timedelta(
            days=choice([0, 12, 29, 30, 42, 400, 800, 1136, 1200])
        )
        dates = [
            day,
            day + timedelta(choice([-1, 0, 3, 20])),
            day + timedelta(choice([-2, 14, 14])),
        ]
        quantity = rng.randint(1, 4)
        price = choice([7, 25, 900])
        return (
            skew_key("BULK", maybe_corrupt(f"O{rng.randrange(400)}", "", "o1", None)),
            skew_key(
                "P-1",
                maybe_corrupt(f"P-{rng.randrange(90)}", "P_2", "p-3", " P-4", "", None),
            ),
            skew_key(7, maybe_corrupt(rng.randrange(80), -1, None)),
            *(
                maybe_corrupt(int(f"{value:%Y%m%d}"), *EDGE_CASE_INT_DATES)
                for value in dates
            ),
            maybe_corrupt(quantity * price, 0, -7, 10, 2**31 - 1, None),
            maybe_corrupt(quantity, 0, -1, -3, 1_600_000_000, None),
            maybe_corrupt(price, 0, -price, None),
        )

    def demographic() -> tuple:
        prefix = choice(["NAS", "NAS", "nas", "", "NASNAS", " NAS"])
        boundaries = [
            date(1923, 12, 31),
            date(1924, 1, 1),
            date(1925, 1, 1),
            date(2026, 1, 1),
        ]
        dob = maybe_corrupt(
            date(choice([1976, 1977, 1987, 1997, 2006, 2007]), 6, 1), *boundaries
        )
        return (
            maybe_corrupt(f"{prefix}K{rng.randrange(80)}", None, "NAS"),
            maybe_corrupt(dob, date(2026, 1, 2), date(9999, 12, 31), None),
            choice(["F", "female ", " MALE", "m", "Male\r", "", None]),
        )

    def location() -> tuple:
        countries = [
            "DE",
            "us ",
            " Usa",
            "France",
            "FRANCE ",
            "DE\r",
            "  ",
            "n/a",
            "日本",
            None,
        ]
        return (maybe_corrupt(f"K-{rng.randrange(80)}", None, "-"), choice(countries))

    def make_with_duplicates(row_factory, num_rows: int) -> list[tuple]:
        rows = [row_factory() for _ in range(num_rows)]
        return rows + rng.sample(rows, num_rows // 10)

    def make_feeds(num_sales: int) -> dict[str, list[tuple]]:
        categories = [
            ("AA_BB", "Apparel", "Cap", "No"),
            ("AA_CC", "Apparel ", None, "yes"),
            ("DD_EE", "Drive", " Belt", "Yes\r"),
            ("DD_EE", "Drive", " Belt", "Yes\r"),
            ("FF_GG", None, "Fork", None),
            (None, "Lost", "Lost", "No "),
        ]
        specs = [
            (customer, 110),
            (product, 90),
            (sale, num_sales),
            (demographic, 80),
            (location, 70),
        ]
        tables = [
            *(make_with_duplicates(factory, count) for factory, count in specs),
            categories,
        ]
        return {feed.table: rows for feed, rows in zip(FEEDS, tables, strict=True)}

    def make_archive_rows(feed: Feed, rows: list[tuple]) -> list[tuple]:
        records = []
        for part in range(2):
            lines = [csv_line(row) for row in rows[part::2]]
            malformed = [
                f"{lines[0]},more",
                lines[1].replace(",", ";"),
                lines[2].replace("2", "2x"),
            ]
            if feed.table == "crm_sales_details":
                malformed += [
                    "O,P,1.5,,,,,,",
                    "O,P,,2147483648,,,,,",
                    "O,P, 1,,,,,,",
                    "O,P,,,,,,,1\r",
                ]
            header = "" if part else ",".join(feed.columns).upper()
            file_lines = [header, *lines, *malformed, "\t", "\r", "  ", ""]
            file_name = f"{feed.file_stem} ü%{part}{'売上' * 20}.csv"
            records += [
                (file_name, i, feed.table, line) for i, line in enumerate(file_lines, 1)
            ]
        return records

    archived_feeds = make_feeds(300)
    return {
        **make_feeds(sales_lines),
        "crm_cust_delta": make_with_duplicates(
            lambda: (*customer(ids=80), choice(DELIVERY_DAYS)), 70
        ),
        "crm_prd_delta": make_with_duplicates(
            lambda: (*product(ids=100), choice(DELIVERY_DAYS)), 40
        ),
        "crm_sales_delta": make_with_duplicates(
            lambda: (*sale(), choice(DELIVERY_DAYS)), 150
        ),
        ARCHIVE_TABLE: [
            *(
                row
                for feed in FEEDS
                for row in make_archive_rows(feed, archived_feeds[feed.table])
            ),
            ("notes.csv", 2, "no_such_feed", "ignored"),
        ],
    }
