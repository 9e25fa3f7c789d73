"""Small test corpora. All texts are synthetic."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LONG_TEXT = " ".join(f"w{i * i % 7919}" for i in range(60_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \x0b\x0c\r\n",
    "one",
    "Two words",
    "  padded   and    spaced  ",
    "same same same same same same",
    "line\nline\n\nline\r\n \n \nlast\n",
    "no break em　 wide\u0085 next\x1c sep",
    "ÉCOLE école İstanbul straße ǅ",
    "日本語のテキスト 한국어 텍스트 हिन्दी पाठ",
    "emoji \U0001f6b2\U0001f6b2 é \x00 nul �",
    "it's they'll I'M 12345 3.14 #$%&*|<>",
    "a<|endoftext|> b <|endoftext|><s> </s> <unk> <0x41> ▁marked ▁ x",
    LONG_TEXT,
]
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row document lines numbers words fingerprint n_tokens _salt a.b".split()
)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    doc_rows = [
        (id_, text, "en", "web", None if text is None else len(text))
        for id_, text in rows
    ]
    return table(spark, DOCUMENTS_SCHEMA, doc_rows)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: create_map(lit("k"), lit(name)) for name in CONFLICTING_COLUMNS}
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def uses_python_workers(df: DataFrame) -> bool:
    return bool(
        re.search("Python|Arrow|Pandas", df._jdf.queryExecution().simpleString())
    )
