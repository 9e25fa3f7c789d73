"""Predefined ``(spark, data_dir)`` queries over a directory with a ``documents`` Parquet table.

The classifier also reads ``labels``. Vocabulary files are loaded from ``tokenizer_dir``, which
defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from starmart.llm import piece_codec, quality_rules
from starmart.llm.line_dedup import deduplicate_lines
from starmart.llm.packing import plan_batches
from starmart.llm.piece_model import PieceModel
from starmart.llm.quality_classifier import QualityClassifier
from starmart.llm.secret_scan import PATTERNS, TAGGED, SecretScanner
from starmart.llm.simhash import find_near_duplicate_groups
from starmart.llm.text import sanitize_text
from starmart.llm.token_counts import Vocabulary, token_count

PIECE_MODEL_FILE = "piece_bpe_32k.model"
VOCABULARY_FILE = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.7
TOKEN_LIMIT = 512


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, verifying parity and an exact round trip."""
    model = PieceModel.load(_get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    encoded = piece_codec.encode_verified("text", model).alias("encoded")
    df = (
        _read_documents(spark, data_dir)
        .select("doc_id", encoded)
        .select("doc_id", "encoded.*")
    )
    return df.withColumn("n_tokens", size("ids").cast("bigint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    return quality_rules.evaluate_rules(_read_documents(spark, data_dir))


def training_batches(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign a bucket, batch and slot to each BPE token sequence in the documents."""
    return plan_batches(
        add_token_counts(_read_documents(spark, data_dir), tokenizer_dir)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that are within edit distance 1 of an earlier line."""
    return deduplicate_lines(_read_documents(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and group (Hamming distance up to 3)."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = _read_documents(spark, data_dir)
    score = train_classifier(docs, data_dir).score()
    scored_df = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a hash of regex spans."""
    docs = _read_documents(spark, data_dir)
    scanner = SecretScanner.for_corpus(docs)
    findings_df = docs.select(
        "doc_id", scanner.spans(whole_matches=True).alias("found")
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", formatted)

    def count_spans(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")

    return findings_df.select(
        "doc_id",
        *map(count_spans, PATTERNS),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
        count_spans(TAGGED),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's UTF-8 bytes and BPE tokens, and flag documents over 512 tokens."""
    return add_token_counts(_read_documents(spark, data_dir), tokenizer_dir).select(
        "doc_id",
        octet_length(sanitize_text()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def add_token_counts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add an ``n_tokens`` column computed with the byte-level vocabulary."""
    vocabulary = Vocabulary.load(_get_tokenizer_path(VOCABULARY_FILE, tokenizer_dir))
    return docs.withColumn("n_tokens", token_count("text", vocabulary))


def train_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a classifier on 75% of the labels, with text length as the only metadata feature."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet").filter(
        ~_is_held_out()
    )
    train = labels.select("doc_id", col("quality").alias("label"))
    return QualityClassifier.fit(
        docs, train, metadata=[length(sanitize_text()).alias("n_chars")]
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _get_tokenizer_path(filename: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
