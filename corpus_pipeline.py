"""Corpus pipeline: filter, deduplicate, redact and pack raw documents into training batches.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and
``labels`` Parquet tables. Every stage except the last preserves the document columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.line_dedup import deduplicate_lines
from starmart.llm.packing import plan_batches
from starmart.llm.popcount_grid import GridConfig
from starmart.llm.queries import QUALITY_THRESHOLD, train_classifier, add_token_counts
from starmart.llm.secret_scan import SecretScanner
from starmart.llm.simhash import remove_near_duplicates
from starmart.storage.scratch import materialize_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as empty text."""
    return train_classifier(docs, sf_dir).keep_good(docs, QUALITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line. Rows are kept even if left empty."""
    return deduplicate_lines(docs, max_edits=1, count_as=None)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. Documents with no words form one group."""
    return remove_near_duplicates(
        docs, shingle_words=3, grid=GridConfig(max_distance=3)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets found by a pattern or the tagger with a placeholder. No rows are dropped."""
    return SecretScanner.for_corpus(docs).redact(docs)


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each token sequence a bucket and a batch. Documents with no tokens get neither."""
    return plan_batches(add_token_counts(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
