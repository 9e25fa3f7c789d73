"""End-to-end pipeline tests. The injected documents and their credential are synthetic."""

import re
import shutil

import pytest

import corpus_pipeline
from starmart.storage.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def run_stages_separately(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, data_dir))
    return results


def test_each_stage_handles_its_injected_defect(spark, medium_dir, corpus, tmp_path):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").filter("quality = 1")
    words = " ".join(
        corpus[row.doc_id] for row in labels.orderBy("doc_id").take(60)
    ).split()
    article = " ".join(words[::2])
    note = " ".join(words[1:400:2])
    injected = {
        9000: article,
        9001: "BUY!! NOW!! " * 200,
        9002: f"{article[:-1]}\n{' '.join(words[401:800:2])}",
        9003: f"{article} and two words",
        9004: f'{note} token = "0123456789abcdef0123456789abcdef" {words[0]}.',
    }
    docs = docs.union(make_documents_with_ids(spark, injected.items()))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    shutil.copy(f"{medium_dir}/labels.parquet", tmp_path)

    *stage_outputs, batches = run_stages_separately(spark, docs, medium_dir).values()

    filtered, line_deduped, doc_deduped, redacted = (
        dict(collect_rows(df["doc_id", "text"])) for df in stage_outputs
    )
    assert all(df.dtypes == docs.dtypes for df in stage_outputs)
    assert all(df.filter("n_chars != length(text)").isEmpty() for df in stage_outputs)
    assert injected.keys() - filtered.keys() == {9001} and len(filtered) > 800
    assert (
        line_deduped.keys() == filtered.keys()
        and line_deduped[9002] == injected[9002].split("\n")[1]
    )
    assert injected.keys() & doc_deduped.keys() == {9000, 9002, 9004}
    assert redacted == {
        id_: re.sub("[0-9a-f]{32,}", "[SECRET]", t) for id_, t in doc_deduped.items()
    }
    assert {row.doc_id for row in batches.collect()} == redacted.keys()
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), batches)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, small_dir, name, stage):
    base_docs = make_documents_with_ids(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "no id")]
    )
    docs = with_conflicting_columns(
        base_docs.union(base_docs.replace({"en": None, "web": None}))
    )

    result = stage(spark, docs, small_dir)

    assert result.toArrow().num_rows > 0
    assert name == "packing" or result.dtypes == docs.dtypes


def test_empty_corpus_produces_no_batches(spark, small_dir):
    assert (
        run_stages_separately(spark, make_documents(spark, []), small_dir)[
            "packing"
        ].collect()
        == []
    )
