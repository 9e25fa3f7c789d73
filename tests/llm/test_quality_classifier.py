import zlib
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from starmart.llm import queries
from starmart.llm.factorisation_machine import FactorisationMachine, TrainingConfig
from starmart.llm.quality_classifier import QualityClassifier
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, table

LABELS_SCHEMA = "doc_id bigint, label int"
SHORT_TRAINING = TrainingConfig(steps=40)


def make_random_model_and_rows():
    rng = np.random.default_rng(2)
    rows = [(rng.permutation(9)[:size], rng.normal(size=size)) for size in (1, 4, 9)]
    return FactorisationMachine(0.3, rng.normal(size=(4, 9)) / 2), rows


def test_linear_time_score_matches_pairwise_sum():
    model, rows = make_random_model_and_rows()
    weights = model.parameters[0]
    factors = model.parameters[1:].T

    def log_odds(indices, values):
        pairs = combinations(zip(indices, values), 2)
        interactions = sum(factors[i] @ factors[j] * x * y for (i, x), (j, y) in pairs)
        return model.bias + weights[indices] @ values + interactions

    expected = [1 / (1 + np.exp(-log_odds(*row))) for row in rows]
    assert model.probabilities(rows) == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    (model, rows), labels = make_random_model_and_rows(), np.array([1, 0, 1])

    def loss(parameters):
        probabilities = FactorisationMachine(model.bias, parameters).probabilities(rows)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    deltas = 1e-6 * np.eye(36).reshape(36, 4, 9)
    numerical_grad = [
        (loss(model.parameters + d) - loss(model.parameters - d)) / 2e-6 for d in deltas
    ]
    assert model.gradient(rows, labels).ravel() == pytest.approx(
        numerical_grad, abs=1e-6
    )


def test_learns_xor_interaction():
    cases = list(product([0, 1], [2, 3]))
    rows = [(np.array(case), np.ones(2)) for case in cases]
    labels = np.array([(i + j) % 2 for i, j in cases])

    model = FactorisationMachine.fit(rows, labels, 4, TrainingConfig())

    assert model.probabilities(rows) == pytest.approx(labels, abs=0.05)


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    scored = (
        queries.quality_scores(spark, medium_dir)
        .join(labels, "doc_id", "left")
        .toPandas()
    )
    held_out = scored[scored.held_out]

    assert len(scored) == 1000
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % id_) % 4 == 2 for id_ in scored.doc_id
    ]
    assert (scored.predicted == (scored.score >= 0.7)).all()
    assert held_out[held_out.quality == 1].predicted.mean() > 0.95
    assert held_out[held_out.quality == 0].predicted.mean() < 0.15


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, small_dir, tmp_path
):
    docs, labels = (
        spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels")
    )
    flipped = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    docs.drop("lang", "source").write.parquet(f"{tmp_path}/documents.parquet")

    assert_same_rows(
        *(queries.quality_scores(spark, d) for d in (str(tmp_path), small_dir))
    )


def test_handles_edge_case_texts_and_labels_and_duplicate_rows(spark):
    base_docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS))
    docs = base_docs.union(base_docs)
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(4, 1), (4, 1), (5, None), (7, 1), (7, 0), (99, 1), (None, 0)],
    )

    classifier = QualityClassifier.fit(docs, labels, ["lang"], training=SHORT_TRAINING)

    scores = dict(collect_rows(docs.select("doc_id", classifier.score())))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[0] == scores[1]
    assert scores[7] < 0.3 < 0.7 < scores[4]
    passing_ids = [id_ for id_, score in scores.items() if score >= 0.7]
    assert_same_rows(
        classifier.keep_good(docs, 0.7), docs.where(col("doc_id").isin(passing_ids))
    )


def test_learns_metadata_features_and_respects_max_examples(spark):
    docs = make_documents(spark, ["same"] * 40).withColumn(
        "flag", expr("nullif(doc_id % 2, 1)")
    )
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS label")

    def fit_predict(max_examples):
        classifier = QualityClassifier.fit(
            docs, labels, ["flag"], max_examples, SHORT_TRAINING
        )
        return docs.select(
            "doc_id", (classifier.score() > 0.5).cast("int").alias("label")
        )

    assert_same_rows(fit_predict(20), labels)
    assert fit_predict(1).select("label").distinct().count() == 1


def test_score_defaults_to_one_half_without_labels(spark):
    classifier = QualityClassifier.fit(
        make_documents(spark, []), table(spark, LABELS_SCHEMA, [])
    )

    assert_same_rows(
        make_documents(spark, ["any"]).select(classifier.score()), [(0.5,)]
    )
    assert classifier.keep_good(make_documents(spark, []), 0.7).collect() == []


def test_fit_does_not_copy_collected_features(spark):
    n_examples, n_words = 200, 1000
    docs = make_documents(spark, [" ".join(map(str, range(n_words)))] * n_examples)
    labels = table(spark, LABELS_SCHEMA, [(id_, id_ % 2) for id_ in range(n_examples)])
    pool = pa.default_memory_pool()
    bytes_before = pool.total_bytes_allocated()

    QualityClassifier.fit(docs, labels, training=SHORT_TRAINING)

    assert pool.total_bytes_allocated() - bytes_before < n_examples * n_words
