"""Tests for the secret scanner. All credentials in this file are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import queries
from starmart.llm.crf import ChainModel, SequenceBatch
from starmart.llm.secret_examples import generate_synthetic_examples
from starmart.llm.secret_scan import SecretScanner, find_pattern_spans
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
HEX = "0123456789abcdef01234567"


@pytest.fixture(scope="module")
def scanner(spark, medium_dir):
    return SecretScanner.for_corpus(
        spark.read.parquet(f"{medium_dir}/documents.parquet")
    )


def reference_spans(text, group=2):
    spans = [
        ("assign", *m.span(group))
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def make_random_model_and_chains():
    rng = np.random.default_rng(4)
    model = ChainModel(rng.normal(size=(3, 6)), 2 * rng.normal(size=(3, 3)))
    return model, SequenceBatch(rng.integers(6, size=(2, 13)), np.array([3, 1, 5, 4]))


def score_all_paths(model, chains):
    """Yield the score of every possible tag sequence for each chain."""
    for scores in np.split(
        model.emissions(chains), np.cumsum(chains.lengths)[:-1], axis=1
    ):
        yield {
            path: sum(scores[path, range(len(path))])
            + sum(model.transitions[path[:-1], path[1:]])
            for path in product(range(3), repeat=scores.shape[1])
        }


def test_viterbi_finds_highest_scoring_path():
    model, chains = make_random_model_and_chains()
    best_tags = [
        tag
        for path_scores in score_all_paths(model, chains)
        for tag in max(path_scores, key=path_scores.get)
    ]
    assert model.decode(chains).tolist() == best_tags


def test_gradients_match_finite_differences():
    (model, chains), tags = make_random_model_and_chains(), np.arange(13) ** 2 % 3

    def compute_loss():
        true_paths = np.split(tags, np.cumsum(chains.lengths)[:-1])
        return sum(
            np.logaddexp.reduce(list(path_scores.values())) - path_scores[tuple(path)]
            for path_scores, path in zip(score_all_paths(model, chains), true_paths)
        )

    base_loss = compute_loss()
    for params, gradients in zip(
        (model.weights, model.transitions), model.gradients(chains, tags)
    ):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradients[index], abs=1e-4
            )
            params[index] -= 1e-6


def test_query_reports_all_pattern_matches_and_few_tagged_spans(
    spark, medium_dir, corpus
):
    findings = queries.secret_findings(spark, medium_dir).collect()

    assert len(findings) == len(corpus)
    for row in findings:
        spans = reference_spans(corpus[row.doc_id], group=0)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        kinds = [kind for kind, _, _ in spans]
        assert row[1:4] == tuple(map(kinds.count, ["assign", "access", "hex"]))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
    assert sum(row.n_tagged for row in findings) <= 2


@pytest.mark.parametrize(
    "text",
    [
        f"é\U0001f6b2 TOKEN\" :  '{HEX}' and {HEX[1:]}",
        "secret=short token=token=abc apikey:abcdef api_Key = abc+/_.=- paſſword=abcdef",
        f"AKIA{'A' * 15} AKIAAKIA{'7' * 12}x token\t=abcdefgh",
    ],
)
def test_patterns_enforce_min_lengths_and_use_code_point_offsets(text):
    assert (
        sorted(find_pattern_spans(text), key=lambda span: span.start)
        == reference_spans(text)
        != []
    )


@pytest.mark.parametrize(
    "before, secret, after",
    [
        (
            "é\U0001f6b2 Authorization: Bearer ",
            "Zk3mQ9xT2vLp8RwY5nBc7HdJ",
            "\nnext line",
        ),
        ("use ", "ghp_Xy7Qm2Lp9Rt4Vw8Zb3Nc6Hd1Jf5Kg0Sa7TeU", " for the build"),
        ('host = db\npwd = "', "t9#Kq2!xLm7v", '"\nport = 5432'),
        ("postgres://admin:", "Vw8Zb3Nc6Hd1", "@db.example.com/main"),
    ],
)
def test_tagger_detects_secrets_missed_by_patterns(scanner, before, secret, after):
    [spans] = scanner.scan(pa.array([before + secret + after]))
    assert spans == [("tagged", len(before), len(before + secret))]


def test_precision_and_recall_on_held_out_examples(scanner, corpus):
    clean_texts = [text[-300:] for text in corpus.values() if not reference_spans(text)]
    examples = generate_synthetic_examples(clean_texts, 400, seed=99)
    detected_spans = scanner.scan(pa.array([example.text for example in examples]))

    secret_positions = set()
    pattern_positions = set()
    tagged_positions = set()
    for index, (example, spans) in enumerate(zip(examples, detected_spans)):
        secret_positions |= {
            (index, offset) for span in example.secrets for offset in range(*span)
        }
        for kind, start, end in spans:
            positions = tagged_positions if kind == "tagged" else pattern_positions
            positions.update((index, offset) for offset in range(start, end))
    assert len(secret_positions & (pattern_positions | tagged_positions)) > 0.97 * len(
        secret_positions
    )
    assert len(secret_positions & tagged_positions) > 0.97 * len(tagged_positions)


def test_scan_results_are_independent_of_batching(scanner):
    texts = [
        example.text.rstrip() for example in generate_synthetic_examples([], 30, seed=5)
    ] + ["", " ", "="]
    assert scanner.scan(pa.array(texts)) == [
        scanner.scan(pa.array([text]))[0] for text in texts
    ]


def test_redaction_merges_overlaps_and_preserves_edge_case_texts(spark, scanner):
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, f'é token = "{HEX}" end'])
    )

    redacted_df = scanner.redact(docs.union(docs))

    expected_df = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, 'é token = "[SECRET]" end'])
    )
    assert_same_rows(redacted_df, 2 * collect_rows(expected_df))


def test_handles_empty_table_and_null_text(spark):
    scanner = SecretScanner.for_corpus(make_documents(spark, []), examples=20)

    assert scanner.redact(make_documents(spark, [])).collect() == []
    assert_same_rows(make_documents(spark, [None]).select(scanner.spans()), [([],)])


def test_query_assignment_span_starts_at_keyword(spark, tmp_path):
    # The token is synthetic, not a real credential.
    make_documents(spark, [f'é token = "{HEX}"']).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    [row] = queries.secret_findings(spark, str(tmp_path)).collect()

    assert row.spans == "assign:2:35,hex:11:35"
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
