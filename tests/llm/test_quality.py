import numpy as np
import pytest

from parcelworth.llm import quality
from parcelworth.llm.linear_models import SparseRows, fit_linear_svm
from parcelworth.llm.quality import (
    fit_quality_classifier,
    filter_by_quality,
    log_count_ratios,
)
from parcelworth.sources.tables import create_small_dataframe
from tests.llm.support import documents, edge_case_rows, generate_text
from tests.support.rows import assert_same_rows

LABEL_SCHEMA = "doc_id long, quality int"


def make_document_text(doc_id: int) -> str:
    """Generate synthetic text, deliberately corrupting every fourth one in one of three ways."""
    words = generate_text(doc_id, 20 + doc_id % 300, vocabulary=50_000).split()
    corruptions = [
        lambda word: f"{word.upper()}?!",
        "<{}>".format,
        lambda word: f"{word} " * 5,
    ]
    return " ".join(words if doc_id % 4 else map(corruptions[doc_id % 3], words))


@pytest.fixture(scope="module")
def classifier(spark):
    docs_df = documents(
        spark,
        [(n, make_document_text(n)) for n in range(200)]
        + [(1, make_document_text(1)), (None, "x")],
    )
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (None, 1),
        (5, None),
        (6, 0),
        (999, 1),
    ]
    return fit_quality_classifier(
        docs_df, create_small_dataframe(spark, labels, LABEL_SCHEMA)
    )


def test_filters_unseen_documents_and_preserves_columns(spark, classifier):
    docs_df = documents(
        spark, [(n, make_document_text(n)) for n in range(1_000, 1_400)]
    )
    assert_same_rows(
        filter_by_quality(docs_df, classifier, 0.7), docs_df.filter("doc_id % 4 > 0")
    )


def test_score_depends_only_on_text(spark, classifier):
    docs_df = documents(spark, edge_case_rows())
    scores = docs_df.select("text", classifier.score("text")).collect()
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""]
    assert_same_rows(
        docs_df.coalesce(1).select("text", classifier.score("text")), scores, 0
    )
    assert filter_by_quality(documents(spark, []), classifier, 0.7).count() == 0


def test_training_sample_is_capped_at_max_examples(spark, monkeypatch):
    monkeypatch.setattr(
        quality, "_fit", lambda features, offsets, is_good, cost: len(is_good)
    )
    docs_df = documents(spark, [(n, "text") for n in range(1_000)])
    labels_df = create_small_dataframe(
        spark, [(n, n % 2) for n in range(2_000)], LABEL_SCHEMA
    )
    assert fit_quality_classifier(docs_df, labels_df, max_examples=30) == 30


@pytest.mark.parametrize("labels, share", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, share):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    score = fit_quality_classifier(
        docs_df, create_small_dataframe(spark, labels, LABEL_SCHEMA)
    ).score("text")
    assert_same_rows(docs_df.select(score), [(share,), (share,)])


def test_log_count_ratios_favour_class_with_higher_relative_frequency():
    features = np.array([0] * 90 + [1] * 10 + [1] * 10)
    ratios = log_count_ratios(features, np.arange(110) < 100)
    assert ratios[0] > 0 > ratios[1] and ratios[2] == 0


def test_dual_coordinate_descent_minimises_hinge_objective():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(80, 3))
    labels = np.sign(points @ [1, -2, 0] + 0.5 + rng.normal(size=80))
    rows = SparseRows(np.tile(np.arange(3), 80), points.ravel(), np.arange(81) * 3)
    weights, bias = fit_linear_svm(
        rows, labels > 0, 3, cost=1.0, tolerance=1e-6, max_sweeps=20_000
    )

    def objective(params: np.ndarray) -> float:
        losses = np.maximum(1 - labels * (points @ params[:3] + params[3]), 0)
        return params @ params / 2 + losses.sum()

    optimum = np.append(weights, bias)
    assert all(
        objective(optimum + step) > objective(optimum)
        for step in rng.normal(0, 0.01, (500, 4))
    )
