import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from parcelworth.llm import language_model
from parcelworth.llm.language_model import fit_mixture_weights, score_documents
from tests.llm.support import (
    documents,
    lower_ascii,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.rows import assert_same_rows

TRAIN_FILTER = "doc_id % 3 != 1"


def is_training_doc(doc_id) -> bool:
    return doc_id is not None and math.fmod(doc_id, 3) != 1


def extract_ngrams(text, order: int) -> list[tuple]:
    """Return the n-grams of the text, padded with start and end tokens."""
    tokens = [" start"] * (order - 1) + split_words(lower_ascii(text)) + [" end"]
    return list(zip(*(tokens[offset:] for offset in range(order))))


def expected_scores(rows, order: int, weights: np.ndarray) -> list[tuple]:
    ngram_counts = Counter()
    context_counts = Counter()
    for doc_id, text in rows:
        for ngram in extract_ngrams(text, order) if is_training_doc(doc_id) else ():
            ngram_counts.update(ngram[-n:] for n in range(1, order + 1))
            context_counts.update(ngram[-n:-1] for n in range(1, order + 1))
    total_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / (vocab_size + 1)
        context_count = context_counts[ngram[:-1]]
        weight = weights[len(ngram) - 1, context_count.bit_length()]
        return weight * ngram_counts[ngram] / max(context_count, 1) + (
            1 - weight
        ) * probability(ngram[1:])

    def score_document(doc_id, text) -> tuple:
        counts = [ngram_counts[ngram[-1:]] for ngram in extract_ngrams(text, order)]
        base_score = sum(
            math.log10((count + 1) / (total_tokens + vocab_size + 1))
            for count in counts
        )
        score = sum(
            math.log10(probability(ngram)) for ngram in extract_ngrams(text, order)
        )
        num_in_vocab = sum(count > 0 for count in counts)
        return (
            doc_id,
            not is_training_doc(doc_id),
            len(counts),
            num_in_vocab,
            total_tokens,
            base_score,
            score,
        )

    return [score_document(*row) for row in rows]


@pytest.fixture
def fitted_weights(monkeypatch) -> list[np.ndarray]:
    captured = []
    original_fit = language_model.fit_weights

    def fit_spy(*args):
        captured.append(original_fit(*args))
        return captured[-1]

    monkeypatch.setattr(language_model, "fit_weights", fit_spy)
    return captured


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_across_multiple_blocks(spark, fitted_weights, order):
    rows = edge_case_rows() + [(100 + n, generate_text(n, 5 * n)) for n in range(80)]
    scores_df = score_documents(
        documents(spark, rows), expr(TRAIN_FILTER), order, block_bytes=20_000
    )
    (weights,) = fitted_weights
    assert (
        not weights[:, 0].any() and (weights[:, 1:] > 0).all() and (weights < 1).all()
    )
    assert_same_rows(
        scores_df.drop("perplexity"), expected_scores(rows, order, weights)
    )


def test_deleted_interpolation_favours_most_predictive_order(spark, fitted_weights):
    def generate_second_order_text(seed: int) -> str:
        """Generate text where each word is determined by the previous two, but by neither alone."""
        numbers = [seed % 13, seed // 13 % 13]
        while len(numbers) < 60 + seed % 17:
            numbers.append((numbers[-1] + numbers[-2] + 1) % 13)
        return " ".join(map(str, numbers))

    rows = [(n, generate_second_order_text(n)) for n in range(600)]
    scores_df = score_documents(documents(spark, rows), expr(TRAIN_FILTER)).filter(
        "held_out"
    )
    model_score, base_score = scores_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert model_score > base_score / 8
    # Each bigram occurs about 150 times.
    assert fitted_weights[0][2, (150).bit_length()] > 0.9


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.array([[0.7, 0.1], [0.2, 0.2], [0.1, 0.7]])
    counts = 1e6 * components @ [0.25, 0.75]
    assert np.allclose(fit_mixture_weights(components, counts), [0.25, 0.75], atol=1e-3)


def test_handles_empty_training_set_and_empty_input(spark):
    scores_df = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), lit(None), order=2
    )
    assert_same_rows(
        scores_df,
        [(1, True, 3, 0, 0, 0.0, 0.0, 1.0), (2, True, 1, 0, 0, 0.0, 0.0, 1.0)],
    )
    assert score_documents(documents(spark, []), lit(True), order=2).count() == 0
