"""Detect PII without labelled examples, using weak supervision (Ratner et al., 2016).

Pattern, gazetteer and context labeling functions vote on every candidate span. Spark counts each
combination of votes across the corpus, and expectation-maximisation estimates the accuracy of each
labeling function from those counts (Dawid and Skene, 1979). The resulting soft labels train a
logistic span classifier, which also uses a span's shape, its words and the preceding words. Spans
that pass strict validation are always reported; the classifier decides on the rest.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exists,
    inline,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from parcelworth.llm.arrays import elements_of, list_array, sizes_to_offsets
from parcelworth.llm.linear_models import SparseRows, fit_logistic_regression, sigmoid
from parcelworth.llm.personal_spans import (
    PII_TYPES,
    LABELING_FUNCTIONS,
    Candidate,
    find_candidates,
)
from parcelworth.llm.texts import map_texts
from parcelworth.operators.columns import column
from parcelworth.operators.ranking import top_per_group
from parcelworth.sources.storage import materialize_parquet

NUM_FEATURES = 1 << 16
# Prior accuracy of each labeling function, and the strength of that prior as a pseudo-count.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 20
_CANDIDATE_ARROW_TYPE = pa.struct(
    {
        "kind": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
        "certain": pa.bool_(),
        "votes": pa.list_(pa.int8()),
        "features": pa.list_(pa.int32()),
    }
)
_CANDIDATES_SCHEMA = (
    "array<struct<kind: int, start: long, end: long, certain: boolean, votes: array<byte>, "
    "features: array<int>>>"
)


@dataclass(frozen=True)
class LabelModel:
    """The positive class prior for each PII type and the accuracy of each labeling function."""

    shares: np.ndarray
    reliabilities: np.ndarray

    @classmethod
    def fit(
        cls, kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
    ) -> "LabelModel":
        """Fit by expectation-maximisation on (kind, votes) combinations weighted by `counts`."""
        model = cls(
            np.full(len(PII_TYPES), 0.5), np.full(votes.shape[1], _PRIOR_RELIABILITY)
        )
        kind_mask = kinds == np.arange(len(PII_TYPES))[:, None]
        for _ in range(200):
            positives = counts * model.probabilities(kinds, votes)
            correct_votes = positives @ (votes > 0) + (counts - positives) @ (votes < 0)
            prior_correct = _PRIOR_RELIABILITY * _PRIOR_VOTES
            accuracies = (correct_votes + prior_correct) / (
                counts @ (votes != 0) + _PRIOR_VOTES
            )
            class_priors = (kind_mask @ positives + _PRIOR_VOTES / 2) / (
                kind_mask @ counts + _PRIOR_VOTES
            )
            # Clip because labeling functions are correlated, which inflates accuracy when they agree.
            model = cls(
                np.clip(class_priors, 0.1, 0.9), np.clip(accuracies, 0.55, 0.99)
            )
        return model

    def probabilities(self, kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
        return sigmoid(_logit(self.shares)[kinds] + votes @ _logit(self.reliabilities))


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression weights for hashed features, and the label model used to train them."""

    weights: np.ndarray
    label_model: LabelModel

    def spans(self, candidates: Column | str, min_probability: float = 0.7) -> Column:
        """Filter a text's `candidate_spans` to those that are certain or reach `min_probability`."""

        @arrow_udf("array<double>")
        def predict_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                margins = _build_indicator_matrix(batch.flatten()).dot(self.weights)
                yield list_array(
                    sigmoid(margins), sizes_to_offsets(batch.value_lengths().to_numpy())
                )

        def with_probability(span: Column, probability: Column) -> Column:
            fields = [
                span[name].alias(name) for name in ("kind", "start", "end", "certain")
            ]
            return struct(*fields, probability.alias("probability"))

        candidates = col(candidates) if isinstance(candidates, str) else candidates
        spans = zip_with(
            candidates, predict_probabilities(candidates.features), with_probability
        )
        accepted = F.filter(
            spans, lambda s: s.certain | (s.probability >= min_probability)
        )
        kind_names = lit(list(PII_TYPES))
        return transform(
            sort_array(accepted), lambda s: s.withField("kind", kind_names[s.kind])
        )


def find_personal_data(
    docs: DataFrame,
    min_probability: float = 0.7,
    examples_per_vote: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train a span classifier on the input texts and use it to detect PII in all of them.

    Returns one row per input row, with its id and `spans`. Each span has a `kind`, zero-based
    `start` and `end` code point offsets (end exclusive), a `certain` flag and the classifier's
    `probability`. Spans are sorted by kind, in `PII_TYPES` order, and then by start.

    A null or empty text has no spans, and texts are never truncated. Duplicate rows each count
    toward the votes and get the same spans. Ids are passed through unchanged, and other columns are
    ignored. Empty input returns no rows.
    """
    candidates = candidate_spans(column(text_column)).alias("candidates")
    rows = materialize_parquet(
        docs.select(column(id_column).alias("id"), candidates), "candidate-spans"
    )
    classifier = fit_span_classifier(
        rows.select(inline("candidates")), examples_per_vote
    )
    spans = classifier.spans("candidates", min_probability)
    return rows.select(col("id").alias(id_column), spans.alias("spans"))


def candidate_spans(text: Column | str) -> Column:
    """Return a text's candidate PII spans, with their labeling function votes and features."""

    def extract_candidates(texts: pa.Array) -> pa.Array:
        candidates = [
            list(map(_featurise_span, find_candidates(text)))
            for text in texts.to_pylist()
        ]
        return pa.array(candidates, pa.list_(_CANDIDATE_ARROW_TYPE))

    return map_texts(extract_candidates, text, _CANDIDATES_SCHEMA)


def fit_span_classifier(
    candidates: DataFrame, examples_per_vote: int = 100
) -> SpanClassifier:
    """Fit the label model on all candidates, and the classifier on a bounded sample of them.

    The sample is stratified, with at most `examples_per_vote` distinct spans per (kind, votes)
    combination, so that rare combinations are learned as well as frequent ones. The labeling
    functions can produce fewer than 300 combinations.
    """
    group_columns = ["kind", "votes"]
    with_votes = candidates.filter(exists("votes", lambda vote: vote != 0))
    counts = sorted(with_votes.groupBy(*group_columns).count().collect())
    label_model = LabelModel.fit(
        *_extract_kinds_and_votes(counts), np.array([row[2] for row in counts])
    )

    deduplicated = with_votes.select(*group_columns, "features").distinct()
    sample = top_per_group(
        deduplicated, group_columns, [xxhash64("features")], examples_per_vote
    )
    examples = sorted(sample.collect())
    feature_matrix = _build_indicator_matrix(
        pa.array([row.features for row in examples], pa.list_(pa.int32()))
    )
    soft_labels = label_model.probabilities(*_extract_kinds_and_votes(examples))
    return SpanClassifier(
        fit_logistic_regression(feature_matrix, soft_labels, NUM_FEATURES), label_model
    )


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span in the text with `[KIND]`, merging overlapping spans.

    Works for both PII spans and secret spans. A null text stays null.
    """

    @arrow_udf("string")
    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return redact_batch(make_valid_utf8(text), spans)


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in sorted(spans or [], key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def _featurise_span(span: Candidate) -> tuple:
    votes = [labeling_function(span) for labeling_function in LABELING_FUNCTIONS]
    shape = re.sub("[0-9]", "9", re.sub(r"[^\W\d]+", "a", span.text))
    base_features = [
        "",
        f"shape {shape}",
        *(f"before {word}" for word in span.words_before),
    ]
    base_features += [f"word {word}" for word in span.words if word.isalpha()]
    feature_names = [f"{span.kind} {feature}" for feature in base_features]
    feature_names += [
        f"labeler {index} votes {vote}" for index, vote in enumerate(votes) if vote
    ]
    features = sorted(
        {zlib.crc32(name.encode()) % NUM_FEATURES for name in feature_names}
    )
    return (
        PII_TYPES.index(span.kind),
        span.start,
        span.end,
        span.certain,
        votes,
        features,
    )


def _build_indicator_matrix(feature_lists: pa.Array) -> SparseRows:
    features, offsets = elements_of(feature_lists)
    return SparseRows(features, np.ones(len(features)), offsets)


def _extract_kinds_and_votes(rows: list) -> tuple[np.ndarray, np.ndarray]:
    votes = np.array([row.votes for row in rows], np.int64).reshape(
        -1, len(LABELING_FUNCTIONS)
    )
    return np.array([row.kind for row in rows], np.int64), votes


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
