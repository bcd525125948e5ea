"""Text quality classifier using an SVM with Naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Shapes capture all-caps
text, markup and repetition, even for words absent from the training data. Each binary feature is
scaled by its log-count ratio between high- and low-quality texts. A linear model with hinge loss is
then fitted by dual coordinate descent (Hsieh et al., 2008), and its margins are calibrated to
probabilities by Platt scaling on cross-validated margins (Platt, 1999).

Training uses a bounded sample of labelled rows. Scoring reads each full text and needs no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast

from parcelworth.llm.arrays import (
    get_binary_buffers,
    elements_of,
    list_array,
    combine_hashes,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
)
from parcelworth.llm.linear_models import (
    SparseRows,
    fit_linear_svm,
    fit_platt_scaling,
    sigmoid,
)
from parcelworth.llm.rows import bounded_sample
from parcelworth.llm.texts import Words, map_texts, ngram_hashes, lag_tokens
from parcelworth.operators.columns import column
from parcelworth.session import broadcast_object
from parcelworth.sources.storage import materialize_parquet

WORD_ORDER, SHAPE_ORDER = 2, 4
# Word n-grams hash into the lower half of the feature space, shape n-grams into the upper half.
_HASH_BITS = 19
NUM_FEATURES = 2 << _HASH_BITS
_NUM_FOLDS = 4
_REPEATED_WORD_HASH = np.uint64(0x5851F42D4C957F2D)


@dataclass(frozen=True)
class QualityClassifier:
    """An NBSVM model: per-feature log-count ratios and weights, plus Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality, based only on its full content.

        Null and empty texts have no n-grams, so their score comes from the bias alone. Rows are
        scored independently, so duplicates, extra columns and empty input need no special handling.
        """
        # The broadcast size is fixed at two numbers per hashed feature, regardless of the data.
        broadcast_model = broadcast_object(SparkSession.active(), self)

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            return pa.array(
                sigmoid(
                    model.slope * model.margins(*_extract_ngram_features(texts))
                    + model.intercept
                )
            )

        return map_texts(predict_probabilities, text, "double")

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return (
            _scale_features(features, offsets, self.ratios).dot(self.weights)
            + self.bias
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 5_000,
    cost: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityClassifier:
    """Train a binary quality classifier on at most `max_examples` labelled documents.

    Sampling is by id hash, so it is deterministic. `cost` is the SVM C parameter, which trades off
    hinge loss against regularization. Rows with a null id, no matching document or a label other
    than 0 or 1 are dropped, as are ids with conflicting labels. Examples are deduplicated by id. If
    either class is missing, every text scores the smoothed proportion of label 1.
    """
    label = column(label_column).cast("int")
    doc_labels = labels.select(column(id_column).alias("id"), label.alias("label"))
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    valid_labels = doc_labels.filter("label IN (0, 1)").join(
        texts.select("id").distinct(), "id", "left_semi"
    )
    sample = materialize_parquet(
        bounded_sample(valid_labels, "id", max_examples), "labelled-sample"
    )

    ngrams = map_texts(
        lambda batch: list_array(*_extract_ngram_features(batch)), "text", "array<int>"
    )
    grouped = texts.join(broadcast(sample), "id").groupBy("id", "label")
    examples = grouped.agg(F.max("text").alias("text")).select(
        "id", "label", ngrams.alias("set")
    )
    examples = examples.toArrow().sort_by("id")
    return _fit(*elements_of(examples["set"]), examples["label"].to_numpy() == 1, cost)


def filter_by_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    min_score: float,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least `min_score`, with all their columns."""
    return docs.filter(classifier.score(column(text_column)) >= min_score)


def _fit(
    features: np.ndarray, offsets: np.ndarray, is_positive: np.ndarray, cost: float
):
    if is_positive.all() or not is_positive.any():
        log_odds = np.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1))
        zeros = np.zeros(NUM_FEATURES, np.float32)
        return QualityClassifier(zeros, zeros, 0.0, intercept=float(log_odds))

    def select_rows(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(offsets)
        return features[np.repeat(mask, sizes)], sizes_to_offsets(sizes[mask])

    # Calibrate on out-of-fold margins, because margins on the training rows are overconfident.
    folds = (
        np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive))
        % _NUM_FOLDS
    )
    margins = np.zeros(len(is_positive))
    for fold in np.unique(folds):
        is_train = folds != fold
        margins[~is_train] = _fit_nbsvm(
            *select_rows(is_train), is_positive[is_train], cost
        ).margins(*select_rows(~is_train))
    slope, intercept = fit_platt_scaling(margins, is_positive)
    model = _fit_nbsvm(features, offsets, is_positive, cost)
    return QualityClassifier(model.ratios, model.weights, model.bias, slope, intercept)


def _fit_nbsvm(
    features: np.ndarray, offsets: np.ndarray, is_positive: np.ndarray, cost: float
) -> QualityClassifier:
    ratios = log_count_ratios(features, np.repeat(is_positive, np.diff(offsets)))
    weights, bias = fit_linear_svm(
        _scale_features(features, offsets, ratios), is_positive, NUM_FEATURES, cost
    )
    return QualityClassifier(ratios, weights.astype(np.float32), bias)


def log_count_ratios(features: np.ndarray, positive_mask: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in positive vs. negative examples.

    Each feature is smoothed with two pseudo-counts, split between the classes in proportion to
    their size, so that an unseen feature has a log ratio of 0 regardless of class imbalance.
    """
    positive_counts = np.bincount(features[positive_mask], minlength=NUM_FEATURES)
    negative_counts = np.bincount(features[~positive_mask], minlength=NUM_FEATURES)
    smoothing = 2 / (len(features) + 1)
    frequencies = [
        counts / max(counts.sum(), 1) + smoothing
        for counts in (positive_counts, negative_counts)
    ]
    return np.log(frequencies[0] / frequencies[1]).astype(np.float32)


def _scale_features(
    features: np.ndarray, offsets: np.ndarray, ratios: np.ndarray
) -> SparseRows:
    """Scale features by `ratios`, then normalize words and shapes separately to an L2 norm below 1.

    This keeps a long text's thousands of word features from dominating its few shape features or
    the bias.
    """
    values = ratios.take(features)
    group_ids = 2 * offsets_to_parent_indices(offsets) + (features >> _HASH_BITS)
    norms = np.sqrt(np.bincount(group_ids, values * values) + 1).astype(np.float32)
    return SparseRows(features, values / norms.take(group_ids), offsets)


def _extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices in ascending order, and the per-text offsets."""
    words = Words.of(texts)
    shapes = _hash_word_shapes(words.vocabulary).take(words.codes)
    shapes[words.codes == lag_tokens(words.codes, words.offsets, -1)] = (
        _REPEATED_WORD_HASH
    )
    row_base = offsets_to_parent_indices(words.offsets) * NUM_FEATURES
    feature_groups = ((words.hashes(), WORD_ORDER), (shapes, SHAPE_ORDER))
    flat_indices = np.concatenate(
        [
            row_base
            + (group_index << _HASH_BITS)
            + (hashes >> 64 - _HASH_BITS).view(np.int64)
            for group_index, (tokens, order) in enumerate(feature_groups)
            for hashes in ngram_hashes(tokens, words.offsets, order)
        ]
    )
    flat_indices.sort()
    flat_indices = flat_indices[run_start_mask(flat_indices)]
    offsets = np.searchsorted(flat_indices, np.arange(len(texts) + 1) * NUM_FEATURES)
    return (flat_indices & NUM_FEATURES - 1).astype(np.int32), offsets


def _hash_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's set of character classes with the classes of its first and last characters.

    The classes are uppercase letters, digits, one per punctuation mark, and one for everything else.
    """
    class_bits = np.ones(256, np.uint64)
    for bit, chars in enumerate(
        [string.ascii_uppercase, string.digits, *string.punctuation], 1
    ):
        class_bits[list(chars.encode())] = 1 << bit
    data, offsets = get_binary_buffers(vocabulary)
    bits = class_bits.take(data)
    class_masks = np.bitwise_or.reduceat(bits, offsets[:-1])
    return combine_hashes(
        combine_hashes(class_masks, bits[offsets[:-1]]), bits[offsets[1:] - 1]
    )
