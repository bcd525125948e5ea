"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

At each order, a token's maximum-likelihood estimate (MLE) is interpolated with its lower-order
probability, down to a uniform distribution. The interpolation weight depends on a bucket: the bit
length of the context count. Weights are fitted one order at a time by expectation-maximisation on
the deleted split, a fraction of the training documents whose counts are excluded during fitting.
Scoring then uses the counts from all training documents.

No vocabulary or n-gram table is pruned, collected or broadcast. Counts are aggregated in shards and
returned to the text blocks that requested them. N-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from parcelworth.llm.packets import KeyAggregator
from parcelworth.llm.texts import ngram_hashes, lag_tokens
from parcelworth.llm.word_blocks import BLOCK_BYTES, Block, WordBlocks
from parcelworth.operators.columns import column

_EOS_HASH = np.uint64(xxhash.xxh3_64_intdigest(b" end"))
_NUM_BUCKETS = 64
# A weight depends only on the ratio of each token's MLE to its lower-order probability. Tokens are
# counted in a fine log-scale histogram of that ratio, whose size is bounded for any corpus.
_STEPS_PER_DOUBLING, _MOST_STEPS = 16, 1_024
_MAX_ITERATIONS = 500


class CorpusSize(NamedTuple):
    documents: int
    tokens: int


def score_documents(
    docs: DataFrame,
    train_filter: Column,
    order: int = 3,
    deleted_fraction: float = 0.1,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train a model on the rows matching `train_filter` and score every row with it.

    Tokens are the words of a text with A-Z lowercased, followed by an end-of-sequence (EOS) token.
    The result has one row per input row: its id, `held_out` (excluded from training), `n_tokens`,
    `n_known` (in-vocabulary tokens), `train_tokens`, `base_score` (log10 probability under an
    add-one unigram model), `score` (log10 probability under the model) and `perplexity`.

    Null or empty text yields only the EOS token, and texts are never truncated. Rows where
    `train_filter` is null are held out. Repeated rows are each counted, ids pass through unchanged,
    and other columns are ignored. With no training data, every token maps to the unknown token and
    scores are 0. Empty input returns no rows.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    text = column(text_column)
    is_training = coalesce(train_filter, lit(False))
    # Split on the text hash so duplicates stay together and cannot leak across the split.
    is_deleted = is_training & (
        pmod(xxhash64(text), lit(1000)) < 1000 * deleted_fraction
    )
    passthrough_cols = [
        column(id_column).alias("id"),
        is_training.alias("training"),
        is_deleted.alias("deleted"),
    ]

    with WordBlocks(
        docs,
        text,
        passthrough_cols,
        lower_case=True,
        apart=is_deleted,
        block_bytes=block_bytes,
    ) as blocks:
        counts = count_ngrams(blocks, order)
        weights = fit_weights(blocks, counts)
        schema = (
            f"id {dict(docs.dtypes)[id_column]}, training boolean, n_tokens long, n_known long, "
            "base_score double, score double"
        )
        scores_df = blocks.result(
            partial(_score_block, counts, weights), schema, counts.tallies
        )
    return scores_df.select(
        col("id").alias(id_column),
        (~col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(counts.training.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts for the full training set and the deleted split, one aggregator per order."""

    tallies: list[KeyAggregator]
    training: CorpusSize
    retained: CorpusSize
    vocabulary_size: int

    @property
    def uniform(self) -> float:
        """The order-zero probability, uniform over the vocabulary plus the unknown token."""
        return 1 / (self.vocabulary_size + 1)

    def look_up(
        self, block: Block, order: int, without_deleted: bool
    ) -> list[np.ndarray]:
        """Return the count of the n-gram ending at each token in `block`, for n up to `order`."""
        counts = []
        for aggregator, keys in zip(self.tallies, ngram_hashes(*_tokens(block), order)):
            train_counts, deleted_counts = block.totals(aggregator, keys).T
            train_counts = train_counts.astype(np.int64)
            counts.append(
                train_counts - deleted_counts if without_deleted else train_counts
            )
        return counts


def count_ngrams(blocks: WordBlocks, order: int) -> NgramCounts:
    """Count n-grams one order at a time, so only one order's shuffle files are on disk at once."""
    num_tokens = col("n_words") + 1
    training = col("training")
    split_filters = (lit(True), training, training & ~col("deleted"))
    size_aggs = [
        struct(count_if(in_split), coalesce(F.sum(when(in_split, num_tokens)), lit(0)))
        for in_split in split_filters
    ]
    total, training, retained = map(
        CorpusSize._make, blocks.documents().agg(*size_aggs).first()
    )

    shards = blocks.shards_for(total.tokens)
    aggregators = [
        KeyAggregator(f"{n}-grams", shards, value_columns=2)
        for n in range(1, order + 1)
    ]
    for n, aggregator in enumerate(aggregators, 1):
        blocks.gather(aggregator, partial(_emit_ngram_counts, n))
    return NgramCounts(
        aggregators, training, retained, blocks.nonzero_keys(aggregators[0])
    )


def fit_weights(blocks: WordBlocks, counts: NgramCounts) -> np.ndarray:
    """Fit the interpolation weight of the MLE for each order and bucket.

    The weight is 0 for unseen contexts. Any other bucket with no tokens in the deleted split
    inherits the weight of the next lower-count bucket, defaulting to 0.5.
    """
    weights = np.zeros((len(counts.tallies), _NUM_BUCKETS))
    for n in range(1, len(weights) + 1):
        count_events = partial(_count_held_out_events, counts, weights[: n - 1])
        schema = "bucket long, step long, tokens long"
        events_df = blocks.map(
            count_events, schema, counts.tallies[:n], only_apart=True
        )
        histogram = (
            events_df.groupBy("bucket", "step").sum("tokens").toArrow().sort_by("step")
        )
        buckets, bins, token_counts = (
            values.to_numpy() for values in histogram.columns
        )
        ratios = np.column_stack(
            [np.exp2(bins / _STEPS_PER_DOUBLING), np.ones(len(bins))]
        )
        weight = 0.5
        for bucket in range(1, _NUM_BUCKETS):
            if (in_bucket := buckets == bucket).any():
                weight = fit_mixture_weights(
                    ratios[in_bucket], token_counts[in_bucket]
                )[0]
            weights[n - 1, bucket] = weight
    return weights


def fit_mixture_weights(probabilities: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit one mixture weight per column by expectation-maximisation, weighting rows by `counts`.

    A pseudocount of one per component keeps every weight, and thus every probability, positive.
    """
    num_components = probabilities.shape[1]
    weights = np.full(num_components, 1 / num_components)
    for _ in range(_MAX_ITERATIONS):
        expected_counts = weights * (
            (counts / (probabilities @ weights)) @ probabilities
        )
        prev_weights = weights
        weights = (expected_counts + 1) / (counts.sum() + num_components)
        if np.abs(weights - prev_weights).max() < 1e-6:
            break
    return weights


def _token_offsets(block: Block) -> np.ndarray:
    return block.words.offsets + np.arange(len(block.words.offsets))


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.insert(block.words.hashes(), block.words.offsets[1:], _EOS_HASH)
    return hashes, _token_offsets(block)


def _expand_flag_to_tokens(block: Block, name: str) -> np.ndarray:
    flags = block.documents.field(name).to_numpy(zero_copy_only=False)
    return np.repeat(flags, np.diff(_token_offsets(block)))


def _emit_ngram_counts(n: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Emit every n-gram key for later lookup; only training documents increment the counts."""
    *_, keys = ngram_hashes(*_tokens(block), n)
    flags = [_expand_flag_to_tokens(block, name) for name in ("training", "deleted")]
    return keys, np.column_stack(flags).view(np.int8)


def _iter_mle_estimates(
    counts_by_order: list[np.ndarray], offsets: np.ndarray, size: CorpusSize
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every token's bucket and maximum-likelihood estimate, one order at a time."""
    context_counts = np.full(offsets[-1], size.tokens)
    for counts in counts_by_order:
        yield np.frexp(context_counts)[1], counts / np.maximum(context_counts, 1)
        # Every word is followed by a token, so an n-gram's count is also its count as a context.
        context_counts = lag_tokens(counts, offsets, size.documents)


def _interpolate(
    uniform_prob: float, weights: np.ndarray, estimates: Iterable[tuple]
) -> np.ndarray:
    """Return each token's interpolated probability at the highest order covered by `weights`."""
    probs = uniform_prob
    for bucket_weights, (buckets, estimate) in zip(weights, estimates):
        probs = probs + bucket_weights.take(buckets) * (estimate - probs)
    return probs


def _count_held_out_events(
    counts: NgramCounts, lower_weights: np.ndarray, block: Block
) -> pa.Table:
    """Count a deleted-split block's tokens by bucket and binned MLE-to-lower-order log ratio."""
    retained_counts = counts.look_up(
        block, len(lower_weights) + 1, without_deleted=True
    )
    *lower_estimates, (buckets, estimate) = _iter_mle_estimates(
        retained_counts, _token_offsets(block), counts.retained
    )
    with np.errstate(divide="ignore"):
        log_ratios = np.log2(
            estimate / _interpolate(counts.uniform, lower_weights, lower_estimates)
        )
    bins = np.rint(_STEPS_PER_DOUBLING * log_ratios).clip(-_MOST_STEPS, _MOST_STEPS)
    cells, token_counts = np.unique(
        bins.astype(np.int64) * _NUM_BUCKETS + buckets, return_counts=True
    )
    return pa.table(
        {
            "bucket": cells % _NUM_BUCKETS,
            "step": cells // _NUM_BUCKETS,
            "tokens": token_counts,
        }
    )


def _score_block(counts: NgramCounts, weights: np.ndarray, block: Block) -> pa.Table:
    counts_by_order = counts.look_up(block, len(weights), without_deleted=False)
    offsets = _token_offsets(block)
    probs = _interpolate(
        counts.uniform,
        weights,
        _iter_mle_estimates(counts_by_order, offsets, counts.training),
    )
    add_one_probs = (counts_by_order[0] + 1) / (
        counts.training.tokens + counts.vocabulary_size + 1
    )
    return pa.table(
        {
            "id": block.documents.field("id"),
            "training": block.documents.field("training"),
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(
                counts_by_order[0] > 0, offsets[:-1], dtype=np.int64
            ),
            "base_score": np.add.reduceat(np.log10(add_one_probs), offsets[:-1]),
            "score": np.add.reduceat(np.log10(probs), offsets[:-1]),
        }
    )
