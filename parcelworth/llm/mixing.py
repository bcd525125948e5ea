"""Mix sources to target weights with Pareto order sampling (Rosén, 1997) in pure Spark SQL.

A source with a sampling rate of 1.4 contributes one guaranteed copy of every document, plus a
second copy of a sample of them. Each document has its own inclusion probability. Documents are
ranked by random odds divided by inclusion odds, and a fixed number of the lowest ranks is selected.

Document lengths vary too much for a fixed document count to give a fixed word count, so each source
is stratified by length. Stratum sample sizes are rounded from the longest documents to the
shortest, carrying the rounding error in words over to the next stratum.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from parcelworth.llm.texts import word_count
from parcelworth.operators.columns import column, with_columns_no_pushdown
from parcelworth.operators.joins import join_on
from parcelworth.operators.ranking import running_totals
from parcelworth.sources.storage import materialize_parquet

# Preferences are stored as integer thousandths so that their sums do not depend on row order.
_MAX_PREFERENCE = 1_000
_STRATA_PER_DOUBLING = 2


@dataclass(frozen=True)
class MixConfig:
    """Configuration for how many words to sample from each source.

    `weights` is either a mapping from source to weight (0 for unlisted sources) or a sequence that
    is cycled over the sources in code point order, nulls last. The weights divide a budget of
    `budget` times the total word count. Each source is capped at `max_copies` times its own word
    count, and the excess is redistributed by weight. Documents well under `full_length` words are
    less likely to get a sampled copy than longer ones; set it to 0 for equal probabilities.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 2
    full_length: int = 100
    seed: int = 0


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute each document's number of copies. Deterministic regardless of partitioning.

    Returns one row per input row: the original row as the struct `document`, its `size` in words,
    its source's `source_size` and `target`, its number of `copies` and the words `taken`.

    A null or empty text has size 0 and gets only its source's guaranteed copies. Texts are never
    truncated. Null sources and null ids are treated as regular values. Rows with the same id, text
    and source tie in rank and get the same number of copies. Empty input returns no rows.
    """
    text = column(text_column)
    row_hash = xxhash64(lit(config.seed), column(id_column), text)
    rows = docs.select(
        struct("*").alias("document"),
        column(source_column).alias("source"),
        ((shiftrightunsigned(row_hash, 12) + 0.5) / 2**52).alias("uniform"),
    )
    rows = with_columns_no_pushdown(
        rows, {"size": word_count(col("document")[text_column])}
    )
    doc_sizes = _with_stratum(
        materialize_parquet(rows.drop("document"), "document-sizes"), config
    )

    strata = materialize_parquet(
        _compute_stratum_quotas(_with_targets(_aggregate_by_source(doc_sizes), config)),
        "strata",
    )
    strata = materialize_parquet(
        strata.join(_compute_rank_cutoffs(doc_sizes, strata), "stratum", "left"),
        "strata",
    )
    # Recompute the ranks from the documents to avoid a join on document id.
    joined = join_on(
        _with_stratum(rows, config), strata, on="stratum", few_matches=True
    )
    is_sampled = coalesce(_sampling_rank() <= col("cut_off"), lit(False))
    copies = col("certain_copies") + is_sampled.cast("long")
    return joined.select(
        "document",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def mix_sources(docs: DataFrame, config: MixConfig, **column_names: str) -> DataFrame:
    """Return each input row, with all its columns, repeated as many times as `plan_mix` assigns."""
    copies = array_repeat(lit(0), col("copies").cast("int"))
    exploded = plan_mix(docs, config, **column_names).select(
        "document", explode(copies)
    )
    return exploded.select("document.*")


def _with_stratum(rows: DataFrame, config: MixConfig) -> DataFrame:
    size = col("size")
    length_class = floor(_STRATA_PER_DOUBLING * log2(size + 0.5)).alias("length_class")
    preference = floor(
        _MAX_PREFERENCE * size / greatest(size + config.full_length, lit(1))
    )
    # Wrapping the source in a struct makes the join key null-safe.
    return rows.withColumns(
        {"stratum": struct("source", length_class), "preference": preference}
    )


def _aggregate_by_source(doc_sizes: DataFrame) -> DataFrame:
    """Return one row per source, with its strata sorted by descending document length."""
    strata = doc_sizes.groupBy("stratum").agg(
        count("*").alias("documents"),
        F.sum("size").alias("words"),
        F.sum(col("size") * col("preference")).alias("preferred"),
    )
    stratum_stats = struct("stratum.length_class", "documents", "words", "preferred")
    sources = strata.groupBy(col("stratum.source").alias("source")).agg(
        F.sum("words").alias("source_size"),
        zeroifnull(try_divide(F.sum("preferred"), F.sum("words"))).alias(
            "mean_preference"
        ),
        sort_array(collect_list(stratum_stats), asc=False).alias("strata"),
    )
    return materialize_parquet(sources, "sources")


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    source = col("source")
    if isinstance(config.weights, Mapping):
        weight_cases = [
            when(source.eqNullSafe(name), float(w))
            for name, w in config.weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    with_sort_key = sources.withColumns(
        {"order": struct(source.isNull(), source), "one": lit(1)}
    )
    weight_index = (col("one_before") % len(config.weights)).cast("int")
    weight = lit([float(weight) for weight in config.weights])[weight_index].alias(
        "weight"
    )
    return running_totals(with_sort_key, [], "order", ["one"]).select(
        *sources.columns, weight
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `target` word count: its weight times the words per unit weight, capped.

    Sources reach their caps in order of cap / weight. Capping any prefix of that order and
    redistributing the remaining budget never overestimates the words per unit weight, and is exact
    for the correct prefix. Taking the maximum over all prefixes therefore gives the solution
    without collecting the sources to the driver.
    """
    max_words = (col("source_size") * config.max_copies).alias("most")
    sources = materialize_parquet(
        _with_weights(sources, config).select("*", max_words), "weighted-sources"
    )
    budget = config.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap_levels = (
        sources.filter("weight > 0")
        .groupBy(expr("most / weight").alias("level"))
        .agg(
            F.sum("most").alias("most"),
            F.sum(col("weight").cast("decimal(28,12)")).alias("w"),
        )
    )
    uncapped_weight = expr("CAST(w_total - w_before AS DOUBLE)")
    max_ratio = F.max(try_divide(budget - col("most_before"), uncapped_weight))
    words_per_weight = (
        running_totals(cap_levels, [], "level", ["most", "w"]).agg(max_ratio).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", least(col("weight") * words_per_weight, col("most"))
    )


def _compute_stratum_quotas(sources: DataFrame) -> DataFrame:
    """Return one row per stratum, with the `quota` of documents that get a sampled copy."""
    sampling_rate = zeroifnull(try_divide("target", "source_size"))
    sources = sources.withColumns(
        {"certain_copies": floor(sampling_rate), "fraction": sampling_rate % 1}
    )

    def add_quota(acc: Column, stratum: Column) -> Column:
        probability = _inclusion_probability(
            try_divide(stratum.preferred, stratum.words)
        )
        target_words = acc.owed + zeroifnull(probability * stratum.words)
        mean_size = stratum.words / stratum.documents
        target_docs = zeroifnull(F.round(try_divide(target_words, mean_size))).cast(
            "long"
        )
        quota = least(greatest(target_docs, lit(0)), stratum.documents)
        entry = struct(stratum.length_class.alias("length_class"), quota.alias("quota"))
        remainder = target_words - quota * mean_size
        return struct(
            remainder.alias("owed"), array_append(acc.quotas, entry).alias("quotas")
        )

    empty_quotas = array().cast("array<struct<length_class: long, quota: long>>")
    initial = struct(lit(0.0).alias("owed"), empty_quotas.alias("quotas"))
    strata = sources.select("*", inline(aggregate("strata", initial, add_quota).quotas))
    source_columns = [
        "source_size",
        "target",
        "certain_copies",
        "fraction",
        "mean_preference",
    ]
    return strata.select(
        struct("source", "length_class").alias("stratum"), "quota", *source_columns
    )


def _compute_rank_cutoffs(doc_sizes: DataFrame, strata: DataFrame) -> DataFrame:
    """Return the highest selected rank per stratum. Counts ranks by range, never in a single task."""
    joined = join_on(
        doc_sizes, strata.filter("quota > 0"), on="stratum", few_matches=True
    )
    rank_counts = joined.groupBy(
        "stratum", "quota", _sampling_rank().alias("rank")
    ).agg(count("*").alias("n"))
    selected = running_totals(rank_counts, ["stratum"], "rank", ["n"]).filter(
        "n_before < quota"
    )
    return selected.groupBy("stratum").agg(F.max("rank").alias("cut_off"))


def _inclusion_probability(preference: Column) -> Column:
    """Return a probability in (0, 1) whose word-weighted mean over a source is its `fraction`."""
    fraction = col("fraction")
    deviation = (preference - col("mean_preference")) / _MAX_PREFERENCE
    return fraction * (1 + (1 - fraction) * deviation)


def _sampling_rank() -> Column:
    """Return random odds divided by inclusion odds, or null if the inclusion probability is 0."""
    uniform = col("uniform")
    probability = _inclusion_probability(col("preference"))
    return try_divide(uniform * (1 - probability), (1 - uniform) * probability)
