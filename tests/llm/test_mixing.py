import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import avg

from parcelworth.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.support import (
    documents,
    edge_case_rows,
    uses_python_execution,
    split_words,
)
from tests.support.rows import assert_same_rows

SCHEMA = "doc_id long, text string, source string"
MIX = MixConfig((5, 2, 1), budget=1.5)


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    sources = ["hot"] * 4 + ["B", "a", "é", "Ａ", "😀", "", None]
    return [
        (n, "w " * int(rng.lognormvariate(4, 1)), rng.choice(sources))
        for n in range(100, 2_500)
    ]


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle(MIX.weights)))
    targets = {}
    while True:
        per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source in weights
            if weights[source] * per_weight > 2 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * per_weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_plan_approximates_source_targets_without_python_udfs(spark):
    rows = (
        make_corpus()
        + [(*row, "odd") for row in edge_case_rows()]
        + [(10, None, "blank")]
    )
    sizes = Counter()
    sampled_words = Counter()
    plan = []
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    docs_df = documents(spark, rows, SCHEMA)

    assert not uses_python_execution(
        spark, lambda: plan.extend(plan_mix(docs_df, MIX).collect())
    )
    assert len(plan) == len(rows)
    for document, size, source_size, target, copies, words in plan:
        assert (size, source_size) == (
            len(split_words(document.text)),
            sizes[document.source],
        )
        assert target == pytest.approx(targets[document.source])
        assert copies <= 2 and words == copies * size
        assert abs(copies - target / max(source_size, 1)) < 1
        sampled_words[document.source] += words
    for source in targets.keys() - {"odd"}:
        assert sampled_words[source] == pytest.approx(targets[source], rel=0.02)


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(
    spark, like_a_cluster
):
    docs_df = documents(spark, make_corpus()[:300], SCHEMA)
    plan = plan_mix(docs_df, MIX).collect()
    expected = [row.document for row in plan for _ in range(row.copies)]
    assert_same_rows(mix_sources(docs_df.repartition(7), MIX), expected)


def test_sampling_rates_depend_on_named_weights_and_document_size(spark):
    rows = [
        (n, "w " * (10 if n % 2 else 1_000), "a" if n % 5 else "b")
        for n in range(2_500)
    ]
    plan_df = plan_mix(documents(spark, rows, SCHEMA), MixConfig({"a": 1}, budget=0.4))
    means = plan_df.groupBy("document.source", "size").agg(avg("copies")).collect()
    sampling_rates = {(source, size): mean for source, size, mean in means}
    expected = {("a", 1_000): 0.5, ("a", 10): 0.3, ("b", 1_000): 0, ("b", 10): 0}
    assert sampling_rates == pytest.approx(expected, abs=0.05)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, [], SCHEMA), MIX).count() == 0
