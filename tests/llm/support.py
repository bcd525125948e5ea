"""Synthetic test corpora and simple reference implementations of the operators."""

import random
import re
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from parcelworth.sources.tables import create_small_dataframe

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "blob block candidates component_id copies count digest document id identity kept key label "
    "node path row score secrets sha256 size spans stratum target uniform"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(seed: int, num_words: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("taeniorsul"[int(digit)] for digit in str(n)) for n in word_ids
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blank and very long texts, unusual whitespace, ties, duplicates."""
    shared_text = generate_text(1, 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r "),
        (4, "One"),
        (5, "  ÉCOLE Straße x\x1cy\x00z 😀 İ \n"),
        (6, shared_text),
        (6, shared_text),
        (7, shared_text.upper()),
        (-8, f"{generate_text(2, 20)}\n{shared_text}"),
        (None, shared_text),
        (None, generate_text(3, 30)),
        (2**40, generate_text(4, 70_000)),
        (9, "x" * 100_000),
    ]


def documents(
    spark, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    df = create_small_dataframe(spark, rows, schema).repartition(3)
    extra_cols = [name for name in CLASHING_COLUMNS if name not in df.columns]
    return df.withColumns({name: lit(name) for name in extra_cols})


def expected_component_ids(
    ids: Sequence, is_linked: Callable[[int, int], bool]
) -> list:
    """Return the smallest non-null id in each position's connected component."""
    components = [{position} for position in range(len(ids))]
    for a, b in combinations(range(len(ids)), 2):
        if components[a] is not components[b] and is_linked(a, b):
            components[a] |= components[b]
            for member in components[a]:
                components[member] = components[a]
    return [
        min({ids[member] for member in component} - {None}, default=None)
        for component in components
    ]


def uses_python_execution(spark, action: Callable[[], object]) -> bool:
    """Return whether any query run by `action` has a Python or Arrow node in its physical plan."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_executions() -> dict:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
        return {
            execution.executionId(): execution
            for execution in as_java(status_store.executionsList())
        }

    prior_executions = get_executions()
    action()
    new_plans = [
        execution.physicalPlanDescription()
        for key, execution in get_executions().items()
        if key not in prior_executions
    ]
    assert new_plans
    return any(re.search("EvalPython|InPandas|InArrow", plan) for plan in new_plans)
