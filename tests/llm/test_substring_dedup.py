import math

import pytest

from parcelworth.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import documents, edge_case_rows, generate_text, split_words
from tests.support.rows import assert_same_rows, get_executed_plan


def expected(rows, window: int) -> list[tuple]:
    def sliding_windows(text) -> list[tuple]:
        return list(zip(*(split_words(text)[offset:] for offset in range(window))))

    ranks = [math.inf if doc_id is None else doc_id for doc_id, _ in rows]
    min_rank = {}
    for rank, (_, text) in zip(ranks, rows):
        for passage in sliding_windows(text):
            min_rank[passage] = min(min_rank.get(passage, rank), rank)
    results = []
    for rank, (doc_id, text) in zip(ranks, rows):
        starts = [
            start
            for start, passage in enumerate(sliding_windows(text))
            if min_rank[passage] < rank
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        kept_words = [
            word for i, word in enumerate(split_words(text)) if i not in removed
        ]
        results.append(
            (doc_id, len(kept_words) + len(removed), len(removed), " ".join(kept_words))
        )
    return results


@pytest.mark.parametrize(
    "window, counters_per_window", [(13, 4.0), (3, 0.01), (1, 4.0)]
)
def test_matches_brute_force_regardless_of_sketch_size(
    spark, window, counters_per_window
):
    passage = generate_text(99, 60)
    rows = edge_case_rows()
    rows += [
        (100 + n, f"{generate_text(n, n)} {passage * (n % 3)}\t{generate_text(-n, 9)}")
        for n in range(60)
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows),
        window,
        counters_per_window=counters_per_window,
        block_bytes=20_000,
    )
    assert_same_rows(result_df.drop("removed"), expected(rows, window))


def test_removed_ranges_are_merged_only_within_a_document(spark):
    rows = [(1, "a b c d"), (2, "a b c d x a b"), (3, "c d a b y"), (4, "b")]
    result_df = remove_repeated_passages(documents(spark, rows).coalesce(1), window=2)
    assert "hashpartitioning" not in get_executed_plan(result_df)
    removed = {row.doc_id: list(map(tuple, row.removed)) for row in result_df.collect()}
    assert removed == {1: [], 2: [(0, 4), (5, 7)], 3: [(0, 4)], 4: []}


def test_handles_documents_shorter_than_window_and_empty_input(spark):
    result_df = remove_repeated_passages(
        documents(spark, [(1, "a b"), (2, "a b"), (3, None)])
    )
    assert_same_rows(
        result_df.drop("removed"), [(1, 2, 0, "a b"), (2, 2, 0, "a b"), (3, 0, 0, "")]
    )
    assert remove_repeated_passages(documents(spark, [])).count() == 0
