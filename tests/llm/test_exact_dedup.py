from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from parcelworth.llm import exact_dedup
from parcelworth.llm.exact_dedup import TextIndex, drop_exact_duplicates
from tests.llm.support import documents, edge_case_rows, generate_text
from tests.support.rows import assert_same_rows


def expected(rows, existing_rows=()) -> list[tuple]:
    results = []
    for doc_id, text in rows:
        group = [
            n for n, other in [*rows, *existing_rows] if (other or "") == (text or "")
        ]
        keep_id = max(set(group) - {None}, default=None)
        digest = sha256((text or "").encode()).hexdigest()
        results.append((doc_id, keep_id, len(group), doc_id == keep_id, digest))
    return results


def copies(first_id: int, count: int) -> list[tuple]:
    """Generate skewed rows in which a third share the same text."""
    return [
        (n, generate_text(n % 3 and n % 170, 12))
        for n in range(first_id, first_id + count)
    ]


@pytest.mark.parametrize("hash_bits", [63, 3])
def test_duplicate_groups_are_exact_despite_hash_collisions(spark, hash_bits):
    rows = edge_case_rows() + copies(100, 400)
    index = TextIndex(spark, bucket_bytes=2_000, hash_bits=hash_bits)
    assert_same_rows(index.add(documents(spark, rows)).drop("identity"), expected(rows))


def test_add_grows_directory_and_rewrites_only_affected_buckets(spark, tmp_path):
    def open_index() -> TextIndex:
        return TextIndex(spark, str(tmp_path), bucket_bytes=2_000)

    first = copies(0, 40)
    second = copies(40, 400)
    third = copies(1_000, 1)
    open_index().add(documents(spark, first))
    initial_depth = open_index().directory.depth
    added_df = open_index().add(documents(spark, second))
    assert_same_rows(added_df.drop("identity"), expected(second, first))
    assert open_index().directory.depth > initial_depth
    bucket_sizes = (
        open_index().entries().groupBy("bucket").agg(F.sum("bytes")).collect()
    )
    assert max(size for _, size in bucket_sizes) <= 2_000

    added_df = open_index().add(documents(spark, third))
    assert_same_rows(added_df.drop("identity"), expected(third, first + second))
    entries_df = open_index().entries()
    assert entries_df.filter("folder = 2").select("bucket").distinct().count() == 1
    assert entries_df.agg(F.sum("group_size")).first()[0] == 441


def test_pre_aggregation_combines_hot_key_into_one_entry(monkeypatch):
    monkeypatch.setattr(exact_dedup, "_COMBINED_BYTES", 50_000)
    keys = [i % 3 and i for i in range(9_000)]
    entries = (
        dict(key=key, text=b"%d" % key, keep_id=key, group_size=1) for key in keys
    )
    sizes = [
        entry["group_size"] for entry in exact_dedup._pre_aggregate_duplicates(entries)
    ]
    assert sorted(sizes) == [1] * 6_000 + [3_000]


def test_failure_before_publish_leaves_index_unchanged(spark, tmp_path, monkeypatch):
    TextIndex(spark, str(tmp_path)).add(documents(spark, [(1, "a")]))
    monkeypatch.setattr(exact_dedup, "publish_bytes", None)
    with pytest.raises(TypeError):
        TextIndex(spark, str(tmp_path)).add(documents(spark, [(2, "a"), (3, "b")]))
    entries_df = TextIndex(spark, str(tmp_path)).entries()
    assert_same_rows(entries_df.select("keep_id", "group_size"), [(1, 1)])


@pytest.mark.parametrize("most_to_broadcast", [0, 100])
def test_keeps_one_row_per_text_and_preserves_columns(
    spark, like_a_cluster, monkeypatch, most_to_broadcast
):
    monkeypatch.setattr("parcelworth.llm.rows.BROADCAST_IDENTITIES", most_to_broadcast)
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, "A"), (4, ""), (5, None), (None, "b")]
    docs_df = documents(spark, rows)
    expected_df = docs_df.filter("doc_id IN (2, 3, 5) OR doc_id IS NULL").distinct()
    assert_same_rows(drop_exact_duplicates(docs_df), expected_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
