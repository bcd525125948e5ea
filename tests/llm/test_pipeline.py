import pytest

import corpus_pipeline
from parcelworth.llm import jobs
from parcelworth.llm.simhash import fingerprint
from tests.llm.support import documents, edge_case_rows

SCHEMA = "doc_id long, text string, source string"


def read_stage_results(spark, data_dir: str, output_dir) -> list:
    corpus_pipeline.run(spark, data_dir, str(output_dir))
    return [
        spark.read.parquet(str(output_dir / name)) for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_processes_previous_stage_output(spark, small, tmp_path):
    docs_df, labels_df = (
        jobs.read(spark, small.path, name) for name in ("documents", "labels")
    )
    filtered_df, exact_dedup_df, near_dedup_df, mixed_df, encoded_df = (
        read_stage_results(spark, small.path, tmp_path)
    )
    for input_df, output_df in zip(
        [docs_df, filtered_df, exact_dedup_df, near_dedup_df],
        [filtered_df, exact_dedup_df, near_dedup_df, mixed_df],
    ):
        assert output_df.schema == docs_df.schema and set(output_df.collect()) <= set(
            input_df.collect()
        )

    assert labels_df.join(filtered_df, "doc_id").filter("quality = 0").count() <= 1
    assert (
        labels_df.join(filtered_df, "doc_id", "left_anti").filter("quality = 1").count()
        <= 1
    )
    max_id_by_text = {
        row.text: row.doc_id for row in filtered_df.orderBy("doc_id").collect()
    }
    assert sorted(row.doc_id for row in exact_dedup_df.collect()) == sorted(
        max_id_by_text.values()
    )
    fingerprints = [
        bits % 2**64 for (bits,) in near_dedup_df.select(fingerprint("text")).collect()
    ]
    assert sum(
        (a ^ b).bit_count() <= 4 for a in fingerprints for b in fingerprints
    ) == len(fingerprints)
    assert len(fingerprints) < len(max_id_by_text)
    assert sorted(encoded_df.select("doc_id").collect()) == sorted(
        mixed_df.select("doc_id").collect()
    )
    assert (
        mixed_df.count() > near_dedup_df.count()
        and encoded_df.filter("NOT round_trips").isEmpty()
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_input(spark, tmp_path, rows):
    docs_df = documents(spark, [(*row, None) for row in rows], SCHEMA)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    docs_df.selectExpr("doc_id", "1 AS quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    *stage_dfs, encoded_df = read_stage_results(
        spark, str(tmp_path), tmp_path / "stages"
    )
    assert all(df.columns == docs_df.columns for df in stage_dfs)
    assert [df.count() for df in stage_dfs[:3]] == ([13, 10, 8] if rows else [0, 0, 0])
    assert encoded_df.filter("round_trips").count() == stage_dfs[-1].count()
