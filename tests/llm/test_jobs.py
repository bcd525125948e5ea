import struct
import zlib
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import avg

from parcelworth.llm import jobs
from parcelworth.llm.definitions import load_sql
from tests.llm.test_personal_data import plain_spans
from tests.llm.test_simhash import reference_fingerprint
from tests.support.rows import assert_same_rows


@pytest.fixture(scope="module")
def texts(spark, small) -> dict[int, str]:
    return dict(
        jobs.read(spark, small.path, "documents").select("doc_id", "text").collect()
    )


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.exact_duplicate_groups, "equal_text_groups"),
        (jobs.repeated_passages, "words_outside_repeated_passages"),
    ],
)
def test_jobs_match_sql(spark, small, job, statement):
    connection = duckdb.connect()
    connection.read_parquet(f"{small.path}/documents.parquet").create_view("documents")
    result_df = job(spark, small.path)
    expected = connection.sql(load_sql(statement))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "job, spans_of, kinds",
    [
        (jobs.personal_data_findings, plain_spans, ["email", "ip", "card", "phone"]),
    ],
)
def test_span_reports_match_reference(spark, small, texts, job, spans_of, kinds):
    report = job(spark, small.path).collect()
    assert len(report) == len(texts) and any(row.spans for row in report)
    for row in report:
        spans = spans_of(texts[row.doc_id])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row.base_sha256 == digest(",".join(formatted_spans))
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans) for kind in kinds
        )


def test_fingerprints_are_reported_in_hex(spark, small, texts):
    groups_df = jobs.near_duplicate_groups(spark, small.path).select(
        "doc_id", "fingerprint"
    )
    assert_same_rows(
        groups_df,
        [(n, f"{reference_fingerprint(text):016x}") for n, text in texts.items()],
    )


def test_tokenizer_round_trips_every_document(spark, small, texts):
    docs_df = jobs.read(spark, small.path, "documents")
    encoded = docs_df.select(
        "doc_id", jobs.load_tokenizer(spark).encode("text").ids
    ).collect()
    expected = [
        (
            n,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            digest(texts[n]),
        )
        for n, ids in encoded
    ]
    assert_same_rows(jobs.token_round_trip(spark, small.path), expected)


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, medium):
    held_out = (
        jobs.language_model_scores(spark, medium.path).filter("held_out").collect()
    )
    assert all(zlib.crc32(str(row.doc_id).encode()) % 7 == 2 for row in held_out)
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_quality_classifier_is_accurate_on_held_out_documents(spark, medium):
    scores_df = jobs.quality_scores(spark, medium.path).filter("held_out")
    labeled_df = scores_df.join(jobs.read(spark, medium.path, "labels"), "doc_id")
    positive_rates = dict(labeled_df.groupBy("quality").agg(avg("predicted")).collect())
    assert positive_rates[1] > 0.97 and positive_rates[0] < 0.1
