"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import random
import re
import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelworth.llm.personal_data import LabelModel, find_personal_data, redact
from parcelworth.llm.personal_spans import find_candidates
from tests.llm.support import documents, edge_case_rows, generate_text
from tests.support.rows import assert_same_rows

PII_FRAGMENTS = [
    *"@.-+( )a_😀",
    "b.org",
    "1.",
    "255",
    "0256",
    "4111 1111 ",
    "1111-1111",
    "+44 20 7946 ",
]


def plain_spans(text) -> list[tuple]:
    def digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match: str) -> bool:
        luhn_terms = "".join(
            str(d * (1 + i % 2)) for i, d in enumerate(digits(match)[::-1])
        )
        return 13 <= len(digits(match)) <= 19 and sum(digits(luhn_terms)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@settings(max_examples=3_000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), min_size=5, max_size=25).map("".join))
def test_high_confidence_spans_match_reference_regexes(text):
    assert [span[:3] for span in find_candidates(text) if span.certain] == plain_spans(
        text
    )


def test_long_repetitive_input_is_scanned_in_linear_time():
    start = time.process_time()
    for fragment in ("a", "1", "1.", "+1", "a@", "Ab", "0 "):
        find_candidates(f"@ [at] 1 {fragment * 100_000}")
    assert time.process_time() - start < 30


def test_label_model_recovers_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < reliabilities, true_labels, -true_labels)
    votes, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    model = LabelModel.fit(np.zeros(len(counts), int), votes, counts)
    assert np.allclose(model.reliabilities, reliabilities, atol=0.02)
    assert abs(model.shares[0] - 0.3) < 0.02


def test_classifier_detects_pii_and_ignores_lookalikes(spark):
    rng = random.Random(0)

    def generate_case() -> tuple[str, str, str | None]:
        given_name = rng.choice(["Jane", "Pedro", "Petra", "Louis"])
        surname = rng.choice(["Doe", "Lopez", "Weber", "Moreau"])
        unknown_name = (
            generate_text(rng.random(), 2, vocabulary=10**9).title().replace(" ", "x X")
        )
        phone_number = f"{rng.randint(201, 799)}-555-01{rng.randint(10, 99)}"
        return rng.choice(
            [
                ("signed by ", f"{given_name} {surname}", "name"),
                ("we met ", f"{given_name} {surname}", "name"),
                ("ask Dr. ", f"{given_name} {unknown_name.split()[0]}", "name"),
                ("please call ", phone_number, "phone"),
                ("ssn ", f"{rng.randint(100, 600)}-12-3456", "national_id"),
                ("who lives at ", f"{rng.randint(1, 99)} Maple Street", "address"),
                ("write to ", f"{surname}@example.org", "email"),
                ("write to ", f"{surname} [at] example [dot] org", "email"),
                ("on day 12 ", "4111111111111111", "card"),
                ("see entry ", "9111111111111111", None),
                ("we visited ", unknown_name, None),
                ("under the ", "Public License", None),
                ("in version ", f"300.1.2.{rng.randint(0, 9)}", None),
                ("isbn ", "978-0-00-000000-3", None),
            ]
        )

    cases = [generate_case() for _ in range(600)]
    rows = [
        (n, f"{prefix}{span} {generate_text(n, 8)}")
        for n, (prefix, span, _) in enumerate(cases)
    ]
    results = find_personal_data(documents(spark, rows)).collect()
    spans_by_doc = {n: [span[:3] for span in spans] for n, spans in results}
    for n, (prefix, span, kind) in enumerate(cases):
        assert spans_by_doc[n] == (
            [(kind, len(prefix), len(prefix + span))] if kind else []
        ), rows[n]


def test_detection_and_redaction_handle_edge_cases(spark):
    text = "😀 a@b.org, 10.0.0.1@c.org or +1 (555) 555-0100."
    docs_df = documents(spark, edge_case_rows() + [(10, text), (10, text)])
    pii_df = find_personal_data(docs_df)
    spans = [
        (doc_id, [span[:3] for span in spans]) for doc_id, spans in pii_df.collect()
    ]
    assert_same_rows(
        spans, [(n, []) for n, _ in edge_case_rows()] + [(10, plain_spans(text))] * 2
    )

    subset_df = (
        docs_df.select("doc_id", "text")
        .join(pii_df, "doc_id")
        .filter("doc_id IN (1, 4, 10)")
    )
    redacted_df = subset_df.select(redact("text", "spans")).distinct()
    assert_same_rows(
        redacted_df, [(None,), ("One",), ("😀 [EMAIL], [EMAIL] or [PHONE].",)]
    )


def test_input_without_candidates_returns_no_spans(spark):
    assert_same_rows(find_personal_data(documents(spark, [(1, "plain")])), [(1, [])])
    assert find_personal_data(documents(spark, [])).count() == 0
