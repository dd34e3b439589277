"""Tests for PII detection against a regex reference. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    get_query_plan,
    stored,
)
from tickloom.llm import runs
from tickloom.llm.pii import candidates, estimate_reliabilities, find_personal_data


def is_card(match):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", match))]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(re.findall("[0-9]", match)) <= 15,
    ),
}


def reference_base_spans(text):
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (regex, is_valid)) in enumerate(KINDS.items())
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    ]
    return ",".join(span for *_, span in sorted(spans))


def format_base_spans(spans):
    return ",".join(
        f"{span.kind}:{span.start}:{span.end}" for span in spans if span.is_base
    )


def test_findings_include_base_spans_and_do_not_flag_clean_documents(
    spark, medium_dataset
):
    findings = {
        row.doc_id: row
        for row in runs.personal_data_findings(spark, medium_dataset).collect()
    }
    for doc in stored(medium_dataset, "documents"):
        row, spans = findings.pop(doc["doc_id"]), reference_base_spans(doc["text"])
        assert row[1:6] == (
            *(spans.count(kind) for kind in KINDS),
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        assert set(spans.split(",")) - {""} <= set(row.spans.split(","))
        assert re.search(r"\d\d|@", doc["text"]) or not row.spans
    assert not findings


def test_base_spans_match_reference_on_edge_case_and_random_texts(spark):
    parts = [
        "1",
        "007",
        "256",
        "4242",
        "4242",
        ".",
        ".",
        " ",
        "-",
        "+1",
        "(",
        "@",
        "a.b",
        "_",
        "\U0001f600",
        "٣",
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(parts[: rng.randint(7, 16)], k=40)) for _ in range(800)
    ]
    rows = numbered([*EDGE_CASE_TEXTS, *texts, "a@b.c_d@e.f " * 700])
    docs_df = documents(spark, rows)
    actual = [
        (doc_id, format_base_spans(spans))
        for doc_id, spans in find_personal_data(docs_df).collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, reference_base_spans(text)) for doc_id, text in rows
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        get_query_plan(docs_df.select(candidates(F.col("text")).alias("spans"))),
    )
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_long_repeated_sequences_do_not_hang_or_overflow(spark):
    sequences = [
        "7" * 400_000,
        "7 " * 200_000,
        "x" * 400_000 + "@",
        "+" + "1-" * 200_000,
    ]
    texts = [f"{sequence} z@example.org" for sequence in sequences] + [
        "z@" + "a." * 200_000 + "org"
    ]
    actual = dict(find_personal_data(documents(spark, enumerate(texts))).collect())
    assert [[(span.kind, span.end) for span in actual[n]] for n in range(5)] == [
        [("email", len(t))] for t in texts
    ]


def test_classifier_adds_only_spans_supported_by_votes(spark):
    cases = {
        "Dear Dr. Jane Madeup, hello": ["Dr. Jane Madeup"],
        "her SSN is 219-09-9999.": ["219-09-9999"],
        "call (212) 555-0142 today": ["(212) 555-0142"],
        "lives at 12 Invented Street now": ["12 Invented Street"],
        "IBAN DE89 3704 0044 0532 0130 00": ["DE89 3704 0044 0532 0130 00"],
        "write to jo [at] example [dot] org": ["jo [at] example [dot] org"],
        "order number 9999999999999": [],
        "version 300.2.1.4": [],
        "part 000-12-3456": [],
    }
    findings = find_personal_data(
        documents(spark, enumerate(cases)), keep=["text"]
    ).collect()
    assert {
        text: [text[span.start : span.end] for span in spans]
        for text, spans in findings
    } == cases


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = rng.choice([-1, 1], (60_000, 1))
    votes = np.where(
        rng.random((60_000, 4)) < true_reliabilities, true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < 0.7
    estimated, _ = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(estimated, true_reliabilities, atol=0.015)
