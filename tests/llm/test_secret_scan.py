"""Tests for secret scanning against a regex reference. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    numbered,
    get_query_plan,
    stored,
)
from tickloom.llm import runs
from tickloom.llm.secret_scan import mask_secrets, scan_secrets

KINDS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_base_spans(text):
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (regex, group, min_length)) in enumerate(KINDS.items())
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return ",".join(span for *_, span in sorted(spans))


def test_secret_findings_match_reference_base_spans(spark, medium_dataset):
    findings = {
        row.doc_id: row for row in runs.secret_findings(spark, medium_dataset).collect()
    }
    for doc in stored(medium_dataset, "documents"):
        spans = reference_base_spans(doc["text"])
        counts = tuple(spans.count(kind) for kind in KINDS)
        assert findings.pop(doc["doc_id"])[1:6] == (
            *counts,
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )
    assert not findings


def test_scan_matches_reference_on_edge_case_and_random_texts(spark):
    parts = ["ToKen", "api_key", "passwd", "=", ":", " ", '"', "'", "\U0001f600", "\n"]
    parts += ["AKIA", "QRSTUVWX", "0a1b2c3d4e5f"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(500)]
    rows = numbered(
        [
            *EDGE_CASE_TEXTS,
            "f" * 500_000,
            "é token=qwerty " * 5000,
            *texts,
            "secret: made-up-value",
        ]
    )
    scanned_df = scan_secrets(documents(spark, rows))
    actual = [
        (n, ",".join(f"{s.kind}:{s.start}:{s.end}" for s in secrets))
        for n, secrets in scanned_df.collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, reference_base_spans(text)) for doc_id, text in rows
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(scanned_df))
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_ownership_separates_examples_from_leaks(spark):
    example, leaked, mirrored = (
        f"ghp_{name}MadeUpForThisTest0987654321"
        for name in ("manual", "leak", "mirrored")
    )
    rows = [
        (n, f"guide {n}: {example} and token=Zx81Kq0pL", f"owner{n % 7}")
        for n in range(300)
    ]
    rows += [(400 + n, f"script {n} uses {leaked}", "careless") for n in range(9)]
    rows += [(500 + n, f"mirror of {mirrored}", f"owner{n}") for n in range(9)]
    rows += [(600, "ghp_" + "x" * 36, None), (601, "db://app:Made-Up-9z@host", None)]
    secrets = dict(
        scan_secrets(
            make_df(spark, rows, "doc_id long, text string, source string")
        ).collect()
    )
    actual = {
        n: [(s.kind, s.repositories, s.owners, s.verdict) for s in secrets[n]]
        for n in (0, 400, 500, 600, 601)
    }
    assert actual == {
        0: [("assign", 300, 7, "example")],
        400: [("service", 9, 1, "live")],
        500: [("service", 1, 9, "live")],
        600: [],
        601: [("url_password", 1, 1, "live")],
    }


def test_masking_preserves_surrounding_text(spark):
    cases = {None: None, "": "", "plain": "plain", "a" * 24: "[SECRET]"}
    cases[f'\U0001f600 token = "x{"a" * 24}y{"b" * 24}z" AKIA{"Q" * 16}.'] = (
        '\U0001f600 token = "[SECRET]" [SECRET].'
    )
    cases["é token=qwerty " * 600] = "é token=[SECRET] " * 600
    rows = numbered(list(cases))
    masked_rows = mask_secrets(documents(spark, rows)).collect()
    assert Counter(row[:2] for row in masked_rows) == Counter(
        (doc_id, cases[text]) for doc_id, text in rows
    )
